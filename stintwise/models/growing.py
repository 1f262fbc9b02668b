"""Level-wise random forest training for large datasets, using histograms of binned features.

The algorithm follows MLlib's, with two optimizations that MLlib does not support:

- Deduplication: rows with the same bins and label are collapsed into one row with a count. The sum of their Poisson
  draws is a single draw with that count as its mean, so each tree still gets a bootstrap sample of all rows. MLlib
  would sample a collapsed row's duplicates all or none.
- Histogram subtraction: only the smaller sibling's histogram is computed from the rows. The other is derived by
  subtracting it from the parent's.

Each task computes the histograms of one partition for a subset of the trees. The histograms are shuffled by tree and
summed, and only the chosen splits are collected to the driver. Each histogram cell is a complex number, with the row
count as its real part and the label sum as its imaginary part, so one addition updates both. All sums are exact, so
the order of summation does not matter.
"""

import math
import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import groupby
from operator import itemgetter, methodcaller

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintwise.operators.sizing import group_limit
from stintwise.sources.scratch import checkpoint, materialize, release

# Pickle the task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A binned row takes about one byte per feature, so a task can hold several times the usual row limit.
_BINNED_ROWS_PER_ROW = 4
# Sized so that a block fits in the CPU cache.
_BLOCK_ROWS = 1 << 15
_CELLS_PER_TASK = 1 << 21
_MAX_TASKS_PER_PARTITION = 24
# Matches the sample size that MLlib uses to find bin edges.
_BORDER_ROWS = 10_000
_MAX_TABLED_MEAN = 32
_TABLED_DRAWS = 1 << 16
# A block caches one row bitset per histogram cell if there are at most this many cells.
_MAX_TABLED_CELLS = 1024
# Sized so that the histogram cells being processed fit in the CPU cache.
_JOINT_CELLS = 1 << 15
_WEIGHED_CELLS = 1 << 14

# A node's split: the histogram cell it splits at (-1 for a leaf), the gain, and the left and right child totals.
_SPLIT = np.dtype([("cell", np.int64), ("gain", float), ("sides", complex, 2)])

Batches = Iterator[pa.RecordBatch]
Tree = list[np.ndarray]
Route = list[tuple[np.ndarray, np.ndarray, np.ndarray]]


def _build_poisson_table() -> np.ndarray:
    """Build an inverse-CDF lookup table for fast Poisson sampling, with one section per integer mean from 1."""
    counts = np.arange(4 * _MAX_TABLED_MEAN)
    sections = []
    for mean in range(1, _MAX_TABLED_MEAN + 1):
        pmf = np.cumprod(np.append(math.exp(-mean), mean / counts[1:]))
        end_offsets = np.rint(np.cumsum(pmf) * _TABLED_DRAWS).astype(int)
        sections.append(
            np.repeat(counts.astype(np.uint8), np.diff(end_offsets, prepend=0))
        )
    return np.concatenate(sections)


def find_bin_edges(
    train_df: DataFrame, n_rows: int, n_numeric: int, max_bins: int, seed: int
) -> list[np.ndarray]:
    """Return approximate equal-frequency bin edges for each numeric feature, midway between adjacent values."""
    fraction = min(max(max_bins**2, _BORDER_ROWS) / n_rows, 1.0)
    sample = (
        train_df.sample(fraction=fraction, seed=seed)
        .select(F.slice("values", 1, n_numeric))
        .toArrow()
    )
    bin_edges = []
    for column in (
        sample.column(0)
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(sample), n_numeric)
        .T
    ):
        values, counts = np.unique(column, return_counts=True)
        lower_idx = np.arange(len(values) - 1)
        if len(values) > max_bins:
            midranks = np.cumsum(counts) - counts / 2
            lower_idx = lower_idx[np.diff(midranks * max_bins // len(column)) > 0]
        bin_edges.append((values[lower_idx] + values[lower_idx + 1]) / 2)
    return bin_edges


@dataclass(frozen=True)
class TreeGrowthConfig:
    """Tree training settings: numeric bin edges, categorical cardinalities, and one seed per tree.

    With ``class_weights`` for labels 0 and 1, each split considers a random subset of sqrt(n) features. For binary
    labels Gini impurity is twice the variance, so minimizing squared error finds the best split for both
    classification and regression.
    """

    borders: Sequence[np.ndarray]
    category_sizes: Sequence[int]
    seeds: Sequence[int]
    max_depth: int
    class_weights: tuple[float, float] | None = None

    @cached_property
    def widths(self) -> np.ndarray:
        """The number of histogram cells for each feature: one per bin or category."""
        return np.array(
            [*(len(edges) + 1 for edges in self.borders), *self.category_sizes]
        )

    @cached_property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.widths) - self.widths

    @cached_property
    def n_cells(self) -> int:
        return int(self.widths.sum())

    @cached_property
    def bin_type(self) -> np.dtype:
        return np.min_scalar_type(self.widths.max())

    @cached_property
    def cells(self) -> dict[str, np.ndarray]:
        """The split condition for each histogram cell.

        A row goes right if its bin for the feature at index ``place`` is in ``[low, low + span)``. Equivalently, its
        feature vector exceeds ``threshold`` at index ``position``.
        """
        feature_idx = np.repeat(np.arange(len(self.widths)), self.widths)
        n_numeric = len(self.borders)
        bin_idx = np.arange(self.n_cells) - self.starts[feature_idx]
        is_numeric = feature_idx < n_numeric
        thresholds = [np.append(edges, np.inf) for edges in self.borders]
        return {
            "place": feature_idx,
            "low": (bin_idx + is_numeric).astype(self.bin_type),
            "span": np.where(
                is_numeric, self.widths[feature_idx] - bin_idx - 1, 1
            ).astype(self.bin_type),
            "position": np.where(
                is_numeric, feature_idx, n_numeric + np.cumsum(~is_numeric) - 1
            ),
            "threshold": np.concatenate(
                [*thresholds, np.full(sum(self.category_sizes), 0.5)]
            ),
        }

    def joint_features(self, max_cells: int) -> list[tuple[int, ...]]:
        """Group the feature indices so that each group has one feature or at most ``max_cells`` bin combinations."""
        groups: list[list[int]] = []
        widths = self.widths.tolist()
        for feature_idx in np.argsort(-self.widths, kind="stable").tolist():
            candidates = [
                group
                for group in groups
                if math.prod(widths[i] for i in (*group, feature_idx)) <= max_cells
            ]
            if candidates and widths[feature_idx] > 1:
                candidates[0].append(feature_idx)
            else:
                groups.append([feature_idx])
        return list(map(tuple, groups))

    def weigh(self, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the weighted row count and weighted mean label for each total."""
        weights, label_sums = totals.real, totals.imag
        if self.class_weights:
            neg_weight, pos_weight = self.class_weights
            weights = (weights - label_sums) * neg_weight + label_sums * pos_weight
            label_sums = label_sums * pos_weight
        return weights, label_sums / np.where(weights > 0, weights, 1)

    def _left_sides(self, histograms: np.ndarray, totals: np.ndarray) -> np.ndarray:
        """Return the left child totals for a split at each cell: all bins up to that one, or all other categories."""
        n_numeric = len(self.borders)
        left = histograms.copy()
        n_bins = self.widths[:n_numeric].sum()
        # Each feature's bins sum to the node total, so subtracting it resets the cumulative sum between features.
        left[:, self.starts[1:n_numeric]] -= totals[:, None]
        np.cumsum(left[:, :n_bins], axis=1, out=left[:, :n_bins])
        np.subtract(totals[:, None], histograms[:, n_bins:], out=left[:, n_bins:])
        return left

    def _best_of_few(
        self, histograms: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        totals = histograms[:, : self.widths[0]].sum(axis=1)
        left = self._left_sides(histograms, totals)
        (left_weight, left_mean), (right_weight, right_mean) = self.weigh(
            left
        ), self.weigh(totals[:, None] - left)
        gains = left_weight * right_weight * np.square(left_mean - right_mean)
        if self.class_weights:
            n_features = len(self.borders) + sum(self.category_sizes)
            random_ranks = rng.random((len(gains), n_features)).argsort(axis=1)
            gains *= (
                2 * (random_ranks < math.sqrt(n_features))[:, self.cells["position"]]
            )
        best_idx = np.arange(len(gains)), gains.argmax(axis=1)
        splits = np.zeros(len(gains), _SPLIT)
        splits["cell"] = np.where(gains[best_idx] > 0, best_idx[1], -1)
        np.divide(
            gains[best_idx],
            np.square(self.weigh(totals)[0]),
            out=splits["gain"],
            where=gains[best_idx] > 0,
        )
        splits["sides"] = np.column_stack([left[best_idx], totals - left[best_idx]])
        return splits

    def best_splits(self, tree: int, depth: int, histograms: np.ndarray) -> np.ndarray:
        """Find the best split for each node of a level from its histogram. A node with no positive gain is a leaf.

        Nodes are processed in small chunks so that their sums fit in the CPU cache.
        """
        rng = np.random.default_rng([self.seeds[tree], 1, depth])
        chunk_size = math.ceil(_WEIGHED_CELLS / self.n_cells)
        splits = np.zeros(len(histograms), _SPLIT)
        for start in range(0, len(histograms), chunk_size):
            splits[start : start + chunk_size] = self._best_of_few(
                histograms[start : start + chunk_size], rng
            )
        return splits

    def nodes(self, tree: Tree) -> dict[str, np.ndarray]:
        """Return a tree's nodes in level order, as the columns of a subforest's node table."""
        splits = np.concatenate(tree)
        root_total = splits["sides"][0].sum()
        splits = splits if self.max_depth else splits[:0]
        totals = np.append(root_total, splits["sides"][splits["cell"] >= 0])
        cell = np.full(len(totals), -1)
        gain = np.zeros(len(totals))
        cell[: len(splits)], gain[: len(splits)] = splits["cell"], splits["gain"]
        is_split, (weight, mean) = cell >= 0, self.weigh(totals)
        if self.class_weights:
            stats = (totals.real - totals.imag) * self.class_weights[
                0
            ], totals.imag * self.class_weights[1]
        else:
            stats = weight, totals.imag
        return {
            "id": np.arange(len(totals)),
            "prediction": (mean > 0.5).astype(float) if self.class_weights else mean,
            "stat0": stats[0],
            "stat1": stats[1],
            "rawCount": totals.real.astype(np.int64),
            "gain": gain,
            "leftChild": np.where(is_split, 2 * np.cumsum(is_split) - 1, -1),
            "rightChild": np.where(is_split, 2 * np.cumsum(is_split), -1),
            "position": np.where(is_split, self.cells["position"][cell], -1),
            "threshold": self.cells["threshold"][cell],
        }


def _smaller_child_indices(splits: np.ndarray) -> np.ndarray:
    """Return the next-level index of each split's smaller child. The n-th split has children 2n and 2n + 1."""
    child_totals = splits["sides"][splits["cell"] >= 0]
    return 2 * np.arange(len(child_totals)) + child_totals.real.argmin(axis=1)


def _derive_sibling_histograms(
    smaller_hists: np.ndarray, parent_hists: np.ndarray, splits: np.ndarray
) -> np.ndarray:
    """Return the histograms of all children of a level's splits, deriving the larger siblings by subtraction."""
    smaller_idx = _smaller_child_indices(splits)
    child_hists = np.empty((2 * len(smaller_idx), smaller_hists.shape[1]), complex)
    child_hists[smaller_idx], child_hists[smaller_idx ^ 1] = (
        smaller_hists,
        parent_hists - smaller_hists,
    )
    return child_hists


def _decode_bitsets(bitsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices in the disjoint bitsets and the index of each row's bitset. Overwrites ``bitsets``.

    Each step ORs the upper half of the bitsets into the lower half and recovers one bit of every row's bitset index.
    """
    bitset_idx = np.zeros(8 * bitsets.shape[1], np.min_scalar_type(len(bitsets) - 1))
    for bit in reversed(range((len(bitsets) - 1).bit_length())):
        bitsets, upper_half = bitsets[: 1 << bit], bitsets[1 << bit :]
        bitsets[: len(upper_half)] |= upper_half
        bitset_idx += bitset_idx + np.unpackbits(np.bitwise_or.reduce(upper_half))
    row_idx = np.flatnonzero(np.unpackbits(bitsets[0]).view(bool))
    return row_idx, bitset_idx.take(row_idx).astype(np.intp)


class _BinnedBlock:
    """A columnar block of deduplicated binned rows, with their labels and duplicate counts."""

    def __init__(self, growth: TreeGrowthConfig, row: dict) -> None:
        self.growth = growth
        self.name = (row["partition"], row["start"])
        self.bins = np.frombuffer(row["bins"], growth.bin_type).reshape(
            len(growth.widths), -1
        )
        self.totals = 1 + 1j * np.frombuffer(row["labels"])
        self.copies = np.frombuffer(row["copies"], np.int64)
        self.table_starts = (
            np.minimum(self.copies, _MAX_TABLED_MEAN) - 1
        ) * _TABLED_DRAWS
        self.frequent = np.flatnonzero(self.copies > _MAX_TABLED_MEAN)
        self._joint_bins: dict[tuple[int, ...], np.ndarray] = {}

    def draw(self, seed: int, poisson_table: np.ndarray) -> np.ndarray:
        """Draw the number of times each row, including its duplicates, appears in a tree's bootstrap sample."""
        rng = np.random.default_rng([seed, 0, *self.name])
        counts = poisson_table.take(
            self.table_starts
            + rng.integers(_TABLED_DRAWS, size=len(self.copies), dtype=np.uint16)
        )
        if len(self.frequent):
            counts = counts.astype(np.int64)
            counts[self.frequent] = rng.poisson(self.copies[self.frequent])
        return counts

    def joint_bins(self, feature_group: tuple[int, ...]) -> np.ndarray:
        """Encode each row's bins for the given features as a single joint bin index."""
        if len(feature_group) == 1:
            return self.bins[feature_group[0]]
        if feature_group not in self._joint_bins:
            prefix_bins = self.joint_bins(feature_group[:-1]).astype(np.uint16)
            last_idx = feature_group[-1]
            self._joint_bins[feature_group] = (
                prefix_bins * int(self.growth.widths[last_idx]) + self.bins[last_idx]
            )
        return self._joint_bins[feature_group]

    def _test(self, cells: np.ndarray) -> np.ndarray:
        conditions = zip(
            *(self.growth.cells[name][cells] for name in ("place", "low", "span"))
        )
        # Bins are unsigned, so a bin below ``low`` wraps around to a value larger than any span.
        return np.array(
            [
                np.packbits(self.bins[feature_idx] - low < span)
                for feature_idx, low, span in conditions
            ]
        )

    @cached_property
    def _all_tests(self) -> np.ndarray:
        return self._test(np.arange(self.growth.n_cells))

    def sent_right(self, cells: np.ndarray) -> np.ndarray:
        """Return, for a split at each cell, the bitset of rows that go to the right child."""
        return (
            self._all_tests.take(cells, axis=0)
            if self.growth.n_cells <= _MAX_TABLED_CELLS
            else self._test(cells)
        )

    def follow(
        self, route: Route, is_sampled: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the sampled rows that reach the route's final nodes, and each row's node index.

        Rows are sorted, so those in a block are similar. Many nodes receive none of them and are skipped.
        """
        bitsets = np.packbits(is_sampled)[None]
        nodes = np.zeros(1, np.intp)
        n_nodes = 1
        for parents, cells, flip_masks in route:
            non_empty = bitsets.max(axis=1).nonzero()[0]
            bitset_idx = np.full(n_nodes, -1)
            bitset_idx[nodes[non_empty]] = non_empty
            bitset_idx = bitset_idx[parents]
            n_nodes = len(parents)
            if not len(nodes := (bitset_idx >= 0).nonzero()[0]):
                return nodes, nodes
            branch_masks = self.sent_right(cells[nodes])
            branch_masks ^= flip_masks[nodes]
            bitsets = np.bitwise_and(
                branch_masks, bitsets.take(bitset_idx[nodes], axis=0), out=branch_masks
            )
        row_idx, row_bitset_idx = _decode_bitsets(bitsets)
        return row_idx, nodes.take(row_bitset_idx)


class _BootstrapSample:
    """One tree's bootstrap sample of a partition, with the splits applied so far.

    Node membership is a bitset, so a split routes hundreds of rows at a time and no per-row node ID is stored.
    """

    def __init__(
        self,
        growth: TreeGrowthConfig,
        tree: int,
        blocks: Sequence[_BinnedBlock],
        poisson_table: np.ndarray,
    ) -> None:
        self.growth, self.blocks = growth, blocks
        self.counts = [
            block.draw(growth.seeds[tree], poisson_table) for block in blocks
        ]
        self.levels: Tree = []

    def descend(self, splits: np.ndarray) -> None:
        self.levels.append(splits)

    def _route_to(self, nodes: np.ndarray) -> Route:
        """Return, per level, each path node's parent index, parent split cell, and XOR mask (set for left children)."""
        route = []
        for splits in reversed(self.levels):
            parents = np.flatnonzero(splits["cell"] >= 0)[nodes // 2]
            flip_masks = np.where(nodes % 2, 0, 0xFF).astype(np.uint8)[:, None]
            nodes, parent_idx = np.unique(parents, return_inverse=True)
            route.append((parent_idx, splits["cell"][parents], flip_masks))
        return route[::-1]

    def histograms(self) -> np.ndarray:
        """Compute the histograms of the root, or of the smaller children of the latest splits.

        When there are few nodes, features are grouped into joint histograms so that a row is added once per group.
        """
        growth = self.growth
        target_nodes = (
            _smaller_child_indices(self.levels[-1]) if self.levels else np.zeros(1, int)
        )
        histograms = np.zeros((len(target_nodes), growth.n_cells), complex)
        if not len(target_nodes):
            return histograms
        route = self._route_to(target_nodes)
        cell_budget = min(_JOINT_CELLS, sum(map(len, self.counts)) // 8)
        joint_hists = {
            feature_group: np.zeros(
                (len(target_nodes), *growth.widths[list(feature_group)]), complex
            )
            for feature_group in growth.joint_features(cell_budget // len(target_nodes))
        }
        sizes = [hist[0].size for hist in joint_hists.values()]
        for block, counts in zip(self.blocks, self.counts):
            if route:
                row_idx, nodes = block.follow(route, counts > 0)
                select_rows = methodcaller("take", row_idx)
            else:
                select_rows, nodes = np.asarray, np.intp(0)
            totals = select_rows(block.totals) * select_rows(counts)
            offsets = {size: nodes * size for size in set(sizes)}
            for (feature_group, hist), size in zip(joint_hists.items(), sizes):
                np.add.at(
                    hist.ravel(),
                    offsets[size] + select_rows(block.joint_bins(feature_group)),
                    totals,
                )
        for feature_group, hist in joint_hists.items():
            for axis, feature_idx in enumerate(feature_group, 1):
                start = growth.starts[feature_idx]
                other_axes = tuple(set(range(1, hist.ndim)) - {axis})
                histograms[:, start : start + growth.widths[feature_idx]] = (
                    hist.sum(axis=other_axes) if other_axes else hist
                )
        return histograms


def _rows(batches: Batches) -> Iterator[dict]:
    return (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )


def _row(**values: int | bytes) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([values])


def _bin_features(growth: TreeGrowthConfig, batches: Batches) -> Batches:
    for batch in filter(len, batches):
        values = batch["values"].flatten().to_numpy().reshape(len(batch), -1).copy()
        for feature_idx, edges in enumerate(growth.borders):
            values[:, feature_idx] = np.searchsorted(edges, values[:, feature_idx])
        bins = values.astype(growth.bin_type)
        packed = pa.Array.from_buffers(
            pa.binary(bins[0].nbytes), len(bins), [None, pa.py_buffer(bins)]
        )
        yield pa.record_batch(
            {"bins": packed.cast(pa.binary()), "label": batch["label"]}
        )


def _pack_blocks(
    growth: TreeGrowthConfig, label_step: float, batches: Batches
) -> Batches:
    if not (all_batches := list(batches)):
        return
    partition = pa.Table.from_batches(all_batches)
    for start in range(0, len(partition), _BLOCK_ROWS):
        rows = partition.slice(start, _BLOCK_ROWS)
        yield _row(
            partition=rows["partition"][0].as_py(),
            start=start,
            bins=np.frombuffer(b"".join(rows["bins"].to_numpy()), growth.bin_type)
            .reshape(len(rows), -1)
            .T.tobytes(),
            labels=(
                np.trunc(rows["label"].to_numpy() / label_step) * label_step
            ).tobytes(),
            copies=rows["count"].to_numpy().tobytes(),
        )


def _materialize_blocks(train_df: DataFrame, growth: TreeGrowthConfig) -> DataFrame:
    """Bin and deduplicate the rows, then pack them into blocks whose layout is independent of input partitioning."""
    binned_df = train_df.mapInArrow(
        partial(_bin_features, growth), "bins binary, label double"
    )
    distinct_df = materialize(binned_df.groupBy("bins", "label").count())
    n_distinct, label_sum_bound = distinct_df.agg(
        F.count("*"), F.sum("count") * F.max(F.abs("label"))
    ).first()
    # Multiples of this step sum exactly, even if a bootstrap sample is several times its expected size.
    label_step = math.ulp(8 * label_sum_bound)
    n_partitions = math.ceil(n_distinct / group_limit(train_df) / _BINNED_ROWS_PER_ROW)
    partitioned_df = distinct_df.repartition(
        n_partitions, "bins", "label"
    ).sortWithinPartitions("bins", "label")
    blocks = partitioned_df.withColumn("partition", F.spark_partition_id()).mapInArrow(
        partial(_pack_blocks, growth, label_step),
        "partition bigint, start bigint, bins binary, labels binary, copies binary",
    )
    blocks = checkpoint(blocks)
    release(distinct_df)
    return blocks


def _map_bootstrap_samples(
    blocks: DataFrame,
    growth: TreeGrowthConfig,
    action: Callable[[int, _BootstrapSample], Batches],
    schema: str,
) -> DataFrame:
    """Apply ``action`` to each tree's bootstrap sample of each partition, splitting the trees across several tasks."""

    def process_partition(trees: range, batches: Batches) -> Batches:
        partition_blocks = [_BinnedBlock(growth, row) for row in _rows(batches)]
        poisson_table = _build_poisson_table()
        for tree in trees if partition_blocks else ():
            yield from action(
                tree, _BootstrapSample(growth, tree, partition_blocks, poisson_table)
            )

    n_trees = len(growth.seeds)
    n_tasks = min(
        blocks.sparkSession.sparkContext.defaultParallelism,
        _MAX_TASKS_PER_PARTITION,
        n_trees,
    )
    trees_by_task = [range(task_idx, n_trees, n_tasks) for task_idx in range(n_tasks)]
    return reduce(
        DataFrame.union,
        [
            blocks.mapInArrow(partial(process_partition, trees), schema)
            for trees in trees_by_task
        ],
    )


def _grow_single_partition(blocks: DataFrame, growth: TreeGrowthConfig) -> list[Tree]:
    """Grow all levels within each task, since the histograms of a single partition need no merging."""

    def grow_tree(tree: int, sample: _BootstrapSample) -> Batches:
        histograms = sample.histograms()
        for depth in range(max(growth.max_depth, 1)):
            splits = growth.best_splits(tree, depth, histograms)
            yield _row(tree=tree, depth=depth, splits=splits.tobytes())
            if depth + 1 < growth.max_depth:
                sample.descend(splits)
                histograms = _derive_sibling_histograms(
                    sample.histograms(), histograms[splits["cell"] >= 0], splits
                )

    levels = _map_bootstrap_samples(
        blocks, growth, grow_tree, "tree bigint, depth bigint, splits binary"
    ).toArrow()
    trees = [[] for _ in growth.seeds]
    for level in levels.sort_by("depth").to_pylist():
        trees[level["tree"]].append(np.frombuffer(level["splits"], _SPLIT))
    return trees


def _compute_level_histograms(
    trees: Broadcast, tree: int, sample: _BootstrapSample
) -> Batches:
    for splits in trees.value[tree]:
        sample.descend(splits)
    yield _row(tree=tree, of_parents=False, histograms=sample.histograms().tobytes())


def _find_level_splits(
    growth: TreeGrowthConfig, trees: Broadcast, batches: Batches
) -> Batches:
    """Sum each tree's partial histograms, and yield its ``splits`` with the histograms of the split nodes."""
    for tree, rows in groupby(_rows(batches), itemgetter("tree")):
        hist_sums, levels = [0, 0], trees.value[tree]
        for row in rows:
            hist_sums[row["of_parents"]] += np.frombuffer(
                row["histograms"], complex
            ).reshape(-1, growth.n_cells)
        histograms = (
            _derive_sibling_histograms(*hist_sums, levels[-1])
            if levels
            else hist_sums[0]
        )
        splits = growth.best_splits(tree, len(levels), histograms)
        parent_hists = histograms[
            (splits["cell"] >= 0) & (len(levels) + 1 < growth.max_depth)
        ]
        yield _row(
            tree=tree,
            of_parents=True,
            histograms=parent_hists.tobytes(),
            splits=splits.tobytes(),
        )


def _grow_distributed(blocks: DataFrame, growth: TreeGrowthConfig) -> list[Tree]:
    """Grow the trees with one job per level, keeping the previous level's histograms in a materialized DataFrame."""
    sc = blocks.sparkSession.sparkContext
    trees, parent_dfs, n_active_nodes = (
        [[] for _ in growth.seeds],
        [],
        len(growth.seeds),
    )
    while n_active_nodes and len(trees[0]) < max(growth.max_depth, 1):
        trees_bc = sc.broadcast(trees)
        schema = "tree bigint, of_parents boolean, histograms binary"
        partial_hists_df = _map_bootstrap_samples(
            blocks, growth, partial(_compute_level_histograms, trees_bc), schema
        )
        histograms_df = reduce(
            DataFrame.union, [df.drop("splits") for df in parent_dfs], partial_hists_df
        )
        n_tasks = max(
            sc.defaultParallelism,
            math.ceil(n_active_nodes * growth.n_cells / _CELLS_PER_TASK),
        )
        by_tree_df = histograms_df.repartition(n_tasks, "tree").sortWithinPartitions(
            "tree"
        )
        level_df = materialize(
            by_tree_df.mapInArrow(
                partial(_find_level_splits, growth, trees_bc),
                f"{schema}, splits binary",
            )
        )
        release(*parent_dfs)
        trees_bc.destroy()
        for tree, splits in level_df.select("tree", "splits").collect():
            trees[tree].append(np.frombuffer(splits, _SPLIT))
        parent_dfs, n_active_nodes = [level_df], 2 * sum(
            int((levels[-1]["cell"] >= 0).sum()) for levels in trees
        )
    release(*parent_dfs)
    return trees


def histograms_fit_in_task(max_depth: int, n_cells: int) -> bool:
    """Return whether the histograms of a tree's widest level fit in one task, given ``n_cells`` cells per node."""
    return 2 ** (max_depth - 1) * n_cells <= _CELLS_PER_TASK


def grow_trees(
    train_df: DataFrame, growth: TreeGrowthConfig
) -> list[dict[str, np.ndarray]]:
    """Grow the trees on a non-empty DataFrame of ``values`` and ``label``, and return each tree's node table."""
    blocks = _materialize_blocks(train_df, growth)
    grow_fn = (
        _grow_single_partition
        if blocks.rdd.getNumPartitions() == 1
        else _grow_distributed
    )
    return [growth.nodes(tree) for tree in grow_fn(blocks, growth)]
