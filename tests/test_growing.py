import math

import numpy as np
import pytest

from stintwise.models import estimators, growing
from stintwise.models.estimators import TrainingSet
from stintwise.operators.sizing import GROUP_LIMIT_SETTING

FIT_FUNCTIONS = {
    "y": estimators.fit_forest_regressor,
    "podium": estimators.fit_forest_classifier,
}
SCORE_COLUMNS = {"y": "prediction", "podium": "probability"}


@pytest.fixture(scope="module")
def rows(spark):
    features_df = spark.range(3000, numPartitions=2).selectExpr(
        "id", "id % 101 / 7D AS x", "hex(id % 4) AS tyre"
    )
    return features_df.selectExpr(
        "*",
        "x + IF(tyre = '2', 5, 0) + pmod(hash(id), 5) / 3 AS y",
        "int(y > 13) AS podium",
    )


@pytest.fixture(scope="module")
def training(rows):
    return {
        target: TrainingSet.build(rows, "id", target, ["x"], ["tyre"])
        for target in FIT_FUNCTIONS
    }


def fit_custom_forest(monkeypatch, training_sets, target, forest):
    with monkeypatch.context() as patch:
        patch.setattr(estimators, "_MAX_MLLIB_FOREST_ROWS", 0)
        return FIT_FUNCTIONS[target](training_sets[target], forest)


def test_distributed_training_matches_single_partition_training(
    training, configure, monkeypatch
):
    configure(GROUP_LIMIT_SETTING, 150)
    monkeypatch.setattr(growing, "_BLOCK_ROWS", 100)
    monkeypatch.setattr(growing, "_MAX_TASKS_PER_PARTITION", 2)
    config = growing.TreeGrowthConfig(
        [np.linspace(-1.5, 1.5, 9)], [4], seeds=[1, 2, 3], max_depth=3
    )
    blocks_df = growing._materialize_blocks(training["y"].examples, config)
    assert blocks_df.rdd.getNumPartitions() > 1
    assert (
        sum(
            np.frombuffer(block.copies, np.int64).sum() for block in blocks_df.collect()
        )
        == 3000
    )
    distributed_trees = growing._grow_distributed(blocks_df, config)
    single_partition_trees = growing._grow_single_partition(
        blocks_df.coalesce(1), config
    )
    assert [np.concatenate(tree).tobytes() for tree in distributed_trees] == [
        np.concatenate(tree).tobytes() for tree in single_partition_trees
    ]


def make_block(config, bins, labels, copies):
    columns = {
        "bins": bins.astype(config.bin_type),
        "labels": labels.astype(float),
        "copies": copies,
    }
    serialized = {name: column.tobytes() for name, column in columns.items()}
    return growing._BinnedBlock(config, {"partition": 0, "start": 0, **serialized})


@pytest.mark.parametrize("copies", [1, 7, 32, 5000])
def test_bootstrap_counts_of_duplicate_rows_match_independent_poisson_draws(copies):
    n_rows = 40_000
    block = make_block(
        growing.TreeGrowthConfig([], [1], [], 1),
        np.zeros((1, n_rows)),
        np.zeros(n_rows),
        np.full(n_rows, copies),
    )
    counts, other_seed_counts = (
        block.draw(seed, growing._build_poisson_table()) for seed in (1, 2)
    )
    assert counts.mean() == pytest.approx(copies, abs=4 * math.sqrt(copies / n_rows))
    assert counts.var() == pytest.approx(copies, rel=0.04)
    assert abs(np.corrcoef(counts, other_seed_counts)[0, 1]) < 0.02


def test_each_split_minimizes_squared_error():
    rng = np.random.default_rng(0)
    config = growing.TreeGrowthConfig(
        [np.arange(7) + 0.5], [300], seeds=[5], max_depth=5
    )
    bins = np.array([rng.integers(8, size=400), rng.integers(4, size=400) * 99])
    labels = bins[0] ** 2 + 20 * (bins[1] == 297) + rng.integers(9, size=400)
    block = make_block(config, bins, labels, rng.integers(1, 4, 400))
    sample = growing._BootstrapSample(
        config, 0, [block], growing._build_poisson_table()
    )
    tree = []
    histograms = sample.histograms()
    for depth in range(config.max_depth):
        tree.append(splits := config.best_splits(0, depth, histograms))
        sample.descend(splits)
        histograms = growing._derive_sibling_histograms(
            sample.histograms(), histograms[splits["cell"] >= 0], splits
        )

    def compute_split_error(row_indices, goes_right):
        return sum(
            labels[child].var() * len(child)
            for child in (row_indices[goes_right], row_indices[~goes_right])
            if len(child)
        )

    nodes = config.nodes(tree)
    feature_vectors = np.column_stack([bins[0], np.eye(300)[bins[1]]])
    rows_by_node = {0: np.repeat(np.arange(400), sample.counts[0])}
    for node_id in nodes["id"]:
        row_indices = rows_by_node[node_id]
        assert nodes["prediction"][node_id] == pytest.approx(labels[row_indices].mean())
        if nodes["leftChild"][node_id] >= 0:
            split_mask = (
                feature_vectors[row_indices, nodes["position"][node_id]]
                > nodes["threshold"][node_id]
            )
            candidate_masks = [
                bins[0, row_indices] > threshold for threshold in range(7)
            ] + [bins[1, row_indices] == 99 * category for category in range(4)]
            assert compute_split_error(row_indices, split_mask) == pytest.approx(
                min(compute_split_error(row_indices, mask) for mask in candidate_masks)
            )
            rows_by_node |= {
                nodes["leftChild"][node_id]: row_indices[~split_mask],
                nodes["rightChild"][node_id]: row_indices[split_mask],
            }
    assert len(rows_by_node) > 31


@pytest.mark.parametrize("max_tabled_cells", [0, 1024])
def test_joint_feature_histograms_match_per_feature_histograms(
    monkeypatch, max_tabled_cells
):
    monkeypatch.setattr(growing, "_MAX_TABLED_CELLS", max_tabled_cells)
    rng, n_rows = np.random.default_rng(0), 20_001
    config = growing.TreeGrowthConfig(
        [np.arange(31) + 0.5] * 3 + [np.array([])], [3, 5], seeds=[5], max_depth=11
    )
    assert len(config.joint_features(n_rows // 8)) < len(config.widths)
    bins = np.array([rng.integers(width, size=n_rows) for width in config.widths])
    labels = np.where(
        bins[4] == 1, 200, rng.integers(3, size=n_rows) + bins[:3].sum(axis=0)
    )
    sample = growing._BootstrapSample(
        config,
        0,
        [make_block(config, bins, labels, np.ones(n_rows, int))],
        growing._build_poisson_table(),
    )
    row_indices, nodes = np.arange(n_rows), np.zeros(n_rows, int)
    for depth in range(config.max_depth):
        expected = np.zeros((nodes.max() + 1, config.n_cells), complex)
        row_stats = sample.counts[0] * (1 + 1j * labels)
        for start, feature_bins in zip(config.starts, bins):
            np.add.at(
                expected,
                (nodes, start + feature_bins[row_indices]),
                row_stats[row_indices],
            )
        computed_nodes = (
            growing._smaller_child_indices(sample.levels[-1]) if depth else [0]
        )
        assert np.array_equal(sample.histograms(), expected[computed_nodes])
        sample.descend(splits := config.best_splits(0, depth, expected))
        row_indices, nodes = (
            row_indices[is_active := splits["cell"][nodes] >= 0],
            nodes[is_active],
        )
        feature_index, low, span = (
            config.cells[name][splits["cell"][nodes]]
            for name in ("place", "low", "span")
        )
        goes_right = (low <= bins[feature_index, row_indices]) & (
            bins[feature_index, row_indices] < low + span
        )
        nodes = 2 * np.cumsum(splits["cell"] >= 0)[nodes] - 2 + goes_right


def test_block_traversal_skips_nodes_without_rows(monkeypatch):
    config = growing.TreeGrowthConfig([np.arange(7) + 0.5], [], [], 2)
    bins = np.array([[4, 5, 6, 7]])
    block = make_block(config, bins, np.zeros(4), np.ones(4, int))
    evaluated_cells = []
    monkeypatch.setattr(
        block,
        "sent_right",
        lambda cells: evaluated_cells.append(cells.tolist()) or block._test(cells),
    )
    branch_masks = np.array([[0xFF], [0]], np.uint8)
    route = [
        (np.array([0, 0]), np.array([3, 3]), branch_masks),
        (np.array([0, 1]), np.array([1, 5]), branch_masks),
    ]
    row_indices, nodes = block.follow(route, np.ones(4, bool))
    assert (row_indices.tolist(), nodes.tolist(), evaluated_cells) == (
        [2, 3],
        [1, 1],
        [[3, 3], [5]],
    )
    assert [len(indices) for indices in block.follow(route, np.zeros(4, bool))] == [
        0,
        0,
    ]


@pytest.mark.parametrize("class_weights", [None, (0.75, 1.5)])
def test_best_splits_are_independent_of_node_batch_size(monkeypatch, class_weights):
    rng = np.random.default_rng(0)
    config = growing.TreeGrowthConfig(
        [np.arange(7) + 0.5] * 3, [4], [5], 7, class_weights
    )
    nodes = rng.integers(50, size=2000)
    row_stats = 1 + 1j * rng.integers(2, size=2000)
    histograms = np.zeros((50, config.n_cells), complex)
    for start, width in zip(config.starts, config.widths):
        np.add.at(
            histograms, (nodes, start + rng.integers(width, size=2000)), row_stats
        )
    single_batch_splits = config.best_splits(0, 6, histograms)
    monkeypatch.setattr(growing, "_WEIGHED_CELLS", 3 * config.n_cells)
    assert (
        config.best_splits(0, 6, histograms).tobytes() == single_batch_splits.tobytes()
    )
