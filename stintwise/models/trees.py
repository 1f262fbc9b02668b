"""Array-based random forest inference: batch scoring, split threshold lookup and depth-truncated predictions.

Each task evaluates a whole batch against one tree at a time, so the tree stays in the CPU cache. MLlib evaluates
each row against all trees and incurs a cache miss at nearly every node. The trees share few distinct split conditions,
so each is evaluated once per batch and stored as a bitset, which lets a node route all of its rows at once.
"""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import islice
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stintwise.models.features import FeatureSpace
from stintwise.models.forests import Nodes
from stintwise.session import map_concurrently
from stintwise.sources.scratch import materialize

if TYPE_CHECKING:
    from stintwise.models.estimators import FittedModel

# Pickle this module's functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The cost of bitset traversal doubles with each level, so deeper levels use per-row node lookups.
_UPPER_LEVELS = 10


def _compute_max_depth(nodes: Nodes) -> int:
    depth = 0
    level = nodes["roots"]
    children = nodes["children"].reshape(-1, 2)
    while len(level := children[level[children[level, 0] != level]].ravel()):
        depth += 1
    return depth


def _build_upper_levels(nodes: Nodes) -> Nodes:
    """Build the lookup arrays for bitset traversal of each tree's top levels.

    ``upper`` holds the nodes, padded to a perfect binary tree by repeating leaves. Each level lists all left children
    and then all right children. ``upper_tests`` holds the split condition ID of each node above the last level, and
    ``tested`` maps each ID to a representative node.
    """
    children = nodes["children"].reshape(-1, 2)
    levels = [nodes["roots"][:, None]]
    for _ in range(min(_compute_max_depth(nodes), _UPPER_LEVELS)):
        levels.append(np.hstack([children[levels[-1], 0], children[levels[-1], 1]]))
    upper = np.hstack(levels).astype(np.int32)
    internal = upper[:, : upper.shape[1] // 2]
    _, threshold_ids = np.unique(nodes["low"][internal.ravel()], return_inverse=True)
    split_keys = (
        threshold_ids * (nodes["place"].max() + 1) + nodes["place"][internal.ravel()]
    )
    _, first_indices, split_ids = np.unique(
        split_keys, return_index=True, return_inverse=True
    )
    return {
        "upper": upper,
        "upper_tests": split_ids.reshape(internal.shape).astype(np.int32),
        "tested": internal.ravel()[first_indices],
    }


def _compute_right_bitsets(nodes: Nodes, features: np.ndarray) -> np.ndarray:
    """For each split condition in the upper levels, return a bitset of the rows that go to the right child."""
    columns = features.T.copy()
    bitsets = np.empty((len(nodes["tested"]), (len(features) + 7) // 8), np.uint8)
    for bitset, node in zip(bitsets, nodes["tested"]):
        column = columns[nodes["place"][node]]
        bitset[:] = np.packbits(
            (column > nodes["low"][node]) & (column <= nodes["high"][node])
        )
    return bitsets


def _descend_one_level(
    nodes: Nodes, node_ids: np.ndarray, features: np.ndarray
) -> np.ndarray:
    values = features.take(
        np.arange(0, features.size, features.shape[1]) + nodes["place"].take(node_ids)
    )
    goes_right = (values > nodes["low"].take(node_ids)) & (
        values <= nodes["high"].take(node_ids)
    )
    return nodes["children"].take(2 * node_ids + goes_right)


def _traverse_to_depths(
    nodes: Nodes, depths: Sequence[int], features: np.ndarray
) -> Iterator[list[np.ndarray]]:
    """For each tree, yield the node that each row reaches at each depth. Rows that reach a leaf stay there."""
    right_bitsets = _compute_right_bitsets(nodes, features)
    n_levels = min(nodes["upper_tests"].shape[1].bit_length(), max(depths))
    node_bitsets, path_bits = (
        np.empty((size, right_bitsets.shape[1]), np.uint8)
        for size in (1 << n_levels, n_levels)
    )
    level_views = [
        (
            node_bitsets[: 1 << level],
            node_bitsets[1 << level : 2 << level],
            path_bits[level],
        )
        for level in range(n_levels)
    ]
    bit_weights = (1 << np.arange(n_levels, dtype=np.uint16))[:, None]
    widths = {level: 1 << level for level in (*depths, n_levels) if level <= n_levels}
    for upper, split_ids in zip(nodes["upper"], nodes["upper_tests"]):
        node_bitsets[0] = 0xFF
        right_bitsets.take(
            split_ids[: len(node_bitsets) - 1],
            axis=0,
            out=node_bitsets[1:],
            mode="clip",
        )
        for left, right, went_right in level_views:
            right &= left
            left ^= right
            np.bitwise_or.reduce(right, out=went_right)
        # A row's left/right decisions are the bits of its node's index within the level.
        indices = (
            np.unpackbits(path_bits, axis=1, count=len(features)) * bit_weights
        ).sum(axis=0, dtype=np.uint16)
        nodes_by_depth = {
            level: upper[width - 1 :].take(indices & (width - 1))
            for level, width in widths.items()
        }
        for level in range(n_levels, max(depths)):
            nodes_by_depth[level + 1] = _descend_one_level(
                nodes, nodes_by_depth[level], features
            )
        yield [nodes_by_depth[depth] for depth in depths]


def _score_subforests(nodes: Nodes, depth: int, features: np.ndarray) -> np.ndarray:
    """Return each subforest's mean prediction or class 1 probability, using the same summation order as MLlib."""
    scores = []
    traversals = _traverse_to_depths(nodes, [depth], features)
    for n_trees in nodes["grove_sizes"]:
        leaves = (leaf for (leaf,) in islice(traversals, n_trees))
        if "chances" in nodes:
            votes = sum(nodes["chances"].take(leaf, axis=0) for leaf in leaves)
            scores.append(
                votes[:, 1] / np.where(votes.any(axis=1), votes.sum(axis=1), 1)
            )
        else:
            scores.append(sum(map(nodes["prediction"].take, leaves)) / n_trees)
    return np.array(scores)


def _predict_at_depths(
    nodes: Nodes, depths: Sequence[int], offset: float, features: np.ndarray
) -> np.ndarray:
    """For each depth and row, return the mean prediction of the trees truncated to that depth."""
    shape = (len(depths), len(features))
    total = np.zeros(shape)
    lowest = np.full(shape, np.inf)
    highest = np.full(shape, -np.inf)
    for node_ids in _traverse_to_depths(nodes, depths, features):
        predictions = nodes["prediction"].take(node_ids) + offset
        total += predictions
        np.minimum(lowest, predictions, out=lowest)
        np.maximum(highest, predictions, out=highest)
    return np.clip(total / len(nodes["roots"]), lowest, highest)


def _deduplicate_rows(
    values: pa.Array, n_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix of the batch's distinct rows, and each input row's index into that matrix."""
    matrix = values.flatten().to_numpy().reshape(len(values), n_features)
    _, first_indices, inverse = np.unique(
        matrix.view(f"V{8 * n_features}").ravel(),
        return_index=True,
        return_inverse=True,
    )
    return matrix[first_indices], inverse


def _to_list_array(scores: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(scores.shape[1] + 1) * len(scores), scores.T.ravel()
    )


@dataclass(frozen=True)
class Trees:
    """A forest stored as node arrays. A row goes right if its feature at index ``place`` is in (``low``, ``high``].

    Indices refer to the compact feature vector, so a split on a one-hot slot becomes a check for one category index.
    """

    spark: SparkSession
    space: FeatureSpace
    offset: float
    nodes: Nodes

    @classmethod
    def of(cls, spark: SparkSession, forest: "FittedModel") -> "Trees":
        subforest_nodes = map_concurrently(
            spark, lambda subforest: subforest.nodes, forest.parts
        )
        raw_nodes = {
            name: np.concatenate([arrays[name] for arrays in subforest_nodes])
            for name in subforest_nodes[0]
        }
        widths = np.array(list(forest.space.widths.values()))
        node_index = np.arange(len(raw_nodes["id"]))
        is_leaf = raw_nodes["leftChild"] < 0
        children = [
            np.where(
                is_leaf, node_index, node_index - raw_nodes["id"] + raw_nodes[side]
            )
            for side in ("leftChild", "rightChild")
        ]
        feature_index = np.searchsorted(
            np.cumsum(widths), raw_nodes["position"], side="right"
        )
        category_index = (
            raw_nodes["position"] - (np.cumsum(widths) - widths)[feature_index]
        )
        is_numeric = feature_index < len(forest.space.scales)
        nodes = {
            "roots": np.flatnonzero(raw_nodes["id"] == 0),
            "grove_sizes": np.array([subforest.n_trees for subforest in forest.parts]),
            "children": np.column_stack(children).ravel(),
            "place": feature_index,
            "low": np.where(
                is_leaf,
                np.inf,
                np.where(is_numeric, raw_nodes["threshold"], category_index - 0.5),
            ),
            "high": np.where(is_numeric, np.inf, category_index + 0.5),
            "prediction": raw_nodes["prediction"],
        }
        if forest.parts[0].is_classifier:
            weights = np.column_stack([raw_nodes["stat0"], raw_nodes["stat1"]])
            nodes["chances"] = (
                weights / np.where(weights.any(axis=1), weights.sum(axis=1), 1)[:, None]
            )
        return cls(spark, forest.space, forest.offset, nodes)

    @cached_property
    def _shared(self) -> Broadcast:
        return self.spark.sparkContext.broadcast(
            self.nodes | _build_upper_levels(self.nodes)
        )

    def intervals_of(self, column: str, values: Sequence[float]) -> list[int]:
        """Bin a numeric feature's values by its split thresholds. The forest treats values in one bin identically."""
        for feature_index, scale in enumerate(self.space.scales):
            if scale.column == column:
                thresholds = np.unique(
                    self.nodes["low"][self.nodes["place"] == feature_index]
                )
                return np.searchsorted(
                    thresholds, (np.array(values) - scale.mean) / scale.deviation
                ).tolist()
        return [0] * len(values)

    def scores_of_groves(self) -> Column:
        """Return an array column of each subforest's prediction or class 1 probability for the ``values`` column."""
        broadcast_nodes = self._shared
        depth = _compute_max_depth(self.nodes)
        offset = self.offset
        n_features = len(self.space.widths)

        @F.arrow_udf("array<double>")
        def score(values: pa.Array) -> pa.Array:
            unique_rows, inverse = _deduplicate_rows(values, n_features)
            return _to_list_array(
                _score_subforests(broadcast_nodes.value, depth, unique_rows)[:, inverse]
                + offset
            )

        return score("values")

    def predict_at_depths(self, df: DataFrame, depths: Sequence[int]) -> DataFrame:
        """Add a ``predictions`` array from the regression forest truncated to each depth, and materialize the result.

        A split does not depend on the levels below it, so this matches forests trained with these maximum depths.
        """
        broadcast_nodes = self._shared
        offset = self.offset
        n_features = len(self.space.widths)

        @F.arrow_udf("array<double>")
        def predict(values: pa.Array) -> pa.Array:
            unique_rows, inverse = _deduplicate_rows(values, n_features)
            return _to_list_array(
                _predict_at_depths(broadcast_nodes.value, depths, offset, unique_rows)[
                    :, inverse
                ]
            )

        try:
            scored = self.space.with_values(df).withColumn(
                "predictions", predict("values")
            )
            return materialize(scored.drop("values"))
        finally:
            broadcast_nodes.unpersist()
