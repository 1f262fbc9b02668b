"""Random forest subforests, represented both as MLlib models and as node tables.

Each representation is derived lazily from the other through MLlib's on-disk model format. The number of nodes is
bounded by the forest's hyperparameters, regardless of the data size.
"""

import json
import uuid
from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from stintwise.session import create_literal_df
from stintwise.sources.files import join_path
from stintwise.sources.scratch import temporary_folder

_STORED_NODE_TYPE = """struct<id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint,
    gain: double, leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"""

Nodes = dict[str, np.ndarray]
ForestModel = RandomForestRegressionModel | RandomForestClassificationModel


class _LazyTreesMixin:
    """Avoids eagerly creating a Python wrapper for each tree of a model.

    PySpark 4.1 discovers a new model's params by reading every attribute that is not a plain property. That
    includes the cached ``trees``, so it wraps all of them, which takes seconds for 400 trees.
    """

    @property
    def trees(self) -> list:
        """The trees of the forest."""
        return super().trees


class _RegressionModel(_LazyTreesMixin, RandomForestRegressionModel):
    pass


class _ClassificationModel(_LazyTreesMixin, RandomForestClassificationModel):
    pass


class ForestRegressor(RandomForestRegressor):
    """``RandomForestRegressor`` whose model wraps its trees lazily."""

    def _create_model(self, java_model: JavaObject) -> RandomForestRegressionModel:
        return _RegressionModel(java_model)


class ForestClassifier(RandomForestClassifier):
    """``RandomForestClassifier`` whose model wraps its trees lazily."""

    def _create_model(self, java_model: JavaObject) -> RandomForestClassificationModel:
        return _ClassificationModel(java_model)


def _read_nodes(spark: SparkSession, path: str) -> Nodes:
    stored_df = spark.read.schema(f"treeID int, nodeData {_STORED_NODE_TYPE}").parquet(
        join_path(path, "data")
    )
    table = (
        stored_df.select("treeID", "nodeData.*")
        .selectExpr(
            "treeID",
            "id",
            "prediction",
            "impurityStats[0] AS stat0",
            "impurityStats[1] AS stat1",
            "gain",
            "leftChild",
            "rightChild",
            "split.featureIndex AS position",
            "get(split.leftCategoriesOrThreshold, 0) AS threshold",
        )
        .toArrow()
    )
    table = table.sort_by([("treeID", "ascending"), ("id", "ascending")])
    return {name: table[name].to_numpy() for name in table.column_names}


class Subforest:
    """A subset of a forest's trees, available as an MLlib ``model`` and as a ``nodes`` table.

    Each tree's nodes are sorted by ``id``, starting from 0 at the root. For a classifier, ``stat0`` and ``stat1`` are
    the weighted counts of the two classes; for a regressor, they are the row count and the label sum.
    """

    model: ForestModel
    nodes: Nodes

    def __init__(self, spark: SparkSession, is_classifier: bool) -> None:
        self.spark = spark
        self.is_classifier = is_classifier

    @property
    def model_class(self) -> type[ForestModel]:
        return (
            RandomForestClassificationModel
            if self.is_classifier
            else RandomForestRegressionModel
        )

    @property
    def n_trees(self) -> int:
        return int(self.nodes["treeID"][-1]) + 1

    @property
    def trees(self) -> list:
        """The trees as MLlib models."""
        return self.model.trees

    def importances(self, n_features: int) -> np.ndarray:
        """Return each feature's share of a tree's total impurity reduction, averaged over the trees."""
        nodes = {
            name: column[self.nodes["leftChild"] >= 0]
            for name, column in self.nodes.items()
        }
        gains = nodes["gain"] * (nodes["stat0"] + nodes["stat1"] * self.is_classifier)
        scores = np.bincount(
            nodes["position"],
            gains / np.bincount(nodes["treeID"], gains)[nodes["treeID"]],
            n_features,
        )
        return scores / (scores.sum() or 1.0)

    def save(self, path: str) -> None:
        """Save the subforest to a new directory in MLlib's model format."""
        self.model.save(path)


class FittedSubforest(Subforest):
    """A subforest fitted by MLlib."""

    def __init__(self, spark: SparkSession, model: ForestModel) -> None:
        super().__init__(spark, isinstance(model, RandomForestClassificationModel))
        self.model = model

    @property
    def n_trees(self) -> int:
        return self.model.getNumTrees

    def importances(self, n_features: int) -> np.ndarray:
        return self.model.featureImportances.toArray()

    @cached_property
    def nodes(self) -> Nodes:
        with temporary_folder(self.spark) as path:
            self.save(path)
            return _read_nodes(self.spark, path)


class StoredSubforest(Subforest):
    """A subforest loaded from a saved model directory."""

    def __init__(self, spark: SparkSession, is_classifier: bool, path: str) -> None:
        super().__init__(spark, is_classifier)
        self.folder = path
        self.nodes = _read_nodes(spark, path)

    @cached_property
    def model(self) -> ForestModel:
        return self.model_class.load(self.folder)


class GrownSubforest(Subforest):
    """A subforest built from per-tree node tables. Node impurities are unknown and are saved as NaN."""

    def __init__(
        self,
        spark: SparkSession,
        is_classifier: bool,
        trees: Sequence[Nodes],
        n_features: int,
    ) -> None:
        super().__init__(spark, is_classifier)
        self.n_features = n_features
        self.nodes = {
            name: np.concatenate([tree[name] for tree in trees]) for name in trees[0]
        }
        self.nodes["treeID"] = np.cumsum(self.nodes["id"] == 0) - 1

    @cached_property
    def model(self) -> ForestModel:
        with temporary_folder(self.spark) as path:
            self.save(path)
            return self.model_class.load(path)

    def _metadata(self, model_type: str, **params: int) -> str:
        task, impurity = (
            ("classification", "gini")
            if self.is_classifier
            else ("regression", "variance")
        )
        return json.dumps(
            {
                "class": f"org.apache.spark.ml.{task}.{model_type}{task.title()}Model",
                "uid": f"{model_type}_{uuid.uuid4().hex[:12]}",
                "timestamp": 0,
                "sparkVersion": self.spark.version,
                "paramMap": {"impurity": impurity, **params},
                "defaultParamMap": {},
                "numFeatures": self.n_features,
                "numClasses": 2,
                **params,
            }
        )

    def save(self, path: str) -> None:
        stats_sql = (
            "stat0, stat1" if self.is_classifier else "stat0, stat1, double('NaN')"
        )
        node_sql = f"""struct(id, prediction, double('NaN'), array({stats_sql}), rawCount, gain, leftChild, rightChild,
            struct(position, IF(leftChild < 0, array(), array(threshold)), -1))"""
        nodes_df = self.spark.createDataFrame(pa.table(self.nodes)).coalesce(1)
        stored_df = nodes_df.select(
            F.col("treeID").cast("int"),
            F.expr(node_sql).cast(_STORED_NODE_TYPE).alias("nodeData"),
        )
        stored_df.write.parquet(join_path(path, "data"))
        tree_metadata = [
            {
                "treeID": tree_id,
                "metadata": self._metadata("DecisionTree"),
                "weights": 1.0,
            }
            for tree_id in range(self.n_trees)
        ]
        tree_metadata_df = create_literal_df(
            self.spark, tree_metadata, "treeID int, metadata string, weights double"
        )
        tree_metadata_df.write.parquet(join_path(path, "treesMetadata"))
        forest_metadata = [
            {"value": self._metadata("RandomForest", numTrees=self.n_trees)}
        ]
        create_literal_df(self.spark, forest_metadata, "value string").write.text(
            join_path(path, "metadata")
        )
