"""Training and scoring of linear models and random forests."""

import json
import math
import random
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import islice
from typing import Self

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegressionModel, RandomForestRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stintwise import rules
from stintwise.functions.labels import flag
from stintwise.models.features import FeatureSpace
from stintwise.models.forests import (
    FittedSubforest,
    ForestClassifier,
    ForestRegressor,
    Subforest,
    GrownSubforest,
    StoredSubforest,
)
from stintwise.models.growing import (
    TreeGrowthConfig,
    find_bin_edges,
    grow_trees,
    histograms_fit_in_task,
)
from stintwise.models.least_squares import fit_least_squares
from stintwise.models.trees import Trees
from stintwise.session import map_concurrently
from stintwise.sources.files import join_path, publish_text, read_text
from stintwise.sources.scratch import checkpoint

# MLlib builds and shuffles a histogram per tree node for every partition, however small the partition is.
_PARTITION_ROWS = 250_000

# MLlib scans every row for each tree and level, which takes minutes above this row count.
_MAX_MLLIB_FOREST_ROWS = 50_000

_MIN_GROVE_TREES = 25
_MAX_GROVES = 8

# Multiples of this step sum exactly in any order, so ties between equally good splits break deterministically.
_WEIGHT_STEP = 2.0**-22

_LOGISTIC_ITERATIONS = 200
_LOGISTIC_TOLERANCE = 1e-8
_LOGISTIC_TOLERANCE_IN_ROWS = 1e-3

_MODEL_KINDS = {
    "linear": LinearRegressionModel,
    "logistic": LogisticRegressionModel,
    "regression forest": RandomForestRegressionModel,
    "classification forest": RandomForestClassificationModel,
}


@dataclass(frozen=True)
class ForestSpec:
    """Random forest hyperparameters. Each additional level of depth roughly doubles the training time."""

    trees: int = 400
    max_depth: int = 10
    max_bins: int = 32
    seed: int = rules.SEED

    def groves(self) -> list[dict[str, int]]:
        """Return the MLlib parameters for each subforest, with the trees split evenly and a separate seed for each.

        Trees are independent, so subforests can be trained concurrently. This keeps the cores busy without adding
        partitions, each of which would need its own set of histograms.
        """
        n_subforests = min(max(self.trees // _MIN_GROVE_TREES, 1), _MAX_GROVES)
        # MLlib adds the partition index to the seed, so consecutive seeds would share random streams.
        rng = random.Random(self.seed)
        tree_params = {"maxDepth": self.max_depth, "maxBins": self.max_bins}
        return [
            tree_params
            | {
                "numTrees": len(range(i, self.trees, n_subforests)),
                "seed": rng.getrandbits(62),
            }
            for i in range(n_subforests)
        ]


def _repartition_deterministically(
    examples: DataFrame, key: str, n_rows: int
) -> DataFrame:
    """Repartition and sort training rows so that the layout depends only on their key, content and count.

    MLlib draws its bootstrap samples per partition, so this makes the same rows produce the same forest on
    any cluster. Sorting also speeds up training, because adjacent similar rows traverse the same tree nodes.
    """
    return examples.repartition(
        math.ceil(n_rows / _PARTITION_ROWS), key
    ).sortWithinPartitions("values", "label")


@dataclass(frozen=True)
class TrainingSet:
    """Training rows (``values`` and ``label``), checkpointed in a deterministic layout for reuse across models."""

    space: FeatureSpace
    examples: DataFrame
    n_rows: int
    n_positive: int
    mid_range: float

    @classmethod
    def build(
        cls,
        train: DataFrame,
        key: str,
        target: str,
        numeric: Sequence[str],
        categorical: Sequence[str] = (),
    ) -> "TrainingSet":
        """Fit the feature space, then encode and checkpoint the rows. ``key`` must be a unique integer column."""
        label = F.col(target).cast("double")
        mid_range = F.zeroifnull(F.min(label) / 2 + F.max(label) / 2)
        n_rows, n_positive, mid_range = train.agg(
            F.count("*"), F.count_if(label == 1), mid_range
        ).first()
        space = FeatureSpace.fit(train, numeric, categorical, known_rows=n_rows)
        encoded = space.with_values(train).select(key, "values", label.alias("label"))
        examples = (
            checkpoint(_repartition_deterministically(encoded, key, n_rows).drop(key))
            if space.size
            else encoded
        )
        return cls(space, examples, n_rows, n_positive, mid_range)

    @cached_property
    def rows(self) -> DataFrame:
        """The examples in MLlib's input format, with ``features`` and ``label`` columns."""
        return self.space.expand(self.examples)

    @property
    def can_regress(self) -> bool:
        """Whether there are rows and features to train on."""
        return self.space.size > 0

    @property
    def can_classify(self) -> bool:
        """Whether there are rows and features to train on, and the binary target contains both classes."""
        return self.can_regress and 0 < self.n_positive < self.n_rows

    @property
    def class_weights(self) -> tuple[float, float]:
        """The balanced class weights for labels 0 and 1."""
        negative_weight, positive_weight = (
            round(self.n_rows / 2 / class_size / _WEIGHT_STEP) * _WEIGHT_STEP
            for class_size in (self.n_rows - self.n_positive, self.n_positive)
        )
        return negative_weight, positive_weight

    def balanced(self) -> DataFrame:
        """Return the rows with their class weight in a ``weight`` column."""
        negative_weight, positive_weight = self.class_weights
        return self.rows.withColumn(
            "weight",
            F.when(F.col("label") == 1, positive_weight).otherwise(negative_weight),
        )


def clipped_weighted_mean(scores: list[Column], weights: Sequence[float]) -> Column:
    """Return the weighted mean of the scores, clipped to their range to guard against rounding error."""
    mean = sum(score * weight for score, weight in zip(scores, weights))
    return F.least(
        F.greatest(mean, F.array_min(F.array(scores))), F.array_max(F.array(scores))
    )


@dataclass(frozen=True)
class FittedModel(ABC):
    """Submodels whose scores are averaged, with their feature space and the ``offset`` subtracted from the labels.

    ``parts`` holds either a single linear model or the subforests of a forest.
    """

    space: FeatureSpace
    parts: list[Model] | list[Subforest]
    offset: float = 0.0

    @property
    def is_forest(self) -> bool:
        return isinstance(self.parts[0], Subforest)

    @property
    def shares(self) -> list[float]:
        """The weight of each submodel in the mean score."""
        sizes = [part.n_trees if self.is_forest else 1 for part in self.parts]
        return [size / sum(sizes) for size in sizes]

    @property
    def mllib_parts(self) -> list[Model]:
        """The submodels as MLlib models."""
        if not self.is_forest:
            return self.parts
        return map_concurrently(
            self.parts[0].spark, lambda subforest: subforest.model, self.parts
        )

    @abstractmethod
    def _score_of_part(self) -> Column:
        """Return an expression that computes a submodel's score from its output columns."""

    @cached_property
    def _trees(self) -> Trees:
        return Trees.of(self.parts[0].spark, self)

    def score_values(self, rows: DataFrame, name: str) -> DataFrame:
        """Add the weighted mean of the subforest scores to rows with an encoded ``values`` column. Forests only."""
        scores = [F.get("_scores", i) for i in range(len(self.parts))]
        scored = rows.withColumn("_scores", self._trees.scores_of_groves())
        return scored.withColumn(name, clipped_weighted_mean(scores, self.shares)).drop(
            "_scores"
        )

    def score_vectors(self, df: DataFrame, name: str) -> DataFrame:
        """Add the weighted mean of the submodel scores to rows with a ``features`` vector column."""
        scored, scores = df, []
        for i, part in enumerate(self.mllib_parts):
            scored = part.transform(scored).select(
                *scored.columns, self._score_of_part().alias(f"_score{i}")
            )
            scores.append(F.col(f"_score{i}"))
        return scored.select(
            *df.columns, clipped_weighted_mean(scores, self.shares).alias(name)
        )

    def importances(self) -> defaultdict[str, float]:
        """Return a forest's normalised impurity-based feature importances, summed over each feature's one-hot slots."""
        gains = sum(
            part.importances(self.space.size) * weight
            for part, weight in zip(self.parts, self.shares)
        )
        normalised = iter((gains / (gains.sum() or 1.0)).tolist())
        return defaultdict(
            float,
            {
                column: sum(islice(normalised, width))
                for column, width in self.space.widths.items()
            },
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a new folder, along with its imputation values, scaling and category encodings."""
        self.space.save(folder)
        parts_by_name = {f"part-{i}": part for i, part in enumerate(self.parts)}
        map_concurrently(
            spark,
            lambda name: parts_by_name[name].save(join_path(folder, name)),
            parts_by_name,
        )
        part_class = (
            self.parts[0].model_class if self.is_forest else type(self.parts[0])
        )
        kind = next(
            name
            for name, model_class in _MODEL_KINDS.items()
            if issubclass(part_class, model_class)
        )
        metadata = {"kind": kind, "parts": list(parts_by_name), "offset": self.offset}
        publish_text(spark, join_path(folder, "model.json"), json.dumps(metadata))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a model written by ``save``."""
        metadata = json.loads(read_text(spark, join_path(folder, "model.json")))
        paths = [join_path(folder, name) for name in metadata["parts"]]
        model_class = _MODEL_KINDS[metadata["kind"]]
        load_subforest = partial(
            StoredSubforest, spark, model_class is RandomForestClassificationModel
        )
        parts = map_concurrently(
            spark,
            load_subforest if metadata["kind"].endswith("forest") else model_class.load,
            paths,
        )
        return cls(FeatureSpace.load(spark, folder), parts, metadata["offset"])


def with_scores(df: DataFrame, models: Mapping[str, FittedModel]) -> DataFrame:
    """Add each model's predicted value or probability as a column named after its key in ``models``.

    The models must be fitted on the same training set, because the rows are encoded once for all of them.
    """
    if not models:
        return df
    space, *other_spaces = (model.space for model in models.values())
    feature_params = (space.scales, space.vocabulary.categories)
    if any(
        (other.scales, other.vocabulary.categories) != feature_params
        for other in other_spaces
    ):
        raise ValueError(f"The models {', '.join(models)} do not share their features")
    scored = space.with_values(df)
    models_by_column = {f"_mean{i}": model for i, model in enumerate(models.values())}
    for name, model in models_by_column.items():
        if model.is_forest:
            scored = model.score_values(scored, name)
    if linear_columns := [
        name for name, model in models_by_column.items() if not model.is_forest
    ]:
        scored = space.expand(scored)
    for name in linear_columns:
        scored = models_by_column[name].score_vectors(scored, name)
    return scored.select(
        *df.columns, *[F.col(f"_mean{i}").alias(name) for i, name in enumerate(models)]
    )


class Regressor(FittedModel):
    """A fitted regression model."""

    def _score_of_part(self) -> Column:
        return F.col("prediction") + self.offset

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the predicted value as ``prediction``."""
        return with_scores(df, {"prediction": self})


class Classifier(FittedModel):
    """A fitted binary classifier for 0/1 labels."""

    def _score_of_part(self) -> Column:
        return F.get(vector_to_array(F.col("probability")), 1)

    def predict(self, df: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add the positive-class ``probability``, and a ``prediction`` of 1 where it is at least ``threshold``."""
        scored = with_scores(df, {"probability": self})
        return scored.withColumn("prediction", flag(F.col("probability") >= threshold))


def fit_linear(training: TrainingSet) -> Regressor:
    """Fit a least-squares regression with an intercept, accumulating the normal equations in a single pass."""
    space = training.space
    centred_label = F.col("label") - training.mid_range
    model = fit_least_squares(
        training.examples, space.entries(), space.size, centred_label
    )
    return Regressor(space, [model], training.mid_range)


def fit_logistic(training: TrainingSet) -> Classifier:
    """Fit an L2-regularised logistic regression.

    The objective is the class-balanced sum of log losses plus half the sum of the squared coefficients.
    """
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=1 / training.n_rows,
        standardization=False,
        maxIter=_LOGISTIC_ITERATIONS,
        # A rare category contributes less to the mean loss as the row count grows, so the tolerance must shrink too.
        tol=min(_LOGISTIC_TOLERANCE, _LOGISTIC_TOLERANCE_IN_ROWS / training.n_rows),
    )
    return Classifier(training.space, [estimator.fit(training.balanced())])


def _should_use_mllib(training: TrainingSet, forest: ForestSpec) -> bool:
    """Choose MLlib for small datasets, and for trees so deep or wide that each level must be grown in node batches."""
    n_bins = (
        len(training.space.scales) * forest.max_bins + training.space.vocabulary.size
    )
    return training.n_rows <= _MAX_MLLIB_FOREST_ROWS or not histograms_fit_in_task(
        forest.max_depth, n_bins
    )


def _fit_subforests(
    make_estimator: Callable[..., Estimator], rows: DataFrame, forest: ForestSpec
) -> list[Subforest]:
    spark = rows.sparkSession
    estimators = [make_estimator(**params) for params in forest.groves()]
    return map_concurrently(
        spark, lambda estimator: FittedSubforest(spark, estimator.fit(rows)), estimators
    )


def _grow_subforests(
    training: TrainingSet,
    label: Column,
    forest: ForestSpec,
    class_weights: tuple[float, float] | None = None,
) -> list[Subforest]:
    space = training.space
    examples = training.examples
    subforest_params = forest.groves()
    config = TreeGrowthConfig(
        find_bin_edges(
            examples, training.n_rows, len(space.scales), forest.max_bins, forest.seed
        ),
        [category.size for category in space.vocabulary.categories],
        [
            params["seed"] + tree_index
            for params in subforest_params
            for tree_index in range(params["numTrees"])
        ],
        forest.max_depth,
        class_weights,
    )
    trees = iter(grow_trees(examples.withColumn("label", label), config))
    return [
        GrownSubforest(
            examples.sparkSession,
            bool(class_weights),
            list(islice(trees, params["numTrees"])),
            space.size,
        )
        for params in subforest_params
    ]


def fit_forest_regressor(training: TrainingSet, forest: ForestSpec) -> Regressor:
    """Fit a random forest regressor on bootstrap samples, considering all features at each split.

    With very few rows, MLlib's bootstrap sample can be empty, and the resulting tree predicts 0. Labels are therefore
    centred on their mid-range, so that every tree predicts within the label range.
    """
    centred_label = F.col("label") - training.mid_range
    if _should_use_mllib(training, forest):
        make_estimator = partial(ForestRegressor, featureSubsetStrategy="all")
        subforests = _fit_subforests(
            make_estimator, training.rows.withColumn("label", centred_label), forest
        )
    else:
        subforests = _grow_subforests(training, centred_label, forest)
    return Regressor(training.space, subforests, training.mid_range)


def fit_forest_classifier(training: TrainingSet, forest: ForestSpec) -> Classifier:
    """Fit a class-balanced random forest using Gini impurity and sqrt(n_features) random features per split."""
    if _should_use_mllib(training, forest):
        make_estimator = partial(
            ForestClassifier, featureSubsetStrategy="sqrt", weightCol="weight"
        )
        return Classifier(
            training.space, _fit_subforests(make_estimator, training.balanced(), forest)
        )
    return Classifier(
        training.space,
        _grow_subforests(training, F.col("label"), forest, training.class_weights),
    )
