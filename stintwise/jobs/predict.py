"""Prediction job: train models of race points and podium finishes, and evaluate them on a held-out test set."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintwise import rules
from stintwise.jobs.cleaning import derive_outcome_flags
from stintwise.jobs.stops import filter_valid_stop_laps
from stintwise.models import metrics
from stintwise.models.estimators import (
    Classifier,
    ForestSpec,
    Regressor,
    TrainingSet,
    fit_forest_classifier,
    fit_forest_regressor,
    fit_linear,
    fit_logistic,
)
from stintwise.models.features import FeatureSpace
from stintwise.models.splits import (
    split_stratified,
    split_train_test,
    materialize_with_row_key,
)
from stintwise.operators.columns import existing_columns, select_existing
from stintwise.operators.filters import nullify_non_finite, filter_range
from stintwise.operators.joins import join_null_safe
from stintwise.operators.reshape import stack
from stintwise.session import create_empty_df, create_literal_df, map_concurrently
from stintwise.sources.scratch import checkpoint, materialize
from stintwise.sources.sinks import write_csv_tables
from stintwise.sources.tables import Sources

POINTS, PODIUM = "race_points", "is_podium"
FEATURES = (*rules.NUMERIC_FEATURES, *rules.CATEGORICAL_FEATURES)
OUTCOME_FOREST = ForestSpec(trees=400)
ROW_ID_COLUMNS = (*rules.DRIVE_NAME_COLUMNS, "stop_no", "stint")

_ROW_KEY = "row_key"


@dataclass(frozen=True)
class Task:
    """A prediction task: the target, the rows flagged by ``is_test``, and the training set of non-test rows."""

    target: str
    rows: DataFrame
    training: TrainingSet

    @classmethod
    def from_split(
        cls,
        rows: DataFrame,
        target: str,
        numeric: Sequence[str] = rules.NUMERIC_FEATURES,
    ) -> "Task":
        """Build a task from a train/test split, using the feature columns that are present."""
        train_df = rows.filter(~F.col("is_test"))
        categorical = existing_columns(rows, rules.CATEGORICAL_FEATURES)
        return cls(
            target,
            rows,
            TrainingSet.build(
                train_df, _ROW_KEY, target, existing_columns(rows, numeric), categorical
            ),
        )

    def held_out(
        self,
        fit_functions: Mapping[str, Callable[[TrainingSet], Regressor | Classifier]],
    ) -> DataFrame:
        """Fit the models concurrently and union their test set predictions, identified by a ``model`` column."""
        test_df = self.rows.filter(F.col("is_test"))
        columns_to_drop = [
            name
            for name in test_df.columns
            if name not in (self.target, *rules.DRIVE_NAME_COLUMNS)
        ]

        def fit_and_predict(model_name: str) -> DataFrame:
            return materialize(
                fit_functions[model_name](self.training)
                .predict(test_df)
                .drop(*columns_to_drop)
            )

        return stack(
            dict(
                zip(
                    fit_functions,
                    map_concurrently(
                        self.rows.sparkSession, fit_and_predict, fit_functions
                    ),
                )
            ),
            "model",
        )


@dataclass(frozen=True)
class Comparison:
    """Test metrics per model, ROC curves per classifier, and test set predictions per task."""

    metrics: DataFrame
    roc_curves: DataFrame
    held_out: dict[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def empty(cls, spark: SparkSession) -> "Comparison":
        """Return an empty comparison for a skipped task."""
        return cls(
            create_empty_df(
                spark,
                "task string, model string, metric string, value double, n_train bigint, n_test bigint",
            ),
            create_empty_df(spark, f"model string, {metrics.CURVE_SCHEMA}"),
        )


def _select_model_inputs(
    analysis_df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    return nullify_non_finite(
        select_existing(analysis_df, [*ROW_ID_COLUMNS, POINTS, PODIUM, *features])
    )


def build_modelling_table(
    analysis_df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Materialize the ID, target and feature columns of the analysis table with a deterministic row key."""
    return materialize_with_row_key(
        _select_model_inputs(analysis_df, features), _ROW_KEY
    )


def build_points_task(
    rows: DataFrame,
    split_keys: Sequence[str] = (_ROW_KEY,),
    numeric: Sequence[str] = rules.NUMERIC_FEATURES,
) -> Task:
    """Randomly split the modelling table for points regression. Rows sharing ``split_keys`` go to the same split."""
    return Task.from_split(
        split_train_test(rows.dropna(subset=[POINTS]), split_keys), POINTS, numeric
    )


def build_podium_task(rows: DataFrame) -> Task:
    """Split the modelling table for podium classification, stratified by the target."""
    return Task.from_split(
        split_stratified(rows.dropna(subset=[PODIUM]), [_ROW_KEY], PODIUM), PODIUM
    )


def build_feature_matrix(
    analysis_df: DataFrame, last_training_season: int
) -> DataFrame:
    """Return each row's IDs, targets and ``features``, fitting the preprocessing through ``last_training_season``."""
    rows = materialize(_select_model_inputs(analysis_df))
    train_df = rows.filter(F.col("season") <= last_training_season)
    feature_space = FeatureSpace.fit(
        train_df,
        existing_columns(rows, rules.NUMERIC_FEATURES),
        existing_columns(rows, rules.CATEGORICAL_FEATURES),
    )
    if not feature_space.size:
        return (
            rows.limit(0)
            .withColumn("features", F.array().cast("array<double>"))
            .drop(*FEATURES)
        )
    return (
        feature_space.with_features(rows)
        .withColumn("features", vector_to_array(F.col("features")))
        .drop(*FEATURES)
    )


def predict_points(
    analysis_df: DataFrame, forest: ForestSpec | None = None
) -> DataFrame:
    """Predict race points for train and test rows with linear regression, or a random forest if one is given.

    Returns an empty DataFrame if there is no training data.
    """
    task = build_points_task(build_modelling_table(analysis_df))
    if task.training.can_regress:
        model = (
            fit_forest_regressor(task.training, forest)
            if forest
            else fit_linear(task.training)
        )
        predictions = model.predict(task.rows)
    else:
        predictions = task.rows.limit(0).selectExpr("*", "double(NULL) AS prediction")
    return predictions.drop(PODIUM, _ROW_KEY, *FEATURES)


def predict_podiums(
    analysis_df: DataFrame, forest: ForestSpec | None = None
) -> DataFrame:
    """Predict podiums for train and test rows with logistic regression, or a random forest if one is given.

    Returns an empty DataFrame unless the training data contains both classes.
    """
    task = build_podium_task(build_modelling_table(analysis_df))
    if task.training.can_classify:
        model = (
            fit_forest_classifier(task.training, forest)
            if forest
            else fit_logistic(task.training)
        )
        predictions = model.predict(task.rows)
    else:
        predictions = task.rows.limit(0).selectExpr(
            "*", "double(NULL) AS probability", "int(NULL) AS prediction"
        )
    return predictions.drop(POINTS, _ROW_KEY, *FEATURES)


def _unpivot_metrics(
    task_name: str, task: Task, model_metrics: DataFrame, metric_names: Sequence[str]
) -> DataFrame:
    n_train = F.lit(task.training.n_rows).cast("bigint")
    return model_metrics.unpivot(
        ["model", "n_test"], list(metric_names), "metric", "value"
    ).select(
        F.lit(task_name).alias("task"),
        "model",
        "metric",
        "value",
        n_train.alias("n_train"),
        "n_test",
    )


def compare_regressors(
    rows: DataFrame, forest: ForestSpec = OUTCOME_FOREST
) -> Comparison:
    """Evaluate linear and random forest models of race points on the same test split of the modelling table."""
    empty_comparison = Comparison.empty(rows.sparkSession)
    if (
        POINTS not in rows.columns
        or not (task := build_points_task(rows)).training.can_regress
    ):
        return empty_comparison
    predictions = task.held_out(
        {"linear": fit_linear, "forest": partial(fit_forest_regressor, forest=forest)}
    )
    model_metrics = metrics.regression_metrics(
        predictions, POINTS, "prediction", ["model"]
    ).withColumnRenamed("n_rows", "n_test")
    unpivoted_metrics = _unpivot_metrics(
        "regression", task, model_metrics, metrics.REGRESSION_METRICS
    )
    return replace(
        empty_comparison,
        metrics=unpivoted_metrics,
        held_out={"regression": predictions},
    )


def compare_classifiers(
    rows: DataFrame, forest: ForestSpec = OUTCOME_FOREST
) -> Comparison:
    """Evaluate logistic and random forest podium classifiers on the same test split of the modelling table."""
    if (
        PODIUM not in rows.columns
        or not (task := build_podium_task(rows)).training.can_classify
    ):
        return Comparison.empty(rows.sparkSession)
    predictions = task.held_out(
        {
            "logistic": fit_logistic,
            "forest": partial(fit_forest_classifier, forest=forest),
        }
    )
    roc = metrics.Roc(predictions, PODIUM, "probability", ["model"])
    model_metrics = (
        metrics.classification_metrics(predictions, PODIUM, "prediction", ["model"])
        .join(roc.area(), "model")
        .withColumn("n_test", F.col("n_positive") + F.col("n_negative"))
    )
    metric_names = [*metrics.CLASSIFICATION_METRICS, "roc_auc"]
    return Comparison(
        _unpivot_metrics("classification", task, model_metrics, metric_names),
        roc.curve(),
        {"classification": predictions},
    )


def compare_models(
    analysis_df: DataFrame, forest: ForestSpec = OUTCOME_FOREST
) -> Comparison:
    """Train two points regressors and two podium classifiers, and evaluate each on its task's test set.

    A task is skipped if it has no target column, no features, no training rows or no test rows.
    """
    rows = build_modelling_table(analysis_df)
    regression, classification = map_concurrently(
        rows.sparkSession,
        lambda compare: compare(rows, forest),
        [compare_regressors, compare_classifiers],
    )
    all_metrics = checkpoint(regression.metrics.unionByName(classification.metrics))
    return Comparison(
        all_metrics,
        classification.roc_curves,
        regression.held_out | classification.held_out,
    )


def run_predict(
    analysis_df: DataFrame, output_folder: str, forest: ForestSpec = OUTCOME_FOREST
) -> Comparison:
    """Compare the four models and write their metrics and ROC curves as CSV."""
    comparison = compare_models(analysis_df, forest)
    tables = {"model_metrics": comparison.metrics, "roc_curves": comparison.roc_curves}
    write_csv_tables(analysis_df.sparkSession, tables, output_folder)
    return comparison


def rank_feature_importances(
    analysis_df: DataFrame, forest: ForestSpec = OUTCOME_FOREST
) -> DataFrame:
    """Rank features by importance (share of squared error reduction) in the random forest model of race points."""
    training_set = build_points_task(build_modelling_table(analysis_df)).training
    ranking = []
    if training_set.can_regress:
        importances = fit_forest_regressor(training_set, forest).importances()
        ranking = [
            {"feature": feature, "importance": importances[feature], "place": rank}
            for rank, feature in enumerate(
                sorted(FEATURES, key=lambda name: (-importances[name], name)), 1
            )
        ]
    return create_literal_df(
        analysis_df.sparkSession,
        ranking,
        "feature string, importance double, place int",
    )


def check_leakage(
    analysis_df: DataFrame, forest: ForestSpec = OUTCOME_FOREST
) -> DataFrame:
    """Evaluate the random forest model of race points on a row-level split and on a split grouped by drive.

    All rows of a drive share the same outcome, so a row-level split leaks test targets into the training set.
    """
    rows = build_modelling_table(analysis_df)
    keys_by_unit = {"row": [_ROW_KEY], "drive": rules.DRIVE_NAME_COLUMNS}

    def evaluate_split(split_keys: Sequence[str]) -> DataFrame:
        task = build_points_task(rows, split_keys)
        if task.training.can_regress:
            predictions = task.held_out(
                {"forest": partial(fit_forest_regressor, forest=forest)}
            )
        else:
            predictions = create_empty_df(
                rows.sparkSession, f"{POINTS} double, prediction double"
            )
        is_test = F.col("is_test")
        counts_per_drive = task.rows.groupBy(*rules.DRIVE_NAME_COLUMNS).agg(
            F.count_if(~is_test).alias("train"), F.count_if(is_test).alias("test")
        )
        split_sizes = counts_per_drive.agg(
            F.zeroifnull(F.sum("train")).alias("n_train"),
            F.zeroifnull(F.sum("test")).alias("n_test"),
            F.count("*").alias("n_drives"),
            F.count_if(F.least("train", "test") > 0).alias("n_shared_drives"),
        )
        return join_null_safe(
            split_sizes,
            metrics.regression_metrics(predictions, POINTS, "prediction").select(
                "rmse", "r2"
            ),
            [],
        )

    return stack(
        dict(
            zip(
                keys_by_unit,
                map_concurrently(
                    rows.sparkSession, evaluate_split, keys_by_unit.values()
                ),
            )
        ),
        "split_unit",
    )


def compute_podium_coefficients(sources: Sources) -> DataFrame:
    """Fit a logistic regression of podiums on grid position, number of stops and first pit lap across all teams.

    Each returned feature coefficient is the change in log odds per standard deviation of that feature.
    """
    drives = (
        filter_valid_stop_laps(sources["pit_stops"])
        .groupBy(*rules.DRIVE_ID_COLUMNS)
        .agg(
            F.max("stop_no").alias("num_stops"), F.min("pit_lap").alias("first_pit_lap")
        )
    )
    valid_results = filter_range(
        derive_outcome_flags(sources["race_results"]),
        {"grid": rules.GRID_POSITION_RANGE},
    )
    features = ["grid", "num_stops", "first_pit_lap"]
    train_df = materialize(
        join_null_safe(valid_results, drives, rules.DRIVE_ID_COLUMNS, "inner").select(
            "result_id", PODIUM, *features
        )
    )
    training_set = TrainingSet.build(train_df, "result_id", PODIUM, features)
    coefficients = []
    if training_set.can_classify:
        (model,) = fit_logistic(training_set).parts
        coefficients = [
            {"term": term, "coefficient": float(value), "n_rows": training_set.n_rows}
            for term, value in zip(
                ["intercept", *features],
                [model.intercept, *model.coefficients.toArray()],
            )
        ]
    return create_literal_df(
        train_df.sparkSession,
        coefficients,
        "term string, coefficient double, n_rows bigint",
    )
