"""Model validation: cross-validation and bootstrap confidence intervals, both grouped by drive.

Rows from the same drive share an outcome and are not independent, whereas drives are approximately independent.
"""

import math
from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintwise import rules
from stintwise.jobs.predict import (
    OUTCOME_FOREST,
    PODIUM,
    POINTS,
    ROW_ID_COLUMNS,
    Comparison,
    Task,
    build_modelling_table,
)
from stintwise.models.bootstrap import Bootstrap
from stintwise.models.estimators import ForestSpec, fit_forest_regressor
from stintwise.models.splits import assign_folds
from stintwise.models.trees import Trees
from stintwise.operators.columns import existing_columns
from stintwise.operators.joins import join_null_safe
from stintwise.operators.reshape import stack
from stintwise.session import create_empty_df, map_concurrently
from stintwise.sources.schemas import ANALYSIS
from stintwise.sources.scratch import materialize
from stintwise.sources.tables import require_columns

N_FOLDS = 5
DEPTHS = (4, 7, 10)
BY_DRIVE = Bootstrap(unit=rules.DRIVE_NAME_COLUMNS, by="model")

# One forest trains while another is being binned or collected. Higher concurrency would only increase memory use.
_FORESTS_AT_ONCE = 2

_INTERVALS = "task string, model string, metric string, value_low double, value_high double, n_replicates int, n_drives bigint"


def _predict_out_of_fold(
    rows: DataFrame, n_folds: int, depths: Sequence[int], forest: ForestSpec
) -> DataFrame:
    """Add out-of-fold ``predictions`` for each depth, fitting both features and trees on the other folds."""
    spark = rows.sparkSession

    def build_fold_task(fold: int) -> Task:
        return Task.from_split(
            rows.withColumn("is_test", F.col("fold") == fold), POINTS
        )

    def fit_and_predict(task: Task) -> DataFrame:
        trees = Trees.of(
            spark,
            fit_forest_regressor(task.training, replace(forest, max_depth=max(depths))),
        )
        return trees.predict_at_depths(task.rows.filter(F.col("is_test")), depths)

    tasks = map_concurrently(spark, build_fold_task, range(1, n_folds + 1))
    return reduce(
        DataFrame.union,
        map_concurrently(spark, fit_and_predict, tasks, at_once=_FORESTS_AT_ONCE),
    )


def cross_validate(
    analysis: DataFrame,
    n_folds: int = N_FOLDS,
    depths: Sequence[int] = DEPTHS,
    forest: ForestSpec = OUTCOME_FOREST,
) -> DataFrame:
    """Tune the depth of the points forest using k-fold cross-validation grouped by drive.

    Returns one row per input row and ``max_depth``, with its ``fold``, its ``prediction`` and the depth's ``cv_rmse``.
    ``is_best`` marks the depth with the lowest RMSE, preferring the smallest on ties. The result is empty if there are
    fewer drives than folds. Only the deepest forest is trained per fold, since shallower ones are truncations of it.
    """
    require_columns(analysis, ANALYSIS.name, (*rules.DRIVE_NAME_COLUMNS, POINTS))
    depths = sorted(set(depths))
    if n_folds < 2 or not depths or depths[0] < 0:
        raise ValueError(
            "Cross-validation takes at least two folds and one depth, and no negative depth"
        )
    rows = build_modelling_table(analysis).dropna(subset=[POINTS])
    folds = materialize(assign_folds(rows, rules.DRIVE_NAME_COLUMNS, n_folds))
    rows = materialize(join_null_safe(rows, folds, rules.DRIVE_NAME_COLUMNS))
    if folds.count() >= n_folds:
        scored = _predict_out_of_fold(rows, n_folds, depths, forest)
        squared_errors = [
            (F.get("predictions", depth_index) - F.col(POINTS)) ** 2
            for depth_index in range(len(depths))
        ]
        rmses = list(map(math.sqrt, scored.agg(*map(F.avg, squared_errors)).first()))
    else:
        scored = rows.limit(0).withColumn("predictions", F.lit([0.0]))
        rmses = [0.0]

    per_depth = scored.select(
        "*", F.posexplode("predictions").alias("place", "prediction")
    )
    return per_depth.select(
        *existing_columns(rows, ROW_ID_COLUMNS),
        POINTS,
        F.get(F.lit(depths), "place").alias("max_depth"),
        "fold",
        "prediction",
        F.get(F.lit(rmses), "place").alias("cv_rmse"),
        (F.col("place") == rmses.index(min(rmses))).alias("is_best"),
    )


def _compute_confidence_intervals(
    predictions: DataFrame, bootstrap: Bootstrap, level: float
) -> DataFrame:
    if PODIUM in predictions.columns:
        replicate_dfs = [
            bootstrap.classification_metrics(predictions, PODIUM, "prediction"),
            bootstrap.roc_auc(predictions, PODIUM, "probability"),
        ]
    else:
        replicate_dfs = [
            bootstrap.regression_metrics(predictions, POINTS, "prediction")
        ]
    intervals = reduce(
        DataFrame.union, [bootstrap.intervals(df, level) for df in replicate_dfs]
    )
    return intervals.withColumn(
        "n_drives",
        F.lit(predictions.select(*bootstrap.unit).distinct().count()).cast("bigint"),
    )


def error_bars(
    comparison: Comparison, bootstrap: Bootstrap = BY_DRIVE, level: float = 0.95
) -> DataFrame:
    """Return each metric of a comparison with a bootstrap confidence interval from resampling the test set by drive.

    The models and their predictions stay fixed, so the interval reflects test set sampling variance but not training
    variance. ``n_replicates`` counts the bootstrap replicates in which the metric was defined.
    """
    intervals_by_task = {
        task: _compute_confidence_intervals(predictions, bootstrap, level)
        for task, predictions in comparison.held_out.items()
    }
    intervals = (
        stack(intervals_by_task, "task")
        if intervals_by_task
        else create_empty_df(comparison.metrics.sparkSession, _INTERVALS)
    )
    join_keys = ["task", "model", "metric"]
    joined = comparison.metrics.join(intervals, join_keys, "left").fillna(
        {"n_replicates": 0}
    )
    return materialize(
        joined.select(
            *join_keys,
            "value",
            "value_low",
            "value_high",
            "n_test",
            "n_drives",
            "n_replicates",
        )
    )
