"""Train and persist models on past seasons, then run batch inference on the drives of later seasons."""

import json
import uuid
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintwise import rules
from stintwise.jobs.predict import (
    FEATURES,
    OUTCOME_FOREST,
    PODIUM,
    POINTS,
    Task,
    build_modelling_table,
)
from stintwise.models.estimators import (
    Classifier,
    ForestSpec,
    Regressor,
    fit_forest_classifier,
    fit_forest_regressor,
    fit_linear,
    fit_logistic,
    with_scores,
)
from stintwise.operators.columns import select_existing
from stintwise.session import map_concurrently
from stintwise.sources.files import exists, join_path, publish_text, read_text
from stintwise.sources.schemas import ANALYSIS
from stintwise.sources.tables import SourceError, require_columns

_INDEX_FILE = "models.json"
_POINTS_MODELS = ("linear_points", "forest_points")
_PODIUM_MODELS = ("logistic_podium", "forest_podium")


def get_latest_season(analysis: DataFrame) -> int | None:
    """Return the latest season in the table, or None if there is none."""
    return analysis.agg(F.max("season")).first()[0]


def train_models(
    analysis: DataFrame,
    folder: str,
    new_season: int | None,
    forest: ForestSpec = OUTCOME_FOREST,
) -> None:
    """Fit and save both points regressors and both podium classifiers, using all rows before ``new_season``.

    The classifiers are skipped unless both classes occur, and all models are skipped if there are no training rows.
    The index file is written last, so an interrupted run can be retried and a completed one is never overwritten.
    """
    spark = analysis.sparkSession
    require_columns(
        analysis, ANALYSIS.name, (*rules.DRIVE_NAME_COLUMNS, POINTS, PODIUM)
    )
    if exists(spark, join_path(folder, _INDEX_FILE)):
        raise FileExistsError(
            f"{folder} holds trained models already; choose a new folder"
        )
    is_past_season = F.col("season") < F.lit(new_season)
    train_df = build_modelling_table(analysis.filter(is_past_season)).withColumn(
        "is_test", F.lit(False)
    )
    points_train, podium_train = map_concurrently(
        spark,
        lambda target: Task.from_split(
            train_df.dropna(subset=[target]), target
        ).training,
        [POINTS, PODIUM],
    )
    trainers = {}
    if points_train.can_regress:
        trainers |= zip(
            _POINTS_MODELS,
            [
                partial(fit_linear, points_train),
                partial(fit_forest_regressor, points_train, forest),
            ],
        )
    if podium_train.can_classify:
        trainers |= zip(
            _PODIUM_MODELS,
            [
                partial(fit_logistic, podium_train),
                partial(fit_forest_classifier, podium_train, forest),
            ],
        )
    model_paths = {name: f"{name}-{uuid.uuid4().hex}" for name in trainers}
    map_concurrently(
        spark,
        lambda name: trainers[name]().save(spark, join_path(folder, model_paths[name])),
        trainers,
    )
    publish_text(
        spark,
        join_path(folder, _INDEX_FILE),
        json.dumps({"new_season": new_season, "models": model_paths}),
    )


def forecast_drives(analysis: DataFrame, folder: str) -> DataFrame:
    """Return the row count, mean points and each saved model's mean prediction per drive, from ``new_season`` onward.

    Predictions are null for a model that could not be trained. The result is empty if no model was trained.
    """
    spark = analysis.sparkSession
    if not exists(spark, join_path(folder, _INDEX_FILE)):
        raise SourceError(f"{folder} holds no trained models")
    index = json.loads(read_text(spark, join_path(folder, _INDEX_FILE)))
    model_paths = index["models"]

    def load_model(name: str) -> Regressor | Classifier:
        return (Regressor if name in _POINTS_MODELS else Classifier).load(
            spark, join_path(folder, model_paths[name])
        )

    prediction_columns = (*_POINTS_MODELS, *_PODIUM_MODELS)
    df = analysis.filter(
        (F.col("season") >= F.lit(index["new_season"])) & F.lit(bool(model_paths))
    )
    df = select_existing(
        df, dict.fromkeys([*rules.DRIVE_NAME_COLUMNS, POINTS, *FEATURES])
    )
    models = dict(zip(model_paths, map_concurrently(spark, load_model, model_paths)))
    for model_names in (_POINTS_MODELS, _PODIUM_MODELS):
        df = with_scores(
            df, {name: models[name] for name in model_names if name in models}
        )
    df = df.withColumns(
        {
            name: F.lit(None).cast("double")
            for name in prediction_columns
            if name not in models
        }
    )
    mean_exprs = [F.avg(name).alias(name) for name in (POINTS, *prediction_columns)]
    return df.groupBy(*rules.DRIVE_NAME_COLUMNS).agg(
        F.count("*").alias("n_rows"), *mean_exprs
    )
