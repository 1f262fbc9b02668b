import pytest
from pyspark.sql import functions as F

from stintwise import rules
from stintwise.jobs import predict
from stintwise.jobs.forecast import forecast_drives, get_latest_season, train_models
from stintwise.models.estimators import ForestSpec, fit_forest_regressor
from stintwise.sources.tables import SourceError
from tests.helpers import assert_tables_equal

SMALL_FOREST = ForestSpec(trees=10)


def test_saved_models_match_models_trained_without_holdout_season(analysis, tmp_path):
    season = get_latest_season(analysis)
    history_df = analysis.where(F.col("season") < season)
    holdout_df = analysis.where(F.col("season") == season)
    corrupted_df = history_df.unionByName(
        holdout_df.withColumn("race_points", F.lit(999.0))
    )
    train_models(corrupted_df, str(tmp_path), season, SMALL_FOREST)
    forecasts = forecast_drives(analysis, str(tmp_path)).toArrow()

    train_df = predict.build_modelling_table(history_df).withColumn(
        "is_test", F.lit(False)
    )
    predictions_df = fit_forest_regressor(
        predict.Task.from_split(train_df, predict.POINTS).training, SMALL_FOREST
    ).predict(holdout_df)
    expected_df = predictions_df.groupBy(*rules.DRIVE_NAME_COLUMNS).agg(
        F.count("*").alias("n_rows"),
        F.avg("race_points").alias("race_points"),
        F.avg("prediction").alias("forest_points"),
    )
    assert_tables_equal(forecasts.select(expected_df.columns), expected_df.toArrow())

    forecasts_pdf = forecasts.to_pandas()
    assert (
        forecasts_pdf[["logistic_podium", "forest_podium"]].stack().between(0, 1).all()
    )
    for forecast_col in (
        "linear_points",
        "forest_points",
        "logistic_podium",
        "forest_podium",
    ):
        assert forecasts_pdf[forecast_col].corr(forecasts_pdf.race_points) > 0.3
    with pytest.raises(FileExistsError):
        train_models(analysis, str(tmp_path), season, SMALL_FOREST)


def test_forecasts_only_points_when_data_has_no_podiums(analysis, tmp_path):
    no_podium_df = analysis.where("is_podium = 0").select(
        *rules.DRIVE_NAME_COLUMNS, "race_points", "is_podium", "grid_position"
    )
    train_models(
        no_podium_df, str(tmp_path), get_latest_season(no_podium_df), SMALL_FOREST
    )
    counts_df = forecast_drives(no_podium_df, str(tmp_path)).selectExpr(
        "count(*)", "count(forest_points)", "count(forest_podium)"
    )
    n_drives, n_points, n_podiums = counts_df.first()
    assert n_drives == n_points > 0 == n_podiums


def test_single_season_produces_no_forecast(analysis, tmp_path):
    single_season_df = analysis.where("season = 2020")
    with pytest.raises(SourceError, match="no trained models"):
        forecast_drives(single_season_df, str(tmp_path))
    train_models(single_season_df, str(tmp_path), get_latest_season(single_season_df))
    assert forecast_drives(single_season_df, str(tmp_path)).isEmpty()
