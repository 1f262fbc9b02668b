"""Queries for feature preprocessing, model training and model evaluation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintwise import rules
from stintwise.functions.labels import flag
from stintwise.functions.racing import is_podium
from stintwise.jobs import drift, forecast, predict, validation
from stintwise.jobs.cleaning import derive_outcome_flags
from stintwise.jobs.prepare import all_teams_table, analysis_table
from stintwise.models import features, metrics, splits
from stintwise.operators.columns import select_existing
from stintwise.operators.filters import nullify_non_finite, filter_range
from stintwise.operators.reshape import melt
from stintwise.sources.schemas import PIT_STOPS, RACE_RESULTS, TELEMETRY
from stintwise.sources.scratch import frees_scratch, materialize, new_scratch_path
from stintwise.sources.tables import load_race_sources, load_table, load_tables

LAST_TRAINING_SEASON = 2022
SCALED_MEASUREMENTS = (
    "stint_length",
    "air_temp_c",
    "track_temp_c",
    "humidity_pct",
    "wind_speed_kmh",
    "avg_pit_stop_time",
)
PODIUM_SCORES = ("driver_aggression_score", "fast_lap_attempts")


def _load_flagged_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    return derive_outcome_flags(load_table(spark, sf_dir, RACE_RESULTS))


def _load_flagged_stints(spark: SparkSession, sf_dir: str) -> DataFrame:
    return load_table(spark, sf_dir, TELEMETRY).withColumn(
        "is_podium", is_podium("finish_position")
    )


def _filter_training_seasons(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("season") <= LAST_TRAINING_SEASON)


@frees_scratch
def train_test_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign a reproducible random 20% of the results with finite, non-null points to the test set."""
    results_df = nullify_non_finite(load_table(spark, sf_dir, RACE_RESULTS)).dropna(
        subset=["race_points"]
    )
    return splits.split_train_test(results_df.select("result_id"), ["result_id"])


@frees_scratch
def stratified_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign exactly 20% of each class (podium and non-podium results) to the test set."""
    results_df = _load_flagged_results(spark, sf_dir).select("result_id", "is_podium")
    return splits.split_stratified(results_df, ["result_id"], "is_podium")


@frees_scratch
def balanced_class_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a sample weight for each result that balances the podium and non-podium classes."""
    return splits.with_balanced_weights(
        _load_flagged_results(spark, sf_dir).select("result_id", "is_podium"),
        "is_podium",
    )


@frees_scratch
def fit_numeric_scaler(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute and standardise each stint row's measurements using statistics from the training seasons."""
    stints_df = load_table(spark, sf_dir, TELEMETRY).select(
        *rules.STINT_NAME_COLUMNS, *SCALED_MEASUREMENTS
    )
    return features.standardize(
        stints_df, _filter_training_seasons(stints_df), SCALED_MEASUREMENTS
    )


@frees_scratch
def fit_category_encoder(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each stint row's one-hot indices for tyre compound and country, fitted on the training seasons."""
    slot_columns = {"tire_compound": "compound_slot", "country": "country_slot"}
    stints_df = load_table(spark, sf_dir, TELEMETRY).select(
        *rules.STINT_NAME_COLUMNS, *slot_columns
    )
    return features.one_hot_slots(
        stints_df, _filter_training_seasons(stints_df), slot_columns
    ).drop(*slot_columns)


@frees_scratch
def model_feature_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build feature vectors from the analysis table, with preprocessing fitted on the training seasons."""
    return predict.build_feature_matrix(
        analysis_table(spark, sf_dir), LAST_TRAINING_SEASON
    )


@frees_scratch
def regression_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute regression metrics per team, using grid position as the predicted finish position."""
    starters_df = filter_range(
        _load_flagged_results(spark, sf_dir), {"grid": rules.GRID_POSITION_RANGE}
    )
    return metrics.regression_metrics(
        starters_df, "finish_position", "grid", by=["constructor_id"]
    )


@frees_scratch
def classification_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute classification metrics per team, treating a top-three start as a predicted podium."""
    is_top_three_start = flag(F.col("grid").between(1, rules.MAX_PODIUM_POSITION))
    results_df = _load_flagged_results(spark, sf_dir).withColumn(
        "front_start", is_top_three_start
    )
    return metrics.classification_metrics(
        results_df, "is_podium", "front_start", by=["constructor_id"]
    )


@frees_scratch
def roc_auc_by_season(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the ROC AUC per season of the vendor's aggression score as a podium predictor."""
    stints_df = _load_flagged_stints(spark, sf_dir).dropna(subset=["season"])
    return metrics.roc_auc(
        stints_df, "is_podium", "driver_aggression_score", by=["season"]
    )


@frees_scratch
def roc_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the full ROC curves of two vendor scores as podium predictors."""
    scores_df = melt(
        _load_flagged_stints(spark, sf_dir),
        ["is_podium"],
        PODIUM_SCORES,
        "scorer",
        "score",
    )
    return metrics.roc_curve(scores_df, "is_podium", "score", by=["scorer"])


@frees_scratch
def linear_points_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict points for each analysis row with least-squares linear regression."""
    return predict.predict_points(analysis_table(spark, sf_dir))


@frees_scratch
def forest_points_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict points for each analysis row with a 400-tree random forest."""
    return predict.predict_points(analysis_table(spark, sf_dir), predict.OUTCOME_FOREST)


@frees_scratch
def logistic_podium_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each analysis row's podium probability with class-balanced logistic regression."""
    return predict.predict_podiums(analysis_table(spark, sf_dir))


@frees_scratch
def forest_podium_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each analysis row's podium probability with a class-balanced 400-tree random forest."""
    return predict.predict_podiums(
        analysis_table(spark, sf_dir), predict.OUTCOME_FOREST
    )


@frees_scratch
def compare_outcome_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the test-set metrics of all four models, and write the metrics and ROC curves to CSV."""
    return predict.run_predict(
        analysis_table(spark, sf_dir), new_scratch_path(spark)
    ).metrics


@frees_scratch
def top_points_predictors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the 18 features by their importance in the random forest points model."""
    return predict.rank_feature_importances(analysis_table(spark, sf_dir))


@frees_scratch
def split_leakage_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure leakage in the random forest points model by comparing a row-level split with one grouped by drive."""
    return predict.check_leakage(analysis_table(spark, sf_dir))


@frees_scratch
def podium_odds_coefficients(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the effect of grid position and pit timing on podium odds across all teams."""
    return predict.compute_podium_coefficients(
        load_tables(spark, sf_dir, RACE_RESULTS, PIT_STOPS)
    )


@frees_scratch
def podium_roc_curves(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the full ROC curves of both podium classifiers on the test set."""
    return predict.compare_classifiers(
        predict.build_modelling_table(analysis_table(spark, sf_dir))
    ).roc_curves


@frees_scratch
def forecast_new_season(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast points and podium probability per drive in the latest season, using saved models of earlier seasons."""
    analysis_df = materialize(analysis_table(spark, sf_dir))
    model_dir = new_scratch_path(spark)
    forecast.train_models(
        analysis_df, model_dir, forecast.get_latest_season(analysis_df)
    )
    return forecast.forecast_drives(analysis_df, model_dir)


@frees_scratch
def feature_drift_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report feature drift per team and season against a saved preprocessor of the target team's training seasons."""
    all_teams_df = all_teams_table(load_race_sources(spark, sf_dir))
    preprocessor_dir = new_scratch_path(spark)
    features_df = materialize(
        select_existing(all_teams_df, ["team", "season", *predict.FEATURES])
    )
    drift.learn_preprocessing(
        _filter_training_seasons(
            features_df.filter(F.col("team") == rules.TARGET_TEAM)
        ),
        preprocessor_dir,
    )
    return drift.drift_report(features_df, preprocessor_dir, by=["team", "season"])


@frees_scratch
def cross_validate_by_drive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return out-of-fold points predictions for three random forest depths and the best depth, with folds by drive."""
    return validation.cross_validate(analysis_table(spark, sf_dir))


@frees_scratch
def metric_error_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the test-set metrics of all four models with 95% confidence intervals, bootstrapped by drive."""
    return validation.error_bars(predict.compare_models(analysis_table(spark, sf_dir)))
