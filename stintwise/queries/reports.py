"""Queries for descriptive statistics and reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from stintwise import rules
from stintwise.jobs import outcomes
from stintwise.jobs.cleaning import clean_for_analysis
from stintwise.jobs.describe import Report
from stintwise.jobs.prepare import analysis_table
from stintwise.jobs.stops import compute_stop_time_losses
from stintwise.operators import correlation, statistics
from stintwise.operators.columns import columns_of_type
from stintwise.operators.sketches import approx_distinct, approx_quartiles
from stintwise.sources.schemas import (
    CIRCUITS,
    CONSTRUCTORS,
    DRIVERS,
    PIT_STOPS,
    RACE_RESULTS,
    RACES,
    TELEMETRY,
)
from stintwise.sources.scratch import frees_scratch, materialize, new_scratch_path
from stintwise.sources.tables import load_table, load_tables

CONTINUOUS_MEASUREMENTS = (
    "air_temp_c",
    "track_temp_c",
    "humidity_pct",
    "wind_speed_kmh",
    "avg_pit_stop_time",
    "lap_time_variation",
    "driver_aggression_score",
)


def _load_pit_losses(spark: SparkSession, sf_dir: str) -> DataFrame:
    return materialize(
        compute_stop_time_losses(load_table(spark, sf_dir, PIT_STOPS)).select(
            "stop_loss_seconds"
        )
    )


@frees_scratch
def descriptive_summary_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the target team's five summary tables to CSV and return them as one long-format table."""
    return Report(analysis_table(spark, sf_dir)).write_summary(new_scratch_path(spark))


@frees_scratch
def descriptive_chart_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the target team's eight chart datasets to CSV and return them as one long-format table."""
    return Report(analysis_table(spark, sf_dir)).write_charts(new_scratch_path(spark))


@frees_scratch
def team_key_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the target team's key metrics, best track type, best strategy and worst opening compound."""
    return Report(analysis_table(spark, sf_dir)).key_findings()


@frees_scratch
def team_points_vs_grid(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return scatter plot data of the target team's points vs. grid position, by track type, strategy and tyres."""
    cleaned_df = clean_for_analysis(analysis_table(spark, sf_dir))
    return statistics.scatter_table(
        cleaned_df, ["grid_position", "race_points", *rules.CATEGORICAL_FEATURES]
    )


@frees_scratch
def numeric_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute summary statistics for every numeric telemetry column."""
    return statistics.numeric_summary(load_table(spark, sf_dir, TELEMETRY))


@frees_scratch
def categorical_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute summary statistics for every string telemetry column."""
    return statistics.categorical_summary(load_table(spark, sf_dir, TELEMETRY))


@frees_scratch
def correlation_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute pairwise correlations between all numeric telemetry columns."""
    telemetry_df = load_table(spark, sf_dir, TELEMETRY)
    return correlation.correlation_matrix(
        telemetry_df, columns_of_type(telemetry_df, NumericType)
    )


@frees_scratch
def points_by_strategy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the target team's pit strategies (number of stops) by mean points. This is the study's primary analysis."""
    return outcomes.points_by_strategy(
        load_tables(spark, sf_dir, CONSTRUCTORS, RACE_RESULTS, PIT_STOPS)
    )


@frees_scratch
def points_by_strategy_per_result(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank strategies as in ``points_by_strategy``, counting each result once instead of once per pit stop record."""
    sources = load_tables(spark, sf_dir, CONSTRUCTORS, RACE_RESULTS, PIT_STOPS)
    return outcomes.points_by_strategy(sources, per_result=True).withColumnRenamed(
        "n_rows", "n_results"
    )


@frees_scratch
def points_by_track_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank track types by mean points for each team."""
    return outcomes.points_by_track_type(
        load_tables(spark, sf_dir, RACE_RESULTS, RACES, CIRCUITS)
    )


@frees_scratch
def points_by_opening_compound(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank opening compounds by mean points for each season, across all teams."""
    return outcomes.points_by_opening_compound(
        load_tables(spark, sf_dir, RACE_RESULTS, RACES, DRIVERS, TELEMETRY)
    )


@frees_scratch
def temperature_by_strategy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute median track temperature by number of stops and median air temperature by opening compound."""
    return outcomes.temperature_by_strategy(load_table(spark, sf_dir, TELEMETRY))


@frees_scratch
def strategy_mix_by_track(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the frequency of each pit strategy per track type."""
    return outcomes.strategy_mix_by_track(
        load_tables(spark, sf_dir, PIT_STOPS, RACES, CIRCUITS)
    )


@frees_scratch
def points_vs_grid(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count results for each combination of track type, grid position and points, across all teams."""
    return outcomes.points_vs_grid(
        load_tables(spark, sf_dir, RACE_RESULTS, RACES, CIRCUITS)
    )


@frees_scratch
def outcome_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute mean finish position, podium rate and scoring rate per team and season."""
    return outcomes.outcome_rates(load_tables(spark, sf_dir, RACE_RESULTS, RACES))


@frees_scratch
def team_race_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per team and race with the car count, the top two drivers' results and their combined points."""
    return outcomes.team_race_results(load_table(spark, sf_dir, RACE_RESULTS))


@frees_scratch
def pit_loss_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a histogram of pit stop time loss (seconds relative to the race median) with 40 equal-width bins."""
    histogram_df = statistics.histogram(
        _load_pit_losses(spark, sf_dir), "stop_loss_seconds"
    )
    return histogram_df.withColumnRenamed("n_values", "n_stops")


@frees_scratch
def pit_loss_box_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute box plot statistics for the pit stop time losses in ``pit_loss_histogram``."""
    return statistics.box_stats(_load_pit_losses(spark, sf_dir), "stop_loss_seconds")


@frees_scratch
def stint_length_box_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute box plot statistics for the lengths of each team's first, second and third stints."""
    stints_df = load_table(spark, sf_dir, TELEMETRY).filter(
        F.col("stint").isin(*rules.PROFILED_STINTS)
    )
    return statistics.box_stats(
        stints_df, "stint_length", ["constructor_name", "stint"]
    )


@frees_scratch
def approx_season_quartiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate per-season quartiles of the continuous measurements in a single pass, within 0.1% rank error."""
    return approx_quartiles(
        load_table(spark, sf_dir, TELEMETRY), ["season"], CONTINUOUS_MEASUREMENTS
    )


@frees_scratch
def approx_team_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct counts of races, drivers and drives per team in a single pass over the telemetry."""
    return (
        load_table(spark, sf_dir, TELEMETRY)
        .groupBy("constructor_name")
        .agg(
            F.count("*").alias("n_rows"),
            approx_distinct(*rules.RACE_NAME_COLUMNS).alias("n_races"),
            approx_distinct("driver_name").alias("n_drivers"),
            approx_distinct(*rules.DRIVE_NAME_COLUMNS).alias("n_drives"),
        )
    )
