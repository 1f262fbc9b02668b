"""Race strategy queries: tyre usage, pit stops and pit stop performance."""

from pyspark.sql import DataFrame, SparkSession

from stintwise import rules
from stintwise.jobs import stops
from stintwise.jobs.strategy import (
    STINT_LENGTH_COLUMNS,
    first_three_stints,
    with_tire_strategy,
)
from stintwise.operators.filters import filter_range
from stintwise.operators.ordering import best_per_group
from stintwise.operators.reshape import melt
from stintwise.sources.schemas import PIT_STOPS, RACE_RESULTS, RACES, TELEMETRY
from stintwise.sources.scratch import frees_scratch
from stintwise.sources.tables import load_table, load_tables


@frees_scratch
def tire_strategy_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each stint row with its drive's opening compound, last compound and mean stint length."""
    return with_tire_strategy(load_table(spark, sf_dir, TELEMETRY)).select(
        *rules.STINT_NAME_COLUMNS,
        "compound",
        "opening_compound",
        "last_compound",
        "avg_stint_length"
    )


@frees_scratch
def pivot_first_three_stints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per drive with the compounds and lengths of its first three stints."""
    return first_three_stints(load_table(spark, sf_dir, TELEMETRY))


@frees_scratch
def stint_lengths_long(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Unpivot each drive's first three stint lengths to one row per stint, the long format used for box plots."""
    return melt(
        pivot_first_three_stints(spark, sf_dir),
        rules.DRIVE_NAME_COLUMNS,
        STINT_LENGTH_COLUMNS,
        "stint",
        "length",
    )


@frees_scratch
def pit_strategy_per_drive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the stop count, strategy label and pit laps for each drive."""
    return stops.derive_drive_strategies(load_table(spark, sf_dir, PIT_STOPS))


@frees_scratch
def rank_stops_by_lap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank each drive's pit stop reports by lap."""
    return stops.with_lap_rank(
        load_table(spark, sf_dir, PIT_STOPS).select(
            *rules.STOP_ID_COLUMNS, "pit_lap", "recorded_at"
        )
    )


@frees_scratch
def stop_loss_vs_race_median(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each pit stop's time loss relative to the median stop duration of its race."""
    return stops.compute_stop_time_losses(load_table(spark, sf_dir, PIT_STOPS))


@frees_scratch
def driver_loss_vs_race_mean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each drive's mean pit stop time loss relative to the mean stop duration of its race."""
    return stops.compute_driver_time_losses(load_table(spark, sf_dir, PIT_STOPS))


@frees_scratch
def fastest_stops_per_team(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 20 fastest pit stops per team and season."""
    return stops.get_fastest_stops(
        load_tables(spark, sf_dir, PIT_STOPS, RACE_RESULTS, RACES)
    )


@frees_scratch
def best_result_per_driver(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each driver's highest-scoring result, breaking ties by the lowest ``result_id``."""
    results = filter_range(
        load_table(spark, sf_dir, RACE_RESULTS),
        {"race_points": rules.RECORDED_POINTS_RANGE},
    )
    return best_per_group(
        results.drop("status_id"), ["driver_id"], "race_points", tiebreak=["result_id"]
    )
