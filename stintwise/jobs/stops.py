"""Pit stop report jobs: validation, per-drive strategy, time loss analysis and correction upserts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintwise import rules
from stintwise.functions.labels import first_matching_label
from stintwise.functions.numbers import duration_seconds
from stintwise.functions.racing import strategy_type, timed_seconds
from stintwise.jobs.linking import get_drive_teams
from stintwise.operators.columns import with_pushdown_barrier
from stintwise.operators.filters import filter_range
from stintwise.operators.groups import deviation_from_median, subgroup_mean_gap
from stintwise.operators.joins import join_null_safe
from stintwise.operators.ordering import (
    last_per_key,
    ordinal_rank,
    sort_order,
    top_k_per_group,
)
from stintwise.session import map_concurrently
from stintwise.sources.files import join_path
from stintwise.sources.schemas import PIT_STOPS
from stintwise.sources.scratch import materialize
from stintwise.sources.sinks import write_table
from stintwise.sources.stored import Layout, StoredTable
from stintwise.sources.tables import Sources

VALID_STATUS = "ok"

# Partition by race ID range: a batch of reports covers recent races, whose IDs are close together.
RACE_RANGE_LAYOUT = Layout.by_ids("race_id", 64)


def with_validation_status(reports: DataFrame) -> DataFrame:
    """Add ``pit_seconds`` and ``verdict``, the first failed validation rule or 'ok'. Nulls pass every rule."""
    failure_conditions = {
        "bad_stop": ~rules.STOP_NUMBER_RANGE.contains("stop_no"),
        "bad_lap": ~rules.PIT_LAP_RANGE.contains("pit_lap"),
        "bad_duration": ~rules.PIT_SECONDS_RANGE.contains("pit_seconds"),
    }
    parsed = with_pushdown_barrier(
        reports, {"pit_seconds": timed_seconds("pit_duration")}
    )
    return parsed.withColumn(
        "verdict",
        F.coalesce(first_matching_label(failure_conditions), F.lit(VALID_STATUS)),
    )


def run_validation(
    reports: DataFrame, output_folder: str
) -> tuple[DataFrame, DataFrame]:
    """Write valid reports to the clean table and invalid ones to the quarantine table, and return both."""
    validated = with_validation_status(reports)
    is_valid = F.col("verdict") == VALID_STATUS
    outputs = {
        "clean_pit_stops": validated.filter(is_valid),
        "quarantined_pit_stops": validated.filter(~is_valid),
    }
    clean, quarantined = map_concurrently(
        reports.sparkSession,
        lambda name: write_table(outputs[name], output_folder, name),
        outputs,
    )
    return clean, quarantined


def filter_valid_stop_numbers(reports: DataFrame) -> DataFrame:
    """Keep reports whose stop number is in the valid range."""
    return filter_range(reports, {"stop_no": rules.STOP_NUMBER_RANGE})


def filter_valid_stop_laps(reports: DataFrame) -> DataFrame:
    """Keep reports whose stop number and lap are in their valid ranges."""
    return filter_range(
        filter_valid_stop_numbers(reports), {"pit_lap": rules.PIT_LAP_RANGE}
    )


def filter_valid_stop_durations(reports: DataFrame) -> DataFrame:
    """Parse the duration into ``pit_seconds`` and keep reports where it is in the valid range."""
    parsed = with_pushdown_barrier(
        reports, {"pit_seconds": duration_seconds("pit_duration")}
    )
    return filter_range(parsed, {"pit_seconds": rules.PIT_SECONDS_RANGE})


def derive_drive_strategies(reports: DataFrame) -> DataFrame:
    """Return one row per drive with its number of stops, strategy label and pit laps.

    ``second_pit_lap`` counts duplicate reports, so it can equal ``first_pit_lap``; ``second_distinct_pit_lap``
    does not. Both default to 0. Laps are deduplicated before they are collected into a list.
    """
    per_lap = (
        filter_valid_stop_laps(reports)
        .groupBy(*rules.DRIVE_ID_COLUMNS, "pit_lap")
        .agg(F.max("stop_no").alias("stop_no"), F.count("*").alias("reports"))
    )
    drives = per_lap.groupBy(*rules.DRIVE_ID_COLUMNS).agg(
        F.max("stop_no").alias("num_stops"),
        F.sort_array(F.collect_list("pit_lap")).alias("laps"),
        F.min_by("reports", "pit_lap").alias("first_lap_reports"),
    )
    first_lap = F.get("laps", 0)
    next_lap = F.zeroifnull(F.get("laps", 1))
    return drives.select(
        *rules.DRIVE_ID_COLUMNS,
        "num_stops",
        strategy_type("num_stops").alias("strategy_type"),
        first_lap.alias("first_pit_lap"),
        F.when(F.col("first_lap_reports") > 1, first_lap)
        .otherwise(next_lap)
        .alias("second_pit_lap"),
        next_lap.alias("second_distinct_pit_lap"),
        F.array_join(F.col("laps").cast("array<string>"), "/").alias("pit_laps"),
    )


def with_lap_rank(reports: DataFrame) -> DataFrame:
    """Rank each drive's reports by lap, ``recorded_at`` and stop number. The rank is null if the lap is null."""
    order_by = sort_order(["pit_lap", "recorded_at", "stop_no"])
    ranked = ordinal_rank(reports, rules.DRIVE_ID_COLUMNS, order_by, "lap_rank")
    return ranked.withColumn(
        "lap_rank", F.when(F.isnotnull("pit_lap"), F.col("lap_rank"))
    )


def compute_stop_time_losses(reports: DataFrame) -> DataFrame:
    """Return each stop that has a valid duration, with the race median and the seconds lost relative to it."""
    durations = materialize(
        filter_valid_stop_durations(reports).select(
            *rules.STOP_ID_COLUMNS, "pit_seconds"
        )
    )
    return deviation_from_median(
        durations,
        ["race_id"],
        "pit_seconds",
        "race_median_seconds",
        "stop_loss_seconds",
    )


def compute_driver_time_losses(reports: DataFrame) -> DataFrame:
    """Compare each drive's mean stop duration with the mean of all valid stop durations in its race."""
    mean_diffs = subgroup_mean_gap(
        filter_valid_stop_durations(reports), ["race_id"], ["driver_id"], "pit_seconds"
    )
    return mean_diffs.toDF(
        *rules.DRIVE_ID_COLUMNS,
        "n_stops",
        "driver_mean_seconds",
        "race_mean_seconds",
        "driver_loss_seconds",
    )


def get_fastest_stops(sources: Sources, k: int = 20) -> DataFrame:
    """Return the ``k`` fastest stops per team and season, deduplicating each stop to its fastest report."""
    reports = filter_valid_stop_durations(
        filter_valid_stop_numbers(sources["pit_stops"])
    )
    stops = reports.groupBy(*rules.STOP_ID_COLUMNS).agg(
        F.min("pit_seconds").alias("pit_seconds")
    )
    stops_with_team = join_null_safe(
        stops, get_drive_teams(sources["race_results"]), rules.DRIVE_ID_COLUMNS, "inner"
    )
    stops_with_year = stops_with_team.join(
        sources["races"].select("race_id", "race_year"), "race_id"
    )
    fastest = top_k_per_group(
        stops_with_year,
        ["constructor_id", "race_year"],
        ["pit_seconds", *rules.STOP_ID_COLUMNS],
        k,
    )
    return fastest.select(
        "constructor_id", "race_year", "place", *rules.STOP_ID_COLUMNS, "pit_seconds"
    )


def get_or_create_current_stops_table(
    spark: SparkSession, output_folder: str, layout: Layout = RACE_RANGE_LAYOUT
) -> StoredTable:
    """Open the table that holds the current version of each stop, creating an empty one if it does not exist."""
    return StoredTable.open_or_create(
        spark, join_path(output_folder, "current_pit_stops"), PIT_STOPS.schema, layout
    )


def current_versions(reports: DataFrame) -> DataFrame:
    """Return the latest report for each stop, breaking ties by lap, duration and pit time."""
    return last_per_key(
        reports,
        rules.STOP_ID_COLUMNS,
        ["recorded_at", "pit_lap", "pit_duration", "pit_time"],
    )


def run_corrections(reports: DataFrame, table: StoredTable) -> DataFrame:
    """Upsert new and corrected reports into the current stops table and return its contents.

    The upsert is idempotent, and the result does not depend on how reports are batched.
    """
    table.merge(reports.dropna(subset=["stop_no"]), current_versions)
    return table.read()
