"""Pre-run data quality checks on the sources: row counts, duplicates, orphaned foreign keys and rule violations."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stintwise import rules
from stintwise.functions.numbers import coerce_number, duration_seconds, finite
from stintwise.operators.joins import join_null_safe
from stintwise.operators.reshape import stack
from stintwise.operators.statistics import table_counts
from stintwise.sources.tables import Sources, require_columns

NATURAL_KEYS = {
    "constructors": ("constructor_ref",),
    "circuits": ("circuit_name",),
    "statuses": ("status_text",),
    "drivers": ("forename", "surname"),
    "races": ("race_year", "race_name"),
    "race_results": rules.DRIVE_ID_COLUMNS,
    "pit_stops": rules.STOP_ID_COLUMNS,
    "telemetry": rules.STINT_NAME_COLUMNS,
}

# Child table -> parent table -> foreign key columns.
FOREIGN_KEYS = {
    "races": {"circuits": ("circuit_id",)},
    "race_results": {
        "races": ("race_id",),
        "drivers": ("driver_id",),
        "constructors": ("constructor_id",),
        "statuses": ("status_id",),
    },
    "pit_stops": {"race_results": rules.DRIVE_ID_COLUMNS},
}


def _count_linked_rows(sources: Sources, table_name: str) -> DataFrame:
    df = sources[table_name]
    for parent, keys in FOREIGN_KEYS[table_name].items():
        df = join_null_safe(
            df, sources[parent].select(*keys).dropna().distinct(), keys, "left_semi"
        )
    return df.agg(F.count("*").alias("n_linked"))


def compute_source_counts(sources: Sources) -> DataFrame:
    """Count the rows, columns, distinct rows, distinct keys and orphaned rows of each source table."""
    for name, key in NATURAL_KEYS.items():
        require_columns(sources[name], name, key)
    counts_df = stack(
        {name: table_counts(sources[name], key) for name, key in NATURAL_KEYS.items()},
        "table_name",
    )
    linked_df = stack(
        {name: _count_linked_rows(sources, name) for name in FOREIGN_KEYS}, "table_name"
    )
    n_orphans = F.zeroifnull(F.col("n_rows") - F.col("n_linked"))
    return counts_df.join(linked_df, "table_name", "left").select(
        *counts_df.columns, n_orphans.alias("n_orphans")
    )


def _count_violations(df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    count_exprs = [
        F.count_if(condition).alias(rule) for rule, condition in conditions.items()
    ]
    return df.agg(F.count("*").alias("n_rows"), *count_exprs).unpivot(
        "n_rows", list(conditions), "rule", "n_hit"
    )


def audit_validation_rules(sources: Sources) -> DataFrame:
    """Return one row per validation rule, with the number of source rows it would drop or set a value to null in."""
    seconds = F.col("seconds")
    position = F.col("position")
    stop_rules = {
        "stop_range": ~rules.STOP_NUMBER_RANGE.contains("stop_no"),
        "lap_range": ~rules.PIT_LAP_RANGE.contains("pit_lap"),
        "duration_unreadable": F.isnotnull("pit_duration") & F.isnull(seconds),
        "duration_zero": seconds == 0,
        "duration_range": (seconds != 0) & ~rules.PIT_SECONDS_RANGE.contains(seconds),
    }
    result_rules = {
        "finish_unreadable": F.isnotnull("finish_position") & F.isnull(position),
        "finish_range": ~rules.FINISH_POSITION_RANGE.contains(position),
        "points_range": ~rules.RECORDED_POINTS_RANGE.contains(finite("race_points")),
    }
    stops_df = sources["pit_stops"].withColumn(
        "seconds", duration_seconds("pit_duration")
    )
    results_df = sources["race_results"].withColumn(
        "position", coerce_number("finish_position")
    )
    violation_counts = {
        "pit_stops": _count_violations(stops_df, stop_rules),
        "race_results": _count_violations(results_df, result_rules),
        "telemetry": _count_violations(
            sources["telemetry"], {"stint_zero": F.col("stint_length") == 0}
        ),
    }
    return stack(violation_counts, "table_name").select(
        "rule", "table_name", "n_rows", "n_hit"
    )
