"""Per-drive strategy features: tire usage, pit laps and stop durations relative to the race."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stintwise import rules
from stintwise.functions.aggregates import deterministic_mean, within
from stintwise.functions.labels import flag
from stintwise.functions.numbers import finite, round_to_integer
from stintwise.functions.racing import canonical_compound, strategy_type
from stintwise.operators.columns import (
    ensure_columns,
    existing_columns,
    has_columns,
    reorder_columns,
    transform_columns,
    round_columns,
)
from stintwise.operators.groups import aggregate, first_last, group_stats, nth_smallest
from stintwise.operators.joins import join_null_safe
from stintwise.operators.quantiles import exact_medians
from stintwise.operators.reshape import pivot_first
from stintwise.sources.schemas import ANALYSIS
from stintwise.sources.scratch import materialize

_STINT_PIVOT_COLUMNS = {
    "stint{}_compound": "tire_compound",
    "stint{}_length": "stint_length",
}
STINT_COMPOUND_COLUMNS = tuple(
    f"stint{stint_no}_compound" for stint_no in rules.PROFILED_STINTS
)
STINT_LENGTH_COLUMNS = tuple(
    f"stint{stint_no}_length" for stint_no in rules.PROFILED_STINTS
)

# Simple per-drive aggregates: feature name -> (source column, aggregate function).
_DRIVE_AGGREGATES = {
    "num_stops": ("stop_no", F.max),
    "avg_stint_length": ("stint_length", F.avg),
    "first_pit_lap": ("pit_lap", F.min),
}


def _build_stint_pivot_columns(
    df: DataFrame, order: Sequence[str], window: WindowSpec | None = None
) -> dict[str, Column]:
    value_columns = {
        pattern: column
        for pattern, column in _STINT_PIVOT_COLUMNS.items()
        if has_columns(df, "stint", column)
    }
    return (
        pivot_first(
            "stint",
            rules.PROFILED_STINTS,
            existing_columns(df, order),
            value_columns,
            window,
        )
        if value_columns
        else {}
    )


def _build_drive_aggregates(
    clean_df: DataFrame, window: WindowSpec | None = None
) -> dict[str, Column]:
    aggregates = {
        name: within(agg_func(source_col), window)
        for name, (source_col, agg_func) in _DRIVE_AGGREGATES.items()
        if source_col in clean_df.columns
    }
    if "pit_seconds" in clean_df.columns:
        aggregates["_drive_mean"] = deterministic_mean("pit_seconds", window=window)
    aggregates |= _build_stint_pivot_columns(
        clean_df, ["tire_compound", "stint_length"], window
    )
    if has_columns(clean_df, "stint", "tire_compound"):
        opening_compound, last_compound = first_last("tire_compound", "stint")
        aggregates |= {
            "opening_compound": within(opening_compound, window),
            "last_compound": within(last_compound, window),
        }
    return aggregates


def _fill_missing_stints(drives: DataFrame) -> DataFrame:
    defaults = {
        **dict.fromkeys(STINT_COMPOUND_COLUMNS, F.lit(rules.UNKNOWN)),
        **dict.fromkeys(STINT_LENGTH_COLUMNS, F.lit(0).cast("bigint")),
    }
    filled = transform_columns(
        drives, defaults, lambda name: F.coalesce(name, defaults[name])
    )
    return ensure_columns(filled, defaults)


def compute_drive_features(clean_df: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Aggregate a materialized clean table to one row per drive with tire, stop and race-relative pit time features.

    ``scope`` adds grouping columns, such as ``["team"]``, so the race median and mean are computed within each group.
    """
    race_keys = [*scope, *rules.RACE_NAME_COLUMNS]
    drive_keys = [*scope, *rules.DRIVE_NAME_COLUMNS]
    drives = _fill_missing_stints(
        aggregate(clean_df, drive_keys, _build_drive_aggregates(clean_df))
    )

    if "stop_no" in clean_df.columns:
        drives = drives.withColumn("strategy_type", strategy_type("num_stops"))
    if "pit_lap" in clean_df.columns:
        second_laps = nth_smallest(clean_df, drive_keys, "pit_lap", 2, "second_pit_lap")
        drives = drives.join(second_laps, drive_keys, "left").fillna(
            {"second_pit_lap": 0}
        )
    if "pit_seconds" in clean_df.columns:
        race_mean = deterministic_mean("pit_seconds").alias("_race_mean")
        race_stats = exact_medians(
            clean_df,
            race_keys,
            {"race_median_seconds": "pit_seconds"},
            also=[race_mean],
        )
        joined = join_null_safe(drives, race_stats, race_keys).selectExpr(
            "*", "_drive_mean - _race_mean AS driver_loss_seconds"
        )
        drives = joined.drop("_drive_mean", "_race_mean")
    return drives


def with_weather_flags(df: DataFrame) -> DataFrame:
    """Derive the hot race and rain risk flags from the unrounded readings, then round the readings."""
    df = transform_columns(df, [*rules.WEATHER_DECIMALS, "humidity_pct"], finite)
    column_exprs = {}
    if "track_temp_c" in df.columns:
        column_exprs["hot_race_flag"] = flag(
            F.col("track_temp_c") > rules.HOT_TRACK_THRESHOLD_C
        )
    if "humidity_pct" in df.columns:
        column_exprs["rain_risk_flag"] = flag(
            F.col("humidity_pct") >= rules.RAIN_RISK_THRESHOLD_PCT
        )
        column_exprs["humidity_pct"] = F.zeroifnull(round_to_integer("humidity_pct"))
    return round_columns(df.withColumns(column_exprs), rules.WEATHER_DECIMALS)


def _with_row_features(df: DataFrame, clean_columns: Sequence[str]) -> DataFrame:
    if "pit_seconds" in clean_columns:
        stop_loss = F.col("pit_seconds") - F.col("race_median_seconds")
        df = df.withColumn("stop_loss_seconds", stop_loss).drop("race_median_seconds")
    df = round_columns(with_weather_flags(df), rules.TIMING_DECIMALS)
    return reorder_columns(
        df, last=[name for name in ANALYSIS.columns if name not in clean_columns]
    )


def with_drive_features(
    clean_df: DataFrame, drives: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Join ``compute_drive_features`` output to the clean rows, add per-stop time loss and weather flags, and round.

    All per-drive features are precomputed in ``drives``, so the wide table is joined only once.
    """
    return _with_row_features(
        join_null_safe(clean_df, drives, [*scope, *rules.DRIVE_NAME_COLUMNS]),
        clean_df.columns,
    )


def derive_features_with_windows(
    clean_df: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Compute the same features as ``derive_features`` using window functions.

    Each race must fit in a single task. Input that is already partitioned by race is not shuffled.
    """
    race_window = Window.partitionBy(*scope, *rules.RACE_NAME_COLUMNS)
    drive_window = Window.partitionBy(*scope, *rules.DRIVE_NAME_COLUMNS).orderBy(
        *existing_columns(clean_df, ["pit_lap"])
    )
    drive_window = drive_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    features = _build_drive_aggregates(clean_df, drive_window)
    if "pit_lap" in clean_df.columns:
        features["second_pit_lap"] = F.coalesce(
            F.nth_value("pit_lap", 2, ignoreNulls=True).over(drive_window), F.lit(0)
        )
    df = _fill_missing_stints(clean_df.withColumns(features))
    if "stop_no" in clean_df.columns:
        df = df.withColumn("strategy_type", strategy_type("num_stops"))
    if "pit_seconds" in clean_df.columns:
        race_features = {
            "race_median_seconds": F.percentile("pit_seconds", 0.5).over(race_window),
            "driver_loss_seconds": F.col("_drive_mean")
            - deterministic_mean("pit_seconds", window=race_window),
        }
        df = df.withColumns(race_features).drop("_drive_mean")
    return _with_row_features(df, clean_df.columns)


def derive_features(clean_df: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Add per-drive strategy features, race-relative pit time losses and weather flags to the clean rows."""
    clean_df = materialize(clean_df)
    return with_drive_features(clean_df, compute_drive_features(clean_df, scope), scope)


def with_tire_strategy(telemetry: DataFrame) -> DataFrame:
    """Add the canonical ``compound`` to each stint row, plus its drive's opening and last compound and mean stint length."""
    stints = telemetry.withColumn("compound", canonical_compound("tire_compound"))
    opening_compound, last_compound = first_last("compound", "stint")
    features = {
        "opening_compound": opening_compound,
        "last_compound": last_compound,
        "avg_stint_length": F.avg("stint_length"),
    }
    return group_stats(stints, rules.DRIVE_NAME_COLUMNS, features)


def first_three_stints(telemetry: DataFrame) -> DataFrame:
    """Pivot the compound and length of stints 1 to 3 into one row per drive, using each stint's earliest report."""
    pivot_columns = _build_stint_pivot_columns(
        telemetry, order=["recorded_at", "tire_compound", "stint_length"]
    )
    drives = aggregate(
        telemetry.dropna(subset=list(rules.DRIVE_NAME_COLUMNS)),
        rules.DRIVE_NAME_COLUMNS,
        pivot_columns,
    )
    return _fill_missing_stints(
        transform_columns(drives, STINT_COMPOUND_COLUMNS, canonical_compound)
    )
