"""Clean the raw table, and apply a stricter second pass for reports.

Every rule is skipped if its column is absent, because most telemetry columns are optional.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stintwise import rules
from stintwise.functions import racing
from stintwise.functions.common import quoted
from stintwise.functions.labels import flag
from stintwise.functions.numbers import (
    coerce_number,
    coerce_timestamp,
    round_to_integer,
)
from stintwise.functions.text import collapse_spaces, plain_text, upper_code
from stintwise.operators.columns import (
    columns_of_type,
    existing_columns,
    reorder_columns,
    transform_columns,
    with_pushdown_barrier,
    with_sql_columns,
)
from stintwise.operators.filters import (
    nullify_missing_markers,
    nullify_non_finite,
    drop_incomplete_rows,
    drop_sentinel_rows,
    drop_out_of_range_rows,
    nullify_out_of_range,
    nullify_missing_markers_sql,
)
from stintwise.operators.imputation import impute_group_median, impute_mode
from stintwise.operators.sieves import stored_distinct
from stintwise.sources.schemas import ANALYSIS, RAW_STOPS
from stintwise.sources.scratch import materialize
from stintwise.sources.tables import conform_to_schema

# Raw column -> parsing function.
_READERS = {
    "race_name": plain_text,
    "race_date": coerce_timestamp,
    "circuit_name": plain_text,
    "locality": plain_text,
    "country": plain_text,
    "driver_name": plain_text,
    "driver_code": upper_code,
    "finish_position": coerce_number,
    "status_text": plain_text,
    "tire_compound": racing.canonical_compound,
}

# Derived column -> (source column, transformation).
_DERIVED = {
    "season": ("race_year", F.col),
    "race_title": ("race_name", racing.race_title),
    "pit_seconds": ("pit_duration", racing.timed_seconds),
    "is_pit_stop": ("stop_no", lambda name: flag(F.isnotnull(name))),
    "is_podium": ("finish_position", racing.is_podium),
    "is_points_finish": ("race_points", racing.is_points_finish),
}

_READINGS = "result_readings"

STOP_BOUNDS = {
    "stop_no": rules.STOP_NUMBER_RANGE,
    "pit_lap": rules.PIT_LAP_RANGE,
    "pit_seconds": rules.PIT_SECONDS_RANGE,
}
RESULT_BOUNDS = {
    "finish_position": rules.FINISH_POSITION_RANGE,
    "race_points": rules.RECORDED_POINTS_RANGE,
}
REPORT_BOUNDS = {
    "finish_position": rules.FINISH_POSITION_RANGE,
    "race_points": rules.REPORTED_POINTS_RANGE,
    "first_pit_lap": rules.PIT_LAP_RANGE,
    "grid_position": rules.GRID_POSITION_RANGE,
}

MEDIAN_FILLED = (
    "race_points",
    "finish_position",
    "pit_seconds",
    "air_temp_c",
    "track_temp_c",
    "humidity_pct",
    "wind_speed_kmh",
    "avg_pit_stop_time",
    "stint_length",
    "total_pit_stops",
)
MODE_FILLED = (
    "tire_compound",
    "driver_name",
    "driver_code",
    "locality",
    "country",
    "status_text",
)
_WHOLE_NUMBERS = ("finish_position", "stint_length", "total_pit_stops")

REPORT_MEASURES = (
    "race_points",
    "finish_position",
    "second_pit_lap",
    "lap_time_variation",
    *rules.NUMERIC_FEATURES,
)
_REPORT_LABELS = (
    *rules.CATEGORICAL_FEATURES,
    "race_name",
    "circuit_name",
    "driver_name",
    "driver_code",
)


def with_result_readings(results: DataFrame) -> DataFrame:
    """Add a struct column to enriched results with the values ``standardize_records`` would parse from their strings.

    The merge repeats each result for every (stop, stint) pair. Carrying this column through avoids reparsing each copy.
    """
    temp_names = {name: f"_read_{name}" for name in existing_columns(results, _READERS)}
    nullified_df = with_sql_columns(
        results,
        {
            temp_name: nullify_missing_markers_sql(name)
            for name, temp_name in temp_names.items()
        },
    )
    parsed_df = nullified_df.withColumns(
        {temp_name: _READERS[name](temp_name) for name, temp_name in temp_names.items()}
    )
    fields = [F.col(temp_name).alias(name) for name, temp_name in temp_names.items()]
    fields += [
        derive(temp_names[source]).alias(name)
        for name, (source, derive) in _DERIVED.items()
        if source in temp_names
    ]
    return parsed_df.withColumn(_READINGS, F.struct(*fields)).drop(*temp_names.values())


def standardize_records(raw: DataFrame) -> DataFrame:
    """Normalise text, cast types, derive the outcome flags, deduplicate and apply range checks.

    The flags are derived before validation, so a finish position of 0 counts as a podium. ``pit_time``
    is dropped. The result is materialised because the cleaning reads it several times.
    """
    df = conform_to_schema(nullify_missing_markers(raw), RAW_STOPS).drop("pit_time")
    precomputed_names = (
        df.schema[_READINGS].dataType.names
        if _READINGS in columns_of_type(df, StructType)
        else []
    )
    precomputed = {name: F.col(_READINGS)[name] for name in precomputed_names}
    df = with_pushdown_barrier(
        df,
        {
            name: _READERS[name](name)
            for name in existing_columns(df, _READERS)
            if name not in precomputed
        },
    )
    df = transform_columns(df, precomputed, precomputed.get)
    derived = {
        name: precomputed[name] if name in precomputed else derive(source)
        for name, (source, derive) in _DERIVED.items()
        if source in df.columns
    }
    if "stint" in df.columns:
        derived["stint"] = F.coalesce(*existing_columns(df, ["stint", "stop_no"]))
    valid_df = stored_distinct(
        drop_out_of_range_rows(
            with_pushdown_barrier(df, derived).drop(_READINGS), STOP_BOUNDS
        )
    )
    return reorder_columns(
        nullify_out_of_range(valid_df, RESULT_BOUNDS), first=["team", "season"]
    )


def _impute_records(standardized_df: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Impute nulls with the season median for numeric columns and the mode for categorical columns."""
    # Integer columns are rounded only at the end, so an imputed stint length of 0.5 is not dropped as an empty stint.
    df = transform_columns(
        standardized_df, _WHOLE_NUMBERS, lambda name: F.col(name).cast("double")
    )
    df = impute_mode(df, existing_columns(df, MODE_FILLED), scope)
    return impute_group_median(
        df, existing_columns(df, MEDIAN_FILLED), existing_columns(df, ["season"]), scope
    )


def _drop_sentinel_stints(imputed_df: DataFrame) -> DataFrame:
    return drop_sentinel_rows(imputed_df, ["stint_length"])


def filter_complete_records(imputed_df: DataFrame) -> DataFrame:
    """Drop sentinel stints and incomplete rows from imputed records, then round the integer columns."""
    return transform_columns(
        drop_incomplete_rows(_drop_sentinel_stints(imputed_df)),
        _WHOLE_NUMBERS,
        round_to_integer,
    )


def clean_records(standardized_df: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Impute nulls with the season median or the mode, then drop sentinel stints and incomplete rows.

    With ``scope``, such as ``["team"]``, each group is imputed from its own rows only.
    """
    return filter_complete_records(_impute_records(standardized_df, scope))


def count_incomplete_rows_by_column(standardized_df: DataFrame) -> DataFrame:
    """Count, per column, the rows that ``clean_records`` drops as incomplete.

    ``n_null`` counts the rows where the column is null, and ``n_only`` those where it is the only null. ``n_rows`` and
    ``n_dropped`` are the totals.
    """
    column_names = standardized_df.columns
    null_checks = ", ".join(f"{quoted(name)} IS NULL" for name in column_names)
    imputed_df = _drop_sentinel_stints(_impute_records(standardized_df))
    null_flags_df = imputed_df.selectExpr(
        f"array({null_checks}) AS gaps", "size(array_remove(gaps, false)) AS n"
    )
    column_counts = [
        F.struct(
            F.lit(name),
            F.expr(f"count_if(gaps[{index}])"),
            F.expr(f"count_if(gaps[{index}] AND n = 1)"),
        )
        for index, name in enumerate(column_names)
    ]
    totals_df = null_flags_df.agg(
        F.array(*column_counts).alias("columns"),
        F.count("*").alias("n_rows"),
        F.expr("count_if(n > 0) AS n_dropped"),
    )
    return totals_df.select(
        F.inline("columns").alias("column_name", "n_null", "n_only"),
        "n_rows",
        "n_dropped",
    )


def clean_for_analysis(analysis: DataFrame) -> DataFrame:
    """Prepare the analysis table for reports: deduplicate, format labels, apply stricter ranges, impute or drop nulls.

    A drive needs a first and a second stint; a third is optional.
    """
    df = nullify_non_finite(conform_to_schema(analysis, ANALYSIS))
    df = drop_sentinel_rows(df, ["stint1_length", "stint2_length"]).distinct()
    df = transform_columns(
        df, _REPORT_LABELS, lambda name: racing.display_label(collapse_spaces(name))
    )
    df = materialize(nullify_out_of_range(df, REPORT_BOUNDS))
    df = impute_mode(df, existing_columns(df, rules.CATEGORICAL_FEATURES))
    return impute_group_median(
        df, existing_columns(df, REPORT_MEASURES), existing_columns(df, ["season"])
    ).dropna()


def derive_outcome_flags(race_results: DataFrame) -> DataFrame:
    """Parse finish positions as numbers, flag podiums and points finishes, then set out-of-range values to null."""
    parsed_df = with_pushdown_barrier(
        race_results, {"finish_position": coerce_number("finish_position")}
    )
    flags = {
        "is_podium": racing.is_podium("finish_position"),
        "is_points_finish": racing.is_points_finish("race_points"),
    }
    return nullify_out_of_range(parsed_df.withColumns(flags), RESULT_BOUNDS)
