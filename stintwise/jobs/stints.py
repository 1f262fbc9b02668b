"""Deduplication and CSV export jobs for telemetry stint reports."""

from pyspark.sql import DataFrame

from stintwise import rules
from stintwise.operators.filters import nullify_non_finite, drop_sentinel_rows
from stintwise.operators.ordering import (
    first_per_key,
    with_global_row_number,
    sort_order,
)
from stintwise.sources.schemas import TELEMETRY
from stintwise.sources.sinks import write_csv

_NON_IMPUTED_COLUMNS = (
    "lap_time_variation",
    "tire_usage_aggression",
    "driver_aggression_score",
)
_EXPORT_ORDER = (
    *rules.STINT_NAME_COLUMNS,
    "recorded_at",
    "tire_compound",
    "stint_length",
)


def deduplicate_complete_stints(telemetry: DataFrame) -> DataFrame:
    """Deduplicate stint reports, dropping sentinel rows and rows missing a key column or a non-imputed measure.

    ``recorded_at`` is dropped first, so re-sent reports count as duplicates while corrections are kept.
    """
    stints = drop_sentinel_rows(
        nullify_non_finite(telemetry.drop("recorded_at")), ["stint_length"]
    )
    return stints.dropna(
        subset=[*rules.STINT_NAME_COLUMNS, *_NON_IMPUTED_COLUMNS]
    ).distinct()


def get_first_stint_reports(telemetry: DataFrame) -> DataFrame:
    """Return the earliest report for each stint, with the stint's report count as ``n_records``."""
    order_by = ["recorded_at", "tire_compound", "stint_length", "pit_lap"]
    return first_per_key(
        telemetry.select(*rules.STINT_NAME_COLUMNS, *order_by),
        rules.STINT_NAME_COLUMNS,
        order_by,
        "n_records",
    )


def run_sorted_export(telemetry: DataFrame, output_folder: str) -> DataFrame:
    """Add row numbers ordered by stint, newest report first, and write CSV files whose names follow that order."""
    numbered = with_global_row_number(
        telemetry.select(*_EXPORT_ORDER),
        sort_order(_EXPORT_ORDER, descending=["recorded_at"]),
    )
    write_csv(numbered, output_folder, "sorted_stints")
    return numbered


def run_telemetry_export(telemetry: DataFrame, output_folder: str) -> str:
    """Write the telemetry as CSV with the vendor's original headers and return the output path."""
    return write_csv(
        telemetry.toDF(*map(TELEMETRY.header, telemetry.columns)),
        output_folder,
        TELEMETRY.name,
    )
