"""Ingest delivered telemetry files, whose header spelling and column order vary from file to file.

Each input row holds a ``file_id`` and the full file contents in ``csv_text``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintwise.functions.headers import (
    MERGE_ARTIFACT_PATTERN,
    to_pascal_case_column,
    snake_name,
)
from stintwise.jobs.linking import keyed_telemetry
from stintwise.session import map_concurrently
from stintwise.sources.csv import CsvTexts, find_column_positions, values_at
from stintwise.sources.schemas import TELEMETRY
from stintwise.sources.scratch import materialize
from stintwise.sources.sinks import write_table
from stintwise.sources.tables import conform_to_schema

STINT_COLUMNS = (
    "season",
    "race_name",
    "race_key",
    "driver_name",
    "stint",
    "tire_compound",
    "stint_length",
    "pit_lap",
    "air_temp_c",
    "humidity_pct",
    "avg_pit_stop_time",
)
_INPUT_COLUMNS = [name for name in STINT_COLUMNS if name in TELEMETRY.columns]


def describe_headers(files: DataFrame) -> DataFrame:
    """Return one row per header of each file, with its normalised names and whether it is kept, merged or dropped."""
    # With a non-outer explode, Spark would parse each header row a second time to check whether it is empty.
    exploded_names = F.posexplode_outer("snake_names").alias("index", "snake_name")
    headers_df = (
        CsvTexts(files).headers().select("*", exploded_names).dropna(subset=["index"])
    )
    column_no = F.col("index") + 1
    name = F.col("snake_name")
    treatment = (
        F.when(name.rlike(MERGE_ARTIFACT_PATTERN), "drop")
        .when(F.array_position("snake_names", name) < column_no, "merge")
        .otherwise("keep")
    )
    return headers_df.select(
        "file_id",
        column_no.alias("column_no"),
        F.get("headers", "index").alias("header"),
        name,
        to_pascal_case_column(name).alias("pascal_name"),
        treatment.alias("treatment"),
    )


def parse_files(files: DataFrame) -> DataFrame:
    """Parse the files into one typed row per data record, keeping every column of ``files`` except ``csv_text``."""
    positions = [
        find_column_positions(snake_name(TELEMETRY.header(name))).alias(
            f"{name}_positions"
        )
        for name in _INPUT_COLUMNS
    ]
    raw_df = (
        CsvTexts(files)
        .records(positions)
        .select(
            *[name for name in files.columns if name != "csv_text"],
            "record_no",
            "overlong_record",
            *[
                F.get(values_at(f"{name}_positions"), 0).alias(name)
                for name in _INPUT_COLUMNS
            ],
        )
    )
    return keyed_telemetry(conform_to_schema(raw_df, TELEMETRY))


def run_ingest(files: DataFrame, output_folder: str) -> tuple[DataFrame, DataFrame]:
    """Write the files' records to one typed table and quarantine overlong records; return both tables."""
    records_df = materialize(parse_files(files.select("file_id", "csv_text")))
    is_valid = F.isnull("overlong_record")
    outputs = {
        "delivered_stints": records_df.filter(is_valid).select(
            "file_id", "record_no", *STINT_COLUMNS
        ),
        "quarantined_records": records_df.filter(~is_valid).select(
            "file_id", "record_no", "overlong_record"
        ),
    }
    stints_df, quarantined_df = map_concurrently(
        files.sparkSession,
        lambda name: write_table(outputs[name], output_folder, name),
        outputs,
    )
    return stints_df, quarantined_df
