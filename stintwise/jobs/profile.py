"""Profiling job for CSV files with no declared schema. Each column's type is inferred from all of its values."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stintwise.functions.csv_text import NOT_A_NUMBER
from stintwise.functions.numbers import coerce_number
from stintwise.operators.columns import with_pushdown_barrier
from stintwise.operators.statistics import numeric_profile, text_profile
from stintwise.sources.csv import (
    CsvFiles,
    CsvSource,
    CsvTexts,
    find_column_positions,
    values_at,
)
from stintwise.sources.scratch import materialize
from stintwise.sources.sinks import write_csv, write_table

logger = logging.getLogger(__name__)

_NUMERIC_STATISTICS = (
    "mean_value",
    "median_value",
    "std_value",
    "min_value",
    "max_value",
)
_TEXT_STATISTICS = ("n_distinct", "top_value", "top_count")


def profile_cells(cells: DataFrame, column_names: DataFrame) -> DataFrame:
    """Return one profile row per entry in ``column_names``, from cells of ``column_name`` and non-null text ``value``.

    A column is numeric if all of its values are finite decimal numbers or it has no values; otherwise it is text.
    Statistics that do not apply to the inferred type are null.
    """
    cells = materialize(
        with_pushdown_barrier(cells, {"number": coerce_number("value")})
    )
    numeric_cells = cells.filter(F.isnotnull("number")).select(
        "column_name", F.col("number").alias("value")
    )
    numeric_stats = numeric_profile(
        numeric_cells.unionByName(column_names, allowMissingColumns=True)
    )
    value_counts = cells.groupBy("column_name", "value").count()
    text_stats = text_profile(
        value_counts.unionByName(column_names, allowMissingColumns=True)
    )
    is_numeric = F.col("n_numbers") == F.col("n_values")
    return text_stats.join(
        numeric_stats.withColumnRenamed("n_values", "n_numbers"), "column_name"
    ).select(
        "column_name",
        F.when(is_numeric, "numeric").otherwise("text").alias("column_kind"),
        "n_values",
        *[F.when(is_numeric, F.col(name)).alias(name) for name in _NUMERIC_STATISTICS],
        *[F.when(~is_numeric, F.col(name)).alias(name) for name in _TEXT_STATISTICS],
    )


def _explode_cells(source: CsvSource) -> DataFrame:
    """Unpivot records of any schema into normalized ``column_name`` and ``value`` rows, skipping overlong records."""
    columns = F.transform(
        F.array_distinct("snake_names"),
        lambda name: F.struct(
            name.alias("title"), find_column_positions(name).alias("places")
        ),
    )
    records = source.records([columns.alias("columns")]).filter(
        F.isnull("overlong_record")
    )

    def build_cell(column: Column) -> Column:
        return F.struct(
            column.title,
            F.get(F.array_remove(values_at(column.places), NOT_A_NUMBER), 0),
        )

    return records.select(
        F.inline(F.transform("columns", build_cell)).alias("column_name", "value")
    ).dropna()


def _profile_files(source: CsvSource, output_folder: str) -> DataFrame:
    records = materialize(
        source.records().select(*source.file_key, "record_no", "overlong_record")
    )
    column_names = materialize(
        source.headers()
        .select(F.explode("snake_names").alias("column_name"))
        .distinct()
    )
    profile = materialize(profile_cells(_explode_cells(source), column_names))
    is_valid = F.isnull("overlong_record")
    write_csv(profile, output_folder, "column_profile")
    write_table(records.filter(~is_valid), output_folder, "quarantined_records")
    logger.info(
        "Profiled %d rows and %d columns",
        records.filter(is_valid).count(),
        profile.count(),
    )
    return profile


def run_profile(spark: SparkSession, path: str, output_folder: str) -> DataFrame:
    """Profile a CSV file or folder with headers, normalizing column names and quarantining overlong records."""
    return _profile_files(CsvFiles(spark, path), output_folder)


def run_profile_from_text(files_df: DataFrame, output_folder: str) -> DataFrame:
    """Like ``run_profile``, but for a DataFrame with one row per file and the file contents in ``csv_text``."""
    return _profile_files(CsvTexts(files_df), output_folder)
