"""Load source tables from Parquet or CSV and conform them to their declared schemas."""

import logging
import re
from collections.abc import Mapping, Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stintwise.functions.headers import MERGE_ARTIFACT_PATTERN
from stintwise.functions.numbers import coerce_integer, coerce_number
from stintwise.operators.columns import (
    coalesce_duplicate_columns,
    drop_matching_columns,
    normalize_headers,
    transform_columns,
    select_existing,
)
from stintwise.session import map_concurrently
from stintwise.sources.csv import read_csv
from stintwise.sources.files import exists, join_path
from stintwise.sources.schemas import BIGINT, DOUBLE, INT, RACE_SOURCES, STRING, Table

logger = logging.getLogger(__name__)

Sources = Mapping[str, DataFrame]

# Duplicate flag columns are merged by maximum, so the flag is set if any duplicate is set.
_MAX_MERGED_COLUMNS = ("is_pit_stop",)


class SourceError(Exception):
    """Raised when a source table or one of its required columns is missing."""


def cast_column(name: str, source_type: str, target_type: str) -> Column:
    """Cast a column to the target type, returning null for values that cannot be converted."""
    if source_type == STRING and target_type == DOUBLE:
        return coerce_number(name)
    if source_type == STRING and target_type in (BIGINT, INT):
        return coerce_integer(name).try_cast(target_type)
    return F.col(name).try_cast(target_type)


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Normalize column names and cast columns to the table's declared types.

    Duplicate columns are coalesced left to right, except the pit stop flag, which takes the maximum. Numbered merge
    artifacts are dropped and invalid values become null. Undeclared columns are kept; missing ones are not added.
    """
    if set(df.dtypes) <= set(table.columns.items()) and len(set(df.columns)) == len(
        df.columns
    ):
        return df
    df = normalize_headers(df, table.aliases)
    df = df.toDF(*[re.sub(r"\W", "_", name) or "unnamed" for name in df.columns])
    df = drop_matching_columns(
        coalesce_duplicate_columns(df, _MAX_MERGED_COLUMNS), MERGE_ARTIFACT_PATTERN
    )
    source_types = dict(df.dtypes)
    columns_to_cast = [
        name
        for name, dtype in table.columns.items()
        if source_types.get(name, dtype) != dtype
    ]
    return transform_columns(
        df,
        columns_to_cast,
        lambda name: cast_column(name, source_types[name], table.columns[name]),
    )


def infer_types(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast each given string column to bigint, or failing that double, if all of its non-null values parse as such."""
    if not columns:
        return df
    counts = df.agg(
        *[
            F.count(parse(name))
            for name in columns
            for parse in (F.col, coerce_integer, coerce_number)
        ]
    ).first()
    inferred_types = {
        name: BIGINT if n_integers == n_values else DOUBLE
        for name, (n_values, n_integers, n_numbers) in zip(columns, batched(counts, 3))
        if n_numbers == n_values
    }
    return transform_columns(
        df, inferred_types, lambda name: cast_column(name, STRING, inferred_types[name])
    )


def require_columns(
    df: DataFrame, table_name: str, required_columns: tuple[str, ...]
) -> None:
    """Raise a ``SourceError`` listing any required columns that are missing."""
    if missing_columns := [name for name in required_columns if name not in df.columns]:
        raise SourceError(
            f"Table {table_name} lacks the column(s) {', '.join(missing_columns)}"
        )


def read_table(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read a declared table from a file or folder, as CSV if the path ends in '.csv' and as Parquet otherwise.

    If the table allows extra columns, they follow the declared ones, and their types are inferred for CSV input.
    """
    path = join_path(path)
    if not exists(spark, path):
        raise SourceError(f"Table {table.name} is missing: there is no {path}")
    is_csv = path.endswith(".csv")
    df = conform_to_schema(
        read_csv(spark, path) if is_csv else spark.read.parquet(path), table
    )
    require_columns(
        df,
        table.name,
        tuple(table.columns) if table.required is None else table.required,
    )
    extra_columns = [name for name in df.columns if name not in table.columns]
    if table.takes_other_columns:
        return select_existing(
            infer_types(df, extra_columns) if is_csv else df,
            [*table.columns, *extra_columns],
        )
    if extra_columns:
        logger.info(
            "Table %s has no use for the column(s) %s",
            table.name,
            ", ".join(extra_columns),
        )
    return (
        df if df.columns == list(table.columns) else select_existing(df, table.columns)
    )


def resolve_table_path(spark: SparkSession, folder: str, table: Table) -> str:
    """Return the table's path within the folder, preferring ``NAME.parquet`` over ``NAME.csv``."""
    stems = filter(None, (table.name, table.other_name))
    candidates = [
        f"{stem}.{extension}" for stem in stems for extension in ("parquet", "csv")
    ]
    for name in candidates:
        if exists(spark, join_path(folder, name)):
            return join_path(folder, name)
    raise SourceError(
        f"Table {table.name} is missing: {folder} has none of {', '.join(candidates)}"
    )


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a newly loaded table to the default parallelism if it has fewer partitions than that.

    The shuffle is worthwhile when downstream per-row work is expensive or each row explodes into many.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def load_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Load one declared table from a source folder."""
    return read_table(spark, resolve_table_path(spark, folder, table), table)


def load_tables(
    spark: SparkSession, folder: str, *tables: Table
) -> dict[str, DataFrame]:
    """Load several declared tables concurrently and return them keyed by name."""
    dfs = map_concurrently(
        spark, lambda table: load_table(spark, folder, table), tables
    )
    return {table.name: df for table, df in zip(tables, dfs)}


def load_race_sources(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Load the eight source tables for the merge, repartitioning race results because each row fans out to several."""
    sources = load_tables(spark, folder, *RACE_SOURCES)
    return sources | {"race_results": ensure_parallelism(sources["race_results"])}
