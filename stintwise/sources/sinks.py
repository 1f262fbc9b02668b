"""Writers for job outputs.

Each output is a named table inside the job's output folder. A rerun replaces that table using Spark's
overwrite mode; the output folder and its other contents are left untouched.
"""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintwise.session import map_concurrently
from stintwise.sources.csv import DIALECT
from stintwise.sources.files import is_write_complete, join_path, list_entry_names
from stintwise.sources.scratch import materialize

_MAX_RECORDS_PER_CSV_FILE = 1_000_000
_MAX_OPEN_FILES_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_OPEN_FILES = 16
_SPARK_FILE_NAME_PATTERN = re.compile(
    r"\.?part-\d+-.*|_temporary|\.spark-staging-.*|\w+=.*"
)


def _resolve_output_path(spark: SparkSession, folder: str, file_name: str) -> str:
    path = join_path(folder, file_name)
    if not is_write_complete(spark, path) and not all(
        map(_SPARK_FILE_NAME_PATTERN.fullmatch, list_entry_names(spark, path))
    ):
        raise FileExistsError(
            f"{path} is not the output of an earlier run, so it will not be replaced"
        )
    return path


def write_csv(df: DataFrame, folder: str, name: str) -> str:
    """Write UTF-8 CSV files with a header row to ``folder/name.csv`` and return that path."""
    path = _resolve_output_path(df.sparkSession, folder, f"{name}.csv")
    options = {
        **DIALECT,
        "lineSep": "\n",
        "maxRecordsPerFile": _MAX_RECORDS_PER_CSV_FILE,
    }
    df.write.mode("overwrite").options(**options).csv(path)
    return path


def write_csv_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> None:
    """Write the tables concurrently as CSV, each under its own name."""
    map_concurrently(spark, lambda name: write_csv(tables[name], folder, name), tables)


def _write_partitioned(
    df: DataFrame, path: str, partition_column: str, **options: str
) -> None:
    """Write partitioned Parquet using concurrent output writers to avoid a shuffle or sort.

    A task that sees more partitions than the open file limit falls back to sorting its remaining rows.
    """
    conf = df.sparkSession.conf
    is_unset = conf.get(_MAX_OPEN_FILES_KEY, None) is None
    if is_unset:
        conf.set(_MAX_OPEN_FILES_KEY, _MAX_OPEN_FILES)
    try:
        df.write.mode("overwrite").options(**options).partitionBy(
            partition_column
        ).parquet(path)
    finally:
        if is_unset:
            conf.unset(_MAX_OPEN_FILES_KEY)


def write_table(
    df: DataFrame, folder: str, name: str, partition_by: str | None = None
) -> DataFrame:
    """Write Parquet files to ``folder/name.parquet`` and return the stored table."""
    path = _resolve_output_path(df.sparkSession, folder, f"{name}.parquet")
    if partition_by:
        _write_partitioned(df, path, partition_by)
    else:
        df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def overwrite_partition(
    df: DataFrame, folder: str, name: str, partition_column: str, value: int
) -> DataFrame:
    """Overwrite one partition of a stored table with the matching rows of ``df`` and return the table.

    Other partitions are not touched. New files are staged and then moved into place, so a failure during
    computation leaves the old partition intact, and any interrupted run can be retried.
    """
    spark = df.sparkSession
    path = _resolve_output_path(spark, folder, f"{name}.parquet")
    partition_df = materialize(df.filter(F.col(partition_column) == value))
    if partition_df.isEmpty():
        # Dynamic partition overwrite only replaces partitions that receive rows, so clear this one directly.
        partition_df.drop(partition_column).write.mode("overwrite").parquet(
            join_path(path, f"{partition_column}={value:d}")
        )
    else:
        _write_partitioned(
            partition_df, path, partition_column, partitionOverwriteMode="dynamic"
        )
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
