"""Test helpers for order-insensitive result comparison and running reference SQL in DuckDB."""

import contextlib
import csv
import io
import os
import uuid
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession


def get_data_dir(name: str) -> str:
    """Return the directory of a test dataset, such as 'sf0.01'."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB with each Parquet file in the directory registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(sql))


def collect_row_counts(df: DataFrame) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, df.collect()))


def _flatten_list_columns(table: pa.Table) -> pa.Table:
    """Expand each list column into one column per element position."""
    columns = {}
    for name, column in zip(table.column_names, table.columns):
        if pa.types.is_list(column.type):
            max_length = pc.max(pc.list_value_length(column)).as_py() or 0
            columns |= {
                f"{name}_{index}": pc.list_element(column, index)
                for index in range(max_length)
            }
        else:
            columns[name] = column
    return pa.table(columns)


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by non-float columns, then by float columns rounded so that floating-point noise cannot reorder rows."""
    float_columns = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = {
        name: table[name] for name in table.column_names if name not in float_columns
    }
    sort_keys |= {
        name: pc.round(pc.multiply(table[name], np.pi * 1e6)) for name in float_columns
    }
    return table.take(
        pc.sort_indices(
            pa.table(sort_keys), [(name, "ascending") for name in sort_keys]
        )
    )


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order. Floats are compared with a tolerance of 1e-9."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual = _sort_table(_flatten_list_columns(actual))
    expected = _sort_table(_flatten_list_columns(expected))
    assert actual.schema.types == expected.schema.types
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert (
                actual[name].is_null().equals(expected[name].is_null())
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, atol=1e-9, err_msg=name
            )
        elif not actual[name].equals(expected[name]):
            pairs = zip(actual[name].to_pylist(), expected[name].to_pylist())
            raise AssertionError(
                f"{name} differs: {[pair for pair in pairs if pair[0] != pair[1]][:5]}"
            )


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame equals the result of running the SQL on the tables in the directory."""
    assert_tables_equal(df.toArrow(), run_sql(data_dir, sql))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. Once the DataFrame has been collected, this is the final executed plan."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue().split("== Initial Plan ==")[0]


@contextlib.contextmanager
def count_jobs(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the IDs of the Spark jobs started inside the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    job_ids.extend(sc.statusTracker().getJobIdsForGroup(job_group))


def read_csv_files(path: str | Path) -> list[dict[str, str]]:
    """Read the records from a directory of CSV part files in filename order, without Spark."""
    contents = [
        file.read_bytes().decode() for file in sorted(Path(path).glob("part-*.csv"))
    ]
    return [
        record
        for text in contents
        for record in csv.DictReader(io.StringIO(text, newline=""))
    ]
