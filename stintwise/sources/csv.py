"""Readers for CSV files whose headers may differ from file to file.

Headers are treated as data rather than schema. Each file's header is resolved once to the positions of the requested
columns, and its records are then read by position. As a result, neither the query plan nor the number of jobs depends
on the number of distinct headers.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from stintwise.functions import csv_text
from stintwise.functions.common import ColumnOrName, evaluate_once, nested_literal
from stintwise.functions.headers import snake_name_of
from stintwise.operators.columns import with_pushdown_barrier
from stintwise.operators.filters import nullify_missing_markers
from stintwise.sources.csv_splits import scan_lines, scan_records
from stintwise.sources.schemas import Table

# RFC 4180 quoting, preserving whitespace and microsecond timestamp precision.
DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# More distinct column names than this indicates that some files have no header row.
MAX_COLUMNS = 10_000


def find_column_positions(snake_name: Column | str) -> Column:
    """Return the positions of the columns with this normalised name in a file's header, for use in a layout."""
    return F.array_compact(
        F.transform(
            "snake_names", lambda name, position: F.when(name == snake_name, position)
        )
    )


def values_at(positions: ColumnOrName) -> Column:
    """Return a record's fields at the given positions, from left to right, skipping missing values."""
    return F.array_compact(
        F.transform(
            positions,
            lambda position: csv_text.nullify_missing(F.get("fields", position)),
        )
    )


def get_leftmost_value(positions: Column) -> Column:
    """Return the first of ``values_at``. Duplicate headers are rare, so a single field skips building the array."""
    single_value = csv_text.nullify_missing(F.get("fields", F.get(positions, 0)))
    return F.when(F.size(positions) > 1, F.get(values_at(positions), 0)).otherwise(
        single_value
    )


class CsvSource(ABC):
    """Base class for a set of CSV files with header rows. The ``file_key`` columns uniquely identify each file."""

    file_key: tuple[str, ...]

    def __init__(self, files: DataFrame, header: Column):
        self._file_columns = files.columns
        with_headers = files.withColumn("headers", csv_text.parse_fields(header))
        self._files = with_headers.withColumn(
            "snake_names", F.transform("headers", snake_name_of)
        )

    @abstractmethod
    def _with_records(self, files: DataFrame) -> DataFrame:
        """Expand each file row to one row per data record, adding ``record_no``, ``record`` and ``is_unclosed``."""

    def headers(self) -> DataFrame:
        """Return the raw ``headers`` and normalised ``snake_names`` of each file that has a header."""
        return self._files.select(*self.file_key, "headers", "snake_names")

    def records(self, layout: Sequence[Column] = ()) -> DataFrame:
        """Return one row per data record, with ``record_no``, ``fields`` and the header-derived ``layout`` columns.

        ``width`` is the number of header fields. ``overlong_record`` holds the raw text of a record that has more
        fields than its header or an unclosed quote, and is null otherwise.
        """
        layouts = self._files.select(
            *self._file_columns, F.array_size("headers").alias("width"), *layout
        )
        records = with_pushdown_barrier(
            self._with_records(layouts), {"fields": csv_text.parse_fields("record")}
        )
        is_overlong = F.col("is_unclosed") | (F.size("fields") > F.col("width"))
        return records.withColumn(
            "overlong_record", F.when(is_overlong, F.col("record"))
        )

    def overlong_records(self) -> DataFrame:
        """Return the file key, record number and raw text of each overlong record, for quarantining."""
        return (
            self.records()
            .select(*self.file_key, "record_no", "overlong_record")
            .dropna(subset=["overlong_record"])
        )

    def distinct_over_files(self, array_expr: Column) -> list:
        """Collect the distinct elements of a header-derived array across all files, in order of first appearance."""
        entries = self.headers().select(
            *self.file_key, F.posexplode(array_expr).alias("position", "entry")
        )
        first_seen = entries.groupBy("entry").agg(
            F.min(F.struct(*self.file_key, "position")).alias("first")
        )
        rows = first_seen.orderBy("first").limit(MAX_COLUMNS + 1).collect()
        if len(rows) > MAX_COLUMNS:
            raise ValueError(
                f"The files have over {MAX_COLUMNS} different columns; do they all start with a header?"
            )
        return [entry for entry, _ in rows]


class CsvTexts(CsvSource):
    """CSV files stored as rows, with a ``file_id`` and the full content in ``csv_text``. Parsing needs no shuffle.

    Records retain the other columns of their file. An unclosed quote is treated as a literal character.
    """

    file_key = ("file_id",)

    def __init__(self, files: DataFrame):
        super().__init__(files, csv_text.first_record("csv_text"))

    def _with_records(self, files: DataFrame) -> DataFrame:
        records = files.select(
            "*",
            F.posexplode(csv_text.split_records("csv_text")).alias(
                "record_no", "record"
            ),
        )
        data = records.drop("csv_text").filter(F.col("record_no") > 0)
        return data.withColumns(
            {
                "record_no": F.col("record_no").cast("bigint"),
                "is_unclosed": F.lit(False),
            }
        )


def file_name(path: str) -> Column:
    """Extract the URL-decoded file name from a column of paths."""
    # Paths are URIs, in which a plus sign is literal and must not be decoded as a space.
    return F.url_decode(
        F.replace(F.substring_index(path, "/", -1), F.lit("+"), F.lit("%2B"))
    )


class CsvFiles(CsvSource):
    """A CSV file or directory read in one scan. Large files are split across tasks, even with multiline fields."""

    file_key = ("file_path",)

    def __init__(self, spark: SparkSession, path: str):
        self._path = path
        self._lines = scan_lines(spark, path)
        self._scanned = scan_records(self._lines)
        super().__init__(
            self._scanned.headers.withColumnRenamed("record", "header_record"),
            F.col("header_record"),
        )

    def _with_records(self, files: DataFrame) -> DataFrame:
        return self._scanned.data.join(files.drop("header_record"), "file_path", "left")

    def listing(self) -> DataFrame:
        """Return each file's ``file_path`` and ``file_name`` from Spark's listing, since a scan omits empty files."""
        paths = pa.table({"file_path": pa.array(self._lines.inputFiles(), pa.string())})
        # Normalise URIs without a host: the listing uses three slashes where a scan uses one.
        normalized_path = F.regexp_replace("file_path", "^([^:/]+):///", "$1:/").alias(
            "file_path"
        )
        paths_df = self._lines.sparkSession.createDataFrame(paths)
        return paths_df.select(
            normalized_path, file_name("file_path").alias("file_name")
        )

    @staticmethod
    def _column_keys() -> Column:
        """Build the keys that match columns across files: the header and its number of earlier occurrences."""

        def build_key(header: Column, position: Column) -> Column:
            repeats = position - F.size(
                F.array_remove(F.slice("headers", 1, position), header)
            )
            return F.struct(header.alias("header"), repeats.alias("repeats"))

        return F.transform("headers", build_key)

    @cached_property
    def _columns(self) -> list[Row]:
        if columns := self.distinct_over_files(self._column_keys()):
            return columns
        raise ValueError(f"{self._path} has no header")

    def _under_headers(self, condition: Column, record_no_col: str | None) -> DataFrame:
        all_keys = nested_literal(
            [key.asDict() for key in self._columns],
            "array<struct<header: string, repeats: int>>",
        )
        positions = evaluate_once(
            self._column_keys(),
            lambda keys: F.transform(
                all_keys, lambda key: F.array_position(keys, key) - 1
            ),
        )
        records = self.records([positions.cast("array<int>").alias("places")]).filter(
            condition
        )
        columns = {
            f"get(fields, places[{index}])": key.header
            for index, key in enumerate(self._columns)
        }
        if record_no_col:
            columns = {"record_no": record_no_col} | columns
        return nullify_missing_markers(
            records.selectExpr(*columns).toDF(*columns.values())
        )

    def rows(self, record_no_col: str | None = None) -> DataFrame:
        """Return all records as string columns, with missing-value markers converted to null.

        If ``record_no_col`` is given, the per-file record number is prepended under that name. Columns keep their raw
        headers, including duplicates, which Spark's reader would rename. Columns absent from a file or from a short
        record are null. An overlong record fails the job that reads it, because its values are misaligned.
        """
        reason = F.expr(
            "IF(is_unclosed, 'a quote that is never closed', 'a record with more fields than its header')"
        )
        error_message = F.concat(
            file_name("file_path"),
            F.lit(" has "),
            reason,
            F.lit(": "),
            "overlong_record",
        )
        return self._under_headers(
            F.isnull(F.assert_true(F.isnull("overlong_record"), error_message)),
            record_no_col,
        )

    def fitting_rows(self) -> DataFrame:
        """Return the same data as ``rows``, but drop overlong records instead of failing."""
        return self._under_headers(F.isnull("overlong_record"), None)


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or directory using ``CsvFiles.rows``."""
    return CsvFiles(spark, path).rows()


def read_exported_csv(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read a table that ``write_csv`` exported as size-limited files. Fail on a header mismatch or malformed value."""
    schema = ", ".join(
        f"`{table.header(name)}` {data_type}"
        for name, data_type in table.columns.items()
    )
    reader = spark.read.options(
        **DIALECT, multiLine=True, lineSep="\n", enforceSchema=False, mode="FAILFAST"
    )
    return nullify_missing_markers(reader.schema(schema).csv(path).toDF(*table.columns))
