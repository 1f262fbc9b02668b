"""Validation filters that drop or nullify missing and invalid values.

Rules that allow nulls also skip columns that are missing from the DataFrame.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from stintwise.functions.common import all_of, quoted
from stintwise.functions.csv_text import NULL_MARKERS
from stintwise.functions.numbers import Range, finite_sql
from stintwise.operators.columns import (
    rename_by_position,
    columns_of_type,
    existing_columns,
    transform_columns,
    with_sql_columns,
)


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every floating-point column."""
    return with_sql_columns(
        df,
        {name: finite_sql(name) for name in columns_of_type(df, DoubleType, FloatType)},
    )


def nullify_missing_markers_sql(name: str) -> str:
    """Return SQL that replaces missing-value markers such as '' and 'N/A' with null in a string column."""
    markers = ", ".join(f"'{marker}'" for marker in NULL_MARKERS)
    return f"IF({quoted(name)} IN ({markers}), NULL, {quoted(name)})"


def nullify_missing_markers(df: DataFrame) -> DataFrame:
    """Replace NaN, infinite values and markers such as '' and 'N/A' with null. Duplicate column names are allowed."""
    positional_df = rename_by_position(df)
    expressions = {
        name: nullify_missing_markers_sql(name)
        for name in columns_of_type(positional_df, StringType)
    }
    return nullify_non_finite(with_sql_columns(positional_df, expressions)).toDF(
        *df.columns
    )


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """Drop rows that contain a null or NaN.

    ``dropna`` is a single predicate over all columns, which forces them all through every upstream join. With one
    predicate per column, Spark can push each down separately and eliminate those on columns filled with a constant.
    """
    predicates = [f"{quoted(name)} IS NOT NULL" for name in df.columns]
    predicates += [
        f"NOT isnan({quoted(name)})"
        for name in columns_of_type(df, DoubleType, FloatType)
    ]
    return df.filter(" AND ".join(predicates) or "true")


def filter_equals_ci(df: DataFrame, column: str, value: str) -> DataFrame:
    """Keep rows where ``column`` equals ``value``, ignoring case."""
    return df.filter(F.lower(column) == value.lower())


def filter_range(df: DataFrame, bounds: Mapping[str, Range]) -> DataFrame:
    """Keep rows whose values are all within their ranges. Nulls fail the check."""
    return df.filter(all_of(bound.contains(name) for name, bound in bounds.items()))


def drop_out_of_range_rows(df: DataFrame, bounds: Mapping[str, Range]) -> DataFrame:
    """Drop rows with any out-of-range value. Nulls pass the check."""
    return df.filter(
        all_of(
            F.isnull(name) | bounds[name].contains(name)
            for name in existing_columns(df, bounds)
        )
    )


def nullify_out_of_range(df: DataFrame, bounds: Mapping[str, Range]) -> DataFrame:
    """Replace out-of-range values with null, keeping all rows."""
    return transform_columns(df, bounds, lambda name: bounds[name].keep(name))


def drop_sentinel_rows(
    df: DataFrame, columns: Iterable[str], sentinel: object = 0
) -> DataFrame:
    """Drop rows where any of the columns equals the sentinel value. Nulls pass the check."""
    return df.filter(
        all_of(
            ~F.equal_null(name, F.lit(sentinel))
            for name in existing_columns(df, columns)
        )
    )
