"""Median and mode imputation of missing values.

``scope`` lists grouping columns, such as team, whose groups are imputed independently of each other.
"""

from collections.abc import Sequence
from itertools import compress

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from stintwise.functions.aggregates import first_by
from stintwise.functions.common import quoted
from stintwise.functions.numbers import finite_sql, round_to_integer
from stintwise.operators.columns import (
    columns_of_type,
    transform_columns,
    with_sql_columns,
)
from stintwise.operators.joins import join_null_safe
from stintwise.operators.quantiles import exact_medians
from stintwise.operators.reshape import melt
from stintwise.sources.scratch import materialize


def _fill_column_name(column: str) -> str:
    return f"_fill_{column}"


def _apply_fill_values(
    df: DataFrame, fill_values: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    # Materialize the fill values so Spark knows their size and can avoid shuffling the table on low-cardinality keys.
    joined = join_null_safe(df, materialize(fill_values) if keys else fill_values, keys)
    expressions = {
        column: f"coalesce({quoted(column)}, {quoted(_fill_column_name(column))})"
        for column in columns
    }
    return with_sql_columns(joined, expressions).drop(*map(_fill_column_name, columns))


def _profile_missing_values(
    df: DataFrame, columns: Sequence[str], by: Sequence[str], scope: Sequence[str]
) -> tuple[int, int, list[str], list[str]]:
    """Collect the statistics for both imputation steps in a single pass.

    Returns the row count, the size of the largest group, the columns with nulls, and the columns that will still
    have nulls after group-level imputation.
    """
    counts = [
        F.expr(f"count({quoted(name)}) AS _values{index}")
        for index, name in enumerate(columns)
    ]
    group_counts = df.groupBy(*scope, *by).agg(F.count("*").alias("_rows"), *counts)
    null_key_sql = "".join(f" OR {quoted(name)} IS NULL" for name in by)
    n_rows, max_group_size, *flags = group_counts.selectExpr(
        "sum(_rows)",
        "max(_rows)",
        *[f"any(_values{index} < _rows)" for index in range(len(columns))],
        *[
            f"any(_values{index} < _rows AND (_values{index} = 0{null_key_sql}))"
            for index in range(len(columns))
        ],
    ).first()
    return (
        n_rows,
        max_group_size,
        list(compress(columns, flags)),
        list(compress(columns, flags[len(columns) :])),
    )


def impute_group_median(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    scope: Sequence[str] = (),
) -> DataFrame:
    """Impute missing values with the exact group median, then fall back to the median of the partly imputed column.

    NaN and infinite values count as missing. Rows with a null in ``by`` skip the first step. An all-null column
    stays null. Integer columns remain integers, so their imputed values are rounded half to even at the end.
    """
    if not columns:
        return df
    integer_columns = columns_of_type(df, IntegralType)
    df = with_sql_columns(
        df,
        {
            column: finite_sql(column)
            for column in columns
            if column not in integer_columns
        },
    )
    n_rows, max_group_size, null_columns, fallback_columns = _profile_missing_values(
        df, columns, by, scope
    )
    steps = (
        [(list(by), null_columns, max_group_size), ([], fallback_columns, n_rows)]
        if by
        else [([], null_columns, max_group_size)]
    )
    for group_keys, target_columns, known_rows in steps:
        if target_columns:
            keys = [*scope, *group_keys]
            median_columns = {_fill_column_name(name): name for name in target_columns}
            df = _apply_fill_values(
                df,
                exact_medians(
                    df.dropna(subset=group_keys),
                    keys,
                    median_columns,
                    known_rows=known_rows,
                ),
                keys,
                target_columns,
            )
    return transform_columns(
        df,
        set(integer_columns) - set(columns_of_type(df, IntegralType)),
        round_to_integer,
    )


def value_counts(
    df: DataFrame, columns: Sequence[str], scope: Sequence[str] = ()
) -> DataFrame:
    """Count the occurrences of each non-null ``value`` in each string column, using a single shuffle."""
    return melt(df, scope, columns).groupBy(*scope, "column_name", "value").count()


def mode_from_counts(condition: Column | None = None) -> Column:
    """Return an aggregate that computes the mode from ``value_counts`` output. Ties go to the smallest value."""
    return first_by("value", F.struct(F.negative("count"), "value"), condition)


def impute_mode(
    df: DataFrame, columns: Sequence[str], scope: Sequence[str] = ()
) -> DataFrame:
    """Impute nulls in string columns with the column's mode. An all-null column stays null."""
    if not columns:
        return df
    modes = [
        mode_from_counts(F.col("column_name") == name).alias(_fill_column_name(name))
        for name in columns
    ]
    return _apply_fill_values(
        df, value_counts(df, columns, scope).groupBy(*scope).agg(*modes), scope, columns
    )
