"""Reshaping between long and wide tables."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from stintwise.functions.aggregates import first_by, nulls_last_sort_key, within
from stintwise.functions.common import quoted


def melt(
    df: DataFrame,
    id_cols: Sequence[str],
    columns: Sequence[str],
    name: str = "column_name",
    value: str = "value",
) -> DataFrame:
    """Unpivot the columns into one row per non-null value, labelled with its source column name."""
    return df.unpivot(list(id_cols), list(map(quoted, columns)), name, value).filter(
        F.isnotnull(value)
    )


def pivot_first(
    pivot_col: str,
    pivot_values: Sequence[int],
    order: Sequence[str],
    value_cols: Mapping[str, str],
    window: WindowSpec | None = None,
) -> dict[str, Column]:
    """Build named aggregates that pivot the first row per pivot value into columns, or nulls if there is no row.

    ``value_cols`` maps an output name pattern, such as ``'stint{}_length'``, to its source column. Unlike
    ``GroupedData.pivot``, these can share one shuffle with a group's other aggregates.
    """
    row = F.struct(*value_cols.values())
    sort_key = nulls_last_sort_key(*order)
    first_rows = {
        value: within(first_by(row, sort_key, where=F.col(pivot_col) == value), window)
        for value in pivot_values
    }
    return {
        pattern.format(value): first_row[column]
        for pattern, column in value_cols.items()
        for value, first_row in first_rows.items()
    }


def stack(tables: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union the tables by column name, adding a first column that names each row's source table."""
    labelled_dfs = [
        df.select(F.lit(label).alias(label_col), "*") for label, df in tables.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_dfs
    )
