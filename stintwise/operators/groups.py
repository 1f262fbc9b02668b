"""Group-level features, e.g. per drive or race, and features of a row relative to its group.

Aggregates are joined back to the rows instead of using window functions, so no group is confined to a single task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stintwise.functions.aggregates import first_by, last_by
from stintwise.operators.joins import join_null_safe
from stintwise.operators.ordering import top_k_per_group
from stintwise.operators.quantiles import exact_medians


def aggregate(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Return one row per group with the named aggregates."""
    if not aggregates:
        return df.select(*keys).distinct()
    return df.groupBy(*keys).agg(
        *[expression.alias(name) for name, expression in aggregates.items()]
    )


def group_stats(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Join each group's named aggregates to its rows. Rows with a null key belong to no group and get nulls."""
    return join_null_safe(
        df, aggregate(df.dropna(subset=list(keys)), keys, aggregates), keys
    )


def first_last(column: str, order_by: str) -> tuple[Column, Column]:
    """Return first and last value aggregates, ordered by ``order_by`` then value, skipping rows with either null."""
    sort_key = F.struct(order_by, column)
    is_complete = F.isnotnull(order_by) & F.isnotnull(column)
    return first_by(column, sort_key, is_complete), last_by(
        column, sort_key, is_complete
    )


def nth_smallest(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    n: int,
    name: str,
    distinct: bool = False,
) -> DataFrame:
    """Return the ``n``-th smallest value of each group that has one. Duplicates count unless ``distinct`` is set."""
    values = df.select(*keys, column).filter(F.isnotnull(column))
    smallest = top_k_per_group(
        values.distinct() if distinct else values, keys, [column], n, "_place"
    )
    return smallest.filter(F.col("_place") == n).select(
        *keys, F.col(column).alias(name)
    )


def deviation_from_median(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    median_name: str,
    deviation_name: str,
) -> DataFrame:
    """Add the exact median of each row's group, and the row's value minus that median."""
    with_median = join_null_safe(
        df, exact_medians(df, keys, {median_name: column}), keys
    )
    return with_median.withColumn(deviation_name, F.col(column) - F.col(median_name))


def subgroup_mean_gap(
    df: DataFrame, outer_keys: Sequence[str], inner_keys: Sequence[str], column: str
) -> DataFrame:
    """Compare each subgroup's mean with the mean over all rows of its outer group.

    Returns one row per subgroup, with ``n_values``, ``inner_mean``, ``outer_mean`` and their difference ``gap``.
    """
    mean = F.avg(column)
    subgroups = aggregate(
        df,
        [*outer_keys, *inner_keys],
        {"n_values": F.count(column), "inner_mean": mean},
    )
    joined = join_null_safe(
        subgroups, aggregate(df, outer_keys, {"outer_mean": mean}), outer_keys
    )
    return joined.withColumn("gap", F.col("inner_mean") - F.col("outer_mean"))
