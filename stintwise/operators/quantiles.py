"""Exact quantiles for groups of any size.

Spark's exact ``percentile`` collects all values of a group in one task, which is fine for small groups.
Large groups are instead aggregated to a count per distinct value. Cumulative counts, distributed across
tasks where needed, then identify the value at the requested rank.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stintwise.functions.common import quoted
from stintwise.operators.joins import join_null_safe
from stintwise.operators.ordering import with_running_totals
from stintwise.operators.sizing import find_hot_groups
from stintwise.sources.scratch import materialize

QuantileSpecs = Mapping[str, tuple[str, float]]


def _small_group_quantile_aggs(specs: QuantileSpecs, weight_sql: str) -> list[Column]:
    """Build ``percentile`` aggregates. Those on the same column differ only by array index, so they share a buffer."""
    aggregates = []
    for name, (column, probability) in specs.items():
        probabilities = [
            p for spec_column, p in specs.values() if spec_column == column
        ]
        agg_sql = f"percentile({quoted(column)}, array({', '.join(f'{p}D' for p in probabilities)}), {weight_sql})"
        aggregates.append(
            F.expr(f"{agg_sql}[{probabilities.index(probability)}] AS {quoted(name)}")
        )
    return aggregates


def _quantiles_from_value_counts(
    df: DataFrame, keys: Sequence[str], specs: QuantileSpecs, weight_sql: str
) -> DataFrame:
    """Compute quantiles from cumulative value counts, for groups of any size with at least one non-null value."""
    columns = list(dict.fromkeys(column for column, _ in specs.values()))
    value_array = F.expr(
        f"array({', '.join(f'double({quoted(column)})' for column in columns)})"
    )
    series_keys = [*keys, "_column"]
    long_df = df.select(
        *keys,
        F.expr(weight_sql).alias("_copies"),
        F.posexplode(value_array).alias("_column", "_value"),
    )
    grouped_by_value = long_df.dropna(subset=["_value"]).groupBy(*series_keys, "_value")
    counts_df = materialize(grouped_by_value.agg(F.sum("_copies").alias("_copies")))
    sizes_df = materialize(
        counts_df.groupBy(*series_keys).agg(F.sum("_copies").alias("_size"))
    )
    ranked_df = join_null_safe(
        with_running_totals(counts_df, series_keys, ["_value"], {"_up_to": "_copies"}),
        sizes_df,
        series_keys,
    )

    # A value occupies the zero-based positions from _up_to - _copies to _up_to - 1. Quantile p lies at
    # position (_size - 1) * p, so only the values at the floor and ceiling of that position are needed.
    near_rank_predicate = " OR ".join(
        f"(_size - 1) * {probability}D BETWEEN _up_to - _copies - 1 AND _up_to"
        for probability in sorted({probability for _, probability in specs.values()})
    )
    quantile_aggs = []
    for name, (column, probability) in specs.items():
        position = (
            f"IF(_column = {columns.index(column)}, (_size - 1) * {probability}D, NULL)"
        )
        lower, upper = (
            f"min(_value) FILTER (WHERE _up_to > {round_fn}({position}))"
            for round_fn in ("floor", "ceil")
        )
        fraction = f"max({position} % 1)"
        interpolated = f"IF({lower} = {upper}, {lower}, (1 - {fraction}) * {lower} + {fraction} * {upper})"
        quantile_aggs.append(F.expr(f"{interpolated} AS {quoted(name)}"))
    return ranked_df.filter(near_rank_predicate).groupBy(*keys).agg(*quantile_aggs)


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    specs: QuantileSpecs,
    also: Sequence[Column] = (),
    known_rows: int | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles per group. Nulls are ignored; the input must not contain NaN.

    ``specs`` maps each output column to an input column and a probability. ``also`` lists additional aggregates
    to return after them. ``known_rows``, an upper bound on any group's row count, can let the size check be skipped.
    ``weight`` names a column of positive integer frequency weights.
    """
    weight_sql = quoted(weight) if weight else "1L"
    hot_keys_df = find_hot_groups(df, keys, known_rows)
    if hot_keys_df is None:
        return df.groupBy(*keys).agg(
            *_small_group_quantile_aggs(specs, weight_sql), *also
        )

    hot_rows_df = join_null_safe(df, hot_keys_df, keys, "left_semi") if keys else df
    hot_groups_df = (
        hot_rows_df.groupBy(*keys).agg(*also) if also else hot_keys_df.select(*keys)
    )
    hot_result_df = join_null_safe(
        hot_groups_df,
        _quantiles_from_value_counts(hot_rows_df, keys, specs, weight_sql),
        keys,
    )
    hot_result_df = hot_result_df.selectExpr(
        *map(quoted, [*keys, *specs, *hot_groups_df.columns[len(keys) :]])
    )
    if not keys:
        return hot_result_df
    return (
        join_null_safe(df, hot_keys_df, keys, "left_anti")
        .groupBy(*keys)
        .agg(*_small_group_quantile_aggs(specs, weight_sql), *also)
        .union(hot_result_df)
    )


def exact_medians(
    df: DataFrame,
    keys: Sequence[str],
    specs: Mapping[str, str],
    also: Sequence[Column] = (),
    known_rows: int | None = None,
) -> DataFrame:
    """Compute medians with ``exact_quantiles``; ``specs`` maps each output column to an input column."""
    return exact_quantiles(
        df,
        keys,
        {name: (column, 0.5) for name, column in specs.items()},
        also,
        known_rows,
    )
