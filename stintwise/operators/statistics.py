"""Exact descriptive statistics. All of them use map-side aggregation before shuffling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from stintwise.functions.common import all_of, nested_literal, quoted
from stintwise.functions.numbers import finite_sql, round_half_even
from stintwise.operators.columns import columns_of_type, reorder_columns
from stintwise.operators.filters import nullify_non_finite
from stintwise.operators.imputation import mode_from_counts, value_counts
from stintwise.operators.joins import join_null_safe
from stintwise.operators.ordering import ordinal_rank
from stintwise.operators.quantiles import exact_medians, exact_quantiles
from stintwise.operators.reshape import melt
from stintwise.session import create_literal_df
from stintwise.sources.scratch import checkpoint, materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Values this close below a bin edge are treated as on the edge, so floating-point error cannot change their bin.
_EDGE_TOLERANCE = 1e-9
_IQR_MULTIPLIER = 1.5


def _placeholder_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one placeholder row per column, so that all-null columns still appear in a summary."""
    return create_literal_df(
        df.sparkSession,
        [{"column_name": name} for name in columns],
        "column_name string",
    )


def _sort_by_column_order(summary_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sort a summary with one row per column into the source table's column order."""
    position = F.array_position(
        nested_literal(list(columns), "array<string>"), F.col("column_name")
    )
    return summary_df.repartition(1).sortWithinPartitions(position)


def table_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row: ``n_rows``, ``n_columns``, ``n_distinct_rows`` and ``n_keys`` (distinct keys without nulls)."""
    row_counts_df = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    key_counts_df = row_counts_df.groupBy(*keys).agg(
        F.sum("_copies").alias("_rows"), F.count("*").alias("_distinct")
    )
    return key_counts_df.agg(
        F.zeroifnull(F.sum("_rows")).alias("n_rows"),
        F.lit(len(df.columns)).alias("n_columns"),
        F.zeroifnull(F.sum("_distinct")).alias("n_distinct_rows"),
        F.count_if(all_of(F.isnotnull(name) for name in keys)).alias("n_keys"),
    )


def numeric_profile(values_df: DataFrame, known_rows: int | None = None) -> DataFrame:
    """Compute count, mean, exact median, sample stddev, min and max of the finite ``value`` per ``column_name``."""
    aggregates = [
        F.count("value").alias("n_values"),
        F.avg("value").alias("mean_value"),
        F.stddev_samp("value").alias("std_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    ]
    summary_df = exact_medians(
        values_df, ["column_name"], {"median_value": "value"}, aggregates, known_rows
    )
    return reorder_columns(summary_df, first=["column_name", "n_values", "mean_value"])


def numeric_summary(df: DataFrame) -> DataFrame:
    """Return the ``numeric_profile`` of each numeric column."""
    columns = columns_of_type(df, NumericType)
    numeric_df = df.selectExpr(
        *[f"double({finite_sql(name)}) AS {quoted(name)}" for name in columns]
    )
    values_df = melt(numeric_df, [], columns).unionByName(
        _placeholder_rows(df, columns), allowMissingColumns=True
    )
    return _sort_by_column_order(
        numeric_profile(values_df, known_rows=df.count()), columns
    )


def text_profile(counts_df: DataFrame) -> DataFrame:
    """Compute each column's non-null count, distinct count and mode (smallest on ties) from ``value_counts``."""
    return (
        counts_df.fillna({"count": 0})
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("n_values"),
            F.count("value").alias("n_distinct"),
            mode_from_counts().alias("top_value"),
            F.max("count").alias("top_count"),
        )
    )


def categorical_summary(df: DataFrame) -> DataFrame:
    """Return the ``text_profile`` of each string column."""
    columns = columns_of_type(df, StringType)
    counts_df = value_counts(df, columns).unionByName(
        _placeholder_rows(df, columns), allowMissingColumns=True
    )
    return _sort_by_column_order(text_profile(counts_df), columns)


def group_means(
    df: DataFrame,
    label: str,
    value: str,
    within: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute ``n_rows`` and the ``mean`` value to 2 decimals, grouped by ``within`` and ``label``.

    Rows with a null label or value are excluded. ``weight`` optionally names a column of frequency weights.
    """
    row_weight = F.col(weight) if weight else F.lit(1)
    mean = F.sum(F.col(value) * row_weight) / F.sum(row_weight)
    return (
        df.dropna(subset=[label, value])
        .groupBy(*within, label)
        .agg(F.sum(row_weight).alias("n_rows"), round_half_even(mean, 2).alias("mean"))
    )


def ranked_group_mean(
    df: DataFrame,
    label: str,
    value: str,
    within: Sequence[str] = (),
    weight: str | None = None,
    fixed_labels: bool = False,
) -> DataFrame:
    """Return ``group_means`` with each label's rank (``place``) by descending mean, breaking ties by label.

    Set ``fixed_labels`` when the labels come from a fixed vocabulary to skip the cardinality check.
    """
    means_df = group_means(df, label, value, within, weight)
    order = [F.desc("mean"), label]
    if fixed_labels:
        return means_df.withColumn(
            "place", F.row_number().over(Window.partitionBy(*within).orderBy(*order))
        )
    ranked_df = ordinal_rank(checkpoint(means_df), within, order, "place")
    return ranked_df.withColumn("place", F.col("place").cast("int"))


def group_median(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Compute ``n_values`` and the exact ``median_value`` of the finite values per group, excluding null keys."""
    valid_df = nullify_non_finite(df.select(*keys, value)).dropna(subset=list(keys))
    medians_df = exact_medians(
        valid_df, keys, {"median_value": value}, [F.count(value).alias("n_values")]
    )
    return medians_df.select(*keys, "n_values", "median_value")


def category_distribution(df: DataFrame, outer_col: str, inner_col: str) -> DataFrame:
    """Compute ``n_rows`` for each observed pair of categories, and its ``share`` of the outer category."""
    counts_df = (
        df.dropna(subset=[outer_col, inner_col])
        .groupBy(outer_col, inner_col)
        .agg(F.count("*").alias("n_rows"))
    )
    totals_df = join_null_safe(
        counts_df,
        counts_df.groupBy(outer_col).agg(F.sum("n_rows").alias("_total")),
        [outer_col],
    )
    return totals_df.select(
        outer_col,
        inner_col,
        "n_rows",
        (F.col("n_rows") / F.col("_total")).alias("share"),
    )


def scatter_table(
    df: DataFrame, point_cols: Sequence[str], distinct: str | None = None
) -> DataFrame:
    """Aggregate to distinct scatter plot points with ``n_rows`` and, optionally, ``n_distinct`` for one column."""
    distinct_count = (
        [F.count_distinct(distinct).alias("n_distinct")] if distinct else []
    )
    return df.groupBy(*point_cols).agg(F.count("*").alias("n_rows"), *distinct_count)


def histogram(df: DataFrame, column: str, bins: int = 40) -> DataFrame:
    """Count the finite values in equal-width bins from min to max, returning ``bin_no``, its edges and ``n_values``.

    Empty bins are included. Each bin includes its lower edge, and the last also includes its upper edge. A constant
    column yields a single bin, and a column without finite values yields no rows.
    """
    values_df = nullify_non_finite(
        df.select(F.col(column).cast("double").alias("value"))
    ).dropna()
    low, high = values_df.agg(F.min("value"), F.max("value")).first()
    if low is None:
        low, high, bins = 0.0, 0.0, 0
    elif high - low <= _EDGE_TOLERANCE:
        high, bins = low, 1
    bin_width = (high - low) / max(bins, 1)

    bin_index = F.floor(
        F.try_divide(F.col("value") - low + _EDGE_TOLERANCE, F.lit(bin_width))
    )
    binned_df = values_df.select(
        F.least(bin_index, F.lit(bins - 1)).alias("id"), "value"
    )
    all_bins_df = binned_df.unionByName(
        df.sparkSession.range(bins, numPartitions=1), allowMissingColumns=True
    )
    index = F.col("id")
    return (
        all_bins_df.groupBy(index)
        .agg(F.count("value").alias("n_values"))
        .select(
            (index + 1).cast("int").alias("bin_no"),
            (low + index * bin_width).alias("bin_low"),
            F.when(index == bins - 1, high)
            .otherwise(low + (index + 1) * bin_width)
            .alias("bin_high"),
            "n_values",
        )
    )


def box_stats(df: DataFrame, column: str, keys: Sequence[str] = ()) -> DataFrame:
    """Compute box plot statistics per group: exact quartiles, whiskers within 1.5 IQR, and the outlier count."""
    values_df = nullify_non_finite(
        df.select(*keys, F.col(column).cast("double").alias("_value"))
    ).dropna()
    quartiles_df = exact_quantiles(
        values_df, keys, {name: ("_value", p) for name, p in QUARTILES.items()}
    )
    value = F.col("_value")
    q1 = F.col("q1")
    q3 = F.col("q3")
    fence_offset = (q3 - q1) * _IQR_MULTIPLIER
    within_fences = F.when(value.between(q1 - fence_offset, q3 + fence_offset), value)
    return (
        join_null_safe(
            values_df, materialize(quartiles_df) if keys else quartiles_df, keys
        )
        .groupBy(*keys, *QUARTILES)
        .agg(
            F.count("*").alias("n_values"),
            F.min(within_fences).alias("whisker_low"),
            F.max(within_fences).alias("whisker_high"),
            F.count_if(F.isnull(within_fences)).alias("n_outliers"),
        )
        .select(
            *keys, "n_values", *QUARTILES, "whisker_low", "whisker_high", "n_outliers"
        )
    )
