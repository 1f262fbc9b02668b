"""Skew-resistant sorting, ranking and running totals that never send a large group or a whole table to one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stintwise.functions.aggregates import first_by, last_by, nulls_last_sort_key
from stintwise.functions.common import ColumnOrName
from stintwise.operators.joins import join_null_safe
from stintwise.operators.sizing import find_hot_groups
from stintwise.sources.scratch import checkpoint

_SLICE = "_slice"
_POSITION = "_position"


def _range_partition_and_sort(
    df: DataFrame, order: Sequence[ColumnOrName]
) -> DataFrame:
    """Sort globally by range partitioning and then sorting within each partition.

    The source partition ID breaks ties, so a large run of equal sort keys is split across several
    ranges. Unlike a random salt, it stays the same when a failed task is retried.
    """
    salted_df = df.withColumn("_origin", F.spark_partition_id())
    return (
        salted_df.repartitionByRange(*order, "_origin")
        .drop("_origin")
        .sortWithinPartitions(*order)
    )


def _materialize_sorted_slices(
    df: DataFrame, order: Sequence[ColumnOrName]
) -> DataFrame:
    """Sort into slices (range partitions), adding the slice ID and a position that is consecutive within it.

    Range bounds are sampled, so the result is checkpointed to give every downstream step the same slices.
    """
    position_cols = {
        _SLICE: F.spark_partition_id(),
        _POSITION: F.monotonically_increasing_id(),
    }
    return checkpoint(_range_partition_and_sort(df, order).withColumns(position_cols))


def sort_order(columns: Sequence[str], descending: Sequence[str] = ()) -> list[Column]:
    """Return sort expressions with nulls last, ascending except for the columns in ``descending``."""
    return [
        F.desc_nulls_last(name) if name in descending else F.asc_nulls_last(name)
        for name in columns
    ]


def sort_rows(
    df: DataFrame, columns: Sequence[str], descending: Sequence[str] = ()
) -> DataFrame:
    """Sort the table globally with nulls last, so that its output files are in order when listed by name."""
    return _range_partition_and_sort(df, sort_order(columns, descending))


def with_global_row_number(
    df: DataFrame, order: Sequence[ColumnOrName], name: str = "row_no"
) -> DataFrame:
    """Sort the whole table and add a 1-based row number, shuffling the rows only once."""
    sorted_df = _materialize_sorted_slices(df, order)
    sizes_df = sorted_df.groupBy(_SLICE).agg(
        F.count("*").alias("size"), F.max(_POSITION).alias("last_position")
    )
    # There is one row per shuffle partition, so the unpartitioned window and the broadcast stay small.
    last_row_number = F.sum("size").over(Window.orderBy(_SLICE))
    offsets_df = F.broadcast(
        sizes_df.select(
            _SLICE, (last_row_number - F.col("last_position")).alias("_shift")
        )
    )
    return sorted_df.join(offsets_df, _SLICE).select(
        (F.col(_POSITION) + F.col("_shift")).alias(name), *df.columns
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    amounts: Mapping[str, ColumnOrName],
    known_rows: int | None = None,
) -> DataFrame:
    """Add the cumulative sum of each named amount within its group, including the current row.

    Amounts must not be null. If a group is too large for one task, the table is range partitioned into slices.
    Each slice is summed independently, then offset by the group's total from the preceding slices. Pass
    ``known_rows``, an upper bound on any group's row count, to let the size check be skipped.
    """

    def add_cumulative_sums(
        input_df: DataFrame, partition_cols: Sequence[str]
    ) -> DataFrame:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return input_df.withColumns(
            {name: F.sum(amount).over(window) for name, amount in amounts.items()}
        )

    if find_hot_groups(df, keys, known_rows) is None:
        return add_cumulative_sums(df, keys)

    sorted_df = _materialize_sorted_slices(df, [*keys, *order])
    slice_keys = [*keys, _SLICE]
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(_SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        sorted_df.groupBy(*slice_keys)
        .agg(*[F.sum(amount).alias(name) for name, amount in amounts.items()])
        .select(
            *slice_keys,
            *[
                F.sum(name).over(preceding_window).alias(f"_carried_{name}")
                for name in amounts
            ],
        )
        .dropna(subset=[f"_carried_{name}" for name in amounts])
    )
    # Only a slice's first group can start in an earlier slice, so at most one row per shuffle partition is broadcast.
    totals_df = join_null_safe(
        add_cumulative_sums(sorted_df, slice_keys), F.broadcast(offsets_df), slice_keys
    )
    return totals_df.select(
        *df.columns,
        *[
            (F.col(name) + F.zeroifnull(f"_carried_{name}")).alias(name)
            for name in amounts
        ],
    )


def ordinal_rank(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    name: str,
    known_rows: int | None = None,
) -> DataFrame:
    """Add a 1-based bigint row number within each group. Tied rows get consecutive numbers."""
    return with_running_totals(df, keys, order, {name: F.lit(1)}, known_rows)


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    k: int,
    name: str = "place",
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, each task limits every group
    to ``k`` rows before the shuffle, so large groups do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(name, row_number).filter(F.col(name) <= k)


def _non_key_struct(df: DataFrame, keys: Sequence[str]) -> Column:
    return F.struct(*[name for name in df.columns if name not in keys])


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    count_name: str | None = None,
) -> DataFrame:
    """Return the first row per key by ascending ``order``, nulls last, optionally with the key's row count."""
    first_df = df.groupBy(*keys).agg(
        first_by(_non_key_struct(df, keys), nulls_last_sort_key(*order)).alias("_row"),
        F.count("*").alias("_rows"),
    )
    count_cols = [F.col("_rows").alias(count_name)] if count_name else []
    return first_df.select(*keys, "_row.*", *count_cols)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the row with the largest ``order`` per key, treating null as the smallest value."""
    last_df = df.groupBy(*keys).agg(
        last_by(_non_key_struct(df, keys), F.struct(*order)).alias("_row")
    )
    return last_df.select(*keys, "_row.*")


def best_per_group(
    df: DataFrame, keys: Sequence[str], score_col: str, tiebreak: Sequence[str]
) -> DataFrame:
    """Return the highest-scoring row in each group, breaking ties by the smallest ``tiebreak``."""
    return first_per_key(df, keys, [F.negative(score_col), *tiebreak])
