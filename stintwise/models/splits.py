"""Deterministic train/test splits that depend only on a seed and row content, not on row order or partitioning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stintwise import rules
from stintwise.functions.common import quoted
from stintwise.functions.draws import random_uniform
from stintwise.operators.joins import join_null_safe
from stintwise.operators.ordering import with_global_row_number, ordinal_rank
from stintwise.operators.sieves import split_possible_duplicates
from stintwise.operators.sizing import group_limit
from stintwise.sources.scratch import materialize, release

_DRAW_BUCKETS = 4096


def _row_key_expr(df: DataFrame, copy_number_sql: str) -> Column:
    # xxhash64 skips nulls, so hash a null indicator alongside each column.
    hash_inputs = ", ".join(
        f"{column}, {column} IS NULL" for column in map(quoted, df.columns)
    )
    return F.expr(f"xxhash64({hash_inputs}, {copy_number_sql})")


def with_row_key(df: DataFrame, name: str = "row_key") -> DataFrame:
    """Add a deterministic surrogate key: a hash of each row and its sequence number among its duplicates.

    Duplicates are counted and then exploded back into rows, which takes one pass regardless of their number. A row
    with too many duplicates for one task is exploded in chunks that are spread across tasks.
    """
    limit = group_limit(df)
    counts = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    chunks = counts.withColumn(
        "_first", F.explode(F.sequence(F.lit(1), "_copies", F.lit(limit)))
    ).hint("rebalance")
    copy_number = F.explode(
        F.sequence("_first", F.least(F.col("_first") + (limit - 1), "_copies"))
    )
    return chunks.withColumn("_copy", copy_number).select(
        *df.columns, _row_key_expr(df, "_copy").alias(name)
    )


def materialize_with_row_key(df: DataFrame, name: str = "row_key") -> DataFrame:
    """Add the same key as ``with_row_key`` and materialize the result.

    For a large table, only possible duplicates are shuffled and counted. The other rows keep their locality, so
    rows with identical features land in the same batch, where a model scores them only once.
    """
    hashed = materialize(df.withColumn(name, _row_key_expr(df, "1L")))
    if hashed.count() <= group_limit(df):
        keyed = with_row_key(hashed.drop(name), name)
    else:
        possible_duplicates, unique = split_possible_duplicates(hashed, F.col(name))
        keyed = unique.union(with_row_key(possible_duplicates.drop(name), name))
    materialized = materialize(keyed)
    release(hashed)
    return materialized


def split_train_test(
    df: DataFrame,
    key: Sequence[str],
    test_fraction: float = rules.TEST_FRACTION,
    seed: int = rules.SEED,
) -> DataFrame:
    """Add ``is_test``, true for about ``test_fraction`` of the keys. Rows that share a key are in the same split."""
    return df.withColumn("is_test", random_uniform(seed, *key) < test_fraction)


def split_stratified(
    df: DataFrame,
    key: Sequence[str],
    label: str,
    test_fraction: float = rules.TEST_FRACTION,
    seed: int = rules.SEED,
) -> DataFrame:
    """Add ``is_test``, true for exactly ``test_fraction`` of each class, rounded up. ``key`` must be unique.

    The test rows are those with the lowest random values. To avoid sorting a whole class, the values are bucketed:
    cumulative counts identify the bucket in which the quota is reached, and only that one is ranked to find the cutoff.
    """
    random_value = random_uniform(seed, *key)
    bucketed = df.withColumns(
        {
            "_draw": F.struct(random_value, *key),
            "_bucket": F.floor(random_value * _DRAW_BUCKETS),
        }
    )

    # Each class has at most one row per bucket here, which bounds the window partition size.
    class_window = Window.partitionBy(label)
    quota = F.ceil(
        F.sum("count").over(class_window) * F.lit(test_fraction).cast("decimal(9, 8)")
    )
    preceding_count = F.sum("count").over(class_window.orderBy("_bucket")) - F.col(
        "count"
    )
    cutoff_buckets = (
        bucketed.groupBy(label, "_bucket")
        .count()
        .withColumn("_needed", quota - preceding_count)
        .filter(F.col("_needed").between(1, F.col("count")))
        .drop("count")
    )
    candidates = join_null_safe(
        bucketed, materialize(cutoff_buckets), [label, "_bucket"], "inner"
    )
    cutoffs = (
        ordinal_rank(
            candidates.select(label, "_draw", "_needed"), [label], ["_draw"], "_rank"
        )
        .filter(F.col("_rank") == F.col("_needed"))
        .select(label, F.col("_draw").alias("_last_draw"))
    )
    is_test = F.coalesce(F.col("_draw") <= F.col("_last_draw"), F.lit(False))
    return join_null_safe(bucketed, materialize(cutoffs), [label]).select(
        *df.columns, is_test.alias("is_test")
    )


def assign_folds(
    df: DataFrame, keys: Sequence[str], n_folds: int, seed: int = rules.SEED
) -> DataFrame:
    """Return each distinct key with a 1-based ``fold``, assigned round-robin in random order to balance the folds."""
    shuffled = with_global_row_number(
        df.select(*keys).distinct(), [random_uniform(seed, *keys), *keys], "_turn"
    )
    return shuffled.select(
        *keys, ((F.col("_turn") - 1) % n_folds + 1).cast("int").alias("fold")
    )


def with_balanced_weights(df: DataFrame, label: str) -> DataFrame:
    """Add a ``weight`` column that gives every class the same total weight and sums to the row count."""
    class_counts = materialize(df.groupBy(label).count())
    n_rows, n_classes = class_counts.agg(F.sum("count"), F.count("*")).first()
    weights = class_counts.select(
        label, (F.lit(n_rows) / (F.col("count") * n_classes)).alias("weight")
    )
    return join_null_safe(df, weights, [label])
