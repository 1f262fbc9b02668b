"""Skew-tolerant joins, written so that adaptive query execution (AQE) can split a hot key across tasks.

Spark broadcasts any side that it measures as small. Only a size-checked list of hot keys gets a broadcast hint.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintwise.functions.common import all_of
from stintwise.operators.sizing import group_limit
from stintwise.session import get_shuffle_partitions
from stintwise.sources.scratch import materialize

_CELL = ("_left_piece", "_right_piece")
# Cells (pairs of left and right salts) are hash-partitioned, which balances load only if each task holds many.
_CELLS_PER_TASK = 16
_MAX_BROADCAST_KEYS = 100_000


def join_null_safe(
    rows: DataFrame, group_values: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``group_values`` to the rows of each group using null-safe key equality.

    This replaces a window over the keys, which would process each group in a single task. The
    null-safe condition also matters at scale: it gives an aggregated side its own shuffle, without
    which Spark does not split skewed partitions. With no keys, the single row is added as literal columns.
    """
    if not keys:
        values = group_values.first()
        return rows.withColumns(
            {
                field.name: F.lit(values[field.name] if values else None).cast(
                    field.dataType
                )
                for field in group_values.schema
            }
        )
    key_aliases = {key: f"_other_{key}" for key in keys}
    join_condition = all_of(
        F.equal_null(key, alias) for key, alias in key_aliases.items()
    )
    return rows.join(
        group_values.withColumnsRenamed(key_aliases), join_condition, how
    ).drop(*key_aliases.values())


def filter_by_dimension(facts: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Keep the fact rows whose key exists in the dimension table, which is usually pre-filtered."""
    return facts.join(dimension.select(key), key, "left_semi")


def prune_to_key_range(table: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Filter a large table to the min/max range of ``key`` in a small set of rows, so its scan can skip most files."""
    min_key, max_key = rows.agg(F.min(key), F.max(key)).first()
    return table.filter(F.col(key).between(F.lit(min_key), F.lit(max_key)))


def lookup_dimensions(
    facts: DataFrame, lookups: Sequence[tuple[DataFrame, str]]
) -> DataFrame:
    """Left join each dimension on its key, in order. Unmatched rows are kept, with null dimension columns."""
    for dimension, key in lookups:
        facts = facts.join(dimension, key, "left")
    return facts


def _plan_skew_salting(
    left: DataFrame, right: DataFrame, keys: list[str]
) -> DataFrame | None:
    """Return the keys with too many output rows for one task and each side's salt count, or None if there are none.

    Unmatched keys, including any that contain a null, have a null salt count on the right.
    """
    limit = group_limit(left)
    tagged_keys = left.select(*keys, F.lit(True).alias("_is_left")).union(
        right.select(*keys, F.lit(False)).dropna()
    )
    is_left, n_left, n_right = map(F.col, ("_is_left", "_n_left", "_n_right"))
    key_counts = tagged_keys.groupBy(*keys).agg(
        F.count_if(is_left).cast("double").alias("_n_left"),
        F.count_if(~is_left).cast("double").alias("_n_right"),
    )
    hot_keys = key_counts.filter(n_left * F.greatest(n_right, F.lit(1)) > limit)
    if hot_keys.isEmpty():
        return None
    pairs_per_cell = max(limit / _CELLS_PER_TASK, 1)
    right_rows_per_cell = F.least(
        n_right, F.greatest(F.lit(math.sqrt(pairs_per_cell)), pairs_per_cell / n_left)
    )
    salt_counts = [
        F.ceil(n_left * right_rows_per_cell / pairs_per_cell).alias("_left_pieces"),
        F.ceil(F.try_divide(n_right, right_rows_per_cell)).alias("_right_pieces"),
    ]
    salt_plan = materialize(hot_keys.select(*keys, *salt_counts))
    return (
        F.broadcast(salt_plan)
        if salt_plan.count() <= _MAX_BROADCAST_KEYS
        else salt_plan
    )


def _salt_hot_key_rows(
    rows: DataFrame, salt_plan: DataFrame, keys: list[str], side: str, other: str
) -> DataFrame:
    """Assign each hot-key row one of its side's salts, and replicate it for every salt of the other side.

    Salts are assigned round-robin, which also spreads out exact duplicates. The salted rows are materialized
    immediately so that a task retry cannot reassign them.
    """
    row_id = F.monotonically_increasing_id() + F.spark_partition_id()
    salted = materialize(
        rows.join(salt_plan, keys).withColumn(
            f"_{side}_piece", F.pmod(row_id, f"_{side}_pieces")
        )
    )
    replicated = salted.withColumn(
        f"_{other}_piece",
        F.explode(F.sequence(F.lit(0), F.col(f"_{other}_pieces") - 1)),
    )
    join_input = replicated.drop("_left_pieces", "_right_pieces")
    return join_input.repartition(
        get_shuffle_partitions(rows.sparkSession), *keys, *_CELL
    )


def join_many_to_many(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    left_keys: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner or left equi-join that handles key skew on either side or both.

    AQE detects skew by input size, not output size, and never splits the right side of a left join. Output rows
    are therefore counted per key first, and hot keys are salted on both sides into cells that are joined separately.
    ``left_keys`` is an optional DataFrame with the same key frequencies as ``left`` that is cheaper to scan.
    """
    keys = list(keys)
    salt_plan = _plan_skew_salting(
        left if left_keys is None else left_keys, right, keys
    )
    if salt_plan is None:
        return left.join(right, keys, how)
    non_skewed = join_null_safe(left, salt_plan, keys, "left_anti").join(
        right.join(salt_plan, keys, "left_anti"), keys, how
    )
    has_match = F.isnotnull("_right_pieces")
    salted_left = _salt_hot_key_rows(
        left, salt_plan.filter(has_match), keys, "left", "right"
    )
    salted_right = _salt_hot_key_rows(right, salt_plan, keys, "right", "left")
    joined = non_skewed.unionByName(
        salted_left.join(salted_right.hint("merge"), [*keys, *_CELL]).drop(*_CELL)
    )
    if how == "inner":
        return joined
    unmatched = join_null_safe(left, salt_plan.filter(~has_match), keys, "left_semi")
    return joined.unionByName(unmatched, allowMissingColumns=True)


def enrich(
    rows: DataFrame,
    details: DataFrame,
    keys: Sequence[str],
    suffix: str = "_detail",
    few_match: bool = True,
) -> DataFrame:
    """Left join each row to all detail rows with the same key. Unmatched rows are kept once.

    Null keys never match. Detail columns whose names collide, ignoring case, get the suffix. With ``few_match``,
    ``details`` is first semi-joined to the keys in ``rows`` and materialized, so only matching rows are counted and
    joined. ``rows`` is scanned several times, so it should be materialized.
    """
    keys = list(keys)
    existing_names = {name.lower() for name in rows.columns if name not in keys}
    details = details.toDF(
        *[
            name + suffix if name.lower() in existing_names else name
            for name in details.columns
        ]
    )
    if few_match:
        details = materialize(
            details.join(rows.select(*keys).distinct(), keys, "left_semi")
        )
    return join_many_to_many(rows, details, keys, "left")


def build_unique_lookup(
    lookup: DataFrame, keys: Sequence[str], value: str, count_name: str
) -> DataFrame:
    """Deduplicate a lookup table to one row per non-null key, so that joining it never causes fan-out.

    ``count_name`` holds the number of distinct values for the key, and ``value`` is null if they conflict.
    """
    deduplicated = lookup.select(*keys, value).dropna().distinct()
    count = F.count("*")
    return deduplicated.groupBy(*keys).agg(
        F.when(count == 1, F.min(value)).alias(value), count.alias(count_name)
    )
