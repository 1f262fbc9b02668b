"""Skew detection and partition sizing, which decide whether a group fits in one task or must be split."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintwise.sources.scratch import materialize_if_nonempty

GROUP_LIMIT_SETTING = "spark.stintwise.maxGroupRows"
_DEFAULT_GROUP_LIMIT = 250_000


def group_limit(df: DataFrame) -> int:
    """Return the maximum rows of one group that a task may hold. This affects the query plan, never the result."""
    return int(df.sparkSession.conf.get(GROUP_LIMIT_SETTING, str(_DEFAULT_GROUP_LIMIT)))


def choose_num_partitions(df: DataFrame, n_rows: int) -> int:
    """Return a partition count that uses all cores and keeps each partition small enough to sort in memory."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return n_cores * max(math.ceil(n_rows / group_limit(df) / n_cores), 1)


def find_hot_groups(
    df: DataFrame, keys: Sequence[str], known_rows: int | None = None
) -> DataFrame | None:
    """Return the materialized keys and ``group_rows`` of groups above the row limit, or None if there are none.

    Per-group counts are skipped if the whole table is within the limit. The scan that checks this stops at the
    first row past the limit, and is itself skipped if ``known_rows`` gives an upper bound on any group's row count.
    """
    limit = group_limit(df)
    within_limit = (
        not df.select().offset(limit).take(1)
        if known_rows is None
        else known_rows <= limit
    )
    if within_limit:
        return None
    sizes_df = df.groupBy(*keys).agg(F.count("*").alias("group_rows"))
    return materialize_if_nonempty(sizes_df.filter(F.col("group_rows") > limit))
