"""Upserts into a stored table whose keys arrive in arbitrary order, at an amortized cost proportional to batch size.

Rewriting a partition for every batch would reprocess its full history each time, while only appending would retain
stale row versions forever. Instead, each partition tracks its row count and a HyperLogLog sketch of its distinct keys.
Batches are appended while a partition has few stale versions. Once those exceed a fifth of its rows, the batch is
merged in, which removes them all. This compaction processes at most five times as many rows as it removes.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintwise.operators.ordering import last_per_key
from stintwise.sources.scratch import materialize
from stintwise.sources.stored import Layout, StoredTable

_MAX_ROWS_PER_KEY = 1.25

# A partition marked is_compact has one row per key, once the batch that last modified it has been committed.
_SIZE_STATS_SCHEMA = (
    "group bigint, n_rows bigint, keys binary, batch_id bigint, is_compact boolean"
)


def _aggregate_size_stats(sizes: DataFrame) -> DataFrame:
    n_rows = F.sum("n_rows")
    key_sketch = F.hll_union_agg("keys")
    needs_compaction = n_rows > _MAX_ROWS_PER_KEY * F.hll_sketch_estimate(key_sketch)
    return sizes.groupBy("group").agg(
        F.when(needs_compaction, F.hll_sketch_estimate(key_sketch))
        .otherwise(n_rows)
        .alias("n_rows"),
        key_sketch.alias("keys"),
        F.max("batch_id").alias("batch_id"),
        F.when(F.count("*") == 1, F.bool_and("is_compact"))
        .otherwise(needs_compaction)
        .alias("is_compact"),
    )


class UpsertTable:
    """Keeps the latest row per ``key`` by ``order_by``, partitioned by the first key column (an integer)."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: Sequence[str],
        order_by: Sequence[str],
    ):
        self._key = key
        self._newness = order_by
        self._group = F.col(key[0])
        self.versions = StoredTable.open_or_create(
            spark, folder, schema, Layout.by_ids(key[0], 1)
        )
        self._sizes = StoredTable.open_or_create(
            spark, f"{folder}_sizes", _SIZE_STATS_SCHEMA, Layout("group", "0")
        )

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        return last_per_key(versions_df, self._key, self._newness)

    def _compact_groups(self) -> dict[int, int]:
        """Map each compact partition to the ID of the batch that made it compact.

        The collected result is bounded by the number of partitions in the manifest.
        """
        return dict(
            self._sizes.read()
            .filter("is_compact")
            .select("group", "batch_id")
            .collect()
        )

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch of rows with non-null keys, unless it has already been committed."""
        if self.versions.has_batch(batch_id):
            return
        latest_df = materialize(self._newest(df))
        batch_stats_df = latest_df.groupBy(self._group.alias("group")).agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg(F.xxhash64(*self._key)).alias("keys"),
            F.lit(batch_id).alias("batch_id"),
            F.lit(True).alias("is_compact"),
        )
        self._sizes.merge(batch_stats_df, _aggregate_size_stats, batch_id)
        groups_to_compact = [
            group
            for group, compacted_in in self._compact_groups().items()
            if compacted_in == batch_id
        ]
        if groups_to_compact:
            # The merge is idempotent, so only the append below records the batch ID.
            self.versions.merge(
                latest_df.filter(self._group.isin(groups_to_compact)), self._newest
            )
        self.versions.append(
            latest_df.filter(~self._group.isin(groups_to_compact)), batch_id
        )

    def read(self) -> DataFrame:
        """Return the latest row per key. Only partitions that may contain stale versions are shuffled."""
        committed = {
            (group, batch_id)
            for group, batch_id in self._compact_groups().items()
            if self.versions.has_batch(batch_id)
        }
        versions_df = self.versions.read()
        # Re-read the stats: a concurrent batch may have been written since, and it commits its stats before its rows.
        is_compact = self._group.isin(
            [group for group, _ in committed & self._compact_groups().items()]
        )
        return self._newest(versions_df.filter(~is_compact)).unionByName(
            versions_df.filter(is_compact)
        )
