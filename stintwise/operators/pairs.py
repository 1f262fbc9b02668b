"""Pair generation for different members of a group, such as a team's two cars in a race."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintwise.operators.groups import group_stats
from stintwise.operators.ordering import ordinal_rank
from stintwise.session import get_shuffle_partitions
from stintwise.sources.scratch import materialize

_PARTNERS_PER_PIECE = 4096


def pair_within_group(
    df: DataFrame, keys: Sequence[str], member: str, row_id: str
) -> DataFrame:
    """Return each pair of rows from different members of a group, as the keys and the structs ``a`` and ``b``.

    ``a`` is the row with the smaller ``row_id``, which must be unique.

    A self-join on the keys would compare all rows of a group in one task. Instead, rows are numbered in
    member order (``_seat``), so each row pairs with the row numbers after its member's last one. That range
    is split into chunks and resolved with an equi-join on the row number. The work is proportional to the
    output and evenly distributed, and rows of the same member are never compared.
    """
    non_key_cols = [name for name in df.columns if name not in keys]
    packed_df = df.select(*keys, member, row_id, F.struct(*non_key_cols).alias("_row"))
    numbered_df = materialize(ordinal_rank(packed_df, keys, [member, row_id], "_seat"))
    ranges_df = group_stats(numbered_df, [*keys, member], {"_from": F.max("_seat") + 1})
    ranges_df = group_stats(ranges_df, keys, {"_to": F.max("_seat")}).filter(
        F.col("_from") <= F.col("_to")
    )

    chunk_starts = F.explode(F.sequence("_from", "_to", F.lit(_PARTNERS_PER_PIECE)))
    chunks_df = ranges_df.withColumn("_from", chunk_starts).repartition(
        get_shuffle_partitions(df.sparkSession), row_id, "_from"
    )
    partner_numbers = F.explode(
        F.sequence("_from", F.least(F.col("_from") + _PARTNERS_PER_PIECE - 1, "_to"))
    )
    partners_df = numbered_df.select(*keys, "_seat", F.col("_row").alias("_partner"))
    pairs_df = chunks_df.select(*keys, "_row", partner_numbers.alias("_seat")).join(
        partners_df, [*keys, "_seat"]
    )

    row, partner = F.col("_row"), F.col("_partner")
    is_ordered = row[row_id] < partner[row_id]
    return pairs_df.select(
        *keys,
        F.when(is_ordered, row).otherwise(partner).alias("a"),
        F.when(is_ordered, partner).otherwise(row).alias("b"),
    )
