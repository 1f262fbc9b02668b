"""A Bloom filter over 64-bit hashes, stored as a bounded-size table and implemented with DataFrame operations only."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stintwise.sources.scratch import materialize

# The filter has one row per 64-bit word. Capping the word count bounds the broadcast size for any number of members.
MAX_WORDS = 1 << 20
_BITS_PER_HASH = 4


def _place(hash_col: Column, n_words: int) -> tuple[Column, Column]:
    """Return a hash's word index (from its upper 32 bits) and its bitmask within that word (from its lower 32 bits)."""
    shifts = (
        F.shiftrightunsigned(hash_col, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_HASH)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), shift) for shift in shifts
    )
    return F.shiftrightunsigned(hash_col, 32) % n_words, reduce(
        lambda mask, bit: mask.bitwiseOR(bit), bits
    )


def apply_bloom_filter(
    rows: DataFrame, members: DataFrame, key: str, n_members: int
) -> DataFrame:
    """Keep rows whose hash column ``key`` occurs in ``members``, plus some false positives, without shuffling ``rows``.

    The false positive rate is below 1 in 300 for up to three million members.
    """
    word_index, bitmask = _place(F.col(key), min(n_members // 2 + 1, MAX_WORDS))
    bloom_filter = materialize(
        members.groupBy(word_index.alias("_word")).agg(F.bit_or(bitmask).alias("_bits"))
    )
    has_all_bits = (word_index == F.col("_word")) & (
        bitmask.bitwiseAND(F.col("_bits")) == bitmask
    )
    return rows.join(F.broadcast(bloom_filter), has_all_bits, "left_semi")
