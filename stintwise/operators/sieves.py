"""Bloom filter prefiltering, which avoids shuffling wide rows that cannot be duplicates or match a join."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stintwise.functions.common import quoted
from stintwise.operators.sizing import group_limit
from stintwise.sources.scratch import materialize, release

_WORDS = 1 << 20
# For a table that fits in this many tasks, shuffling is faster than building a Bloom filter.
_MAX_UNSIEVED_TASKS = 16


def _word(hash_col: Column) -> Column:
    return F.shiftrightunsigned(hash_col, 18) % _WORDS


def _bits(hash_col: Column) -> Column:
    one = F.lit(1).cast("bigint")
    bit_positions = [
        F.shiftrightunsigned(hash_col, shift).bitwiseAND(63).cast("int")
        for shift in (0, 6, 12)
    ]
    first_mask, second_mask, third_mask = (
        F.call_function("shiftleft", one, position) for position in bit_positions
    )
    return first_mask.bitwiseOR(second_mask).bitwiseOR(third_mask)


@dataclass(frozen=True)
class Sieve:
    """A Bloom filter of 64-bit hashes, materialized as a table of bounded size so it can always be broadcast."""

    words: DataFrame

    @classmethod
    def of(cls, df: DataFrame, hash_col: Column) -> "Sieve":
        return cls(
            materialize(
                df.groupBy(_word(hash_col).alias("_word")).agg(
                    F.bit_or(_bits(hash_col)).alias("_bits")
                )
            )
        )

    def split(self, df: DataFrame, hash_col: Column) -> tuple[DataFrame, DataFrame]:
        """Split into rows whose hash may be in the filter and rows whose hash definitely is not."""
        might_contain = (_word(hash_col) == F.col("_word")) & (
            F.col("_bits").bitwiseAND(_bits(hash_col)) == _bits(hash_col)
        )
        words_df = F.broadcast(self.words)
        return df.join(words_df, might_contain, "left_semi"), df.join(
            words_df, might_contain, "left_anti"
        )


def split_possible_duplicates(
    materialized_df: DataFrame, hash_col: Column
) -> tuple[DataFrame, DataFrame]:
    """Split a materialized table into rows whose hash may be duplicated and rows whose hash is unique."""
    duplicate_hashes_df = (
        materialized_df.groupBy(hash_col).count().filter(F.col("count") > 1)
    )
    return Sieve.of(duplicate_hashes_df, hash_col).split(materialized_df, hash_col)


def stored_distinct(df: DataFrame) -> DataFrame:
    """Deduplicate the rows and materialize the result.

    For a large table, only rows whose hash may be duplicated are shuffled and compared in full. The rest keep
    their order, so adjacent rows that share most of their values still compress well.
    """
    hashed_df = materialize(
        df.withColumn("_hash", F.xxhash64(*map(quoted, df.columns))), compression="zstd"
    )
    if hashed_df.count() <= group_limit(df):
        distinct_df = materialize(hashed_df.drop("_hash").distinct())
        release(hashed_df)
        return distinct_df
    possible_duplicates_df, unique_df = split_possible_duplicates(
        hashed_df, F.col("_hash")
    )
    return unique_df.drop("_hash").union(
        materialize(possible_duplicates_df.drop("_hash").distinct())
    )


def should_prefilter(df: DataFrame) -> bool:
    """Return whether the table is large enough for prefiltering before a join to be worth the extra jobs."""
    return df.count() > _MAX_UNSIEVED_TASKS * group_limit(df)


def prefilter_for_join(
    df: DataFrame, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter a large table, without shuffling it, to the join keys in ``rows`` plus some false positives.

    The table is returned unchanged if it is small, or if its key types differ from those of ``rows``, since
    different types hash differently.
    """
    if df.select(*keys).dtypes != rows.select(*keys).dtypes or not should_prefilter(df):
        return df
    key_hash = F.xxhash64(*keys)
    return Sieve.of(rows, key_hash).split(df, key_hash)[0]
