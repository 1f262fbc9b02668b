"""Detect benchmark items in documents using size-partitioned MinHash containment search.

The Jaccard similarity of a short item and a long document is near zero even when the item is copied verbatim, so the
search uses containment instead: the fraction of the item's shingles that appear in the document.

1. Items are partitioned by shingle count. Each partition's size bounds determine the length of its bottom-k MinHash
   signatures, its hash ceiling, and the minimum length of a matching document.
2. A document's sketch is its shingle hashes up to the ceiling of the partitions whose minimum length it meets.
3. A pair is a candidate if the sketch contains enough of the signature, and is then verified by exact containment.

Only DataFrame operations are used. If the signatures are too large to broadcast, a Bloom filter built from them prunes
the corpus n-grams before the shuffle. Texts are shuffled only if there are too many candidates to broadcast.
"""

import logging
import math
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from stintwise.llm.bloom import apply_bloom_filter
from stintwise.llm.corpus import (
    ROW_KEY,
    broadcast_if_small,
    get_broadcast_limit,
    select_key_and_text,
    anti_join_findings,
    text_or_empty,
)
from stintwise.llm.grams import distinct_ngrams, explode_ngrams
from stintwise.operators.joins import join_null_safe
from stintwise.sources.scratch import frees_scratch, materialize

logger = logging.getLogger(__name__)

_MAX_LOGGED_ITEMS = 10
# Stops a single common phrase from producing a candidate. Signatures are sized so a true match has this many hits.
_MIN_SIGNATURE_MATCHES = 2


@dataclass(frozen=True)
class ContainmentSpec:
    """Match criteria: a document must contain ``percent`` of an item's distinct shingles of ``shingle_words`` words.

    Words are lowercased runs of letters, marks and digits. A shorter item forms a single shingle, so a one-word
    item matches every document containing that word. Items with fewer than ``min_item_words`` words are skipped.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_probability: float = 1e-9
    min_item_words: int = 1

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingle_words must be positive, and percent from 1 to 100"
            )

    @property
    def longest_signature(self) -> int:
        """The signature length cap: the smallest length with a false negative rate of at most ``miss_probability``."""
        threshold = self.percent / 100

        def false_negative_rate(size: int) -> float:
            return sum(
                math.comb(size, hits)
                * threshold**hits
                * (1 - threshold) ** (size - hits)
                for hits in range(_MIN_SIGNATURE_MATCHES)
            )

        return next(
            size
            for size in count(_MIN_SIGNATURE_MATCHES)
            if false_negative_rate(size) <= self.miss_probability
        )

    def may_lack(self, n_shingles: Column) -> Column:
        """Return how many of an item's ``n_shingles`` shingles may be missing from a matching document."""
        return F.floor(n_shingles.cast("long") * (100 - self.percent) / 100)


def _tokenize() -> Column:
    return F.regexp_extract_all(
        F.lower(text_or_empty()), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )


def _build_shingles(max_width: int) -> Column:
    """Return the distinct shingles of the ``words`` column as strings, using each row's ``width``."""
    widths = range(1, max_width + 1)
    return F.coalesce(
        *[
            F.when(F.col("width") == width, distinct_ngrams(F.col("words"), width))
            for width in widths
        ]
    )


def _compute_item_signatures(
    items: DataFrame, containment: ContainmentSpec
) -> DataFrame:
    """Return each distinct item's shingles, the upper size bound of its ``partition``, and its ``signature``.

    For short items, the signature length exceeds the allowed number of missing shingles, so no match is missed.
    """
    n_shingles = F.size("shingles")
    signature_length = F.least(
        containment.may_lack(F.col("partition")) + _MIN_SIGNATURE_MATCHES,
        F.lit(containment.longest_signature),
    ).cast("int")
    hashes = F.sort_array(
        F.transform("shingles", lambda shingle: F.xxhash64(F.split(shingle, " ")))
    )
    return (
        items.select("item_id", _tokenize().alias("words"))
        .filter(F.size("words") >= max(containment.min_item_words, 1))
        .distinct()
        .withColumn("width", F.least(F.size("words"), F.lit(containment.shingle_words)))
        .select(
            "item_id",
            "width",
            _build_shingles(containment.shingle_words).alias("shingles"),
        )
        .withColumns(
            {
                "partition": F.pow(2, F.ceil(F.log2(n_shingles))),
                "needed": n_shingles - containment.may_lack(n_shingles),
            }
        )
        .withColumns(
            {
                "item": F.monotonically_increasing_id(),
                "signature": F.slice(hashes, 1, signature_length),
            }
        )
    )


def _collect_partition_stats(signatures_df: DataFrame) -> list[Row]:
    """Collect per-partition search statistics. The size bounds double, so there are a few dozen rows at most."""
    stats_df = signatures_df.groupBy("partition", "width").agg(
        F.max(F.array_max("signature")).alias("ceiling"),
        F.min(F.col("needed") + F.col("width") - 1).alias("min_words"),
        F.sum(F.size("signature")).alias("n_values"),
        F.sum(F.size("shingles")).alias("n_shingles"),
    )
    return stats_df.collect()


def _find_candidates(
    texts_df: DataFrame, signatures_df: DataFrame, partition_stats: list[Row]
) -> DataFrame:
    """Return the (row key, item) pairs where the document's sketch contains enough of the item's signature."""
    tokenized_df = texts_df.select(*ROW_KEY, _tokenize().alias("words"))
    ceilings = [
        F.when(F.size("words") >= stats.min_words, stats.ceiling)
        for stats in partition_stats
    ]
    with_ceiling_df = tokenized_df.withColumn(
        "ceiling", F.array_max(F.array(*ceilings)).cast("long")
    )
    ngrams_df = explode_ngrams(
        with_ceiling_df,
        [*ROW_KEY, "ceiling"],
        {stats.width for stats in partition_stats} or {1},
    )
    min_hits = F.least("needed", F.lit(_MIN_SIGNATURE_MATCHES)).alias("witnesses")
    item_hashes_df = signatures_df.select(
        "item", min_hits, F.explode("signature").alias("gram_hash")
    )
    sketches_df = ngrams_df.filter(F.col("gram_hash") <= F.col("ceiling"))
    n_hashes = sum(stats.n_values for stats in partition_stats)
    if n_hashes > get_broadcast_limit(texts_df):
        sketches_df = apply_bloom_filter(
            sketches_df, item_hashes_df, "gram_hash", n_hashes
        )
    return (
        sketches_df.join(broadcast_if_small(item_hashes_df, n_hashes), "gram_hash")
        .groupBy(*ROW_KEY, "item", "witnesses")
        .agg(F.count_distinct("gram_hash").alias("hits"))
        .filter("hits >= witnesses")
        .select(*ROW_KEY, "item")
    )


def _find_matches(
    docs: DataFrame, items: DataFrame, containment: ContainmentSpec
) -> DataFrame:
    texts_df = select_key_and_text(docs)
    signatures_df = materialize(_compute_item_signatures(items, containment))
    partition_stats = _collect_partition_stats(signatures_df)
    candidates_df = materialize(
        _find_candidates(texts_df, signatures_df, partition_stats).join(
            signatures_df.select("item", "width"), "item"
        )
    )
    n_candidates = candidates_df.count()
    candidate_keys_df = broadcast_if_small(
        candidates_df.select(*ROW_KEY, "width").distinct(), n_candidates
    )
    doc_shingles_df = (
        join_null_safe(texts_df, candidate_keys_df, ROW_KEY, "inner")
        .dropDuplicates([*ROW_KEY, "width"])
        .withColumn("words", _tokenize())
        .select(
            *ROW_KEY, "width", _build_shingles(containment.shingle_words).alias("held")
        )
    )
    candidate_items_df = signatures_df.drop("width").join(
        broadcast_if_small(candidates_df.select("item"), n_candidates),
        "item",
        "left_semi",
    )
    overlap_df = materialize(
        join_null_safe(
            doc_shingles_df,
            broadcast_if_small(candidates_df, n_candidates),
            [*ROW_KEY, "width"],
            "inner",
        )
        .join(
            broadcast_if_small(
                candidate_items_df, sum(stats.n_shingles for stats in partition_stats)
            ),
            "item",
        )
        .select(
            *ROW_KEY,
            "item_id",
            "needed",
            F.size("shingles").alias("item_shingles"),
            F.size(F.array_intersect("held", "shingles")).alias("shared_shingles"),
        )
    )
    return overlap_df.filter("shared_shingles >= needed").drop("needed")


@frees_scratch
def find_contamination(
    docs: DataFrame, items: DataFrame, containment: ContainmentSpec = ContainmentSpec()
) -> DataFrame:
    """Return one row per document and contained item. ``items`` must have ``item_id`` and ``text`` columns.

    Output columns: ``doc_id``, ``item_id``, ``item_shingles``, ``shared_shingles`` and their ratio ``containment``.
    Text that is null or has no words never matches, on either side. Null ids are preserved. Duplicate rows are
    reported once, and different texts with the same id are reported separately. Other columns are ignored, and the
    result is empty if either input is empty.
    """
    matches = _find_matches(docs, items, containment).drop("text_hash")
    return matches.withColumn(
        "containment", F.col("shared_shingles") / F.col("item_shingles")
    )


def count_removals_per_item(matches: DataFrame) -> DataFrame:
    """Count the documents per ``item_id`` in the output of ``find_contamination``, most frequent first."""
    return (
        matches.groupBy("item_id")
        .agg(F.count("*").alias("n_documents"))
        .orderBy(F.desc("n_documents"), "item_id")
    )


@frees_scratch
def drop_contaminated(
    docs: DataFrame, items: DataFrame, containment: ContainmentSpec = ContainmentSpec()
) -> DataFrame:
    """Drop the documents in which ``find_contamination`` finds an item, preserving all columns.

    Logs the items that remove the most documents, since a very high count indicates boilerplate rather than leakage.
    """
    matches = _find_matches(docs, items, containment)
    if logger.isEnabledFor(logging.INFO):
        logger.info(
            "Documents removed per item: %s",
            dict(count_removals_per_item(matches).take(_MAX_LOGGED_ITEMS)),
        )
    return anti_join_findings(docs, matches)
