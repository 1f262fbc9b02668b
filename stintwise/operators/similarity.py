"""Fuzzy matching by edit distance, using an n-gram index to avoid comparing all pairs.

Each query's text is split into non-overlapping n-grams. An edit changes at most one, so a text within ``k`` edits
contains at least one of any ``k + 1`` of them, shifted by at most ``k`` positions. Each query therefore probes only its
``k + 1`` rarest n-grams. Misspelled n-grams that occur nowhere cost nothing, and those of common names are avoided.

The search starts with exact matches, then doubles ``k`` for the queries still unmatched. Most are resolved by long,
selective n-grams, and only the few without a close match scan longer posting lists. The result is exact.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stintwise.operators.joins import join_many_to_many
from stintwise.operators.ordering import first_per_key, top_k_per_group
from stintwise.sources.scratch import materialize, release
from stintwise.sources.tables import ensure_parallelism

_QUERY = ["block", "texts"]
_MIN_GRAM_WIDTH = 2
# A text of average length gets this many more n-grams than it needs, so the most frequent ones can be skipped.
_SPARE_GRAMS = 2


def _concat_and_pad_fields(min_length: int) -> Column:
    """Concatenate and right-pad the text fields. Neither step increases the edit distance between two rows."""
    concatenated = F.array_join("texts", "|")
    return F.rpad(
        concatenated, F.greatest(F.length(concatenated), F.lit(min_length)), F.lit("|")
    )


def _explode_ngrams(
    rows: DataFrame, ngram_size: int, step: int, min_length: int
) -> DataFrame:
    """Return one row per n-gram, with its ``start`` position and ``gram``, a hash of its text and blocking key."""
    text_df = rows.withColumns(
        {"spelling": _concat_and_pad_fields(min_length), "seed": F.xxhash64("block")}
    )
    starts_df = text_df.withColumn(
        "start",
        F.explode(
            F.sequence(F.lit(1), F.length("spelling") - ngram_size + 1, F.lit(step))
        ),
    )
    ngram_hash = F.xxhash64("seed", F.substr("spelling", "start", F.lit(ngram_size)))
    return starts_df.select(*rows.columns, "start", ngram_hash.alias("gram"))


def _build_inverted_index(
    candidates_df: DataFrame, ngram_size: int, threshold: int
) -> DataFrame:
    """Index each candidate under one ``key`` per n-gram, a hash of the n-gram and its position."""
    ngrams_df = _explode_ngrams(
        candidates_df, ngram_size, 1, (threshold + 1) * ngram_size + threshold
    )
    return ngrams_df.select(
        F.xxhash64("gram", "start").alias("key"),
        F.struct(*candidates_df.columns).alias("candidate"),
    )


def _select_rarest_probes(
    queries_df: DataFrame, index_df: DataFrame, ngram_size: int, threshold: int
) -> DataFrame:
    """Return the index keys that each query must probe to find all candidates within ``threshold`` edits."""
    shifts = F.explode(F.sequence(F.lit(-threshold), F.lit(threshold)))
    ngrams_df = _explode_ngrams(
        queries_df, ngram_size, ngram_size, (threshold + 1) * ngram_size
    ).withColumn("shift", shifts)
    probes_df = ngrams_df.withColumn(
        "key", F.xxhash64("gram", F.col("start") + F.col("shift"))
    )
    posting_counts_df = (
        index_df.join(probes_df.select("key").distinct(), "key", "left_semi")
        .groupBy("key")
        .count()
    )
    ngram_counts_df = (
        probes_df.join(posting_counts_df, "key", "left")
        .groupBy(*_QUERY, "start")
        .agg(
            F.zeroifnull(F.sum("count")).alias("n_candidates"),
            F.collect_list(F.when(F.isnotnull("count"), F.col("key"))).alias("keys"),
        )
    )
    rarest_df = top_k_per_group(
        ngram_counts_df, _QUERY, ["n_candidates", "start"], threshold + 1
    )
    return rarest_df.select(*_QUERY, F.explode("keys").alias("key"))


def _total_edit_distance(n_fields: int, threshold: int) -> Column:
    """Return the sum of the per-field edit distances, or null if any one of them exceeds ``threshold``."""
    field_pairs = [
        (F.get("texts", i), F.get("candidate.texts", i)) for i in range(n_fields)
    ]
    return sum(
        F.nullif(F.levenshtein(*pair, threshold), F.lit(-1)) for pair in field_pairs
    )


def _match_within_distance(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    n_fields: int,
    ngram_size: int,
    threshold: int,
) -> DataFrame:
    """Materialize the closest match for each query that has a candidate within ``threshold`` edits."""
    index_df = _build_inverted_index(candidates_df, ngram_size, threshold)
    probes_df = materialize(
        _select_rarest_probes(queries_df, index_df, ngram_size, threshold)
    )
    postings_df = materialize(
        index_df.join(probes_df.select("key").distinct(), "key", "left_semi")
    )
    pairs_df = join_many_to_many(probes_df, postings_df, ["key"]).filter(
        "block = candidate.block"
    )
    distances_df = pairs_df.select(
        *_QUERY,
        "candidate",
        _total_edit_distance(n_fields, threshold).alias("distance")
    )
    per_distance_df = (
        distances_df.filter(F.col("distance") <= threshold)
        .distinct()
        .groupBy(*_QUERY, "distance")
        .agg(
            F.sum("candidate.n_best").alias("n_best"),
            F.min("candidate.match").alias("match"),
        )
    )
    matches_df = materialize(first_per_key(per_distance_df, _QUERY, ["distance"]))
    release(probes_df, postings_df)
    return matches_df


def find_closest_matches(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    keys: Sequence[str],
    fields: Sequence[str],
    max_distance: int,
) -> DataFrame:
    """For each distinct query, find the candidates with the same blocking ``keys`` and the closest text ``fields``.

    The distance between two rows is the sum of their fields' Levenshtein distances. Each query with a candidate within
    ``max_distance`` yields one row: its keys and fields, the minimum ``distance``, the number of candidate rows at that
    distance (``n_best``), and the smallest struct of their other columns (``match``). Rows with a null key or field
    never match.
    """
    match_cols = [*keys, *fields]
    query_cols = [
        F.struct(F.lit(0), *keys).alias("block"),
        F.array(*fields).alias("texts"),
    ]
    payload = F.struct(
        *[name for name in candidates_df.columns if name not in match_cols]
    )
    grouped_candidates = candidates_df.dropna(subset=match_cols).groupBy(*query_cols)
    reference_df = materialize(
        grouped_candidates.agg(
            F.count("*").alias("n_best"), F.min(payload).alias("match")
        )
    )
    unmatched_df = materialize(
        queries_df.dropna(subset=match_cols).select(*query_cols).distinct()
    )
    match_dfs = [
        materialize(
            unmatched_df.withColumn("distance", F.lit(0)).join(reference_df, _QUERY)
        )
    ]

    threshold = 0
    while threshold < max_distance:
        threshold = min(max(2 * threshold, 1), max_distance)
        unmatched_df = materialize(
            unmatched_df.join(match_dfs[-1], _QUERY, "left_anti")
        )
        (mean_length,) = unmatched_df.agg(
            F.avg(F.length(_concat_and_pad_fields(0)))
        ).first()
        if mean_length is None:
            break
        ngram_size = max(
            int(mean_length / (threshold + 1 + _SPARE_GRAMS)), _MIN_GRAM_WIDTH
        )
        match_dfs.append(
            _match_within_distance(
                unmatched_df,
                ensure_parallelism(reference_df),
                len(fields),
                ngram_size,
                threshold,
            )
        )

    field_cols = [F.get("texts", i).alias(name) for i, name in enumerate(fields)]
    matches_df = reduce(DataFrame.unionByName, match_dfs)
    return matches_df.select(
        *[F.col("block")[name].alias(name) for name in keys],
        *field_cols,
        "distance",
        "n_best",
        "match"
    )
