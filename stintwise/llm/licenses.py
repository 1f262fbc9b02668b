"""License text detection using n-gram matching and diagonal voting.

Each word n-gram in a document is joined on its hash to its positions in the license templates. Each match votes for a
diagonal: the document position minus the template position. An exact copy puts all its votes on one diagonal. Each
inserted or deleted word shifts the remaining votes to an adjacent diagonal, so nearby diagonals are merged into bands.
A band with enough votes is a candidate span, which is then verified against the actual words.

Implemented entirely with DataFrame operations. Only votes are shuffled, never the document text.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stintwise.llm.corpus import (
    ROW_KEY,
    broadcast_if_small,
    select_key_and_text,
    text_or_empty,
)
from stintwise.llm.grams import explode_ngrams
from stintwise.llm.license_templates import KEY_PHRASES, NOTICES, LicenseTemplate
from stintwise.operators.joins import join_null_safe
from stintwise.session import create_literal_df
from stintwise.sources.scratch import materialize

# A template with fewer words than this is treated as a single n-gram.
_NGRAM_SIZE = 3
# Template columns carried along with each vote.
_TEMPLATE_COLUMNS = ("template", "needed", "max_shift")
_WORD_PATTERN = r"[A-Za-z0-9\x{80}-\x{10FFFF}]+"


def _tokenize() -> Column:
    """Split the text into runs of digits, ASCII letters and non-ASCII characters. Only ASCII is lowercased."""
    lowercased = F.translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0)


def _build_template_table(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    """Build one row per non-empty template with its index, minimum vote count and maximum gap between diagonals."""
    rows = [
        {"template": template_id, **template._asdict()}
        for template_id, template in enumerate(templates)
    ]
    n_words = F.size("words")
    n_grams = F.greatest(n_words - _NGRAM_SIZE + 1, F.lit(1))
    min_votes = F.ceil(n_grams * F.col("percent") / 100)
    return (
        create_literal_df(
            spark, rows, "template int, label string, text string, percent int"
        )
        .withColumn("words", _tokenize())
        .filter(n_words > 0)
        .select(
            "template",
            "label",
            "words",
            n_grams.alias("n_grams"),
            min_votes.alias("needed"),
        )
        .withColumn("max_shift", F.col("n_grams") - F.col("needed"))
    )


def _match_ngram_hashes(
    texts: DataFrame, templates: DataFrame, widths: list[int], n_template_words: int
) -> DataFrame:
    """Join document n-grams to template n-grams on their hash, returning one row per matching pair of positions."""
    templates_with_width = templates.withColumn(
        "own_width", F.least(F.size("words"), F.lit(_NGRAM_SIZE))
    )
    template_ngrams = (
        explode_ngrams(templates_with_width, [*_TEMPLATE_COLUMNS, "own_width"], widths)
        .filter("width = own_width")
        .select(*_TEMPLATE_COLUMNS, "gram_hash", F.col("position").alias("place"))
    )
    doc_ngrams = explode_ngrams(
        texts.select(*ROW_KEY, _tokenize().alias("words")), ROW_KEY, widths
    )
    return doc_ngrams.join(
        broadcast_if_small(template_ngrams, n_template_words), "gram_hash"
    )


def _find_candidate_spans(votes: DataFrame) -> DataFrame:
    """Group votes by diagonal, merge nearby diagonals into bands, and keep the spans with enough votes."""
    group_keys = [*ROW_KEY, *_TEMPLATE_COLUMNS]
    vote = F.struct(
        "place", F.slice(F.array("window.*"), 1, F.col("width")).alias("gram")
    )
    diagonals = votes.groupBy(
        *group_keys, (F.col("position") - F.col("place")).alias("diagonal")
    ).agg(
        F.collect_set(vote).alias("votes"),
        F.min("position").alias("start"),
        F.max(F.col("position") + F.col("width")).alias("end"),
    )
    # Each window partition covers one document and one template, so its size is bounded by the document length.
    window = Window.partitionBy(*group_keys).orderBy("diagonal")
    return (
        diagonals.withColumn(
            "opens_band",
            F.col("diagonal") - F.lag("diagonal").over(window) > F.col("max_shift"),
        )
        .withColumn("band", F.count_if("opens_band").over(window))
        .groupBy(*group_keys, "band")
        .agg(
            F.expr("flatten(collect_list(votes)) AS votes"),
            F.min("start").alias("start"),
            F.max("end").alias("end"),
        )
        .filter("size(votes) >= needed")
    )


def _verify_spans(spans: DataFrame) -> DataFrame:
    """Keep spans whose actual words match enough distinct template positions, ruling out hash collisions."""
    verified_votes = F.filter(
        "votes",
        lambda vote: vote.gram == F.slice("words", vote.place + 1, F.size(vote.gram)),
    )
    scored_spans = spans.withColumn(
        "n_found", F.size(F.array_distinct(verified_votes["place"]))
    )
    return scored_spans.filter("n_found >= needed").withColumn(
        "coverage", F.col("n_found") / F.col("n_grams")
    )


def scan_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = KEY_PHRASES + NOTICES
) -> DataFrame:
    """Scan each row's full text and return ``doc_id``, ``n_words`` and ``matches``, sorted by start and then template.

    Each match has a zero-based ``start`` word offset, the ``template`` index, an exclusive ``end``, the ``label``, and
    the ``coverage`` of the template's n-grams. Every exact occurrence is found, including overlapping ones.

    Null text is treated as empty, and a template without words matches nothing. Rows with null or duplicate ids are
    preserved, each with the matches for its own text. Other columns are ignored, and empty input gives empty output.
    """
    texts = select_key_and_text(docs)
    template_df = materialize(_build_template_table(docs.sparkSession, templates))
    n_words = F.size("words")
    widths, n_template_words = template_df.agg(
        F.collect_set(F.least(n_words, F.lit(_NGRAM_SIZE))), F.sum(n_words)
    ).first()
    spans = _find_candidate_spans(
        _match_ngram_hashes(
            texts, template_df, widths or [_NGRAM_SIZE], n_template_words or 0
        )
    )
    template_lookup = broadcast_if_small(
        template_df.select("template", "label", "words", "n_grams"),
        n_template_words or 0,
    )
    sorted_matches = F.sort_array(
        F.collect_list(F.struct("start", "template", "end", "label", "coverage"))
    )
    matches = (
        _verify_spans(spans.join(template_lookup, "template"))
        .groupBy(*ROW_KEY)
        .agg(sorted_matches.alias("matches"))
    )

    word_counts = texts.select(
        *ROW_KEY,
        F.regexp_count(text_or_empty(), F.lit(_WORD_PATTERN))
        .cast("long")
        .alias("n_words")
    )
    joined = join_null_safe(word_counts, matches, ROW_KEY)
    return joined.select(
        "doc_id", "n_words", F.coalesce("matches", F.array()).alias("matches")
    )
