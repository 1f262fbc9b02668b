"""Predefined queries that run the operators with production settings on the tables in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stintwise.llm.corpus import load, load_documents
from stintwise.llm.decontamination import find_contamination
from stintwise.llm.license_templates import KEY_PHRASES, NOTICES
from stintwise.llm.licenses import scan_licenses
from stintwise.llm.markov import generate_training_samples, fit_randomness_model
from stintwise.llm.mixing import MixTargets, plan_mixture
from stintwise.llm.near_duplicates import group_near_duplicates
from stintwise.llm.packing import pack_documents
from stintwise.llm.quality import fit_rule_ensemble, score_quality
from stintwise.llm.secret_scan import KNOWN_SECRET_PATTERNS, RANDOM_KIND, scan_secrets
from stintwise.llm.sketches import SimilarityConfig
from stintwise.llm.token_store import write_token_store
from stintwise.llm.tokenizing import Vocabulary
from stintwise.llm.toxicity import fit_toxicity_model
from stintwise.llm.training import Fold
from stintwise.sources.scratch import frees_scratch, new_scratch_path

QUALITY_TEST_FOLD = Fold(modulus=5, remainder=0)
TOXICITY_TEST_FOLD = Fold(modulus=4, remainder=2)
DECISION_THRESHOLD = 0.3
END_OF_DOCUMENT_ID = 2
SEPARATOR_ID = 1
# Sample half of the tokens, rebalancing sources, languages and topics. A rare level short of its target is kept in full.
BALANCED_MIX_TARGETS = MixTargets(allow_gaps=True)


def load_default_vocabulary(directory: str | None = None) -> Vocabulary:
    """Load the byte-level BPE vocabulary from ``directory``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return Vocabulary.from_file(
        os.path.join(directory or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def _build_predictions(df: DataFrame, score: Column, test_fold: Fold) -> DataFrame:
    scored = df.select(
        "doc_id", test_fold.holds().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= DECISION_THRESHOLD).cast("int")
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find documents that contain a benchmark item, with the matched item and its containment score."""
    return find_contamination(
        load_documents(spark, sf_dir), load(spark, sf_dir, "benchmark")
    )


@frees_scratch
def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's probability of good quality, using a rule ensemble trained without the held-out fold."""
    docs = load_documents(spark, sf_dir)
    model = fit_rule_ensemble(
        docs, load(spark, sf_dir, "labels").filter(~QUALITY_TEST_FOLD.holds())
    )
    return _build_predictions(
        score_quality(docs, model), F.col("score"), QUALITY_TEST_FOLD
    )


@frees_scratch
def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, using a model trained without the held-out fold."""
    docs = load_documents(spark, sf_dir)
    model = fit_toxicity_model(
        docs, load(spark, sf_dir, "labels").filter(~TOXICITY_TEST_FOLD.holds())
    )
    return _build_predictions(
        docs, model.score(spark, F.col("text")), TOXICITY_TEST_FOLD
    )


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, a digest of its known-pattern spans, and all of its spans."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    model = fit_randomness_model(
        generate_training_samples(load(spark, sf_dir, "documents"))
    )
    return scan_secrets(load_documents(spark, sf_dir), model).select(
        "doc_id",
        *[count_spans(pattern.kind) for pattern in KNOWN_SECRET_PATTERNS],
        F.sha2(
            format_spans(F.filter("spans", lambda span: span.kind != RANDOM_KIND)), 256
        ).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        count_spans(RANDOM_KIND),
    )


def build_token_store_index(docs: DataFrame, directory: str) -> DataFrame:
    """Write the tokenized documents to a token store and read back each document's offset, length and CRC-32."""
    store = write_token_store(
        docs, directory, load_default_vocabulary(), END_OF_DOCUMENT_ID
    )
    return store.documents().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def token_store_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to a token store in scratch space and return its index."""
    return build_token_store_index(
        load_documents(spark, sf_dir), new_scratch_path(spark)
    )


def source_mixture(
    spark: SparkSession, sf_dir: str, targets: MixTargets = BALANCED_MIX_TARGETS
) -> DataFrame:
    """Return each document's cell, calibrated sampling probability and draw, and its levels' deviations from target."""
    return plan_mixture(load_documents(spark, sf_dir), targets)


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs with at least 85% Jaccard similarity on three-word shingles."""
    return group_near_duplicates(
        load_documents(spark, sf_dir), SimilarityConfig(shingle_words=3, percent=85)
    )


def license_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's key phrase positions and labels, the labels of all matches, and the maximum coverage."""

    def format_labels(labels: str) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    scanned = scan_licenses(load_documents(spark, sf_dir), KEY_PHRASES + NOTICES)
    return scanned.withColumn(
        "base", F.filter("matches", lambda match: match.template < len(KEY_PHRASES))
    ).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").cast("long").alias("first_word"),
        F.array_max("base.start").cast("long").alias("last_word"),
        format_labels("base.label").alias("base_labels"),
        format_labels("matches.label").alias("labels"),
        F.zeroifnull(F.array_max("matches.coverage")).alias("score"),
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and the CRC-32 of its token ids."""
    pieces = pack_documents(
        load_documents(spark, sf_dir), load_default_vocabulary(), SEPARATOR_ID
    )
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )
