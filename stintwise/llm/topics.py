"""Assign topics to unlabelled documents by clustering their hashed terms, using only DataFrame operations.

A topic is a distribution over term buckets, and each document is assigned to the topic that maximises its likelihood.
Assignment and re-estimation alternate, as in k-means. The early iterations initialise the model on a bounded sample;
the last one uses all documents. From the full corpus, only counts per topic and bucket are collected to the driver.
"""

import math
from collections import Counter, defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stintwise.functions.common import ColumnOrName, evaluate_once, nested_literal
from stintwise.sources.scratch import materialize, scratch_scope

# Weight of the corpus distribution mixed into each topic, so that no term has zero probability under any topic.
_SMOOTHING = 0.1
# Log probabilities are quantised to integer multiples of this unit, so that their sums are order-independent.
_LOG_UNIT = 1e-3
_CANDIDATES_PER_TOPIC = 8


@dataclass(frozen=True)
class TopicConfig:
    """Topic clustering settings. A term is a run of at least ``min_letters`` letters, which excludes most stop words.

    ``seed_documents`` limits the size of the sample used for the first ``seed_rounds`` iterations.
    """

    n_topics: int = 8
    n_buckets: int = 2048
    min_letters: int = 5
    seed_documents: int = 1000
    seed_rounds: int = 3

    def terms(self, text: ColumnOrName = "text") -> Column:
        """Return the hash bucket of each term in the text."""
        words = F.regexp_extract_all(
            F.lower(text), F.lit(rf"(?<!\p{{L}})\p{{L}}{{{self.min_letters},}}+"), 0
        )
        return F.transform(
            words, lambda word: F.pmod(F.hash(word), F.lit(self.n_buckets))
        )


@dataclass(frozen=True)
class TopicModel:
    """The log probability of each term bucket under each topic."""

    weights: list[list[int]]

    def topic(self, terms: ColumnOrName) -> Column:
        """Return the index of the most likely topic, the lowest on ties, or null if there are no terms or topics."""

        def predict_topic(doc_terms: Column) -> Column:
            def score_topic(weights: Column, index: Column) -> Column:
                neg_log_likelihood = F.aggregate(
                    doc_terms,
                    F.lit(0).cast("long"),
                    lambda acc, term: acc - F.get(weights, term),
                )
                return F.struct(neg_log_likelihood, index.alias("topic"))

            topics = nested_literal(self.weights, "array<array<long>>")
            return F.when(
                F.size(doc_terms) > 0,
                F.array_min(F.transform(topics, score_topic))["topic"],
            )

        return evaluate_once(terms, predict_topic)


def _estimate_topic_model(assigned_df: DataFrame, n_buckets: int) -> TopicModel:
    """Estimate a model from the ``topic`` and ``terms`` columns. Topics with no rows are dropped."""
    bucket_counts = (
        assigned_df.select("topic", F.explode("terms").alias("bucket"))
        .groupBy("topic", "bucket")
        .count()
    )
    per_topic = bucket_counts.groupBy("topic").agg(
        F.map_from_entries(F.collect_list(F.struct("bucket", "count")))
    )
    topic_counts = [Counter(counts) for _, counts in sorted(per_topic.collect())]
    corpus_counts = sum(topic_counts, Counter(range(n_buckets)))

    def compute_log_probabilities(counts: Counter) -> list[int]:
        topic_scale = (1 - _SMOOTHING) / counts.total()
        corpus_scale = _SMOOTHING / corpus_counts.total()
        smoothed = (
            topic_scale * counts[bucket] + corpus_scale * corpus_counts[bucket]
            for bucket in range(n_buckets)
        )
        return [round(math.log(probability) / _LOG_UNIT) for probability in smoothed]

    return TopicModel(list(map(compute_log_probabilities, topic_counts)))


def _select_seeds_greedily(
    similarities: dict[int, list[list[float]]], n_seeds: int
) -> list[int]:
    """Greedily select seeds, each maximising the gain in total similarity between documents and their nearest seed."""
    seeds, best_scores = [], defaultdict(float)
    for _ in range(min(n_seeds, len(similarities))):
        gains = {
            seed: sum(max(score - best_scores[doc], 0) for doc, score in row)
            for seed, row in similarities.items()
        }
        seeds.append(max(sorted(gains), key=gains.get))
        best_scores.update(
            {
                doc: score
                for doc, score in similarities[seeds[-1]]
                if score > best_scores[doc]
            }
        )
    return seeds


def _assign_to_nearest_seed(sample: DataFrame, n_topics: int) -> DataFrame:
    """Select representative, diverse seeds and set each row's ``topic`` to its nearest seed by Jaccard similarity."""
    term_sets = sample.select("draw", F.array_distinct("terms").alias("terms"))

    def build_postings(df: DataFrame, *column_names: str) -> DataFrame:
        return df.select("draw", F.size("terms"), F.explode("terms")).toDF(
            *column_names, "bucket"
        )

    candidates = build_postings(
        term_sets.orderBy("draw").limit(_CANDIDATES_PER_TOPIC * n_topics),
        "seed",
        "seed_size",
    )
    overlaps = (
        build_postings(term_sets, "draw", "size")
        .join(candidates, "bucket")
        .groupBy("draw", "size", "seed", "seed_size")
    )
    similarities = materialize(
        overlaps.count().selectExpr(
            "draw", "seed", "count / (size + seed_size - count) AS likeness"
        )
    )
    entry = F.array(F.col("draw").cast("double"), "likeness")
    per_seed = similarities.groupBy("seed").agg(F.sort_array(F.collect_list(entry)))
    seeds = _select_seeds_greedily(dict(per_seed.collect()), n_topics)
    nearest_seed = F.max(F.struct("likeness", "seed"))["seed"].alias("topic")
    return sample.join(
        similarities.filter(F.col("seed").isin(seeds))
        .groupBy("draw")
        .agg(nearest_seed),
        "draw",
    )


def fit_topics(df: DataFrame, config: TopicConfig = TopicConfig()) -> TopicModel:
    """Fit a topic model to a materialised table with ``terms`` from ``config``. The result is independent of row order.

    Rows without terms are ignored, and the sample is deduplicated. Small or homogeneous inputs yield fewer topics.
    """
    df = df.select("terms").filter(F.size("terms") > 0)
    with scratch_scope(df.sparkSession):
        hashed_df = df.withColumn("draw", F.xxhash64("terms"))
        lowest_hashes = (
            hashed_df.select("draw")
            .distinct()
            .orderBy("draw")
            .limit(config.seed_documents)
        )
        (hash_threshold,) = lowest_hashes.agg(F.max("draw")).first()
        sample = materialize(
            hashed_df.filter(F.col("draw") <= F.lit(hash_threshold)).distinct()
        )
        model = _estimate_topic_model(
            _assign_to_nearest_seed(sample, config.n_topics), config.n_buckets
        )
        for train_df in [*[sample] * config.seed_rounds, df]:
            model = _estimate_topic_model(
                train_df.withColumn("topic", model.topic("terms")), config.n_buckets
            )
    return model
