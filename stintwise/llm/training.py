"""Training data for the classifiers: hash-based folds and a size-capped sample that preserves the minority class."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stintwise.llm.corpus import broadcast_if_small, text_or_empty
from stintwise.sources.scratch import materialize, release


@dataclass(frozen=True)
class Fold:
    """A fold of documents, selected by ``crc32(doc_id) % modulus == remainder`` with the id cast to string."""

    modulus: int
    remainder: int

    def holds(self) -> Column:
        """Return a predicate that is true if the row's ``doc_id`` is in this fold. Null ids belong to no fold."""
        return (F.crc32(F.col("doc_id").cast("string")) % self.modulus).eqNullSafe(
            self.remainder
        )


@dataclass(frozen=True)
class TrainingExamples:
    """Deduplicated labelled texts, with columns ``text``, ``label`` and a pseudorandom sort key ``draw``."""

    rows: DataFrame
    labelled: tuple[int, int]
    max_per_class: int

    @property
    def has_both_classes(self) -> bool:
        return all(self.labelled)

    @property
    def prior_log_odds(self) -> float:
        """The smoothed log-odds of label 1 among all labelled documents; 0 if there are none."""
        n_negative, n_positive = self.labelled
        return math.log((n_positive + 0.5) / (n_negative + 0.5))

    @property
    def sampling_offset(self) -> float:
        """The correction to add to an intercept fitted on the sample, to offset unequal class sampling rates."""
        n_negative, n_positive = (
            max(count, self.max_per_class) for count in self.labelled
        )
        return math.log(n_positive / n_negative)


def _limit_per_class(df: DataFrame, limit: int) -> DataFrame:
    negatives, positives = (
        df.filter(F.col("label") == label).orderBy("draw").limit(limit)
        for label in (0, 1)
    )
    return negatives.unionByName(positives)


def sample_examples(
    docs: DataFrame, labels: DataFrame, label: str, max_per_class: int, seed: int = 0
) -> TrainingExamples:
    """Deterministically sample at most ``max_per_class`` labelled documents per class.

    Labels other than 0 and 1, and labels with unknown or null ids, are ignored. Duplicate ids resolve to the maximum
    label and the maximum text. Texts are deduplicated within each class, so repeated texts do not dominate the sample.
    """
    valid_labels = labels.select("doc_id", F.col(label).alias("label")).filter(
        F.col("label").isin(0, 1)
    )
    matched_labels = materialize(
        valid_labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
        .withColumn("draw", F.xxhash64(F.lit(seed), "doc_id"))
    )
    class_counts = tuple(
        matched_labels.agg(
            *[F.count_if(F.col("label") == value) for value in (0, 1)]
        ).first()
    )
    sampled_labels = materialize(_limit_per_class(matched_labels, max_per_class))
    release(matched_labels)
    examples = (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(broadcast_if_small(sampled_labels, 2 * max_per_class), "doc_id")
        .groupBy("draw", "label")
        .agg(F.max("text").alias("text"))
        .groupBy("text", "label")
        .agg(F.xxhash64(F.lit(seed), "text", "label").alias("draw"))
    )
    return TrainingExamples(examples, class_counts, max_per_class)


def probability(log_odds: Column) -> Column:
    """Convert log-odds to a probability with the logistic function."""
    return 1 / (1 + F.exp(-log_odds))
