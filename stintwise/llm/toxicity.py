"""A toxicity classifier: FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

The optimiser follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013). Each feature's value is
its naive Bayes log-count ratio (Wang and Manning, 2012), clipped at zero. Ordinary words therefore carry no weight, so
long texts do not accumulate noise and benign padding cannot dilute toxic content.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stintwise.llm.batches import (
    Ragged,
    apply_in_slices,
    hash_ngrams,
    hash_strings,
    lengths_to_offsets,
    sorted_unique,
    split_on_whitespace,
)
from stintwise.llm.training import probability, sample_examples

_PUNCTUATION_TO_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)], np.uint8
)


@dataclass(frozen=True)
class NgramFeatures:
    """Feature hashing settings. In ``patterns``, ``(0, 1)`` is a bigram and ``(0, 2)`` is a skip-gram.

    Each word's prefix of ``stem_letters`` letters is also a feature, so the model generalises across word forms.
    """

    patterns: tuple[tuple[int, ...], ...] = ((0,), (0, 1), (0, 2))
    stem_letters: int = 4
    slot_bits: int = 22

    @property
    def n_slots(self) -> int:
        return 1 << self.slot_bits

    def slots(self, texts: pa.Array, slot_mask: np.ndarray | None = None) -> Ragged:
        """Return the distinct feature slots of each text, optionally filtered by ``slot_mask``."""
        word_lists = _split_words(texts)
        words = hash_strings(word_lists, _normalize_words)
        stems = hash_strings(
            word_lists,
            lambda arr: pc.utf8_slice_codeunits(
                _normalize_words(arr), 0, self.stem_letters
            ),
        )
        row_bits = words.owners() << self.slot_bits
        packed_keys = []
        for ngrams in [
            stems,
            *[hash_ngrams(words, pattern) for pattern in self.patterns],
        ]:
            slots = (ngrams.values >> np.uint64(64 - self.slot_bits)).view(np.int64)
            selected = (
                slice(None) if slot_mask is None else np.flatnonzero(slot_mask[slots])
            )
            packed_keys.append(row_bits[selected] | slots[selected])
        distinct_keys = sorted_unique(np.concatenate(packed_keys))
        lengths = np.bincount(distinct_keys >> self.slot_bits, minlength=words.n_rows)
        return Ragged(
            (distinct_keys & (self.n_slots - 1)).astype(np.int32),
            lengths_to_offsets(lengths),
        )


def _split_words(texts: pa.Array) -> pa.Array:
    """Split each text on whitespace and ASCII punctuation."""
    raw = Ragged.from_bytes(texts)
    cleaned = Ragged(_PUNCTUATION_TO_SPACE[raw.values], raw.offsets)
    return split_on_whitespace(cleaned.to_binary().view(pa.string()))


def _normalize_words(words: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(pc.utf8_lower(words), r"\pP", "")


@dataclass(frozen=True)
class FtrlSettings:
    """FTRL hyperparameters. The per-coordinate learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``.

    ``l1`` regularisation sets weak weights to zero.
    """

    alpha: float = 0.3
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 0.01
    epochs: int = 3


class FtrlState:
    """FTRL-proximal optimiser state: the adjusted gradient sum and the sum of squared gradients per coordinate."""

    def __init__(self, n_slots: int, settings: FtrlSettings, intercept: float = 0.0):
        self.intercept = intercept
        self._settings = settings
        self._sums = np.zeros(n_slots, np.float32)
        self._squares = np.zeros(n_slots, np.float32)
        self._intercept_squares = 0.0

    def weights(self, slots: np.ndarray) -> np.ndarray:
        settings, sums = self._settings, self._sums[slots]
        inverse_rate = (settings.beta + np.sqrt(self._squares[slots])) / settings.alpha
        return (
            -np.sign(sums)
            * np.maximum(np.abs(sums) - settings.l1, 0)
            / (inverse_rate + settings.l2)
        )

    def active_slots(self) -> np.ndarray:
        """Return the slots with non-zero weight."""
        return np.flatnonzero(np.abs(self._sums) > self._settings.l1)

    def learn(self, slots: np.ndarray, values: np.ndarray, label: int) -> None:
        """Run one update step on a single example. ``slots`` must be distinct. The intercept is not regularised."""
        settings = self._settings
        weights = self.weights(slots)
        error = (
            0.5
            + 0.5 * math.tanh((self.intercept + float(weights @ values)) / 2)
            - label
        )
        gradient = error * values
        old_squares = self._squares[slots]
        new_squares = old_squares + gradient**2
        self._sums[slots] += (
            gradient
            - (np.sqrt(new_squares) - np.sqrt(old_squares)) / settings.alpha * weights
        )
        self._squares[slots] = new_squares
        self._intercept_squares += error**2
        self.intercept -= (
            settings.alpha
            * error
            / (settings.beta + math.sqrt(self._intercept_squares))
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse linear model: a text's log-odds are the intercept plus the weights of its feature slots."""

    features: NgramFeatures
    intercept: float
    slots: np.ndarray
    weights: np.ndarray

    def score(self, spark: SparkSession, text: Column) -> Column:
        """Return the probability that the full text is toxic. Null or empty text is scored by the intercept alone."""
        features = self.features
        broadcast_weights = spark.sparkContext.broadcast((self.slots, self.weights))

        @F.arrow_udf("double")
        def weight_sum_udf(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            slots, weights = broadcast_weights.value
            has_weight = np.zeros(features.n_slots, bool)
            has_weight[slots] = True

            def sum_weights(texts: pa.Array) -> pa.Array:
                matches = features.slots(texts, has_weight)
                sums = np.bincount(
                    matches.owners(),
                    weights[np.searchsorted(slots, matches.values)],
                    matches.n_rows,
                )
                return pa.array(sums, pa.float64())

            return (apply_in_slices(sum_weights, texts) for texts in text_batches)

        return probability(weight_sum_udf(text) + self.intercept)


def _log_count_ratios(counts: np.ndarray, smoothing: float) -> np.ndarray:
    """Return each slot's smoothed log-count ratio of class 1 to class 0, clipped at zero."""
    totals = counts.sum(axis=1, dtype=np.float64) + 1
    negative_share, positive_share = (totals / totals.sum()).tolist()
    ratios = counts[1] / positive_share + smoothing
    ratios /= counts[0] / negative_share + smoothing
    return np.log(ratios, out=ratios).clip(0, out=ratios)


def _train_ftrl(
    n_slots: int,
    settings: FtrlSettings,
    smoothing: float,
    intercept: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count slot occurrences in epoch 0 and train in later epochs. Examples are streamed, so memory is O(n_slots)."""
    counts = np.zeros((2, n_slots), np.float32)
    optimizer = FtrlState(n_slots, settings, intercept)
    ratios = None
    for batch in batches:
        examples = Ragged.from_bytes(batch["slots"], np.int32).rows()
        for epoch, label, slots in zip(
            batch["epoch"].to_pylist(), batch["label"].to_pylist(), examples
        ):
            if epoch == 0:
                counts[label, slots] += 1
                continue
            if ratios is None:
                ratios = _log_count_ratios(counts, smoothing)
            informative_slots = slots[ratios[slots] > 0]
            optimizer.learn(informative_slots, ratios[informative_slots], label)
    active_slots = optimizer.active_slots()
    weights = (optimizer.weights(active_slots) * ratios[active_slots]).astype(
        np.float64
    )
    yield pa.record_batch(
        {
            "intercept": [optimizer.intercept],
            "slots": [active_slots],
            "weights": [weights],
        }
    )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_per_class: int = 6_000,
    features: NgramFeatures = NgramFeatures(),
    settings: FtrlSettings = FtrlSettings(),
    smoothing: float = 16.0,
) -> ToxicityModel:
    """Train on the full texts of at most ``max_per_class`` labelled documents per class.

    Features are hashed in parallel, but updates are sequential, so a single task streams the sample. ``smoothing`` is
    the pseudocount added to each slot for both classes. See ``sample_examples`` for how invalid labels and duplicate
    rows are handled. If either class is missing, every text scores the smoothed toxic rate, or 0.5 with no labels.
    """
    examples = sample_examples(docs, labels, label, max_per_class)
    if not examples.has_both_classes:
        return ToxicityModel(
            features, examples.prior_log_odds, np.zeros(0, np.int64), np.zeros(0)
        )

    @F.arrow_udf("binary")
    def slots_udf(texts: pa.Array) -> pa.Array:
        return apply_in_slices(
            lambda text_slice: features.slots(text_slice).to_binary(), texts
        )

    hashed_df = examples.rows.select("draw", "label", slots_udf("text").alias("slots"))
    epochs = F.explode(F.sequence(F.lit(0), F.lit(settings.epochs)))
    train_df = (
        hashed_df.repartition(1)
        .withColumn("epoch", epochs)
        .sortWithinPartitions("epoch", "draw")
    )
    train = partial(
        _train_ftrl,
        features.n_slots,
        settings,
        smoothing,
        examples.prior_log_odds - examples.sampling_offset,
    )
    (fitted,) = train_df.mapInArrow(
        train, "intercept double, slots array<long>, weights array<double>"
    ).collect()
    intercept = fitted.intercept + examples.sampling_offset
    return ToxicityModel(
        features, intercept, np.array(fitted.slots, np.int64), np.array(fitted.weights)
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Return the rows that score below ``threshold``, with all columns. Duplicate rows are kept or dropped together.

    A model with no weights cannot detect toxicity, so it drops no rows.
    """
    if not len(model.slots):
        return docs
    return docs.filter(model.score(docs.sparkSession, F.col("text")) < threshold)
