"""Classify strings as random or as ordinary identifiers using two first-order, character-level Markov chains.

Training and scoring use DataFrame operations. Only the fixed-size transition table is collected to the driver.
"""

import math
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stintwise.functions.common import evaluate_once, nested_literal
from stintwise.llm.corpus import broadcast_if_small, text_or_empty
from stintwise.llm.grams import word_ngrams

# State 0 represents both the start of a string and any character outside the alphabet.
ALPHABET = string.ascii_letters + string.digits + "+/_-"
_N_STATES = len(ALPHABET) + 1

_PLAIN_WORD_PATTERN = r"(?<![\p{L}\p{N}])(?:[A-Z]?[a-z]+|[0-9]+)(?![\p{L}\p{N}])"


def _transition_indices(token: Column) -> Column:
    """Return each character's index in the flattened transition matrix, from the previous state to its own."""
    states = F.transform(
        F.split(token, ""), lambda char: F.position(char, F.lit(ALPHABET))
    )
    return evaluate_once(
        states,
        lambda all_states: F.transform(
            all_states,
            lambda state, i: F.zeroifnull(F.get(all_states, i - 1)) * _N_STATES + state,
        ),
    )


@dataclass(frozen=True)
class RandomnessModel:
    """Per-transition log-likelihood ratios of random strings versus ordinary identifiers."""

    log_ratios: tuple[float, ...]

    def log_likelihood_ratio(self, token: Column) -> Column:
        """Return the token's log-likelihood ratio in nats: positive if it looks random, negative if ordinary."""
        lookup = nested_literal(list(self.log_ratios), "array<double>")
        return F.aggregate(
            _transition_indices(token),
            F.lit(0.0),
            lambda acc, transition: acc + lookup[transition],
        )


def _log_probabilities(counts: list[int], smoothing: float) -> list[float]:
    totals = [
        sum(counts[start : start + _N_STATES])
        for start in range(0, len(counts), _N_STATES)
    ]
    empirical_probs = (
        count / total if (total := totals[i // _N_STATES]) else 1 / _N_STATES
        for i, count in enumerate(counts)
    )
    return [
        math.log((1 - smoothing) * prob + smoothing / _N_STATES)
        for prob in empirical_probs
    ]


def fit_randomness_model(
    samples: DataFrame, smoothing: float = 0.05
) -> RandomnessModel:
    """Fit the model from transition counts in ``samples``, which has a string ``sample`` and a boolean ``is_random``.

    Each chain is interpolated with a uniform distribution of weight ``smoothing``, which limits the influence of any
    unseen transition. Rows with a null label or a null or empty sample are ignored, and duplicates are counted each
    time. With no samples, every log ratio is 0.
    """
    transitions = samples.filter("sample <> ''").select(
        "is_random", F.explode(_transition_indices(F.col("sample"))).alias("step")
    )
    counts = {is_random: [0] * _N_STATES**2 for is_random in (True, False)}
    for is_random, transition, count in (
        transitions.dropna().groupBy("is_random", "step").count().collect()
    ):
        counts[is_random][transition] = count
    random_log_probs, ordinary_log_probs = (
        _log_probabilities(counts[is_random], smoothing) for is_random in (True, False)
    )
    return RandomnessModel(
        tuple(
            round(log_p - log_q, 4)
            for log_p, log_q in zip(random_log_probs, ordinary_log_probs)
        )
    )


def _random_choice(choices: list[Column], hash_value: Column) -> Column:
    return F.elt(F.pmod(hash_value, F.lit(len(choices))).cast("int") + 1, *choices)


def generate_training_samples(
    docs: DataFrame, max_documents: int = 200, seed: int = 0
) -> DataFrame:
    """Generate labelled samples from an unlabelled corpus, using the documents of up to ``max_documents`` random ids.

    Negative samples join adjacent words and numbers in common naming styles, so the model learns the corpus's own
    languages. For each of these identifiers, a hash in a common key encoding is emitted as a positive (random) sample.
    """
    sampled_ids = (
        docs.select("doc_id")
        .distinct()
        .orderBy(F.xxhash64(F.lit(seed), "doc_id"))
        .limit(max_documents)
    )
    sampled_docs = docs.select("doc_id", "text").join(
        broadcast_if_small(sampled_ids, max_documents), "doc_id", "left_semi"
    )
    words = sampled_docs.select(
        F.regexp_extract_all(text_or_empty(), F.lit(_PLAIN_WORD_PATTERN), 0).alias(
            "words"
        )
    )
    bigrams = words.select(
        F.inline(word_ngrams(F.col("words"), 2)).alias("first", "second")
    ).distinct()

    bigram_hash = F.xxhash64(F.lit(seed), "first", "second")
    identifiers = [
        *[
            F.concat_ws(separator, "first", "second")
            for separator in ("", "_", "-", "/")
        ],
        *[
            F.upper(F.concat_ws(separator, "first", "second"))
            for separator in ("", "_")
        ],
        F.concat("first", F.initcap("second")),
        F.concat(
            F.initcap("first"),
            F.initcap("second"),
            F.pmod(bigram_hash, F.lit(2027)).cast("string"),
        ),
        F.concat_ws(
            "-",
            "first",
            *[
                F.pmod(bigram_hash, F.lit(bound)).cast("string")
                for bound in (2027, 13, 31)
            ],
        ),
    ]
    random_bytes = F.unhex(F.sha2(bigram_hash.cast("string"), 256))
    base64 = F.replace(F.base64(random_bytes), F.lit("="))
    random_keys = [
        F.lower(F.hex(F.substring(random_bytes, 1, 12))),
        base64,
        F.translate(base64, "+/", "-_"),
        F.upper(F.translate(base64, "+/", "")),
    ]
    labelled_samples = [
        F.struct(
            _random_choice(choices, bigram_hash).alias("sample"),
            F.lit(is_random).alias("is_random"),
        )
        for choices, is_random in ((identifiers, False), (random_keys, True))
    ]
    return bigrams.select(F.inline(F.array(*labelled_samples)))
