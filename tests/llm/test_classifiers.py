import math
import random
import string
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import regex
import xxhash
import zstandard
from pyspark.sql import functions as F

from stintwise.llm.corpus import load
from stintwise.llm.quality import (
    Condition,
    Rule,
    fit_rule_ensemble,
    fit_lasso_logistic,
    score_quality,
)
from stintwise.llm.queries import quality_scores, toxicity_scores
from stintwise.llm.text_statistics import text_statistics
from stintwise.llm.toxicity import (
    FtrlState,
    FtrlSettings,
    NgramFeatures,
    drop_toxic,
    fit_toxicity_model,
)
from stintwise.llm.training import Fold, sample_examples
from tests.helpers import get_data_dir, collect_row_counts
from tests.llm.samples import EDGE_CASE_ROWS, generate_text, words

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
# Synthetic toxic phrases: a unigram, and a skip-gram that is toxic only with exactly one word in between.
TOXIC_TEMPLATES = ("Zorblat!", "grimble {} snarf")
NON_TOXIC_TEMPLATES = ("{}", "snarf {} grimble")


def generate_comment(index, templates):
    phrase = templates[index // 2 % 2].format(f"w{index}")
    return (
        f"{generate_text(1000 + index, 20)} {phrase} {generate_text(5000 + index, 20)}"
    )


def test_toxicity_model_learns_unigrams_and_skip_grams(spark, table, documents):
    rows = [
        (
            100 + i,
            generate_comment(i, TOXIC_TEMPLATES if i % 2 else NON_TOXIC_TEMPLATES),
        )
        for i in range(440)
    ]
    labels_df = table(
        LABELS_SCHEMA,
        [*[(doc_id, 1, doc_id % 2) for doc_id, _ in rows[:400]], (1, 1, 0), (8, 1, 0)],
    )
    long_toxic_row = (9, f"{generate_text(6, 20_000)} «ZORBLAT»")
    docs_df = documents([*EDGE_CASE_ROWS, *rows, long_toxic_row])
    model = fit_toxicity_model(docs_df, labels_df)

    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert collect_row_counts(filtered_df.select("doc_id", "text")) == Counter(
        [*EDGE_CASE_ROWS, *rows[::2]]
    )
    assert len(model.slots) < 300


def test_features_are_independent_of_batch_position():
    texts = [
        f"{generate_text(seed, 8)}{suffix}"
        for seed in range(100)
        for suffix in (".", "\u00a0", "")
    ]
    batch_features = [
        row.tolist() for row in NgramFeatures().slots(pa.array(texts)).rows()
    ]
    assert batch_features == [
        NgramFeatures().slots(pa.array([text])).values.tolist() for text in texts
    ]
    assert batch_features[0::3] == batch_features[1::3] == batch_features[2::3]


def test_ftrl_matches_published_update_rule():
    settings = FtrlSettings(l1=0.5)
    rng = random.Random(0)
    learner = FtrlState(6, settings)
    z = [0.0] * 6
    n = [0.0] * 6

    def compute_weight(i):
        thresholded_z = math.copysign(max(abs(z[i]) - settings.l1, 0), z[i])
        return -thresholded_z / (
            (settings.beta + math.sqrt(n[i])) / settings.alpha + settings.l2
        )

    for _ in range(200):
        example = {i: rng.random() for i in rng.sample(range(5), 2)}
        label = int(0 in example)
        error = (
            1
            / (
                1
                + math.exp(
                    -learner.intercept
                    - sum(compute_weight(i) * x for i, x in example.items())
                )
            )
            - label
        )
        for i, x in example.items():
            z[i] += error * x - (
                math.sqrt(n[i] + (error * x) ** 2) - math.sqrt(n[i])
            ) / settings.alpha * compute_weight(i)
            n[i] += (error * x) ** 2
        learner.learn(np.array([*example]), np.array([*example.values()]), label)
    assert learner.weights(np.arange(6)) == pytest.approx(
        list(map(compute_weight, range(6))), abs=1e-4
    )
    assert 5 not in learner.active_slots()


def test_sparse_rule_ensemble_separates_high_and_low_quality_text(table, documents):
    # Synthetic low-quality text: all caps, a repeated word, and table separators.
    corruptions = (
        lambda text: text.upper(),
        lambda text: f"{text[:5]} " * 40,
        lambda text: text.replace(" ", " | "),
    )
    texts = [generate_text(seed, 30 + seed % 90) for seed in range(360)]
    rows = [
        (100 + i, corruptions[i // 2 % 3](text) if i % 2 else text)
        for i, text in enumerate(texts)
    ]
    labels_df = table(
        LABELS_SCHEMA, [(doc_id, 1 - doc_id % 2, 0) for doc_id, _ in rows[:300]]
    )
    docs_df = documents([*EDGE_CASE_ROWS, *rows])
    model = fit_rule_ensemble(docs_df, labels_df)

    scored_rows = score_quality(docs_df, model).collect()
    assert Counter(row.doc_id for row in scored_rows) == Counter(
        row[0] for row in [*EDGE_CASE_ROWS, *rows]
    )
    assert all(
        (row.score > 0.5) == (row.doc_id % 2 == 0)
        for row in scored_rows
        if row.doc_id in range(400, 460)
    )
    assert 0 < len(model.weights) < 30
    assert len(str(model).splitlines()) == len(model.weights) + 1
    for row in scored_rows:
        matched_weights = [
            weight
            for rule, weight in model.weights.items()
            if all(
                (row.statistics[cond.statistic] > cond.threshold) == cond.above
                for cond in rule.conditions
            )
        ]
        assert row.score == pytest.approx(
            1 / (1 + math.exp(-model.intercept - sum(matched_weights)))
        )


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(0)
    design_matrix = rng.integers(0, 2, (300, 8)).astype(float)
    counts = rng.integers(1, 5, 300)
    labels = rng.random(300) < 0.1 + 0.7 * design_matrix[:, 0]
    intercept, weights = fit_lasso_logistic(design_matrix, labels, counts, penalty=0.02)
    residuals = (
        (1 / (1 + np.exp(-intercept - design_matrix @ weights)) - labels)
        * counts
        / counts.sum()
    )
    gradient = residuals @ design_matrix
    assert residuals.sum() == pytest.approx(0, abs=1e-5)
    assert gradient[weights != 0] == pytest.approx(
        -0.02 * np.sign(weights[weights != 0]), abs=1e-5
    )
    assert np.abs(gradient[weights == 0]).max() <= 0.02


def test_tighter_condition_replaces_looser_one_in_same_direction():
    loose_min = Condition("n_words", True, 1.0)
    tight_min = Condition("n_words", True, 5.0)
    upper_bound = Condition("n_words", False, 9.0)
    assert Rule().narrowed(loose_min).narrowed(upper_bound).narrowed(
        tight_min
    ) == Rule().narrowed(tight_min).narrowed(upper_bound)


def test_text_statistics_for_short_empty_and_null_text(evaluate):
    stats, empty_stats, null_stats = evaluate(
        lambda name: text_statistics(F.col(name)),
        ["No no, 4#\nno no\nno no\n", "", None],
    )
    expected = {
        "n_words": 7,
        "bytes_per_word": 22 / 7,
        "words_per_line": 7 / 3,
        "upper_case_share": 1 / 22,
        "digit_share": 1 / 22,
        "punctuation_share": 1 / 22,
        "symbol_share": 1 / 22,
        "distinct_word_share": 3 / 7,
        "top_word_share": 5 / 7,
        "stutter_share": 3 / 7,
        "distinct_trigram_share": 6 / 7,
        "distinct_line_share": 2 / 3,
    }
    assert {name: stats[name] for name in expected} == pytest.approx(expected)
    assert {*empty_stats, *null_stats} == {0}


def test_sampling_caps_each_class_and_ignores_invalid_labels(table, documents):
    negative_rows = [(100 + i, word + str(i)) for i, word in enumerate(words(0, 40))]
    edge_case_labels = [
        (None, 1, 1),
        (99, 1, 1),
        (2, 1, None),
        (3, 1, 7),
        (1, 1, 1),
        (4, 1, 0),
        (4, 1, 1),
        (9, 1, 1),
    ]
    labels_df = table(
        LABELS_SCHEMA,
        [*[(doc_id, 1, 0) for doc_id, _ in negative_rows], *edge_case_labels],
    )
    docs_df = documents([*EDGE_CASE_ROWS, (9, generate_text(2)), *negative_rows])
    examples = sample_examples(docs_df, labels_df, "toxic", max_per_class=5)

    assert examples.labelled == (40, 3)
    assert examples.sampling_offset == pytest.approx(math.log(5 / 40))
    assert examples.rows.filter("label = 0").count() == 5
    assert collect_row_counts(
        examples.rows.filter("label = 1").select("text")
    ) == Counter([("",), (generate_text(2),)])
    assert collect_row_counts(examples.rows) == collect_row_counts(
        sample_examples(docs_df.repartition(3), labels_df, "toxic", 5).rows
    )


@pytest.mark.parametrize(
    ("labelled", "share"),
    [([], 0.5), ([(4, 1, 1)], 0.75)],
    ids=["no labels", "one class"],
)
def test_scores_fall_back_to_prior_when_a_class_is_missing(
    spark, table, documents, odd_docs, labelled, share
):
    labels_df = table(LABELS_SCHEMA, labelled)
    toxicity_model = fit_toxicity_model(odd_docs, labels_df)
    quality_model = fit_rule_ensemble(odd_docs, labels_df)
    toxicity_df = odd_docs.select(toxicity_model.score(spark, F.col("text")))
    scores_df = toxicity_df.union(
        score_quality(odd_docs, quality_model).select("score")
    )
    assert [score for (score,) in scores_df.collect()] == pytest.approx(
        [share] * 2 * len(EDGE_CASE_ROWS)
    )
    assert drop_toxic(odd_docs, toxicity_model).count() == len(EDGE_CASE_ROWS)


def test_conflicting_labels_for_same_text_yield_no_weights(table, documents):
    docs_df = documents([(1, None), (2, "")])
    labels_df = table(LABELS_SCHEMA, [(1, 0, 0), (2, 1, 1)])
    assert fit_rule_ensemble(docs_df, labels_df).weights == {}
    assert len(fit_toxicity_model(docs_df, labels_df).slots) == 0


@pytest.mark.parametrize("query", [quality_scores, toxicity_scores])
def test_empty_input_returns_no_scores(spark, table, documents, corpus_folder, query):
    assert query(
        spark,
        corpus_folder(
            documents=documents([]), labels=table(LABELS_SCHEMA, [(1, 0, 0), (2, 1, 1)])
        ),
    ).isEmpty()


@pytest.mark.parametrize(
    ("query", "label", "fold", "accuracy"),
    [
        (quality_scores, "quality", Fold(5, 0), 0.97),
        (toxicity_scores, "toxic", Fold(4, 2), 0.9),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, folder, corpus_folder, query, label, fold, accuracy
):
    labels_df = load(spark, folder, "labels")
    scored_rows = query(spark, folder).collect()
    true_labels = dict(labels_df.select("doc_id", label).dropna().collect())
    assert all(
        row.held_out
        == (zlib.crc32(b"%d" % row.doc_id) % fold.modulus == fold.remainder)
        for row in scored_rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in scored_rows
    )
    is_correct = [
        row.predicted == true_labels[row.doc_id]
        for row in scored_rows
        if row.held_out and row.doc_id in true_labels
    ]
    assert np.mean(is_correct) > accuracy

    flipped_labels_df = labels_df.withColumn(
        label, F.when(fold.holds(), 1 - F.col(label)).otherwise(F.col(label))
    )
    text_only_df = load(spark, folder, "documents").select("doc_id", "text")
    rescored_df = query(
        spark, corpus_folder(documents=text_only_df, labels=flipped_labels_df)
    )
    assert collect_row_counts(rescored_df) == Counter(map(tuple, scored_rows))


def reference_text_statistics(text):
    """Compute text statistics in plain Python as a reference implementation."""

    def safe_ratio(count, items):
        return count / max(len(items), 1)

    text_bytes = text.encode()
    prose_punctuation = set(".,;:'\"-()?")
    tokens = regex.findall(r"[^\p{Z}\t-\r]+", text.lower())
    lines = [line.strip() for line in text_bytes.split(b"\n") if line.strip()]
    char_classes = {
        "upper_case": string.ascii_uppercase,
        "digit": string.digits,
        "punctuation": prose_punctuation,
        "symbol": set(string.punctuation) - prose_punctuation,
    }
    return {
        f"{name}_share": safe_ratio(sum(map(text.count, chars)), text_bytes)
        for name, chars in char_classes.items()
    } | {
        "n_words": len(tokens),
        "bytes_per_word": safe_ratio(len(text_bytes), tokens),
        "words_per_line": safe_ratio(len(tokens), lines),
        "distinct_word_share": safe_ratio(len(set(tokens)), tokens),
        "top_word_share": safe_ratio(max(Counter(tokens).values(), default=0), tokens),
        "stutter_share": safe_ratio(
            sum(word == next_word for word, next_word in pairwise(tokens)), tokens
        ),
        "distinct_trigram_share": safe_ratio(
            len({tuple(tokens[i : i + 3]) for i in range(len(tokens))}), tokens
        ),
        "distinct_line_share": safe_ratio(len(set(lines)), lines),
        "compression_ratio": safe_ratio(
            len(text_bytes), zstandard.compress(text_bytes, 1)
        ),
    }


def test_quality_scores_match_reference(spark, folder):
    def is_satisfied(condition, statistics):
        return (
            statistics[condition.statistic] > condition.threshold
        ) == condition.above

    docs_df = load(spark, folder, "documents")
    labels_df = load(spark, folder, "labels")
    model = fit_rule_ensemble(docs_df, labels_df.filter(~Fold(5, 0).holds()))
    scores = dict(quality_scores(spark, folder).select("doc_id", "score").collect())
    assert model.weights
    for doc_id, text, actual_stats in docs_df.select(
        "doc_id", "text", text_statistics(F.col("text"))
    ).collect():
        expected_stats = reference_text_statistics(text or "")
        assert actual_stats.asDict() == expected_stats
        matched_weights = [
            weight
            for rule, weight in model.weights.items()
            if all(is_satisfied(cond, expected_stats) for cond in rule.conditions)
        ]
        assert scores.pop(doc_id) == pytest.approx(
            1 / (1 + math.exp(-model.intercept - sum(matched_weights)))
        )
    assert not scores


def reference_feature_indices(text, features):
    """Compute the hashed feature indices of a text in plain Python as a reference implementation."""

    def hash_ngram(hashes, start, pattern):
        state = 0
        for offset in pattern:
            state = (
                (state + sum(hashes[start + offset : start + offset + 1]) + offset)
                * 0x9E3779B97F4A7C15
                % 2**64
            )
            state ^= state >> 32
        return state

    raw_tokens = regex.findall(r"(?V1)[[A-Za-z0-9\P{ASCII}]--\p{Z}]+", text or "")
    tokens = [
        word
        for raw_token in raw_tokens
        if (word := regex.sub(r"\p{P}", "", raw_token.lower()))
    ]
    word_hashes, prefix_hashes = (
        [xxhash.xxh3_64_intdigest(word[:end].encode()) for word in tokens]
        for end in (None, 4)
    )
    ngram_hashes = [
        hash_ngram(word_hashes, start, pattern)
        for pattern in features.patterns
        for start in range(len(tokens))
    ]
    return {
        hash_value >> 64 - features.slot_bits
        for hash_value in prefix_hashes + ngram_hashes
    }


def test_toxicity_scores_match_reference_with_high_precision_and_recall(spark):
    data_dir = get_data_dir("sf0.1")
    docs_df = load(spark, data_dir, "documents")
    labels_df = load(spark, data_dir, "labels")
    held_out_rows = (
        toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .join(docs_df, "doc_id")
        .collect()
    )
    confusion_matrix = Counter((row.toxic, row.predicted) for row in held_out_rows)
    assert confusion_matrix[1, 1] > 9 * max(
        confusion_matrix[1, 0], confusion_matrix[0, 1]
    ), "recall and precision are both over 0.9"

    model = fit_toxicity_model(docs_df, labels_df.filter(~Fold(4, 2).holds()))
    weights = dict(zip(model.slots.tolist(), model.weights))
    for row in held_out_rows[::5]:
        log_odds = model.intercept + sum(
            weights.get(index, 0)
            for index in reference_feature_indices(row.text, model.features)
        )
        assert row.score == pytest.approx(0.5 + math.tanh(log_odds / 2) / 2, abs=1e-5)
