import itertools
import random
import string
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from stintwise.llm.corpus import load
from stintwise.llm.mixing import (
    Margin,
    MixTargets,
    InfeasibleTargetsError,
    fit_mixture,
    mix_documents,
    plan_mixture,
    word_count,
)
from stintwise.llm.queries import source_mixture
from stintwise.llm.topics import TopicConfig, fit_topics
from stintwise.sources.scratch import materialize
from tests.helpers import get_physical_plan, collect_row_counts
from tests.llm.samples import EDGE_CASE_ROWS

DOC_STRATA_SCHEMA = "doc_id bigint, source string, lang string, topic string, n bigint"
TARGETS = {
    "source": {"a": 5, "b": 3, "c": 2},
    "lang": {"de": 0.4, "en": 0.6},
    "topic": {"x": 1, "y": 1},
}


def margins(targets):
    return [Margin(name, F.col(name), shares) for name, shares in targets.items()]


def test_probabilities_match_reference_raking_and_sample_meets_targets(table):
    counts = np.random.default_rng(0).integers(200, 2000, (3, 2, 2))
    cells = list(itertools.product(*TARGETS.values()))
    rows = [cell for cell, count in zip(cells, counts.ravel()) for _ in range(count)]
    docs = table(
        DOC_STRATA_SCHEMA, [(doc_id, *cell, 10) for doc_id, cell in enumerate(rows)]
    )
    mixture = fit_mixture(
        docs, margins(TARGETS), F.col("n"), token_share=0.2, tolerance=1e-5
    )

    raked = counts.astype(float)
    for _, (axis, shares) in itertools.product(range(100), enumerate(TARGETS.values())):
        other_axes = tuple({0, 1, 2} - {axis})
        target_counts = (
            0.2 * counts.sum() * np.array([*shares.values()]) / sum(shares.values())
        )
        raked *= np.expand_dims(target_counts / raked.sum(other_axes), other_axes)
    assert (raked < counts).all(), "plain raking applies only while no cell is full"
    result_df = mixture.draw(docs, key=["doc_id"])
    result_rows = result_df.collect()
    assert {row.document[1:4]: row.probability for row in result_rows} == pytest.approx(
        dict(zip(cells, (raked / counts).ravel())), rel=1e-4
    )
    sample_counts = Counter(
        level for row in result_rows if row.selected for level in row.document[1:4]
    )
    for level in mixture.report().collect():
        assert level.expected_tokens == pytest.approx(level.target_tokens, rel=1e-4)
        assert 10 * sample_counts[level.level] == pytest.approx(
            level.target_tokens, rel=0.1
        )
    assert collect_row_counts(
        mixture.draw(docs.repartition(3), key=["doc_id"])
    ) == collect_row_counts(result_df)
    assert "Python" not in get_physical_plan(result_df)


def test_saturated_cell_shortfall_is_redistributed_within_level(table):
    rows = [
        (1, "a", "de", "x", 10),
        (2, "a", "en", "x", 90),
        (3, "b", "de", "x", 100),
        (4, "b", "en", "x", 800),
    ]
    docs = table(DOC_STRATA_SCHEMA, rows)
    mixture = fit_mixture(
        docs,
        margins({"source": {"a": 1, "b": 3}, "lang": {"de": 1, "en": 3}}),
        F.col("n"),
        0.28,
    )
    expected = {1: 1, 2: 60 / 90, 3: 60 / 100, 4: 150 / 800}
    probabilities_df = mixture.draw(docs, key=["doc_id"]).select(
        "document.doc_id", "probability"
    )
    assert dict(probabilities_df.collect()) == pytest.approx(expected, rel=0.01)


def test_undersized_level_is_fully_sampled_and_unlisted_level_is_excluded(table):
    docs = table(
        DOC_STRATA_SCHEMA,
        [
            (1, "a", "en", "x", 10),
            (2, "b", "en", "x", 890),
            (3, None, "en", "x", 100),
            (4, "b"),
        ],
    )
    mixture = fit_mixture(
        docs,
        margins({"source": {"a": 1, "b": 1, "absent": 9}}),
        F.col("n"),
        allow_gaps=True,
    )
    report = {level: metrics for _, level, *metrics in mixture.report().collect()}
    assert report == {
        "a": pytest.approx([10, 250, 10]),
        "b": pytest.approx([890, 250, 250]),
        None: [100, 0, 0],
    }


def test_conflicting_targets_raise_unless_gaps_are_allowed(table):
    rows = [(1, "", "a", "de", "x", 1000), (2, "", "b", "en", "x", 1000)]
    docs = table(
        "doc_id bigint, text string, source string, lang string, topic string, n_tokens bigint",
        rows,
    )
    weights = {"source": {"a": 80, "b": 20}, "lang": {"de": 30, "en": 70}}
    with pytest.raises(
        InfeasibleTargetsError,
        match="lang .. has 1000 tokens and should get [37]00, but can only get [28]00",
    ):
        plan_mixture(docs, MixTargets(**weights))
    plan_df = plan_mixture(docs, MixTargets(**weights, allow_gaps=True)).orderBy(
        "doc_id"
    )
    metrics = plan_df.select(
        "n_tokens", "probability", "source_gap", "lang_gap", "topic_gap"
    ).collect()
    assert np.allclose(
        metrics, [[1000, 0.8, 0, 8 / 3 - 1, 0], [1000, 0.2, 0, 2 / 7 - 1, 0]]
    )


def test_edge_case_rows_keep_columns_and_duplicates_are_sampled_together(
    odd_docs, both_joins
):
    docs = odd_docs.withColumns(
        {"source": F.col("doc_id") % 2, "lang": F.lit(None).cast("string")}
    )
    with_topics = docs.withColumn("topic", F.lit("x"))
    assert collect_row_counts(
        mix_documents(with_topics, MixTargets(exponent=1, token_share=1))
    ) == collect_row_counts(with_topics)
    sample_counts = collect_row_counts(
        mix_documents(docs, MixTargets(exponent=1)).select("doc_id", "text")
    )
    assert sample_counts and all(
        count == EDGE_CASE_ROWS.count(row) for row, count in sample_counts.items()
    )


def test_empty_input_returns_empty_plan(documents):
    docs = documents([]).withColumns(dict.fromkeys(["source", "lang"], F.lit("a")))
    assert plan_mixture(docs, MixTargets()).collect() == []


def test_word_count_counts_whitespace_separated_words(evaluate):
    assert evaluate(
        word_count, ["Elephants eat vegetables", "no,\tlong\nword ", " ", None]
    ) == [3, 3, 0, 0]


def test_recovers_imbalanced_synthetic_topics_regardless_of_partitioning(documents):
    rng = random.Random(0)
    common_words, *topic_words = (
        ["".join(rng.choices(string.ascii_lowercase, k=7)) for _ in range(300)]
        for _ in range(6)
    )
    true_topics = rng.choices(range(5), weights=[10, 5, 3, 2, 1], k=2000)
    texts = [
        " ".join(rng.choices(topic_words[topic] + common_words, k=rng.randint(40, 300)))
        for topic in true_topics
    ]
    config = TopicConfig(n_topics=5)
    docs = documents([*enumerate(texts), (-1, "no long word"), (-2, None)])
    terms_df = materialize(docs.withColumn("terms", config.terms()))
    model = fit_topics(terms_df, config)
    predictions = dict(terms_df.select("doc_id", model.topic("terms")).collect())

    assert (predictions.pop(-1), predictions.pop(-2)) == (None, None)
    assert (
        len({(true_topics[doc_id], topic) for doc_id, topic in predictions.items()})
        == len(set(predictions.values()))
        == 5
    )
    assert fit_topics(terms_df.repartition(3), config) == model


def test_query_probabilities_match_reference_raking_on_all_three_margins(spark, folder):
    result = source_mixture(spark, folder, MixTargets())
    assert "Python" not in get_physical_plan(result)
    result = result.toArrow().to_pandas()
    assert len(result) == load(spark, folder, "documents").count()

    def sum_by_level(values, margin):
        return values.groupby(result[margin], dropna=False).transform("sum")

    def compute_smoothed_targets(margin, budget, parent):
        smoothed = tokens * sum_by_level(tokens, margin) ** (0.7 - 1)
        capped = np.minimum(budget * smoothed / sum_by_level(smoothed, parent), tokens)
        return capped + (budget - sum_by_level(capped, parent)) * (
            tokens - capped
        ) / sum_by_level(tokens - capped, parent)

    tokens, result["corpus"], weights = result.n_tokens, "all", 0.5
    targets = {
        margin: compute_smoothed_targets(margin, tokens.sum() / 2, "corpus")
        for margin in ("source", "lang")
    }
    result["topic_in_lang"] = result.groupby(["lang", "topic"], dropna=False).ngroup()
    targets["topic_in_lang"] = compute_smoothed_targets(
        "topic", sum_by_level(targets["lang"], "lang"), "lang"
    )
    for _, margin in itertools.product(range(200), targets):
        weights *= sum_by_level(targets[margin], margin) / sum_by_level(
            tokens * np.minimum(weights, 1), margin
        )
    np.testing.assert_allclose(result.probability, np.minimum(weights, 1), rtol=0.01)
    assert result[["source_gap", "lang_gap", "topic_gap"]].abs().max(axis=None) <= 1e-3
