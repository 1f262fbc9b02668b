import random
import re
from collections import Counter

import pytest

from stintwise.llm.periodic_runs import (
    RepetitionConfig,
    collapse_periodic_runs,
    find_periodic_runs,
)
from tests.helpers import get_physical_plan, collect_row_counts
from tests.llm.samples import EDGE_CASE_ROWS, generate_text


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_find_runs(words, repetition=RepetitionConfig()):
    """Find runs by brute force over all periods and positions, keeping only the smallest period for each span."""
    periods = {}
    for period in range(1, len(words) // repetition.min_repeats + 1):
        match_mask = "".join(
            "01"[word == shifted_word]
            for word, shifted_word in zip(words, words[period:])
        )
        min_length = max(repetition.min_words, repetition.min_repeats * period)
        for match in re.finditer("1+", match_mask):
            if len(match[0]) + period >= min_length:
                periods.setdefault((match.start(), len(match[0]) + period), period)
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def remove_repeated_words(words, runs):
    dropped_positions = {
        position
        for start, length, period in runs
        for position in range(start + period, start + length)
    }
    return [
        word for position, word in enumerate(words) if position not in dropped_positions
    ]


def generate_repetitive_text(seed):
    """Generate text with nested and overlapping repetitions from a small vocabulary."""
    rng, words = random.Random(seed), []
    for _ in range(rng.randrange(6)):
        pattern = words[-rng.randint(1, 20) :] + rng.choices(
            ["a", "b", "A", "é\x1cb"], k=rng.randrange(4)
        )
        words += (pattern * rng.randint(1, 6))[: rng.randrange(140)]
    return "".join(word + rng.choice([" ", " ", "\n", "\t \x0b"]) for word in words)[
        : -1 if seed % 2 else None
    ]


@pytest.mark.parametrize(
    "repetition", [RepetitionConfig(), RepetitionConfig(min_words=1, min_repeats=3)]
)
def test_runs_match_brute_force(documents, repetition):
    texts = [generate_repetitive_text(seed) for seed in range(600)]
    result_rows = find_periodic_runs(
        documents(list(enumerate(texts))), repetition
    ).collect()
    assert sum(len(row.runs) for row in result_rows) > len(texts)
    for row in result_rows:
        words = split_words(texts[row.doc_id])
        expected_runs = reference_find_runs(words, repetition)
        assert list(map(tuple, row.runs)) == expected_runs
        assert split_words(row.collapsed) == remove_repeated_words(words, expected_runs)
        assert (row.n_words, row.n_dropped) == (
            len(words),
            len(words) - len(split_words(row.collapsed)),
        )


def test_collapse_preserves_surrounding_whitespace_and_columns(documents):
    menu = " Menu:\n\nhome  shop home shop home\tshop home shop home\nBye "
    collapsed_df = collapse_periodic_runs(
        documents([(1, menu), (2, "a a a a a"), (3, None)])
    )
    assert collect_row_counts(collapsed_df) == collect_row_counts(
        documents([(1, " Menu:\n\nhome  shop\nBye "), (2, "a a a a a"), (3, None)])
    )
    assert "Exchange" not in get_physical_plan(collapsed_df)


def test_runs_do_not_cross_document_boundaries(documents):
    result_df = find_periodic_runs(documents([(1, "la la")] * 40).coalesce(1))
    assert [(row.runs, row.collapsed) for row in result_df.collect()] == [
        ([], "la la")
    ] * 40


def test_handles_long_periods_and_long_texts_without_truncation(documents):
    pattern = [f"w{i}" for i in range(4097)]
    docs = documents(
        [(1, " ".join(["intro", *pattern * 4, "w0", "end"])), (2, "ha " * 300_000)]
    )
    assert {row.doc_id: row.runs for row in find_periodic_runs(docs).collect()} == {
        1: [(1, 4 * 4097 + 1, 4097)],
        2: [(0, 300_000, 1)],
    }


def test_edge_case_rows_and_non_repetitive_text_are_unchanged(odd_docs, documents):
    result_df = find_periodic_runs(
        odd_docs.union(documents([(9, generate_text(9, 500))]))
    )
    assert collect_row_counts(result_df.select("doc_id", "collapsed")) == Counter(
        [*EDGE_CASE_ROWS, (9, generate_text(9, 500))]
    )
    assert all(
        (row.n_words, row.runs) == (len(split_words(row.collapsed)), [])
        for row in result_df.collect()
    )


@pytest.mark.parametrize(
    "rows",
    [[], [(1, None)], [(1, " "), (2, "")]],
    ids=["no rows", "no text", "no words"],
)
def test_empty_null_or_blank_input_has_no_runs(documents, rows):
    assert find_periodic_runs(documents(rows)).collect() == [
        (doc_id, 0, [], 0, text) for doc_id, text in rows
    ]


def test_rejects_min_repeats_below_three():
    with pytest.raises(ValueError):
        RepetitionConfig(min_repeats=2)
