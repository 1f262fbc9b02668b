import random
from collections import Counter

import pytest
import regex

from stintwise.llm import bloom
from stintwise.llm.decontamination import (
    ContainmentSpec,
    drop_contaminated,
    find_contamination,
    count_removals_per_item,
)
from stintwise.llm.queries import benchmark_contamination
from stintwise.llm.queries_sql import BENCHMARK_CONTAMINATION
from tests.helpers import assert_matches_sql, get_physical_plan, collect_row_counts
from tests.llm.samples import EDGE_CASE_ROWS, generate_text, words

ITEMS_SCHEMA = "item_id bigint, text string"


def reference_find_contamination(docs, items, containment):
    def build_shingles(tokens, width):
        return set(zip(*(tokens[start:] for start in range(width))))

    def tokenize_distinct_rows(rows):
        return [
            (row_id, regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower()))
            for row_id, text in set(rows)
        ]

    matches = Counter()
    for doc_id, doc_tokens in tokenize_distinct_rows(docs):
        for item_id, item_tokens in tokenize_distinct_rows(items):
            width = min(len(item_tokens), containment.shingle_words)
            item_shingles = build_shingles(item_tokens, width)
            n_shared = len(item_shingles & build_shingles(doc_tokens, width))
            if item_shingles and 100 * n_shared >= containment.percent * len(
                item_shingles
            ):
                matches[
                    doc_id,
                    item_id,
                    len(item_shingles),
                    n_shared,
                    n_shared / len(item_shingles),
                ] += 1
    return matches


@pytest.mark.parametrize(
    "containment", [ContainmentSpec(), ContainmentSpec(shingle_words=3, percent=50)]
)
def test_contamination_matches_brute_force_reference(
    table, documents, both_joins, containment
):
    rng = random.Random(0)
    items = [
        (length, generate_text(200 + length, length))
        for length in (4, 5, 6, 9, 14, 30, 70, 400)
    ]
    rows = list(EDGE_CASE_ROWS)
    for length, text in items:
        for fraction in (0.4, 0.6, 0.8, 0.85, 0.9, 1):
            passage = ",\n".join(text.upper().split()[: round(fraction * length)])
            rows.append(
                (
                    100 + len(rows),
                    f"{generate_text(rng.random(), 300)} {passage} {generate_text(rng.random(), 300)}",
                )
            )
    long_text_suffix = " ".join(words(5, 30_000)[-12:])
    items += [
        (1, None),
        (2, "?!"),
        (3, "grüße 中文"),
        (None, generate_text(1)),
        *[(7, generate_text(2))] * 2,
        (7, long_text_suffix),
    ]

    expected = reference_find_contamination(rows, items, containment)
    assert {(8, 7), (None, None), (4, 7), (7, 3)} <= {match[:2] for match in expected}
    assert (
        collect_row_counts(
            find_contamination(documents(rows), table(ITEMS_SCHEMA, items), containment)
        )
        == expected
    )


def test_drops_only_contaminated_rows_for_duplicate_ids(table, odd_docs, both_joins):
    leaked_texts = [generate_text(1), generate_text(2), generate_text(3)]
    clean_df = drop_contaminated(odd_docs, table(ITEMS_SCHEMA, enumerate(leaked_texts)))
    assert clean_df.columns == odd_docs.columns
    assert collect_row_counts(clean_df.select("doc_id", "text")) == Counter(
        row for row in EDGE_CASE_ROWS if row[1] not in leaked_texts
    )


def test_single_word_item_matches_all_documents_unless_below_min_item_words(
    table, documents
):
    docs_df = documents(
        [(doc_id, f"The {generate_text(doc_id, 10)}") for doc_id in range(5)]
    )
    items_df = table(ITEMS_SCHEMA, [(1, generate_text(3, 10)), (2, "the")])
    assert count_removals_per_item(find_contamination(docs_df, items_df)).collect() == [
        (2, 5),
        (1, 1),
    ]
    assert (
        drop_contaminated(docs_df, items_df, ContainmentSpec(min_item_words=5)).count()
        == 4
    )


def test_bloom_filter_at_capacity_keeps_all_members_with_few_false_positives_and_no_shuffle(
    spark, monkeypatch
):
    monkeypatch.setattr(bloom, "MAX_WORDS", 10_500)
    df = spark.range(330_000).selectExpr("id", "xxhash64(id) AS gram")
    filtered_df = bloom.apply_bloom_filter(df, df.filter("id < 30000"), "gram", 30_000)
    n_members, n_false_positives = filtered_df.selectExpr(
        "count_if(id < 30000)", "count_if(id >= 30000)"
    ).first()
    assert n_members == 30_000 and n_false_positives < 300_000 / 300
    assert "hashpartitioning" not in get_physical_plan(filtered_df)


def test_empty_documents_or_items_return_no_matches(table, documents, odd_docs):
    assert find_contamination(
        documents([]), table(ITEMS_SCHEMA, [(1, generate_text(1))])
    ).isEmpty()
    assert drop_contaminated(odd_docs, table(ITEMS_SCHEMA, [])).count() == len(
        EDGE_CASE_ROWS
    )


def test_query_matches_reference_sql(spark, folder):
    assert_matches_sql(
        benchmark_contamination(spark, folder), folder, BENCHMARK_CONTAMINATION
    )
