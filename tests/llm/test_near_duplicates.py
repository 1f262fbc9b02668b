import itertools
import random
from collections import Counter

import numpy as np
import pytest

from stintwise.llm import near_duplicates, sketches
from stintwise.llm.components import EDGE_SCHEMA, connected_components
from stintwise.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from stintwise.llm.queries import near_duplicate_groups
from stintwise.llm.queries_sql import NEAR_DUPLICATE_GROUPS
from stintwise.llm.sketches import SimilarityConfig, intersection_sizes
from tests.helpers import assert_matches_sql, collect_row_counts
from tests.llm.samples import EDGE_CASE_ROWS, generate_text, words

TRIGRAM_SIMILARITY = SimilarityConfig(shingle_words=3, percent=85)


def build_shingles(text, width):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def reference_duplicate_groups(rows, similarity):
    shingles = [build_shingles(text, similarity.shingle_words) for _, text in rows]
    labels = list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        if shingles[a] and 100 * len(
            shingles[a] & shingles[b]
        ) >= similarity.percent * len(shingles[a] | shingles[b]):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    labeled_ids = [
        (doc_id, doc_label)
        for (doc_id, _), doc_label in zip(rows, labels)
        if doc_id is not None
    ]
    min_ids = [
        min(
            (doc_id for doc_id, doc_label in labeled_ids if doc_label == label),
            default=None,
        )
        for label in labels
    ]
    return Counter(
        (row[0], len(doc_shingles), min_id, row[0] == min_id)
        for row, doc_shingles, min_id in zip(rows, shingles, min_ids)
    )


def generate_near_duplicates(seed, n_words, count, max_edits):
    """Generate texts by editing copies of earlier ones, forming chains with similarities above and below the threshold."""
    rng = random.Random(seed)
    variants = [words(seed, n_words)]
    while len(variants) < count:
        variant = list(rng.choice(variants))
        for _ in range(rng.randint(0, max_edits)):
            variant[rng.randrange(n_words)] = f"edit{rng.random()}"
        variants.append(variant)
    return [" ".join(variant) for variant in variants]


@pytest.mark.parametrize(
    ("similarity", "block_size"),
    [(TRIGRAM_SIMILARITY, 768), (TRIGRAM_SIMILARITY, 6), (SimilarityConfig(), 6)],
)
def test_groups_match_all_pairs_comparison(documents, similarity, block_size):
    boilerplate = [
        f"{generate_text(10, 50)} {generate_text(100 + length, length)}"
        for length in range(30)
    ]
    texts = [
        *generate_near_duplicates(11, 120, 60, 5),
        *generate_near_duplicates(12, 40, 20, 2),
        *generate_near_duplicates(13, 3000, 5, 150),
        *boilerplate,
    ]
    texts += ["A  b", "a\tB", "a", "É", "é", "a\u00a0b", "la " * 9, "la la la"]
    random.Random(0).shuffle(texts)
    rows = [
        *EDGE_CASE_ROWS,
        (9, generate_text(1)),
        (None, generate_text(14)),
        *enumerate(texts, 10),
    ]
    assert collect_row_counts(
        group_near_duplicates(documents(rows), similarity, block_size)
    ) == reference_duplicate_groups(rows, similarity)


def test_similarity_threshold_is_inclusive(documents):
    text_specs = {
        1: (20, 22),
        2: (20, 19),
        3: (21, 202),
        4: (21, 172),
        5: (22, 202),
        6: (22, 171),
    }
    docs = documents(
        [(doc_id, generate_text(*spec)) for doc_id, spec in text_specs.items()]
    )
    groups = group_near_duplicates(docs, TRIGRAM_SIMILARITY).select(
        "doc_id", "component_id"
    )
    assert dict(groups.collect()) == {1: 1, 2: 1, 3: 3, 4: 3, 5: 5, 6: 6}


def test_large_dense_cluster_skips_pairwise_comparison(documents, monkeypatch):
    def spy(*args):
        tiles = original_remaining_tiles(*args)
        tile_counts.append(tiles.count())
        return tiles

    tile_counts = []
    original_remaining_tiles = near_duplicates._remaining_tiles
    monkeypatch.setattr(near_duplicates, "_remaining_tiles", spy)
    docs = documents(
        [(doc_id, f"{generate_text(30, 200)} copy {doc_id}") for doc_id in range(600)]
    )
    assert group_near_duplicates(docs, block_size=16).filter("kept").select(
        "doc_id"
    ).collect() == [(0,)]
    assert tile_counts == [0]


def test_large_sparse_cluster_is_verified_in_bounded_groups_without_losing_edges(
    documents, monkeypatch
):
    def spy(df):
        materialized_df = original_materialize(df)
        if "group" in materialized_df.columns:
            group_sizes.extend(
                size for _, size in materialized_df.groupBy("group").count().collect()
            )
        return materialized_df

    group_sizes = []
    original_materialize = near_duplicates.materialize
    monkeypatch.setattr(near_duplicates, "materialize", spy)
    rows = list(enumerate(generate_near_duplicates(31, 150, 600, 6)))
    assert collect_row_counts(
        group_near_duplicates(documents(rows), TRIGRAM_SIMILARITY)
    ) == reference_duplicate_groups(rows, TRIGRAM_SIMILARITY)
    assert 128 < max(group_sizes) <= 256


def test_covering_groups_contain_every_pair():
    random_pairs = np.sort(np.random.default_rng(0).integers(0, 700, (2, 5000)), axis=0)
    pairs = np.hstack(
        [random_pairs[:, random_pairs[0] < random_pairs[1]], [[700, 701], [701, 702]]]
    )
    groups = [
        set(group.tolist())
        for group in near_duplicates._iter_covering_groups(710, pairs)
    ]
    assert max(map(len, groups)) <= 256 and {700, 701, 702} in groups
    assert all(any(set(pair) <= group for group in groups) for pair in pairs.T.tolist())


def test_pages_sharing_only_boilerplate_are_not_compared(documents, monkeypatch):
    def spy(docs, index, tiles, similarity):
        tile_sizes.extend(
            len(tile.left) + len(tile.right or []) for tile in tiles.collect()
        )
        return original_links(docs, index, tiles, similarity)

    tile_sizes = []
    original_links = near_duplicates._links
    monkeypatch.setattr(near_duplicates, "_links", spy)
    pages = [
        (doc_id, f"{generate_text(40, 240)} {generate_text(1000 + doc_id, 60)}")
        for doc_id in range(1500)
    ]
    copies = [(10_000 + doc_id, f"{text} edited") for doc_id, text in pages[::10]]
    groups = group_near_duplicates(
        documents(pages + copies), TRIGRAM_SIMILARITY, block_size=8
    )
    assert dict(groups["doc_id", "component_id"].collect()) == {
        doc_id: doc_id % 10_000 for doc_id, _ in pages + copies
    }
    assert max(tile_sizes) <= 8 and sum(tile_sizes) < 100 * len(copies)


def test_deduplication_keeps_one_row_per_group(documents, both_joins):
    docs = documents(
        [
            *EDGE_CASE_ROWS,
            (9, generate_text(1).upper()),
            (10, generate_text(2) + " more"),
            (5, generate_text(3) + " more"),
        ]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.schema.names == docs.schema.names
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [1, 2, 3, None, 4, 5, 5, -6, 7, 8, 2**62, 9]
    )


def test_empty_input_returns_no_rows(documents):
    assert (
        group_near_duplicates(documents([])).collect()
        == drop_near_duplicates(documents([])).collect()
        == []
    )


def test_query_matches_reference_sql(spark, folder):
    assert_matches_sql(
        near_duplicate_groups(spark, folder), folder, NEAR_DUPLICATE_GROUPS
    )


def test_sketch_estimate_accepts_similar_sets_and_rejects_dissimilar_sets():
    rng = np.random.default_rng(0)

    def compute_pass_rate(n_shared):
        hashes = rng.integers(0, 2**62, (500, 1000))
        n_exclusive = (1000 - n_shared) // 2
        paired_sketches = [
            np.sort(side)[:64]
            for row in hashes
            for side in (row[n_exclusive:], row[:-n_exclusive])
        ]
        return TRIGRAM_SIMILARITY.estimates_allow(
            paired_sketches, np.arange(0, 1000, 2), np.arange(1, 1000, 2)
        ).mean()

    assert (compute_pass_rate(850), compute_pass_rate(250)) == (1, 0)


def test_rejects_sketch_size_too_small_for_threshold():
    with pytest.raises(ValueError, match="too few"):
        SimilarityConfig(percent=20, sketch_size=16)


def test_intersection_sizes_are_independent_of_chunking(monkeypatch):
    monkeypatch.setattr(sketches, "_MAX_CELLS", 20)
    sets = [
        np.random.default_rng(size).choice(40, size, replace=False)
        for size in (0, 1, 7, 30, 40)
    ]
    assert intersection_sizes(sets, sets[2:]).tolist() == [
        [len({*a} & {*b}) for b in sets[2:]] for a in sets
    ]


def test_connected_components_of_path_and_star_graphs(table):
    path = random.Random(0).sample(range(100), 100)
    edges = [
        *[(max(pair), min(pair)) for pair in itertools.pairwise(path)],
        *[(999, leaf) for leaf in range(200, 300)],
    ]
    roots = dict(connected_components(table(EDGE_SCHEMA, edges * 2)).collect())
    assert roots == dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        [*range(201, 300), 999], 200
    )
