import itertools
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from stintwise.llm.batches import Ragged, lengths_to_offsets
from stintwise.llm.packing import (
    PackingConfig,
    assemble_sequences,
    find_optimal_cuts,
    pack_documents,
)
from stintwise.llm.queries import SEPARATOR_ID, packed_pieces
from stintwise.operators.sizing import GROUP_LIMIT_SETTING
from tests.helpers import collect_row_counts, run_sql
from tests.llm.samples import EDGE_CASE_ROWS, generate_text

EOS_TOKEN_ID = 1


def unpack_token_ids(data):
    return np.frombuffer(data, "<u4").tolist()


def compute_packing_cost(cuts, penalties, capacity):
    lengths = np.diff([0, *cuts])
    return (
        np.inf
        if lengths.max() > capacity
        else (capacity - lengths).sum() + sum(map(penalties.get, cuts))
    )


def sort_and_validate_pieces(pieces, capacity):
    """Return pieces sorted by sequence and offset, asserting that each sequence is contiguous from offset 0."""
    pieces = sorted(
        pieces.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )
    sequence_lengths = Counter()
    for piece in pieces:
        assert piece.offset == sequence_lengths[piece.sequence_id] and piece.length > 0
        sequence_lengths[piece.sequence_id] += piece.length
    assert (
        list(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= capacity
    )
    return pieces


@pytest.mark.parametrize("seed", range(40))
def test_optimal_cuts_match_brute_force_minimum_cost(seed):
    rng = random.Random(seed)
    positions = list(itertools.accumulate(rng.randint(1, 8) for _ in range(11)))
    penalties = {position: rng.choice([0, 2, 15]) for position in positions}
    candidates = [
        [*inner, positions[-1]]
        for size in range(11)
        for inner in itertools.combinations(positions[:-1], size)
    ]
    cuts = find_optimal_cuts(positions, list(penalties.values()), 12)
    assert cuts in candidates
    assert compute_packing_cost(cuts, penalties, 12) == min(
        compute_packing_cost(candidate, penalties, 12) for candidate in candidates
    )


def test_only_sentences_exceeding_capacity_allow_mid_sentence_cuts():
    config = PackingConfig(
        capacity=10, sentence_penalty=2, inner_penalty=50, inner_stride=4
    )
    positions, penalties = config.allowed_cuts(
        Ragged(np.array([3, 10, 11, 1]), lengths_to_offsets([2, 2]))
    )
    assert dict(zip(positions, penalties)) == {
        3: 2,
        13: 0,
        17: 50,
        21: 50,
        24: 2,
        25: 0,
    }
    with pytest.raises(ValueError):
        PackingConfig(capacity=16)


@pytest.mark.parametrize(
    ("penalty", "lengths"), [(1, [[5, 4], [5, 5]]), (11, [[5], [9], [5]])]
)
def test_splits_at_sentence_boundary_only_when_padding_saved_exceeds_penalty(
    documents, vocabulary, penalty, lengths
):
    docs = documents(
        [
            (1, "One two three."),
            (2, "Four five six! Red green blue?"),
            (3, "Seven eight nine."),
        ]
    )
    config = PackingConfig(capacity=10, sentence_penalty=penalty, inner_stride=10)
    pieces = sort_and_validate_pieces(
        pack_documents(docs, vocabulary, EOS_TOKEN_ID, config), 10
    )
    by_sequence = itertools.groupby(pieces, lambda piece: piece.sequence_id)
    assert [
        [piece.length for piece in sequence] for _, sequence in by_sequence
    ] == lengths


def test_edge_case_rows_round_trip_in_order(odd_docs, vocabulary, encode):
    packed_df = pack_documents(
        odd_docs,
        vocabulary,
        EOS_TOKEN_ID,
        PackingConfig(capacity=96, shard_sequences=2),
    )
    restored = []
    for piece in sort_and_validate_pieces(packed_df, 96):
        if piece.start == 0:
            restored.append((piece.doc_id, piece.doc_tokens, []))
        assert (piece.doc_id, piece.start) == (restored[-1][0], len(restored[-1][2]))
        restored[-1][2].extend(unpack_token_ids(piece.ids))

    expected = Counter(
        (doc_id, len(ids) + 1, *ids, EOS_TOKEN_ID)
        for doc_id, text in EDGE_CASE_ROWS
        for ids in [encode(text)]
    )
    assert Counter((doc_id, size, *ids) for doc_id, size, ids in restored) == expected
    assert [doc_id for doc_id, *_ in restored] == [
        -6,
        1,
        2,
        3,
        4,
        4,
        5,
        5,
        7,
        8,
        2**62,
        None,
        None,
    ]

    sequences = (
        assemble_sequences(packed_df, pad_id=70_000, capacity=96)
        .orderBy("sequence_id")
        .collect()
    )
    stream = [
        token_id
        for row in sequences
        for token_id in unpack_token_ids(row.ids)[: row.n_tokens]
    ]
    assert stream == [token_id for *_, ids in restored for token_id in ids]
    for row in sequences:
        assert unpack_token_ids(row.ids)[row.n_tokens :] == [70_000] * (
            0 if row.n_tokens.bit_count() == 1 else 96 - row.n_tokens
        )
        assert row.offsets[0] == 0 and len(row.offsets) == len(row.doc_ids)


def test_packing_is_independent_of_partitioning_and_query_plan(
    documents, vocabulary, configure
):
    docs = documents(
        [
            (i % 40, f"{generate_text(i, 9)}. {generate_text(-i, i % 17)}")
            for i in range(150)
        ]
    )
    config = PackingConfig(capacity=64, shard_sequences=8)
    expected = collect_row_counts(
        pack_documents(docs.coalesce(1), vocabulary, EOS_TOKEN_ID, config)
    )
    configure(GROUP_LIMIT_SETTING, 2)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert (
        collect_row_counts(
            pack_documents(docs.repartition(3), vocabulary, EOS_TOKEN_ID, config)
        )
        == expected
    )


def test_empty_input_returns_no_sequences(documents, vocabulary):
    assert (
        assemble_sequences(
            pack_documents(documents([]), vocabulary, EOS_TOKEN_ID), 0
        ).collect()
        == []
    )


def test_packs_entire_corpus_with_low_padding_overhead(spark, folder, encode):
    rows = run_sql(
        folder, "SELECT doc_id, text FROM documents ORDER BY doc_id"
    ).to_pylist()
    ids_by_doc = {
        row["doc_id"]: np.array([*encode(row["text"]), SEPARATOR_ID], "<u4")
        for row in rows
    }
    pieces = sort_and_validate_pieces(packed_pieces(spark, folder), 2048)
    packed_counts = Counter()
    for piece in pieces:
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(ids_by_doc[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
    assert list(packed_counts.items()) == [
        (doc_id, len(ids)) for doc_id, ids in ids_by_doc.items()
    ]
    assert packed_counts.total() > 0.98 * 2048 * pieces[-1].sequence_id
