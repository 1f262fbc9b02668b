import heapq
import itertools
import os
import random
import shutil
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, PythonException
from pyspark.sql import functions as F

from stintwise.llm.batches import Ragged
from stintwise.llm.corpus import load
from stintwise.llm.huffman import HuffmanCode, compute_limited_code_lengths
from stintwise.llm.queries import token_store_index
from stintwise.llm.token_counts import apply_edits, attach_edits, index_documents
from stintwise.llm.token_store import TokenStore, write_token_store
from stintwise.llm.token_tree import TokenTree
from stintwise.llm.tokenizing import PieceEncoder, Vocabulary
from stintwise.sources.scratch import materialize
from tests.helpers import collect_row_counts
from tests.llm.samples import EDGE_CASE_ROWS, generate_text

EDITS_SCHEMA = "doc_id bigint, start bigint, end bigint, replacement string"
# Characters and strings that can shift pre-token boundaries.
EDGE_CASE_FRAGMENTS = [
    *"ab1 \n\t\r\x0b\x1c\x85\u00a0\u1680\u180e\u2003\u2028\u3000\ufeff.'<|éà中😀\u0301",
    " ",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return PieceEncoder(vocabulary)


def encode_texts(encoder, texts):
    return [
        row.tolist()
        for row in encoder.encode(
            Ragged.from_bytes(pa.array(texts, pa.string()))
        ).rows()
    ]


@settings(max_examples=400)
@given(
    texts=st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=40).map("".join)
    )
)
def test_piecewise_encoding_matches_full_text_encoding(encoder, encode, texts):
    assert encode_texts(encoder, texts) == list(map(encode, texts))


@pytest.mark.parametrize("slot_bits", [1, 12])
def test_encoder_handles_hash_collisions_and_shared_prefixes(
    vocabulary, encode, slot_bits
):
    texts = [
        generate_text(1),
        "\0",
        "\0\0",
        "中" * 7,
        *["a" * length + suffix for length in range(20, 26) for suffix in "ab"],
    ]
    small_cache_encoder = PieceEncoder(vocabulary, slot_bits)
    for _ in range(2):
        assert (
            [encode_texts(small_cache_encoder, [text])[0] for text in texts]
            == encode_texts(small_cache_encoder, texts)
            == list(map(encode, texts))
        )


def test_special_tokens_can_be_encoded_as_plain_text(vocabulary, encoder):
    plain_text_encoder = PieceEncoder(
        Vocabulary(vocabulary.definition, vocabulary.n_ids, specials_as_text=True)
    )
    assert encode_texts(encoder, ["<|endoftext|>"]) == [[50256]]
    assert encode_texts(plain_text_encoder, ["<|endoftext|>"]) == [
        [27, 91, 437, 1659, 5239, 91, 29]
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


@settings(max_examples=60)
@given(
    counts=st.lists(st.integers(1, 1000), min_size=2, max_size=6),
    max_bits=st.integers(3, 4),
)
def test_length_limited_code_is_optimal(counts, max_bits):
    candidates = itertools.product(range(1, max_bits + 1), repeat=len(counts))
    min_cost = min(
        np.dot(lengths, counts)
        for lengths in candidates
        if sum(0.5**length for length in lengths) <= 1
    )
    lengths = compute_limited_code_lengths(np.array(counts), max_bits)
    assert (lengths.max() <= max_bits, (0.5**lengths).sum(), lengths @ counts) == (
        True,
        1,
        min_cost,
    )


def test_non_binding_length_limit_matches_huffman_cost():
    counts = np.random.default_rng(0).integers(1, 500, 300)
    heap, total_bits = sorted(counts.tolist()), 0
    while len(heap) > 1:
        heapq.heappush(heap, merged := heapq.heappop(heap) + heapq.heappop(heap))
        total_bits += merged
    assert compute_limited_code_lengths(counts, 25) @ counts == total_bits
    with pytest.raises(ValueError, match="cannot be coded"):
        compute_limited_code_lengths(counts, 8)


def test_codes_are_canonical():
    payload, checkpoints = HuffmanCode(np.array([3, 0, 1, 3, 2], np.uint8)).encode(
        np.array([2, 4, 0, 3]), block_ids=2
    )
    assert (payload, checkpoints.tolist()) == (
        bytes([0b0_10_110_11, 0b1_0000000]),
        [0, 3],
    )


@settings(max_examples=60)
@given(st.integers(1, 30), st.integers(5, 20), st.integers(1, 700), st.integers(1, 40))
def test_blocks_decode_independently(n_symbols, max_bits, n_ids, block_ids):
    code = HuffmanCode(
        compute_limited_code_lengths(2 ** np.arange(n_symbols), max_bits)
    )
    ids = np.random.default_rng(n_ids).integers(0, n_symbols, n_ids)
    payload, checkpoints = code.encode(ids, block_ids)
    reversed_blocks = code.decode(
        np.frombuffer(payload, np.uint8), checkpoints[::-1], block_ids
    )
    assert reversed_blocks[::-1].ravel()[:n_ids].tolist() == ids.tolist()


def test_store_round_trips_documents_in_order(
    spark, documents, vocabulary, encode, tmp_path, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [*EDGE_CASE_ROWS, *[(1000 - i, generate_text(i, 2000)) for i in range(120)]]
    write_token_store(
        documents(rows),
        str(tmp_path),
        vocabulary,
        end_id=70_000,
        max_code_bits=12,
        block_ids=50,
    )
    store = TokenStore(spark, str(tmp_path))
    stored_rows = sorted(store.documents().collect(), key=lambda row: row.start)
    ids = [tuple(np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows]

    sorted_doc_ids = [
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
        None,
        None,
    ]
    files = sorted(tmp_path.glob("chunks/part-*"))
    assert (
        [row.doc_id for row in stored_rows]
        == sorted_doc_ids
        == sum(pq.read_table(files)["doc_ids"].to_pylist(), [])
    )
    assert Counter(zip(sorted_doc_ids, ids)) == Counter(
        (doc_id, (*encode(text), 70_000)) for doc_id, text in rows
    )
    assert [row.start + row.n_tokens for row in stored_rows] == list(
        itertools.accumulate(map(len, ids))
    )
    assert len(files) > 1 and store.code.lengths.max() == 12

    stream = b"".join(row.ids for row in stored_rows)
    for start, stop in (
        (0, 1),
        (49, 51),
        (1234, 300_000),
        (len(stream) // 4 - 3, 10**9),
        (7, 7),
    ):
        pieces = sorted(store.token_range(start, stop).collect())
        assert b"".join(piece.ids for piece in pieces) == stream[4 * start : 4 * stop]


def test_token_range_skips_payloads_of_out_of_range_shards(
    spark, documents, vocabulary, encode, tmp_path, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [(doc_id, generate_text(doc_id, 200)) for doc_id in range(80)]
    write_token_store(documents(rows), str(tmp_path / "whole"), vocabulary, end_id=2)

    # Simulate corruption: copy the store and zero out the payloads of all but the first two shards.
    corrupted_path = shutil.copytree(
        tmp_path / "whole", tmp_path / "damaged", ignore=shutil.ignore_patterns("*.crc")
    )
    first_shard, second_shard, *other_shards = sorted(
        corrupted_path.glob("chunks/part-*")
    )
    for shard in other_shards:
        payload_metadata = pq.read_metadata(shard).row_group(0).column(6)
        content = bytearray(shard.read_bytes())
        start = payload_metadata.data_page_offset
        size = payload_metadata.total_compressed_size
        content[start : start + size] = bytes(size)
        shard.write_bytes(content)

    store = TokenStore(spark, str(corrupted_path))
    stream = [token for _, text in rows for token in (*encode(text), 2)]
    shard_boundary, end = itertools.accumulate(
        pq.read_table([first_shard, second_shard])["n_tokens"].to_pylist()
    )
    pieces = sorted(store.token_range(shard_boundary - 5, end).collect())
    assert (
        b"".join(piece.ids for piece in pieces)
        == np.array(stream[shard_boundary - 5 : end], "<u4").tobytes()
    )
    assert store.token_range(len(stream), 10**9).isEmpty()
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        store.token_range(shard_boundary, end + 1).collect()


def test_empty_store_is_readable_and_not_overwritten(documents, vocabulary, tmp_path):
    assert (
        write_token_store(documents([]), str(tmp_path), vocabulary, end_id=2)
        .documents()
        .isEmpty()
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(documents([]), str(tmp_path), vocabulary, end_id=2)


def test_store_index_matches_reference_encoding(spark, folder, encode):
    expected, start = Counter(), 0
    for doc_id, text in sorted(
        load(spark, folder, "documents").select("doc_id", "text").collect()
    ):
        ids = np.array([*encode(text), 2], "<u4")
        expected[doc_id, start, len(ids), zlib.crc32(ids)] += 1
        start += len(ids)
    assert collect_row_counts(token_store_index(spark, folder)) == expected


def test_token_tree_updates_sums_when_leaves_are_replaced():
    tree = TokenTree.from_leaves(np.array([[5, 1], [3, 2], [4, 3]]))
    assert [tree.locate(position) for position in (-1, 4, 5, 99)] == [
        (0, 0, 5),
        (0, 0, 5),
        (1, 5, 8),
        (2, 8, 12),
    ]
    tree.replace(0, 1, np.array([[2, 7]]))
    assert (tree.n_chars, tree.n_tokens, tree.locate(2)) == (6, 10, (2, 2, 6))
    tree.replace(2, 2, np.ones((6, 2), int))
    assert (
        tree.n_chars,
        tree.n_tokens,
        TokenTree.from_bytes(tree.to_bytes()).locate(7),
    ) == (8, 13, (7, 7, 8))


def test_token_counts_stay_exact_after_successive_edits(
    table, documents, vocabulary, encode
):
    rng = random.Random(0)
    texts = {
        doc_id: "".join(
            rng.choices(EDGE_CASE_FRAGMENTS, k=rng.choice([0, 1, 5, 300, 900]))
        )
        for doc_id in range(200)
    }
    indexed_df = index_documents(documents(texts.items()), vocabulary)
    for _ in range(3):
        edits = []
        for doc_id, text in texts.items():
            positions = sorted(
                rng.sample(
                    range(len(text) + 1), min(len(text) + 1, 2 * rng.randrange(12))
                ),
                reverse=True,
            )
            for max_end, start in zip([len(text), *positions], positions):
                end = min(start + rng.choice([0, 1, 2, 200]), max_end)
                replacement = "".join(
                    rng.choices(EDGE_CASE_FRAGMENTS, k=rng.choice([0, 1, 1, 3, 150]))
                )
                edits.append((doc_id, start, end, replacement))
                texts[doc_id] = (
                    texts[doc_id][:start] + replacement + texts[doc_id][end:]
                )
        indexed_df = materialize(
            apply_edits(
                attach_edits(indexed_df, table(EDITS_SCHEMA, edits)), vocabulary
            )
        )
        expected = Counter(
            (doc_id, text, len(encode(text))) for doc_id, text in texts.items()
        )
        assert (
            collect_row_counts(indexed_df.select("doc_id", "text", "n_tokens"))
            == expected
        )


def test_edge_case_edits_are_applied_with_limited_reencoding(
    table, odd_docs, vocabulary, encode
):
    edits = [
        (1, 5, 9, "new"),
        (3, -4, 99, None),
        (4, 0, None, "A "),
        (4, 0, None, "A "),
        (5, None, 3, "never"),
        (None, 0, 1, "never"),
        (99, 0, 1, "never"),
        (-6, 0, 1, "b"),
        (-6, 0, 1, "a"),
        (8, 9000, 9001, "!"),
    ]
    long_text = generate_text(5, 30_000)
    updated_texts = {
        1: "new",
        3: "",
        4: "A " + generate_text(2),
        -6: "ab",
        8: f"{long_text[:9000]}!{long_text[9001:]}",
    }
    indexed_df = index_documents(odd_docs, vocabulary)
    edited_rows = apply_edits(
        attach_edits(indexed_df, table(EDITS_SCHEMA, edits)), vocabulary
    ).collect()
    expected = [
        (doc_id, text, updated_texts.get(doc_id, text or ""))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert Counter(
        (row.doc_id, row.n_tokens_before, row.text, row.n_tokens) for row in edited_rows
    ) == Counter(
        (doc_id, len(encode(before)), after, len(encode(after)))
        for doc_id, before, after in expected
    )
    assert max(row.reencoded_chars for row in edited_rows) < 300


def test_apply_edits_rejects_stale_tree_and_accepts_empty_input(
    table, documents, vocabulary
):
    def apply_with_stale_tree(rows):
        indexed_df = index_documents(documents(rows), vocabulary).withColumn(
            "text", F.lit("another text")
        )
        return apply_edits(
            attach_edits(indexed_df, table(EDITS_SCHEMA, [])), vocabulary
        ).collect()

    assert apply_with_stale_tree([]) == []
    with pytest.raises(PythonException, match="changed without its tree"):
        apply_with_stale_tree([(1, "a text")])
