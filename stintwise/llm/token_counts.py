"""Maintain exact token counts incrementally, without re-encoding whole documents after an edit.

``index_documents`` encodes each text once and stores it with a segment tree of its pre-tokens. ``apply_edits`` finds
the leaves affected by an edit, including one character of context on each side because an edit can shift a pre-token
boundary. It re-encodes only those leaves and updates their ancestors. The result can be persisted and edited again.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintwise.llm.batches import Ragged, lengths_to_offsets, split_batches
from stintwise.llm.corpus import text_or_empty
from stintwise.llm.token_tree import TokenTree
from stintwise.llm.tokenizing import (
    EncoderProvider,
    PieceEncoder,
    Vocabulary,
    make_encoder_provider,
)
from stintwise.operators.joins import join_null_safe

# Offsets are zero-based code point indices; the end is exclusive.
EDIT_TYPE = "struct<start:long,end:long,replacement:string>"

_INDEX_SCHEMA = "doc_id long, text string, tree binary, n_tokens long"
_PIECES_PER_LEAF = 16

Edit = tuple[int, int, str]


def _compute_leaf_counts(
    encoder: PieceEncoder, texts: pa.Array
) -> Iterator[np.ndarray]:
    """Yield an array of per-leaf (character count, token count) rows for each text."""
    raw = Ragged.from_bytes(texts)
    pieces = encoder.cut(raw)
    char_counts = Ragged(raw.values & 0xC0 != 0x80, pieces.offsets).sums()
    prefix_sums = np.stack(
        [lengths_to_offsets(char_counts), encoder.encode_pieces(pieces).offsets], axis=1
    )
    for first, end in pairwise(np.searchsorted(pieces.offsets, raw.offsets).tolist()):
        bounds = prefix_sums[[*range(first, end, _PIECES_PER_LEAF), end]]
        yield bounds[1:] - bounds[:-1]


def _build_index_columns(
    doc_ids: pa.Array, texts: pa.Array, trees: list[TokenTree]
) -> dict[str, pa.Array]:
    return {
        "doc_id": doc_ids,
        "text": texts,
        "tree": pa.array([tree.to_bytes() for tree in trees], pa.binary()),
        "n_tokens": pa.array([tree.n_tokens for tree in trees], pa.int64()),
    }


def _index(
    encoder: EncoderProvider, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        trees = [
            TokenTree.from_leaves(leaves)
            for leaves in _compute_leaf_counts(encoder(), batch["text"])
        ]
        yield pa.record_batch(
            _build_index_columns(batch["doc_id"], batch["text"], trees)
        )


def index_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``text``, its segment ``tree`` and ``n_tokens`` for each row. No special tokens are added.

    Null text becomes an empty string with 0 tokens. Null and duplicate ids pass through; other columns are ignored.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    return texts.mapInArrow(
        partial(_index, make_encoder_provider(docs.sparkSession, vocabulary)),
        _INDEX_SCHEMA,
    )


@dataclass
class _EditRegion:
    """Leaves ``first`` through ``last``, their character range ``[start, end)``, and the edits within that range."""

    first: int
    last: int
    start: int
    end: int
    edits: list[Edit]


def _select_disjoint_edits(edits: list[dict | None] | None, n_chars: int) -> list[Edit]:
    valid_edits = [edit for edit in edits or () if edit and edit["start"] is not None]
    sorted_edits = sorted(
        (edit["start"], edit["end"] or 0, edit["replacement"] or "")
        for edit in valid_edits
    )
    disjoint, cursor = [], 0
    for start, end, replacement in sorted_edits:
        start = min(max(start, cursor), n_chars)
        cursor = min(max(end, start), n_chars)
        disjoint.append((start, cursor, replacement))
    return disjoint


def _find_edit_regions(tree: TokenTree, edits: list[Edit]) -> list[_EditRegion]:
    regions: list[_EditRegion] = []
    for edit in edits:
        (first, start, _), (last, _, end) = tree.locate(edit[0] - 1), tree.locate(
            edit[1]
        )
        if not regions or first > regions[-1].last:
            regions.append(_EditRegion(first, last, start, end, []))
        regions[-1].last, regions[-1].end = last, end
        regions[-1].edits.append(edit)
    return regions


def _apply_text_edits(text: str, edits: list[Edit], start: int, end: int) -> str:
    parts = []
    for edit_start, edit_end, replacement in edits:
        parts += [text[start:edit_start], replacement]
        start = edit_end
    return "".join([*parts, text[start:end]])


def _apply_edits_to_batch(
    encoder: PieceEncoder, batch: pa.RecordBatch
) -> pa.RecordBatch:
    texts = batch["text"].to_pylist()
    trees = [TokenTree.from_bytes(tree) for tree in batch["tree"].to_pylist()]
    if any(tree.n_chars != len(text) for tree, text in zip(trees, texts)):
        raise ValueError("A text was changed without its tree; index it again")
    edits = [
        _select_disjoint_edits(raw_edits, len(text))
        for raw_edits, text in zip(batch["edits"].to_pylist(), texts)
    ]
    # Process each document's regions in reverse, so that growing the tree does not shift pending leaf indices.
    regions = [
        (row, region)
        for row, tree in enumerate(trees)
        for region in reversed(_find_edit_regions(tree, edits[row]))
    ]
    rewritten = [
        _apply_text_edits(texts[row], region.edits, region.start, region.end)
        for row, region in regions
    ]

    reencoded_chars = np.zeros(len(batch), np.int64)
    for (row, region), text, leaves in zip(
        regions,
        rewritten,
        _compute_leaf_counts(encoder, pa.array(rewritten, pa.string())),
    ):
        trees[row].replace(region.first, region.last, leaves)
        reencoded_chars[row] += len(text)
    new_texts = pa.array(
        [
            _apply_text_edits(text, doc_edits, 0, len(text))
            for text, doc_edits in zip(texts, edits)
        ],
        pa.string(),
    )
    edit_metrics = {
        "n_tokens_before": batch["n_tokens"],
        "reencoded_chars": reencoded_chars,
    }
    return pa.record_batch(
        _build_index_columns(batch["doc_id"], new_texts, trees) | edit_metrics
    )


def _apply_edits_to_batches(
    encoder: EncoderProvider, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        yield _apply_edits_to_batch(encoder(), batch)


def attach_edits(index_df: DataFrame, edits: DataFrame) -> DataFrame:
    """Add an ``edits`` array column from a table of ``doc_id``, ``start``, ``end`` and ``replacement``.

    Edits are deduplicated, and those with an unknown or null id are ignored. Rows that share an id get the same edits.
    """
    edit_set = F.collect_set(F.struct("start", "end", "replacement")).alias("edits")
    return join_null_safe(
        index_df.drop("edits"),
        edits.dropna(subset=["doc_id"]).groupBy("doc_id").agg(edit_set),
        ["doc_id"],
    )


def apply_edits(index_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Apply each row's ``edits``, an array of ``EDIT_TYPE``, to an index built with the same vocabulary.

    Returns the updated index plus ``n_tokens_before`` and ``reencoded_chars``. All offsets refer to the original text.
    Edits are sorted by start, end and replacement, then clamped to stay within the text and not overlap earlier edits.
    A null edit or start skips the edit, a null end inserts, and a null replacement deletes. Rows without edits are
    unchanged.
    """
    input_df = index_df.select(
        "doc_id", "text", "tree", "n_tokens", F.col("edits").cast(f"array<{EDIT_TYPE}>")
    )
    edit_batches = partial(
        _apply_edits_to_batches,
        make_encoder_provider(index_df.sparkSession, vocabulary),
    )
    return input_df.mapInArrow(
        edit_batches, f"{_INDEX_SCHEMA}, n_tokens_before long, reencoded_chars long"
    )
