"""Pack documents into fixed-capacity training sequences, ordered by document id.

A sequence can end at a document boundary at no cost, or at a sentence boundary with a penalty. Dynamic programming
selects the cuts that minimize total padding plus penalties. The best start for a sequence ending at a given cut is a
sliding-window minimum over earlier cuts, tracked with a monotonic queue, so runtime is linear in the candidate cuts.

1. Tokenize texts without a shuffle, recording sentence boundaries.
2. Split the token stream into shards of whole documents by cumulative length. Shards depend only on the data.
3. Solve each shard exactly, using only lengths and sentence boundaries. Token ids are not needed for this step.
4. Split the token ids into pieces at the selected cuts.
"""

from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintwise.llm.batches import Ragged, lengths_to_offsets, split_batches
from stintwise.llm.corpus import ROW_KEY, SMALL_ROW_GROUP_OPTIONS, select_key_and_text
from stintwise.llm.tokenizing import EncoderProvider, Vocabulary, make_encoder_provider
from stintwise.operators.ordering import with_running_totals, sort_order
from stintwise.session import get_shuffle_partitions
from stintwise.sources.scratch import frees_scratch, materialize

_SENTENCE_TERMINATORS = list(b".!?")
_CLOSING_PUNCTUATION = list(b"\"')]")
_NEWLINE_BYTES = list(b"\r\n")
_WHITESPACE_BYTES = list(b" \t")

_PLACEMENT_SCHEMA = "shard long, n_sequences long, row long, lengths array<long>, sequences array<long>, first_offset long"
_PIECE_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
_ID_BYTES = 4


@dataclass(frozen=True)
class PackingConfig:
    """Sequence ``capacity`` and cut penalties, with penalties measured in padding tokens.

    A sentence longer than the capacity or ``inner_penalty`` can also be cut mid-sentence, every ``inner_stride`` tokens.
    A shard holds about ``shard_sequences`` sequences. Sharding bounds task size but wastes half a sequence per shard
    on average.
    """

    capacity: int = 2048
    sentence_penalty: int = 16
    inner_penalty: int = 128
    inner_stride: int = 32
    shard_sequences: int = 256

    def __post_init__(self) -> None:
        if not 0 < self.inner_stride <= self.capacity or self.shard_sequences < 1:
            raise ValueError(
                "inner_stride must lie between 1 and the capacity, and shard_sequences must be positive"
            )

    def allowed_cuts(self, sentences: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate cut positions in the token stream and their penalties, given per-document sentence lengths."""
        lengths = sentences.values.astype(np.int64)
        is_long = lengths > min(self.capacity, self.inner_penalty)
        n_cuts = np.where(is_long, -(-lengths // self.inner_stride), 1)
        sentence_ends = lengths_to_offsets(n_cuts)[1:] - 1
        steps = np.full(n_cuts.sum(), self.inner_stride)
        penalties = np.full(n_cuts.sum(), self.inner_penalty)
        steps[sentence_ends] = lengths - (n_cuts - 1) * self.inner_stride
        penalties[sentence_ends] = self.sentence_penalty
        penalties[sentence_ends[sentences.offsets[1:] - 1]] = 0
        return np.cumsum(steps), penalties


def find_optimal_cuts(
    positions: Sequence[int], penalties: Sequence[int], capacity: int
) -> list[int]:
    """Select the minimum-cost cuts from ascending ``positions``, always including the last. Ties favor the later start.

    Let ``cost`` be the minimum cost of packing all tokens up to a position. A sequence from ``start`` to ``position``
    gives ``cost[position] = (cost[start] + start) + capacity - position + penalty``, so the queue orders candidate
    starts by ``cost[start] + start``.
    """
    queue, best_start = deque([(0, 0)]), {}
    for position, penalty in zip(positions, penalties):
        while queue[0][1] < position - capacity:
            queue.popleft()
        min_key, best_start[position] = queue[0]
        key = min_key + capacity + penalty
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, position))
    cuts = [positions[-1]]
    while best_start[cuts[-1]]:
        cuts.append(best_start[cuts[-1]])
    return cuts[::-1]


def _ends_sentence(pieces: Ragged) -> np.ndarray:
    """Return a mask of the text pieces that end a sentence.

    A piece qualifies if it is followed by a newline, or if it ends in a sentence terminator (optionally with a closing
    quote or bracket) and is followed by a space or tab.
    """
    padded = np.pad(pieces.values, 2)
    ends = pieces.offsets[1:] + 2
    last = np.where(
        np.isin(padded[ends - 1], _CLOSING_PUNCTUATION),
        padded[ends - 2],
        padded[ends - 1],
    )
    return np.isin(padded[ends], _NEWLINE_BYTES) | np.isin(
        last, _SENTENCE_TERMINATORS
    ) & np.isin(padded[ends], _WHITESPACE_BYTES)


def _tokenize(
    encoder: EncoderProvider,
    end_id: int,
    dtype: np.dtype,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield token ids and sentence lengths for each document. ``end_id`` counts as part of the last sentence."""
    for batch in split_batches(batches, "text"):
        texts = Ragged.from_bytes(batch["text"])
        pieces = encoder().cut(texts)
        ids = encoder().encode_pieces(pieces)
        text_ends = ids.offsets[np.searchsorted(pieces.offsets, texts.offsets[1:])]
        documents = Ragged(
            np.insert(ids.values.astype(dtype), text_ends, end_id),
            lengths_to_offsets(np.diff(text_ends, prepend=0) + 1),
        )
        inner_ends = np.setdiff1d(ids.offsets[1:][_ends_sentence(pieces)], text_ends)
        bounds = np.union1d(
            inner_ends + np.searchsorted(text_ends, inner_ends), documents.offsets
        )
        sentences = Ragged(
            np.diff(bounds).astype(np.int32), np.searchsorted(bounds, documents.offsets)
        )
        columns = {
            "doc_tokens": documents.lengths,
            "sentences": sentences.to_binary(),
            "ids": documents.to_binary(),
        }
        yield pa.record_batch({name: batch[name] for name in ROW_KEY} | columns)


def _pack_shard(packing: PackingConfig, shard: pa.Table) -> pa.Table:
    """Pack one shard and return each document's piece lengths, shard-local sequence ids and first piece offset."""
    shard = shard.sort_by("end")
    positions, penalties = packing.allowed_cuts(
        Ragged.from_bytes(shard["sentences"].combine_chunks(), np.int32)
    )
    cuts = np.array(
        [
            0,
            *find_optimal_cuts(
                positions.tolist(), penalties.tolist(), packing.capacity
            ),
        ]
    )
    doc_offsets = lengths_to_offsets(shard["doc_tokens"].to_numpy())
    bounds = np.union1d(cuts, doc_offsets)
    sequence_ids = np.searchsorted(cuts, bounds[:-1], side="right") - 1
    first_pieces = np.searchsorted(bounds, doc_offsets)
    return pa.table(
        {
            "shard": shard["shard"],
            "n_sequences": np.full(len(shard), len(cuts) - 1),
            "row": shard["row"],
            "lengths": Ragged(np.diff(bounds), first_pieces).to_lists(),
            "sequences": Ragged(sequence_ids, first_pieces).to_lists(),
            "first_offset": doc_offsets[:-1] - cuts[sequence_ids[first_pieces[:-1]]],
        }
    )


def _place_documents(tokens: DataFrame, packing: PackingConfig) -> DataFrame:
    """Apply ``_pack_shard`` to every shard and add ``first_sequence``, the global id of the shard's first sequence."""
    doc_metadata = tokens.drop("ids")
    with_ends = with_running_totals(
        doc_metadata, [], sort_order([*ROW_KEY, "row"]), {"end": "doc_tokens"}
    )
    shard_id = F.expr(
        f"(end - doc_tokens) DIV {packing.capacity * packing.shard_sequences:d}"
    )
    shards = with_ends.withColumn("shard", shard_id).repartition(
        get_shuffle_partitions(tokens.sparkSession), "shard"
    )
    placements = materialize(
        shards.groupBy("shard").applyInArrow(
            lambda rows: _pack_shard(packing, rows), _PLACEMENT_SCHEMA
        )
    )
    shard_sizes = materialize(placements.select("shard", "n_sequences").distinct())
    totals = with_running_totals(shard_sizes, [], ["shard"], {"total": "n_sequences"})
    return placements.join(
        totals.selectExpr("shard", "total - n_sequences AS first_sequence"), "shard"
    )


def _split_into_pieces(
    dtype: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "ids"):
        ids = Ragged.from_bytes(batch["ids"], dtype)
        lengths = Ragged.from_lists(batch["lengths"])
        row_indices = lengths.owners()
        bounds = lengths_to_offsets(lengths.values)
        starts = bounds[:-1] - ids.offsets[row_indices]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "start": starts,
                "length": lengths.values,
                "ids": Ragged(ids.values.astype("<u4"), bounds).to_binary(),
                "doc_tokens": ids.lengths[row_indices],
                "sequence_id": batch["first_sequence"].to_numpy()[row_indices]
                + batch["sequences"].flatten().to_numpy(),
                "offset": np.where(
                    starts == 0, batch["first_offset"].to_numpy()[row_indices], 0
                ),
            }
        )


@frees_scratch
def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    packing: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and pack the tokens into sequences. Return one row per document piece.

    Columns: ``doc_id``; the piece's ``start`` in the document, its ``length`` and its ``ids`` as little-endian unsigned
    32-bit integers; ``doc_tokens``; ``sequence_id``, consecutive from 0; and the piece's ``offset`` in that sequence.

    Each input row is a separate document, including duplicates. A null or empty text yields only ``end_id``, and a long
    text spans as many sequences as needed. Null ``doc_id`` values sort last, and ties on ``doc_id`` are broken by text
    hash. Other columns are ignored, and empty input produces empty output.
    """
    dtype = np.min_scalar_type(max(vocabulary.n_ids - 1, end_id))
    texts = select_key_and_text(docs).withColumns(
        {"doc_id": F.col("doc_id").cast("long"), "text": F.make_valid_utf8("text")}
    )
    tokenized = texts.mapInArrow(
        partial(
            _tokenize,
            make_encoder_provider(docs.sparkSession, vocabulary),
            end_id,
            dtype,
        ),
        "doc_id long, text_hash long, doc_tokens long, sentences binary, ids binary",
    )
    # Once materialized, this surrogate key is stable and unique even for duplicate rows, so no join below has a hot key.
    with_row_id = tokenized.withColumn("row", F.monotonically_increasing_id())
    tokens = materialize(with_row_id, compression="zstd", **SMALL_ROW_GROUP_OPTIONS)
    with_placements = tokens.select("row", "doc_id", "ids").join(
        _place_documents(tokens, packing), "row"
    )
    return with_placements.mapInArrow(partial(_split_into_pieces, dtype), _PIECE_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = PackingConfig.capacity
) -> DataFrame:
    """Concatenate the pieces from ``pack_documents`` into one row per ``sequence_id``. Capacity bounds the group size.

    ``ids`` is padded to ``capacity`` unless ``n_tokens`` is a power of two, which can be batched without padding.
    ``doc_ids`` and ``offsets`` give the start of each document, for masking cross-document attention.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces
    )
    n_tokens = F.col("n_tokens")
    padded_length = (
        F.when(F.bit_count(n_tokens) == 1, n_tokens).otherwise(capacity).cast("int")
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.rpad(
            ids, padded_length * _ID_BYTES, F.lit(pad_id.to_bytes(_ID_BYTES, "little"))
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )
