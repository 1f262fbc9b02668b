"""Store a corpus as a single Huffman-coded stream of token ids, sorted by ascending ``doc_id``.

A store is a directory of three Parquet tables. Parquet is only a container that gives atomic commits on any file system.

- ``chunks``: one file per shard and one row per run of whole documents, with their ``doc_ids`` and ``lengths``, the
  encoded ``payload``, and the bit offsets (``checkpoints``) of its blocks. Each block can be decoded independently.
- ``shards``: the start offset of each shard in the stream.
- ``code``: a single row with the code length of each id and the number of ids per block. It is written last.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from stintwise.llm.batches import Ragged, lengths_to_offsets, split_batches
from stintwise.llm.corpus import SMALL_ROW_GROUP_OPTIONS
from stintwise.llm.huffman import HuffmanCode, compute_limited_code_lengths
from stintwise.llm.tokenizing import EncoderProvider, Vocabulary, make_encoder_provider
from stintwise.operators.ordering import sort_rows
from stintwise.sources.files import join_path
from stintwise.sources.scratch import materialize, release

_CHUNK_SCHEMA = (
    "shard int, offset long, n_tokens long, doc_ids array<long>, lengths array<long>, checkpoints array<long>,"
    " payload binary"
)
_CHUNK_TOKENS = 1 << 16
_DECODE_SLICE_BYTES = 512 << 10


def _tokenize(
    encoder: EncoderProvider,
    end_id: int,
    dtype: np.dtype,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        ids = encoder().encode(Ragged.from_bytes(batch["text"]))
        terminated = Ragged(
            np.insert(ids.values.astype(dtype), ids.offsets[1:], end_id),
            lengths_to_offsets(ids.lengths + 1),
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "ids": terminated.to_binary(),
            }
        )


def _count_partition_tokens(
    n_ids: int, dtype: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(n_ids, np.int64)
    for batch in split_batches(batches, "ids"):
        counts += np.bincount(
            Ragged.from_bytes(batch["ids"], dtype).values, minlength=n_ids
        )
    seen_ids = np.flatnonzero(counts)
    yield pa.record_batch({"id": seen_ids, "n": counts[seen_ids]})


def _count_corpus_tokens(tokens: DataFrame, n_ids: int, dtype: np.dtype) -> np.ndarray:
    """Return the corpus frequency of each token id. The collected result is bounded by the vocabulary size."""
    partition_counts = tokens.select("ids").mapInArrow(
        partial(_count_partition_tokens, n_ids, dtype), "id long, n long"
    )
    totals = partition_counts.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(n_ids, np.int64)
    counts[totals["id"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _encode_shard(
    code: HuffmanCode,
    block_ids: int,
    dtype: np.dtype,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    shard, offset = TaskContext.get().partitionId(), 0
    for chunk in split_batches(batches, "ids", _CHUNK_TOKENS * dtype.itemsize):
        ids = Ragged.from_bytes(chunk["ids"], dtype)
        payload, checkpoints = code.encode(ids.values, block_ids)
        yield pa.record_batch(
            {
                "shard": pa.array([shard], pa.int32()),
                "offset": [offset],
                "n_tokens": [len(ids.values)],
                "doc_ids": pa.ListArray.from_arrays([0, len(chunk)], chunk["doc_id"]),
                "lengths": [ids.lengths],
                "checkpoints": [checkpoints],
                "payload": [payload],
            }
        )
        offset += len(ids.values)


def write_token_store(
    docs: DataFrame,
    store_path: str,
    vocabulary: Vocabulary,
    end_id: int,
    max_code_bits: int = 18,
    block_ids: int = 256,
) -> "TokenStore":
    """Encode each full text, append ``end_id``, and write a new store. Fails if the store already exists.

    Each row is a document, including duplicates. Null or empty text encodes to just ``end_id``. Null ids sort last, and
    rows that share an id are ordered by text hash. Other columns are ignored, and empty input produces an empty store.
    Texts are tokenised once, in their input partitions; only the token ids are shuffled for the sort.
    """
    spark = docs.sparkSession
    n_ids = max(vocabulary.n_ids, end_id + 1)
    dtype = np.min_scalar_type(n_ids - 1)
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.xxhash64("text").alias("text_hash"),
        F.make_valid_utf8("text").alias("text"),
    )
    tokenize = partial(
        _tokenize, make_encoder_provider(spark, vocabulary), end_id, dtype
    )
    tokenized = texts.mapInArrow(tokenize, "doc_id long, text_hash long, ids binary")
    tokens = materialize(tokenized, compression="zstd", **SMALL_ROW_GROUP_OPTIONS)
    code = HuffmanCode(
        compute_limited_code_lengths(
            _count_corpus_tokens(tokens, n_ids, dtype), max_code_bits
        )
    )

    sorted_tokens = sort_rows(tokens, ["doc_id", "text_hash"])
    chunks = sorted_tokens.mapInArrow(
        partial(_encode_shard, code, block_ids, dtype), _CHUNK_SCHEMA
    )
    chunks.write.options(**SMALL_ROW_GROUP_OPTIONS).parquet(
        join_path(store_path, "chunks")
    )
    release(tokens)

    # One row per shuffle partition, which bounds both this unpartitioned window and the broadcast on read.
    shard_sizes = (
        _read_chunks(spark, store_path)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("size"))
    )
    shard_start = F.sum("size").over(Window.orderBy("shard")) - F.col("size")
    shard_sizes.select("shard", shard_start.alias("shard_start")).write.parquet(
        join_path(store_path, "shards")
    )
    header = {
        "code_lengths": F.lit(code.lengths.tobytes()),
        "block_ids": F.lit(block_ids),
        "end_id": F.lit(end_id),
    }
    spark.range(1, numPartitions=1).withColumns(header).drop("id").write.parquet(
        join_path(store_path, "code")
    )
    return TokenStore(spark, store_path)


def _read_chunks(spark: SparkSession, store_path: str) -> DataFrame:
    return spark.read.schema(_CHUNK_SCHEMA).parquet(join_path(store_path, "chunks"))


def _decode_documents(
    code: HuffmanCode, block_ids: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "payload", _DECODE_SLICE_BYTES):
        payloads = Ragged.from_bytes(batch["payload"])
        checkpoints = Ragged.from_lists(batch["checkpoints"])
        lengths = Ragged.from_lists(batch["lengths"])
        bit_offsets = checkpoints.values + 8 * payloads.offsets[checkpoints.owners()]
        blocks = Ragged(
            code.decode(payloads.values, bit_offsets, block_ids).ravel(),
            checkpoints.offsets * block_ids,
        )
        ids = np.concatenate(
            [
                row[:count]
                for row, count in zip(blocks.rows(), batch["n_tokens"].to_pylist())
            ]
        )
        offsets = lengths_to_offsets(lengths.values)
        shifts = batch["start"].to_numpy() - offsets[lengths.offsets[:-1]]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_ids"].flatten(),
                "start": offsets[:-1] + shifts[lengths.owners()],
                "n_tokens": lengths.values,
                "ids": Ragged(ids.astype("<u4", copy=False), offsets).to_binary(),
            }
        )


def _decode_range(
    code: HuffmanCode,
    block_ids: int,
    start: int,
    stop: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in (
        row for batch in split_batches(batches, "payload") for row in batch.to_pylist()
    ):
        first = max(start - chunk["start"], 0)
        end = min(stop - chunk["start"], chunk["n_tokens"])
        checkpoints = np.array(
            chunk["checkpoints"][first // block_ids : (end - 1) // block_ids + 1]
        )
        blocks = code.decode(
            np.frombuffer(chunk["payload"], np.uint8), checkpoints, block_ids
        )
        ids = blocks.ravel()[first % block_ids :][: end - first]
        yield pa.record_batch(
            {"start": [chunk["start"] + first], "ids": [ids.astype("<u4").tobytes()]}
        )


def _chunk_range_predicate(first: Row, last: Row) -> Column:
    """Build a filter for chunks from ``first`` through ``last``, using comparisons that support Parquet pushdown."""
    shard, offset = F.col("shard"), F.col("offset")
    lower_bound = (shard > first.shard) | (offset >= first.offset)
    upper_bound = (shard < last.shard) | (offset <= last.offset)
    return shard.between(first.shard, last.shard) & lower_bound & upper_bound


class TokenStore:
    """Reader for a token store. Token ids are returned as binary values of little-endian unsigned 32-bit integers."""

    def __init__(self, spark: SparkSession, store_path: str):
        header = spark.read.parquet(join_path(store_path, "code")).first()
        self.code = HuffmanCode(np.frombuffer(header.code_lengths, np.uint8))
        self.end_id = header.end_id
        self._block_ids = header.block_ids
        shards = spark.read.schema("shard int, shard_start long").parquet(
            join_path(store_path, "shards")
        )
        joined_df = _read_chunks(spark, store_path).join(F.broadcast(shards), "shard")
        self._chunks = joined_df.withColumn(
            "start", F.col("shard_start") + F.col("offset")
        )

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` offset, ``n_tokens`` and ``ids``, including the end id."""
        decode = partial(_decode_documents, self.code, self._block_ids)
        return self._chunks.mapInArrow(
            decode, "doc_id long, start long, n_tokens long, ids binary"
        )

    def token_range(self, start: int, stop: int) -> DataFrame:
        """Return the tokens in ``[start, stop)`` as one row of ``start`` and ``ids`` per overlapping chunk.

        The range is located from chunk metadata alone. Only the matching row groups are then read, and only the
        overlapping blocks are decoded. An empty or out-of-bounds range returns no rows.
        """
        overlaps = F.greatest("start", F.lit(start)) < F.least(
            F.col("start") + F.col("n_tokens"), F.lit(stop)
        )
        chunk_key = F.struct("shard", "offset")
        first, last = (
            self._chunks.filter(overlaps)
            .agg(F.min(chunk_key), F.max(chunk_key))
            .first()
        )
        overlapping = self._chunks.filter(
            _chunk_range_predicate(first, last) if first else F.lit(False)
        )
        decode = partial(_decode_range, self.code, self._block_ids, start, stop)
        return overlapping.select(
            "start", "n_tokens", "checkpoints", "payload"
        ).mapInArrow(decode, "start long, ids binary")
