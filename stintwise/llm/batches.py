"""NumPy views and helpers for processing Arrow record batches within a task."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Intermediate arrays are tens of times larger than the input text, so batches are processed in slices.
_SLICE_BYTES = 1 << 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


class Ragged(NamedTuple):
    """A ragged array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_bytes(
        cls, column: pa.Array, dtype: np.typing.DTypeLike = np.uint8
    ) -> "Ragged":
        """View a string or binary column as rows of ``dtype`` values. Nulls become empty rows."""
        column = pc.fill_null(column, "").cast(pa.large_binary())
        _, offset_buffer, data_buffer = column.buffers()
        offsets = np.frombuffer(offset_buffer, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        values = np.frombuffer(data_buffer or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ].view(dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def from_lists(cls, column: pa.ListArray) -> "Ragged":
        """View a numeric list column as a ragged array."""
        return cls(
            column.flatten().to_numpy(),
            lengths_to_offsets(pc.fill_null(column.value_lengths(), 0).to_numpy()),
        )

    @property
    def n_rows(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(self.n_rows), self.lengths)

    def rows(self, start_row: int = 0, stop_row: int | None = None) -> list[np.ndarray]:
        offsets = self.offsets[start_row : None if stop_row is None else stop_row + 1]
        return [self.values[start:end] for start, end in pairwise(offsets.tolist())]

    def sums(self) -> np.ndarray:
        """Return the sum of each row of integer or boolean values."""
        return np.diff(lengths_to_offsets(self.values)[self.offsets])

    def take(self, indices: np.ndarray) -> "Ragged":
        """Return the rows at the given indices, in that order."""
        starts = self.offsets[indices]
        lengths = self.offsets[indices + 1] - starts
        offsets = lengths_to_offsets(lengths)
        return Ragged(
            self.values[
                np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
            ],
            offsets,
        )

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array that holds each row's bytes."""
        offset_buffer = pa.py_buffer(self.offsets * self.values.itemsize)
        data_buffer = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(
            pa.large_binary(), self.n_rows, [None, offset_buffer, data_buffer]
        ).cast(pa.binary())

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


def chunk_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split consecutive items into chunks whose total size, excluding the last item, is less than ``limit``."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // limit, prepend=-1)
    )
    return [
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    ]


def _chunk_by_bytes(column: pa.Array, limit: int) -> list[slice]:
    return chunk_by_size(pc.fill_null(pc.binary_length(column), 0).to_numpy(), limit)


def split_batches(
    batches: Iterable[pa.RecordBatch], col_name: str, limit: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so that each holds about ``limit`` bytes of the named column."""
    for batch in batches:
        for chunk in _chunk_by_bytes(batch[col_name], limit):
            yield batch[chunk]


def apply_in_slices(func: Callable[[pa.Array], pa.Array], texts: pa.Array) -> pa.Array:
    """Apply ``func`` to a text column one slice of rows at a time and concatenate the results."""
    return pa.concat_arrays(
        [func(texts[chunk]) for chunk in _chunk_by_bytes(texts, _SLICE_BYTES)]
        or [func(texts)]
    )


def split_on_whitespace(texts: pa.Array) -> pa.Array:
    """Split each text on Unicode whitespace. Arrow's built-in equivalent can miss a space at the end of a batch."""
    return pc.ascii_split_whitespace(pc.replace_substring_regex(texts, r"[^\PZ ]", " "))


def hash_strings(
    string_lists: pa.Array, normalize: Callable[[pa.Array], pa.Array] | None = None
) -> Ragged:
    """Return 64-bit hashes of the non-empty strings in each list. Each distinct string is normalized and hashed once."""
    encoded = pc.list_flatten(string_lists).dictionary_encode()
    dictionary = normalize(encoded.dictionary) if normalize else encoded.dictionary
    as_bytes = dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_bytes), np.uint64, len(as_bytes)
    )
    indices = encoded.indices.to_numpy()
    is_non_empty = (pc.binary_length(dictionary).to_numpy() > 0)[indices]
    list_offsets = lengths_to_offsets(
        pc.fill_null(pc.list_value_length(string_lists), 0).to_numpy()
    )
    return Ragged(
        hashes[indices[is_non_empty]], lengths_to_offsets(is_non_empty)[list_offsets]
    )


def hash_ngrams(words: Ragged, ngram_offsets: Sequence[int]) -> Ragged:
    """Return one n-gram hash per word, combining the words at ``ngram_offsets`` from it. Row ends are zero-padded."""
    remaining = np.repeat(words.offsets[1:], words.lengths) - np.arange(
        len(words.values)
    )
    hashes = np.zeros_like(words.values)
    for offset in ngram_offsets:
        hashes += np.roll(words.values, -offset) * (remaining > offset) + np.uint64(
            offset
        )
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return Ragged(hashes, words.offsets)


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Equivalent to ``np.unique``, but several times faster on short arrays."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]
