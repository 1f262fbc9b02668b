"""Vectorized canonical, length-limited Huffman coding of token ids."""

from functools import cached_property

import numpy as np

from stintwise.llm.batches import lengths_to_offsets

# The decoder reads 32 bits from a byte boundary, and up to 7 of them precede the code.
MAX_CODE_BITS = 25
_LENGTH_BITS = 5


def compute_limited_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Return each symbol's optimal code length, limited to ``max_bits``, or 0 if the symbol never occurs.

    Uses package-merge (Larmore and Hirschberg, 1990). Each level merges the symbols with paired items from the level
    below. A symbol's length is the number of levels at which it is among the selected lowest-weight items.
    """
    symbols = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(symbols) > 1 << max_bits:
        raise ValueError(
            f"{len(symbols)} symbols cannot be coded in {max_bits} bits; the most is {MAX_CODE_BITS}"
        )
    symbols = symbols[np.argsort(counts[symbols], kind="stable")]
    weights = counts[symbols].astype(np.int64)

    levels, items = [], weights[:0]
    for _ in range(max_bits):
        merged = np.concatenate([weights, items[0:-1:2] + items[1::2]])
        order = np.argsort(merged, kind="stable")
        items = merged[order]
        levels.append(order < len(weights))

    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(symbols) - 2, len(symbols))
    for is_symbol in reversed(levels):
        n_symbols = np.count_nonzero(is_symbol[:n_selected])
        lengths[symbols[:n_symbols]] += 1
        n_selected = 2 * (n_selected - n_symbols)
    return lengths


class HuffmanCode:
    """A canonical Huffman code with the given lengths. Codes are assigned in order of length, then symbol."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths
        self._longest = int(lengths.max(initial=1))
        symbols = np.flatnonzero(lengths)
        self._symbols = symbols[np.argsort(lengths[symbols], kind="stable")]
        self._table_entries = 1 << (
            self._longest - lengths[self._symbols].astype(np.int64)
        )

    @cached_property
    def _left_aligned(self) -> np.ndarray:
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[self._symbols] = lengths_to_offsets(self._table_entries)[:-1].astype(
            np.uint64
        ) << np.uint64(64 - self._longest)
        return codes

    @cached_property
    def _table(self) -> np.ndarray:
        """The decoding table, which maps every lookahead bit pattern to its first symbol and that symbol's length."""
        entries = self._symbols << _LENGTH_BITS | self.lengths[self._symbols]
        return np.resize(
            np.repeat(entries.astype(np.uint32), self._table_entries),
            1 << self._longest,
        )

    def encode(self, token_ids: np.ndarray, block_ids: int) -> tuple[bytes, np.ndarray]:
        """Return the encoded bitstream, MSB first, and the starting bit offset of each block of ``block_ids`` ids."""
        lengths = self.lengths.take(token_ids)
        if not lengths.all():
            raise ValueError("An id has no code")
        offsets = lengths_to_offsets(lengths)
        starts, n_bits = offsets[:-1], int(offsets[-1])
        codes = self._left_aligned.take(token_ids)
        shifts = (starts & 63).view(np.uint64)
        # Codes are shorter than 64 bits, so a code starts in every word and only the last can spill into the next word.
        first_in_word = np.flatnonzero(np.diff(starts >> 6, prepend=-1))
        last_in_word = np.append(first_in_word, len(token_ids))[1:] - 1
        words = np.zeros(len(first_in_word) + 1, np.uint64)
        words[:-1] = np.bitwise_or.reduceat(codes >> shifts, first_in_word)
        words[1:] |= (
            codes[last_in_word]
            << (np.uint64(63) - shifts[last_in_word])
            << np.uint64(1)
        )
        return words.astype(">u8").tobytes()[: (n_bits + 7) // 8], starts[::block_ids]

    def decode(
        self, payload: np.ndarray, block_offsets: np.ndarray, block_ids: int
    ) -> np.ndarray:
        """Decode one row of ``block_ids`` ids per bit offset. Blocks are independent, so they are decoded in lockstep.

        A partial block reads past its end into the following data; the caller must discard the extra ids.
        """
        padded = np.concatenate(
            [payload, np.zeros(block_ids * self._longest // 8 + 8, np.uint8)]
        )
        windows = np.ndarray(len(padded) - 3, ">u4", padded, strides=1).astype(
            np.uint32
        )
        positions = block_offsets.astype(np.int64)
        entries = np.empty((block_ids, len(positions)), np.uint32)
        for row in entries:
            lookahead = windows.take(positions >> 3) << (positions & 7).astype(
                np.uint32
            )
            self._table.take(lookahead >> (32 - self._longest), out=row, mode="wrap")
            positions += row & ((1 << _LENGTH_BITS) - 1)
        return np.ascontiguousarray(entries.T) >> _LENGTH_BITS
