"""Shingle set and bottom-k sketch operations, run on small batches of sets within near-duplicate detection tasks."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stintwise.llm.batches import Ragged, hash_ngrams, hash_strings, sorted_unique

_PADDING = np.iinfo(np.int64).max
_MAX_CELLS = 1 << 21


@dataclass(frozen=True)
class SimilarityConfig:
    """The near-duplicate similarity threshold and the false negative rate allowed for sketch filtering.

    Text is split on ASCII whitespace, with A-Z lowercased. A text's shingle set contains its distinct n-grams of
    ``shingle_words`` words; a shorter text is a single shingle, and a text without words has none. Two sets are linked
    if their Jaccard similarity is at least ``percent`` percent. Shingles are compared by 63-bit hash.
    """

    shingle_words: int = 5
    percent: int = 80
    sketch_size: int = 64
    miss_probability: float = 1e-9

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingle_words must be positive, and percent from 1 to 100"
            )
        if self.min_shared_values < 1:
            raise ValueError(
                f"{self.sketch_size} values are too few to find {self.percent}% similarity that surely"
            )

    @cached_property
    def min_shared_values(self) -> int:
        """Lower bound on the shared values in a linked pair's full union sketch, failing with at most ``miss_probability``."""
        size = self.sketch_size
        threshold = self.percent / 100
        pmf = (
            math.comb(size, shared)
            * threshold**shared
            * (1 - threshold) ** (size - shared)
            for shared in range(size)
        )
        return sum(tail <= self.miss_probability for tail in accumulate(pmf))

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingle hashes in ascending order. The first ``sketch_size`` form its sketch."""
        words = hash_strings(pc.ascii_split_whitespace(pc.ascii_lower(texts)))
        hashes = hash_ngrams(words, range(self.shingle_words)).values >> np.uint64(1)
        rows = Ragged(hashes.view(np.int64), words.offsets).rows()
        return [
            sorted_unique(row[: max(len(row) - self.shingle_words + 1, 1)])
            for row in rows
        ]

    def sizes_allow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Apply the length filter: return a mask of the left and right set size pairs that could meet the threshold."""
        return 100 * np.minimum.outer(left, right) >= self.percent * np.maximum.outer(
            left, right
        )

    def estimates_allow(
        self, sketches: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Apply the sketch filter: return a mask of the pairs that share enough of the bottom-k values of their union.

        If the union has fewer than ``sketch_size`` values, the sketches are the complete sets and the test is exact.
        """
        size = self.sketch_size
        min_shared = self.min_shared_values
        padded = np.full((len(sketches), size), _PADDING)
        for row, sketch in zip(padded, sketches):
            row[: len(sketch)] = sketch
        is_candidate = np.empty(len(left), bool)
        chunk_size = _MAX_CELLS // (8 * size)
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, len(left), chunk_size)
        ):
            merged = np.sort(
                np.hstack([padded[left[chunk]], padded[right[chunk]]]), kind="stable"
            )
            is_valid = merged[:, 1:] != _PADDING
            is_duplicate = is_valid & (merged[:, 1:] == merged[:, :-1])
            rank = 1 + np.cumsum(is_valid & ~is_duplicate, axis=1, dtype=np.int32)
            n_shared = np.count_nonzero(is_duplicate & (rank <= size), axis=1)
            n_union = rank[:, -1]
            is_candidate[chunk] = np.where(
                n_union < size,
                100 * n_shared >= self.percent * n_union,
                n_shared >= min_shared,
            )
        return is_candidate

    def links(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return the adjacency matrix of complete shingle sets whose exact Jaccard similarity meets the threshold."""
        sizes = np.array([len(shingles) for shingles in sets])
        n_shared = intersection_sizes(sets, sets)
        return (100 + self.percent) * n_shared >= self.percent * np.add.outer(
            sizes, sizes
        )


def intersection_sizes(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Compute pairwise intersection sizes as a product of indicator matrices, in column blocks to bound memory."""
    sets = left if left is right else [*left, *right]
    values = np.concatenate(sets)
    order = np.argsort(values)
    rows = np.repeat(np.arange(len(sets)), [len(members) for members in sets])[order]
    columns = np.cumsum(np.diff(values[order], prepend=values[order[:1]]) != 0)
    n_shared = np.zeros((len(left), len(right)), np.int64)
    start = 0
    while start < len(columns):
        end = np.searchsorted(columns, columns[start] + _MAX_CELLS // len(sets) + 1)
        block = np.zeros((len(sets), columns[end - 1] - columns[start] + 1), np.float32)
        block[rows[start:end], columns[start:end] - columns[start]] = 1
        n_shared += (block[: len(left)] @ block[-len(right) :].T).astype(np.int64)
        start = end
    return n_shared
