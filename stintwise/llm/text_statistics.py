"""Language-agnostic document statistics for distinguishing prose from low-quality text."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F

from stintwise.llm.batches import (
    Ragged,
    apply_in_slices,
    hash_ngrams,
    hash_strings,
    sorted_unique,
    split_on_whitespace,
)

STATISTICS = (
    "n_words",
    "bytes_per_word",
    "words_per_line",
    "upper_case_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
    "distinct_word_share",
    "top_word_share",
    "stutter_share",
    "distinct_trigram_share",
    "distinct_line_share",
    "compression_ratio",
)

_PROSE_PUNCTUATION = ".,;:'\"-()?"
_BYTE_CLASSES = {
    "upper_case_share": string.ascii_uppercase,
    "digit_share": string.digits,
    "punctuation_share": _PROSE_PUNCTUATION,
    "symbol_share": "".join(
        char for char in string.punctuation if char not in _PROSE_PUNCTUATION
    ),
}


def _safe_ratio(
    numerator: np.ndarray | list[int], denominator: np.ndarray
) -> np.ndarray:
    return np.asarray(numerator) / np.maximum(denominator, 1)


def _distinct_ratio(hashes: Ragged) -> np.ndarray:
    return _safe_ratio(
        [len(sorted_unique(row)) for row in hashes.rows()], hashes.lengths
    )


def _compute_statistics(texts: pa.Array) -> pa.Array:
    raw = Ragged.from_bytes(texts)
    words = hash_strings(split_on_whitespace(texts), pc.utf8_lower)
    lines = hash_strings(pc.split_pattern(texts, "\n"), pc.ascii_trim_whitespace)
    byte_counts = np.array(
        [np.bincount(row, minlength=256) for row in raw.rows()]
    ).reshape(-1, 256)
    word_counts = [np.unique(row, return_counts=True)[1] for row in words.rows()]
    compressor = zstandard.ZstdCompressor(level=1)
    statistics = {
        "n_words": words.lengths.astype(np.float64),
        "bytes_per_word": _safe_ratio(raw.lengths, words.lengths),
        "words_per_line": _safe_ratio(words.lengths, lines.lengths),
        "distinct_word_share": _safe_ratio(
            [len(counts) for counts in word_counts], words.lengths
        ),
        "top_word_share": _safe_ratio(
            [counts.max(initial=0) for counts in word_counts], words.lengths
        ),
        "stutter_share": _safe_ratio(
            [np.count_nonzero(row[1:] == row[:-1]) for row in words.rows()],
            words.lengths,
        ),
        "distinct_trigram_share": _distinct_ratio(hash_ngrams(words, range(3))),
        "distinct_line_share": _distinct_ratio(lines),
        "compression_ratio": _safe_ratio(
            raw.lengths, np.array([len(compressor.compress(row)) for row in raw.rows()])
        ),
    }
    for name, chars in _BYTE_CLASSES.items():
        statistics[name] = _safe_ratio(
            byte_counts[:, list(chars.encode())].sum(axis=1), raw.lengths
        )
    return pa.StructArray.from_arrays(
        [statistics[name] for name in STATISTICS], STATISTICS
    )


def text_statistics(text: Column) -> Column:
    """Return a struct with one double field per entry in ``STATISTICS``. All fields are 0 for null or empty text."""

    @F.arrow_udf(", ".join(f"{name} double" for name in STATISTICS))
    def statistics_udf(texts: pa.Array) -> pa.Array:
        return apply_in_slices(_compute_statistics, texts)

    return statistics_udf(text)
