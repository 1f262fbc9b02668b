"""Detect and collapse periodic runs of words, as found in degenerate model output and scraped navigation menus.

The search builds a dictionary of basic factors by prefix doubling: each factor (word sequence) of 1, 2, 4, ... words
gets a rank derived from the ranks of its two halves. Factors are equal if and only if their ranks are, with no hashing.

Occurrences of a factor within a window of twice its length form an arithmetic progression, so the distance to the next
occurrence is a candidate period. Inside a run, all factors of the smallest length that is at least the period yield
that same period. Candidates at consecutive positions therefore merge into the full run, and each run is detected at
that one factor length only.

A factor that is unique in its document cannot be half of a repeated factor. Ordinary prose is therefore pruned after
two or three rounds, and a text of n words needs at most log n sorts. Each task processes its texts without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stintwise.llm.batches import Ragged, apply_in_slices, lengths_to_offsets

_RUN_TYPE = "struct<start: long, length: long, period: long>"
_FINDINGS_SCHEMA = (
    f"n_words long, runs array<{_RUN_TYPE}>, n_dropped long, collapsed string"
)


@dataclass(frozen=True)
class RepetitionConfig:
    """Thresholds for a run: at least ``min_words`` words long, and at least ``min_repeats`` times its smallest period.

    Words are split on ASCII whitespace and compared exactly. Runs are maximal: no adjacent word can extend them.
    """

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self) -> None:
        if self.min_repeats < 3:
            raise ValueError(
                "Only a run of three periods or more is sure to hold a basic factor twice"
            )


class _Runs(NamedTuple):
    """Parallel arrays describing runs. ``start`` is the index of a run's first word within the batch."""

    start: np.ndarray
    length: np.ndarray
    period: np.ndarray


def _find_word_bounds(texts: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Return the start (inclusive) and end (exclusive) byte offsets of each word."""
    data = texts.values
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[texts.offsets] = False
    return (
        np.flatnonzero(in_word & ~continues_word[:-1]),
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
    )


def _factorize_words(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Dictionary-encode words as integer IDs below the word count. Two words share an ID only if they are equal."""
    words_and_gaps = Ragged(
        data, np.append(np.column_stack([starts, ends]), len(data))
    ).to_binary()
    return (
        words_and_gaps.take(np.arange(len(starts)) * 2)
        .dictionary_encode()
        .indices.to_numpy()
    )


def _find_next_occurrences(
    keys: np.ndarray,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each power-of-two length, the positions of factors that recur, and the distances to their next occurrences.

    ``keys`` must match for equal words in the same document. Only repeated factors are ranked for the next round.
    """
    n_words = len(keys)
    positions, length = np.arange(n_words), 1
    while len(positions):
        order = np.argsort(keys, kind="stable")
        positions = positions[order]
        has_next = np.diff(keys[order]) == 0
        yield length, positions[:-1][has_next], np.diff(positions)[has_next]

        is_first = np.append(True, ~has_next)
        is_repeated = ~is_first | np.append(has_next, False)
        ranks = np.zeros(n_words + length, np.int64)
        ranks[positions[is_repeated]] = np.cumsum(is_first)[is_repeated]
        positions = np.flatnonzero((ranks[:-length] > 0) & (ranks[length:] > 0))
        keys = ranks[positions] * (n_words + 1) + ranks[positions + length]
        length *= 2


def _merge_run_candidates(
    positions: np.ndarray, periods: np.ndarray, factor_length: int
) -> np.ndarray:
    """Merge candidates at consecutive positions with the same period into (start, length, period) rows."""
    order = np.argsort(positions)
    positions = positions[order]
    periods = periods[order]
    first_idx = np.flatnonzero(
        (np.diff(positions, prepend=-2) != 1) | (np.diff(periods, prepend=0) != 0)
    )
    counts = np.diff(first_idx, append=len(positions))
    return np.column_stack(
        [
            positions[first_idx],
            counts - 1 + periods[first_idx] + factor_length,
            periods[first_idx],
        ]
    )


def _find_runs(words: Ragged, repetition: RepetitionConfig) -> _Runs:
    """Return all runs, sorted by start and period. Word keys include the row index, so runs never span rows."""
    candidates = [np.empty((0, 3), np.int64)]
    for length, positions, distances in _find_next_occurrences(
        words.owners() * len(words.values) + words.values
    ):
        is_candidate = (distances <= length) & (2 * distances > length)
        candidates.append(
            _merge_run_candidates(
                positions[is_candidate], distances[is_candidate], length
            )
        )
    start, length, period = np.concatenate(candidates).T
    valid_idx = np.flatnonzero(
        length >= np.maximum(repetition.min_words, repetition.min_repeats * period)
    )
    sorted_idx = valid_idx[np.lexsort((period[valid_idx], start[valid_idx]))]
    return _Runs(start[sorted_idx], length[sorted_idx], period[sorted_idx])


def _span_coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the positions covered by at least one span. Spans may overlap."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, 1)
    np.subtract.at(deltas, ends, 1)
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def _analyse_batch(repetition: RepetitionConfig, column: pa.Array) -> pa.Array:
    texts = Ragged.from_bytes(column)
    starts, ends = _find_word_bounds(texts)
    words = Ragged(
        _factorize_words(texts.values, starts, ends),
        np.searchsorted(starts, texts.offsets),
    )
    runs = _find_runs(words, repetition)
    runs_by_row = Ragged(runs.start, np.searchsorted(runs.start, words.offsets))
    local_runs = runs._replace(start=runs.start - words.offsets[runs_by_row.owners()])

    # Dropping a word also removes its preceding whitespace.
    drop_starts = runs.start + runs.period
    drop_ends = runs.start + runs.length
    is_word_dropped = _span_coverage_mask(len(starts), drop_starts, drop_ends)
    is_byte_kept = ~_span_coverage_mask(
        len(texts.values), ends[drop_starts - 1], ends[drop_ends - 1]
    )
    n_dropped_bytes = Ragged(
        np.diff(ends, prepend=0) * is_word_dropped, words.offsets
    ).sums()
    collapsed = Ragged(
        texts.values[is_byte_kept], lengths_to_offsets(texts.lengths - n_dropped_bytes)
    ).to_binary()
    changed_rows = pa.array(np.arange(texts.n_rows), mask=runs_by_row.lengths == 0)
    findings = {
        "n_words": words.lengths,
        "runs": pa.ListArray.from_arrays(
            runs_by_row.offsets, pa.StructArray.from_arrays(local_runs, _Runs._fields)
        ),
        "n_dropped": Ragged(is_word_dropped, words.offsets).sums(),
        "collapsed": collapsed.take(changed_rows).cast(pa.string()),
    }
    return pa.StructArray.from_arrays(list(findings.values()), list(findings))


def _build_findings_column(repetition: RepetitionConfig) -> Column:
    """Build a struct column by applying ``_analyse_batch`` to ``text``.

    Only modified texts are sent back to the JVM; ``collapsed`` is null for unchanged rows.
    """

    @F.arrow_udf(_FINDINGS_SCHEMA)
    def analyse(texts: pa.Array) -> pa.Array:
        return apply_in_slices(partial(_analyse_batch, repetition), texts)

    return analyse(F.make_valid_utf8("text"))


def find_periodic_runs(
    docs: DataFrame, repetition: RepetitionConfig = RepetitionConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``runs``, ``n_dropped`` and the ``collapsed`` text for each row.

    Each run has a ``start`` (zero-based word index), a ``length`` and a ``period``. Runs are sorted by start, then
    period, and may overlap. A word is dropped if it falls after the first period of any run that contains it. The
    remaining words keep their preceding whitespace.

    Rows are processed independently, even with null or duplicate IDs. A null text has zero words and stays null. Texts
    are searched in full regardless of length. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    analysed_df = docs.select(
        "doc_id", "text", _build_findings_column(repetition).alias("found")
    )
    collapsed = F.coalesce("found.collapsed", "text").alias("collapsed")
    return analysed_df.select(
        "doc_id", "found.n_words", "found.runs", "found.n_dropped", collapsed
    )


def collapse_periodic_runs(
    docs: DataFrame, repetition: RepetitionConfig = RepetitionConfig()
) -> DataFrame:
    """Replace ``text`` with its collapsed form (see ``find_periodic_runs``), preserving all other columns."""
    return docs.withColumn(
        "text", F.coalesce(_build_findings_column(repetition)["collapsed"], "text")
    )
