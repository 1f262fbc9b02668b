"""Record boundary detection and numbering for CSV files read in parallel splits.

Spark's CSV reader assigns a whole file to one task if fields may contain line breaks, because a task that starts
mid-file cannot tell whether it is inside a quoted field. This module avoids that limit with speculative parsing:

1. Spark's text reader divides the files into splits of lines. Each split tracks its quote state twice, once assuming
   it starts outside a quoted field and once assuming it starts inside one.
2. A window over one summary row per split propagates the actual quote state and record count through each file.
3. Each line selects the parse state for its split's actual start. Only the lines of multiline records are shuffled.

The lines are materialised after the first step, because split boundaries may change when Spark rescans a file.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stintwise.functions.csv_text import ends_inside_quotes
from stintwise.sources.scratch import materialize

# Per line: records started so far in the split, whether it continues a record, and whether it ends inside quotes.
_PARSE_STATE_FIELDS = ("n_records", "continues", "is_open")
_PARSE_STATE_SCHEMA = "struct<n_records: bigint, continues: boolean, is_open: boolean>"
_INITIAL_QUOTE_STATES = ("outside", "inside")


@dataclass(frozen=True)
class ScannedRecords:
    """Header records and data records, each with its raw ``record`` text and ``file_path``.

    Data records have a ``record_no`` that starts at 1 in each file. If a file ends with an unclosed quote, the lines
    of that record are returned as separate rows that share one ``record_no`` and are flagged ``is_unclosed``.
    """

    headers: DataFrame
    data: DataFrame


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or directory as lines, splitting only on LF so that quoted carriage returns are preserved."""
    return spark.read.text(str(path), lineSep="\n")


def _compute_parse_states(split_id: Column, text: Column) -> Column:
    """Compute each line's ``line_no`` in its split and its parse states for a start ``outside`` and ``inside`` quotes.

    These are running totals in scan order, which a window could only compute by shuffling every line. The UDF receives
    just a few flags per line and is self-contained, so executors do not need this package installed.
    """

    def advance_state(
        state: tuple[int, bool],
        opens: np.ndarray,
        stays_open: np.ndarray,
        is_blank: np.ndarray,
    ) -> tuple:
        prev_count, was_open = state
        toggle_parity = np.logical_xor.accumulate(opens & ~stays_open)
        # A line that ends in the same quote state from either start resets the state, regardless of earlier lines.
        last_reset = np.maximum.accumulate(
            np.where(opens == stays_open, np.arange(len(opens)), -1)
        )
        is_open = (
            np.where(last_reset < 0, was_open, (opens ^ toggle_parity)[last_reset])
            ^ toggle_parity
        )
        continues = np.append(was_open, is_open[:-1])
        return prev_count + np.cumsum(~continues & ~is_blank), continues, is_open

    @F.arrow_udf(
        f"line_no bigint, outside {_PARSE_STATE_SCHEMA}, inside {_PARSE_STATE_SCHEMA}"
    )
    def parse_speculatively(
        batches: Iterator[tuple[pa.Array, ...]],
    ) -> Iterator[pa.Array]:
        current_split = None
        for batch in batches:
            split_ids, *flags = (
                column.to_numpy(zero_copy_only=False) for column in batch
            )
            chunks = []
            for start, end in pairwise(
                [0, *np.flatnonzero(np.diff(split_ids)) + 1, len(split_ids)]
            ):
                if split_ids[start] != current_split:
                    current_split, n_lines, states = (
                        split_ids[start],
                        0,
                        [(0, False), (0, True)],
                    )
                candidates = [
                    advance_state(state, *(flag[start:end] for flag in flags))
                    for state in states
                ]
                states = [
                    (n_records[-1], is_open[-1]) for n_records, _, is_open in candidates
                ]
                structs = [
                    pa.StructArray.from_arrays(candidate, _PARSE_STATE_FIELDS)
                    for candidate in candidates
                ]
                line_numbers = np.arange(n_lines, n_lines := n_lines + end - start)
                chunks.append(
                    pa.StructArray.from_arrays(
                        [line_numbers, *structs], ["line_no", *_INITIAL_QUOTE_STATES]
                    )
                )
            yield pa.concat_arrays(chunks)

    flags = [ends_inside_quotes(text, starts_inside) for starts_inside in (False, True)]
    return parse_speculatively.asNondeterministic()(
        split_id, *flags, text.isin("", "\r")
    )


def _parse_splits(lines: DataFrame) -> DataFrame:
    """Return each line's ``text``, both candidate parse states and a ``split`` ID that is unique to its split.

    Only the first line of a split carries the ``file_path`` and ``start`` offset.
    """
    with_metadata = lines.selectExpr(
        "value AS text", "_metadata.file_path", "_metadata.file_block_start AS start"
    )
    parsed = with_metadata.withColumn(
        "read", _compute_parse_states(F.xxhash64("file_path", "start"), F.col("text"))
    )
    is_first = F.col("read.line_no") == 0
    return parsed.select(
        (F.monotonically_increasing_id() - F.col("read.line_no")).alias("split"),
        *[F.when(is_first, F.col(name)).alias(name) for name in ("file_path", "start")],
        "text",
        "read.*",
    )


def _propagate_split_state(lines: DataFrame) -> DataFrame:
    """Resolve each split's initial quote state, record offset and the number of its file's unclosed record, if any."""
    summaries = lines.groupBy("split").agg(
        *[
            F.max(f"{state}.n_records").alias(f"n_from_{state}")
            for state in _INITIAL_QUOTE_STATES
        ],
        F.max_by("outside.is_open", "line_no").alias("opens"),
        F.max_by("inside.is_open", "line_no").alias("stays_open"),
    )
    splits = summaries.join(
        lines.filter(F.col("line_no") == 0).select("split", "file_path", "start"),
        "split",
    )

    file_window = Window.partitionBy("file_path")
    ordered_window = file_window.orderBy("start")
    opens = F.col("opens")
    stays_open = F.col("stays_open")
    reset_state = F.last(
        F.when(opens == stays_open, opens != F.col("flipped")), ignorenulls=True
    ).over(ordered_window)
    n_records = F.when(F.col("starts_inside"), F.col("n_from_inside")).otherwise(
        F.col("n_from_outside")
    )
    file_ends_inside = F.max_by("ends_inside", "start").over(file_window)
    return (
        splits.withColumn(
            "flipped", F.count_if(opens & ~stays_open).over(ordered_window) % 2 == 1
        )
        .withColumn(
            "ends_inside", F.coalesce(reset_state, F.lit(False)) != F.col("flipped")
        )
        .withColumn(
            "starts_inside", F.lag("ends_inside", default=False).over(ordered_window)
        )
        .select(
            "split",
            "file_path",
            "start",
            "starts_inside",
            (F.sum(n_records).over(ordered_window) - n_records).alias("records_before"),
            F.when(file_ends_inside, F.sum(n_records).over(file_window) - 1).alias(
                "unclosed_record"
            ),
        )
    )


def _strip_line_ending(text: Column) -> Column:
    return (
        F.when(text.endswith("\r"), F.left(text, F.length(text) - 1))
        .otherwise(text)
        .alias("record")
    )


def scan_records(lines: DataFrame) -> ScannedRecords:
    """Assemble records from ``scan_lines`` output across splits. Accept LF or CRLF endings and skip empty lines."""
    lines = materialize(_parse_splits(lines))
    parse_state = F.when(F.col("starts_inside"), F.col("inside")).otherwise(
        F.col("outside")
    )
    record_no = F.col("records_before") + parse_state["n_records"] - 1
    numbered = (
        lines.drop("file_path", "start")
        .join(materialize(_propagate_split_state(lines)), "split")
        .withColumns(
            {
                "record_no": record_no,
                "is_unclosed": record_no.eqNullSafe(F.col("unclosed_record")),
                "is_part": parse_state["continues"] | parse_state["is_open"],
            }
        )
    )
    numbered = numbered.filter(F.col("is_part") | ~F.col("text").isin("", "\r"))

    needs_merge = F.expr("(is_part OR record_no = 0) AND NOT is_unclosed")
    sorted_lines = F.sort_array(F.collect_list(F.struct("start", "line_no", "text")))
    record_key = ["file_path", "record_no", "is_unclosed"]
    merged = (
        numbered.filter(needs_merge)
        .groupBy(*record_key)
        .agg(F.array_join(sorted_lines["text"], "\n").alias("text"))
    )
    merged = materialize(merged.select(*record_key, _strip_line_ending(F.col("text"))))
    single_lines = numbered.filter(~needs_merge).select(
        *record_key, _strip_line_ending(F.col("text"))
    )
    # Materialise the headers separately. Spark would otherwise estimate their size from all merged records
    # and shuffle a large file by path for the header join.
    headers = materialize(merged.filter("record_no = 0").select("file_path", "record"))
    return ScannedRecords(headers, single_lines.union(merged.filter("record_no > 0")))
