"""Test loading a directory of delivered files against a reference based on Python's csv module."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stintwise.functions.csv_text import NULL_MARKERS
from stintwise.functions.headers import MERGE_ARTIFACT_PATTERN, snake_name
from stintwise.jobs.profile import run_profile
from stintwise.queries.deliveries import profile_delivered_files
from stintwise.sources.csv import get_leftmost_value
from tests.helpers import assert_tables_equal
from tests.test_ingest import load_delivered_files, parse_csv_records


@pytest.fixture(scope="module")
def texts(folder):
    return {
        file["file_id"]: file["csv_text"]
        for file in load_delivered_files(folder)
        if file["csv_text"] is not None
    }


@pytest.fixture(scope="module")
def write_files(tmp_path_factory):
    def write(files):
        path = tmp_path_factory.mktemp("delivered")
        for name, text in files.items():
            (path / f"{name}.csv").write_bytes(text.encode())
        return str(path)

    return write


def reference_load(texts_by_file):
    """Return the valid records' non-null values by (file_id, record_no) and column, and the report row per file."""
    records_by_file = {
        file_id: parse_csv_records(text) for file_id, text in texts_by_file.items()
    }
    columns_by_file = {
        file_id: {
            name
            for name in map(snake_name, records[0])
            if not re.match(MERGE_ARTIFACT_PATTERN, name)
        }
        for file_id, records in records_by_file.items()
        if records
    }
    column_counts = Counter(
        name for file_cols in columns_by_file.values() for name in file_cols
    )
    majority_cols = {
        name
        for name, count in column_counts.items()
        if 2 * count > len(columns_by_file)
    }
    values, report = {}, {}
    for file_id, all_records in records_by_file.items():
        header, *records = all_records or [[]]
        file_cols = columns_by_file.get(file_id, set())
        valid_records = {
            record_no: record
            for record_no, record in enumerate(records, 1)
            if len(record) <= len(header)
        }
        for record_no, record in valid_records.items():
            cells = reversed([*zip(map(snake_name, header), record)])
            values[file_id, record_no] = {
                name: text
                for name, text in cells
                if name in file_cols and text not in NULL_MARKERS
            }
        n_short = sum(len(record) < len(header) for record in records)
        n_null = sum(
            len(file_cols) - len(values[file_id, record_no])
            for record_no in valid_records
        )
        n_overlong = len(records) - len(valid_records)
        report[file_id] = [
            len(valid_records),
            n_short,
            n_overlong,
            n_null,
            sorted(majority_cols - file_cols),
            sorted(file_cols - majority_cols),
        ]
    return values, report


def test_profile_of_files_on_disk_matches_profile_of_files_table(
    spark, folder, texts, write_files, tmp_path
):
    disk_profile_df = run_profile(spark, write_files(texts), tmp_path)
    assert_tables_equal(
        disk_profile_df.toArrow(), profile_delivered_files(spark, folder).toArrow()
    )


def test_leftmost_value_builds_array_only_for_duplicate_headers(table, monkeypatch):
    cases = [
        (["a", "NA", "c"], positions)
        for positions in ([], [0], [1], [5], [1, 2], [0, 2])
    ]
    records_df = table("fields array<string>, positions array<int>", cases)

    def collect_values():
        return [
            value
            for (value,) in records_df.select(
                get_leftmost_value(F.col("positions"))
            ).collect()
        ]

    assert collect_values() == [None, "a", None, None, "c", "a"]
    monkeypatch.setattr(
        "stintwise.sources.csv.values_at", lambda positions: F.array(F.lit("gathered"))
    )
    assert collect_values() == [None, "a", None, None, "gathered", "gathered"]
