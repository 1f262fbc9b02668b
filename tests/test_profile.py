"""Test profiling of schemaless files against a reference implementation based on Python's csv module."""

import statistics
from collections import Counter, defaultdict

import pytest

from stintwise.functions.csv_text import NULL_MARKERS
from stintwise.functions.headers import snake_name
from stintwise.jobs.profile import run_profile, run_profile_from_text
from stintwise.queries.deliveries import profile_delivered_files
from tests.helpers import collect_row_counts
from tests.test_ingest import load_delivered_files, number, parse_csv_records

# Synthetic files covering duplicate and reordered headers, records with too few or too many fields,
# and a header-only file.
CSV_TEXTS = [
    'Lap,Tyre Compound,lap,Wind.Kmh\nnan,Soft,3,1e1\n5,"soft",9,inf\n7,Hard,,2,x\n',
    "Tire Compound,LAP\nSoft, 10\nHard\n",
    "5_x\n",
]
EXPECTED_PROFILE = Counter(
    [
        ("lap", "numeric", 3, 6.0, 5.0, 13**0.5, 3.0, 10.0, None, None, None),
        ("tire_compound", "text", 4, None, None, None, None, None, 3, "Soft", 2),
        ("wind.kmh", "text", 2, None, None, None, None, None, 2, "1e1", 1),
        ("5_x", "numeric", 0, None, None, None, None, None, None, None, None),
    ]
)


def reference_profile(values):
    numbers = list(map(number, values))
    if None in numbers:
        mode, mode_count = min(
            Counter(values).items(), key=lambda item: (-item[1], item[0])
        )
        return "text", len(values), *[None] * 5, len(set(values)), mode, mode_count
    stddev = statistics.stdev(numbers) if len(numbers) > 1 else None
    mean_and_median = (
        (statistics.fmean(numbers), statistics.median(numbers))
        if numbers
        else (None, None)
    )
    min_and_max = min(numbers, default=None), max(numbers, default=None)
    return "numeric", len(values), *mean_and_median, stddev, *min_and_max, *[None] * 3


def test_delivered_file_profiles_match_reference_implementation(spark, folder):
    values_by_column = defaultdict(list)
    for file in load_delivered_files(folder):
        header, *records = parse_csv_records(file["csv_text"]) or [[]]
        names = list(map(snake_name, header))
        rows = [
            {
                name: field
                for name, field in reversed([*zip(names, record)])
                if field not in (*NULL_MARKERS, "nan")
            }
            for record in records
            if len(record) <= len(names)
        ]
        for name in set(names):
            values_by_column[name] += [row[name] for row in rows if name in row]
    actual = {
        name: tuple(stats)
        for name, *stats in profile_delivered_files(spark, folder).collect()
    }
    assert actual == {
        name: pytest.approx(reference_profile(values))
        for name, values in values_by_column.items()
    }


def test_directory_and_table_inputs_produce_same_profile(spark, table, tmp_path):
    (tmp_path / "in").mkdir()
    for index, text in enumerate(CSV_TEXTS):
        (tmp_path / "in" / f"{index}.csv").write_text(text)
    assert (
        collect_row_counts(run_profile(spark, str(tmp_path / "in"), tmp_path / "a"))
        == EXPECTED_PROFILE
    )
    deliveries_df = table(
        "file_id bigint, csv_text string", [*enumerate([*CSV_TEXTS, None])]
    )
    assert (
        collect_row_counts(run_profile_from_text(deliveries_df, tmp_path / "b"))
        == EXPECTED_PROFILE
    )
    for output_dir in "ab":
        quarantine_df = spark.read.parquet(
            str(tmp_path / output_dir / "quarantined_records.parquet")
        )
        assert quarantine_df.select("overlong_record").collect() == [("7,Hard,,2,x",)]
