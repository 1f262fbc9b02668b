import math
from collections import Counter

import pytest

from stintwise import rules
from stintwise.jobs.cleaning import (
    clean_for_analysis,
    clean_records,
    standardize_records,
)
from stintwise.jobs.merge import merge_sources
from stintwise.jobs.prepare import run_prepare
from stintwise.jobs.strategy import derive_features
from stintwise.operators.columns import round_columns
from stintwise.sources.schemas import ANALYSIS
from stintwise.sources.sinks import write_csv
from stintwise.sources.tables import SourceError, load_race_sources, read_table
from tests.helpers import read_csv_files, collect_row_counts


def test_standardize_records_accepts_source_headers(table):
    headers = "Year,Driver,stop,Stint,Tire Compound,tyre_compound,Humidity_%,Total Pit Stops,4".split(
        ","
    )
    row = ("2021", " Ana  Vél", "2", "NaN", "N/A", "SÖFT", "70.4", "2", "x")
    raw_df = table(
        ", ".join(f"c{position} string" for position in range(len(row))), [row, row]
    ).toDF(*headers)
    assert [record.asDict() for record in standardize_records(raw_df).collect()] == [
        {
            "season": 2021,
            "race_year": 2021,
            "driver_name": "Ana Vel",
            "stop_no": 2,
            "stint": 2,
            "tire_compound": "Soft",
            "humidity_pct": 70.4,
            "total_pit_stops": 2.0,
            "is_pit_stop": 1,
        }
    ]


def test_keeps_untimed_stops_and_drops_out_of_range_durations(table):
    raw_df = table(
        "pit_duration string", ["0.000", "0.5", "1", "1:00", "60.1", "21.9s"]
    )
    assert collect_row_counts(standardize_records(raw_df)) == Counter(
        [("0.000", None), ("1", 1.0), ("1:00", 60.0), ("21.9s", None)]
    )


def test_outcome_flags_are_derived_before_validation(table):
    raw_df = table(
        "finish_position string, race_points double",
        [("0", 50.0), ("4", math.nan), ("DSQ", 0.5)],
    )
    assert collect_row_counts(standardize_records(raw_df)) == Counter(
        [(None, None, 1, 1), (4.0, None, 0, 0), (None, 0.5, 0, 1)]
    )


def test_zero_length_stints_are_dropped_after_median_imputation(table):
    stints_df = table(
        "season bigint, stint_length bigint",
        [(1, 0), (1, 0), (1, 5), (1, 30), (1, None)],
    )
    assert collect_row_counts(clean_records(stints_df)) == Counter(
        [(1, 5), (1, 30), (1, 2)]
    )


def test_derive_features_requires_only_drive_key_columns(table):
    features_df = derive_features(
        table(
            "season bigint, race_name string, driver_name string", [(2021, "A", "Ana")]
        )
    )
    assert features_df.collect() == [
        (2021, "A", "Ana", "Unknown", "Unknown", "Unknown", 0, 0, 0)
    ]


def test_prepare_job_end_to_end_with_csv(spark, csv_sources, tmp_path):
    raw_path = write_csv(
        merge_sources(load_race_sources(spark, csv_sources)), tmp_path, "raw"
    )
    with pytest.raises(SourceError, match="missing"):
        run_prepare(spark, raw_path, tmp_path, tmp_path)
    prepared = run_prepare(spark, raw_path, csv_sources, tmp_path)

    drives_df = prepared.rows.select(
        "driver_name",
        "strategy_type",
        "opening_compound",
        "last_compound",
        "stint3_length",
        "first_pit_lap",
        "second_pit_lap",
        "grid_position",
        "track_type",
        "rain_risk_flag",
    )
    assert collect_row_counts(drives_df) == {
        ("Ana Vel", "2-stop", "Soft", "Hard", 25, 15, 15, 2, "Power-Sensitive", 1): 6,
        ("Bo Kar", "1-stop", "Hard", "Hard", 0, 20, 0, 7, "Power-Sensitive", 1): 1,
    }
    exported_records = read_csv_files(tmp_path / "analysis.csv")
    assert list(exported_records[0])[-2:] == ["GridPosition", "TrackType"]
    assert {
        record["DriverAvgRelativePitLossSeconds"] for record in exported_records
    } == {"-1.286", "7.714"}
    reloaded_df = read_table(spark, tmp_path / "analysis.csv", ANALYSIS)
    assert reloaded_df.dtypes == prepared.rows.dtypes
    assert collect_row_counts(reloaded_df) == collect_row_counts(
        round_columns(prepared.rows, rules.LOSS_DECIMALS)
    )


def test_analysis_table_matches_declared_schema(analysis):
    assert analysis.dtypes == list(ANALYSIS.columns.items())


def test_clean_for_analysis_imputes_values_outside_its_stricter_ranges(table):
    schema = "season bigint, strategy_type string, grid_position bigint, race_points double, stint2_length bigint"
    rows = [
        (1, "1-stop", 2, 25.0, 9),
        (1, "1-stop", 2, 25.0, 9),
        (1, " 1-STOP", 3, 30.0, 9),
        (1, None, 0, 15.0, 9),
        (1, "2-stop", 20, 0.0, 0),
    ]
    expected = Counter(
        [
            (1, "1-Stop", 2, 25.0, 9),
            (1, "1-Stop", 3, 20.0, 9),
            (1, "1-Stop", 2, 15.0, 9),
        ]
    )
    assert collect_row_counts(clean_for_analysis(table(schema, rows))) == expected
