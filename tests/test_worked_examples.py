"""Check queries against hand-computed results on a small synthetic dataset with nulls, ties and duplicates."""

from collections import Counter
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stintwise.jobs.cleaning import count_incomplete_rows_by_column
from stintwise.jobs.describe import Report
from stintwise.queries.catalog import QUERIES
from stintwise.sources import schemas
from tests.helpers import collect_row_counts

NAN = float("nan")
EARLY = datetime(2021, 5, 2)
LATE = datetime(2021, 5, 3)

STINT_COLUMNS = (
    "season",
    "race_name",
    "driver_name",
    "stint",
    "tire_compound",
    "stint_length",
    "recorded_at",
    "total_pit_stops_source",
    "track_temp_c",
    "air_temp_c",
)
TABLES = {
    "constructors": [(1, "corvessa"), (2, "relede"), (3, None)],
    "circuits": [(1, "Eskar Ring"), (2, "Eskar Ring")],
    "statuses": [],
    "drivers": [(1, " Ana", "Vél"), (2, "Bo", "Kar"), (3, None, "Tor")],
    "races": [(1, 2021, "Eskar Grand Prix", 1), (2, 2022, "Quorrin Trophy", 9)],
    # Columns: result, race, driver, team and status IDs, grid position, finish position, points.
    "race_results": [
        (1, 1, 1, 1, 1, 2, " 1 ", 25.0),
        (2, 1, 1, 1, 1, 3, "3.0", 15.0),
        (3, 1, 2, 1, 1, 7, "\\N", 20.0),
        (4, 1, 3, 2, 1, 1, "0", NAN),
        (5, 2, 1, 1, 1, 4, "99", 0.0),
        (6, 2, 8, 2, 1, 5, "8", 31.0),
        (7, 9, 2, 2, 1, 6, None, None),
    ],
    # Columns: race ID, driver ID, stop number, lap, time of day, duration, record timestamp.
    "pit_stops": [
        (1, 1, 1, 15, None, "22.5", EARLY),
        (1, 1, 1, 15, None, "22.5", EARLY),
        (1, 1, 4, 30, None, " 0:21 ", EARLY),
        (1, 2, 1, 20, None, "23", EARLY),
        (1, 2, 1, 21, None, "22.5", LATE),
        (1, 2, 9, 0, None, "20", EARLY),
        (1, 3, 2, 18, None, "1:01", EARLY),
        (1, 3, None, None, None, "", EARLY),
        (2, 2, 1, None, None, "0", EARLY),
    ],
    "telemetry": [
        (2021, "ESKAR  GP", "Ana Vél", 1, None, 14, EARLY, 2, 30.0, 20.0),
        (2021, "ESKAR  GP", "Ana Vél", 1, "SOFT", 15, EARLY, 2, 31.0, 21.0),
        (2021, "ESKAR  GP", "Ana Vél", 1, "SOFT", 15, EARLY, 2, 31.0, 21.0),
        (2021, "Eskar GP", "Ana Vél", 1, "c3", 16, LATE, 2, 36.0, NAN),
        (2021, "Eskar GP", "Bo Kar", 1, "H", 0, EARLY, 7, 40.0, 18.0),
        (2021, "Eskar GP", "Bo Kar", 2, "S", 9, EARLY, -1, 41.0, 99.0),
        (2022, "Quorrin Trophy", "ana vel", 1, "s", 9, EARLY, 0, None, 26.0),
        (2022, "Quorrin Trophy", None, 1, "c5", 9, EARLY, None, 50.0, 28.0),
    ],
}

EXPECTED = {
    "outcome_rates": [
        (1, 2021, 3, 2.0, 2 / 3, 1.0),
        (2, 2021, 1, None, 1.0, 0.0),
        (1, 2022, 1, None, 0.0, 0.0),
        (2, 2022, 1, 8.0, 0.0, 1.0),
    ],
    "telemetry_match_coverage": [(2021, 4, 3, 0, 1), (2022, 2, 0, 1, 1)],
    "stops_matched_to_stints": [
        (1, 1, 1, 15, "SOFT", 15, 4),
        (1, 1, 1, 15, "SOFT", 15, 4),
        (1, 1, 4, 30, None, None, 0),
        (1, 2, 1, 20, "H", 0, 1),
        (1, 2, 1, 21, "H", 0, 1),
        (1, 2, 9, 0, None, None, 0),
        (1, 3, 2, 18, None, None, 0),
        (1, 3, None, None, None, None, 0),
        (2, 2, 1, None, None, None, 0),
    ],
    "cleaning_rule_audit": [
        ("stop_range", "pit_stops", 9, 1),
        ("lap_range", "pit_stops", 9, 1),
        ("duration_unreadable", "pit_stops", 9, 1),
        ("duration_zero", "pit_stops", 9, 1),
        ("duration_range", "pit_stops", 9, 1),
        ("finish_unreadable", "race_results", 7, 1),
        ("finish_range", "race_results", 7, 2),
        ("points_range", "race_results", 7, 1),
        ("stint_zero", "telemetry", 8, 1),
    ],
    "source_table_counts": [
        ("constructors", 3, 3, 3, 2, 0),
        ("circuits", 2, 4, 2, 1, 0),
        ("statuses", 0, 2, 0, 0, 0),
        ("drivers", 3, 4, 3, 2, 0),
        ("races", 2, 5, 2, 2, 1),
        ("race_results", 7, 8, 7, 6, 7),
        ("pit_stops", 9, 7, 8, 6, 1),
        ("telemetry", 8, 29, 7, 5, 0),
    ],
    "fastest_stops_per_team": [
        (1, 2021, 1, 1, 1, 4, 21.0),
        (1, 2021, 2, 1, 1, 1, 22.5),
        (1, 2021, 3, 1, 2, 1, 22.5),
    ],
    "pit_strategy_per_drive": [
        (1, 1, 4, "3+-stop", 15, 15, 30, "15/30"),
        (1, 2, 1, "1-stop", 20, 21, 21, "20/21"),
        (1, 3, 2, "2-stop", 18, 0, 0, "18"),
    ],
    "points_by_opening_compound": [
        (2021, "Hard", 1, 20.0, 1),
        (2021, "Medium", 2, 20.0, 2),
    ],
    "temperature_by_strategy": [
        ("track_temp_c", "2-stop", 4, 31.0),
        ("track_temp_c", "3+-stop", 2, 40.5),
        ("track_temp_c", "NoStop", 0, None),
        ("air_temp_c", "Soft", 4, 23.5),
        ("air_temp_c", "Medium", 0, None),
        ("air_temp_c", "Hard", 1, 18.0),
    ],
    "grid_slot_conflicts": [(2021, "eskar gp", "Ana Vel", 2)],
    "points_by_strategy_per_result": [("1-stop", 1, 20.0, 1), ("3+-stop", 2, 20.0, 2)],
    "pit_loss_box_stats": [(6, -1.125, 0.0, 0.0, -2.5, 0.5, 0)],
    "stint_lengths_long": [
        (*drive_key, f"stint{stint_no}_length", length)
        for *drive_key, lengths in [
            (2021, "ESKAR  GP", "Ana Vél", (15, 0, 0)),
            (2021, "Eskar GP", "Ana Vél", (16, 0, 0)),
            (2021, "Eskar GP", "Bo Kar", (0, 9, 0)),
            (2022, "Quorrin Trophy", "ana vel", (9, 0, 0)),
        ]
        for stint_no, length in enumerate(lengths, 1)
    ],
    "team_race_results": [
        (1, 1, 2, 1, 3, 2, 7, 25.0, 20.0, 45.0),
        (1, 2, 1, 4, None, 1, None, None, None, None),
        (2, 1, 1, 5, None, 4, None, 0.0, None, 0.0),
        (2, 2, 1, 6, None, 5, None, None, None, None),
        (9, 2, 1, 7, None, 6, None, None, None, None),
    ],
}


@pytest.fixture(scope="module")
def small_season(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("season")
    for source in schemas.RACE_SOURCES:
        columns = STINT_COLUMNS if source is schemas.TELEMETRY else source.columns
        records = [dict(zip(columns, row)) for row in TABLES[source.name]]
        arrow_table = pa.Table.from_pylist(
            records, to_arrow_schema(StructType.fromDDL(source.schema))
        )
        pq.write_table(arrow_table, folder / f"{source.name}.parquet")
    return str(folder)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_rows(spark, small_season, name):
    assert collect_row_counts(QUERIES[name](spark, small_season)) == Counter(
        EXPECTED[name]
    )


def test_team_points_vs_grid_excludes_drives_without_second_stint(spark, csv_sources):
    scatter_df = QUERIES["team_points_vs_grid"](spark, csv_sources)
    assert scatter_df.collect() == [
        (2, 25.0, "Power-Sensitive", "2-Stop", "Soft", "Hard", 6)
    ]


def test_incomplete_rows_are_counted_after_imputation_excluding_zero_length_stints(
    table,
):
    rows = [
        (1, 9, 20, "22"),
        (1, None, 20, "22"),
        (1, 9, None, "22"),
        (1, 9, None, None),
        (1, 0, None, None),
    ]
    counts_df = count_incomplete_rows_by_column(
        table("season long, stint_length long, pit_lap long, pit_duration string", rows)
    )
    assert counts_df.collect() == [
        ("season", 0, 0, 4, 2),
        ("stint_length", 0, 0, 4, 2),
        ("pit_lap", 2, 1, 4, 2),
        ("pit_duration", 1, 0, 4, 2),
    ]


def test_key_findings_match_hand_computed_values(table):
    schema = (
        "season bigint, race_name string, finish_position bigint, race_points double, is_podium int, "
        "is_points_finish int, track_type string, strategy_type string, opening_compound string"
    )
    # The duplicate row counts once. The last row is imputed with the season medians (4 and 12) and the modal compound.
    rows = [
        (2021, "A", 1, 24.0, 1, 1, "Other", "1-stop", "Soft"),
        (2021, "A", 1, 24.0, 1, 1, "Other", "1-stop", "Soft"),
        (2021, "A", 11, 0.0, 0, 0, "Other", "2-stop", "Hard"),
        (2021, "B", 4, 12.0, 0, 1, "Street", "2-stop", "Soft"),
        (2021, "B", 99, None, 0, 0, "Street", "1-stop", None),
    ]
    assert collect_row_counts(Report(table(schema, rows)).key_findings()) == Counter(
        [
            ("rows", None, 4.0),
            ("race_weekends", None, 2.0),
            ("mean_finish", None, 5.0),
            ("podium_rate", None, 0.25),
            ("scoring_rate", None, 0.5),
            ("best_track_type", "Other", 12.0),
            ("best_strategy_type", "1-Stop", 18.0),
            ("worst_opening_compound", "Hard", 0.0),
        ]
    )
