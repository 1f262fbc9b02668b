from datetime import datetime

import pytest
from pyspark.sql import functions as F

from stintwise.jobs import incremental
from stintwise.jobs.incremental import AnalysisStore
from stintwise.jobs.merge import merge_sources
from stintwise.jobs.prepare import prepare_table
from stintwise.jobs.stops import current_versions
from stintwise.operators.imputation import impute_group_median, impute_mode
from stintwise.operators.tallies import Fills, add_up, build_frequency_table
from stintwise.sources import schemas
from stintwise.sources.scratch import materialize
from stintwise.sources.stored import StoredTable
from stintwise.sources.tables import SourceError
from tests.helpers import assert_tables_equal, collect_row_counts


def test_imputation_after_retracting_rows_matches_full_recompute(table, both_plans):
    schema = "season bigint, x double, never double, tyre string"
    remaining = [
        (1, 1.0),
        (1, 1.0),
        (1, 2.0),
        (1, 9.0),
        *[(1, None)] * 3,
        (2, float("nan")),
        (None, None),
        (None, 50.0),
    ]
    remaining = table(
        schema, [*remaining, (3, 4.0, None, "Soft"), (3, 8.0, None, "Hard"), (3,)]
    )
    retracted = table(schema, [(2, 70.0, 1.0, "Soft"), (1, 9.0, None, "Soft")])

    def count_frequencies(df, sign):
        return build_frequency_table(
            df, "season", ["x", "never"], ["tyre"], F.lit(sign)
        )

    frequencies_df = add_up(
        count_frequencies(remaining.union(retracted), 1).union(
            count_frequencies(retracted, -1)
        )
    )
    fills = Fills.from_json(Fills.from_tally(frequencies_df, "season").to_json())
    assert collect_row_counts(frequencies_df) == collect_row_counts(
        count_frequencies(remaining, 1)
    )
    assert [fills.values["x", season] for season in (1, 2, 3, None)] == [1.5, 2, 6, 2]
    expected_df = impute_group_median(
        impute_mode(remaining, ["tyre"]), ["x", "never"], ["season"]
    )
    assert collect_row_counts(fills.apply(remaining)) == collect_row_counts(expected_df)


def stop(race_id, duration, day):
    return race_id, 7, 1, 20, None, duration, datetime(2024, 1, day)


def make_stint(race_id, compound):
    drive = {
        "season": 2023 + (race_id > 30),
        "race_name": f"Race {race_id}",
        "driver_name": "Ana Vel",
    }
    return drive | {"stint": 1, "tire_compound": compound}


# Synthetic loads. Race 20's stop is untimed, so it is imputed with the 2023 median, which load 3 moves from 22 to 25.
# Load 3 also resends race 30 unchanged, updates race 50 to an out-of-range duration, and includes a stale record.
LOADS = {
    1: (
        [stop(10, "20", 1), stop(20, "0", 1), stop(30, "24", 1)],
        [make_stint(10, "S"), make_stint(20, "H")],
    ),
    2: (
        [stop(40, "30", 2), stop(50, "31", 2)],
        [make_stint(30, "M"), make_stint(40, "H"), make_stint(40, "H")],
    ),
    3: (
        [stop(10, "26", 9), stop(10, "59", 5), stop(30, "24", 9), stop(50, "99", 9)],
        [],
    ),
}


@pytest.fixture
def sources_of(table):
    race_ids = range(10, 60, 10)
    dimensions = [
        (schemas.CONSTRUCTORS, [(1, "corvessa")]),
        (schemas.CIRCUITS, [(1, "Monza", "Monzaren", "Eskarland")]),
        (schemas.STATUSES, [(1, "Finished")]),
        (schemas.DRIVERS, [(7, "Ana", "Vel", "VEL")]),
        (
            schemas.RACES,
            [
                (race_id, 2023 + (race_id > 30), f"Race {race_id}", 1, "2023-05-01")
                for race_id in race_ids
            ],
        ),
        (
            schemas.RACE_RESULTS,
            [(race_id, race_id, 7, 1, 1, 3, "2", 18.0) for race_id in race_ids],
        ),
    ]

    def build_sources(*load_ids):
        stops, stints = (
            [row for load_id in load_ids for row in LOADS[load_id][index]]
            for index in (0, 1)
        )
        telemetry_schema = "season bigint, race_name string, driver_name string, stint bigint, tire_compound string"
        facts = {
            "pit_stops": table(schemas.PIT_STOPS.schema, stops),
            "telemetry": table(telemetry_schema, stints),
        }
        return {
            table_spec.name: table(table_spec.schema, rows)
            for table_spec, rows in dimensions
        } | facts

    return build_sources


def test_loads_rebuild_only_affected_races_and_recover_from_interruption(
    spark, sources_of, tmp_path, configure, monkeypatch
):
    def get_last_load_by_race():
        return dict(store.read().select("race_name", "last_load").collect())

    def assert_matches_full_refresh(*load_ids):
        sources = sources_of(*load_ids)
        sources["pit_stops"] = current_versions(sources["pit_stops"])
        expected_df = prepare_table(merge_sources(sources), sources)
        assert_tables_equal(
            store.read().drop("last_load").toArrow(), expected_df.toArrow()
        )

    def fail_on_records_commit(stored_table, *args):
        if stored_table._folder.endswith("records"):
            raise InterruptedError
        original_commit(stored_table, *args)

    configure("spark.sql.shuffle.partitions", 1)
    store = AnalysisStore(spark, str(tmp_path), races_per_partition=10)
    original_commit = StoredTable._commit
    assert [
        store.apply_load(load_id, sources_of(load_id)) for load_id in (1, 2, 2)
    ] == [3, 3, 0]
    assert_matches_full_refresh(1, 2)
    files_before = set(store.read().inputFiles())

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "_commit", fail_on_records_commit)
        store.apply_load(3, sources_of(3))
    assert get_last_load_by_race() == {
        "Race 10": 1,
        "Race 20": 1,
        "Race 30": 2,
        "Race 40": 2,
        "Race 50": 2,
    }
    with pytest.raises(SourceError, match="Load 3 has not been applied"):
        store.apply_load(4, sources_of())

    assert store.apply_load(3, sources_of(3)) == 4
    assert get_last_load_by_race() == {
        "Race 10": 3,
        "Race 20": 3,
        "Race 30": 2,
        "Race 40": 2,
    }
    assert store.read().filter("race_name = 'Race 20'").first().pit_seconds == 25
    assert [
        "part=4" in path for path in files_before & set(store.read().inputFiles())
    ] == [True]
    assert store.apply_load(4, sources_of()) == 0
    assert_matches_full_refresh(1, 2, 3)


def test_load_does_not_rematerialize_standardized_records(
    spark, sources_of, tmp_path, monkeypatch
):
    def materialize_spy(df):
        materialized_cols.update(df.columns)
        return materialize(df)

    store = AnalysisStore(spark, str(tmp_path))
    sources = sources_of(1)
    materialized_cols = set()
    monkeypatch.setattr(incremental, "materialize", materialize_spy)
    _, records_df = store._take_reports(
        {**sources, "races": store._numbered_races(sources["races"])}, 1
    )
    assert collect_row_counts(records_df.select("pit_seconds")) == {
        (20.0,): 1,
        (None,): 1,
        (24.0,): 1,
    }
    assert "pit_seconds" not in materialized_cols
