"""Streaming jobs match the batch result regardless of row order, micro-batch boundaries and restarts."""

import itertools
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from stintwise.jobs.prescribe import recommend
from stintwise.queries import cleaning_sql, feeds_sql
from stintwise.sources import schemas, stored
from stintwise.sources.stored import Layout
from stintwise.sources.tables import SourceError, load_table, load_tables
from stintwise.streaming.feeds import DAYS_PER_PARTITION, read_feed
from stintwise.streaming.pit_stops import (
    CleanStopsJob,
    DailyTeamPitTimesJob,
    DriveStrategyJob,
)
from stintwise.streaming.requests import PlanRecommendationJob
from stintwise.streaming.telemetry import StopTelemetryJoinJob, TelemetryFileUpsertJob
from tests.helpers import assert_matches_sql, collect_row_counts

SMALL_RACE_BLOCKS = Layout.by_ids("race_id", 150)
N_BATCHES = 20
# Selects the row produced by the late stop after N_BATCHES batches. The file job has no stops, so it uses the first row.
OLD_ROW_FILTER_BY_JOB = {
    CleanStopsJob: "stop_no = 2",
    DriveStrategyJob: "num_stops = 2",
    DailyTeamPitTimesJob: "max_seconds = 24",
    StopTelemetryJoinJob: "stop_no = 2",
    TelemetryFileUpsertJob: "race_key = 'r0'",
}


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def shuffled_feed(spark, folder, tmp_path):
    """Randomly split a table's rows into three files and stream them one file per micro-batch."""

    def make_feed(table):
        rows = pq.read_table(f"{folder}/{table.name}.parquet")
        input_dir = tmp_path / f"{table.name}.parquet"
        input_dir.mkdir()
        for file_index, indices in enumerate(
            np.array_split(np.random.default_rng(4).permutation(len(rows)), 3)
        ):
            pq.write_table(rows.take(indices), input_dir / f"{file_index}.parquet")
        return read_feed(spark, tmp_path, table, files_per_batch=1)

    return make_feed


@pytest.fixture
def stop_and_resume(monkeypatch):
    """Run a job, inject a failure just before its n-th table commit, then resume with a new job instance."""

    def run(make_job, feed, fail_at_commit):
        original_publish = stored.publish_text
        commit_counter = itertools.count(1)

        def publish_or_fail(*args):
            if next(commit_counter) == fail_at_commit:
                raise InterruptedError("stopped by the test")
            original_publish(*args)

        initial_job = make_job()
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped by the test"
        ):
            patch.setattr(stored, "publish_text", publish_or_fail)
            initial_job.catch_up(feed)
        resumed_job = make_job()
        resumed_job.catch_up(feed)
        return resumed_job

    return run


def test_clean_stops_matches_batch_result(
    spark, folder, output, shuffled_feed, stop_and_resume
):
    job = stop_and_resume(
        lambda: CleanStopsJob(spark, output, SMALL_RACE_BLOCKS),
        shuffled_feed(schemas.PIT_STOPS),
        4,
    )
    assert_matches_sql(job.result(), folder, feeds_sql.STREAM_CLEAN_PIT_STOPS)
    rejected_sql = f"FROM ({cleaning_sql.VALIDATE_PIT_STOPS}) WHERE verdict <> 'ok'"
    assert_matches_sql(job.quarantine.read().drop("pit_time"), folder, rejected_sql)


def test_drive_strategy_matches_batch_result(
    spark, folder, output, shuffled_feed, stop_and_resume
):
    job = stop_and_resume(
        lambda: DriveStrategyJob(spark, output, SMALL_RACE_BLOCKS),
        shuffled_feed(schemas.PIT_STOPS),
        2,
    )
    assert_matches_sql(job.result(), folder, feeds_sql.STREAM_DRIVE_STRATEGY)


def test_daily_team_pit_times_match_batch_result(
    spark, folder, output, shuffled_feed, stop_and_resume
):
    results_df = load_table(spark, folder, schemas.RACE_RESULTS)
    job = stop_and_resume(
        lambda: DailyTeamPitTimesJob(spark, output, results_df, 1500),
        shuffled_feed(schemas.PIT_STOPS),
        4,
    )
    assert_matches_sql(job.result(), folder, feeds_sql.STREAM_DAILY_TEAM_PIT_TIMES)


def test_stream_stream_join_matches_batch_result(
    spark, folder, output, shuffled_feed, stop_and_resume
):
    dimensions = load_tables(spark, folder, schemas.RACES, schemas.DRIVERS)
    events_df = StopTelemetryJoinJob.events(
        shuffled_feed(schemas.PIT_STOPS), shuffled_feed(schemas.TELEMETRY), dimensions
    )
    job = stop_and_resume(
        lambda: StopTelemetryJoinJob(spark, output, 1500), events_df, 4
    )
    assert_matches_sql(job.result(), folder, feeds_sql.STREAM_STOP_TELEMETRY_JOIN)


def test_24_hour_join_window_includes_both_bounds(spark, table, output):
    stop_time = datetime(2018, 11, 3, 23, 30)
    microsecond = timedelta(microseconds=1)
    day = timedelta(days=1)
    join_key = {
        "season": 2018,
        "race_name": "A GP",
        "driver_name": "Ana Vel",
        "stint": 1,
    }
    stints = [
        {**join_key, "recorded_at": stop_time + delay}
        for delay in (-microsecond, timedelta(), day, day + microsecond)
    ]
    events_df = StopTelemetryJoinJob.events(
        table(schemas.PIT_STOPS.schema, [(1, 7, 1, 15, None, None, stop_time)]),
        table(schemas.TELEMETRY.schema, stints),
        {
            "races": table(schemas.RACES.schema, [(1, 2018, "A Grand Prix")]),
            "drivers": table(schemas.DRIVERS.schema, [(7, "Ana", "Vel")]),
        },
    )
    job = StopTelemetryJoinJob(spark, output)
    for _ in range(2):
        job.process(events_df, batch_id=0)
    assert collect_row_counts(job.result().select("stint_recorded_at")) == Counter(
        [(stop_time,), (stop_time + day,)]
    )


def test_late_arriving_older_file_does_not_overwrite_newer_rows(
    spark, table, tmp_path, output, stop_and_resume
):
    # Synthetic deliveries in arrival order; the second has the earlier received timestamp.
    header = "Season,Race Name,Driver,Stint,Tire Compound,Stint Length\n"
    new_csv = header + "2025,A GP,Ana,1,SOFT,9\n2025,A GP,Ana,1,,10\n2025,A GP,,1,S,1\n"
    old_csv = header + "2025,a grand prix,Ana,1,H,30\n2025,A GP,Ana,2,H,20\n,,,,,,x\n"
    deliveries = [
        (1, "new.csv", datetime(2025, 3, 2), new_csv),
        (2, "old.csv", datetime(2025, 3, 1), old_csv),
    ]
    for delivery in deliveries:
        file_df = table(schemas.TELEMETRY_FILES.schema, [delivery]).coalesce(1)
        file_df.write.mode("append").parquet(str(tmp_path / "telemetry_files.parquet"))
    feed = read_feed(spark, tmp_path, schemas.TELEMETRY_FILES, files_per_batch=1)

    job = stop_and_resume(lambda: TelemetryFileUpsertJob(spark, output), feed, 4)
    stints_df = job.result().select("stint", "tire_compound", "stint_length", "file_id")
    assert collect_row_counts(stints_df) == Counter([(1, None, 10, 1), (2, "H", 20, 2)])
    assert collect_row_counts(job.quarantine.read()) == Counter(
        [(1, 3, "incomplete_key"), (2, 3, "overlong")]
    )


def test_plan_recommendations_reuse_model_after_restart(
    spark, folder, output, recommender, shuffled_feed, stop_and_resume
):
    models = [recommender]
    job = stop_and_resume(
        lambda: PlanRecommendationJob(spark, output, models.pop),
        shuffled_feed(schemas.PLAN_CONTEXTS),
        2,
    )
    expected_df = recommend(
        recommender, load_table(spark, folder, schemas.PLAN_CONTEXTS)
    )
    assert collect_row_counts(job.result()) == collect_row_counts(expected_df)


def generate_delivery(batch_id):
    """Generate stops, stints and a file for 32 races. Batches are four days apart; the last has a stop 40 days late."""
    event_time = datetime(1970, 1, 1) + timedelta(
        days=617 * DAYS_PER_PARTITION + 4 * batch_id
    )
    race_ids = range(32 * batch_id, 32 * batch_id + 32)
    stops = [(race_id, 7, 1, 15, None, "22", event_time) for race_id in race_ids]
    first_stint = {
        "season": 2024,
        "driver_name": "Ana Vel",
        "stint": 1,
        "recorded_at": event_time,
    }
    stints = [{**first_stint, "race_name": f"r{race_id}"} for race_id in race_ids]
    stints.append({**stints[0], "stint": 2})
    if batch_id == N_BATCHES - 1:
        stops.append(
            (
                race_ids[0] - 10 * 32,
                7,
                2,
                30,
                None,
                "24",
                event_time - timedelta(days=40),
            )
        )
    csv_text = "Season,Race Name,Driver,Stint\n" + "".join(
        f"2024,r{race_id},Ana Vel,1\n" for race_id in race_ids
    )
    return stops, stints, [(batch_id, "stints.csv", event_time, csv_text)]


@pytest.fixture
def table_traffic(monkeypatch):
    """Count the rows in the files that stored tables read or write.

    Small folders are compacted every eighth batch, the same rate at which a time partition fills, so each half of a run
    covers a full compaction cycle.
    """
    monkeypatch.setattr(stored, "_MAX_FOLDERS_PER_PARTITION", 8)
    io_row_counts = [0]
    read = stored.StoredTable._read
    write = stored.StoredTable._write

    def record_io(table, paths):
        files = (
            file
            for path in paths
            for file in Path(table._data_path(path)).rglob("*.parquet")
        )
        io_row_counts[-1] += sum(pq.read_metadata(file).num_rows for file in files)
        return paths

    monkeypatch.setattr(
        stored.StoredTable,
        "_read",
        lambda table, paths: read(table, record_io(table, paths)),
    )
    monkeypatch.setattr(
        stored.StoredTable,
        "_write",
        lambda table, *args: record_io(table, [write(table, *args)])[0],
    )
    return io_row_counts


@pytest.mark.parametrize("kind", OLD_ROW_FILTER_BY_JOB)
def test_io_per_batch_does_not_grow_with_history(
    spark, table, output, configure, table_traffic, kind
):
    configure("spark.sql.shuffle.partitions", 1)
    n_races = 32 * N_BATCHES
    dimensions = {
        "races": table(
            schemas.RACES.schema,
            [(race_id, 2024, f"r{race_id}") for race_id in range(n_races)],
        ),
        "drivers": table(schemas.DRIVERS.schema, [(7, "Ana", "Vel")]),
    }
    results_df = table(
        schemas.RACE_RESULTS.schema,
        [(race_id, race_id, 7, 1) for race_id in range(n_races)],
    )
    job = (
        kind(spark, output, results_df)
        if kind is DailyTeamPitTimesJob
        else kind(spark, output)
    )
    for batch_id in range(N_BATCHES):
        stops, stints, files = generate_delivery(batch_id)
        batch_df = table(schemas.PIT_STOPS.schema, stops)
        if kind is StopTelemetryJoinJob:
            batch_df = kind.events(
                batch_df, table(schemas.TELEMETRY.schema, stints), dimensions
            )
        elif kind is TelemetryFileUpsertJob:
            batch_df = table(schemas.TELEMETRY_FILES.schema, files)
        job.process(job.prepare(batch_df).coalesce(1), batch_id)
        table_traffic.append(0)

    assert 0 < max(table_traffic[10 : N_BATCHES - 1]) <= max(table_traffic[:10])
    assert job.result().filter(OLD_ROW_FILTER_BY_JOB[kind]).count() == 1


@pytest.mark.parametrize("kind", [DailyTeamPitTimesJob, StopTelemetryJoinJob])
def test_late_rows_in_every_batch_read_only_affected_days(
    spark, table, output, configure, monkeypatch, table_traffic, kind
):
    def spy_read_near(stored_table, df):
        fetched_df = read_near(stored_table, df)
        fetched_counts.append(fetched_df.count())
        return fetched_df

    def process_batch(batch_id, stop_keys):
        stops = [
            (race_id, 7, stop_no, 15, None, "22", get_event_time(race_id))
            for race_id, stop_no in stop_keys
        ]
        batch_df = table(schemas.PIT_STOPS.schema, stops)
        if kind is StopTelemetryJoinJob:
            stints = [
                {
                    **driver,
                    "race_name": f"r{race_id}",
                    "stint": stop_no,
                    "recorded_at": get_event_time(race_id),
                }
                for race_id, stop_no in stop_keys
            ]
            batch_df = kind.events(
                batch_df, table(schemas.TELEMETRY.schema, stints), dimensions
            )
        job.process(job.prepare(batch_df).coalesce(1), batch_id)
        table_traffic.append(0)

    def get_event_time(race_id):
        return datetime(1970, 1, 1) + timedelta(days=19_744 + 4 * (race_id // 49))

    configure("spark.sql.shuffle.partitions", 1)
    fetched_counts = []
    read_near = stored.StoredTable.read_near
    monkeypatch.setattr(stored.StoredTable, "read_near", spy_read_near)
    race_ids = range(49 * 18)
    driver = {"season": 2024, "driver_name": "Ana Vel"}
    dimensions = {
        "races": table(
            schemas.RACES.schema,
            [(race_id, 2024, f"r{race_id}") for race_id in race_ids],
        ),
        "drivers": table(schemas.DRIVERS.schema, [(7, "Ana", "Vel")]),
    }
    results_df = table(
        schemas.RACE_RESULTS.schema, [(race_id, race_id, 7, 1) for race_id in race_ids]
    )
    job = (
        kind(spark, output, results_df, 8)
        if kind is DailyTeamPitTimesJob
        else kind(spark, output, 8)
    )

    # Synthetic feed: 48 days of history, then 50 stops every four days, one of which is 40 days late.
    process_batch(0, [(race_id, 1) for race_id in race_ids[: 49 * 12]])
    for batch_id, new_race_ids in enumerate(
        itertools.batched(race_ids[49 * 12 :], 49), 1
    ):
        process_batch(
            batch_id,
            [
                *[(race_id, 1) for race_id in new_race_ids],
                (new_race_ids[0] - 49 * 10, 2),
            ],
        )
    n_rows = job.result().count()

    rows_per_day = 49 if kind is DailyTeamPitTimesJob else 2 * 49
    assert fetched_counts == [0, *[rows_per_day] * 6]
    assert (
        table_traffic[5:7] == table_traffic[3:5]
    ), "steady once the partitions read hold late rows themselves"
    assert (
        table_traffic[-1]
        == n_rows
        == (18 if kind is DailyTeamPitTimesJob else len(race_ids) + 6)
    )


def test_join_splits_skewed_stint_key(spark, table, output, both_plans):
    event_time = datetime(2021, 5, 2)
    stint = {
        "season": 2021,
        "race_name": "A",
        "driver_name": "Ana Vel",
        "stint": 1,
        "recorded_at": event_time,
    }
    events_df = StopTelemetryJoinJob.events(
        table(schemas.PIT_STOPS.schema, [(1, 7, 1, 15, None, None, event_time)] * 3),
        table(schemas.TELEMETRY.schema, [stint] * 4),
        {
            "races": table(schemas.RACES.schema, [(1, 2021, "A")]),
            "drivers": table(schemas.DRIVERS.schema, [(7, "Ana", "Vel")]),
        },
    )
    job = StopTelemetryJoinJob(spark, output)
    for batch_id in range(2):
        job.process(events_df, batch_id)
    assert job.result().count() == 6 * 8


def test_missing_feed_error_includes_table_name(spark, tmp_path):
    with pytest.raises(SourceError, match="pit_stops"):
        read_feed(spark, tmp_path, schemas.PIT_STOPS)
