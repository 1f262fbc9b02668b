import math
from collections import Counter
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stintwise.functions.csv_text import NULL_MARKERS
from stintwise.jobs.describe import Report
from stintwise.session import map_concurrently
from stintwise.sources import schemas, scratch, sinks
from stintwise.sources.csv import read_csv, read_exported_csv
from stintwise.sources.files import publish_text, read_text
from stintwise.sources.tables import (
    SourceError,
    load_table,
    load_tables,
    ensure_parallelism,
)
from tests.helpers import collect_row_counts

NOTES_TABLE = schemas.Table(
    "notes",
    {"note": "string", "x": "double", "at": "timestamp_ntz"},
    headers={"x": "Humidity_%"},
)
EDGE_CASE_ROWS = st.lists(
    st.tuples(
        st.none()
        | st.sampled_from(NULL_MARKERS)
        | st.text(" ,\"'\\#\n\r\t\u00a0\u2028aé😀", max_size=8),
        st.none() | st.floats(),
        st.datetimes(datetime(1950, 1, 1), datetime(2050, 1, 1)),
    ),
    min_size=60,
    max_size=60,
)


@given(rows=EDGE_CASE_ROWS)
def test_csv_round_trip_changes_only_null_markers_and_non_finite_values(
    spark, table, rows
):
    export_df = table(NOTES_TABLE.schema, rows).toDF("note", "Humidity_%", "at")
    path = sinks.write_csv(export_df, scratch.new_scratch_path(spark), NOTES_TABLE.name)
    expected = [
        (
            None if note in NULL_MARKERS else note,
            x if x is not None and math.isfinite(x) else None,
            timestamp,
        )
        for note, x, timestamp in rows
    ]
    assert collect_row_counts(read_exported_csv(spark, path, NOTES_TABLE)) == Counter(
        expected
    )
    assert collect_row_counts(read_csv(spark, path).select("note")) == Counter(
        row[:1] for row in expected
    )


def test_csv_source_columns_are_resolved_by_header(spark, tmp_path):
    # Synthetic results with a byte-order mark, extra columns and unparseable numbers.
    (tmp_path / "results.csv").write_text(
        "\ufeffresultId,raceId,driverId,constructorId,number,grid,position,points,time,statusId\r\n"
        '1,10,20,30,44,3.0,\\N,junk,"1:34:50,6",1\r\n'
        "2,10,21,30,5,NA,2,18,+5.4,1\r\n"
    )
    results_df = load_table(spark, tmp_path, schemas.RACE_RESULTS)
    assert results_df.dtypes == list(schemas.RACE_RESULTS.columns.items())
    assert collect_row_counts(results_df) == Counter(
        [(1, 10, 20, 30, 1, 3, "\\N", None), (2, 10, 21, 30, 1, None, "2", 18.0)]
    )


def test_duplicate_columns_are_coalesced_and_optional_columns_may_be_absent(
    spark, tmp_path
):
    (tmp_path / "telemetry.csv").write_text(
        "Season,Race Name,Driver,Tire Compound,tire compound,Tyre Compound,5_x\n2020,A GP,Ana,N/A,,HARD,1\n"
    )
    telemetry_df = load_table(spark, tmp_path, schemas.TELEMETRY)
    assert telemetry_df.columns == [
        "season",
        "race_name",
        "driver_name",
        "tire_compound",
    ]
    assert telemetry_df.collect() == [(2020, "A GP", "Ana", "HARD")]


def test_duplicate_pit_stop_flag_columns_resolve_to_max_value(spark, tmp_path):
    (tmp_path / "analysis.csv").write_text(
        "IsPitStop,PitLap,IsPitStop,PitLap\n0,5,1,9\n1,,0,7\n0,3,,2\nNA,,1.0,\n"
    )
    df = load_table(spark, tmp_path, schemas.ANALYSIS)
    assert df.dtypes == [("pit_lap", "bigint"), ("is_pit_stop", "int")]
    assert collect_row_counts(df) == Counter([(5, 1), (7, 1), (3, 0), (None, 1)])


def test_undeclared_column_types_are_inferred_from_all_rows(spark, tmp_path):
    lines = [
        "RacePoints,PitTimeSeconds,Crew No.,Note",
        *["10,22,4,1"] * 3000,
        "8,22.5,5.0,late",
    ]
    (tmp_path / "analysis.csv").write_text("\n".join(lines))
    df = load_table(spark, tmp_path, schemas.ANALYSIS)
    assert df.dtypes[1:] == [
        ("pittimeseconds", "double"),
        ("crew_no_", "bigint"),
        ("note", "string"),
    ]
    summary_df = (
        Report(df).summary_tables()["numeric"].select("column_name", "max_value")
    )
    assert summary_df.collect() == [
        ("race_points", 10),
        ("pittimeseconds", 22.5),
        ("crew_no_", 5),
    ]


def test_source_error_names_missing_table_or_column(spark, tmp_path):
    (tmp_path / "drivers.csv").write_text("forename,surname,code\nAna,Vel,VEL\n")
    with pytest.raises(SourceError, match="races is missing"):
        load_tables(spark, tmp_path, schemas.RACES)
    with pytest.raises(SourceError, match="drivers lacks .* driver_id"):
        load_table(spark, tmp_path, schemas.DRIVERS)


def test_rerun_overwrites_only_target_table(spark, table, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    sinks.write_csv(table("a int, b int", [(1, 1), (2, 2)]), tmp_path, "out")
    path = sinks.write_csv(table("a int, b int", []), tmp_path, "out")
    assert read_csv(spark, path).columns == ["a", "b"]
    assert read_csv(spark, path).isEmpty()
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_write_csv_refuses_to_overwrite_external_file(table, tmp_path):
    (tmp_path / "telemetry.csv").write_text("keep")
    with pytest.raises(FileExistsError):
        sinks.write_csv(table("a int", [1]), tmp_path, "telemetry")
    assert (tmp_path / "telemetry.csv").read_text() == "keep"


def test_overwrite_partition_leaves_other_partitions_unchanged(table, tmp_path):
    def overwrite_2024(df):
        return collect_row_counts(
            sinks.overwrite_partition(df, tmp_path, "t", "year", 2024)
        )

    schema = "year bigint, x int"
    stored_df = sinks.write_table(
        table(schema, [(2023, 1), (2024, 2)]), tmp_path, "t", partition_by="year"
    )
    mtimes_2023 = {
        path: path.stat().st_mtime_ns for path in tmp_path.glob("t.parquet/year=2023/*")
    }

    with pytest.raises(Exception, match="stopped"):
        overwrite_2024(stored_df.withColumn("x", F.raise_error("stopped").cast("int")))
    assert collect_row_counts(stored_df) == Counter([(2023, 1), (2024, 2)])
    assert overwrite_2024(table(schema, [(2024, 3), (2024, 4), (2023, 9)])) == Counter(
        [(2023, 1), (2024, 3), (2024, 4)]
    )
    assert overwrite_2024(table(schema, [])) == Counter([(2023, 1)])
    assert {
        path: path.stat().st_mtime_ns for path in tmp_path.glob("t.parquet/year=2023/*")
    } == mtimes_2023


def test_partitioned_write_runs_in_single_stage(spark, tmp_path):
    df = spark.range(400, numPartitions=2).selectExpr("id", "id % 20 AS year")
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", tmp_path.name)
    try:
        stored_df = sinks.write_table(df, tmp_path, "t", partition_by="year")
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert collect_row_counts(stored_df) == collect_row_counts(df)
    tracker = sc.statusTracker()
    assert [
        len(tracker.getJobInfo(job_id).stageIds)
        for job_id in tracker.getJobIdsForGroup(tmp_path.name)
    ] == [1]
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_publish_text_refuses_to_overwrite_existing_file(spark, tmp_path):
    path = str(tmp_path / "state.json")
    publish_text(spark, path, "é")
    with pytest.raises(FileExistsError):
        publish_text(spark, path, "other")
    assert read_text(spark, path) == "é"


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        path.startswith(checkpoint_uri)
        for path in scratch.materialize(spark.range(3)).inputFiles()
    )


def test_delete_scratch_dir_removes_only_current_run(spark, monkeypatch):
    other_run_df = scratch.materialize(spark.range(3))
    monkeypatch.setattr(scratch, "_RUN_FOLDER_NAME", "stintwise-second-run")
    monkeypatch.setattr(scratch, "_run_folders", set())
    scratch.materialize(spark.range(3))
    run_dir = Path(spark.conf.get("spark.checkpoint.dir"), "stintwise-second-run")

    assert run_dir.exists()
    scratch.delete_scratch_dir(spark)
    assert not run_dir.exists()
    assert other_run_df.count() == 3


def test_job_deletes_scratch_tables_not_referenced_by_result(spark):
    def exists_on_disk(df):
        return Path(urlparse(df.inputFiles()[0]).path).exists()

    input_df = scratch.materialize(spark.range(3))
    intermediate_dfs = []

    @scratch.frees_scratch
    def inner_job():
        intermediate_dfs.extend(
            map_concurrently(spark, scratch.materialize, [input_df, input_df])
        )
        return intermediate_dfs[0]

    @scratch.frees_scratch
    def outer_job():
        inner_job()
        assert list(map(exists_on_disk, intermediate_dfs)) == [True, False]
        return scratch.materialize(intermediate_dfs[0])

    assert outer_job().count() == 3
    assert list(map(exists_on_disk, [input_df, *intermediate_dfs])) == [
        True,
        False,
        False,
    ]


def test_job_keeps_scratch_tables_referenced_only_by_subqueries(spark):
    @scratch.frees_scratch
    def filter_with_nested_subqueries():
        limits_df, numbers_df = (
            scratch.materialize(spark.range(size)) for size in (6, 100)
        )
        below_limit_df = numbers_df.filter(
            numbers_df.id < limits_df.selectExpr("max(id)").scalar()
        )
        df = spark.range(10)
        return df.filter(df.id < below_limit_df.selectExpr("max(id)").scalar())

    assert filter_with_nested_subqueries().count() == 4


def test_release_ignores_non_scratch_tables(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "own"))
    scratch.release(external_df := spark.read.parquet(str(tmp_path / "own")))
    assert external_df.count() == 3


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(cluster_session)


def test_ensure_parallelism_repartitions_only_when_partitions_are_too_few(spark):
    parallelism = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(100, numPartitions=parallelism * 2)
    assert ensure_parallelism(partitioned_df) is partitioned_df
    assert (
        ensure_parallelism(spark.range(100, numPartitions=1)).rdd.getNumPartitions()
        == parallelism
    )
