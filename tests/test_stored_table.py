from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from stintwise.jobs.stops import get_or_create_current_stops_table, run_corrections
from stintwise.sources import stored
from stintwise.sources.schemas import PIT_STOPS
from stintwise.sources.stored import Layout, StoredTable
from stintwise.sources.upserts import UpsertTable
from tests.helpers import collect_row_counts

SCHEMA = "k bigint, n bigint"


def add_up(rows):
    return rows.groupBy("k").agg(F.sum("n").alias("n"))


@pytest.fixture
def totals(spark, tmp_path):
    return StoredTable.open_or_create(
        spark, str(tmp_path), SCHEMA, Layout.by_ids("k", 10)
    )


def test_merge_rewrites_only_affected_partitions(spark, table, totals, tmp_path):
    totals.merge(table(SCHEMA, [(1, 1), (11, 1), (None, 1)]), add_up)
    snapshot_df = totals.read()
    totals.merge(table(SCHEMA, [(11, 5), (12, 1)]), add_up)

    assert collect_row_counts(StoredTable(spark, str(tmp_path)).read()) == Counter(
        [(1, 1), (11, 6), (12, 1), (None, 1)]
    )
    assert collect_row_counts(snapshot_df) == Counter([(1, 1), (11, 1), (None, 1)])
    assert [
        "part=0" in path
        for path in set(snapshot_df.inputFiles()) & set(totals.read().inputFiles())
    ] == [True]
    assert [path.endswith("part=1") for path in totals.unused_folders()] == [True]
    assert collect_row_counts(
        totals.read_near(table(SCHEMA, [(10, 0), (19, 0)]))
    ) == Counter([(11, 6), (12, 1)])
    assert collect_row_counts(
        totals.read_near(table(SCHEMA, [(12, 0), (19, 0)]))
    ) == Counter([(12, 1)])
    assert collect_row_counts(totals.read_near(table(SCHEMA, [(None, 0)]))) == Counter(
        [(None, 1)]
    )


def test_distant_keys_map_to_different_partitions(table, totals):
    totals.merge(table(SCHEMA, [(1, 1)]), add_up)
    totals.merge(
        table(SCHEMA, [(1 + 10 * 2**exponent, 1) for exponent in (10, 12, 40)]), add_up
    )
    assert totals.unused_folders() == []


def test_writes_are_idempotent_per_batch_id(table, totals):
    for _ in range(2):
        totals.merge(table(SCHEMA, [(1, 1)]), add_up, batch_id=0)
        totals.append(table(SCHEMA, [(2, 1)]), batch_id=1)
    assert collect_row_counts(totals.read()) == Counter([(1, 1), (2, 1)])


def test_failure_before_manifest_commit_leaves_table_unchanged(
    table, totals, monkeypatch
):
    def fail_publish(*_):
        raise InterruptedError

    totals.append(table(SCHEMA, [(1, 1)]))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(stored, "publish_text", fail_publish)
        totals.merge(table(SCHEMA, [(1, 5)]), add_up, batch_id=0)
    assert totals.read().collect() == [(1, 1)]
    totals.merge(table(SCHEMA, [(1, 5)]), add_up, batch_id=0)
    assert totals.read().collect() == [(1, 6)]


@pytest.mark.parametrize("layout", [Layout.by_ids("k", 10), None], ids=["keyed", "log"])
def test_repeated_appends_trigger_compaction(
    spark, table, tmp_path, monkeypatch, layout
):
    monkeypatch.setattr(stored, "_MAX_FOLDERS_PER_PARTITION", 2)
    stored_table = StoredTable.open_or_create(spark, str(tmp_path), SCHEMA, layout)
    for i in range(5):
        stored_table.append(table(SCHEMA, [(1, i)]))
    assert collect_row_counts(stored_table.read()) == Counter((1, i) for i in range(5))
    assert (
        len({path.rsplit("/", 1)[0] for path in stored_table.read().inputFiles()}) <= 3
    )
    assert len(stored_table.unused_folders()) == 4


def test_opening_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path))


def test_stale_record_never_overwrites_correction(spark, table, tmp_path):
    earlier_ts = datetime(2024, 5, 1)
    later_ts = datetime(2024, 5, 2)
    original = (1, 7, 1, 20, "14:00:00", "23.1")
    corrected = (1, 7, 1, None, None, "22.9")
    tied_lower = (2, 7, 1, None, None, "30")
    tied_higher = (2, 7, 1, 9, None, "20")
    null_stop_no = (1, 7, None, 5, None, None)
    batches = [
        [(*corrected, later_ts), (*tied_higher, earlier_ts), (*null_stop_no, later_ts)],
        [(*original, earlier_ts), (*tied_lower, earlier_ts), (*corrected, later_ts)],
    ]
    for name, ordered_batches in (("forwards", batches), ("backwards", batches[::-1])):
        current_stops = get_or_create_current_stops_table(spark, str(tmp_path / name))
        for batch in ordered_batches:
            run_corrections(table(PIT_STOPS.schema, batch), current_stops)
        assert collect_row_counts(current_stops.read()) == Counter(
            [(*corrected, later_ts), (*tied_higher, earlier_ts)]
        )


def test_upsert_table_compacts_superseded_versions(spark, tmp_path, configure):
    configure("spark.sql.shuffle.partitions", 1)
    stints = UpsertTable(
        spark,
        str(tmp_path / "t"),
        "season bigint, id bigint, v bigint",
        ["season", "id"],
        ["v"],
    )
    stints.upsert(
        spark.range(200).selectExpr("2023 + id % 2 AS season", "id", "0L AS v"), 0
    )
    untouched_files = [
        path for path in stints.versions.read().inputFiles() if "part=2023" in path
    ]
    version_counts = []
    for batch_id in (1, 2, 2, 3, 4, 5, 6):
        stints.upsert(
            spark.range(1, 20, 2).selectExpr(
                "2024L AS season", "id", f"{batch_id % 6}L AS v"
            ),
            batch_id,
        )
        version_counts.append(stints.versions.read().count())
        assert collect_row_counts(stints.read().select("v")) == {
            (0,): 190,
            (min(batch_id, 5),): 10,
        }
    assert version_counts == [210, 220, 220, 200, 210, 220, 200]
    assert set(untouched_files) < set(stints.versions.read().inputFiles())


def test_late_arriving_rows_do_not_widen_scan_range(spark, tmp_path, monkeypatch):
    daily_df = spark.range(100).selectExpr(
        "id", "timestamp_ntz '2024-01-01 12:00' + make_dt_interval(int(id)) AS at"
    )
    history = StoredTable.open_or_create(
        spark, str(tmp_path), "id bigint, at timestamp_ntz", Layout.by_days("at", 32)
    )
    history.append(daily_df)
    batch_df = daily_df.filter("id IN (55, 58, 97, 98, 99)")
    assert collect_row_counts(history.read_near(batch_df)) == collect_row_counts(
        batch_df
    )
    monkeypatch.setattr(stored, "_MAX_RANGES", 2)
    assert history.read_near(batch_df).count() == 7
