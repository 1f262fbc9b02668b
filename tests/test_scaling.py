"""Test plan properties required at cluster scale: pruned scans, no Cartesian products, and skew handling."""

import pytest
from pyspark.sql import functions as F

from stintwise.jobs import merge
from stintwise.jobs.linking import NAME_KEY
from stintwise.operators import joins
from stintwise.operators.groups import deviation_from_median, group_stats
from stintwise.operators.joins import enrich
from stintwise.operators.ordering import ordinal_rank
from stintwise.operators.sizing import GROUP_LIMIT_SETTING
from stintwise.queries.catalog import QUERIES
from stintwise.sources import schemas
from stintwise.sources.scratch import materialize
from stintwise.sources.tables import load_race_sources
from tests.helpers import get_physical_plan, collect_row_counts

N_ROWS = 60_000


@pytest.fixture
def like_a_cluster(configure):
    """Simulate a cluster workload by disabling broadcast joins and scaling thresholds down to the test data."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.shuffle.partitions", 32)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    configure(GROUP_LIMIT_SETTING, 1000)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which one hot key accounts for a third of the rows."""
    return spark.range(N_ROWS, numPartitions=16).selectExpr(
        "IF(id % 3 = 0, -1, id DIV 9) AS k", "hash(id) / 7 AS x"
    )


SPLITTING_OPERATORS = {
    "group_stats": lambda df: group_stats(df, ["k"], {"mean": F.avg("x")}),
    "deviation_from_median": lambda df: deviation_from_median(
        df, ["k"], "x", "median", "loss"
    ),
    "ordinal_rank": lambda df: ordinal_rank(df, ["k"], ["x"], "rank"),
    "ordinal_rank_of_copies": lambda df: ordinal_rank(
        df.select("k"), ["k"], ["k"], "rank"
    ),
    "enrich": lambda df: enrich(df.select("k").distinct(), df, ["k"]),
    "enrich_with_copies": lambda df: enrich(
        df.select("k").distinct(), df.withColumn("x", F.col("k")), ["k"]
    ),
}


@pytest.mark.parametrize("name", SPLITTING_OPERATORS)
def test_hot_key_is_split_across_partitions(like_a_cluster, skewed, name):
    partition_ids = (
        SPLITTING_OPERATORS[name](skewed)
        .withColumn("task", F.spark_partition_id())
        .toArrow()["task"]
    )
    assert len(partition_ids) == N_ROWS
    assert max(partition_ids.value_counts().field("counts").to_pylist()) < N_ROWS / 5


@pytest.mark.parametrize("value", ["id", "0"], ids=["different rows", "exact copies"])
def test_join_key_skewed_on_both_sides_is_split(spark, configure, value):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    df = spark.range(4000, numPartitions=1).selectExpr(
        "IF(id < 2000, -1, id) AS k", f"{value} AS x"
    )
    partition_sizes = (
        enrich(df, df, ["k"])
        .groupBy(F.spark_partition_id())
        .count()
        .toArrow()["count"]
        .to_pylist()
    )
    assert sum(partition_sizes) == 2000 * 2000 + 2000
    assert max(partition_sizes) < sum(partition_sizes) / 5


@pytest.mark.parametrize(
    "driver_id", [7, 99], ids=["with telemetry", "without a name to find telemetry by"]
)
def test_merge_splits_drive_skewed_in_both_results_and_pit_stops(
    spark, table, configure, driver_id
):
    configure("spark.sql.files.minPartitionNum", 32)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    source_data = [
        (schemas.CONSTRUCTORS, [(1, "corvessa")]),
        (schemas.CIRCUITS, [(1, "Monza")]),
        (schemas.STATUSES, [(1, "Finished")]),
        (schemas.DRIVERS, [(7, "Ana", "Vel")]),
        (schemas.RACES, [(1, 2021, "A", 1), (2, 2021, "B", 1)]),
        (
            schemas.RACE_RESULTS,
            [
                (result_id, 1 + result_id // 1000, driver_id, 1, 1)
                for result_id in range(1001)
            ],
        ),
        (
            schemas.PIT_STOPS,
            [(1 + lap // 1000, driver_id, 1, lap) for lap in range(1001)],
        ),
        (schemas.TELEMETRY, [(2021, "A", "Ana Vel")]),
    ]
    merged_df = merge.merge_sources(
        {
            table_def.name: table(table_def.schema, rows)
            for table_def, rows in source_data
        }
    )
    partition_sizes = (
        merged_df.groupBy(F.spark_partition_id()).count().toArrow()["count"].to_pylist()
    )
    assert sum(partition_sizes) == 1000 * 1000 + 1
    assert max(partition_sizes) < sum(partition_sizes) / 5


def test_merge_prunes_scans_and_materializes_only_team_rows(
    spark, folder, configure, monkeypatch
):
    def materialize_spy(df):
        captured_dfs.append(df)
        return materialize(df)

    captured_dfs = []
    monkeypatch.setattr(merge, "materialize", materialize_spy)
    monkeypatch.setattr(joins, "materialize", materialize_spy)
    configure("spark.sql.maxMetadataStringLength", 2000)
    merge.merge_sources(load_race_sources(spark, folder))
    stops_df, stints_df = captured_dfs
    assert "GreaterThanOrEqual(race_year,2018)" in get_physical_plan(stops_df)
    assert "LessThanOrEqual(season,2024)" in get_physical_plan(stints_df)
    assert "time_of_race" not in get_physical_plan(stints_df)
    assert set(collect_row_counts(stints_df.select(*NAME_KEY))) <= set(
        collect_row_counts(stops_df.select(*NAME_KEY))
    )


@pytest.mark.parametrize(
    "name",
    [
        "standardize_stop_records",
        "telemetry_match_coverage",
        "stops_matched_to_stints",
        "teammate_pairs",
        "source_table_counts",
        "normalize_file_headers",
        "fastest_stops_per_team",
        "candidate_plans",
        "roc_curve",
    ],
)
def test_plans_have_no_cross_joins_or_python_udfs(spark, folder, name):
    plan = get_physical_plan(QUERIES[name](spark, folder))
    assert [
        node for node in ("Cartesian", "NestedLoop", "EvalPython") if node in plan
    ] == []
