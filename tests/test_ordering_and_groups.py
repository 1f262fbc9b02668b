import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stintwise.functions.aggregates import deterministic_mean
from stintwise.operators import groups, ordering
from stintwise.operators.reshape import pivot_first
from tests.helpers import get_physical_plan, collect_row_counts


def test_global_row_numbers_are_contiguous_across_partitions(table, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [(random.Random(i).choice(["a", "B", "é", None]), i % 5) for i in range(400)]
    df = table("name string, lap int", rows).repartition(5)
    numbered_rows = ordering.with_global_row_number(
        df, ordering.sort_order(["name", "lap"], descending=["lap"])
    ).collect()

    expected = sorted(rows, key=lambda row: (row[0] is None, row[0], -row[1]))
    assert numbered_rows == [
        (row_number, *row) for row_number, row in enumerate(expected, 1)
    ]


def test_sort_spreads_duplicate_rows_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    duplicates_df = spark.range(8000, numPartitions=8).select(
        (F.col("id") * 0).alias("same")
    )
    partition_sizes_df = (
        ordering.sort_rows(duplicates_df, ["same"])
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert partition_sizes_df.agg(F.max("count")).first()[0] <= 2000


def test_running_totals_restart_in_each_group(table, both_plans):
    group_sizes = {"hot": 300, "small": 2, None: 40}
    rows = [
        (key, position, position % 7)
        for key, size in group_sizes.items()
        for position in range(size)
    ]
    df = table("k string, position int, amount int", rows).repartition(4)
    totals_df = ordering.with_running_totals(
        df, ["k"], [F.desc("position")], {"total": "amount", "rank": F.lit(1)}
    )

    expected = Counter()
    for key in group_sizes:
        group_rows = [row for row in reversed(rows) if row[0] == key]
        running_totals = itertools.accumulate(row[2] for row in group_rows)
        expected.update(
            (*row, total, rank)
            for rank, (row, total) in enumerate(zip(group_rows, running_totals), 1)
        )
    assert collect_row_counts(totals_df) == expected


def test_duplicate_rows_get_consecutive_row_numbers(table, both_plans):
    duplicates_df = table("k int, lap int", [(1, 5)] * 50).repartition(4)
    assert sorted(
        row.n
        for row in ordering.ordinal_rank(duplicates_df, ["k"], ["lap"], "n").collect()
    ) == list(range(1, 51))


def test_top_k_applies_partial_limit_before_shuffle(spark):
    laps_df = spark.range(100, numPartitions=4).select(
        "id", (F.col("id") % 2).alias("k")
    )
    top_k_df = ordering.top_k_per_group(laps_df, ["k"], [F.desc("id")], 2)
    assert ", 2, Partial" in get_physical_plan(top_k_df)
    assert collect_row_counts(top_k_df) == Counter(
        [(98, 0, 1), (96, 0, 2), (99, 1, 1), (97, 1, 2)]
    )


def test_first_and_last_per_key_select_entire_rows(table):
    df = table(
        "k string, at int, tyre string",
        [("a", 1, None), ("a", 1, "S"), ("a", 2, None), (None, None, "H")],
    )
    first_df = ordering.first_per_key(df, ["k"], ["at", "tyre"], "n")
    assert collect_row_counts(first_df) == Counter(
        [("a", 1, "S", 3), (None, None, "H", 1)]
    )
    assert collect_row_counts(
        ordering.last_per_key(df, ["k"], ["at", "tyre"])
    ) == Counter([("a", 2, None), (None, None, "H")])


def test_best_per_group_breaks_ties_by_smallest_id(table):
    df = table(
        "k int, points double, id int",
        [(1, 25.0, 9), (1, 25.0, 4), (1, None, 1), (1, 3.0, 2)],
    )
    assert ordering.best_per_group(df, ["k"], "points", ["id"]).collect() == [
        (1, 25.0, 4)
    ]


def test_nth_smallest_with_and_without_distinct(table):
    laps_df = table("k int, lap int", [(1, 15), (1, 15), (1, 35), (1, None), (2, 9)])
    assert groups.nth_smallest(laps_df, ["k"], "lap", 2, "second").collect() == [
        (1, 15)
    ]
    assert groups.nth_smallest(
        laps_df, ["k"], "lap", 2, "second", distinct=True
    ).collect() == [(1, 35)]


def test_first_last_and_pivot_aggregations(table):
    rows = [(1, 1, "Soft", 12), (1, 1, "Wet", 1), (1, 2, "Hard", 30), (1, 4, "Wet", 5)]
    rows += [(1, 5, None, 2), (1, None, "A", 2)]
    first_tyre, last_tyre = groups.first_last("tyre", "stint")
    pivot_aggs = pivot_first(
        "stint", [1, 2, 3], ["tyre"], {"tyre{}": "tyre", "laps{}": "laps"}
    )
    stints_df = table("k int, stint int, tyre string, laps int", rows)
    result = groups.aggregate(
        stints_df, ["k"], {"opening": first_tyre, "last": last_tyre, **pivot_aggs}
    ).first()
    assert result == (1, "Soft", "Wet", "Soft", "Hard", None, 12, 30, None)


def test_group_stats_are_null_for_null_keys(table):
    stats_df = groups.group_stats(
        table("k int, x int", [(1, 2), (1, 4), (None, 9)]), ["k"], {"mean": F.avg("x")}
    )
    assert collect_row_counts(stats_df) == Counter(
        [(1, 2, 3.0), (1, 4, 3.0), (None, 9, None)]
    )


def test_deviation_from_group_median_and_mean(table):
    stops_df = table(
        "race int, driver string, seconds double",
        [(1, "A", 20.0), (1, "A", 22.0), (1, "B", 30.0)],
    )
    deviations_df = groups.deviation_from_median(
        stops_df, ["race"], "seconds", "median", "loss"
    )
    assert sorted(row.loss for row in deviations_df.collect()) == [-2, 0, 8]
    gaps_df = groups.subgroup_mean_gap(stops_df, ["race"], ["driver"], "seconds")
    assert collect_row_counts(gaps_df) == Counter(
        [(1, "A", 2, 21.0, 24.0, -3.0), (1, "B", 1, 30.0, 24.0, 6.0)]
    )


def test_deterministic_mean_is_bit_identical_across_partition_counts(table):
    values = [random.Random(seed).uniform(1, 60) for seed in range(1000)]
    df = table("x double", values)
    means = {
        df.repartition(n_partitions).agg(deterministic_mean("x")).first()[0]
        for n_partitions in (1, 3, 7)
    }
    assert list(means) == [pytest.approx(sum(values) / len(values), abs=1e-11)]
