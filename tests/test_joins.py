import itertools
from collections import Counter

from pyspark.sql import functions as F

from stintwise.operators import joins, pairs
from tests.helpers import collect_row_counts


def test_null_safe_join_matches_null_keys(table):
    df = table("k string", ["a", None, "z"])
    lookup_df = table("k string, n int", [("a", 1), (None, 2)])
    assert collect_row_counts(joins.join_null_safe(df, lookup_df, ["k"])) == Counter(
        [("a", 1), (None, 2), ("z", None)]
    )


def test_null_safe_join_without_keys_adds_constant_columns(table):
    df = table("k string", ["a", "b"])
    assert collect_row_counts(
        joins.join_null_safe(df, table("n bigint", [7]), [])
    ) == Counter([("a", 7), ("b", 7)])
    assert joins.join_null_safe(df, table("n bigint", []), []).dtypes == [
        ("k", "string"),
        ("n", "bigint"),
    ]


def test_enrich_left_joins_all_matching_detail_rows(table, both_plans):
    stops = [("hot", 1), ("hot", 2), ("hot", 2), ("cold", 1), ("alone", 1), (None, 1)]
    stints = [
        *[("hot", i % 4) for i in range(25)],
        ("cold", 9),
        ("unused", 9),
        *[(None, 9)] * 5,
    ]
    enriched_df = joins.enrich(
        table("k string, lap int", stops), table("k string, LAP int", stints), ["k"]
    )

    expected = Counter(
        (key, lap, detail_lap)
        for key, lap in stops
        for detail_key, detail_lap in stints
        if key and key == detail_key
    )
    assert enriched_df.columns == ["k", "lap", "LAP_detail"]
    assert collect_row_counts(enriched_df) == expected + Counter(
        [("alone", 1, None), (None, 1, None)]
    )


def test_dimension_filters_and_lookups_do_not_duplicate_fact_rows(table):
    facts_df = table("race int, team int", [(1, 10), (1, 11), (2, 10)])
    assert (
        joins.filter_by_dimension(facts_df, table("team int", [10, 10]), "team").count()
        == 2
    )
    lookups = [
        (table("race int, track int", [(1, 5)]), "race"),
        (table("track int, name string", [(5, "x")]), "track"),
    ]
    enriched_df = joins.lookup_dimensions(facts_df, lookups).select(
        "race", "team", "name"
    )
    assert collect_row_counts(enriched_df) == Counter(
        [(1, 10, "x"), (1, 11, "x"), (2, 10, None)]
    )


def test_unique_lookup_nullifies_conflicting_values(table):
    grid_df = table(
        "k string, grid int",
        [("a", 0), ("a", 0), ("a", None), ("b", 1), ("b", 2), ("c", None), (None, 3)],
    )
    assert collect_row_counts(
        joins.build_unique_lookup(grid_df, ["k"], "grid", "n")
    ) == Counter([("a", 0, 1), ("b", None, 2)])


def test_prune_to_key_range_keeps_rows_between_min_and_max_key(spark, table):
    assert (
        joins.prune_to_key_range(
            spark.range(10), table("id bigint", [6, 3]), "id"
        ).count()
        == 4
    )
    assert joins.prune_to_key_range(
        spark.range(10), table("id bigint", []), "id"
    ).isEmpty()


def test_pair_within_group_matches_brute_force(table, both_plans, monkeypatch):
    monkeypatch.setattr(pairs, "_PARTNERS_PER_PIECE", 3)
    cars = [("big", i % 4, 100 - i) for i in range(14)]
    cars += [
        ("two", 2, 1),
        ("two", 1, 2),
        ("twice", 5, 3),
        ("twice", 5, 4),
        ("lone", 1, 5),
    ]
    pairs_df = pairs.pair_within_group(
        table("team string, driver int, id int", cars), ["team"], "driver", "id"
    )

    ordered_pairs = itertools.combinations(sorted(cars, key=lambda car: car[2]), 2)
    expected = Counter(
        (a[0], a[2], b[2]) for a, b in ordered_pairs if a[0] == b[0] and a[1] != b[1]
    )
    assert collect_row_counts(pairs_df.select("team", "a.id", "b.id")) == expected


def test_pair_within_group_avoids_self_comparisons_for_skewed_member(spark):
    cars_df = spark.range(200_000).select(
        "id", F.lit(1).alias("team"), (F.col("id") == 7).alias("driver")
    )
    assert pairs.pair_within_group(cars_df, ["team"], "driver", "id").count() == 199_999
