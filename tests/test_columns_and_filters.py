import math
from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from stintwise.functions.headers import MERGE_ARTIFACT_PATTERN
from stintwise.functions.numbers import Range
from stintwise.operators import columns, filters
from stintwise.operators.reshape import melt, stack
from tests.helpers import get_physical_plan, collect_row_counts


def test_duplicate_columns_coalesce_left_to_right_and_move_last(table):
    df = table("x int, y int, z int", [(None, 1, 2), (3, 1, 4)]).toDF("a", "b", "a")
    coalesced_df = columns.coalesce_duplicate_columns(df)
    assert coalesced_df.columns == ["b", "a"]
    assert collect_row_counts(coalesced_df) == Counter([(1, 2), (1, 3)])
    assert collect_row_counts(
        columns.coalesce_duplicate_columns(df, largest=["a"])
    ) == Counter([(1, 2), (1, 4)])


def test_normalizes_headers_and_drops_merge_artifacts(table):
    raw_df = table("a int, b int, c int, d int, e int", []).toDF(
        " Tyre Compound", "4", "7_y", "4_z", "Air_Temp_C"
    )
    cleaned_df = columns.drop_matching_columns(
        columns.normalize_headers(raw_df), MERGE_ARTIFACT_PATTERN
    )
    assert cleaned_df.columns == ["tire_compound", "4_z", "air_temp_c"]
    assert columns.to_pascal_case_headers(cleaned_df).columns == [
        "TireCompound",
        "4Z",
        "AirTemp",
    ]


def test_missing_columns_are_skipped(table):
    df = table("a int, b string, `c.d` double", [(1, "x", 2.25)])
    assert columns.select_existing(df, ["c.d", "gone", "a"]).columns == ["c.d", "a"]
    assert columns.reorder_columns(df, first=["b", "gone"], last=["a"]).columns == [
        "b",
        "c.d",
        "a",
    ]
    assert columns.round_columns(df, {"gone": 1}).columns == df.columns
    assert columns.ensure_columns(df, {"a": F.lit(0), "e": F.col("a") + 1}).first() == (
        1,
        "x",
        2.25,
        2,
    )
    assert columns.columns_of_type(df, NumericType) == ["a", "c.d"]
    assert columns.columns_of_type(df, StringType) == ["b"]


def test_pushdown_barrier_prevents_inlining_expressions_into_filters(spark):
    df = columns.with_pushdown_barrier(
        spark.range(5), {"id": F.factorial("id"), "one": F.lit(1)}
    )
    filtered_df = df.filter(F.col("id").between(2, 6))
    assert collect_row_counts(filtered_df) == Counter([(2, 1), (6, 1)])
    assert get_physical_plan(filtered_df).count("factorial") == 1


def test_missing_markers_require_exact_match(table):
    df = table(
        "a string, b double",
        [("NA", math.nan), (" NA", math.inf), ("nan", 0.0), ("", None)],
    ).toDF("x y", "x y")
    nullified_df = filters.nullify_missing_markers(df)
    assert nullified_df.columns == ["x y", "x y"]
    assert collect_row_counts(nullified_df) == Counter(
        [(None, None), (" NA", None), ("nan", 0.0), (None, None)]
    )


def test_null_handling_in_range_and_sentinel_filters(table):
    df = table("seconds double", [0.0, 0.5, 1.0, 60.0, 60.1, None])
    bounds = {"seconds": Range(1, 60)}
    bounds_with_missing_col = bounds | {"absent": Range(0, 0)}
    assert collect_row_counts(filters.filter_range(df, bounds)) == Counter(
        [(1.0,), (60.0,)]
    )
    assert collect_row_counts(
        filters.drop_out_of_range_rows(df, bounds_with_missing_col)
    ) == Counter([(1.0,), (60.0,), (None,)])
    assert collect_row_counts(
        filters.nullify_out_of_range(df, bounds_with_missing_col)
    ) == Counter({(1.0,): 1, (60.0,): 1, (None,): 4})
    assert collect_row_counts(df) - collect_row_counts(
        filters.drop_sentinel_rows(df, ["seconds", "absent"])
    ) == Counter([(0.0,)])


def test_filter_equals_ci_ignores_case_but_not_whitespace(table):
    teams_df = table("ref string", ["Corvessa", "CORVESSA", " corvessa", None])
    assert filters.filter_equals_ci(teams_df, "ref", "corVessa").count() == 2


def test_melt_drops_nulls_and_keeps_zeros(table):
    wide_df = table("id int, a bigint, b bigint", [(1, 0, None), (2, 5, 6)])
    assert collect_row_counts(melt(wide_df, ["id"], ["a", "b"])) == Counter(
        [(1, "a", 0), (2, "a", 5), (2, "b", 6)]
    )


def test_stack_aligns_columns_by_name(table):
    stacked_df = stack(
        {"one": table("a int", [1]), "two": table("b int, a int", [(2, 3)])}, "part"
    )
    assert collect_row_counts(stacked_df) == Counter([("one", 1, None), ("two", 3, 2)])
