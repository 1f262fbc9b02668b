import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from stintwise.operators import statistics
from stintwise.operators.correlation import correlation_matrix
from stintwise.queries.reports import (
    CONTINUOUS_MEASUREMENTS,
    approx_season_quartiles,
    approx_team_coverage,
)
from tests.helpers import collect_row_counts, run_sql


def test_numeric_summary_ignores_null_and_non_finite_values(table, both_plans):
    rows = [
        (1, 5.0, None, "x"),
        (2, math.nan, None, "x"),
        (3, math.inf, None, "x"),
        (10, None, None, "x"),
    ]
    summary_df = statistics.numeric_summary(
        table("a bigint, `b c` double, d double, e string", rows)
    )
    assert summary_df.collect() == [
        ("a", 4, 4.0, 2.5, pytest.approx(4.0824829), 1.0, 10.0),
        ("b c", 1, 5.0, 5.0, None, 5.0, 5.0),
        ("d", 0, None, None, None, None, None),
    ]


def test_categorical_summary_includes_all_null_columns(table):
    df = table(
        "a string, b string, c int", [(a, None, 1) for a in ("b", "", "b", "", "B")]
    )
    assert collect_row_counts(statistics.categorical_summary(df)) == Counter(
        [("a", 5, 3, "", 2), ("b", 0, 0, None, 0)]
    )


def test_table_counts(table):
    rows = [(1, math.nan), (1, math.nan), (1, 2.0), (None, None), (None, None)]
    assert statistics.table_counts(table("k int, x double", rows), ["k"]).first() == (
        5,
        2,
        3,
        1,
    )
    assert statistics.table_counts(table("k int, x double", []), ["k"]).first() == (
        0,
        2,
        0,
        0,
    )


@pytest.mark.parametrize("fixed_labels", [True, False])
def test_labels_are_ranked_by_rounded_mean(table, fixed_labels):
    rows = [
        ("b", 1.004, 1),
        ("a", 1.0, 1),
        ("c", 0.0, 1),
        ("c", 4.0, 3),
        (None, 9.0, 1),
    ]
    df = table("label string, x double, w int", rows)
    ranked_df = statistics.ranked_group_mean(
        df, "label", "x", weight="w", fixed_labels=fixed_labels
    )
    assert collect_row_counts(ranked_df) == Counter(
        [("c", 4, 3.0, 1), ("a", 1, 1.0, 2), ("b", 1, 1.0, 3)]
    )


def test_histogram_bin_edges(table):
    def compute_bins(values):
        return sorted(
            statistics.histogram(table("x double", values), "x", bins=4).collect()
        )

    boundary_values = [0.0, 1 - 1e-12, 0.999, 4.0, math.nan, None]
    assert compute_bins(boundary_values) == [
        (1, 0, 1, 2),
        (2, 1, 2, 1),
        (3, 2, 3, 0),
        (4, 3, 4, 1),
    ]
    assert compute_bins([2.0, 2.0 + 1e-12]) == [(1, 2.0, 2.0, 2)]
    assert compute_bins([None]) == []


def test_box_plot_whiskers_end_at_extreme_values_within_iqr_fences(table, both_plans):
    df = table(
        "k string, x int", [*[("a", x) for x in (-50, 2, 3, 4, 7, None)], ("b", 5)]
    )
    expected = Counter(
        [("a", 5, 2.0, 3.0, 4.0, 2.0, 7.0, 1), ("b", 1, 5.0, 5.0, 5.0, 5.0, 5.0, 0)]
    )
    assert collect_row_counts(statistics.box_stats(df, "x", ["k"])) == expected


def test_category_shares_sum_to_one(table):
    df = table(
        "track string, stops int",
        [("a", 1), ("a", 1), ("a", 1), ("a", 2), ("b", 2), ("b", None)],
    )
    expected = Counter([("a", 1, 3, 0.75), ("a", 2, 1, 0.25), ("b", 2, 1, 1.0)])
    assert (
        collect_row_counts(statistics.category_distribution(df, "track", "stops"))
        == expected
    )


def test_correlations_use_pairwise_complete_observations(table, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
    rng = np.random.default_rng(2)
    base = rng.normal(size=600)
    missing_mask = np.arange(600) % 3 == 0
    data = {
        "base": base,
        "far_from_zero": 1e6 - base + rng.normal(size=600),
        "with_gaps": np.where(missing_mask, np.nan, base**3),
        "huge_in_gaps": np.where(missing_mask, 1e15, base + rng.normal(size=600)),
        "varies_only_in_gaps": np.where(missing_mask, base, 0.1),
        "constant": np.full(600, 0.1),
        "infinite": np.full(600, np.inf),
    }
    df = table(
        ", ".join(f"{name} double" for name in data), list(zip(*data.values()))
    ).repartition(3)

    rows = correlation_matrix(df, list(data)).collect()
    assert (
        len({(row.column_a, row.column_b) for row in rows})
        == len(rows)
        == len(data) ** 2
    )
    for a, b, n_pairs, pearson in rows:
        complete_mask = np.isfinite(data[a]) & np.isfinite(data[b])
        x = data[a][complete_mask]
        y = data[b][complete_mask]
        expected = (
            np.corrcoef(x, y)[0, 1] if len(set(x)) > 1 and len(set(y)) > 1 else None
        )
        assert (n_pairs, pearson) == (len(x), pytest.approx(expected, abs=1e-9)), (a, b)


def test_correlations_are_null_for_empty_dataframe(table):
    matrix_df = correlation_matrix(table("a int, b double", []), ["a", "b"])
    assert collect_row_counts(matrix_df) == Counter(
        (a, b, 0, None) for a in "ab" for b in "ab"
    )


def test_approx_quartiles_are_within_rank_error_bound(spark, folder):
    telemetry_pdf = run_sql(folder, "FROM telemetry").to_pandas()
    long_pdf = telemetry_pdf.melt("season", list(CONTINUOUS_MEASUREMENTS))
    groups = {
        (name, None if pd.isna(season) else season): np.sort(group["value"])
        for (name, season), group in long_pdf[np.isfinite(long_pdf["value"])].groupby(
            ["variable", "season"], dropna=False
        )
    }
    rows = approx_season_quartiles(spark, folder).collect()
    assert {(row.column_name, row.season): row.n_values for row in rows} == {
        key: len(v) for key, v in groups.items()
    }
    for row in rows:
        values = groups[row.column_name, row.season]
        for name, probability in statistics.QUARTILES.items():
            ranks = np.flatnonzero(values == row[name]) + 1
            assert (
                np.abs(ranks - probability * len(values)).min()
                <= 0.001 * len(values) + 1
            )


def test_approx_coverage_is_within_tolerance_of_exact_counts(spark, folder):
    exact_counts = run_sql(
        folder,
        """SELECT constructor_name, count(*), count(DISTINCT season || '|' || race_name), count(DISTINCT driver_name),
                  count(DISTINCT season || '|' || race_name || '|' || driver_name)
           FROM telemetry GROUP BY 1""",
    )
    expected = {
        team: counts
        for team, *counts in (row.values() for row in exact_counts.to_pylist())
    }
    actual = {
        team: counts for team, *counts in approx_team_coverage(spark, folder).collect()
    }
    assert actual.keys() == expected.keys()
    for team, (n_rows, *estimates) in actual.items():
        assert [n_rows, estimates] == [
            expected[team][0],
            pytest.approx(expected[team][1:], rel=0.05, abs=3),
        ]
