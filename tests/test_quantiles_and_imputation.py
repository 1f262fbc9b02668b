import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from stintwise.operators.imputation import impute_group_median, impute_mode
from stintwise.operators.quantiles import exact_quantiles
from tests.helpers import collect_row_counts

PROBABILITIES = (0.0, 0.1, 0.25, 0.5, 0.75, 1.0)


@pytest.mark.parametrize("keys", [["team"], []])
def test_exact_quantiles_match_numpy(table, both_plans, keys):
    rng = np.random.default_rng(1)
    groups = {
        "spread": rng.normal(size=500).tolist(),
        "tied": [*rng.integers(0, 3, 200).astype(float).tolist(), 1e300, None],
        "pair": [1.0, 2.0],
        "constant": [0.1] * 7,
        "empty": [None] * 5,
        None: [1.0, 2.0, 3.0, 10.0],
    }
    df = table(
        "team string, x double",
        [(team, x) for team, values in groups.items() for x in values],
    )
    quantile_specs = {
        f"q{index}": ("x", p) for index, p in enumerate(PROBABILITIES)
    } | {"mirrored": ("y", 0.5)}
    result_df = exact_quantiles(
        df.withColumn("y", -F.col("x")).repartition(3),
        keys,
        quantile_specs,
        [F.count("*").alias("n")],
    )

    assert result_df.columns == [*keys, *quantile_specs, "n"]
    rows = result_df.collect()
    assert len(rows) == (len(groups) if keys else 1)
    for row in rows:
        group_values = groups[row.team] if keys else sum(groups.values(), [])
        values = [x for x in group_values if x is not None]
        expected = [None] * len(quantile_specs)
        if values:
            expected = pytest.approx(
                [*np.quantile(values, PROBABILITIES), -np.median(values)], rel=1e-12
            )
        assert [row[name] for name in quantile_specs] == expected
        assert row.n == len(group_values)


def test_global_median_includes_group_imputed_values(table, both_plans):
    df = table(
        "season string, x bigint",
        [("A", 1), ("A", None), ("A", None), ("B", 10), ("B", 20), ("C", None)],
    )
    expected = Counter({("A", 1.0): 3, ("B", 10.0): 1, ("B", 20.0): 1, ("C", 1.0): 1})
    assert collect_row_counts(impute_group_median(df, ["x"], by=["season"])) == expected


def test_median_imputation_preserves_integer_types(table):
    imputed_df = impute_group_median(
        table("x bigint, full bigint", [(2, 2**60 + 1), (3, 1), (None, 1)]),
        ["x", "full"],
    )
    assert imputed_df.dtypes == [("x", "bigint"), ("full", "bigint")]
    assert collect_row_counts(imputed_df) == Counter([(2, 2**60 + 1), (3, 1), (2, 1)])


def test_null_group_key_keeps_existing_values_and_imputes_global_median(table):
    rows = [
        ("A", 1.0, None),
        ("A", math.nan, None),
        (None, 100.0, None),
        (None, math.inf, None),
    ]
    imputed_df = impute_group_median(
        table("season string, x double, y double", rows), ["x", "y"], by=["season"]
    )
    assert collect_row_counts(imputed_df) == Counter(
        [("A", 1.0, None), ("A", 1.0, None), (None, 100.0, None), (None, 1.0, None)]
    )


def test_imputation_is_isolated_per_scope(table):
    rows = [
        ("red", 1, 2.0, "b"),
        ("red", 2, None, None),
        ("blue", 2, 9.0, "c"),
        ("green", 2, None, None),
    ]
    df = table("team string, season int, x double, tyre string", rows)
    imputed_df = impute_mode(
        impute_group_median(df, ["x"], ["season"], scope=["team"]),
        ["tyre"],
        scope=["team"],
    )
    assert collect_row_counts(imputed_df) == Counter(
        [rows[0], ("red", 2, 2.0, "b"), rows[2], rows[3]]
    )


def test_mode_imputation_breaks_ties_by_smallest_value(table):
    df = table(
        "tyre string, blank string",
        [(tyre, None) for tyre in ["b", "a", "b", "a", "B", None]],
    )
    assert collect_row_counts(impute_mode(df, ["tyre", "blank"])) == Counter(
        {("a", None): 3, ("b", None): 2, ("B", None): 1}
    )


def test_imputation_handles_empty_dataframe(table):
    empty_df = table("season int, x double, tyre string", [])
    assert impute_mode(
        impute_group_median(empty_df, ["x"], ["season"]), ["tyre"]
    ).isEmpty()
