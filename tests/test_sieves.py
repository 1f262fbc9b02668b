from collections import Counter

import pytest

from stintwise.operators import sieves
from stintwise.operators.sizing import GROUP_LIMIT_SETTING
from tests.helpers import get_physical_plan, collect_row_counts


@pytest.mark.parametrize("n_words", [1, 1 << 20], ids=["full sieve", "roomy sieve"])
def test_removes_duplicates_without_shuffling_unique_rows(
    table, configure, monkeypatch, n_words
):
    configure(GROUP_LIMIT_SETTING, 10)
    monkeypatch.setattr(sieves, "_WORDS", n_words)
    # Spark's hash functions skip nulls, so these distinct rows have the same hash.
    colliding_rows = [("x", None), (None, "x")]
    rows = [
        *colliding_rows,
        *[(None, None)] * 3,
        *[(str(i % 400), "y") for i in range(500)],
    ]
    distinct_df = sieves.stored_distinct(table("a string, b string", rows))
    assert collect_row_counts(distinct_df) == Counter(set(rows))
    assert "hashpartitioning" not in get_physical_plan(distinct_df)


def test_join_prefilter_applies_only_to_large_tables_with_matching_key_types(
    spark, configure
):
    df = spark.range(1000)
    keys_df = spark.range(0, 1000, 100)
    assert sieves.prefilter_for_join(df, keys_df, ["id"]) is df
    configure(GROUP_LIMIT_SETTING, 10)
    assert collect_row_counts(
        sieves.prefilter_for_join(df.union(df), keys_df.union(keys_df), ["id"])
    ) == collect_row_counts(keys_df.union(keys_df))
    assert (
        sieves.prefilter_for_join(df, keys_df.selectExpr("int(id) AS id"), ["id"]) is df
    )
