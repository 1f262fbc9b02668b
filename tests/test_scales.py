import numpy as np
import pytest
from pyspark.sql import functions as F

from stintwise.functions.aggregates import deterministic_mean
from stintwise.models.features import fit_scales


def test_fit_scales_scans_input_once(spark, table, both_plans):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = table(
        "x double, empty double",
        [1.0, 1.0, 2.0, 4.0, 9.0, 9.0, None, float("nan"), float("inf")],
    )
    (scale,) = fit_scales(df.mapInArrow(count_rows, df.schema), ["empty", "x"])

    imputed_values = [1, 1, 2, 4, 9, 9, 3, 3, 3]
    assert (scale.column, scale.fill) == ("x", 3)
    assert (scale.mean, scale.deviation) == pytest.approx(
        (np.mean(imputed_values), np.std(imputed_values)), rel=1e-12
    )
    assert rows_read.value == 9


def test_count_weighted_mean_is_bit_identical_to_row_level_mean(spark):
    df = spark.range(1000).selectExpr("nullif(id * id % 11, 3) / 11D AS x")
    counts_df = df.groupBy("x").agg(F.count("*").alias("n"))
    assert (
        counts_df.agg(deterministic_mean("x", 18, weight="n")).first()[0]
        == df.agg(deterministic_mean("x", 18)).first()[0]
    )
