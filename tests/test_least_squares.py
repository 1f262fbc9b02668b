import numpy as np
import pytest
from pyspark.sql import functions as F

from stintwise.models import least_squares
from stintwise.models.estimators import TrainingSet, fit_linear
from tests.helpers import count_jobs


def reference_min_squared_error(arrow_table):
    """Return the minimum sum of squared errors. Demeaning by crew leaves a few columns with the same residuals."""
    columns = np.column_stack(
        [
            arrow_table["y"],
            arrow_table["x"],
            *[np.equal(arrow_table["tyre"], tyre) for tyre in "012"],
        ]
    )
    _, crew_indices, crew_sizes = np.unique(
        arrow_table["crew"], return_inverse=True, return_counts=True
    )
    demeaned = (
        columns
        - np.column_stack(
            [np.bincount(crew_indices, column) / crew_sizes for column in columns.T]
        )[crew_indices]
    )
    coefficients, *_ = np.linalg.lstsq(demeaned[:, 1:], demeaned[:, 0])
    return np.square(demeaned[:, 0] - demeaned[:, 1:] @ coefficients).sum()


@pytest.mark.parametrize("n_crews", [4000, 4200])
def test_single_pass_fit_minimizes_squared_error_for_any_feature_count(spark, n_crews):
    df = spark.range(20_000).selectExpr(
        "id",
        f"string(id % {n_crews}) AS crew",
        "string(pmod(hash(id), 3)) AS tyre",
        "hash(id, 1) / 1e9 AS x",
    )
    df = df.selectExpr(
        "*",
        "2 * x AS twice_x",
        "1e6 + 3 * x + int(crew) % 11 + int(tyre) + hash(id, 2) / 1e9 AS y",
    )
    training_set = TrainingSet.build(df, "id", "y", ["x", "twice_x"], ["crew", "tyre"])
    with count_jobs(spark) as jobs:
        model = fit_linear(training_set)
    squared_error, bias = (
        model.predict(df)
        .selectExpr("sum(pow(y - prediction, 2))", "avg(y - prediction)")
        .first()
    )

    assert len(jobs) <= 3
    assert squared_error == pytest.approx(
        reference_min_squared_error(df.toArrow()), rel=1e-9
    )
    assert bias == pytest.approx(0, abs=1e-8)


def test_conjugate_gradient_raises_when_not_converged(monkeypatch):
    hilbert = 1 / (np.add.outer(np.arange(12), np.arange(12)) + 1)
    assert np.allclose(
        least_squares.solve_conjugate_gradient(
            (hilbert + np.eye(12)).dot, hilbert.sum(axis=0) + 1
        ),
        1,
    )
    monkeypatch.setattr(least_squares, "_STEPS_PER_FEATURE", 1)
    with pytest.raises(ArithmeticError, match="not converged"):
        least_squares.solve_conjugate_gradient(hilbert.dot, np.arange(12.0))


def test_products_are_preaggregated_per_partition_for_few_features(spark):
    entries_expr = "slice(array(struct(0, id / 4), struct(1 + int(id % 3), 1D), struct(4, -2D)), 1, int(id % 4))"
    df = spark.range(1000, numPartitions=2).select(
        F.expr(entries_expr)
        .cast("array<struct<position: int, value: double>>")
        .alias("entries")
    )
    partition_products_df = least_squares._products_by_partition(df, 5)
    sums_by_partition, sums_by_row = (
        sorted(products_df.groupBy("i", "j").sum("product").collect())
        for products_df in (partition_products_df, least_squares._products_by_row(df))
    )
    assert sums_by_partition == sums_by_row
    assert partition_products_df.count() == 2 * len(sums_by_partition)
