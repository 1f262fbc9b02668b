"""Pearson correlation for all column pairs, using pairwise-complete observations.

MLlib's ``Correlation`` does not handle missing values, and one SQL aggregate per pair is ten times slower than the
matrix products used here. Each task reduces its partition to the moments of every pair, which Spark then merges.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintwise.functions.common import nested_literal, quoted
from stintwise.functions.numbers import clamp
from stintwise.session import create_literal_df

_PAIR_MOMENT_TYPES = {
    "i": "bigint",
    "j": "bigint",
    "n": "double",
    "mean_x": "double",
    "mean_y": "double",
    "squares_x": "double",
    "squares_y": "double",
    "products": "double",
}

# Guard against catastrophic cancellation: recompute a centered sum of squares below this fraction of the raw sum.
_CANCELLATION_THRESHOLD = 1e-4

# Partition mean minus the global mean. Each pair has one row per input partition, which bounds the window size.
_MEAN_DELTA_SQL = """mean_{0} - try_divide(sum(n * mean_{0}) OVER (PARTITION BY i, j), sum(n) OVER (PARTITION BY i, j))
    AS step_{0}"""
# Square root of the merged sum of squares; null if the values are constant within and across partitions.
_SPREAD_SQL = """CASE WHEN max(squares_{0}) > 0 OR min(mean_{0}) FILTER (WHERE n > 0) < max(mean_{0}) FILTER (WHERE n > 0)
    THEN sqrt(sum(squares_{0} + n * step_{0} * step_{0})) END AS spread_{0}"""

Batches = Iterator[pa.RecordBatch]


def _make_partition_moments_fn(n_columns: int) -> Callable[[Batches], Batches]:
    """Build a self-contained ``mapInArrow`` function, so executors need NumPy and Arrow but not this package.

    Entry (i, j) of each matrix describes column i over the rows where column j also has a value.
    """

    def compute_batch_moments(values: np.ndarray) -> tuple[np.ndarray, ...]:
        is_finite = np.isfinite(values)
        weights = is_finite.astype(float)
        origin = np.where(
            is_finite.any(axis=1),
            values[np.arange(n_columns), is_finite.argmax(axis=1)],
            0.0,
        )[:, None]
        shifted = np.where(is_finite, values - origin, 0.0)
        n = weights @ weights.T
        sums = shifted @ weights.T
        raw_squares = shifted**2 @ weights.T
        offsets = sums / np.maximum(n, 1)
        means = origin + offsets
        squares = raw_squares - sums * offsets
        products = shifted @ shifted.T - sums * offsets.T
        for i, j in np.argwhere(squares < raw_squares * _CANCELLATION_THRESHOLD):
            x, y = values[[i, j]][:, is_finite[i] & is_finite[j]]
            means[i, j] = x[0] + (x - x[0]).mean()
            squares[i, j] = np.square(x - means[i, j]).sum()
            products[i, j] = products[j, i] = (x - means[i, j]) @ (y - y.mean())
        return n, means, squares, products

    def compute_partition_moments(batches: Batches) -> Batches:
        n, means, squares, products = np.zeros((4, n_columns, n_columns))
        for batch in filter(len, batches):
            values = np.stack(
                [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            )
            batch_n, batch_means, batch_squares, batch_products = compute_batch_moments(
                values
            )
            batch_weight = batch_n / np.maximum(n + batch_n, 1)
            delta = batch_means - means
            squares += batch_squares + n * batch_weight * delta * delta
            products += batch_products + n * batch_weight * delta * delta.T
            means += batch_weight * delta
            n += batch_n
        i, j = np.triu_indices(n_columns)
        moments = [
            i,
            j,
            n[i, j],
            means[i, j],
            means[j, i],
            squares[i, j],
            squares[j, i],
            products[i, j],
        ]
        yield pa.record_batch(moments, names=list(_PAIR_MOMENT_TYPES))

    return compute_partition_moments


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per ordered column pair, with ``n_pairs`` (the count of rows finite in both) and ``pearson``.

    ``pearson`` is null if either column is constant over those rows.
    """
    numeric_df = df.selectExpr(
        *[
            f"double({quoted(name)}) AS c{position}"
            for position, name in enumerate(columns)
        ]
    )
    # An all-null row ensures that at least one task emits every pair, even if the input has no partitions.
    null_row = create_literal_df(
        df.sparkSession,
        [{}],
        ", ".join(f"{name} double" for name in numeric_df.columns),
    )
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _PAIR_MOMENT_TYPES.items()
    )
    partial_moments = numeric_df.union(null_row).mapInArrow(
        _make_partition_moments_fn(len(columns)), schema
    )

    merged = (
        partial_moments.selectExpr("*", *map(_MEAN_DELTA_SQL.format, "xy"))
        .groupBy("i", "j")
        .agg(
            F.expr("bigint(sum(n)) AS n_pairs"),
            F.expr("sum(products + n * step_x * step_y) AS products"),
            *[F.expr(_SPREAD_SQL.format(axis)) for axis in "xy"],
        )
    )
    pearson = clamp(
        F.try_divide("products", F.col("spread_x") * F.col("spread_y")), -1.0, 1.0
    )
    names = nested_literal(list(columns), "array<string>")
    ordered_pairs = F.array_distinct(
        F.array(F.array("i", "j"), F.array("j", "i"))
    ).cast("array<array<int>>")
    return merged.withColumn("pair", F.explode(ordered_pairs)).select(
        F.get(names, F.get("pair", 0)).alias("column_a"),
        F.get(names, F.get("pair", 1)).alias("column_b"),
        "n_pairs",
        F.when(F.col("i") == F.col("j"), F.signum(pearson))
        .otherwise(pearson)
        .alias("pearson"),
    )
