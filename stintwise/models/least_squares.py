"""Least squares regression that uses the same solver for any number of features.

A single pass over the rows sums the pairwise products of their non-zero entries, giving the normal equations as a
sparse Gram matrix. Its size depends on the features, not on the row count. The system is solved with the conjugate
gradient method, which raises an error if it does not converge.

MLlib's solver stores the matrix densely, and above 4,096 features switches to a method that makes up to a hundred
passes over the data and does not report whether it converged.
"""

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of co-occurring feature pairs; each takes about 50 bytes of driver memory.
MAX_PAIRS = 20_000_000

# One-hot features are collinear, so the least squares solution is not unique. This ridge penalty is far too small to
# affect predictions; it only selects the solution with the smallest standardised coefficients.
_TIE_BREAK_PENALTY = 1e-9
_TOLERANCE = 1e-11
_STEPS_PER_FEATURE = 50
# Up to this width, a batch of rows is small enough to process as a dense matrix.
_MAX_DENSE_WIDTH = 256


def _products_by_row(rows: DataFrame) -> DataFrame:
    pairs_df = rows.select("entries", F.inline("entries").alias("i", "x")).select(
        "*", F.inline("entries").alias("j", "y")
    )
    return pairs_df.filter("i <= j").selectExpr("i", "j", "x * y AS product")


def _products_by_partition(rows: DataFrame, width: int) -> DataFrame:
    """Compute a partial Gram matrix per partition, to avoid exploding each row into one row per pair of entries."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((width, width))
        for batch in batches:
            indices, values = (
                field.to_numpy(zero_copy_only=False)
                for field in batch["entries"].flatten().flatten()
            )
            matrix = np.zeros((len(batch), width))
            matrix[batch["entries"].value_parent_indices().to_numpy(), indices] = (
                np.nan_to_num(values)
            )
            gram += matrix.T @ matrix
        i, j = np.nonzero(np.triu(gram))
        yield pa.record_batch({"i": i, "j": j, "product": gram[i, j]})

    return rows.mapInArrow(compute_partial_gram, "i bigint, j bigint, product double")


def _compute_gram_matrix(
    rows: DataFrame, entries: Column, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the symmetric Gram matrix in sparse COO format: row indices, column indices and values."""
    rows = rows.select(entries.alias("entries"))
    products_df = (
        _products_by_partition(rows, width)
        if width <= _MAX_DENSE_WIDTH
        else _products_by_row(rows)
    )
    upper_triangle = (
        products_df.groupBy("i", "j")
        .agg(F.sum("product"))
        .limit(MAX_PAIRS + 1)
        .toArrow()
    )
    if len(upper_triangle) > MAX_PAIRS:
        raise ValueError(
            f"Over {MAX_PAIRS} pairs of features occur together; a forest can take so many categories"
        )
    i, j, sums = (
        column.to_numpy()
        for column in upper_triangle.sort_by(
            [("i", "ascending"), ("j", "ascending")]
        ).columns
    )
    return np.append(i, j[i < j]), np.append(j, i[i < j]), np.append(sums, sums[i < j])


def solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve ``matvec(x) = rhs`` for a symmetric positive definite matrix."""
    solution = np.zeros_like(rhs)
    residual = rhs.copy()
    direction = rhs.copy()
    squared_norm = residual @ residual
    threshold = squared_norm * _TOLERANCE**2
    max_iter = _STEPS_PER_FEATURE * len(rhs)
    for _ in range(max_iter):
        if squared_norm <= threshold:
            return solution
        product = matvec(direction)
        step_size = squared_norm / (direction @ product)
        solution += step_size * direction
        residual -= step_size * product
        squared_norm, prev_squared_norm = residual @ residual, squared_norm
        direction = residual + squared_norm / prev_squared_norm * direction
    raise ArithmeticError(f"Least squares has not converged after {max_iter} steps")


def fit_least_squares(
    rows: DataFrame, entries: Column, size: int, label: Column
) -> LinearRegressionModel:
    """Fit a least squares linear model with an intercept. Constant features get a coefficient of 0.

    ``entries`` is a row's feature vector as an array of (index, value) structs with indices below ``size``; zeros may
    be omitted.
    """
    intercept_idx, label_idx = size, size + 1
    extra_entries = F.array(
        F.struct(F.lit(intercept_idx), F.lit(1.0)),
        F.struct(F.lit(label_idx), label.alias("col2")),
    )
    entries_type = "array<struct<position: int, value: double>>"
    i, j, sums = _compute_gram_matrix(
        rows,
        F.concat(entries.cast(entries_type), extra_entries.cast(entries_type)),
        label_idx + 1,
    )
    moments = sums / sums[(i == intercept_idx) & (j == intercept_idx)]

    def sum_moments_by_row(entry_weights: np.ndarray) -> np.ndarray:
        return np.bincount(i, moments * entry_weights, minlength=label_idx + 1)

    means = sum_moments_by_row(j == intercept_idx)
    variances = sum_moments_by_row(i == j) - means * means
    is_varying_feature = (variances > 0) & (np.arange(len(means)) < size)
    scales = is_varying_feature / np.sqrt(np.where(is_varying_feature, variances, 1))

    def covariance_matvec(weights: np.ndarray) -> np.ndarray:
        return scales * (sum_moments_by_row(weights[j]) - means * (means @ weights))

    rhs = covariance_matvec((np.arange(len(means)) == label_idx).astype(float))
    weights = scales * solve_conjugate_gradient(
        lambda x: covariance_matvec(scales * x) + _TIE_BREAK_PENALTY * x, rhs
    )
    return LinearRegressionModel._create_from_java_class(
        "org.apache.spark.ml.regression.LinearRegressionModel",
        f"LeastSquares_{uuid.uuid4().hex[:12]}",
        Vectors.dense(weights[:size]),
        float(means[label_idx] - means @ weights),
    )
