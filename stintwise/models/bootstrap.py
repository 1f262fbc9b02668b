"""Confidence intervals for evaluation metrics, using a Poisson cluster bootstrap.

Rows are resampled in units, and each unit gets a Poisson-distributed weight per replicate. The weight is derived from a
hash of the seed, the unit and the replicate, so any task can compute it. All replicates are therefore computed in one
pass without duplicating rows, independently of row order and partitioning. Each task multiplies its rows by a block of
weights and emits one row per group and replicate.
"""

import math
import sys
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stintwise import rules
from stintwise.functions.numbers import finite
from stintwise.models import metrics
from stintwise.operators.ordering import sort_rows

# Pickle the task functions by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The Poisson(1) CDF, truncated where it becomes indistinguishable from 1 in double precision.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(18)])
# SplitMix64 generator constants.
_INCREMENT, *_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_WEIGHTS_PER_BLOCK = 1 << 18

# Lookup table from a uniform variate's leading bits to its Poisson count, or -1 if the remaining bits are needed.
_LEADING_BITS = 12
_COUNTS_AT_STEPS = np.searchsorted(
    _POISSON_CDF, np.linspace(0, 1, 2**_LEADING_BITS + 1), side="right"
)
_SETTLED_COUNTS = np.where(np.diff(_COUNTS_AT_STEPS), -1, _COUNTS_AT_STEPS[:-1]).astype(
    np.int8
)

Batches = Iterator[pa.RecordBatch]


def poisson_weights(unit_hashes: np.ndarray, n_replicates: int) -> np.ndarray:
    """Return the Poisson(1) weight of each unit in each replicate, given the units' 64-bit hashes."""
    state = (
        unit_hashes.view(np.uint64)[:, None]
        + np.arange(1, n_replicates + 1, dtype=np.uint64) * _INCREMENT
    )
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        state ^= state >> np.uint64(shift)
        state *= multiplier
    # The generator's final xorshift does not change the leading bits, which determine nearly every count.
    counts = _SETTLED_COUNTS.take(
        (state >> np.uint64(64 - _LEADING_BITS)).view(np.int64)
    )
    unresolved_indices = np.flatnonzero(counts < 0)
    state = state.take(unresolved_indices)
    uniforms = ((state ^ state >> np.uint64(31)) >> np.uint64(11)) / 2.0**53
    counts.put(
        unresolved_indices, np.searchsorted(_POISSON_CDF, uniforms, side="right")
    )
    return counts.astype(float)


def _iter_weighted_blocks(
    batches: Batches, n_replicates: int
) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """Yield ``(group, values, weights)`` blocks, preserving row order within each group.

    The input columns must be ``group``, ``unit`` and then the numeric values.
    """
    block_size = max(_WEIGHTS_PER_BLOCK // n_replicates, 1)
    for batch in batches:
        for group in batch["group"].unique():
            rows = batch.filter(pc.equal(batch["group"], group))
            for block in (
                rows.slice(start, block_size)
                for start in range(0, len(rows), block_size)
            ):
                _, unit_hashes, *values = block.columns
                yield group.as_py(), np.array(values, float), poisson_weights(
                    unit_hashes.to_numpy(), n_replicates
                )


def _emit_replicate_totals(totals: Mapping[str, np.ndarray]) -> Batches:
    for group, group_totals in totals.items():
        size = group_totals.shape[1]
        yield pa.record_batch(
            {
                "group": [group] * size,
                "replicate": np.arange(size),
                "totals": list(group_totals.T),
            }
        )


def _sum_partition(n_replicates: int, n_sums: int, batches: Batches) -> Batches:
    """Compute weighted sums of the first ``n_sums`` value columns, and maxima of the rest over the sampled units."""
    totals = {}
    for group, values, weights in _iter_weighted_blocks(batches, n_replicates):
        initial_values = np.where(np.arange(len(values)) < n_sums, 0, -np.inf)
        group_totals = totals.setdefault(
            group, np.repeat(initial_values[:, None], n_replicates, axis=1)
        )
        group_totals[:n_sums] += values[:n_sums] @ weights
        block_maxima = np.where(weights > 0, values[n_sums:, :, None], -np.inf).max(
            axis=1
        )
        np.maximum(group_totals[n_sums:], block_maxima, out=group_totals[n_sums:])
    return _emit_replicate_totals(totals)


def _count_ranked_pairs(n_replicates: int, batches: Batches) -> Batches:
    """Count the weighted positives, negatives and concordant pairs (positive ranked first) in a sorted partition."""
    totals = {}
    for group, values, weights in _iter_weighted_blocks(batches, n_replicates):
        positives, negatives = values[:, :, None] * weights
        group_totals = totals.setdefault(group, np.zeros((3, n_replicates)))
        concordant = negatives * (group_totals[0] + np.cumsum(positives, axis=0))
        group_totals += [
            positives.sum(axis=0),
            negatives.sum(axis=0),
            concordant.sum(axis=0),
        ]
    return _emit_replicate_totals(totals)


_TASK_TOTALS = "group string, replicate bigint, totals array<double>"


@dataclass(frozen=True)
class Bootstrap:
    """A Poisson bootstrap in which rows with the same values in the ``unit`` columns are resampled together.

    ``by`` is a low-cardinality string column, such as the model name. Its groups are evaluated separately with the same
    resampling weights. Each metric method returns one row per group and ``replicate``; empty replicates are omitted.
    """

    unit: Sequence[str]
    by: str
    n_replicates: int = 1000
    seed: int = rules.SEED

    def _keyed(self, df: DataFrame, *columns: Column | str) -> DataFrame:
        unit_hash = F.xxhash64(F.lit(self.seed), *self.unit)
        return df.select(
            F.col(self.by).alias("group"), unit_hash.alias("unit"), *columns
        )

    def _totals(
        self,
        keyed_df: DataFrame,
        sums: Mapping[str, Column],
        maxima: Mapping[str, Column],
    ) -> DataFrame:
        """Compute the named sums and maxima per replicate. The first sum must be positive for non-empty replicates."""
        agg_funcs = dict.fromkeys(sums, F.sum) | dict.fromkeys(maxima, F.max)
        unit_aggs = [
            agg_funcs[name](value.cast("double")).alias(name)
            for name, value in {**sums, **maxima}.items()
        ]
        per_unit = keyed_df.groupBy("group", "unit").agg(*unit_aggs)
        per_task = per_unit.mapInArrow(
            partial(_sum_partition, self.n_replicates, len(sums)), _TASK_TOTALS
        )
        final_aggs = [
            func(F.get("totals", i)).alias(name)
            for i, (name, func) in enumerate(agg_funcs.items())
        ]
        totals = per_task.groupBy(F.col("group").alias(self.by), "replicate").agg(
            *final_aggs
        )
        return totals.filter(F.col(next(iter(sums))) > 0)

    def regression_metrics(
        self, df: DataFrame, target: str, forecast: str
    ) -> DataFrame:
        """Compute ``metrics.regression_metrics`` for each replicate."""
        rows = self._keyed(
            df,
            F.col(target).cast("double").alias("truth"),
            F.col(forecast).alias("forecast"),
        ).dropna()
        # Shift the target by its minimum to avoid catastrophic cancellation in the sum of squares of large values.
        (min_target,) = rows.agg(F.min("truth")).first()
        error = F.col("truth") - F.col("forecast")
        shifted = F.col("truth") - F.lit(min_target)
        sums = {
            "n": F.lit(1),
            "squared": error**2,
            "absolute": F.abs(error),
            "heights": shifted,
            "squares": shifted**2,
        }
        totals = self._totals(rows, sums, {"top": shifted, "negated_bottom": -shifted})
        r2 = """CASE WHEN top > -negated_bottom THEN 1 - try_divide(squared, squares - heights * heights / n)
            WHEN n > 1 THEN double(squared = 0) END AS r2"""
        return totals.selectExpr(
            self.by, "replicate", "sqrt(squared / n) AS rmse", "absolute / n AS mae", r2
        )

    def classification_metrics(
        self, df: DataFrame, label: str, forecast: str
    ) -> DataFrame:
        """Compute the rate metrics of ``metrics.classification_metrics`` for each replicate."""
        rows = self._keyed(df, label, forecast).dropna()
        totals = self._totals(
            rows, {"n": F.lit(1), **metrics.confusion_conditions(label, forecast)}, {}
        )
        return metrics.with_classification_metrics(totals).select(
            self.by, "replicate", *metrics.CLASSIFICATION_METRICS
        )

    def roc_auc(self, df: DataFrame, label: str, score: str) -> DataFrame:
        """Compute the exact ROC AUC for each replicate; null if either class was not sampled.

        Rows are ranked twice, breaking ties once with positives first and once with negatives first. Averaging the two
        counts each tie as one half, so a long run of tied scores can be split across partitions at any point.
        """
        scored = self._keyed(
            df, finite(score).alias("score"), (F.col(label) == 1).alias("is_positive")
        ).dropna()
        exploded = (
            scored.groupBy(*scored.columns)
            .count()
            .withColumn("way", F.explode(F.lit(["+", "-"])))
            .selectExpr(
                "way || group AS group",
                "unit",
                "IF(is_positive, count, 0) AS positives",
                "IF(is_positive, 0, count) AS negatives",
                "score",
                "is_positive = (way = '-') AS comes_later",
            )
        )
        ranked = sort_rows(
            exploded, ["group", "score", "comes_later"], descending=["score"]
        ).drop("score", "comes_later")
        per_task = ranked.mapInArrow(
            partial(_count_ranked_pairs, self.n_replicates), _TASK_TOTALS
        )
        positives, negatives, concordant = (F.get("totals", i) for i in range(3))
        # Each replicate has one row per sorted partition, which bounds the window size.
        preceding_positives = (
            F.sum(positives).over(
                Window.partitionBy("group", "replicate").orderBy("slice")
            )
            - positives
        )
        pair_counts = per_task.withColumn("slice", F.spark_partition_id()).withColumn(
            "won", concordant + preceding_positives * negatives
        )
        auc = F.try_divide(2 * F.sum("won"), F.sum(positives) * F.sum(negatives))
        non_empty = pair_counts.filter(positives + negatives > 0)
        return non_empty.groupBy(
            F.substr("group", F.lit(2)).alias(self.by), "replicate"
        ).agg(auc.alias("roc_auc"))

    def intervals(self, replicates: DataFrame, level: float = 0.95) -> DataFrame:
        """Return the percentile interval at ``level`` and the non-null replicate count per group and ``metric``."""
        values = replicates.unpivot([self.by, "replicate"], None, "metric", "value")
        bounds = F.percentile("value", [(1 - level) / 2, (1 + level) / 2])
        return values.groupBy(self.by, "metric").agg(
            bounds[0].alias("value_low"),
            bounds[1].alias("value_high"),
            F.count("value").cast("int").alias("n_replicates"),
        )
