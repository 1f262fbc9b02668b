"""Exact evaluation metrics, computed over the whole DataFrame or grouped by the ``by`` columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stintwise.functions.numbers import finite
from stintwise.operators.joins import join_null_safe
from stintwise.operators.ordering import with_running_totals
from stintwise.sources.scratch import materialize

REGRESSION_METRICS = ("rmse", "mae", "r2")
CLASSIFICATION_METRICS = ("accuracy", "precision", "recall", "f_score")
CURVE_SCHEMA = "point_no bigint, threshold double, fpr double, tpr double, n_positive bigint, n_negative bigint"


def regression_metrics(
    df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_rows``, ``rmse``, ``mae`` and ``r2`` over the rows that have both a label and a prediction.

    ``r2`` is null for a single row. For a constant label it is 1 if the predictions are perfect, otherwise 0.
    """
    error = F.col(label).cast("double") - F.col(prediction)
    mean_squared_error = F.avg(error * error)
    r2 = F.when(
        F.min(label) < F.max(label),
        1 - F.try_divide(mean_squared_error, F.var_pop(label)),
    ).when(F.count("*") > 1, (mean_squared_error == 0).cast("double"))
    return (
        df.dropna(subset=[label, prediction])
        .groupBy(*by)
        .agg(
            F.count("*").alias("n_rows"),
            F.sqrt(mean_squared_error).alias("rmse"),
            F.avg(F.abs(error)).alias("mae"),
            r2.alias("r2"),
        )
    )


def _safe_ratio(numerator: Column, denominator: Column) -> Column:
    return F.zeroifnull(F.try_divide(numerator, denominator))


def confusion_conditions(label: str, prediction: str) -> dict[str, Column]:
    """Return the boolean condition for each confusion matrix cell: ``tp``, ``fp``, ``fn`` and ``tn``."""
    actual = F.col(label) == 1
    predicted = F.col(prediction) == 1
    return {
        "tp": actual & predicted,
        "fp": ~actual & predicted,
        "fn": actual & ~predicted,
        "tn": ~actual & ~predicted,
    }


def with_classification_metrics(confusion_df: DataFrame) -> DataFrame:
    """Add accuracy and class 1 precision, recall and F-score to the confusion counts. A zero denominator gives 0."""
    tp, fp, fn, tn = map(F.col, ("tp", "fp", "fn", "tn"))
    return confusion_df.withColumns(
        {
            "accuracy": _safe_ratio(tp + tn, tp + fp + fn + tn),
            "precision": _safe_ratio(tp, tp + fp),
            "recall": _safe_ratio(tp, tp + fn),
            "f_score": _safe_ratio(2 * tp, 2 * tp + fp + fn),
        }
    )


def classification_metrics(
    df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the confusion counts and the metrics added by ``with_classification_metrics``."""
    counts = [
        F.count_if(condition).alias(name)
        for name, condition in confusion_conditions(label, prediction).items()
    ]
    return with_classification_metrics(df.groupBy(*by).agg(*counts))


class Roc:
    """ROC analysis of a binary classifier's score. The rows are aggregated once for both the curve and the AUC."""

    def __init__(
        self,
        df: DataFrame,
        label: str,
        score: str,
        by: Sequence[str] = (),
        known_rows: int | None = None,
    ):
        scored_df = df.select(*by, label, finite(score).alias("threshold")).dropna(
            subset=[label, "threshold"]
        )
        is_positive = F.col(label) == 1
        self._by = list(by)
        self._counts = materialize(
            scored_df.groupBy(*by, "threshold").agg(
                F.count_if(is_positive).alias("positives"),
                F.count_if(~is_positive).alias("negatives"),
            )
        )
        increments = {
            "point_no": F.lit(1),
            "true_positives": "positives",
            "false_positives": "negatives",
        }
        self._steps = with_running_totals(
            self._counts, by, [F.desc("threshold")], increments, known_rows
        )

    def area(self) -> DataFrame:
        """Compute ``n_positive``, ``n_negative`` and the exact ``roc_auc``, which is null unless both classes occur.

        The AUC is the fraction of (positive, negative) pairs that the score ranks correctly, with ties counting as
        one half. It is computed from running totals over the distinct scores, without enumerating the pairs.
        """
        concordant_pairs = F.sum(
            F.col("negatives") * (F.col("true_positives") - F.col("positives") / 2)
        )
        positives = F.sum("positives")
        negatives = F.sum("negatives")
        return self._steps.groupBy(*self._by).agg(
            positives.alias("n_positive"),
            negatives.alias("n_negative"),
            F.try_divide(concordant_pairs, positives.cast("double") * negatives).alias(
                "roc_auc"
            ),
        )

    def curve(self) -> DataFrame:
        """Return the origin as ``point_no`` 0, then one point per distinct score, highest first, with class counts.

        Groups that lack either class are omitted.
        """
        class_counts = [
            F.sum("positives").alias("n_positive"),
            F.sum("negatives").alias("n_negative"),
        ]
        totals_df = materialize(self._counts.groupBy(*self._by).agg(*class_counts))
        origins_df = totals_df.withColumns(
            dict.fromkeys(("point_no", "true_positives", "false_positives"), F.lit(0))
        )
        return (
            join_null_safe(self._steps, totals_df, self._by)
            .unionByName(origins_df, allowMissingColumns=True)
            .filter(F.least("n_positive", "n_negative") > 0)
            .select(
                *self._by,
                "point_no",
                "threshold",
                F.try_divide("false_positives", "n_negative").alias("fpr"),
                F.try_divide("true_positives", "n_positive").alias("tpr"),
                "n_positive",
                "n_negative",
            )
        )


def roc_auc(df: DataFrame, label: str, score: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute the area under the ROC curve. See ``Roc.area``."""
    return Roc(df, label, score, by).area()


def roc_curve(
    df: DataFrame, label: str, score: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the ROC curve points, without the class counts. See ``Roc.curve``."""
    return Roc(df, label, score, by).curve().drop("n_positive", "n_negative")
