import math
import threading
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from stintwise.jobs import predict, validation
from stintwise.models import bootstrap, estimators
from stintwise.models.bootstrap import Bootstrap, poisson_weights
from stintwise.models.estimators import ForestSpec, TrainingSet
from stintwise.models.splits import assign_folds
from stintwise.models.trees import Trees
from tests.helpers import collect_row_counts

SMALL_FOREST = ForestSpec(trees=5)


def generate_history(spark, n_drives):
    """Generate three rows per drive, two of them identical. Points depend on grid position and compound, plus noise."""
    return spark.range(3 * n_drives).selectExpr(
        "2020L AS season",
        "string(id DIV 6) AS race_name",
        "string(id DIV 3 % 2) AS driver_name",
        "least(id % 3, 1) AS stop_no",
        "pmod(hash(id DIV 3), 20) AS grid_position",
        "string(id DIV 3 % 3) AS opening_compound",
        "double(25 - grid_position - 2 * int(opening_compound) + pmod(hash(id DIV 3, 1), 3)) AS race_points",
        "int(race_points > 18) AS is_podium",
    )


def test_folds_are_balanced_and_independent_of_partitioning(spark):
    units_df = spark.range(2006).selectExpr("nullif(id DIV 2, 0) AS unit")
    folds = dict(assign_folds(units_df, ["unit"], 5).collect())
    assert Counter(folds.values()) == {1: 201, 2: 201, 3: 201, 4: 200, 5: 200}
    assert dict(assign_folds(units_df.repartition(3), ["unit"], 5).collect()) == folds
    assert 150 < sum(folds[unit] == folds[unit + 5] for unit in range(1, 990)) < 250


def test_truncated_forest_matches_forest_trained_to_same_depth(spark):
    df = spark.range(400).selectExpr(
        "id", "nullif(id % 37, 5) AS x", "hex(id % 4) AS tyre", "hex(id % 3) AS track"
    )
    df = df.withColumn(
        "y", F.expr("double(id % 37 * (id % 4) + id % 3 * 20 + pmod(hash(id), 5))")
    )
    training = TrainingSet.build(
        df.filter("tyre < '3'"), "id", "y", ["x"], ["tyre", "track"]
    )
    forests = [
        estimators.fit_forest_regressor(training, ForestSpec(51, depth))
        for depth in (2, 5)
    ]
    truncated = dict(
        Trees.of(spark, forests[-1])
        .predict_at_depths(df, [2, 5])
        .select("id", "predictions")
        .collect()
    )
    for depth_index, forest in enumerate(forests):
        expected = dict(forest.predict(df).select("id", "prediction").collect())
        assert {
            key: predictions[depth_index] for key, predictions in truncated.items()
        } == pytest.approx(expected)


def test_every_row_gets_one_out_of_fold_prediction_per_depth(spark):
    def run_cross_validation(df):
        return validation.cross_validate(
            df, n_folds=3, depths=[6, 1], forest=SMALL_FOREST
        ).collect()

    history_df = generate_history(spark, 200)
    scored_rows = run_cross_validation(history_df)
    rows_by_depth = defaultdict(list)
    folds = defaultdict(set)
    for row in scored_rows:
        rows_by_depth[row.max_depth, row.cv_rmse, row.is_best].append(row)
        folds[f"{row.race_name}/{row.driver_name}"].add(row.fold)
    assert sorted((depth, is_best) for depth, _, is_best in rows_by_depth) == [
        (1, False),
        (6, True),
    ]
    assert Counter(map(frozenset, folds.values())) == {
        frozenset([1]): 67,
        frozenset([2]): 67,
        frozenset([3]): 66,
    }
    for (_, cv_rmse, _), rows in rows_by_depth.items():
        assert Counter(row[:5] for row in rows) == collect_row_counts(
            history_df.select(*rows[0].__fields__[:5])
        )
        assert cv_rmse == pytest.approx(
            math.sqrt(
                np.mean([(row.prediction - row.race_points) ** 2 for row in rows])
            )
        )

    in_first_fold = F.expr("race_name || '/' || driver_name").isin(
        [name for name in folds if folds[name] == {1}]
    )
    corrupted_df = history_df.withColumn(
        "race_points", F.when(in_first_fold, 1000.0).otherwise(F.col("race_points"))
    )
    before, after = (
        sorted(row.prediction for row in rows if row.fold == 1)
        for rows in (scored_rows, run_cross_validation(corrupted_df))
    )
    assert before == after


def test_two_folds_are_trained_concurrently(spark, monkeypatch):
    both_started = threading.Barrier(2, timeout=10)

    def fit(training, forest):
        both_started.wait()
        return estimators.fit_forest_regressor(training, forest)

    monkeypatch.setattr(validation, "fit_forest_regressor", fit)
    scored_df = validation.cross_validate(
        generate_history(spark, 10), n_folds=2, depths=[1], forest=SMALL_FOREST
    )
    assert scored_df.count() == 30


def test_fewer_drives_than_folds_returns_empty_result(spark):
    scored_df = validation.cross_validate(generate_history(spark, 4))
    assert scored_df.collect() == []
    assert [data_type for _, data_type in scored_df.dtypes[-5:]] == [
        "int",
        "int",
        "double",
        "double",
        "boolean",
    ]
    with pytest.raises(ValueError):
        validation.cross_validate(generate_history(spark, 4), n_folds=1)


def test_bootstrap_weights_are_independent_poisson_counts():
    weights = poisson_weights(
        np.random.default_rng(0).integers(-(2**63), 2**63, 1000), 1000
    )
    frequencies = np.bincount(weights.astype(int).ravel())[:5] / weights.size
    assert frequencies == pytest.approx(
        [math.exp(-1) / math.factorial(count) for count in range(5)], abs=0.002
    )
    for series in (weights, weights.T):
        assert abs(np.corrcoef(series[:-1].ravel(), series[1:].ravel())[0, 1]) < 0.005


def reference_metrics(rows):
    """Compute all metrics for one bootstrap replicate, given its rows repeated once per draw."""
    y_true, y_score = (
        np.array([row[name] for row in rows]) for name in ("truth", "score")
    )
    label = y_true > 1e9 + 2
    predicted = y_score > 1e9 + 2
    sse = np.square(y_true - y_score).sum()
    r2 = (
        1 - sse / np.square(y_true - y_true.mean()).sum()
        if np.ptp(y_true)
        else float(sse == 0)
    )
    true_positives = (label & predicted).sum()
    precision_recall_f1 = [
        true_positives / max(total, 1)
        for total in (predicted.sum(), label.sum(), (predicted.sum() + label.sum()) / 2)
    ]
    pair_signs = np.sign(np.subtract.outer(y_score[label], y_score[~label]))
    return (
        math.sqrt(sse / len(rows)),
        np.abs(y_true - y_score).mean(),
        r2 if len(rows) > 1 else None,
        (label == predicted).mean(),
        *precision_recall_f1,
        (pair_signs.mean() + 1) / 2 if pair_signs.size else None,
    )


def test_replicate_metrics_match_explicit_resampling(spark, configure, monkeypatch):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr(bootstrap, "_WEIGHTS_PER_BLOCK", 400)
    resampler = Bootstrap(unit=["drive"], by="model", n_replicates=40)
    df = spark.range(404, numPartitions=5).selectExpr(
        "IF(id < 4, 'few rows', string(id % 2)) AS model",
        "id DIV 3 AS drive",
        "1e9 + drive * 4 % 7 AS truth",
        "1e9 + pmod(hash(id), 3) + drive * 4 % 7 DIV 3 AS score",
        "int(truth > 1e9 + 2) AS label",
        "int(score > 1e9 + 2) AS forecast",
        f"xxhash64({resampler.seed}, drive) AS unit",
    )
    resampled_rows = defaultdict(list)
    for row in df.collect():
        for replicate, weight in enumerate(
            poisson_weights(np.array([row.unit]), 40)[0].astype(int)
        ):
            resampled_rows[row.model, replicate] += [row] * weight
    expected = {
        key: reference_metrics(rows) for key, rows in resampled_rows.items() if rows
    }

    join_keys = ["model", "replicate"]
    metrics_df = resampler.regression_metrics(df, "truth", "score")
    metrics_df = metrics_df.join(
        resampler.classification_metrics(df, "label", "forecast"), join_keys, "full"
    )
    metrics_df = metrics_df.join(
        resampler.roc_auc(df, "label", "score"), join_keys, "full"
    ).cache()
    assert len(expected) < 3 * 40
    assert {row[:2]: row[2:] for row in metrics_df.collect()} == {
        key: pytest.approx(row) for key, row in expected.items()
    }

    auc_values = [
        row[-1]
        for (model, _), row in expected.items()
        if model == "few rows" and row[-1] is not None
    ]
    rmse_values = [row[0] for (model, _), row in expected.items() if model == "0"]
    intervals = {
        row[:2]: row[2:] for row in resampler.intervals(metrics_df, level=0.9).collect()
    }
    assert intervals["0", "rmse"] == pytest.approx(
        (*np.quantile(rmse_values, [0.05, 0.95]), 40)
    )
    assert intervals["few rows", "roc_auc"][-1] == len(auc_values) < 40
    metrics_df.unpersist()


def test_confidence_intervals_contain_point_estimates(spark):
    comparison = predict.compare_models(
        generate_history(spark, 500), ForestSpec(trees=5, max_depth=3)
    )
    intervals_df = validation.error_bars(comparison)
    columns = ["task", "model", "metric", "value", "n_test"]
    assert collect_row_counts(intervals_df.select(*columns)) == collect_row_counts(
        comparison.metrics.select(*columns)
    )
    for row in intervals_df.collect():
        assert row.value_low <= row.value <= row.value_high
        assert row.n_replicates == 1000 and row.n_test / 3 < row.n_drives < row.n_test
        assert (
            row.task != "regression"
            or 0 < row.value_high - row.value_low < 0.3 * row.value
        )
    assert (
        validation.error_bars(predict.Comparison.empty(spark)).dtypes
        == intervals_df.dtypes
    )


def test_poisson_weights_match_inverse_cdf_and_rarely_use_binary_search(monkeypatch):
    unit_hashes = np.random.default_rng(0).integers(-(2**63), 2**63 - 1, 500)
    state = (
        unit_hashes.view(np.uint64)[:, None]
        + np.arange(1, 1001, dtype=np.uint64) * bootstrap._INCREMENT
    )
    for shift, multiplier in zip((30, 27), bootstrap._MULTIPLIERS):
        state = (state ^ state >> np.uint64(shift)) * multiplier
    uniforms = ((state ^ state >> np.uint64(31)) >> np.uint64(11)) / 2.0**53
    original_searchsorted = np.searchsorted
    search_sizes = []

    def spy_searchsorted(cdf, values, side):
        search_sizes.append(values.size)
        return original_searchsorted(cdf, values, side)

    monkeypatch.setattr(np, "searchsorted", spy_searchsorted)
    assert np.array_equal(
        poisson_weights(unit_hashes, 1000),
        original_searchsorted(bootstrap._POISSON_CDF, uniforms, "right"),
    )
    assert sum(search_sizes) < uniforms.size / 100
