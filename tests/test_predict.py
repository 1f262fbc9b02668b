"""Test the models trained on the analysis table against NumPy reference solutions and on held-out accuracy."""

import math

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from stintwise.jobs import predict
from stintwise.models.estimators import (
    ForestSpec,
    fit_forest_regressor,
    fit_linear,
    fit_logistic,
)
from stintwise.queries.expressions_sql import PARSED_RESULTS
from stintwise.queries.modelling import podium_odds_coefficients
from tests.helpers import read_csv_files, collect_row_counts, run_sql

SMALL_FOREST = ForestSpec(trees=20)


def build_design_matrix(features):
    return np.column_stack([np.ones(len(features)), np.stack(features)])


def predict_probability(x, coefficients):
    return 1 / (1 + np.exp(-x @ coefficients))


def solve_logistic(x, y):
    """Fit class-balanced, L2-regularised logistic regression (C=1, unpenalised intercept) with Newton's method."""
    weights = len(y) / 2 / np.bincount(y)[y]
    penalty = np.diag([0.0] + [1.0] * (x.shape[1] - 1))
    coefficients = np.zeros(x.shape[1])
    for _ in range(30):
        p = predict_probability(x, coefficients)
        gradient = x.T @ (weights * (p - y)) + penalty @ coefficients
        coefficients -= np.linalg.solve(
            (x.T * weights * p * (1 - p)) @ x + penalty, gradient
        )
    return coefficients


def score_with_feature_vectors(task, model):
    scored_df = task.training.space.with_features(model.predict(task.rows))
    return (
        scored_df.withColumn("vector", vector_to_array(F.col("features")))
        .drop("features")
        .toArrow()
        .to_pandas()
    )


@pytest.fixture(scope="module")
def rows(analysis):
    return predict.build_modelling_table(analysis)


def test_linear_model_matches_least_squares_solution(rows):
    task = predict.build_points_task(rows)
    scored = score_with_feature_vectors(task, fit_linear(task.training))
    train = scored[~scored.is_test]
    coefficients, *_ = np.linalg.lstsq(
        build_design_matrix(train.vector), train.race_points, rcond=1e-10
    )
    np.testing.assert_allclose(
        train.prediction, build_design_matrix(train.vector) @ coefficients, atol=1e-5
    )


def test_logistic_model_approximates_reference_solution(rows):
    task = predict.build_podium_task(rows)
    scored = score_with_feature_vectors(task, fit_logistic(task.training))
    train = scored[~scored.is_test]
    expected = predict_probability(
        build_design_matrix(scored.vector),
        solve_logistic(build_design_matrix(train.vector), train.is_podium.to_numpy()),
    )
    np.testing.assert_allclose(scored.probability, expected, atol=0.005)
    for _, class_rows in scored.groupby("is_podium"):
        assert class_rows.is_test.sum() == math.ceil(len(class_rows) / 5)


def test_podium_odds_coefficients_match_reference_solution(spark, folder):
    results = run_sql(
        folder,
        f"""SELECT result_id, grid, max(stop_no) AS num_stops, min(pit_lap) AS first_pit_lap,
                   coalesce(place_no <= 3, FALSE)::INTEGER AS label
            FROM {PARSED_RESULTS} JOIN pit_stops USING (race_id, driver_id)
            WHERE grid >= 1 AND stop_no BETWEEN 1 AND 8 AND pit_lap >= 1 GROUP BY ALL""",
    ).to_pandas()
    features = results[["grid", "num_stops", "first_pit_lap"]]
    scaled = ((features - features.mean()) / features.std(ddof=0)).to_numpy()
    expected = dict(
        zip(
            ["intercept", *features],
            solve_logistic(build_design_matrix(scaled), results.label.to_numpy()),
        )
    )

    actual = podium_odds_coefficients(spark, folder).collect()
    assert {row.term: row.coefficient for row in actual} == pytest.approx(
        expected, abs=2e-5
    )
    assert {row.n_rows for row in actual} == {len(results)}


def test_held_out_rows_do_not_affect_training(rows):
    task = predict.build_points_task(rows)
    corrupted_columns = {
        name: F.when(F.col("is_test"), 999).otherwise(F.col(name))
        for name in ("race_points", "grid_position")
    }
    corrupted_task = predict.Task.from_split(
        task.rows.withColumns(corrupted_columns).repartition(3), predict.POINTS
    )
    expected_df, actual_df = (
        fit_forest_regressor(variant.training, SMALL_FOREST).predict(task.rows)
        for variant in (task, corrupted_task)
    )
    assert collect_row_counts(expected_df) == collect_row_counts(actual_df)


def test_points_forest_outperforms_mean_baseline(analysis):
    scored = predict.predict_points(analysis, SMALL_FOREST).toArrow().to_pandas()
    train = scored[~scored.is_test]
    test = scored[scored.is_test]
    assert len(scored) == analysis.count()
    assert scored.prediction.between(
        train.race_points.min(), train.race_points.max()
    ).all()
    mse_values = [
        np.square(test.race_points - prediction).mean()
        for prediction in (test.prediction, train.race_points.mean())
    ]
    assert mse_values[0] < 0.7 * mse_values[1]


def test_podium_forest_predicts_class_by_probability_threshold(analysis):
    scored = predict.predict_podiums(analysis, SMALL_FOREST).toArrow().to_pandas()
    assert scored.probability.between(0, 1).all()
    assert (scored.prediction == (scored.probability >= 0.5)).all()
    assert (scored.prediction == scored.is_podium)[scored.is_test].mean() > 0.7


def test_predict_job_reports_metrics_for_all_four_models(analysis, tmp_path):
    metric_rows = predict.run_predict(
        analysis, tmp_path, SMALL_FOREST
    ).metrics.collect()
    metrics = {(row.model, row.metric): row.value for row in metric_rows}
    assert len(metrics) == len(metric_rows) == 16
    assert {row.n_train + row.n_test for row in metric_rows} == {analysis.count()}
    for model in ("linear", "forest"):
        assert metrics[model, "mae"] <= metrics[model, "rmse"]
        assert metrics[model, "r2"] > 0.3

    curves = read_csv_files(tmp_path / "roc_curves.csv")
    for model in ("logistic", "forest"):
        precision = metrics[model, "precision"]
        recall = metrics[model, "recall"]
        assert metrics[model, "f_score"] == pytest.approx(
            2 / (1 / precision + 1 / recall)
        )
        roc_points = [
            (float(point["fpr"]), float(point["tpr"]))
            for point in curves
            if point["model"] == model
        ]
        fpr, tpr = zip(*sorted(roc_points))
        assert metrics[model, "roc_auc"] == pytest.approx(np.trapezoid(tpr, fpr))
        assert metrics[model, "roc_auc"] > 0.75
    n_podiums = analysis.where("is_podium = 1").count()
    class_sizes = {
        (int(point["n_positive"]), int(point["n_negative"])) for point in curves
    }
    assert class_sizes == {
        (math.ceil(n_podiums / 5), math.ceil((analysis.count() - n_podiums) / 5))
    }


def test_task_with_missing_target_column_is_skipped(analysis):
    comparison = predict.compare_models(
        analysis.select("race_points", "grid_position"), SMALL_FOREST
    )
    assert {row.task for row in comparison.metrics.collect()} == {"regression"}
    assert comparison.roc_curves.isEmpty()


def test_insufficient_training_data_returns_empty_results(analysis):
    empty_df = analysis.where("false")
    assert predict.compare_models(
        analysis.select("race_points", "is_podium")
    ).metrics.isEmpty()
    assert predict.predict_podiums(analysis.where("is_podium = 0")).isEmpty()
    assert predict.predict_points(empty_df).isEmpty()
    assert predict.rank_feature_importances(empty_df).isEmpty()
    assert predict.build_feature_matrix(analysis, last_training_season=1900).isEmpty()
    assert {row[1:] for row in predict.check_leakage(empty_df).collect()} == {
        (0, 0, 0, 0, None, None)
    }


def test_grid_position_ranks_first_and_constant_feature_has_zero_importance(analysis):
    constant_temp_df = analysis.withColumn("air_temp_c", F.lit(20.0)).drop(
        "last_compound"
    )
    ranking = predict.rank_feature_importances(constant_temp_df, SMALL_FOREST).collect()
    importance = {row.feature: row.importance for row in ranking}
    assert [row.place for row in ranking] == list(range(1, 19))
    assert ranking[0].feature == "grid_position"
    assert importance["air_temp_c"] == importance["last_compound"] == 0
    assert sum(importance.values()) == pytest.approx(1)


def test_row_level_split_leaks_drives_and_inflates_r2(analysis):
    results_by_split = {
        row.split_unit: row
        for row in predict.check_leakage(analysis, SMALL_FOREST).collect()
    }
    assert {row.n_train + row.n_test for row in results_by_split.values()} == {
        analysis.count()
    }
    assert (
        results_by_split["drive"].n_shared_drives
        == 0
        < results_by_split["row"].n_shared_drives
    )
    assert results_by_split["row"].r2 > results_by_split["drive"].r2
