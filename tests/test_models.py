import itertools
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from stintwise.functions.draws import random_uniform
from stintwise.models import estimators, metrics, splits
from stintwise.models.estimators import ForestSpec, TrainingSet
from stintwise.models.features import (
    FeatureSpace,
    fit_scales,
    one_hot_slots,
    standardize,
)
from stintwise.operators.sizing import GROUP_LIMIT_SETTING
from stintwise.queries import modelling
from tests.helpers import collect_row_counts, run_sql


def collect_test_ids(split_df):
    return {row[0] for row in split_df.filter("is_test").collect()}


def get_trees(forest):
    return [tree for subforest in forest.parts for tree in subforest.trees]


def test_random_split_is_uniform_and_deterministic(spark, folder):
    split_df = modelling.train_test_split(spark, folder)
    ids = sorted(
        run_sql(
            folder, "SELECT result_id FROM race_results WHERE isfinite(race_points)"
        )[0].to_pylist()
    )
    test_ids = collect_test_ids(split_df)

    assert split_df.count() == len(ids)
    for subset in (ids, ids[: len(ids) // 4], ids[::5]):
        assert (
            abs(len(test_ids.intersection(subset)) - 0.2 * len(subset))
            <= 2 * math.sqrt(len(subset)) + 1
        )
    shuffled_df = split_df.select("result_id").repartition(5)
    assert (
        collect_test_ids(splits.split_train_test(shuffled_df, ["result_id"]))
        == test_ids
    )
    assert (
        collect_test_ids(splits.split_train_test(shuffled_df, ["result_id"], seed=1))
        != test_ids
    )


def test_stratified_split_holds_out_one_fifth_of_each_class(spark, folder):
    counts = collect_row_counts(
        modelling.stratified_split(spark, folder).drop("result_id")
    )
    for label in (0, 1):
        assert counts[label, True] == math.ceil(
            (counts[label, True] + counts[label, False]) / 5
        )


def test_stratified_split_selects_lowest_random_values_per_class(table, both_plans):
    class_sizes = {"large": 20_000, "fifteen": 15, "six": 6, None: 1}
    labels = [label for label, size in class_sizes.items() for _ in range(size)]
    df = table("id bigint, label string", list(enumerate(labels))).repartition(3)
    sorted_rows = df.orderBy(random_uniform(42, "id")).collect()

    expected = set()
    for label, size in class_sizes.items():
        expected.update(
            [row.id for row in sorted_rows if row.label == label][: math.ceil(size / 5)]
        )
    assert collect_test_ids(splits.split_stratified(df, ["id"], "label")) == expected


def test_duplicate_rows_get_unique_keys_independent_of_partitioning(table, both_plans):
    df = table("a int, b int", [*[(1, 1)] * 20, (None, 2), (2, None)])
    keyed_counts = collect_row_counts(splits.with_row_key(df))
    assert len({row[-1] for row in keyed_counts}) == 22
    assert collect_row_counts(splits.with_row_key(df.repartition(5))) == keyed_counts


def test_materializing_large_table_preserves_row_keys_and_unique_row_order(
    table, configure
):
    configure(GROUP_LIMIT_SETTING, 5)
    unique_rows = [*[(i, 0) for i in range(100)], (None, 2), (2, None)]
    df = table(
        "a int, b int", [*[(1, 1)] * 20, *unique_rows, *[(None, None)] * 2]
    ).coalesce(1)
    materialized_df = splits.materialize_with_row_key(df)
    assert collect_row_counts(materialized_df) == collect_row_counts(
        splits.with_row_key(df)
    )
    assert [
        row[:2] for row in materialized_df.collect() if row[:2] in unique_rows
    ] == unique_rows


def test_balanced_weights(table):
    assert collect_row_counts(
        splits.with_balanced_weights(table("y int", [0, 0, 0, 1]), "y")
    ) == {(0, 2 / 3): 3, (1, 2.0): 1}
    assert collect_row_counts(
        splits.with_balanced_weights(table("y int", [1, 1]), "y")
    ) == {(1, 1.0): 2}
    assert splits.with_balanced_weights(table("y int", []), "y").dtypes == [
        ("y", "int"),
        ("weight", "double"),
    ]


def test_standardize_fits_on_imputed_training_values(table):
    schema = "x double, constant double, blank double"
    train_df = table(
        schema, [(x, 0.1, None) for x in (1.0, 2.0, 3.0, 10.0, None, math.nan)]
    )
    imputed = np.array([1, 2, 3, 10, 2.5, 2.5])
    scaled = standardize(
        table(schema, [(100.0, 2.1, 5.0), (None, None, None)]),
        train_df,
        train_df.columns,
    ).collect()
    assert [row.x for row in scaled] == pytest.approx(
        (np.array([100, 2.5]) - imputed.mean()) / imputed.std(), rel=1e-10
    )
    assert [row[1:] for row in scaled] == [(2.0, None), (0.0, None)]


def test_fitted_scales_are_bit_identical_across_partition_counts(spark):
    df = spark.range(30_000).selectExpr("25 + hash(id) / 1e9 AS x", "id % 7 / 10 AS y")
    assert (
        len(
            {
                tuple(fit_scales(df.repartition(n_partitions), ["x", "y"]))
                for n_partitions in (1, 3, 7)
            }
        )
        == 1
    )


def test_one_hot_indices_follow_sorted_training_categories(table, both_plans):
    schema = "tyre string, blank string, land string"
    train_df = table(
        schema,
        [("b", None, "x"), ("b", None, "y"), ("B", None, None), ("é", None, None)],
    )
    df = table(schema, [("é", "q", "y"), (None, None, None), ("z", None, "z")])
    indices_df = one_hot_slots(
        df, train_df, {name: f"{name}_slot" for name in train_df.columns}
    ).drop(*train_df.columns)
    assert collect_row_counts(indices_df) == Counter(
        [(2, None, 4, 5), (1, None, 3, 5), (None, None, None, 5)]
    )


def test_feature_space_save_load_round_trip(spark, table, tmp_path):
    schema = "x bigint, blank bigint, tyre string"
    FeatureSpace.fit(
        table(schema, [(1, None, "b'\""), (3, None, "a")]), ["x", "blank"], ["tyre"]
    ).save(str(tmp_path))
    restored = FeatureSpace.load(spark, str(tmp_path))
    rows = restored.with_features(
        table(schema, [(5, 1, "b'\""), (None, 1, None), (1, 1, "z")])
    ).collect()
    assert restored.widths == {"x": 1, "tyre": 2}
    assert {row.x: row.features.toArray().tolist() for row in rows} == {
        5: [3, 0, 1],
        None: [0, 1, 0],
        1: [-1, 0, 0],
    }


def test_high_cardinality_column_gets_one_feature_per_category(spark):
    df = spark.range(10_001).selectExpr(
        "id", "string(id) AS tyre", "double(id % 7) AS y"
    )
    training_set = TrainingSet.build(df, "id", "y", [], ["tyre"])
    assert training_set.space.size == 10_001
    (max_error,) = (
        estimators.fit_linear(training_set)
        .predict(df)
        .selectExpr("max(abs(prediction - y))")
        .first()
    )
    assert max_error < 1e-3


def test_models_with_shared_features_join_once_per_high_cardinality_column(spark):
    columns = [
        "string(id % 200) AS tyre",
        "string(id % 3) AS track",
        "double(id % 3 = 0) AS y",
    ]
    df = spark.range(600).selectExpr("id", *columns)
    training_set = TrainingSet.build(df, "id", "y", [], ["track", "tyre"])
    linear = estimators.fit_linear(training_set)
    forest = estimators.fit_forest_classifier(training_set, ForestSpec(3, 3))
    scored_df = estimators.with_scores(df, {"value": linear, "chance": forest})

    expected_df = linear.predict(df).join(
        forest.predict(df).select("id", "probability"), "id"
    )
    assert collect_row_counts(scored_df) == collect_row_counts(expected_df)
    assert (
        scored_df._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1
    )
    incompatible_model = estimators.fit_linear(
        TrainingSet.build(df, "id", "y", [], ["track"])
    )
    with pytest.raises(ValueError, match="do not share their features"):
        estimators.with_scores(df, {"value": linear, "other": incompatible_model})


def test_forest_uses_bootstrap_samples_on_small_datasets(spark):
    df = spark.range(10).selectExpr("id", "id AS x", "double(id * id) AS y")
    forest = estimators.fit_forest_regressor(
        TrainingSet.build(df, "id", "y", ["x"]), ForestSpec(trees=20)
    )
    assert (
        len({tree.toDebugString.split("\n", 1)[1] for tree in get_trees(forest)}) > 10
    )


@pytest.mark.parametrize("trees", [1, 24, 77, 200, 400, 1003])
def test_subforests_split_trees_evenly_with_widely_spaced_seeds(trees):
    subforest_params = ForestSpec(trees=trees).groves()
    sizes, seeds = (
        [params[name] for params in subforest_params] for name in ("numTrees", "seed")
    )
    assert sum(sizes) == trees and max(sizes) - min(sizes) <= 1
    assert all(high - low > 2**31 for low, high in itertools.pairwise(sorted(seeds)))


def test_regressor_averages_trees_of_uneven_subforests_before_and_after_reload(
    spark, tmp_path
):
    df = spark.range(30).selectExpr("id", "id AS x", "double(id * id % 17) AS y")
    forest = estimators.fit_forest_regressor(
        TrainingSet.build(df, "id", "y", ["x"]), ForestSpec(51, max_depth=3)
    )
    forest.save(spark, str(tmp_path))
    single_row_df = df.filter("id = 7")
    features = forest.space.with_features(single_row_df).first().features
    tree_predictions = [
        tree.predict(features) + forest.offset for tree in get_trees(forest)
    ]

    assert (len(forest.parts), len(tree_predictions)) == (2, 51)
    assert forest.importances() == {"x": pytest.approx(1)}
    for model in (forest, estimators.Regressor.load(spark, str(tmp_path))):
        assert model.predict(single_row_df).first().prediction == pytest.approx(
            np.mean(tree_predictions), rel=1e-12
        )


def test_classifier_averages_tree_probabilities_across_subforests(spark):
    df = spark.range(30).selectExpr("id", "id AS x", "int(id * id % 17 > 8) AS y")
    forest = estimators.fit_forest_classifier(
        TrainingSet.build(df, "id", "y", ["x"]), ForestSpec(51, max_depth=3)
    )
    single_row_df = df.filter("id = 7")
    features = forest.space.with_features(single_row_df).first().features
    tree_probabilities = [
        tree.predictProbability(features)[1] for tree in get_trees(forest)
    ]
    assert forest.predict(single_row_df).first().probability == pytest.approx(
        np.mean(tree_probabilities), rel=1e-12
    )


def test_forest_trained_on_two_rows_predicts_within_label_range(table):
    df = table("id bigint, y double, podium int", [(1, 18.0, 0), (2, 25.0, 1)])
    regressor = estimators.fit_forest_regressor(
        TrainingSet.build(df, "id", "y", ["id"]), ForestSpec(trees=50)
    )
    assert all(18 <= row.prediction <= 25 for row in regressor.predict(df).collect())
    classifier = estimators.fit_forest_classifier(
        TrainingSet.build(df, "id", "podium", ["id"]), ForestSpec(trees=50)
    )
    assert all(0 <= row.probability <= 1 for row in classifier.predict(df).collect())


def test_linear_model_fits_noiseless_data_with_collinear_features(spark):
    df = spark.range(300).selectExpr(
        "id", "id % 17 AS x", "id % 17 * 2 AS twice_x", "string(id % 3) AS tyre"
    )
    df = df.withColumn("y", F.expr("4 - 0.5D * x + IF(tyre = '1', 3, 0)"))
    model = estimators.fit_linear(
        TrainingSet.build(df, "id", "y", ["x", "twice_x"], ["tyre"])
    )
    assert (
        metrics.regression_metrics(model.predict(df), "y", "prediction").first().rmse
        < 1e-7
    )


def test_forest_training_is_independent_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(estimators, "_PARTITION_ROWS", 3000)

    def fit_and_predict(n_partitions):
        df = (
            spark.range(7000)
            .repartition(n_partitions)
            .selectExpr("id", "id % 101 / 7 AS x", "id % 13 AS z")
        )
        df = df.withColumn("y", F.expr("int(x + pmod(hash(id), 5) > 12)"))
        training_set = TrainingSet.build(df, "id", "y", ["x", "z"])
        model = estimators.fit_forest_classifier(training_set, ForestSpec(trees=5))
        assert len(get_trees(model)) == 5
        return collect_row_counts(model.predict(df))

    assert fit_and_predict(2) == fit_and_predict(7)


def test_regressors_fit_single_training_row(table):
    df = table("id bigint, x double, tyre string, y double", [(1, 2.0, "Soft", 18.0)])
    training_set = TrainingSet.build(df, "id", "y", ["x"], ["tyre"])
    forest = estimators.fit_forest_regressor(training_set, ForestSpec(trees=20))
    assert not training_set.can_classify
    assert estimators.fit_linear(training_set).predict(df).first().prediction == 18
    assert forest.predict(df).first().prediction == 18
    assert set(forest.importances().values()) == {0}


def test_probability_at_threshold_predicts_positive_class(table):
    df = table("id bigint, x int, y int", [(1, 1, 0), (2, 1, 1)])
    scored_df = estimators.fit_logistic(
        TrainingSet.build(df, "id", "y", ["x"])
    ).predict(df)
    assert collect_row_counts(scored_df.select("probability", "prediction")) == {
        (0.5, 1): 2
    }


def test_regression_metrics(table):
    rows = [
        ("a", 1, 1),
        ("a", 2, 2),
        ("a", 3, 5),
        ("lone", 1, 2),
        *[("exact", 4, 4)] * 2,
        ("off", 4, 4),
        ("off", 4, 6),
    ]
    metric_rows = metrics.regression_metrics(
        table("k string, y int, p int", rows), "y", "p", ["k"]
    ).collect()
    assert {row.k: row[1:] for row in metric_rows} == {
        "a": pytest.approx((3, math.sqrt(4 / 3), 2 / 3, -1)),
        "lone": (1, 1, 1, None),
        "exact": (2, 0, 0, 1),
        "off": (2, math.sqrt(2), 1, 0),
    }


def test_classification_metrics(table):
    rows = [
        ("a", 1, 1),
        ("a", 1, 1),
        ("a", 0, 1),
        ("a", 1, 0),
        ("a", 0, 0),
        ("no positives", 0, 0),
    ]
    assert collect_row_counts(
        metrics.classification_metrics(
            table("k string, y int, p int", rows), "y", "p", ["k"]
        )
    ) == Counter(
        [
            ("a", 2, 1, 1, 1, 0.6, 2 / 3, 2 / 3, 2 / 3),
            ("no positives", 0, 0, 0, 1, 1, 0, 0, 0),
        ]
    )


def test_roc_auc_and_curve_match_brute_force(table, both_plans):
    rng = np.random.default_rng(3)
    positives = rng.integers(5, 40, 60) / 4
    negatives = rng.integers(0, 30, 90) / 4
    rows = [
        *[("a", 1, s) for s in positives],
        *[("a", 0, s) for s in negatives],
        ("a", 1, math.nan),
        ("one", 1, 0.5),
    ]
    df = table("k string, y int, score double", rows).repartition(3)

    expected_auc = np.mean(
        [(p > n) + (p == n) / 2 for p, n in itertools.product(positives, negatives)]
    )
    auc_rows = sorted(metrics.roc_auc(df, "y", "score", ["k"]).collect())
    assert auc_rows == [("a", 60, 90, pytest.approx(expected_auc)), ("one", 1, 0, None)]

    thresholds = sorted({*positives, *negatives}, reverse=True)
    roc_points = [
        ("a", i, t, np.mean(negatives >= t), np.mean(positives >= t))
        for i, t in enumerate(thresholds, 1)
    ]
    assert collect_row_counts(metrics.roc_curve(df, "y", "score", ["k"])) == Counter(
        [("a", 0, None, 0, 0), *roc_points]
    )
