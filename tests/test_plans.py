import itertools
from collections import Counter, defaultdict

import pytest

from stintwise.functions.numbers import Range
from stintwise.jobs import prescribe
from stintwise.models.estimators import ForestSpec
from stintwise.plans.candidates import candidate_plans
from stintwise.plans.recommender import Recommender
from stintwise.plans.selection import cap_second_car, shortlist_plans
from stintwise.plans.spec import Car, PlanSpec
from stintwise.queries import planning
from stintwise.sources.schemas import PLAN_CONTEXTS
from stintwise.sources.tables import SourceError, load_table
from tests.helpers import get_physical_plan, read_csv_files, collect_row_counts

SMALL_FOREST = ForestSpec(trees=10)
STINT_LAP_RANGES = {"S": range(10, 15), "M": range(18, 25), "H": range(28, 35)}


@pytest.fixture(scope="module")
def requests(spark, folder):
    return load_table(spark, folder, PLAN_CONTEXTS)


def group_by_car(plans_df):
    grouped = defaultdict(list)
    for plan in plans_df.collect():
        grouped[plan.context_id, plan.car].append(plan)
    return grouped


def test_generates_valid_candidate_plans_for_each_request(spark, folder, requests):
    two_stop_ids = {
        "/".join(tyres)
        for tyres in itertools.product("SMH", repeat=3)
        if tyres[0] != tyres[1] != tyres[2]
    }
    plans_by_car = group_by_car(planning.candidate_plans(spark, folder))
    expected = {}
    for request in requests.dropna(subset=["track_type"]).collect():
        expected[request.context_id, "A"] = sorted(two_stop_ids | {"M/H", "H/M"})
        expected[request.context_id, "B"] = sorted(
            two_stop_ids | (set() if (request.grid_b or 0) >= 6 else {"M/H", "H/M"})
        )
    assert {
        key: sorted(plan.plan_id for plan in plans)
        for key, plans in plans_by_car.items()
    } == expected

    stint_length_counts = defaultdict(Counter)
    for plan in itertools.chain(*plans_by_car.values()):
        assert plan.stint1_length + plan.stint2_length + plan.stint3_length == 60
        assert plan.first_pit_lap == plan.stint1_length
        assert plan.second_pit_lap == (
            60 - plan.stint3_length if plan.middle_compound else None
        )
        stint_length_counts[plan.plan_id[0]][
            plan.stint1_length - (plan.car == "B")
        ] += 1
        if plan.middle_compound:
            stint_length_counts[plan.plan_id[2]][plan.stint2_length] += 1
    for compound, laps in STINT_LAP_RANGES.items():
        expected_count = stint_length_counts[compound].total() / len(laps)
        assert stint_length_counts[compound] == pytest.approx(
            dict.fromkeys(laps, expected_count), abs=4 * expected_count**0.5
        )


def test_plan_sampling_depends_on_seed_but_not_partitioning(requests):
    plan_counts = collect_row_counts(candidate_plans(requests, PlanSpec()))
    assert (
        collect_row_counts(candidate_plans(requests.repartition(5), PlanSpec()))
        == plan_counts
    )
    assert (
        collect_row_counts(candidate_plans(requests, PlanSpec(seed=1))) != plan_counts
    )


def test_stint_lengths_are_non_negative_and_positive_for_two_stop_plans(table):
    request_df = table(PLAN_CONTEXTS.schema, [(1, "Other", 1, 2)])
    spec = PlanSpec(
        race_laps=25,
        stint_laps={"Soft": Range(10, 10), "Hard": Range(15, 15)},
        one_stop_sequences=(("Soft", "Hard"),),
        car_a=Car(offset=-12),
        car_b=Car(offset=20),
    )
    plans_df = candidate_plans(request_df, spec).select(
        "car", "plan_id", "stint1_length", "stint2_length", "stint3_length"
    )
    assert collect_row_counts(plans_df) == Counter(
        [("A", "S/H", 0, 25, 0), ("A", "H/S/H", 3, 10, 12), ("B", "S/H", 30, 0, 0)]
    )


def test_plan_spec_rejects_duplicate_compound_initials():
    with pytest.raises(ValueError, match="initials"):
        PlanSpec(stint_laps={"Soft": Range(1, 2), "Supersoft": Range(1, 2)})


def test_second_car_is_capped_only_when_first_car_reaches_max_points(table):
    rows = [
        (1, "A", "x", 26),
        (1, "B", "x", 27),
        (1, "B", "y", 20),
        (2, "A", "x", 25),
        (2, "B", "x", 26),
    ]
    plans_df = table("context_id int, car string, plan_id string, points int", rows)
    assert collect_row_counts(cap_second_car(plans_df, 26)) - Counter(rows) == {
        (1, "B", "x", 25): 1
    }
    assert shortlist_plans(plans_df, 1).count() == 4


def test_recommendations_maximize_team_points_over_all_plan_pairs(
    recommender, requests
):
    scored_df = recommender.score(requests, PlanSpec())
    expected_df = recommender.points_model.predict(
        candidate_plans(requests, PlanSpec())
    )
    assert collect_row_counts(scored_df.drop("points", "place")) == collect_row_counts(
        expected_df
    )
    plans_by_car = group_by_car(scored_df)
    for plans in plans_by_car.values():
        ranked = sorted(plans, key=lambda plan: (-round(plan.prediction), plan.plan_id))
        assert [plan.place for plan in ranked] == list(range(1, len(plans) + 1))

    max_points = 18
    report_df = Recommender(recommender.points_model, max_points).recommend(
        requests, PlanSpec()
    )
    recommendations = report_df.collect()
    assert len(recommendations) == len(plans_by_car) / 2
    for row in recommendations:
        a_points, b_points = (
            {plan.plan_id: plan.points for plan in plans_by_car[row.context_id, car]}
            for car in "AB"
        )
        if max(a_points.values()) >= max_points:
            b_points = {
                plan_id: min(points, max_points - 1)
                for plan_id, points in b_points.items()
            }
        assert (row.a_points, row.b_points) == (
            a_points[row.a_compounds],
            b_points[row.b_compounds],
        )
        assert row.team_points == max(
            map(sum, itertools.product(a_points.values(), b_points.values()))
        )
    assert get_physical_plan(report_df).count("Exchange hashpartitioning") == 1
    assert prescribe.recommend(None, requests).dtypes == report_df.dtypes


def test_one_recommendation_per_track_type(analysis, tmp_path):
    report_rows = prescribe.run_prescribe(
        analysis, tmp_path, PlanSpec(race_laps=70), (3, 8), SMALL_FOREST
    ).collect()
    track_types = sorted(
        row.track_type for row in analysis.select("track_type").distinct().collect()
    )
    assert [row.track_type for row in report_rows] == track_types
    assert [
        record["track_type"]
        for record in read_csv_files(tmp_path / "plans_by_track_type.csv")
    ] == track_types
    for row in report_rows:
        lengths = [int(length) for length in row.a_stints.split("/")]
        assert (row.a_grid, row.b_grid, row.b_strategy_type, sum(lengths)) == (
            3,
            8,
            "2-stop",
            70,
        )
        assert row.a_pit_laps == "/".join(map(str, itertools.accumulate(lengths[:-1])))


def test_exported_recommendations_are_sorted_by_track_type_and_points(
    analysis, requests, tmp_path
):
    prescribe.run_prescribe_for_requests(
        analysis, requests, tmp_path, forest=SMALL_FOREST
    )
    sort_keys = [
        (row["track_type"], -int(row["team_points"]))
        for row in read_csv_files(tmp_path / "plans_by_request.csv")
    ]
    assert len(sort_keys) == requests.dropna(subset=["track_type"]).count()
    assert sort_keys == sorted(sort_keys)


def test_report_is_empty_without_feasible_plans_or_training_data(analysis, tmp_path):
    assert prescribe.run_prescribe(
        analysis, tmp_path, PlanSpec(race_laps=5), (1, 9), SMALL_FOREST
    ).isEmpty()
    assert prescribe.run_prescribe(analysis.filter("false"), tmp_path).isEmpty()
    with pytest.raises(SourceError, match="race_points"):
        prescribe.train_recommender(analysis.select("track_type"))
