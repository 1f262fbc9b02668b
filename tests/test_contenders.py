import itertools

from stintwise.plans import selection
from stintwise.plans.recommender import Recommender
from stintwise.plans.spec import PlanSpec
from tests.helpers import collect_row_counts


def test_pair_candidates_include_best_pair_despite_ties_at_points_cap(table):
    rows = [
        (context_id, car, plan_id, points)
        for context_id, plan_points in enumerate(
            itertools.product(range(24, 28), repeat=5)
        )
        for car, plan_id, points in zip("AABBB", "xyxyz", plan_points)
    ]
    numeric_cols = "grid_position num_stops first_pit_lap second_pit_lap stint1_length stint2_length stint3_length".split()
    plans_df = table(
        "context_id bigint, car string, plan_id string, points bigint", rows
    ).selectExpr(
        "*",
        "'Other' AS track_type",
        "'2-stop' AS strategy_type",
        *[f"2L AS {name}" for name in numeric_cols],
    )
    shortlist_df = selection.shortlist_plans(plans_df, 20)
    best_pairs = collect_row_counts(
        selection.best_joint_plan(
            selection.select_pair_candidates(shortlist_df, 26), 26
        )
    )
    assert best_pairs == collect_row_counts(selection.best_joint_plan(shortlist_df, 26))
    assert best_pairs.total() == 4**5


def test_pairs_only_top_plan_per_car_when_points_cap_is_unreachable(
    recommender, table, monkeypatch
):
    requests_df = table(
        "context_id bigint, track_type string, grid_a bigint, grid_b bigint",
        [(1, "Other", 3, 8)],
    )
    monkeypatch.setattr(
        "stintwise.plans.recommender.best_joint_plan", lambda plans, ceiling: plans
    )
    candidates_df = Recommender(recommender.points_model, 1000).recommend(
        requests_df, PlanSpec()
    )
    assert collect_row_counts(candidates_df.select("car", "place")) == {
        ("A", 1): 1,
        ("B", 1): 1,
    }
