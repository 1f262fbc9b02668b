"""Recommendation job: train a race points model on historical data and recommend a plan for each of the two cars."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintwise import rules
from stintwise.jobs.predict import POINTS, build_modelling_table, build_points_task
from stintwise.models.estimators import ForestSpec, fit_forest_regressor
from stintwise.operators.ordering import sort_rows
from stintwise.plans.recommender import Recommender
from stintwise.plans.selection import REPORT_SCHEMA
from stintwise.plans.spec import PlanSpec
from stintwise.plans.windows import WINDOW_SCHEMA, find_pit_windows
from stintwise.session import create_empty_df
from stintwise.sources.schemas import ANALYSIS
from stintwise.sources.scratch import materialize
from stintwise.sources.sinks import write_csv
from stintwise.sources.tables import require_columns

PLAN_FOREST = ForestSpec(trees=200)
DEFAULT_PLANS = PlanSpec()
FRONT_ROW_SLOTS = (1, 2)
PLAN_FEATURES = (*rules.PLAN_NUMERIC_FEATURES, *rules.CATEGORICAL_FEATURES)


def _fit_recommender(modelling_df: DataFrame, forest: ForestSpec) -> Recommender | None:
    require_columns(modelling_df, ANALYSIS.name, (POINTS, "track_type"))
    training_set = build_points_task(
        modelling_df, numeric=rules.PLAN_NUMERIC_FEATURES
    ).training
    if not training_set.can_regress:
        return None
    (max_points,) = modelling_df.agg(F.max(POINTS)).first()
    return Recommender(
        fit_forest_regressor(training_set, forest), math.trunc(max_points)
    )


def train_recommender(
    analysis_df: DataFrame, forest: ForestSpec = PLAN_FOREST
) -> Recommender | None:
    """Train a recommender on the features available at planning time. Return None if there is no training data."""
    return _fit_recommender(build_modelling_table(analysis_df, PLAN_FEATURES), forest)


def recommend(
    recommender: Recommender | None, contexts: DataFrame, spec: PlanSpec = DEFAULT_PLANS
) -> DataFrame:
    """Return the best pair of plans for each request that has a feasible plan, or no rows without a recommender."""
    return (
        recommender.recommend(contexts, spec)
        if recommender
        else create_empty_df(contexts.sparkSession, REPORT_SCHEMA)
    )


def optimize_plans(
    recommender: Recommender | None, contexts: DataFrame, spec: PlanSpec = DEFAULT_PLANS
) -> DataFrame:
    """Return each car's best plan across all first pit laps, with its pit window, or no rows without a recommender."""
    if recommender is None:
        return create_empty_df(contexts.sparkSession, WINDOW_SCHEMA)
    return find_pit_windows(contexts, recommender.points_model, spec)


def _write_report(report: DataFrame, output_folder: str, name: str) -> DataFrame:
    sorted_df = sort_rows(
        materialize(report), ["track_type", "team_points"], descending=["team_points"]
    )
    write_csv(sorted_df, output_folder, name)
    return sorted_df


def run_prescribe(
    analysis_df: DataFrame,
    output_folder: str,
    spec: PlanSpec = DEFAULT_PLANS,
    grid_positions: tuple[int, int] = FRONT_ROW_SLOTS,
    forest: ForestSpec = PLAN_FOREST,
) -> DataFrame:
    """Recommend a pair of plans for each track type in the analysis table, given the two cars' grid positions."""
    modelling_df = build_modelling_table(analysis_df, PLAN_FEATURES)
    recommender = _fit_recommender(modelling_df, forest)
    contexts = (
        modelling_df.select("track_type")
        .distinct()
        .withColumns(
            {
                "context_id": F.xxhash64("track_type"),
                "grid_a": F.lit(grid_positions[0]),
                "grid_b": F.lit(grid_positions[1]),
            }
        )
    )
    report = recommend(recommender, contexts, spec).drop("context_id")
    return _write_report(report, output_folder, "plans_by_track_type")


def run_prescribe_for_requests(
    analysis_df: DataFrame,
    contexts: DataFrame,
    output_folder: str,
    spec: PlanSpec = DEFAULT_PLANS,
    forest: ForestSpec = PLAN_FOREST,
) -> DataFrame:
    """Train one model and recommend plans for every request, sorted by track type and descending team points."""
    report = recommend(train_recommender(analysis_df, forest), contexts, spec)
    return _write_report(report, output_folder, "plans_by_request")
