"""Queries for race strategy planning and for running the study end to end."""

from pyspark.sql import DataFrame, SparkSession

from stintwise.jobs import prescribe
from stintwise.jobs.backtest import backtest_plans
from stintwise.jobs.prepare import analysis_table
from stintwise.jobs.study import Study
from stintwise.plans import candidates
from stintwise.session import create_empty_df
from stintwise.sources.schemas import PLAN_CONTEXTS
from stintwise.sources.scratch import frees_scratch, new_scratch_path
from stintwise.sources.tables import load_table, ensure_parallelism

_SCORED_PLAN_SCHEMA = (
    "context_id bigint, car string, plan_id string, track_type string, grid_position bigint, "
    "first_pit_lap bigint, prediction double, points bigint, place int"
)


@frees_scratch
def candidate_plans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Generate one-stop and two-stop plans for both cars in each planning request."""
    return candidates.candidate_plans(
        ensure_parallelism(load_table(spark, sf_dir, PLAN_CONTEXTS)),
        prescribe.DEFAULT_PLANS,
    )


@frees_scratch
def score_candidate_plans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each request's candidate plans with the trained points model and rank them per car."""
    empty_df = create_empty_df(spark, _SCORED_PLAN_SCHEMA)
    recommender = prescribe.train_recommender(analysis_table(spark, sf_dir))
    if recommender is None:
        return empty_df
    scored_df = recommender.score(
        load_table(spark, sf_dir, PLAN_CONTEXTS), prescribe.DEFAULT_PLANS
    )
    return scored_df.select(*empty_df.columns)


@frees_scratch
def recommend_plans_by_track_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend the best pair of plans per track type for two front-row cars, based on historical data."""
    return prescribe.run_prescribe(
        analysis_table(spark, sf_dir), new_scratch_path(spark)
    )


@frees_scratch
def recommend_plans_for_contexts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend the best pair of plans for each planning request, based on historical data."""
    requests_df = load_table(spark, sf_dir, PLAN_CONTEXTS)
    return prescribe.run_prescribe_for_requests(
        analysis_table(spark, sf_dir), requests_df, new_scratch_path(spark)
    )


@frees_scratch
def optimize_pit_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the best plan per request and car over all allowed first pit laps, and the pit window with equal points."""
    recommender = prescribe.train_recommender(analysis_table(spark, sf_dir))
    return prescribe.optimize_plans(
        recommender, ensure_parallelism(load_table(spark, sf_dir, PLAN_CONTEXTS))
    )


@frees_scratch
def backtest_planner(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each drive's actual strategy with the plan recommended by a model trained on earlier seasons."""
    return backtest_plans(analysis_table(spark, sf_dir))


@frees_scratch
def run_full_study(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the study's five stages, persisting outputs between them, and return each output's row count."""
    return Study(spark, sf_dir, new_scratch_path(spark)).run()
