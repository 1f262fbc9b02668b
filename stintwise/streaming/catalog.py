"""Registry of streaming job factories. Each takes a source and an output folder and returns a job and its stream."""

from pyspark.sql import DataFrame, SparkSession

from stintwise.jobs.prepare import analysis_table
from stintwise.jobs.prescribe import train_recommender
from stintwise.sources import schemas
from stintwise.sources.tables import load_table, load_tables
from stintwise.streaming.feeds import FeedJob, read_feed
from stintwise.streaming.pit_stops import (
    CleanStopsJob,
    DailyTeamPitTimesJob,
    DriveStrategyJob,
)
from stintwise.streaming.requests import PlanRecommendationJob
from stintwise.streaming.telemetry import StopTelemetryJoinJob, TelemetryFileUpsertJob

JobWithStream = tuple[FeedJob, DataFrame]


def clean_stops(spark: SparkSession, sources: str, output: str) -> JobWithStream:
    """Build the job that validates and deduplicates the pit stop feed."""
    return CleanStopsJob(spark, output), read_feed(spark, sources, schemas.PIT_STOPS)


def drive_strategy(spark: SparkSession, sources: str, output: str) -> JobWithStream:
    """Build the job that tracks each drive's current strategy from the pit stop feed."""
    return DriveStrategyJob(spark, output), read_feed(spark, sources, schemas.PIT_STOPS)


def daily_team_times(spark: SparkSession, sources: str, output: str) -> JobWithStream:
    """Build the job that aggregates daily pit times per team from the pit stop feed and the stored race results."""
    results_df = load_table(spark, sources, schemas.RACE_RESULTS)
    job = DailyTeamPitTimesJob(spark, output, results_df)
    return job, read_feed(spark, sources, schemas.PIT_STOPS)


def stop_telemetry_join(
    spark: SparkSession, sources: str, output: str
) -> JobWithStream:
    """Build the job that joins the pit stop and telemetry feeds via the race and driver dimension tables."""
    events_df = StopTelemetryJoinJob.events(
        read_feed(spark, sources, schemas.PIT_STOPS),
        read_feed(spark, sources, schemas.TELEMETRY),
        load_tables(spark, sources, schemas.RACES, schemas.DRIVERS),
    )
    return StopTelemetryJoinJob(spark, output), events_df


def file_upserts(spark: SparkSession, sources: str, output: str) -> JobWithStream:
    """Build the job that upserts the latest record for each stint from the telemetry file feed."""
    return TelemetryFileUpsertJob(spark, output), read_feed(
        spark, sources, schemas.TELEMETRY_FILES
    )


def plan_answers(spark: SparkSession, sources: str, output: str) -> JobWithStream:
    """Build the job that serves planning requests using a model trained on the analyzed team's history."""
    job = PlanRecommendationJob(
        spark, output, lambda: train_recommender(analysis_table(spark, sources))
    )
    return job, read_feed(spark, sources, schemas.PLAN_CONTEXTS)


STREAMS = {
    "clean-stops": clean_stops,
    "drive-strategy": drive_strategy,
    "daily-team-times": daily_team_times,
    "stop-telemetry-join": stop_telemetry_join,
    "file-upserts": file_upserts,
    "plan-answers": plan_answers,
}
