"""Queries that run a streaming job over all available input and return the stored result."""

from pyspark.sql import DataFrame, SparkSession

from stintwise.sources.scratch import frees_scratch, new_scratch_path
from stintwise.streaming import catalog


@frees_scratch
def stream_clean_pit_stops(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the valid, deduplicated stops from the pit stop stream."""
    job, feed = catalog.clean_stops(spark, sf_dir, new_scratch_path(spark))
    return job.catch_up(feed)


@frees_scratch
def stream_drive_strategy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the current pit strategy per race and driver, after applying all records and corrections."""
    job, feed = catalog.drive_strategy(spark, sf_dir, new_scratch_path(spark))
    return job.catch_up(feed)


@frees_scratch
def stream_daily_team_pit_times(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate pit stop counts and durations per team and day."""
    job, feed = catalog.daily_team_times(spark, sf_dir, new_scratch_path(spark))
    return job.catch_up(feed)


@frees_scratch
def stream_stop_telemetry_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each pit stop to its stint's telemetry records from the following 24 hours."""
    job, feed = catalog.stop_telemetry_join(spark, sf_dir, new_scratch_path(spark))
    return job.catch_up(feed)


@frees_scratch
def stream_telemetry_file_upserts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the telemetry files and return the latest record for each stint."""
    job, feed = catalog.file_upserts(spark, sf_dir, new_scratch_path(spark))
    return job.catch_up(feed)


@frees_scratch
def stream_plan_recommendations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the best pair of plans for each streamed request, using a model trained before the stream starts."""
    job, feed = catalog.plan_answers(spark, sf_dir, new_scratch_path(spark))
    return job.catch_up(feed)
