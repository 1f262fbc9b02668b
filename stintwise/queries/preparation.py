"""Queries for the stages that transform the raw table into the analysis table."""

from pyspark.sql import DataFrame, SparkSession

from stintwise.jobs import cleaning, prepare
from stintwise.jobs.merge import merge_sources
from stintwise.jobs.strategy import derive_features
from stintwise.sources.schemas import RAW_STOPS
from stintwise.sources.scratch import frees_scratch, new_scratch_path
from stintwise.sources.sinks import write_csv
from stintwise.sources.tables import load_race_sources


def _load_raw_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    return merge_sources(load_race_sources(spark, sf_dir))


@frees_scratch
def standardize_stop_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Normalise text, cast types, add outcome flags, and drop duplicates and implausible stops in the raw table."""
    return cleaning.standardize_records(_load_raw_table(spark, sf_dir))


@frees_scratch
def clean_stop_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute missing values in the standardised rows and drop any rows that are still incomplete."""
    return cleaning.clean_records(standardize_stop_records(spark, sf_dir))


@frees_scratch
def incomplete_rows_by_column(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count, per column, the rows dropped because they still contain nulls after imputation."""
    return cleaning.count_incomplete_rows_by_column(
        standardize_stop_records(spark, sf_dir)
    )


@frees_scratch
def derive_strategy_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add per-drive tyre and pit strategy features, relative pit losses and weather flags to the cleaned rows."""
    return derive_features(clean_stop_records(spark, sf_dir))


@frees_scratch
def prepare_analysis_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the preparation job on the merged CSV file and return the analysis table, also exported as CSV."""
    output_dir = new_scratch_path(spark)
    raw_path = write_csv(_load_raw_table(spark, sf_dir), output_dir, RAW_STOPS.name)
    return prepare.run_prepare(spark, raw_path, sf_dir, output_dir).rows


@frees_scratch
def prepare_all_teams(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build every team's analysis table using per-team statistics, and write the result partitioned by season."""
    return prepare.run_prepare_all_teams(
        load_race_sources(spark, sf_dir), new_scratch_path(spark)
    )


@frees_scratch
def clean_for_analysis(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the second, stricter cleaning pass used for reports to the analysis table."""
    return cleaning.clean_for_analysis(prepare.analysis_table(spark, sf_dir))
