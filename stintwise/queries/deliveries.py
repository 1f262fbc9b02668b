"""Queries for CSV ingestion and export, and data quality checks on the source tables."""

from pyspark.sql import DataFrame, SparkSession

from stintwise.jobs import audit, ingest, profile, stints
from stintwise.sources.csv import CsvTexts, read_exported_csv
from stintwise.sources.schemas import (
    PIT_STOPS,
    RACE_RESULTS,
    RACE_SOURCES,
    TELEMETRY,
    TELEMETRY_FILES,
)
from stintwise.sources.scratch import frees_scratch, new_scratch_path
from stintwise.sources.tables import load_table, load_tables, ensure_parallelism


@frees_scratch
def normalize_file_headers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each input file's headers with their normalised names, flagging duplicates and merge artefacts."""
    return ingest.describe_headers(load_table(spark, sf_dir, TELEMETRY_FILES))


@frees_scratch
def ingest_telemetry_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest all input files into one typed table and return it. Records with extra fields are quarantined."""
    ingested, _ = ingest.run_ingest(
        ensure_parallelism(load_table(spark, sf_dir, TELEMETRY_FILES)),
        new_scratch_path(spark),
    )
    return ingested


@frees_scratch
def quarantined_telemetry_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return records that have more fields than their header, including the raw text for the vendor to fix."""
    return CsvTexts(load_table(spark, sf_dir, TELEMETRY_FILES)).overlong_records()


@frees_scratch
def profile_delivered_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile each column of the input files, returning its type (inferred from all records) and statistics."""
    return profile.run_profile_from_text(
        ensure_parallelism(load_table(spark, sf_dir, TELEMETRY_FILES)),
        new_scratch_path(spark),
    )


@frees_scratch
def telemetry_csv_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export telemetry to CSV and read it back as the next stage would. Only missing-value markers change."""
    path = stints.run_telemetry_export(
        ensure_parallelism(load_table(spark, sf_dir, TELEMETRY)),
        new_scratch_path(spark),
    )
    return read_exported_csv(spark, path, TELEMETRY)


@frees_scratch
def sort_stint_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export all stint records as sorted CSV files and return them with row numbers in export order."""
    return stints.run_sorted_export(
        load_table(spark, sf_dir, TELEMETRY), new_scratch_path(spark)
    )


@frees_scratch
def source_table_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the rows, columns, distinct rows, distinct keys and orphaned rows in each source table."""
    return audit.compute_source_counts(load_tables(spark, sf_dir, *RACE_SOURCES))


@frees_scratch
def cleaning_rule_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the source rows in which each validation rule would drop the row or set a value to null."""
    return audit.audit_validation_rules(
        load_tables(spark, sf_dir, PIT_STOPS, RACE_RESULTS, TELEMETRY)
    )
