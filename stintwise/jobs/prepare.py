"""Preparation job: transform the raw table into the analysis table used by reports and models."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintwise import rules
from stintwise.functions.numbers import Range
from stintwise.functions.racing import track_type
from stintwise.jobs.cleaning import (
    clean_records,
    standardize_records,
    with_result_readings,
)
from stintwise.jobs.linking import (
    RACE_HASH,
    repartition_by_race_with_grid,
    estimate_shuffle_sizes,
    grid_conflicts,
    build_grid_lookup,
    with_grid_position,
)
from stintwise.jobs.merge import merge_all_teams, merge_sources
from stintwise.jobs.strategy import (
    derive_features_with_windows,
    compute_drive_features,
    with_drive_features,
)
from stintwise.operators.columns import (
    to_pascal_case_headers,
    reorder_columns,
    round_columns,
)
from stintwise.operators.sizing import group_limit, choose_num_partitions
from stintwise.sources.schemas import ANALYSIS, DRIVERS, RACE_RESULTS, RACES, RAW_STOPS
from stintwise.sources.scratch import frees_scratch, materialize
from stintwise.sources.sinks import write_csv_tables, write_table
from stintwise.sources.tables import Sources, load_race_sources, load_tables, read_table

LOOKUP_SOURCES = (RACE_RESULTS, RACES, DRIVERS)
ALL_TEAMS_TABLE = "analysis_all_teams"
GRID_CONFLICTS_TABLE = "grid_conflicts"


@dataclass(frozen=True)
class PrepareOutput:
    """The analysis table and the lookup keys with conflicting grid positions."""

    rows: DataFrame
    grid_conflicts: DataFrame


def build_analysis_table(
    clean_df: DataFrame, grid_source: DataFrame | Sources, scope: Sequence[str] = ()
) -> DataFrame:
    """Derive features and add the grid position and track type. ``clean_df`` must contain complete races.

    ``grid_source`` is either a full, materialized ``build_grid_lookup`` result, or the sources from which to build
    a lookup for just this table's drives. The input is scanned twice and shuffled once, by race. Falls back to
    joins if any race is too large for a single task.
    """
    clean_df = clean_df.drop("fast_lap_attempts", "position_changes")
    has_lookup = isinstance(grid_source, DataFrame)
    counts = materialize(
        clean_df.groupBy(
            *(rules.RACE_NAME_COLUMNS if has_lookup else rules.DRIVE_NAME_COLUMNS)
        ).count()
    )
    lookup = (
        grid_source
        if has_lookup
        else materialize(build_grid_lookup(grid_source, wanted_by=counts))
    )
    n_rows, max_race_rows = estimate_shuffle_sizes(counts, lookup)
    if max_race_rows <= group_limit(clean_df):
        partitioned_df = repartition_by_race_with_grid(
            clean_df, lookup, choose_num_partitions(clean_df, n_rows)
        )
        features_df = derive_features_with_windows(
            partitioned_df, [RACE_HASH, *scope]
        ).drop(RACE_HASH)
        features_df = reorder_columns(features_df, last=["grid_position"])
    else:
        clean_df = materialize(clean_df)
        drive_features = with_grid_position(
            compute_drive_features(clean_df, scope), lookup
        ).drop("n_grids")
        features_df = with_drive_features(clean_df, drive_features, scope)
    track_type_expr = (
        track_type("circuit_name")
        if "circuit_name" in features_df.columns
        else F.lit(rules.UNKNOWN)
    )
    return features_df.withColumn("track_type", track_type_expr)


def prepare_table(
    raw_df: DataFrame, grid_source: DataFrame | Sources, scope: Sequence[str] = ()
) -> DataFrame:
    """Standardize and clean a raw table, then pass it to ``build_analysis_table``."""
    return build_analysis_table(
        clean_records(standardize_records(raw_df), scope), grid_source, scope
    )


@frees_scratch
def analysis_table(
    spark: SparkSession,
    input_folder: str,
    team: str = rules.TARGET_TEAM,
    years: Range = rules.STUDY_YEARS,
) -> DataFrame:
    """Build one team's analysis table directly from a source folder, without an intermediate raw table export."""
    sources = load_race_sources(spark, input_folder)
    return prepare_table(
        merge_sources(sources, team, years, with_result_readings), sources
    )


def run_prepare(
    spark: SparkSession, raw_path: str, lookup_folder: str, output_folder: str
) -> PrepareOutput:
    """Read and prepare a raw table, then export it as CSV with its published headers, along with the grid conflicts."""
    raw_df = read_table(spark, raw_path, RAW_STOPS)
    grid_lookup = materialize(
        build_grid_lookup(load_tables(spark, lookup_folder, *LOOKUP_SOURCES))
    )
    output = PrepareOutput(
        materialize(prepare_table(raw_df, grid_lookup)), grid_conflicts(grid_lookup)
    )
    export_df = to_pascal_case_headers(
        round_columns(output.rows, rules.LOSS_DECIMALS), ANALYSIS.headers
    )
    write_csv_tables(
        spark,
        {ANALYSIS.name: export_df, GRID_CONFLICTS_TABLE: output.grid_conflicts},
        output_folder,
    )
    return output


def all_teams_table(sources: Sources, years: Range = rules.STUDY_YEARS) -> DataFrame:
    """Build the analysis table for all teams, with cleaning and feature derivation scoped to each ``team``."""
    raw_df = merge_all_teams(sources, years, with_result_readings)
    return prepare_table(
        raw_df, materialize(build_grid_lookup(sources)), scope=["team"]
    )


def run_prepare_all_teams(
    sources: Sources, output_folder: str, years: Range = rules.STUDY_YEARS
) -> DataFrame:
    """Write the all-teams analysis table, partitioned by season."""
    return write_table(
        all_teams_table(sources, years),
        output_folder,
        ALL_TEAMS_TABLE,
        partition_by="season",
    )
