"""Queries that join the source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintwise import rules
from stintwise.jobs import linking, merge, relinking
from stintwise.operators.filters import nullify_out_of_range
from stintwise.operators.pairs import pair_within_group
from stintwise.sources.schemas import (
    CIRCUITS,
    CONSTRUCTORS,
    DRIVERS,
    PIT_STOPS,
    RACE_RESULTS,
    RACES,
    STATUSES,
    TELEMETRY,
)
from stintwise.sources.scratch import frees_scratch, materialize, new_scratch_path
from stintwise.sources.sinks import write_csv
from stintwise.sources.tables import load_race_sources, load_table, load_tables


@frees_scratch
def team_results_with_dimensions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the target team's results for the study period, joined to driver, race, circuit and status."""
    sources = load_tables(
        spark, sf_dir, RACE_RESULTS, CONSTRUCTORS, DRIVERS, RACES, CIRCUITS, STATUSES
    )
    return merge.enrich_results(merge.filter_team_results(sources), sources).select(
        "result_id",
        "race_year",
        "race_name",
        "race_date",
        "circuit_name",
        "locality",
        "country",
        "forename",
        "surname",
        "driver_code",
        "grid",
        "finish_position",
        "race_points",
        "status_text",
    )


@frees_scratch
def merge_race_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the target team's raw table (one row per race, driver, pit stop and stint) and export it as sorted CSV."""
    return merge.run_merge(spark, sf_dir, new_scratch_path(spark)).rows


@frees_scratch
def merge_all_teams(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the raw table for all teams and store it partitioned by year."""
    return merge.run_merge_all_teams(
        load_race_sources(spark, sf_dir), new_scratch_path(spark)
    )


@frees_scratch
def telemetry_match_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count, per season, the results that join to telemetry by name and those that match only on normalised keys."""
    return linking.compute_match_coverage(
        load_tables(spark, sf_dir, RACE_RESULTS, RACES, DRIVERS, TELEMETRY)
    )


@frees_scratch
def lookup_grid_positions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Look up each stint row's grid position by normalised race and driver names. Conflicts are written to CSV."""
    sources = load_tables(spark, sf_dir, RACE_RESULTS, RACES, DRIVERS, TELEMETRY)
    grid_lookup = materialize(linking.build_grid_lookup(sources))
    write_csv(
        linking.grid_conflicts(grid_lookup), new_scratch_path(spark), "grid_conflicts"
    )
    return linking.with_grid_position(
        sources["telemetry"].select(*rules.STINT_NAME_COLUMNS), grid_lookup
    )


@frees_scratch
def grid_slot_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the (season, race, driver) keys that get no grid position because their results conflict."""
    return linking.grid_conflicts(
        linking.build_grid_lookup(
            load_tables(spark, sf_dir, RACE_RESULTS, RACES, DRIVERS)
        )
    )


@frees_scratch
def stops_matched_to_stints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Match each pit stop to the stint it ends, avoiding join fan-out across stints."""
    return linking.stops_matched_to_stints(
        load_tables(spark, sf_dir, PIT_STOPS, RACES, DRIVERS, TELEMETRY)
    )


@frees_scratch
def teammate_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per pair of teammates in each race, with their combined points."""
    group_keys = ["race_id", "constructor_id"]
    results = load_table(spark, sf_dir, RACE_RESULTS).drop(
        "status_id", "finish_position"
    )
    cleaned_results = nullify_out_of_range(
        results, {"race_points": rules.RECORDED_POINTS_RANGE}
    )
    return pair_within_group(
        cleaned_results, group_keys, member="driver_id", row_id="result_id"
    ).select(
        F.col("a.result_id").alias("result_id_a"),
        F.col("b.result_id").alias("result_id_b"),
        *group_keys,
        F.col("a.grid").alias("grid_a"),
        F.col("b.grid").alias("grid_b"),
        F.col("a.race_points").alias("points_a"),
        F.col("b.race_points").alias("points_b"),
        (F.col("a.race_points") + F.col("b.race_points")).alias("team_points"),
    )


@frees_scratch
def link_garbled_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fuzzy-match unmatched telemetry names to race results, assigning IDs only when the closest match is unique."""
    return relinking.fuzzy_match_names(
        load_tables(spark, sf_dir, TELEMETRY, RACE_RESULTS, RACES, DRIVERS)
    )
