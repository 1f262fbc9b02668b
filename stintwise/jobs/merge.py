"""Merge job: join eight source tables into a raw table with one row per drive, pit stop and stint."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintwise import rules
from stintwise.functions.numbers import Range
from stintwise.jobs.linking import (
    NAME_KEY,
    with_race_key,
    keyed_telemetry,
    with_driver_name,
)
from stintwise.operators.columns import select_existing
from stintwise.operators.filters import filter_equals_ci, filter_range
from stintwise.operators.joins import (
    enrich,
    join_many_to_many,
    lookup_dimensions,
    filter_by_dimension,
)
from stintwise.operators.ordering import sort_rows
from stintwise.operators.sieves import prefilter_for_join
from stintwise.sources.files import exists, join_path
from stintwise.sources.schemas import RAW_STOPS, TELEMETRY_MEASURES
from stintwise.sources.scratch import materialize
from stintwise.sources.sinks import overwrite_partition, write_csv, write_table
from stintwise.sources.tables import SourceError, Sources, load_race_sources

logger = logging.getLogger(__name__)

ALL_TEAMS_TABLE = "raw_stops_all_teams"
EXPORT_ORDER = ("race_year", "race_name", "driver_name", "stop_no")

Annotation = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class MergeOutput:
    """The raw table, the path of its CSV export, and its row, race and driver counts."""

    rows: DataFrame
    csv_path: str
    n_rows: int
    n_races: int
    n_drivers: int


def filter_team_results(sources: Sources, team: str = rules.TARGET_TEAM) -> DataFrame:
    """Return the results of all constructors whose ``constructor_ref`` equals ``team``, ignoring case."""
    constructors = filter_equals_ci(sources["constructors"], "constructor_ref", team)
    return filter_by_dimension(sources["race_results"], constructors, "constructor_id")


def enrich_results(
    results: DataFrame, sources: Sources, years: Range = rules.STUDY_YEARS
) -> DataFrame:
    """Filter results to ``years`` and join the race, circuit, driver and status dimensions."""
    races = with_race_key(filter_range(sources["races"], {"race_year": years}))
    lookups = [
        (sources["circuits"], "circuit_id"),
        (with_driver_name(sources["drivers"]), "driver_id"),
        (sources["statuses"], "status_id"),
    ]
    return lookup_dimensions(results.join(races, "race_id"), lookups)


def _merge(
    results: DataFrame,
    sources: Sources,
    years: Range,
    annotate: Annotation | None,
    of_one_team: bool,
) -> DataFrame:
    enriched_df = enrich_results(results, sources, years)
    pit_stops = sources["pit_stops"]
    annotated_df = annotate(enriched_df) if annotate else enriched_df
    output_columns = [
        "team",
        *RAW_STOPS.columns,
        *annotated_df.drop(*enriched_df.columns).columns,
    ]
    if of_one_team:
        pit_stops = prefilter_for_join(pit_stops, results, rules.DRIVE_ID_COLUMNS)
    result_stops = join_many_to_many(
        annotated_df, pit_stops, rules.DRIVE_ID_COLUMNS, left_keys=results
    )
    result_stops = materialize(
        select_existing(result_stops, dict.fromkeys([*NAME_KEY, *output_columns]))
    )
    telemetry = filter_range(sources["telemetry"], {"season": years})
    if of_one_team:
        # race_key is expensive to compute, so prefilter to the team's drivers first.
        telemetry = prefilter_for_join(
            telemetry, result_stops, ["season", "driver_name"]
        )
    stints = keyed_telemetry(telemetry)
    merged_df = enrich(
        result_stops,
        select_existing(stints, [*NAME_KEY, *TELEMETRY_MEASURES]),
        NAME_KEY,
        few_match=of_one_team,
    )
    return select_existing(merged_df, output_columns)


def merge_sources(
    sources: Sources,
    team: str = rules.TARGET_TEAM,
    years: Range = rules.STUDY_YEARS,
    annotate: Annotation | None = None,
) -> DataFrame:
    """Build the raw table for one team.

    Each stop is joined to every stint of its drive, so two stops and three stints produce six rows.
    Results without a stop are dropped; stops without telemetry are kept with null telemetry columns.
    ``annotate`` may add columns to the enriched results before the joins fan them out. These columns come last.
    """
    return _merge(
        filter_team_results(sources, team), sources, years, annotate, of_one_team=True
    )


def merge_all_teams(
    sources: Sources,
    years: Range = rules.STUDY_YEARS,
    annotate: Annotation | None = None,
) -> DataFrame:
    """Build the raw table for all teams in one pass, with the lowercase ``constructor_ref`` as ``team``."""
    teams = (
        sources["constructors"]
        .select("constructor_id", F.lower("constructor_ref").alias("team"))
        .dropna()
    )
    return _merge(
        sources["race_results"].join(teams, "constructor_id"),
        sources,
        years,
        annotate,
        of_one_team=False,
    )


def run_merge(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    team: str = rules.TARGET_TEAM,
    years: Range = rules.STUDY_YEARS,
) -> MergeOutput:
    """Merge one team's sources, export the raw table as sorted CSV, and count its rows, races and drivers."""
    raw_df = materialize(
        merge_sources(load_race_sources(spark, input_folder), team, years)
    )
    csv_path = write_csv(sort_rows(raw_df, EXPORT_ORDER), output_folder, RAW_STOPS.name)
    counts = raw_df.agg(
        F.count("*"),
        F.count_distinct("race_year", "race_name"),
        F.count_distinct("driver_name"),
    )
    n_rows, n_races, n_drivers = counts.first()
    logger.info(
        "Merged %d rows of %d races and %d drivers into %s",
        n_rows,
        n_races,
        n_drivers,
        csv_path,
    )
    return MergeOutput(raw_df, csv_path, n_rows, n_races, n_drivers)


def run_merge_all_teams(
    sources: Sources, output_folder: str, years: Range = rules.STUDY_YEARS
) -> DataFrame:
    """Write the all-teams raw table, partitioned by year, and return the written table."""
    return write_table(
        merge_all_teams(sources, years),
        output_folder,
        ALL_TEAMS_TABLE,
        partition_by="race_year",
    )


def run_season_refresh(sources: Sources, output_folder: str, season: int) -> DataFrame:
    """Rebuild and overwrite one season's partition of the all-teams table, and return the full table."""
    if not exists(
        sources["races"].sparkSession,
        join_path(output_folder, f"{ALL_TEAMS_TABLE}.parquet"),
    ):
        raise SourceError(f"{output_folder} has no table {ALL_TEAMS_TABLE} to refresh")
    season_df = merge_all_teams(sources, Range(season, season))
    return overwrite_partition(
        season_df, output_folder, ALL_TEAMS_TABLE, "race_year", season
    )


def compute_season_coverage(all_teams_df: DataFrame) -> DataFrame:
    """Count the rows, races, drivers and rows with a stint per year and team in the all-teams table."""
    return all_teams_df.groupBy("race_year", "team").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("race_name").alias("n_races"),
        F.count_distinct("driver_name").alias("n_drivers"),
        F.count("stint").alias("n_with_stint"),
    )
