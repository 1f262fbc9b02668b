"""Update the analysis table incrementally as reports and corrections arrive, without a full refresh.

An analysis row depends on the reports of its own race, and on the rest of the table only through imputed values. A load
therefore rebuilds the races it has reports for, and those with a null whose fill value it has changed. Fill values come
from a stored frequency table, from which a race's old rows are subtracted when its new ones are added.

Each table commits a load atomically together with the load number, and the analysis table commits last. An interrupted
update therefore leaves the analysis table unchanged, and rerunning the same load resumes where it stopped.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintwise import rules
from stintwise.functions.common import any_of
from stintwise.functions.numbers import Range
from stintwise.functions.text import plain_text
from stintwise.jobs.cleaning import (
    MEDIAN_FILLED,
    MODE_FILLED,
    filter_complete_records,
    standardize_records,
)
from stintwise.jobs.linking import NAME_KEY, with_race_key, keyed_telemetry
from stintwise.jobs.merge import enrich_results, merge_sources, filter_team_results
from stintwise.jobs.prepare import build_analysis_table
from stintwise.jobs.stops import current_versions
from stintwise.operators.columns import (
    existing_columns,
    select_existing,
    with_pushdown_barrier,
)
from stintwise.operators.joins import join_null_safe, prune_to_key_range
from stintwise.operators.tallies import Fills, add_up, build_frequency_table
from stintwise.session import map_concurrently
from stintwise.sources.files import exists, join_path, publish_text, read_text
from stintwise.sources.schemas import PIT_STOPS, TELEMETRY_MEASURES
from stintwise.sources.scratch import materialize, scratch_scope
from stintwise.sources.stored import Layout, StoredTable
from stintwise.sources.tables import SourceError, Sources, require_columns

logger = logging.getLogger(__name__)

# Races with the same season and normalised name are one race in the analysis. This column holds their smallest id.
_RACE = "race_no"
_LOSS_TOLERANCE = 1e-8


def _compute_last_loads(
    old_df: DataFrame, new_df: DataFrame, load_no: int
) -> DataFrame:
    """Return ``last_load`` per drive: ``load_no`` if its row count or any value changed, else the previous value."""
    loss_columns = existing_columns(new_df, rules.LOSS_DECIMALS)
    combined_df = old_df.unionByName(new_df, allowMissingColumns=True)
    change_conditions = [2 * F.count("last_load") != F.count("*")]
    change_conditions += [
        F.max(name) - F.min(name) >= _LOSS_TOLERANCE for name in loss_columns
    ]
    versions_df = combined_df.groupBy(
        *[name for name in new_df.columns if name not in loss_columns]
    ).agg(
        F.when(any_of(change_conditions), load_no)
        .otherwise(F.max("last_load"))
        .alias("last_load")
    )
    return versions_df.groupBy(*rules.DRIVE_NAME_COLUMNS).agg(
        F.max("last_load").alias("last_load")
    )


def _read_race_rows(table: StoredTable, races: DataFrame) -> DataFrame:
    return table.read_near(races).join(races, _RACE, "left_semi")


def _replace_races(
    table: StoredTable, races: DataFrame, rows: DataFrame, load_no: int
) -> None:
    table.merge(
        races,
        lambda existing_df: existing_df.join(races, _RACE, "left_anti").unionByName(
            rows
        ),
        load_no,
    )


@dataclass(frozen=True)
class AnalysisStore:
    """A folder holding one team's analysis table and the state needed to update it. Supports one writer at a time.

    Tables are range-partitioned by race id, so a load reads and rewrites only the partitions of the races it rebuilds.
    """

    spark: SparkSession
    folder: str
    team: str = rules.TARGET_TEAM
    years: Range = rules.STUDY_YEARS
    races_per_partition: int = 512

    def read(self) -> DataFrame:
        """Read the analysis table as of the last committed load. ``last_load`` is the last to change a row's drive."""
        return (
            StoredTable(self.spark, join_path(self.folder, "analysis"))
            .read()
            .drop(_RACE)
        )

    def has_load(self, load_no: int) -> bool:
        """Return whether the given load has been fully applied."""
        try:
            return load_no < 1 or StoredTable(
                self.spark, join_path(self.folder, "analysis")
            ).has_batch(load_no)
        except FileNotFoundError:
            return False

    def apply_load(self, load_no: int, sources: Sources) -> int:
        """Apply the next load, numbered from 1, and return the number of races rebuilt. Reapplying a load is a no-op.

        In ``sources``, ``pit_stops`` and ``telemetry`` hold the load's reports; the other tables must not change for
        races that already have reports. Pit stops are upserted, keeping the latest report, and telemetry is appended.
        """
        if self.has_load(load_no):
            return 0
        if not self.has_load(load_no - 1):
            raise SourceError(
                f"Load {load_no - 1} has not been applied to {self.folder}, or not to its end"
            )
        require_columns(sources["pit_stops"], PIT_STOPS.name, tuple(PIT_STOPS.columns))
        with scratch_scope(self.spark):
            sources = {**sources, "races": self._numbered_races(sources["races"])}
            reported_races, new_records = self._take_reports(sources, load_no)
            records_table, fills = self._take_records(
                reported_races, new_records, load_no
            )
            reimputed_df = fills.rows_filled_otherwise(
                records_table.read(), self._fills_after(load_no - 1)
            )
            races = materialize(
                reported_races.union(reimputed_df.select(_RACE)).distinct()
            )
            self._rebuild(
                races,
                fills.apply(_read_race_rows(records_table, races)),
                sources,
                load_no,
            )
            n_races = races.count()
        logger.info("Load %d rebuilt %d races", load_no, n_races)
        return n_races

    def _table(
        self, name: str, template_df: DataFrame, layout: Layout | None = None
    ) -> StoredTable:
        schema = ", ".join(map(" ".join, template_df.dtypes))
        layout = layout or Layout.by_ids(_RACE, self.races_per_partition)
        return StoredTable.open_or_create(
            self.spark, join_path(self.folder, name), schema, layout
        )

    def _fills_path(self, load_no: int) -> str:
        return join_path(self.folder, "fills", f"{load_no}.json")

    def _fills_after(self, load_no: int) -> Fills:
        return (
            Fills.from_json(read_text(self.spark, self._fills_path(load_no)))
            if load_no
            else Fills("season", {})
        )

    @staticmethod
    def _numbered_races(races: DataFrame) -> DataFrame:
        normalized_df = with_pushdown_barrier(races, {"_name": plain_text("race_name")})
        race_numbers = normalized_df.groupBy("race_year", "_name").agg(
            F.min("race_id").alias(_RACE)
        )
        return materialize(
            join_null_safe(normalized_df, race_numbers, ["race_year", "_name"]).drop(
                "_name"
            )
        )

    def _own_reports(self, sources: Sources) -> list[DataFrame]:
        """Filter the load's stops and stints to the team's drives, and add their ``race_no``."""
        stops = sources["pit_stops"].dropna(subset=["stop_no"])
        stints = keyed_telemetry(
            select_existing(
                sources["telemetry"], [*rules.DRIVE_NAME_COLUMNS, *TELEMETRY_MEASURES]
            )
        )
        telemetry_races = with_race_key(sources["races"]).join(
            stints, ["season", "race_key"], "left_semi"
        )
        race_ids = stops.select("race_id").union(telemetry_races.select("race_id"))
        results = prune_to_key_range(sources["race_results"], race_ids, "race_id")
        drives = enrich_results(
            filter_team_results({**sources, "race_results": results}, self.team),
            sources,
            self.years,
        )
        drives = materialize(drives.select(*rules.DRIVE_ID_COLUMNS, *NAME_KEY, _RACE))
        team_reports = [
            stops.join(
                drives.select(*rules.DRIVE_ID_COLUMNS, _RACE).distinct(),
                list(rules.DRIVE_ID_COLUMNS),
            ),
            stints.join(
                drives.select(*NAME_KEY, _RACE).distinct(), list(NAME_KEY)
            ).drop("race_key"),
        ]
        return map_concurrently(self.spark, materialize, team_reports)

    def _take_reports(
        self, sources: Sources, load_no: int
    ) -> tuple[DataFrame, DataFrame]:
        """Merge the load's reports into storage. Return the affected races and their current standardised records."""
        new_reports = dict(zip(("pit_stops", "telemetry"), self._own_reports(sources)))
        races = materialize(
            new_reports["pit_stops"]
            .select(_RACE)
            .union(new_reports["telemetry"].select(_RACE))
            .distinct()
        )
        # The prepare job deduplicates rows, so duplicate stints need not be stored.
        combiners = {
            "pit_stops": current_versions,
            "telemetry": lambda stints: stints.distinct(),
        }

        def merge_reports(name: str) -> DataFrame:
            table = self._table(name, new_reports[name])
            table.merge(new_reports[name], combiners[name], load_no)
            return _read_race_rows(table, races).drop(_RACE)

        merged_reports = dict(
            zip(new_reports, map_concurrently(self.spark, merge_reports, new_reports))
        )
        affected_races = sources["races"].join(races, _RACE, "left_semi")
        results = prune_to_key_range(sources["race_results"], affected_races, "race_id")
        raw_df = merge_sources(
            {
                **sources,
                **merged_reports,
                "races": affected_races,
                "race_results": results,
            },
            self.team,
            self.years,
        )
        race_numbers = affected_races.select("race_year", "race_name", _RACE).distinct()
        return races, standardize_records(
            join_null_safe(raw_df, race_numbers, ["race_year", "race_name"])
        )

    def _take_records(
        self, races: DataFrame, new_records: DataFrame, load_no: int
    ) -> tuple[StoredTable, Fills]:
        """Replace the stored records of the given races. Return the records table and the updated fill values."""
        records_table = self._table("records", new_records)
        retractions_df = _read_race_rows(records_table, races).withColumn(
            "_sign", F.lit(-1)
        )
        changes_df = new_records.withColumn("_sign", F.lit(1)).unionByName(
            retractions_df
        )
        imputed_columns = existing_columns(
            new_records, MEDIAN_FILLED
        ), existing_columns(new_records, MODE_FILLED)
        count_deltas = materialize(
            build_frequency_table(
                changes_df, "season", *imputed_columns, weight=F.col("_sign")
            )
        )
        frequency_table = self._table("tally", count_deltas, Layout.by_ids("season", 1))
        # Update the frequency table first: once the records are replaced, a retry could not subtract the old rows.
        frequency_table.merge(count_deltas, add_up, load_no)
        _replace_races(records_table, races, new_records, load_no)
        if not exists(self.spark, self._fills_path(load_no)):
            publish_text(
                self.spark,
                self._fills_path(load_no),
                Fills.from_tally(frequency_table.read(), "season").to_json(),
            )
        return records_table, self._fills_after(load_no)

    def _rebuild(
        self, races: DataFrame, imputed_df: DataFrame, sources: Sources, load_no: int
    ) -> None:
        rows = materialize(
            build_analysis_table(filter_complete_records(imputed_df), sources)
        )
        table = self._table("analysis", rows.withColumn("last_load", F.lit(load_no)))
        last_loads = _compute_last_loads(_read_race_rows(table, races), rows, load_no)
        _replace_races(
            table,
            races,
            join_null_safe(rows, materialize(last_loads), rules.DRIVE_NAME_COLUMNS),
            load_no,
        )
