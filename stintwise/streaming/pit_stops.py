"""Streaming jobs for the live feed of pit stop reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintwise import rules
from stintwise.functions.racing import strategy_type
from stintwise.jobs.linking import get_drive_teams
from stintwise.jobs.stops import (
    VALID_STATUS,
    RACE_RANGE_LAYOUT,
    filter_valid_stop_laps,
    filter_valid_stop_durations,
    with_validation_status,
)
from stintwise.operators.joins import join_null_safe, prune_to_key_range
from stintwise.sources.schemas import PIT_STOPS
from stintwise.sources.stored import Layout, StoredTable
from stintwise.streaming.feeds import DAYS_PER_PARTITION, FeedJob

_VALID_STOP_NUMBERS = range(
    rules.STOP_NUMBER_RANGE.low, rules.STOP_NUMBER_RANGE.high + 1
)


def _get_new_rows(df: DataFrame, table: StoredTable) -> DataFrame:
    """Return the distinct rows of ``df`` that are not already in the table."""
    return join_null_safe(df.distinct(), table.read_near(df), df.columns, "left_anti")


class CleanStopsJob(FeedJob):
    """Validates reports and appends the deduplicated valid stops. Invalid reports go to ``quarantine``."""

    _STOP = "race_id bigint, driver_id bigint, stop_no bigint, pit_lap bigint, pit_seconds double"

    def __init__(
        self, spark: SparkSession, folder: str, layout: Layout = RACE_RANGE_LAYOUT
    ):
        super().__init__(spark, folder)
        self.stops = self._table("clean_stops", self._STOP, layout)
        self.quarantine = self._table(
            "quarantine", f"{PIT_STOPS.schema}, pit_seconds double, verdict string"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return with_validation_status(stream_df)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        is_valid = F.col("verdict") == VALID_STATUS
        valid_df = batch_df.filter(is_valid).select(
            *rules.STOP_ID_COLUMNS, "pit_lap", "pit_seconds"
        )
        self.stops.append(_get_new_rows(valid_df, self.stops), batch_id)
        self.quarantine.append(batch_df.filter(~is_valid), batch_id)

    def result(self) -> DataFrame:
        return self.stops.read()


class DriveStrategyJob(FeedJob):
    """Maintains one current row per drive with its stop count and first two pit laps.

    Each row also stores the latest report for every valid stop number in a fixed-size array, so corrections
    and late reports can be merged without re-reading the drive's earlier reports.
    """

    _DRIVE = (
        "race_id bigint, driver_id bigint, num_stops bigint, strategy_type string, first_pit_lap bigint, "
        "second_pit_lap bigint, updated_at timestamp_ntz, "
        "latest_reports array<struct<recorded_at: timestamp_ntz, pit_lap: bigint>>"
    )

    def __init__(
        self, spark: SparkSession, folder: str, layout: Layout = RACE_RANGE_LAYOUT
    ):
        super().__init__(spark, folder)
        self.drives = self._table("drives", self._DRIVE, layout)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        report = F.struct("recorded_at", "pit_lap")
        stop_no = F.col("stop_no")
        reports_by_stop = F.array(
            *[F.when(stop_no == number, report) for number in _VALID_STOP_NUMBERS]
        )
        return filter_valid_stop_laps(stream_df).select(
            *rules.DRIVE_ID_COLUMNS,
            stop_no.alias("num_stops"),
            reports_by_stop.alias("latest_reports"),
        )

    @staticmethod
    def _combine(versions_df: DataFrame) -> DataFrame:
        latest_reports = F.array(
            *[
                F.max(F.get("latest_reports", index))
                for index in range(len(_VALID_STOP_NUMBERS))
            ]
        )
        drives_df = versions_df.groupBy(*rules.DRIVE_ID_COLUMNS).agg(
            F.max("num_stops").alias("num_stops"),
            latest_reports.alias("latest_reports"),
        )
        pit_laps = F.sort_array(F.array_compact("latest_reports.pit_lap"))
        return drives_df.withColumns(
            {
                "strategy_type": strategy_type("num_stops"),
                "first_pit_lap": F.get(pit_laps, 0),
                "second_pit_lap": F.zeroifnull(F.get(pit_laps, 1)),
                "updated_at": F.array_max("latest_reports.recorded_at"),
            }
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.drives.merge(batch_df, self._combine, batch_id)

    def result(self) -> DataFrame:
        return self.drives.read().drop("latest_reports")


class DailyTeamPitTimesJob(FeedJob):
    """Aggregates stop counts and pit times per team and day. A late report updates the day it was recorded on.

    Processed reports are also stored for deduplication, so a duplicate is ignored however late it arrives.
    """

    _DAY = (
        "constructor_id bigint, day_start timestamp_ntz, n_stops bigint, total_seconds double, "
        "min_seconds double, max_seconds double"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        race_results: DataFrame,
        days_per_partition: int = DAYS_PER_PARTITION,
    ):
        super().__init__(spark, folder)
        self._race_results = race_results
        self.days = self._table(
            "team_days", self._DAY, Layout.by_days("day_start", days_per_partition)
        )
        report_schema = f"{PIT_STOPS.schema}, pit_seconds double"
        self.reports = self._table(
            "seen_reports",
            report_schema,
            Layout.by_days("recorded_at", days_per_partition),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_valid_stop_durations(stream_df)

    @staticmethod
    def _combine(partial_aggs_df: DataFrame) -> DataFrame:
        return partial_aggs_df.groupBy("constructor_id", "day_start").agg(
            F.sum("n_stops").alias("n_stops"),
            F.sum("total_seconds").alias("total_seconds"),
            F.min("min_seconds").alias("min_seconds"),
            F.max("max_seconds").alias("max_seconds"),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        new_reports_df = _get_new_rows(batch_df, self.reports)
        teams_df = get_drive_teams(
            prune_to_key_range(self._race_results, batch_df, "race_id")
        )
        partial_aggs_df = join_null_safe(
            new_reports_df, teams_df, rules.DRIVE_ID_COLUMNS, "inner"
        ).select(
            "constructor_id",
            F.col("recorded_at").cast("date").cast("timestamp_ntz").alias("day_start"),
            F.lit(1).alias("n_stops"),
            *[
                F.col("pit_seconds").alias(name)
                for name in ("total_seconds", "min_seconds", "max_seconds")
            ],
        )
        # Commit the aggregates first: once the reports are stored, a replay of this batch would find no new rows.
        self.days.merge(partial_aggs_df, self._combine, batch_id)
        self.reports.append(new_reports_df, batch_id)

    def result(self) -> DataFrame:
        avg_seconds = (F.col("total_seconds") / F.col("n_stops")).alias("avg_seconds")
        return self.days.read().select(
            "constructor_id",
            "day_start",
            "n_stops",
            avg_seconds,
            "min_seconds",
            "max_seconds",
        )
