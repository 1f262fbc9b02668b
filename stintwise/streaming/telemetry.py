"""Streaming jobs that join live telemetry to the pit stop feed and ingest telemetry files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintwise import rules
from stintwise.functions.common import any_of
from stintwise.functions.labels import first_matching_label
from stintwise.jobs.ingest import parse_files
from stintwise.jobs.linking import NAME_KEY, keyed_telemetry, with_name_key
from stintwise.operators.joins import join_many_to_many
from stintwise.sources.files import join_path
from stintwise.sources.stored import Layout
from stintwise.sources.tables import Sources
from stintwise.sources.upserts import UpsertTable
from stintwise.streaming.feeds import DAYS_PER_PARTITION, FeedJob

_STINT_KEY = [*NAME_KEY, "stint"]
_STINT_KEY_SCHEMA = "season bigint, race_key string, driver_name string, stint bigint"
_MAX_DELAY = "INTERVAL 24 HOURS"


class StopTelemetryJoinJob(FeedJob):
    """Joins each pit stop to the telemetry reports for the stint it ends, if recorded within 24 hours after the stop.

    Either side may arrive first or arbitrarily late, so both are stored in ``history``. Each batch joins its
    stops to all reports so far, and previously stored stops to its own reports, so each pair is emitted exactly
    once. Only the history within 24 hours of the batch's event times is read.
    """

    _STOP = "race_id bigint, driver_id bigint, stop_no bigint, pit_lap bigint, stop_recorded_at timestamp_ntz"
    _STINT = (
        "tire_compound string, stint_length bigint, stint_recorded_at timestamp_ntz"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        days_per_partition: int = DAYS_PER_PARTITION,
    ):
        super().__init__(spark, folder)
        payload_schema = f"stop struct<{self._STOP}>, report struct<{self._STINT}>"
        event_schema = (
            f"{_STINT_KEY_SCHEMA}, recorded_at timestamp_ntz, {payload_schema}"
        )
        self.history = self._table(
            "history", event_schema, Layout.by_days("recorded_at", days_per_partition)
        )
        self.pairs = self._table("pairs", f"{self._STOP}, {self._STINT}")

    @staticmethod
    def events(
        stops_df: DataFrame, telemetry_df: DataFrame, dimensions: Sources
    ) -> DataFrame:
        """Union both feeds into the job's input stream, keyed by stint. ``dimensions`` holds the races and drivers."""
        recorded_at = F.col("recorded_at")
        stop = F.struct(
            *rules.STOP_ID_COLUMNS, "pit_lap", recorded_at.alias("stop_recorded_at")
        ).alias("stop")
        report = F.struct(
            "tire_compound", "stint_length", recorded_at.alias("stint_recorded_at")
        ).alias("report")
        keyed_stops_df = with_name_key(stops_df, dimensions).withColumn(
            "stint", F.col("stop_no")
        )
        stop_events_df = keyed_stops_df.select(*_STINT_KEY, recorded_at, stop)
        report_events_df = keyed_telemetry(telemetry_df).select(
            *_STINT_KEY, recorded_at, report
        )
        return stop_events_df.unionByName(
            report_events_df, allowMissingColumns=True
        ).dropna(subset=_STINT_KEY)

    @staticmethod
    def _pair(stop_events_df: DataFrame, report_events_df: DataFrame) -> DataFrame:
        # Include the day in the join key so that rows of a hot stint key are compared only with those close in time.
        stop_day = F.col("stop_recorded_at").cast("date")
        stops_df = (
            stop_events_df.filter(F.isnotnull("stop"))
            .select(*_STINT_KEY, "stop.*")
            .withColumn("day", F.explode(F.array(stop_day, F.date_add(stop_day, 1))))
        )
        reports_df = (
            report_events_df.filter(F.isnotnull("report"))
            .select(*_STINT_KEY, "report.*")
            .withColumn("day", F.col("stint_recorded_at").cast("date"))
        )
        within_window = f"stint_recorded_at BETWEEN stop_recorded_at AND stop_recorded_at + {_MAX_DELAY}"
        return (
            join_many_to_many(stops_df, reports_df, [*_STINT_KEY, "day"])
            .filter(within_window)
            .drop(*_STINT_KEY, "day")
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        window_expr = f"explode(array(recorded_at - {_MAX_DELAY}, recorded_at, recorded_at + {_MAX_DELAY})) AS recorded_at"
        history_df = self.history.read_near(batch_df.selectExpr(window_expr))
        pairs_df = self._pair(batch_df, history_df.unionByName(batch_df)).unionByName(
            self._pair(history_df, batch_df)
        )
        # Commit the pairs first: they must be computed from a history that does not yet include this batch.
        self.pairs.append(pairs_df, batch_id)
        self.history.append(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.pairs.read()


class TelemetryFileUpsertJob(FeedJob):
    """Ingests telemetry CSV files and upserts the latest record for each stint, regardless of arrival order.

    Overlong records and records with a null key column go to ``quarantine``.
    """

    _STINT = (
        f"{_STINT_KEY_SCHEMA}, tire_compound string, stint_length bigint, pit_lap bigint, "
        "file_id bigint, received_at timestamp_ntz, record_no bigint"
    )
    _VALUES = ("tire_compound", "stint_length", "pit_lap")
    _NEWNESS = ("received_at", "file_id", "record_no")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.stints = UpsertTable(
            spark, join_path(folder, "stints"), self._STINT, _STINT_KEY, self._NEWNESS
        )
        self.quarantine = self._table(
            "quarantine", "file_id bigint, record_no bigint, reason string"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        records_df = parse_files(stream_df.select("file_id", "received_at", "csv_text"))
        rejection_rules = {
            "overlong": F.isnotnull("overlong_record"),
            "incomplete_key": any_of(F.isnull(name) for name in _STINT_KEY),
        }
        return records_df.select(
            *_STINT_KEY,
            *self._VALUES,
            *self._NEWNESS,
            first_matching_label(rejection_rules).alias("reason"),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.stints.upsert(batch_df.filter(F.isnull("reason")).drop("reason"), batch_id)
        self.quarantine.append(
            batch_df.dropna(subset=["reason"]).select("file_id", "record_no", "reason"),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.stints.read().drop("record_no")
