"""Streaming feed reader and the base class for all streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stintwise.sources.files import exists, join_path
from stintwise.sources.schemas import Table
from stintwise.sources.scratch import scratch_scope
from stintwise.sources.stored import Layout, StoredTable
from stintwise.sources.tables import SourceError

# A backlog is processed in micro-batches of this size, so an interruption loses at most one batch of work.
MAX_BATCH_BYTES_KEY = "spark.stintwise.stream.maxBatchBytes"
_DEFAULT_MAX_BATCH_BYTES = 64 * 2**30

# Partition width for time-partitioned tables. A batch reads every partition that its timestamps fall in.
DAYS_PER_PARTITION = 32


def read_feed(
    spark: SparkSession, folder: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Stream ``folder/NAME.parquet`` with its declared schema. It may be one file or a folder that receives files."""
    name = f"{table.name}.parquet"
    if not exists(spark, join_path(folder, name)):
        raise SourceError(f"Feed {table.name} is missing: {folder} has no {name}")
    reader = spark.readStream.schema(table.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option(
            "maxBytesPerTrigger",
            spark.conf.get(MAX_BATCH_BYTES_KEY, str(_DEFAULT_MAX_BATCH_BYTES)),
        )
    # The file source treats a plain path as a directory. A glob pattern can also match a single file.
    return reader.parquet(join_path(folder, f"{{{name}}}"))


class FeedJob(ABC):
    """Base class for a streaming job that keeps its tables and checkpoint in one folder and resumes from it.

    On restart, Spark replays the last micro-batch with the same batch ID. Each table commits the batch ID
    atomically with the rows, so no row is lost or duplicated.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's stateless transformations. They run in the streaming plan, which prunes unused columns."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of prepared rows to the tables. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start a query that processes available data and stops, or keeps running given an interval like '1 minute'."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(stream_df)
            .writeStream.foreachBatch(self._process_cached)
            .option("checkpointLocation", join_path(self.folder, "checkpoint"))
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def _table(
        self, name: str, schema: str, layout: Layout | None = None
    ) -> StoredTable:
        return StoredTable.open_or_create(
            self.spark, join_path(self.folder, name), schema, layout
        )

    def _process_cached(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            with scratch_scope(self.spark):
                self.process(batch_df, batch_id)
        finally:
            batch_df.unpersist()
