"""Helpers to load a corpus and join findings back to it without shuffling the text column."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stintwise.sources.files import join_path
from stintwise.sources.tables import ensure_parallelism

# Join key from a finding to its source row. Ids alone may be null or duplicated, and texts alone may be a hot key.
ROW_KEY = ("doc_id", "text_hash")

BROADCAST_LIMIT_CONF = "spark.stintwise.llm.maxBroadcastRows"
_DEFAULT_BROADCAST_LIMIT = 250_000

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_DEFAULT_BATCH_BYTES = "4m"

# Writer options for tables with large binary values, since readers hold a whole row group in memory.
SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.enable.dictionary": "false",
}


def load(spark: SparkSession, directory: str, table_name: str) -> DataFrame:
    """Read the table at ``directory/table_name.parquet``."""
    return spark.read.parquet(join_path(directory, f"{table_name}.parquet"))


def ensure_min_partitions(docs: DataFrame) -> DataFrame:
    """Return the documents with at least as many partitions as there are cores.

    Also lowers the session's Arrow batch size limit unless one is already set. With long texts, Spark's default
    costs every task a few hundred MB of off-heap memory.
    """
    conf = docs.sparkSession.conf
    if conf.get(_BATCH_BYTES_CONF, None) is None:
        conf.set(_BATCH_BYTES_CONF, _DEFAULT_BATCH_BYTES)
    return ensure_parallelism(docs)


def load_documents(spark: SparkSession, directory: str) -> DataFrame:
    """Read the ``documents`` table from ``directory`` and apply ``ensure_min_partitions``."""
    return ensure_min_partitions(load(spark, directory, "documents"))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce("text", F.lit(""))


def select_key_and_text(docs: DataFrame) -> DataFrame:
    """Select only the row key and text, so other columns of ``docs`` cannot collide with intermediate columns."""
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")


def get_broadcast_limit(df: DataFrame) -> int:
    """Return the maximum number of narrow rows to broadcast. This affects the query plan, never the result."""
    return int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_CONF, str(_DEFAULT_BROADCAST_LIMIT))
    )


def broadcast_if_small(df: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame of narrow rows if within the limit; larger ones are shuffled.

    For a DataFrame with array columns, pass the total number of elements as ``n_rows``.
    """
    return (
        F.broadcast(df)
        if (df.count() if n_rows is None else n_rows) <= get_broadcast_limit(df)
        else df
    )


def _join_on_row_key(docs: DataFrame, findings: DataFrame, how: str) -> DataFrame:
    keys_df = broadcast_if_small(findings.select(*ROW_KEY)).alias("finding")
    join_condition = F.expr(
        "doc.doc_id <=> finding.doc_id AND xxhash64(doc.text) = finding.text_hash"
    )
    return docs.alias("doc").join(keys_df, join_condition, how)


def semi_join_findings(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose key is in ``findings``, which should be materialized."""
    return _join_on_row_key(docs, findings, "left_semi")


def anti_join_findings(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose key is not in ``findings``, which should be materialized."""
    return _join_on_row_key(docs, findings, "left_anti")
