"""Intermediate results, kept in the shared folder ``spark.checkpoint.dir`` so that they outlive executors."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import ParamSpec
from weakref import WeakKeyDictionary

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from stintwise.sources.files import join_path, locate

Arguments = ParamSpec("Arguments")

# This process writes all scratch data under a uniquely named directory, so it cannot collide with other data.
_RUN_FOLDER_NAME = f"stintwise-{uuid.uuid4().hex}"
_run_folders: set[str] = set()
_table_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_paths_in_scope: ContextVar[list[str]] = ContextVar("paths_in_scope")


def _get_shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="stintwise-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a new unique path in this run's scratch directory."""
    run_dir = join_path(_get_shared_dir(spark), _RUN_FOLDER_NAME)
    _run_folders.add(run_dir)
    return join_path(run_dir, uuid.uuid4().hex)


def materialize(df: DataFrame, **options: str) -> DataFrame:
    """Write ``df`` to scratch storage as Parquet with the given writer options, and return a DataFrame that reads it.

    Downstream reads benefit from column pruning. Spark also gets accurate size statistics, so it
    broadcasts the table in a join if it is small and shuffles it otherwise.
    """
    path = new_scratch_path(df.sparkSession)
    df.write.options(**options).parquet(path)
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(path)
    _table_paths[materialized_df] = path
    _paths_in_scope.get([]).append(path)
    return materialized_df


def materialize_if_nonempty(df: DataFrame) -> DataFrame | None:
    """Materialise ``df`` and return the result, or None if it is empty."""
    materialized_df = materialize(df)
    if not materialized_df.isEmpty():
        return materialized_df
    release(materialized_df)
    return None


def _delete_path(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = locate(spark, path)
    file_system.delete(hadoop_path, True)


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a path from ``new_scratch_path`` and delete it on exit."""
    path = new_scratch_path(spark)
    try:
        yield path
    finally:
        _delete_path(spark, path)


def release(*tables: DataFrame) -> None:
    """Delete tables returned by ``materialize``, ignoring other DataFrames. Call only once nothing reads them."""
    for table in tables:
        if path := _table_paths.pop(table, None):
            _delete_path(table.sparkSession, path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[list[DataFrame]]:
    """On exit, delete tables materialised in the block, except those read by DataFrames added to the yielded list."""
    paths: list[str] = []
    results: list[DataFrame] = []
    token = _paths_in_scope.set(paths)
    try:
        yield results
    finally:
        _paths_in_scope.reset(token)
        referenced_dirs = (
            set().union(*map(_get_referenced_dir_names, results)) if paths else set()
        )
        for path in paths:
            if path.rpartition("/")[2] in referenced_dirs:
                _paths_in_scope.get([]).append(path)
            else:
                _delete_path(spark, path)


def frees_scratch(
    job: Callable[Arguments, DataFrame],
) -> Callable[Arguments, DataFrame]:
    """Decorate a job to run in a ``scratch_scope`` that retains only the tables its result reads."""

    @wraps(job)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        with scratch_scope(SparkSession.active()) as results:
            results.append(job(*args, **kwargs))
        return results[0]

    return wrapper


def _seq_to_list(sequence: JavaObject) -> list[JavaObject]:
    return [sequence.apply(index) for index in range(sequence.size())]


def _get_referenced_dir_names(df: DataFrame) -> set[str]:
    """Return the names of the directories referenced by the analysed plan or its subqueries.

    ``inputFiles`` would miss subqueries and any relations that the optimiser prunes.
    """
    plan = df._jdf.queryExecution().analyzed()
    return {
        leaf.relation().location().rootPaths().head().getName()
        for query in (plan, *_seq_to_list(plan.subqueriesAll()))
        for leaf in _seq_to_list(query.collectLeaves())
        if leaf.nodeName() == "LogicalRelation"
        and leaf.relation().productPrefix() == "HadoopFsRelation"
    }


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to reliable storage, preserving its partitioning and row order."""
    sc = df.sparkSession.sparkContext
    checkpoint_dir = _get_shared_dir(df.sparkSession)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return df.checkpoint()


def delete_scratch_dir(spark: SparkSession) -> None:
    """Delete this run's scratch directory. DataFrames that read from it become unusable."""
    while _run_folders:
        _delete_path(spark, _run_folders.pop())
