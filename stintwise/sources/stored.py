"""A Parquet table with atomic appends and upserts, for clusters without a table format.

A write creates new files for the affected partitions and then commits a manifest listing the table's
current data folders. Readers use the latest manifest, so they see all of a commit or none of it, and a
failed write leaves the table unchanged. Only one writer at a time is supported. Files are never deleted.
"""

import json
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass, field, replace
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stintwise.functions.common import any_of
from stintwise.session import create_empty_df
from stintwise.sources.files import (
    exists,
    join_path,
    list_entry_names,
    publish_text,
    read_text,
)

# An append compacts a partition's uncompacted folders once they reach this count, to limit the number of small files.
# Compacted folders are never compacted again, so no row is written more than twice.
_MAX_FOLDERS_PER_PARTITION = 16
_JOINED = "joined-"
_MAX_RANGES = 32


@dataclass(frozen=True)
class Layout:
    """Range partitioning on ``column``, where the integer SQL expression ``partition`` gives the partition ID.

    Rows that arrive together should have similar values in that column, so that a write touches few partitions.
    The optional ``cell`` expression defines finer ranges, letting a lookup skip those that contain none of its rows.
    """

    column: str
    partition: str
    cell: str | None = None

    @classmethod
    def by_ids(cls, column: str, ids_per_partition: int) -> "Layout":
        return cls(column, f"{column} DIV {ids_per_partition:d}")

    @classmethod
    def by_days(cls, column: str, days_per_partition: int) -> "Layout":
        day_expr = f"unix_date(date({column}))"
        return cls(column, f"{day_expr} DIV {days_per_partition:d}", day_expr)


@dataclass(frozen=True)
class _Manifest:
    schema: str
    column: str | None = None
    partition: str | None = None
    cell: str | None = None
    version: int = 0
    last_batch: int = -1
    folders: dict[str, list[str]] = field(default_factory=dict)

    @property
    def partition_number(self) -> Column:
        return F.zeroifnull(F.expr(self.partition or "0"))


def _get_manifest_path(folder: str, version: int) -> str:
    return join_path(folder, "manifests", f"{version:010d}.json")


def _merge_ranges(cell_bounds: list[tuple[int, str, str]]) -> list[tuple[str, str]]:
    """Merge sorted ``(cell, min, max)`` tuples into at most ``_MAX_RANGES`` ranges, splitting at the widest gaps."""
    gaps = [
        (curr[0] - prev[0], index)
        for index, (prev, curr) in enumerate(pairwise(cell_bounds), 1)
    ]
    splits = [
        index
        for width, index in sorted(gaps, reverse=True)[: _MAX_RANGES - 1]
        if width > 1
    ]
    return [
        (cell_bounds[start][1], cell_bounds[end - 1][2])
        for start, end in pairwise(sorted({0, *splits, len(cell_bounds)}))
    ]


class StoredTable:
    """A handle to an existing table. Use ``StoredTable.open_or_create`` to create one."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        manifests = [
            name
            for name in list_entry_names(spark, join_path(folder, "manifests"))
            if name.endswith(".json")
        ]
        if not manifests:
            raise FileNotFoundError(f"There is no stored table at {folder}")
        self._manifest = self._load(int(manifests[-1].removesuffix(".json")))

    @classmethod
    def open_or_create(
        cls, spark: SparkSession, folder: str, schema: str, layout: Layout | None
    ) -> "StoredTable":
        """Open the table, creating an empty one if it does not exist. An existing table keeps its schema and layout.

        A table without a layout is an append-only log.
        """
        if not exists(spark, _get_manifest_path(folder, 0)):
            manifest = _Manifest(schema, **(asdict(layout) if layout else {}))
            publish_text(
                spark, _get_manifest_path(folder, 0), json.dumps(asdict(manifest))
            )
        return cls(spark, folder)

    def has_batch(self, batch_id: int | None) -> bool:
        """Return whether the micro-batch with this ID has already been committed."""
        return batch_id is not None and batch_id <= self._current().last_batch

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later commits do not affect the returned DataFrame."""
        return self._read(
            [path for paths in self._current().folders.values() for path in paths]
        )

    def read_near(self, rows: DataFrame) -> DataFrame:
        """Return the stored rows within the ranges that ``rows`` cover in the layout column.

        A late-arriving row gets a separate range.
        """
        paths, range_filter = self._touched(rows)
        return self._read(paths).filter(range_filter)

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Append the rows, unless this micro-batch has already been committed."""
        if self.has_batch(batch_id):
            return
        uncompacted = (
            [path for path in paths if not path.startswith(_JOINED)]
            for paths in self._current().folders.values()
        )
        paths_to_compact = [
            path
            for paths in uncompacted
            if len(paths) >= _MAX_FOLDERS_PER_PARTITION
            for path in paths
        ]
        compaction_write_ids = (
            [self._write(self._read(paths_to_compact), _JOINED)]
            if paths_to_compact
            else []
        )
        self._commit(
            [*compaction_write_ids, self._write(rows)], paths_to_compact, batch_id
        )

    def merge(
        self,
        rows: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> None:
        """Upsert the rows, unless this micro-batch has already been committed.

        ``merge_fn`` receives the union of the new rows and the affected partitions, and must return one row per key.
        """
        if self.has_batch(batch_id):
            return
        affected_paths, _ = self._touched(rows)
        merged_df = merge_fn(
            self._read(affected_paths).unionByName(rows, allowMissingColumns=True)
        )
        self._commit([self._write(merged_df)], affected_paths, batch_id)

    def unused_folders(self) -> list[str]:
        """List unreferenced data folders, which a retention job can delete while no writer is running."""
        referenced_paths = {
            path for paths in self._current().folders.values() for path in paths
        }
        write_ids = list_entry_names(self._spark, self._data_path())
        all_paths = [
            path
            for write_id in write_ids
            for path in self._partitions_of(write_id).values()
        ]
        return [
            self._data_path(path) for path in all_paths if path not in referenced_paths
        ]

    def _data_path(self, *names: str) -> str:
        return join_path(self._folder, "data", *names)

    def _partitions_of(self, write_id: str) -> dict[str, str]:
        names = list_entry_names(self._spark, self._data_path(write_id))
        return {
            name: f"{write_id}/{name}" for name in names if name.startswith("part=")
        }

    def _load(self, version: int) -> _Manifest:
        return _Manifest(
            **json.loads(
                read_text(self._spark, _get_manifest_path(self._folder, version))
            )
        )

    def _current(self) -> _Manifest:
        while exists(
            self._spark, _get_manifest_path(self._folder, self._manifest.version + 1)
        ):
            self._manifest = self._load(self._manifest.version + 1)
        return self._manifest

    def _touched(self, rows: DataFrame) -> tuple[list[str], Column]:
        """Return the data folders of the partitions that ``rows`` fall in, and a predicate covering their ranges.

        Collects one row per cell, which is bounded by a fixed multiple of the manifest size once the rows are stored.
        """
        manifest = self._current()
        if manifest.column is None:
            raise ValueError(f"{self._folder} is a log and cannot be searched by key")
        if not manifest.folders:
            return [], F.lit(True)
        key = F.col(manifest.column)
        # Collect bounds as strings so timestamps round-trip regardless of the Python and session time zones.
        by_cell = rows.groupBy(
            F.expr(manifest.cell or manifest.partition).cast("long"),
            manifest.partition_number,
        )
        cell_stats = by_cell.agg(
            F.min(key).cast("string"), F.max(key).cast("string")
        ).collect()
        partition_ids = sorted({partition_id for _, partition_id, _, _ in cell_stats})
        paths = [
            path
            for partition_id in partition_ids
            for path in manifest.folders.get(f"part={partition_id}", [])
        ]
        cell_bounds = sorted(
            (cell, low, high) for cell, _, low, high in cell_stats if low is not None
        )
        return paths, any_of(
            [
                key.isNull(),
                *[key.between(*bounds) for bounds in _merge_ranges(cell_bounds)],
            ]
        )

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_empty_df(self._spark, self._manifest.schema)
        return self._spark.read.schema(self._manifest.schema).parquet(
            *map(self._data_path, paths)
        )

    def _write(self, rows: DataFrame, prefix: str = "") -> str:
        """Write the rows to a new, uncommitted data folder and return its name (the write ID)."""
        write_id = prefix + uuid.uuid4().hex
        partitioned_df = rows.withColumn("part", self._manifest.partition_number)
        if self._manifest.partition:
            partitioned_df = partitioned_df.hint("rebalance", "part")
        partitioned_df.write.partitionBy("part").parquet(self._data_path(write_id))
        return write_id

    def _commit(
        self, write_ids: list[str], replaced_paths: list[str], batch_id: int | None
    ) -> None:
        old_manifest = self._manifest
        removed = set(replaced_paths)
        folders = {
            name: [path for path in paths if path not in removed]
            for name, paths in old_manifest.folders.items()
        }
        for write_id in write_ids:
            for name, path in self._partitions_of(write_id).items():
                folders.setdefault(name, []).append(path)
        last_batch = old_manifest.last_batch if batch_id is None else batch_id
        new_manifest = replace(
            old_manifest,
            version=old_manifest.version + 1,
            last_batch=last_batch,
            folders=folders,
        )
        publish_text(
            self._spark,
            _get_manifest_path(self._folder, new_manifest.version),
            json.dumps(asdict(new_manifest)),
        )
        self._manifest = new_manifest
