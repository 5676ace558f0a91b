"""Parquet output tables with atomic commits and exactly-once loads."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickwarden.errors import ConcurrentWriteError
from clickwarden.functions.times import NEVER
from clickwarden.session import UNSORTED_WRITE_OPTIONS, session_settings
from clickwarden.sources.files import AtomicFolder

# Number of table versions that remain readable while the table is being rewritten.
KEPT_VERSIONS = 30

# Each write adds a directory. Above this count, the smaller directories are compacted.
# Directories that have reached FULL_FOLDER_BYTES are excluded.
MAX_FOLDERS = 30
FULL_FOLDER_BYTES = 64 << 30

# Spark's default Parquet timestamp type has no statistics, so time filters could not skip files.
TIMESTAMP_PUSHDOWN_CONF = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


class Load(NamedTuple):
    """Idempotency key for a write. Numbers increase monotonically for each writer."""

    writer: str
    number: int = 0

    def __str__(self) -> str:
        return f"{self.writer}-{self.number}"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are eliminated."""
    columns = (
        F.lit(None).cast(column.dataType).alias(column.name) for column in schema
    )
    return spark.range(1).select(*columns).limit(0)


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot: the size of each data directory and each writer's last committed load.

    ``mark`` is the high-water mark, usually a timestamp, that writers commit along with their rows.
    """

    number: int = 0
    folders: dict[str, int] = field(default_factory=dict)
    loads: dict[str, int] = field(default_factory=dict)
    mark: int = NEVER

    def has(self, load_id: Load | None) -> bool:
        """Return whether the load has already been committed."""
        return (
            load_id is not None and self.loads.get(load_id.writer, -1) >= load_id.number
        )

    def fragments(self) -> list[str]:
        """Return the directories to compact, if there are too many.

        A directory is skipped while it is larger than all smaller ones combined, so each row is
        rewritten only a logarithmic number of times.
        """
        sizes = self.folders
        candidates = sorted(
            (name for name in sizes if sizes[name] < FULL_FOLDER_BYTES), key=sizes.get
        )
        if len(candidates) <= MAX_FOLDERS:
            return []
        while len(candidates) > 2 and sizes[candidates[-1]] > sum(
            map(sizes.get, candidates[:-1])
        ):
            candidates.pop()
        return candidates


class VersionedTable:
    """A Parquet table updated by writing new directories and committing them in a manifest.

    Readers see the directories of a single version, so partial writes are never visible. Data
    written by this instance is deleted :data:`KEPT_VERSIONS` versions after it is superseded. Data
    written by other runs is never deleted.

    ``combine`` turns appends into merge-on-read upserts that write only the changed rows. It is an
    order-independent aggregation to one row per key, applied on read and during compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | None = None,
        combine: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        self._spark = spark
        self._data = AtomicFolder(spark, f"{path}/data")
        self._versions = AtomicFolder(spark, f"{path}/versions")
        self._schema = StructType.fromDDL(schema)
        self._partition_by = partition_by
        self._combine = combine
        self._latest = TableVersion()

    def _version(self, number: int) -> TableVersion:
        return TableVersion(number, **self._versions.read_json(f"{number}.json"))

    def current(self) -> TableVersion:
        """Return the latest version committed by any writer."""
        number, step = self._latest.number, 1
        while step:
            if self._versions.has(f"{number + step}.json"):
                number, step = number + step, step * 2
            else:
                step //= 2
        if number != self._latest.number:
            self._latest = self._version(number)
        return self._latest

    def _scan(self, folders: Collection[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self._spark, self._schema)
        reader = self._spark.read.schema(self._schema).option(
            "basePath", self._data.path
        )
        df = reader.parquet(*(f"{self._data.path}/{name}" for name in folders))
        return df.select(self._schema.names)

    def stored(self, version: TableVersion | None = None) -> DataFrame:
        """Read the stored rows without applying ``combine``, so any filter can be pushed down."""
        return self._scan((version or self.current()).folders)

    def read(self, version: TableVersion | None = None) -> DataFrame:
        """Read the table at the given version, defaulting to the current one."""
        return self._combine(self.stored(version)).select(self._schema.names)

    def last_write(self) -> DataFrame:
        """Read the rows added by the most recent write."""
        return self._scan(list(self.current().folders)[-1:])

    def append(
        self,
        df: DataFrame,
        load_id: Load | None = None,
        base: TableVersion | None = None,
        mark: int = NEVER,
    ) -> None:
        """Append ``df``. If it was derived from ``base``, that version must still be current."""
        base = base or self.current()
        folders_to_compact = base.fragments()
        compacted_dfs = (
            [self._combine(self._scan(folders_to_compact)).hint("rebalance")]
            if folders_to_compact
            else []
        )
        self._commit(base, folders_to_compact, [*compacted_dfs, df], load_id, mark)

    def replace(
        self,
        df: DataFrame,
        load_id: Load | None = None,
        base: TableVersion | None = None,
    ) -> None:
        """Overwrite the table with ``df``, with the same concurrency check as :meth:`append`."""
        base = base or self.current()
        self._commit(base, base.folders, [df], load_id, NEVER)

    def _write(self, df: DataFrame) -> tuple[str, int]:
        name = f"write=w{uuid.uuid4().hex}"
        writer = df.select(self._schema.names).write
        with session_settings(
            df.sparkSession, UNSORTED_WRITE_OPTIONS | TIMESTAMP_PUSHDOWN_CONF
        ):
            self._data.publish(
                name, partial(writer.parquet, partitionBy=self._partition_by)
            )
        return name, self._data.size(name)

    def _commit(
        self,
        base: TableVersion,
        removed_folders: Collection[str],
        added_dfs: Sequence[DataFrame],
        load_id: Load | None,
        mark: int,
    ) -> None:
        if base.has(load_id):
            return
        next_version = base.number + 1
        new_folders = dict(map(self._write, added_dfs))
        retained_folders = {
            name: size
            for name, size in base.folders.items()
            if name not in removed_folders
        }
        manifest = {
            "folders": retained_folders | new_folders,
            "loads": base.loads | ({load_id.writer: load_id.number} if load_id else {}),
            "mark": max(base.mark, mark),
        }
        if not self._versions.publish_json(f"{next_version}.json", manifest):
            for name in new_folders:
                self._data.discard(name)
            raise ConcurrentWriteError(
                f"version {next_version} in {self._versions.path} is taken"
            )
        if (expired_version := next_version - KEPT_VERSIONS) > 0:
            referenced_folders = self._version(expired_version + 1).folders
            for name in (
                self._version(expired_version).folders.keys() - referenced_folders
            ):
                self._data.discard(name)


class Export:
    """Versioned file exports for external systems. The latest edition supersedes all others."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = AtomicFolder(spark, path)

    def current(self) -> str | None:
        """Return the path of the latest edition, if any."""
        editions = self._folder.names()
        return f"{self._folder.path}/{editions[-1]}" if editions else None

    def publish(self, write_fn: Callable[[str], object]) -> str:
        """Call ``write_fn`` with an output path and, only on success, publish a new edition."""
        latest_path = self.current()
        name = f"edition-{int(latest_path.rpartition('-')[2]) + 1 if latest_path else 1:06d}"
        if not self._folder.publish(name, write_fn):
            raise ConcurrentWriteError(f"{name} in {self._folder.path} is taken")
        return f"{self._folder.path}/{name}"


def write_report(spark: SparkSession, folder: str, name: str, content: object) -> None:
    """Write a small JSON report to ``reports/NAME``, using the current time as the file name."""
    file_name = f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}.json"
    AtomicFolder(spark, f"{folder}/reports/{name}").publish_json(file_name, content)
