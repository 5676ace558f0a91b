"""Small-file I/O and renames on any file system that Spark is configured for.

Like Spark's checkpointing, this module relies on atomic renames.
"""

from __future__ import annotations

import json
import os
import posixpath
import uuid
from collections.abc import Callable
from typing import Any

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _claim_mounted_path(source: str, target: str) -> None:
    """Hard-link a file, or rename a folder, to ``target`` without overwriting existing data.

    Renaming a file would replace an existing target, whereas linking fails. A rename never
    replaces a non-empty folder.
    """
    (os.link if os.path.isfile(source) else os.rename)(source, target)


class AtomicFolder:
    """A folder whose entries are published atomically and never overwritten."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._spark = spark
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._new_path = self._hadoop.Path
        self._fs = self._entry("").getFileSystem(spark._jsc.hadoopConfiguration())
        uri = self._fs.makeQualified(self._entry("")).toUri()
        self._mount = uri.getPath() if uri.getScheme() == "file" else None
        self._published: set[str] = set()

    def _entry(self, name: str) -> JavaObject:
        return self._new_path(f"{self.path}/{name}")

    def is_mounted(self) -> bool:
        """Return whether the folder is on a locally mounted file system."""
        return self._mount is not None

    def location(self) -> str:
        """Return the absolute local path or fully qualified URI, for use outside Spark."""
        return self._mount or self._fs.makeQualified(self._entry("")).toString()

    def create(self) -> str:
        """Create the folder if it is missing, and return its path."""
        self._fs.mkdirs(self._entry(""))
        return self.path

    def has(self, name: str = "") -> bool:
        """Return whether an entry exists, or whether the folder does if no name is given."""
        return self._fs.exists(self._entry(name))

    def size(self, name: str) -> int:
        """Return the total size of an entry in bytes, including any nested files."""
        return self._fs.getContentSummary(self._entry(name)).getLength()

    def _listing(self, subdir: str) -> JavaObject | list:
        return self._fs.listStatus(self._entry(subdir)) if self.has(subdir) else []

    def names(self, subdir: str = "") -> list[str]:
        """Return sorted entry names in the folder or ``subdir``, except those hidden from Spark."""
        names = (status.getPath().getName() for status in self._listing(subdir))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def _rename(
        self, source: str, target: str, local_rename: Callable[[str, str], None]
    ) -> None:
        try:
            if self._mount:
                local_rename(f"{self._mount}/{source}", f"{self._mount}/{target}")
            else:
                gateway = self._spark.sparkContext._gateway
                no_overwrite = gateway.new_array(self._hadoop.Options.Rename, 0)
                file_context = self._hadoop.FileContext.getFileContext(
                    self._fs.getConf()
                )
                file_context.rename(
                    self._entry(source), self._entry(target), no_overwrite
                )
        except (OSError, Py4JJavaError) as error:
            error_type = FileExistsError if self.has(target) else OSError
            raise error_type(
                f"cannot move {source} to {target} in {self.path}"
            ) from error

    def _make_parent(self, name: str) -> None:
        self._fs.mkdirs(self._entry(posixpath.dirname(name)))

    def _is_own(self, name: str) -> bool:
        return not self._published.isdisjoint([name, posixpath.dirname(name)])

    def move(self, source: str, target: str) -> None:
        """Rename an entry. No other writer may use the same ``target``.

        Entries published by this instance, and their direct children, can still be discarded
        under the new name.
        """
        if self.has(target):
            raise FileExistsError(f"{target} exists in {self.path}")
        self._make_parent(target)
        self._rename(source, target, os.rename)
        if self._is_own(source):
            self._published.add(target)

    def publish(self, name: str, write_fn: Callable[[str], object]) -> bool:
        """Call ``write_fn`` with a hidden staging path, then atomically rename it to ``name``.

        Returns False and changes nothing if ``name`` exists. Only one concurrent writer succeeds.
        """
        if self.has(name):
            return False
        staging_name = f"_staging-{uuid.uuid4().hex}"
        try:
            write_fn(f"{self.path}/{staging_name}")
            self._make_parent(name)
            self._rename(staging_name, name, _claim_mounted_path)
        except FileExistsError:
            return False
        finally:
            self._fs.delete(self._entry(staging_name), True)
        self._published.add(name)
        return True

    def discard(self, name: str) -> None:
        """Delete an entry only if this instance published it or its parent folder."""
        if self._is_own(name):
            self._fs.delete(self._entry(name), True)
            self._published.discard(name)

    def publish_json(self, name: str, value: Any) -> bool:
        """Write ``value`` as a single-line JSON file using :meth:`publish`."""

        def write_json(path: str) -> None:
            stream = self._fs.create(self._new_path(path), False)
            try:
                stream.write(json.dumps(value).encode())
            finally:
                stream.close()

        return self.publish(name, write_json)

    def read_json(self, name: str) -> Any:
        """Read and parse a JSON file."""
        stream = self._fs.open(self._entry(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def pinned(self, name: str, default_factory: Callable[[], Any]) -> Any:
        """Return the value stored under ``name``, creating it if absent. The first writer wins."""
        if not self.has(name):
            self.publish_json(name, default_factory())
        return self.read_json(name)
