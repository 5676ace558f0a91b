"""Spool directory source: read text files with one message per line as ``spool_files`` rows.

Each file is read in full as binary. Spark's text reader would also split on carriage returns and
strip a leading byte order mark, and is several times slower to open a file. Spark skips empty files.

A file's arrival time is its modification time, unless it was restored from a table and its name
ends in ``@`` followed by the original arrival time in epoch microseconds.

Files may be gzip-compressed, and ``*.tar.gz`` archives are expanded into their members. The Spark
driver lists and tracks every file in a stream, so millions of files must be delivered as archives.
"""

from __future__ import annotations

import gzip
import math
import posixpath
import tarfile
import zlib
from collections.abc import Iterable, Iterator
from contextlib import suppress
from functools import cache
from io import BytesIO
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwarden.sources.captures import create_file_stream_reader
from clickwarden.sources.files import AtomicFolder

# Writers cap files at this many lines (about 50 MB) so that each fits comfortably in one task.
MAX_LINES_PER_FILE = 500_000

# Above this file count, restored files are packed into archives of roughly ARCHIVE_BYTES each.
MAX_LOOSE_FILES = 10_000
ARCHIVE_BYTES = 8 << 20

_ARCHIVES_PER_TASK = 8
_ARCHIVE_SUFFIX = ".tar.gz"
# Valid UTF-8 text never starts with these bytes.
_GZIP_MAGIC = b"\x1f\x8b"

_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def _extract_files(name: str, packed: bytes) -> list[tuple[str, bytes]]:
    """Decompress a file into (name, content) pairs. A corrupt file is returned unchanged."""
    with suppress(OSError, EOFError, zlib.error, tarfile.TarError):
        content = gzip.decompress(packed)
        if not name.endswith(_ARCHIVE_SUFFIX):
            return [(name, content)]
        with tarfile.open(fileobj=BytesIO(content), mode="r:") as archive:
            members = (member for member in archive if member.isfile() and member.size)
            return [
                (posixpath.basename(m.name), archive.extractfile(m).read())
                for m in members
            ]
    return [(name, packed)]


def _unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decompress files one at a time. The first two columns must be the file name and content."""
    for batch in batches:
        is_compressed = pc.starts_with(batch["content"], _GZIP_MAGIC)
        yield batch.filter(pc.invert(is_compressed))
        names, contents, *metadata_columns = batch.filter(is_compressed).columns
        for row_idx, (name, content) in enumerate(zip(names, contents)):
            if files := _extract_files(name.as_py(), content.as_py()):
                metadata = (
                    pa.repeat(column[row_idx], len(files))
                    for column in metadata_columns
                )
                yield pa.record_batch([*zip(*files), *metadata], schema=batch.schema)


def _to_spool_files(raw_df: DataFrame) -> DataFrame:
    metadata_columns = raw_df.drop("path", "length", "content").columns
    files_df = raw_df.select(
        F.col("_metadata.file_name").alias("name"), "content", *metadata_columns
    )
    original_arrival = F.timestamp_micros(
        F.regexp_extract("name", r"@(-?\d+)\z", 1).try_cast("long")
    )
    return (
        files_df.mapInArrow(_unpack_batches, files_df.schema)
        .select(
            F.col("name").alias("file_name"),
            F.coalesce(original_arrival, "modificationTime").alias("arrived_at"),
            F.col("content").cast("string").alias("file_text"),
            *metadata_columns,
        )
        .drop("modificationTime")
    )


def read_spool(
    spark: SparkSession, path: str, folder_columns: str | None = None
) -> DataFrame:
    """Read the files under ``path``, with partition columns from ``name=value`` directories."""
    schema = f"{_FILE_SCHEMA}, {folder_columns}" if folder_columns else _FILE_SCHEMA
    return _to_spool_files(spark.read.load(path, "binaryFile", schema))


def read_spool_stream(
    spark: SparkSession, path: str, archive: str | None = None
) -> DataFrame:
    """Stream the files under ``path``, reading each file once as it arrives.

    If ``archive`` is set, Spark moves processed files there to keep listing the spool fast.
    """
    reader = create_file_stream_reader(spark).option("recursiveFileLookup", True)
    if archive:
        reader = reader.options(cleanSource="archive", sourceArchiveDir=archive)
    return _to_spool_files(
        reader.load(AtomicFolder(spark, path).create(), "binaryFile", _FILE_SCHEMA)
    )


def _pack_archives(
    files: Iterable[tuple[str, str, bytes]],
) -> Iterator[tuple[str, str, bytes]]:
    """Pack consecutive files of one directory into archives, each named after its first member."""
    for folder, folder_files in groupby(files, itemgetter(0)):
        for first_file in folder_files:
            buffer = BytesIO()
            with tarfile.open(fileobj=buffer, mode="w") as archive:
                for _, name, content in chain([first_file], folder_files):
                    member = tarfile.TarInfo(name)
                    member.size = len(content)
                    archive.addfile(member, BytesIO(content))
                    if buffer.tell() >= ARCHIVE_BYTES:
                        break
            yield folder, first_file[1] + _ARCHIVE_SUFFIX, gzip.compress(
                buffer.getvalue(), 1, mtime=0
            )


def restore_spool(files_df: DataFrame, path: str) -> None:
    """Write ``spool_files`` rows back out as text files, each in its ``folder`` under ``path``.

    Above :data:`MAX_LOOSE_FILES`, files are packed into archives, keeping names and arrival times.

    Writing one file per row is too expensive with Spark's writers, so tasks write through Arrow.
    Stored file names can be arbitrary text, so they are hashed. Task retries are idempotent.
    """
    output_dir = AtomicFolder(files_df.sparkSession, path)
    output_dir.create()
    output_uri = output_dir.location()
    file_count, total_bytes = files_df.agg(
        F.count("*"), F.sum(F.octet_length("file_text"))
    ).first()
    use_archives = file_count > MAX_LOOSE_FILES

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(output_uri)
        ensure_dir = cache(fs.create_dir)
        rows = chain.from_iterable(
            zip(*batch.to_pydict().values()) for batch in batches
        )
        for folder, name, content in _pack_archives(rows) if use_archives else rows:
            ensure_dir(f"{root}/{folder}")
            with fs.open_output_stream(
                f"{root}/{folder}/{name}", compression=None
            ) as file:
                file.write(content)
        yield from ()

    output_name = F.concat_ws("@", F.sha1("file_name"), F.unix_micros("arrived_at"))
    files_df = files_df.withColumn("name", output_name)
    if use_archives:
        estimated_archives = (
            total_bytes + file_count * tarfile.BLOCKSIZE
        ) / ARCHIVE_BYTES
        parallelism = files_df.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(
            parallelism, math.ceil(estimated_archives / _ARCHIVES_PER_TASK)
        )
        sort_keys = ["folder", "name"]
        files_df = files_df.repartitionByRange(
            num_partitions, *sort_keys
        ).sortWithinPartitions(sort_keys)
    output_df = files_df.select("folder", "name", F.col("file_text").cast("binary"))
    output_df.mapInArrow(write_partition, "files long").write.save(
        format="noop", mode="overwrite"
    )
