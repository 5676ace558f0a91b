"""Replay a stored table through the streaming services, for backfills and test runs."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwarden.errors import ReconciliationError
from clickwarden.functions.times import DAY_S, MICROS_PER_SECOND, ceil_to, epoch_micros
from clickwarden.services.runtime import Stream
from clickwarden.session import (
    UNSORTED_WRITE_OPTIONS,
    session_settings,
    repartition_small_scan,
)
from clickwarden.sources.captures import create_file_stream_reader
from clickwarden.sources.files import AtomicFolder
from clickwarden.sources.spool import restore_spool, read_spool_stream
from clickwarden.sources.tables import TIMESTAMP_PUSHDOWN_CONF

# Without explicit boundaries, even a small table is sliced so that state carries across batches.
MIN_SLICES = 3
ROWS_PER_CORE = 2_000_000

_MIN_ROWS_PER_FILE = 100_000
_FILES_PER_CORE = 3
_QUANTILE_ACCURACY = 100
_BYTES_PER_LINE = 100


class Replay:
    """Replays a table in time slices as the stream ``rows``, with a matching ``clock``.

    Slices are sized so that a micro-batch fits the cluster. They also end at any ``cuts`` and after
    each non-empty period of ``every_s``. The clock finishes ``settle_s`` past the last row, which
    closes any open windows. Each task writes its own rows to their slice partitions, so a large
    table is not shuffled, and a slice is deleted once it has been processed. The plan and progress
    are persisted in ``path``, so an interrupted replay of the same table can be resumed.
    """

    def __init__(
        self,
        df: DataFrame,
        path: str,
        order_by: str = "arrived_at",
        cuts: Sequence[datetime] | None = None,
        settle_s: int = DAY_S,
        every_s: int | None = None,
    ) -> None:
        spark = self._spark = df.sparkSession
        self._folder = AtomicFolder(spark, path)
        time_us = F.unix_micros(order_by)
        size = self._size(df)
        plan = self._folder.pinned(
            "plan.json",
            lambda: _plan_slices(df, size, time_us, cuts, settle_s, every_s),
        )
        if size != plan["size"]:
            raise ReconciliationError(
                f"the table has changed since the replay in {path} began"
            )
        self.start_us = plan["start_us"]
        self.ends_us = plan["ends_us"]

        sliced_df = repartition_small_scan(df, by=order_by).withColumn(
            "slice", self.slice_of(time_us)
        )
        self._folder.publish(
            "staged", lambda path: self._stage(sliced_df, path, plan["file_rows"])
        )
        self.rows = self._watch(df, AtomicFolder(spark, f"{path}/rows").create())
        clock_updates = create_file_stream_reader(spark).json(
            AtomicFolder(spark, f"{path}/clock").create(), "clock_us long"
        )
        self.clock = clock_updates.select(
            F.timestamp_micros("clock_us").alias("clock_at")
        )

    def _size(self, df: DataFrame) -> int:
        return df.count()

    def _stage(self, sliced_df: DataFrame, path: str, file_rows: int) -> None:
        writer = sliced_df.write.options(
            maxRecordsPerFile=file_rows, compression="zstd"
        )
        with session_settings(
            self._spark, UNSORTED_WRITE_OPTIONS | TIMESTAMP_PUSHDOWN_CONF
        ):
            writer.partitionBy("slice").parquet(path)

    def _watch(self, df: DataFrame, path: str) -> DataFrame:
        reader = create_file_stream_reader(self._spark, bounded=False).schema(df.schema)
        return reader.parquet(path, recursiveFileLookup=True)

    def slice_of(self, time_us: Column) -> Column:
        """Return the slice index for a timestamp in epoch microseconds, using binary search."""

        def binary_search(low: int, high: int) -> Column:
            if low >= high:
                return F.lit(low)
            middle = (low + high) // 2
            in_lower_half = time_us < self.ends_us[middle]
            return F.when(in_lower_half, binary_search(low, middle)).otherwise(
                binary_search(middle + 1, high)
            )

        return binary_search(0, len(self.ends_us) - 1)

    def slices(
        self, before_strike: Callable[[int], object] = lambda slice_index: None
    ) -> Iterator[int]:
        """For each slice in turn, publish its rows, advance the clock and yield its index."""
        for slice_index, end_us in enumerate(self.ends_us):
            if self._folder.has(staged_path := f"staged/slice={slice_index}"):
                self._folder.move(staged_path, f"rows/slice-{slice_index}")
            before_strike(slice_index)
            self._folder.publish_json(f"clock/{slice_index}.json", {"clock_us": end_us})
            yield slice_index
            self._folder.discard(f"rows/slice-{slice_index}")

    def run(self, *streams: Stream) -> None:
        """After each slice, let the streams catch up from their checkpoints in the order given."""
        for slice_index in self.slices():
            for stream in streams:
                stream.catch_up(flush=slice_index == len(self.ends_us) - 1)


class SpoolReplay(Replay):
    """Replays ``spool_files`` by restoring them to a spool folder as text files."""

    def _size(self, df: DataFrame) -> int:
        estimated_lines = F.ceil((F.octet_length("file_text") + 1) / _BYTES_PER_LINE)
        return df.agg(F.zeroifnull(F.sum(estimated_lines))).first()[0]

    def _stage(self, sliced_df: DataFrame, path: str, file_rows: int) -> None:
        restore_spool(
            sliced_df.withColumn("folder", F.format_string("slice=%d", "slice")), path
        )

    def _watch(self, df: DataFrame, path: str) -> DataFrame:
        return read_spool_stream(self._spark, path)


def _plan_slices(
    df: DataFrame,
    size: int,
    time_us: Column,
    cuts: Sequence[datetime] | None,
    settle_s: int,
    every_s: int | None,
) -> dict:
    """Compute the slice boundaries and a file size that spreads each slice across all cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    min_slices = MIN_SLICES if cuts is None and every_s is None else 1
    num_slices = max(min_slices, math.ceil(size / (ROWS_PER_CORE * num_cores)))
    probabilities = [i / num_slices for i in range(1, num_slices + 1)]
    quantile_ends = F.percentile_approx(
        time_us, probabilities, _QUANTILE_ACCURACY * num_slices
    )
    period_ends = (
        F.collect_set(ceil_to(time_us + 1, every_s * MICROS_PER_SECOND))
        if every_s
        else F.array()
    )
    quantiles, periods, first_us, last_us = df.agg(
        quantile_ends, period_ends, F.min(time_us), F.max(time_us)
    ).first()
    ends_us = []
    if size:
        final_us = last_us + settle_s * MICROS_PER_SECOND
        boundaries_us = {*quantiles[:-1], *periods, *map(epoch_micros, cuts or ())}
        boundaries_us |= {
            end - every_s * MICROS_PER_SECOND for end in periods if end > min(periods)
        }
        ends_us = [*sorted(end for end in boundaries_us if end < final_us), final_us]
    file_rows = max(
        _MIN_ROWS_PER_FILE, size // (num_slices * num_cores * _FILES_PER_CORE)
    )
    return {
        "size": size,
        "start_us": first_us,
        "ends_us": ends_us,
        "file_rows": file_rows,
    }
