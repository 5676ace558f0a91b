"""Heartbeat streams that advance time in streaming queries.

Windows must close and bans must expire even when the source is idle. Time-dependent queries
therefore take a *clock*: a second stream of heartbeats, each signalling that all data before its
``clock_at`` timestamp has arrived. Services use :func:`wall_clock`; a replay of stored data
provides its own clock.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwarden.functions.times import NEVER

# Default watermark delay: how far out of order arrival times may be in a stateful stream.
DEFAULT_DISORDER_S = 60


def wall_clock(spark: SparkSession, behind_s: int = 0) -> DataFrame:
    """Return a clock that emits one heartbeat per trigger. A retried batch gets the same time."""
    heartbeats = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    return heartbeats.select(
        (F.current_timestamp() - timedelta(seconds=behind_s)).alias("clock_at")
    )


def with_clock(df: DataFrame, clock: DataFrame) -> DataFrame:
    """Union a data stream with a clock stream.

    ``clock_at`` is null in data rows, and all other columns are null in heartbeats. Spark polls the
    clock first, so a batch that sees a heartbeat also sees the data that arrived before it.
    """
    return clock.unionByName(df, allowMissingColumns=True)


def split_clock(batch: DataFrame) -> tuple[DataFrame, int]:
    """Split a :func:`with_clock` batch into data rows and the clock time in epoch microseconds."""
    clock_at = F.col("clock_at")
    heartbeats = (
        batch.filter(clock_at.isNotNull()).select(F.unix_micros(clock_at)).collect()
    )
    now_us = max((heartbeat[0] for heartbeat in heartbeats), default=NEVER)
    return batch.filter(clock_at.isNull()).drop("clock_at"), now_us


def with_arrival_watermark(df: DataFrame, clock: DataFrame, delay_s: int) -> DataFrame:
    """Add a watermark on ``arrived_at`` that heartbeats advance while the source is idle.

    The filter that drops heartbeats references the watermark column, which prevents the optimizer
    from pushing it below the watermark.
    """
    return (
        with_clock(df, clock.withColumn("arrived_at", F.col("clock_at")))
        .withWatermark("arrived_at", f"{delay_s} seconds")
        .filter(~F.col("clock_at").eqNullSafe(F.col("arrived_at")))
        .drop("clock_at")
    )
