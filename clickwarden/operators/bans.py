"""Check rows against ban registry entries without a range join.

Joining on IP alone would pair every event of a hot IP with each of its entries. However, all bans
have the same duration. With time buckets of that width, a ban covers the end of one bucket and
the start of the next, leaving at most one unbanned interval in the middle of each bucket. One row
per IP and bucket is therefore enough, and the check becomes an equi-join with no fan-out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwarden.functions.times import (
    DAY_S,
    MICROS_PER_SECOND,
    floor_to,
    tick_at_or_after,
)
from clickwarden.operators.ordered import with_island
from clickwarden.operators.salting import reset_output_partitioning


class Bans:
    """Ban intervals per IP, built from entries with ``ip`` and ``registered_at``.

    A ban runs from ``lead_s`` before registration until ``expiry_s`` after it, end exclusive.
    Timestamps are passed as epoch microseconds.
    """

    def __init__(self, entries: DataFrame, expiry_s: int, lead_s: int = 0) -> None:
        self._width = expiry_s * MICROS_PER_SECOND
        start = F.unix_micros("registered_at") - lead_s * MICROS_PER_SECOND
        end = F.unix_micros("registered_at") + self._width
        bucket = F.col("bucket")
        self._free = (
            entries.select("ip", "registered_at", self._buckets(start, end - 1))
            .groupBy("ip", "bucket")
            .agg(
                F.max(F.when(start <= bucket, end)).alias("free_from"),
                F.min(F.when(start > bucket, start)).alias("free_until"),
            )
        )

    def _buckets(self, first_us: Column, last_us: Column) -> Column:
        starts = F.sequence(
            floor_to(first_us, self._width), last_us, F.lit(self._width).cast("long")
        )
        return F.explode(starts).alias("bucket")

    def _joined(self, df: DataFrame) -> DataFrame:
        return df.join(reset_output_partitioning(self._free), ["bucket", "ip"], "left")

    def mark(
        self, df: DataFrame, first_us: Column, last_us: Column | None = None
    ) -> DataFrame:
        """Add a ``banned`` column indicating whether the row's IP is banned at ``first_us``.

        If ``last_us`` is given, a ban at any time from ``first_us`` through ``last_us`` counts.
        Both timestamps must fall in the same bucket.
        """
        last_us = first_us if last_us is None else last_us
        is_banned = (first_us < F.col("free_from")) | (last_us >= F.col("free_until"))
        joined = self._joined(df.withColumn("bucket", floor_to(first_us, self._width)))
        return joined.select(
            *df.columns, F.coalesce(is_banned, F.lit(False)).alias("banned")
        )

    def suppress(self, df: DataFrame, timestamp_us: Column) -> DataFrame:
        """Drop rows whose IP is banned at ``timestamp_us``."""
        return self.mark(df, timestamp_us).filter(~F.col("banned")).drop("banned")

    def trim_spans(self, spans: DataFrame, slide_s: int) -> DataFrame:
        """Remove banned ticks from the ``from_s``..``to_s`` spans."""
        buckets = self._buckets(
            F.col("from_s") * MICROS_PER_SECOND, F.col("to_s") * MICROS_PER_SECOND
        )
        free_from = F.greatest("bucket", "free_from")
        free_until = F.least(F.col("bucket") + self._width, F.col("free_until"))
        trimmed = self._joined(spans.select("*", buckets)).withColumns(
            {
                "from_s": F.greatest("from_s", tick_at_or_after(free_from, slide_s)),
                "to_s": F.least(
                    "to_s", tick_at_or_after(free_until, slide_s) - slide_s
                ),
            }
        )
        return trimmed.filter(F.col("from_s") <= F.col("to_s")).select(spans.columns)


def aggregate_entries_by_bucket(entries: DataFrame, expiry_s: int) -> DataFrame:
    """Aggregate entries by IP and time bucket.

    Buckets are one ban duration wide, so an IP's bans within a bucket all overlap. Returns the
    count as ``entries`` and the earliest and latest registration times as ``first_us`` and
    ``last_us``. Buckets are split at midnight.
    """
    registered_us = F.unix_micros("registered_at")
    bucket = F.greatest(
        floor_to(registered_us, expiry_s * MICROS_PER_SECOND),
        floor_to(registered_us, DAY_S * MICROS_PER_SECOND),
    )
    return entries.groupBy("ip", bucket.alias("bucket")).agg(
        F.count("*").alias("entries"),
        F.min(registered_us).alias("first_us"),
        F.max(registered_us).alias("last_us"),
    )


def merge_ban_intervals(entries: DataFrame, expiry_s: int) -> DataFrame:
    """Merge duplicate, overlapping or adjacent bans into ``ip``, ``from_us``, ``until_us`` rows."""
    duration_us = expiry_s * MICROS_PER_SECOND
    return (
        with_island(
            aggregate_entries_by_bucket(entries, expiry_s),
            ["ip"],
            "first_us",
            "last_us",
            duration_us,
        )
        .groupBy("ip", F.col("island").alias("from_us"))
        .agg((F.max("last_us") + duration_us).alias("until_us"))
    )
