"""Tables that are loaded incrementally by UTC arrival date."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwarden.catalog import job
from clickwarden.functions.times import DAY_S, EPOCH, HOUR_S, to_utc_date
from clickwarden.operators.decode import decode
from clickwarden.operators.events import filter_not_null
from clickwarden.operators.windows import merge_stats_aggs
from clickwarden.session import get_job_folder, materialize, repartition_small_scan
from clickwarden.sources.captures import read_table
from clickwarden.sources.tables import VersionedTable

ARCHIVE_OVERLAP_S = HOUR_S


def get_arrival_days(df: DataFrame) -> list[date]:
    """Return the distinct UTC arrival dates in ascending order."""
    return sorted(
        row[0] for row in df.select(to_utc_date("arrived_at")).distinct().collect()
    )


def arrived_on(first_day: date, last_day: date, overlap_s: int = 0) -> Column:
    """Build a pushdown predicate for an inclusive UTC date range plus an ``overlap_s`` lookback."""
    first_s, last_s = (
        (day - EPOCH.date()).days * DAY_S for day in (first_day, last_day)
    )
    start, end = (
        F.timestamp_seconds(F.lit(s)) for s in (first_s - overlap_s, last_s + DAY_S)
    )
    return (F.col("arrived_at") >= start) & (F.col("arrived_at") < end)


def _compute_daily_stats(site_events: DataFrame) -> DataFrame:
    """Aggregate events by ``day`` and ``ip``, grouping non-countable rows under a null ``ip``."""
    event_s = F.unix_seconds("event_time")
    ip = F.when(event_s.isNotNull(), F.col("ip")).alias("ip")
    return site_events.groupBy(to_utc_date("arrived_at").alias("day"), ip).agg(
        F.count("*").alias("cnt"),
        F.min(event_s).alias("first_s"),
        F.max(event_s).alias("last_s"),
        F.lit(1).alias("active_days"),
    )


def _merge_daily_stats(stats: DataFrame) -> DataFrame:
    active_days = F.sum("active_days").alias("active_days")
    return stats.groupBy("day", "ip").agg(*merge_stats_aggs(), active_days)


class LifetimeStats:
    """Daily statistics per IP, with lifetime totals stored under a null ``day``.

    Both are updated in one commit. A load writes only the IPs seen on the days it covers, even when
    reloading a day that has gained rows. Totals are rebuilt from the daily statistics only if a
    reloaded day no longer contains an IP's earliest or latest event.
    """

    SCHEMA = (
        "ip string, cnt long, first_s long, last_s long, active_days long, day date"
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = VersionedTable(
            spark, path, self.SCHEMA, partition_by="day", combine=_merge_daily_stats
        )

    def totals(self) -> DataFrame:
        """Return the lifetime totals, one row per IP."""
        return (
            filter_not_null(self.table.read(), "ip")
            .filter(F.col("day").isNull())
            .drop("day")
        )

    def merge(self, site_events: DataFrame) -> None:
        """Load all days that are new or whose row count has changed, in a single pass.

        For unchanged days, only ``arrived_at`` is read.
        """
        base, day = self.table.current(), F.col("day")
        loaded_counts = (
            filter_not_null(self.table.stored(base), "day")
            .groupBy(day)
            .agg(F.sum("cnt"))
        )
        source_counts = site_events.groupBy(to_utc_date("arrived_at")).count()
        changed_days = [
            row[0] for row in source_counts.subtract(loaded_counts).collect()
        ]
        if not changed_days:
            return

        events = site_events.filter(arrived_on(min(changed_days), max(changed_days)))
        new = materialize(
            _compute_daily_stats(
                events.filter(to_utc_date("arrived_at").isin(changed_days))
            )
        )
        stored = self.table.read(base)
        old = stored.filter(day.isin(changed_days))
        covers_old_range = (new.first_s <= old.first_s) & (old.last_s <= new.last_s)
        join_condition = [old.day == new.day, old.ip == new.ip, covers_old_range]
        if filter_not_null(old, "ip").join(new, join_condition, "left_anti").isEmpty():
            negated_counts = {name: -F.col(name) for name in ("cnt", "active_days")}
            stats_to_merge = old.withColumns(negated_counts)
            write = self.table.append
        else:
            stats_to_merge = stored.filter(~day.isin(changed_days))
            write = self.table.replace
        day_and_total = F.explode(F.array(day, F.lit(None)))
        write(
            _merge_daily_stats(
                new.unionByName(stats_to_merge).withColumn("day", day_and_total)
            ),
            base=base,
        )


class EventArchive:
    """Decoded events, partitioned by arrival day and keyed by topic partition and offset."""

    SCHEMA = (
        "partition_no long, msg_offset long, arrived_at timestamp, event_type string, ip string,"
        " unix_time_s long, url string, arrival_day date"
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = VersionedTable(
            spark, path, self.SCHEMA, partition_by="arrival_day"
        )

    def merge(self, messages: DataFrame, first_day: date, last_day: date) -> None:
        """Append the valid messages that are not yet archived.

        All messages must have arrived within the given date range, because only the keys in those
        partitions are read. Existing files are never rewritten.
        """
        base = self.table.current()
        archived = self.table.read(base).filter(
            F.col("arrival_day").between(first_day, last_day)
        )
        new_events = decode(
            messages.join(archived, ["partition_no", "msg_offset"], "left_anti")
        )
        self.table.append(
            new_events.withColumn("arrival_day", to_utc_date("arrived_at")), base=base
        )

    def summary(self) -> DataFrame:
        """Summarize the archive by arrival day, topic partition and event type."""
        return (
            self.table.read()
            .groupBy("arrival_day", "partition_no", "event_type")
            .agg(
                F.count("*").alias("events"),
                F.count_distinct("ip").alias("ips"),
                F.min("msg_offset").alias("min_offset"),
                F.max("msg_offset").alias("max_offset"),
                F.min("unix_time_s").alias("first_s"),
                F.max("unix_time_s").alias("last_s"),
            )
        )


@job
def merge_ip_stats(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Maintain lifetime statistics per IP by incrementally merging daily statistics.

    Writes ``ip_stats``. Previously loaded days are skipped unless their row count has changed.
    """
    lifetime_stats = LifetimeStats(spark, f"{get_job_folder(spark, out)}/ip_stats")
    lifetime_stats.merge(read_table(spark, data_dir, "site_events"))
    return lifetime_stats.totals()


@job
def archive_topic_events(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Archive topic events by day, deduplicating across overlapping loads, and return a summary.

    Writes ``archive``. Each daily load looks back one hour to pick up late-arriving messages.
    """
    messages = read_table(spark, data_dir, "topic_messages")
    archive = EventArchive(spark, f"{get_job_folder(spark, out)}/archive")
    days = get_arrival_days(messages)
    for day in days:
        batch = messages.filter(arrived_on(day, day, ARCHIVE_OVERLAP_S))
        archive.merge(
            repartition_small_scan(batch, "msg_offset", 1 / len(days)),
            day - timedelta(days=1),
            day,
        )
    return archive.summary()
