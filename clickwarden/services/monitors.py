"""Streaming traffic aggregations. Late rows are always included, regardless of their delay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwarden.catalog import job
from clickwarden.functions.times import (
    MICROS_PER_SECOND,
    MINUTE_S,
    timestamp_literal,
    period_start,
)
from clickwarden.functions.wire import is_click, is_impression
from clickwarden.operators.decode import parse_messages
from clickwarden.operators.events import filter_not_null, filter_served_sites
from clickwarden.services.clocks import (
    DEFAULT_DISORDER_S,
    split_clock,
    with_arrival_watermark,
    with_clock,
)
from clickwarden.services.feeds import is_delivered_in_time, open_feed
from clickwarden.services.runtime import Stream, batch_stream, stateful_stream
from clickwarden.session import cached, get_job_folder
from clickwarden.sources.captures import ENVELOPE_COLUMNS, SCHEMAS, read_table
from clickwarden.sources.tables import Load, VersionedTable

SESSION_GAP_S = 600

# Event times further than this from the arrival time, in either direction, are unreliable.
MAX_EVENT_TIME_SKEW_S = 600

# A period alerts at ALERT_MIN_REJECTS or more rejects and a rate above 1 / ALERT_RATE_DENOMINATOR.
ALERT_PERIOD_S = 600
ALERT_MIN_REJECTS = 5
ALERT_RATE_DENOMINATOR = 20

SESSION_SCHEMA = (
    "ip string, started_at timestamp, ended_at timestamp, events long, clicks long, first_s long,"
    " last_s long"
)
MINUTE_SCHEMA = (
    "site string, minute_start timestamp, events long, clicks long, impressions long,"
    " stragglers long"
)
PERIOD_SCHEMA = "period_start timestamp, messages long, rejected long"

_SESSION_MERGE_FUNCTIONS = {
    "started_at": F.min,
    "ended_at": F.max,
    "events": F.sum,
    "clicks": F.sum,
    "first_s": F.min,
    "last_s": F.max,
}


def _sum_counts(counts: DataFrame, *keys: str) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in counts.columns if name not in keys)
    return counts.groupBy(*keys).agg(*sums)


def _merge_sessions_by(pieces: DataFrame, key: Column | str) -> DataFrame:
    aggregations = (
        agg_fn(name).alias(name) for name, agg_fn in _SESSION_MERGE_FUNCTIONS.items()
    )
    return (
        pieces.groupBy("ip", key)
        .agg(*aggregations)
        .select("ip", *_SESSION_MERGE_FUNCTIONS)
    )


def whole_spells(pieces: DataFrame) -> DataFrame:
    """Merge partial sessions that are at most :data:`SESSION_GAP_S` apart.

    Those starting in the same gap-length period are pre-aggregated, leaving few rows per IP.
    """
    ip_window = Window.partitionBy("ip").orderBy("started_at")
    max_prior_end = F.max("ended_at").over(
        ip_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = (
        F.unix_micros("started_at") - F.unix_micros(max_prior_end)
        > SESSION_GAP_S * MICROS_PER_SECOND
    )
    preaggregated = _merge_sessions_by(
        pieces, period_start("started_at", SESSION_GAP_S)
    ).withColumn("opens", is_new_session)
    return _merge_sessions_by(
        preaggregated.withColumn("spell", F.count_if("opens").over(ip_window)), "spell"
    )


def sessionize_activity(
    events: DataFrame, clock: DataFrame, is_on_time: Column | None
) -> DataFrame:
    """Emit each IP's sessions as they close, and rows failing ``is_on_time`` as partial sessions.

    The watermark would otherwise drop those rows. Streams start with local session merging enabled,
    so each task reduces a hot IP to a few partial sessions before the shuffle.
    """
    arrived_at = F.col("arrived_at")
    event_time_s = F.unix_seconds("event_time")
    initial_values = (
        arrived_at,
        arrived_at,
        F.lit(1),
        is_click().cast("int"),
        event_time_s,
        event_time_s,
    )
    session_columns = dict(zip(_SESSION_MERGE_FUNCTIONS, initial_values, strict=True))
    events = filter_not_null(events, "ip")
    on_time_events = events if is_on_time is None else events.filter(is_on_time)
    sessions = _merge_sessions_by(
        with_arrival_watermark(on_time_events, clock, DEFAULT_DISORDER_S).withColumns(
            session_columns
        ),
        F.session_window("arrived_at", f"{SESSION_GAP_S} seconds"),
    )
    if is_on_time is None:
        return sessions
    return sessions.union(
        events.filter(~is_on_time).withColumns(session_columns).select(sessions.columns)
    )


def is_timely() -> Column:
    """Return whether the event time is within the allowed skew of the arrival time; never null."""
    skew_us = F.abs(F.unix_micros("event_time") - F.unix_micros("arrived_at"))
    return F.coalesce(
        skew_us <= MAX_EVENT_TIME_SKEW_S * MICROS_PER_SECOND, F.lit(False)
    )


class SiteCounters:
    """Counts events per site and event-time minute in ``minutes``.

    Events with a missing or excessively skewed event time go to ``untimely`` instead.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.minutes = VersionedTable(
            spark,
            f"{folder}/site_minutes",
            MINUTE_SCHEMA,
            combine=lambda counts: _sum_counts(counts, "site", "minute_start"),
        )
        self.untimely = VersionedTable(
            spark, f"{folder}/untimely_events", SCHEMAS["site_events"]
        )
        self._checkpoint = f"{folder}/checkpoints/minutes"

    def stream(self, events: DataFrame) -> Stream:
        """Build the streaming query over events with a ``site`` column, in any order."""
        return batch_stream(events, self._write, self._checkpoint)

    def _write(self, events: DataFrame, load_id: Load) -> None:
        minute_start = period_start("event_time", MINUTE_S)
        by_minute = events.filter(is_timely()).groupBy(
            "site", minute_start.alias("minute_start")
        )
        counts = by_minute.agg(
            F.count("*").alias("events"),
            F.count_if(is_click()).alias("clicks"),
            F.count_if(is_impression()).alias("impressions"),
            F.count_if(period_start("arrived_at", MINUTE_S) > minute_start).alias(
                "stragglers"
            ),
        )
        self.minutes.append(counts, load_id)
        self.untimely.append(
            events.filter(~is_timely()).withColumnRenamed("site", "url"), load_id
        )


def _with_alert(counts: DataFrame) -> DataFrame:
    rejected = F.col("rejected")
    should_alert = (rejected >= ALERT_MIN_REJECTS) & (
        rejected * ALERT_RATE_DENOMINATOR > F.col("messages")
    )
    return _sum_counts(counts, "period_start").withColumn("alert", should_alert)


class RejectMonitor:
    """Counts messages and rejects per period, and appends each alerting period to ``alerts`` once.

    A period is evaluated once the clock passes its end, and again if late messages arrive for it.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.alerts = VersionedTable(spark, f"{folder}/alerts", PERIOD_SCHEMA)
        path = f"{folder}/reject_rates"
        self._counts = VersionedTable(spark, path, PERIOD_SCHEMA, combine=_with_alert)
        self._checkpoint = f"{folder}/checkpoints/reject_rates"

    def stream(self, messages: DataFrame, clock: DataFrame) -> Stream:
        """Build the streaming query over topic messages."""
        outcomes = parse_messages(messages).select(
            period_start("arrived_at", ALERT_PERIOD_S).alias("period_start"),
            F.lit(1).alias("messages"),
            F.col("reason").isNotNull().cast("int").alias("rejected"),
        )
        return batch_stream(with_clock(outcomes, clock), self._write, self._checkpoint)

    def rates(self) -> DataFrame:
        """Return the counts and ``alert`` flag for every period so far."""
        return _with_alert(self._counts.stored())

    def _write(self, batch: DataFrame, load_id: Load) -> None:
        with cached(_sum_counts(batch, "period_start", "clock_at")) as aggregated:
            counts, now_us = split_clock(aggregated)
            self._counts.append(counts, load_id)

        # The alerts table's high-water mark is the latest period start that the clock has closed.
        start = F.col("period_start")
        evaluated_us = self.alerts.current().mark
        closed_us = max(now_us - ALERT_PERIOD_S * MICROS_PER_SECOND, evaluated_us)
        min_updated_start = self._counts.last_write().agg(F.min(start)).scalar()
        is_due = start.between(
            F.least(min_updated_start, timestamp_literal(evaluated_us)),
            timestamp_literal(closed_us),
        )
        alerting_periods = _with_alert(self._counts.stored().filter(is_due)).filter(
            "alert"
        )
        new_alerts = alerting_periods.join(
            self.alerts.read(), "period_start", "left_anti"
        )
        self.alerts.append(new_alerts, load_id, mark=closed_us)


@job
def stream_ip_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    live: str | None = None,
) -> DataFrame:
    """Emit each IP's session after ten minutes of inactivity.

    Writes ``spells``. Late rows in a live stream are merged into their sessions in that table.
    """
    folder = get_job_folder(spark, out)
    table = VersionedTable(
        spark, f"{folder}/spells", SESSION_SCHEMA, combine=whole_spells
    )
    feed = open_feed(spark, data_dir, "site_events", folder, live, unused=["url"])

    def append_sessions(pieces: DataFrame, load_id: Load) -> None:
        table.append(whole_spells(pieces), load_id)

    sessions = sessionize_activity(
        feed.rows, feed.clock, is_delivered_in_time() if live else None
    )
    feed.run(stateful_stream(sessions, append_sessions, f"{folder}/checkpoints/spells"))
    span_s = F.col("last_s") - F.col("first_s")
    return table.read().withColumn("span_s", span_s).drop("first_s", "last_s")


@job
def stream_site_minutes(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    live: str | None = None,
) -> DataFrame:
    """Keep per-minute site counters up to date as late events arrive.

    Writes ``site_minutes``, and routes events with unusable event times to ``untimely_events``.
    """
    folder = get_job_folder(spark, out)
    counters = SiteCounters(spark, folder)
    feed = open_feed(spark, data_dir, "site_events", folder, live, order_by=None)
    feed.run(
        counters.stream(
            filter_served_sites(feed.rows, read_table(spark, data_dir, "site_list"))
        )
    )
    return counters.minutes.read()


@job
def stream_reject_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    live: str | None = None,
) -> DataFrame:
    """Monitor the rate of messages that fail decoding, and alert when it exceeds the threshold.

    Writes every period to ``reject_rates``, and each alert once to ``alerts``.
    """
    folder = get_job_folder(spark, out)
    monitor = RejectMonitor(spark, folder)
    feed = open_feed(
        spark, data_dir, "topic_messages", folder, live, unused=ENVELOPE_COLUMNS
    )
    feed.run(monitor.stream(feed.rows, feed.clock))
    return monitor.rates()
