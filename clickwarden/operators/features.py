"""Per-IP behavioural features for machine learning models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwarden.functions.times import MINUTE_S, period_start
from clickwarden.functions.wire import is_click
from clickwarden.operators.events import filter_not_null

FEATURES = ["log_events", "click_share", "log_urls", "log_minutes"]


def events_to_activity(site_events: DataFrame) -> DataFrame:
    """Convert events to rows with ``events`` and ``clicks`` counts, allowing pre-aggregation."""
    return filter_not_null(site_events, "ip").select(
        "ip",
        "arrived_at",
        "url",
        F.lit(1).cast("long").alias("events"),
        is_click().cast("long").alias("clicks"),
    )


def address_features(activity: DataFrame) -> DataFrame:
    """Aggregate activity to one row per ``ip`` with ``events``, ``last_at`` and :data:`FEATURES`."""
    event_count = F.sum("events")
    return (
        activity.groupBy(
            "ip", "url", period_start("arrived_at", MINUTE_S).alias("minute")
        )
        .agg(
            event_count.alias("events"),
            F.sum("clicks").alias("clicks"),
            F.max("arrived_at").alias("at"),
        )
        .groupBy("ip")
        .agg(
            event_count.alias("events"),
            F.max("at").alias("last_at"),
            F.log(event_count).alias("log_events"),
            (F.sum("clicks") / event_count).alias("click_share"),
            F.log1p(F.count_distinct("url")).alias("log_urls"),
            F.log(F.count_distinct("minute")).alias("log_minutes"),
        )
    )
