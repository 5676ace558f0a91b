"""Filters on typed events and IP labels that are shared across jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of the columns, using filters that push down to the scan."""
    for column in columns:
        df = df.filter(F.col(column).isNotNull())
    return df


def filter_countable_events(site_events: DataFrame) -> DataFrame:
    """Keep the events the detector counts and add ``unix_time_s``, their time in whole seconds."""
    events = filter_not_null(site_events, "ip", "event_time")
    return events.withColumn("unix_time_s", F.unix_seconds("event_time"))


def filter_served_sites(site_events: DataFrame, site_list: DataFrame) -> DataFrame:
    """Keep events whose URL exactly matches a listed site, renaming ``url`` to ``site``."""
    return site_events.withColumnRenamed("url", "site").join(
        site_list, "site", "left_semi"
    )


def get_latest_labels(ip_labels: DataFrame) -> DataFrame:
    """Return the latest non-null ``is_bot`` and its ``labeled_at`` per IP. Ties resolve to bot."""
    latest_label = F.max(F.struct("labeled_at", "is_bot")).alias("verdict")
    return (
        filter_not_null(ip_labels, "is_bot")
        .groupBy("ip")
        .agg(latest_label)
        .select("ip", "verdict.*")
    )
