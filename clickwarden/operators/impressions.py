"""As-of join of clicks to preceding impressions, without generating click-impression pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwarden.functions.times import MICROS_PER_SECOND, MINUTE_S
from clickwarden.functions.wire import EVENT_TYPES, is_click, is_impression
from clickwarden.operators.ordered import with_running_aggregates


def match_clicks_to_impressions(
    events: DataFrame, time_col: str, lookback_s: int
) -> DataFrame:
    """Return one row per ``ip``, ``url`` and ``clicked_us`` timestamp with its ``clicks`` count.

    ``shown_us`` is the time of the latest impression at or up to ``lookback_s`` before the click,
    measured by ``time_col``, or null if there is none. Work is partitioned by IP, URL and minute.
    """
    timestamp_us = F.unix_micros(time_col)
    shown_us = F.col("shown_us")
    ad_events = events.filter(F.col("event_type").isin(*EVENT_TYPES)).withColumns(
        {"clicked_us": timestamp_us, "shown_us": F.when(is_impression(), timestamp_us)}
    )
    events_by_timestamp = ad_events.groupBy("ip", "url", "clicked_us").agg(
        F.count_if(is_click()).alias("clicks"), F.max(shown_us).alias("shown_us")
    )
    matched = with_running_aggregates(
        events_by_timestamp,
        ["ip", "url"],
        "clicked_us",
        [MINUTE_S * MICROS_PER_SECOND],
        maxima={"shown_us": shown_us},
        source=ad_events,
    )
    is_recent = shown_us >= F.col("clicked_us") - lookback_s * MICROS_PER_SECOND
    return matched.filter(F.col("clicks") > 0).withColumn(
        "shown_us", F.when(is_recent, shown_us)
    )
