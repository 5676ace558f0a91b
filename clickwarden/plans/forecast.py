"""Forecast per-site traffic as a baseline for detecting attacks."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwarden.catalog import job
from clickwarden.functions.times import EPOCH, HOUR_S, floor_to, int_div
from clickwarden.operators.events import filter_not_null, filter_served_sites
from clickwarden.session import materialize
from clickwarden.sources.captures import read_tables

DEFAULT_FORECAST_DAY = date(2024, 3, 6)
_HOURS_PER_DAY = 24


def _compute_daily_seasonality(history: DataFrame) -> DataFrame:
    """Compute the baseline traffic ``level`` across all sites for each ``hour`` of the day.

    The level is the median of that hour and the two adjacent hours over the full history, counting
    hours without traffic as zero. Using the median keeps past attacks from inflating the baseline.
    """
    hour = F.col("hour")
    all_hours = history.agg(F.sequence(F.min(hour), F.lit(-1)).alias("hours")).select(
        F.explode("hours").alias("hour")
    )
    totals = all_hours.join(
        history.groupBy(hour).agg(F.sum("ips").alias("ips")), "hour", "left"
    )
    return (
        totals.withColumn("hour", F.explode(F.sequence(hour - 1, hour + 1)))
        .groupBy(F.pmod(hour, F.lit(_HOURS_PER_DAY)).alias("hour"))
        .agg(F.median(F.zeroifnull("ips")).alias("level"))
    )


def forecast_visitors(
    site_events: DataFrame, site_list: DataFrame, day: date
) -> DataFrame:
    """Return forecast and actual distinct IP counts per site and hour of ``day``.

    The forecast is fitted on all prior days. It scales a daily seasonality pooled across sites by
    each site's historical traffic share, which stabilizes the forecasts of small sites. Hours are
    indexed relative to the start of ``day``.
    """
    first_hour = (day - EPOCH.date()).days * _HOURS_PER_DAY
    hour_offset = (
        int_div(floor_to(F.unix_seconds("arrived_at"), HOUR_S), HOUR_S) - first_hour
    )
    day_end = F.timestamp_seconds(F.lit((first_hour + _HOURS_PER_DAY) * HOUR_S))
    hourly_counts = materialize(
        filter_not_null(filter_served_sites(site_events, site_list), "ip")
        .filter(F.col("arrived_at") < day_end)
        .groupBy("site", hour_offset.alias("hour"))
        .agg(F.count_distinct("ip").alias("ips"))
    )
    history = hourly_counts.filter(F.col("hour") < 0)
    site_shares = (
        history.groupBy("site")
        .agg(F.sum("ips").alias("share"))
        .withColumn("share", F.col("share") / history.select(F.sum("ips")).scalar())
    )
    # The median minimizes absolute error, and for a Poisson count it is roughly the mean + 1/3.
    forecast = F.floor(F.zeroifnull(F.col("share") * F.col("level")) + 1 / 3)
    hour_start = F.timestamp_seconds((F.col("hour").cast("long") + first_hour) * HOUR_S)
    return (
        site_list.withColumn("hour", F.explode(F.lit(list(range(_HOURS_PER_DAY)))))
        .join(hourly_counts, ["site", "hour"], "left")
        .join(site_shares, "site", "left")
        .join(_compute_daily_seasonality(history), "hour", "left")
        .select(
            "site",
            hour_start.alias("hour_start"),
            F.zeroifnull("ips").alias("actual_ips"),
            forecast.cast("double").alias("forecast_ips"),
        )
    )


@job
def site_traffic_forecast(
    spark: SparkSession, data_dir: str, *, day: date = DEFAULT_FORECAST_DAY
) -> DataFrame:
    """Forecast each site's hourly distinct IP count one day ahead."""
    return forecast_visitors(
        *read_tables(spark, data_dir, "site_events", "site_list"), day
    )
