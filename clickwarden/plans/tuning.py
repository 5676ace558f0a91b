"""Detector parameter tuning based on stored traffic and analyst labels."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwarden.catalog import job
from clickwarden.config import PRODUCTION, SETTINGS, Profile, ProfileError
from clickwarden.operators.events import filter_countable_events, get_latest_labels
from clickwarden.operators.listing import (
    LISTING_COLUMNS,
    get_common_slide_s,
    detect_listings,
)
from clickwarden.operators.ordered import with_running_aggregates
from clickwarden.operators.salting import reset_output_partitioning
from clickwarden.operators.windows import compute_tick_stats, compute_window_spans
from clickwarden.session import bounded_tasks, get_job_folder, materialize
from clickwarden.sources.captures import read_tables
from clickwarden.sources.tables import write_report

log = logging.getLogger(__name__)

# Profiles are embedded in the query plan as literals, so their number must be limited.
MAX_PROFILES = 10_000


def validate_profiles(profiles_df: DataFrame) -> tuple[list[Profile], dict[str, str]]:
    """Return the valid profiles and a mapping of rejected profile names to validation errors."""
    rows = profiles_df.select("profile_name", *SETTINGS).take(MAX_PROFILES + 1)
    if len(rows) > MAX_PROFILES:
        raise ProfileError(
            f"cannot compare more than {MAX_PROFILES} profiles in one run"
        )
    valid, rejected = [], {}
    for row in rows:
        try:
            valid.append(Profile(*row))
        except ProfileError as error:
            rejected[row.profile_name] = str(error)
            log.warning("profile %s is rejected: %s", row.profile_name, error)
    return valid, rejected


def sweep_profiles(events: DataFrame, profiles: Sequence[Profile]) -> DataFrame:
    """Compute the listings for every profile in a single pass over the events."""
    if not profiles:
        return sweep_profiles(events.limit(0), [PRODUCTION])
    stats = compute_tick_stats(events, get_common_slide_s(profiles))
    listings = detect_listings(stats, profiles).select("profile_name", *LISTING_COLUMNS)
    with bounded_tasks(events):
        return materialize(listings)


def compute_confusion_counts(
    events: DataFrame, labels: DataFrame, profiles: Sequence[Profile]
) -> DataFrame:
    """Compute each profile's confusion matrix over the labeled IPs that have traffic."""
    bot_count = F.count_if("is_bot")
    human_count = F.count_if(~F.col("is_bot"))
    profile_names = F.lit([profile.name for profile in profiles]).cast("array<string>")
    totals = (
        labels.join(events.select("ip").distinct(), "ip")
        .agg(bot_count.alias("bots"), human_count.alias("people"))
        .withColumn("profile_name", F.explode(profile_names))
    )
    flagged_counts = (
        sweep_profiles(events, profiles)
        .select("profile_name", "ip")
        .distinct()
        .join(labels, "ip")
        .groupBy("profile_name")
        .agg(bot_count.alias("true_pos"), human_count.alias("false_pos"))
    )
    return (
        totals.join(flagged_counts, "profile_name", "left")
        .fillna(0)
        .select(
            "profile_name",
            "true_pos",
            "false_pos",
            (F.col("bots") - F.col("true_pos")).alias("false_neg"),
            (F.col("people") - F.col("false_pos")).alias("true_neg"),
        )
    )


def compute_labeled_peaks(
    events: DataFrame, labels: DataFrame, profile: Profile
) -> DataFrame:
    """Return the labeled IPs that have traffic, each with its maximum window count as ``peak``.

    The join is forced to run after the aggregation. Spark would otherwise push it down, which can
    shuffle all events of a hot IP to a single task.
    """
    stats = reset_output_partitioning(compute_tick_stats(events, profile.slide_s))
    spans = compute_window_spans(stats.join(labels, "ip", "left_semi"), profile)
    return spans.groupBy("ip").agg(F.max("cnt").alias("peak")).join(labels, "ip")


def compute_threshold_curve(peaks: DataFrame) -> DataFrame:
    """Evaluate each distinct ``peak`` as a minimum count threshold against the ``is_bot`` labels.

    The threshold with the best F1 score is marked ``chosen``; ties go to the highest threshold.
    """
    histogram = materialize(
        peaks.groupBy(F.col("peak").alias("min_count")).agg(
            F.count_if("is_bot").alias("bots"),
            F.count_if(~F.col("is_bot")).alias("people"),
        )
    )
    f1_numerator = 2 * F.col("true_pos")
    curve = (
        with_running_aggregates(
            histogram.withColumn("downward", -F.col("min_count")),
            [],
            "downward",
            [1024],
            sums={"true_pos": "bots", "false_pos": "people"},
        )
        .withColumn(
            "false_neg", histogram.select(F.sum("bots")).scalar() - F.col("true_pos")
        )
        .withColumn(
            "f1",
            f1_numerator / (f1_numerator + F.col("false_pos") + F.col("false_neg")),
        )
        .select("min_count", "true_pos", "false_pos", "false_neg", "f1")
    )
    best_threshold = curve.select(
        F.max_by("min_count", F.struct("f1", "min_count"))
    ).scalar()
    return curve.withColumn("chosen", F.col("min_count") == best_threshold)


@job
def profile_sweep(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Replay the detector with every candidate profile to compare the resulting listings.

    Writes the reasons for rejecting profiles to ``reports/rejected_profiles``.
    """
    site_events, profiles_df = read_tables(
        spark, data_dir, "site_events", "detector_profiles"
    )
    profiles, rejected = validate_profiles(profiles_df)
    write_report(spark, get_job_folder(spark, out), "rejected_profiles", rejected)
    return sweep_profiles(filter_countable_events(site_events), profiles)


@job
def detector_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each profile's confusion matrix against the latest analyst labels."""
    site_events, profiles_df, labels = read_tables(
        spark, data_dir, "site_events", "detector_profiles", "ip_labels"
    )
    profiles, _ = validate_profiles(profiles_df)
    return compute_confusion_counts(
        filter_countable_events(site_events), get_latest_labels(labels), profiles
    )


@job
def learn_count_threshold(
    spark: SparkSession, data_dir: str, *, profile: Profile = PRODUCTION
) -> DataFrame:
    """Learn the count threshold that best separates bots from humans and return the full curve."""
    site_events, labels = read_tables(spark, data_dir, "site_events", "ip_labels")
    peaks = compute_labeled_peaks(
        filter_countable_events(site_events), get_latest_labels(labels), profile
    )
    with bounded_tasks(site_events):
        return compute_threshold_curve(peaks)
