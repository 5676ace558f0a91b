"""Adaptive rate limits: periodically retune a running detector from observed human traffic."""

from __future__ import annotations

import dataclasses

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from clickwarden.config import Profile
from clickwarden.functions.times import DAY_S, HOUR_S, MICROS_PER_SECOND, NEVER, ceil_to
from clickwarden.operators.bans import Bans
from clickwarden.operators.events import get_latest_labels
from clickwarden.operators.windows import compute_spans_between
from clickwarden.services.detector import Detector
from clickwarden.services.window_state import ClosedTicks
from clickwarden.sources.captures import read_table
from clickwarden.sources.registry import DETECTED
from clickwarden.sources.tables import Load, VersionedTable

RETUNE_INTERVAL_S = 12 * HOUR_S
HISTORY_RETENTION_S = 7 * DAY_S

# The target limit is this multiple of the 99th percentile of peak activity among human IPs.
HEADROOM = 3
HUMAN_QUANTILE = 0.99
MIN_HUMAN_SAMPLES = 25

# A limit changes by at most a factor of MAX_STEP per update and stays within a factor of MAX_DRIFT
# of the profile's value, so neither fake traffic nor the detector's own bans cause runaway drift.
MAX_STEP = 2
MAX_DRIFT = 10

_LIMITS = ("min_count", "window_threshold")
_PEAK_SCHEMA = "ip string, seen_by_s long, fullest struct<cnt: long, pace: long>"
_LIMIT_SCHEMA = (
    "learned_s long, min_count long, window_threshold long, people long, verdicts long,"
    " listings long"
)


def compute_next_limit(current: int, configured: int, reached_by_people: int) -> int:
    """Return the target limit, clamped by :data:`MAX_STEP` and :data:`MAX_DRIFT`."""
    lower_bound = max(1, current // MAX_STEP, configured // MAX_DRIFT)
    upper_bound = min(current * MAX_STEP, configured * MAX_DRIFT)
    return max(lower_bound, min(HEADROOM * reached_by_people, upper_bound))


class LimitTuner:
    """A :meth:`Detector.stream` observer that retunes limits. Pass it along with :meth:`limits_at`.

    Retunes whenever a batch closes a tick that is a multiple of ``every_s``. An IP counts as human
    if it is labelled as such, or if it is unlabelled and was not listed recently.
    Each row of ``limits`` also records the number of human IPs and labels it is based on, and the
    number of listings since the previous row.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        detector: Detector,
        data_dir: str,
        every_s: int = RETUNE_INTERVAL_S,
    ) -> None:
        if every_s <= 0 or every_s % detector.profile.slide_s:
            raise ValueError(
                "the interval of relearning must be a positive multiple of slide_s"
            )
        self.limits = VersionedTable(spark, f"{folder}/limits", _LIMIT_SCHEMA)
        self._peaks = VersionedTable(
            spark, f"{folder}/peaks", _PEAK_SCHEMA, combine=self._merged
        )
        self._spark = spark
        self._data_dir = data_dir
        self._every_s = every_s
        self._detector = detector
        self._profile = detector.profile
        # Load two rows, because the latest may belong to a batch that is about to be retried.
        self._newest = self.limits.read().orderBy(F.desc("learned_s")).take(2)

    def limits_at(self, tick_s: int) -> Profile:
        """Return the profile with the latest limits learned before ``tick_s``."""
        latest_row = next((row for row in self._newest if row.learned_s < tick_s), None)
        limits = {name: latest_row[name] for name in _LIMITS} if latest_row else {}
        return dataclasses.replace(self._profile, **limits)

    def __call__(self, ticks: ClosedTicks, load_id: Load) -> None:
        self._peaks.append(self._merged(self._fullest_windows(ticks)), load_id)
        is_due = ticks.to_s - ticks.to_s % self._every_s >= ticks.from_s
        if is_due and not self.limits.current().has(load_id):
            self.limits.append(self._relearn(ticks.to_s), load_id)
            self._newest = [self.limits.last_write().first(), *self._newest[:1]]

    @property
    def _learned_s(self) -> int:
        return self._newest[0].learned_s if self._newest else NEVER

    def _merged(self, peaks: DataFrame) -> DataFrame:
        recent_peaks = peaks.filter(
            F.col("seen_by_s") > self._learned_s - HISTORY_RETENTION_S
        )
        return recent_peaks.groupBy("ip", "seen_by_s").agg(
            F.max("fullest").alias("fullest")
        )

    def _fullest_windows(self, ticks: ClosedTicks) -> DataFrame:
        """Compute windows over events outside bans, with their rate (``pace``) in events per window."""
        profile = self._profile
        bans = Bans(self._detector.entries_for(ticks), profile.expiry_s)
        unbanned_stats = bans.suppress(
            ticks.stats, F.col("tick_s") * MICROS_PER_SECOND - 1
        )
        duration_s = F.greatest(
            F.col("last_s") - F.col("first_s"), F.lit(profile.slide_s)
        )
        rate = F.ceil(F.col("cnt") * profile.window_s / duration_s).alias("pace")
        interval_end = ceil_to(F.lit(ticks.to_s).cast("long"), self._every_s)
        return compute_spans_between(
            unbanned_stats, profile, ticks.from_s, ticks.to_s
        ).withColumns(
            {
                "seen_by_s": ceil_to(interval_end, DAY_S),
                "fullest": F.struct("cnt", rate),
            }
        )

    def _evidence(self, now_s: int) -> Row:
        labels = read_table(self._spark, self._data_dir, "ip_labels")
        latest_labels = get_latest_labels(
            labels.filter(F.unix_seconds("labeled_at") <= now_s)
        )
        listing_counts = (
            self._detector.registry.all_entries(
                (now_s - HISTORY_RETENTION_S) * MICROS_PER_SECOND
            )
            .filter(F.col("origin") == DETECTED)
            .groupBy("ip")
            .agg(
                F.count_if(F.unix_seconds("registered_at") > self._learned_s).alias(
                    "listings"
                )
            )
        )
        is_human = ~F.coalesce("is_bot", F.col("listings").isNotNull())

        def human_peak_quantile(name: str) -> Column:
            return F.ceil(
                F.percentile(F.when(is_human, F.col("fullest")[name]), HUMAN_QUANTILE)
            )

        return (
            self._peaks.stored()
            .filter(F.col("seen_by_s") > now_s - HISTORY_RETENTION_S)
            .groupBy("ip")
            .agg(F.max("fullest").alias("fullest"))
            .join(listing_counts, "ip", "left")
            .join(latest_labels, "ip", "left")
            .agg(
                human_peak_quantile("cnt").alias("min_count"),
                human_peak_quantile("pace").alias("window_threshold"),
                F.count_if(is_human).alias("people"),
                F.count("is_bot").alias("verdicts"),
                F.zeroifnull(F.sum("listings")).alias("listings"),
            )
            .first()
        )

    def _relearn(self, now_s: int) -> DataFrame:
        traffic_stats = self._evidence(now_s)
        current_profile = self.limits_at(now_s)
        record = traffic_stats.asDict() | {"learned_s": now_s}
        for name in _LIMITS:
            record[name], configured = getattr(current_profile, name), getattr(
                self._profile, name
            )
            if traffic_stats.people >= MIN_HUMAN_SAMPLES:
                record[name] = compute_next_limit(
                    record[name], configured, traffic_stats[name]
                )
        columns = (
            F.lit(value).cast("long").alias(name) for name, value in record.items()
        )
        return self._spark.range(1, numPartitions=1).select(*columns)
