"""Per-tick debug reports for a running detector: the most active IPs and the listed IPs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwarden.functions.times import MICROS_PER_SECOND, tick_at_or_after
from clickwarden.operators.bans import Bans
from clickwarden.operators.windows import (
    TOP_N,
    get_top_windows_per_tick,
    explode_spans_to_ticks,
    compute_spans_between,
)
from clickwarden.services.detector import Detector
from clickwarden.services.window_state import ClosedTicks
from clickwarden.sources.tables import Load, VersionedTable

log = logging.getLogger(__name__)

SCHEMA = "tick_s long, report string, ip string, place int, cnt long, first_s long, last_s long"
_EMPTY_REPORT_MESSAGES = {
    "top": "no unlisted address is active",
    "listed": "the registry holds no bots",
}


class TickReports:
    """An observer for :meth:`Detector.stream` that appends both reports to ``table``."""

    def __init__(self, spark: SparkSession, folder: str, detector: Detector) -> None:
        self.table = VersionedTable(spark, f"{folder}/tick_reports", SCHEMA)
        self._detector = detector
        self._profile = detector.profile

    def __call__(self, ticks: ClosedTicks, load_id: Load) -> None:
        entries = self._detector.entries_for(ticks)
        top_report = self._top(ticks, entries).withColumn("report", F.lit("top"))
        listed_report = self._listed(ticks, entries).withColumn(
            "report", F.lit("listed")
        )
        self.table.append(
            top_report.unionByName(listed_report, allowMissingColumns=True), load_id
        )
        self._mention_empty(ticks.from_s, ticks.to_s)

    def _top(self, ticks: ClosedTicks, entries: DataFrame) -> DataFrame:
        bans = Bans(entries, self._profile.expiry_s)
        slide_s = self._profile.slide_s
        unlisted_stats = bans.suppress(ticks.stats, F.col("tick_s") * MICROS_PER_SECOND)
        windows = compute_spans_between(
            unlisted_stats, self._profile, ticks.from_s, ticks.to_s
        )
        return get_top_windows_per_tick(
            bans.trim_spans(windows, slide_s), slide_s, TOP_N
        )

    def _listed(self, ticks: ClosedTicks, entries: DataFrame) -> DataFrame:
        slide_s = self._profile.slide_s
        start_tick_s = tick_at_or_after(F.unix_micros("registered_at"), slide_s)
        expiry_tick_s = tick_at_or_after(F.unix_micros("expires_at"), slide_s)
        active_spans = entries.select(
            "ip",
            F.greatest(start_tick_s, F.lit(ticks.from_s)).alias("from_s"),
            F.least(expiry_tick_s - slide_s, F.lit(ticks.to_s)).alias("to_s"),
        )
        return explode_spans_to_ticks(
            active_spans.filter(F.col("from_s") <= F.col("to_s")), slide_s
        ).distinct()

    def _mention_empty(self, from_s: int, to_s: int) -> None:
        """Log the number of closed ticks for which each report has no rows."""
        tick_s = F.col("tick_s")
        count_exprs = (
            F.count_distinct(F.when(F.col("report") == name, tick_s))
            for name in _EMPTY_REPORT_MESSAGES
        )
        counts = self.table.last_write().agg(*count_exprs).first()
        num_ticks = (to_s - from_s) // self._profile.slide_s + 1
        for message, count in zip(_EMPTY_REPORT_MESSAGES.values(), counts):
            if count < num_ticks:
                log.info(
                    "%s at %d of the ticks %d to %d",
                    message,
                    num_ticks - count,
                    from_s,
                    to_s,
                )
