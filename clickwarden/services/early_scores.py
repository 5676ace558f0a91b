"""Score new IPs on their first few events, long before they could reach the rate limit."""

from __future__ import annotations

from contextlib import ExitStack
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwarden.catalog import job
from clickwarden.operators.bloom import make_bloom_prefilter
from clickwarden.operators.features import address_features, events_to_activity
from clickwarden.plans.classifier import (
    DEFAULT_HOLDOUT_FROM,
    BotModel,
    split_labels_by_date,
    with_labels,
)
from clickwarden.services.feeds import open_feed
from clickwarden.services.runtime import Stream, batch_stream
from clickwarden.session import cached, get_job_folder, materialize
from clickwarden.sources.captures import read_tables
from clickwarden.sources.tables import Export, Load, VersionedTable

EARLY_EVENTS = 10

SCORE_SCHEMA = "ip string, scored_at timestamp, fold string, score double"
_ACTIVITY_SCHEMA = (
    "ip string, arrived_at timestamp, url string, events long, clicks long"
)


def _filter_by_early_rank(df: DataFrame, *partition_cols: str) -> DataFrame:
    rank = F.rank().over(Window.partitionBy(*partition_cols).orderBy("arrived_at"))
    return (
        df.withColumn("rank", rank).filter(F.col("rank") <= EARLY_EVENTS).drop("rank")
    )


def _truncate_to_early_events(activity: DataFrame) -> DataFrame:
    ip_window = Window.partitionBy("ip").orderBy(F.unix_micros("arrived_at"))
    prior_count = F.sum("events").over(
        ip_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    counted = _filter_by_early_rank(activity, "ip").withColumn(
        "earlier", F.zeroifnull(prior_count)
    )
    return counted.filter(F.col("earlier") < EARLY_EVENTS).drop("earlier")


def get_early_activity(activity: DataFrame) -> DataFrame:
    """Return each IP's activity up to and including the arrival time of its tenth event.

    The rank filters only let Spark discard later rows before the shuffle. Rows are first ranked
    within each input partition, which avoids skew even for a burst at an IP's first timestamp.
    """
    aggregated = (
        _filter_by_early_rank(
            activity.withColumn("task", F.spark_partition_id()), "ip", "task"
        )
        .groupBy("ip", "arrived_at", "url")
        .agg(F.sum("events").alias("events"), F.sum("clicks").alias("clicks"))
    )
    return _truncate_to_early_events(aggregated)


def compute_early_features(early_activity: DataFrame) -> DataFrame:
    """Compute features as of ``scored_at`` for IPs that have reached their tenth event."""
    features = address_features(early_activity).withColumnRenamed(
        "last_at", "scored_at"
    )
    return features.filter(F.col("events") >= EARLY_EVENTS)


class EarlyScorer:
    """Scores each IP once and appends the result to ``scores``.

    Until an IP's tenth event, its rows (at most nine) are buffered in a table in the checkpoint.
    Each batch scans both tables, but shuffles and writes only rows for the IPs in that batch.
    """

    def __init__(self, folder: str, model: BotModel, labels: DataFrame) -> None:
        spark = labels.sparkSession
        self.scores = VersionedTable(spark, f"{folder}/scores", SCORE_SCHEMA)
        self._checkpoint = f"{folder}/checkpoints/early_scorer"
        self._waiting = VersionedTable(
            spark,
            f"{self._checkpoint}/waiting",
            _ACTIVITY_SCHEMA,
            combine=lambda df: df.join(self.scores.read(), "ip", "left_anti"),
        )
        self._model = model
        self._verdicts = labels

    def stream(self, events: DataFrame) -> Stream:
        """Build the scoring query over a stream of site events in arrival order."""
        return batch_stream(events_to_activity(events), self._advance, self._checkpoint)

    def _advance(self, activity: DataFrame, load_id: Load) -> None:
        """Process one batch, writing scores first so that a retry never double-counts its rows."""
        with ExitStack() as stack:
            batch_ips = stack.enter_context(cached(activity.select("ip").distinct()))
            scored = self.scores.read().transform(make_bloom_prefilter(batch_ips, "ip"))
            unscored = stack.enter_context(
                cached(batch_ips.join(scored, "ip", "left_anti"))
            )
            prefilter = make_bloom_prefilter(unscored, "ip")
            candidates = stack.enter_context(
                cached(get_early_activity(prefilter(activity)))
            )
            new_activity = candidates.join(unscored, "ip", "left_semi")
            early_activity = _truncate_to_early_events(
                new_activity.unionByName(prefilter(self._waiting.stored()))
            )
            features = with_labels(
                compute_early_features(early_activity), prefilter(self._verdicts)
            )
            self.scores.append(self._model.score(features), load_id)
            self._waiting.append(
                new_activity.join(self.scores.last_write(), "ip", "left_anti"), load_id
            )


@job
def stream_early_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    live: str | None = None,
    holdout_from: datetime = DEFAULT_HOLDOUT_FROM,
) -> DataFrame:
    """Score each new IP in the stream at its tenth event.

    First trains ``model`` on the early events of labelled IPs, then writes ``scores``.
    """
    folder = get_job_folder(spark, out)
    events, raw_labels = read_tables(spark, data_dir, "site_events", "ip_labels")
    labels = materialize(split_labels_by_date(raw_labels, holdout_from))
    activity = events_to_activity(events).transform(make_bloom_prefilter(labels, "ip"))
    examples = materialize(
        compute_early_features(get_early_activity(activity)).join(labels, "ip")
    )
    model = BotModel.train(examples, Export(spark, f"{folder}/model"))
    scorer = EarlyScorer(folder, model, labels)
    feed = open_feed(
        spark, data_dir, "site_events", folder, live, unused=["event_time"]
    )
    feed.run(scorer.stream(feed.rows))
    return scorer.scores.read()
