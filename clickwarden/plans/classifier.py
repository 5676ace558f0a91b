"""A classifier trained on analyst labels to detect bots that stay under the rate limit."""

from __future__ import annotations

import logging
from datetime import UTC, datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwarden.catalog import job
from clickwarden.functions.times import epoch_micros
from clickwarden.operators.events import get_latest_labels
from clickwarden.operators.features import (
    FEATURES,
    address_features,
    events_to_activity,
)
from clickwarden.operators.ordered import with_running_aggregates
from clickwarden.session import get_job_folder, materialize
from clickwarden.sources.captures import read_tables
from clickwarden.sources.tables import Export, write_report

log = logging.getLogger(__name__)

# Labels from this timestamp onward are held out to evaluate the model on unseen IPs.
DEFAULT_HOLDOUT_FROM = datetime(2024, 3, 10, tzinfo=UTC)

_REGULARIZATION = 0.01
_SCORE_STEPS = 2**50


def split_labels_by_date(ip_labels: DataFrame, holdout_from: datetime) -> DataFrame:
    """Return each IP's latest ``is_bot`` label, with a train or test ``fold`` by label date."""
    is_before_holdout = F.unix_micros("labeled_at") < epoch_micros(holdout_from)
    fold = F.when(is_before_holdout, "train").otherwise("test").alias("fold")
    return get_latest_labels(ip_labels).select("ip", "is_bot", fold)


def with_labels(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``is_bot`` and ``fold``; unlabeled IPs get the fold ``none``."""
    return features.join(labels, "ip", "left").fillna({"fold": "none"})


class BotModel:
    """A logistic regression on the behaviour features, always loaded from a saved pipeline."""

    def __init__(self, path: str) -> None:
        self._pipeline = PipelineModel.load(path)

    @classmethod
    def train(cls, examples: DataFrame, export: Export) -> BotModel:
        """Fit on the train fold, publish the model as a new version and load it back.

        Unless both classes are present, no classifier is fitted and every IP scores 0.5.
        """
        train_df = examples.filter(F.col("fold") == "train").select(
            *FEATURES, F.col("is_bot").cast("double").alias("label")
        )
        stages = [VectorAssembler(inputCols=FEATURES, outputCol="features")]
        if train_df.select("label").distinct().count() == 2:
            stages.append(LogisticRegression(regParam=_REGULARIZATION))
        return cls(export.publish(Pipeline(stages=stages).fit(train_df).save))

    def score(self, features: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the IP is a bot."""
        predictions = self._pipeline.transform(features)
        has_probability = "probability" in predictions.columns
        score = vector_to_array("probability")[1] if has_probability else F.lit(0.5)
        return predictions.select(*features.columns, score.alias("score"))


def compute_ranking_metrics(scored: DataFrame) -> dict[str, float | None]:
    """Compute the bot and human counts and the ROC AUC, giving tied scores half credit."""
    score_buckets = scored.groupBy(
        F.floor(F.col("score") * _SCORE_STEPS).alias("level")
    ).agg(
        F.count_if("is_bot").alias("bots"), F.count_if(~F.col("is_bot")).alias("people")
    )
    ranked = with_running_aggregates(
        score_buckets, [], "level", [_SCORE_STEPS // 2**16], sums={"upto": "people"}
    )
    u_statistic = F.sum(F.col("bots") * (F.col("upto") - F.col("people") / 2))
    bot_count = F.zeroifnull(F.sum("bots"))
    human_count = F.zeroifnull(F.sum("people"))
    roc_auc = F.try_divide(u_statistic, bot_count.cast("double") * human_count)
    return (
        ranked.agg(bot_count, human_count, roc_auc)
        .toDF("bots", "people", "roc_auc")
        .first()
        .asDict()
    )


@job
def bot_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    holdout_from: datetime = DEFAULT_HOLDOUT_FROM,
) -> DataFrame:
    """Train a classifier on analyst labels and score every IP, to also catch low-rate bots.

    Writes the model to ``model`` and its holdout metrics to ``reports/model_quality``.
    """
    output_dir = get_job_folder(spark, out)
    site_events, labels = read_tables(spark, data_dir, "site_events", "ip_labels")
    features = address_features(events_to_activity(site_events))
    examples = materialize(
        with_labels(features, split_labels_by_date(labels, holdout_from))
    )
    scored = BotModel.train(examples, Export(spark, f"{output_dir}/model")).score(
        examples
    )
    metrics = compute_ranking_metrics(scored.filter(F.col("fold") == "test"))
    log.info("quality on the held-out addresses: %s", metrics)
    write_report(spark, output_dir, "model_quality", metrics)
    return scored.select("ip", "fold", "score")
