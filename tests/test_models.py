"""Model tests: compare with NumPy where an exact result exists, otherwise check holdout accuracy."""

import json
from datetime import UTC, datetime

import numpy as np
import pandas as pd
import pytest

from clickwarden.plans.classifier import bot_classifier
from clickwarden.plans.common_sql import SERVED_CTE, LABELS_CTE, utc
from clickwarden.plans.forecast import site_traffic_forecast
from clickwarden.plans.unsupervised import behaviour_clusters, ip_anomaly_scores
from clickwarden.services.early_scores import stream_early_scores
from tests.support.tables import (
    at,
    index_rows_by_key,
    rows_of,
    run_sql,
    copy_tables_with_overrides,
    write_tables,
)

FEATURES = ["log_events", "click_share", "log_urls", "log_minutes"]
HOLDOUT_PREDICATE = f"{utc('labeled_at')} >= '2024-03-10'"

EARLY_EVENTS_SQL = """(
    SELECT site_events.*
    FROM site_events JOIN (
        SELECT ip, list(arrived_at ORDER BY arrived_at)[10] AS tenth FROM site_events GROUP BY ip
    ) USING (ip)
    WHERE arrived_at <= tenth)"""


def addresses(data_dir: str, events: str = "site_events") -> pd.DataFrame:
    """Return the features and label for each IP address, sorted by ``ip``."""
    sql = f"""WITH {LABELS_CTE}
    SELECT ip, count(*) AS events, ln(count(*)) AS log_events,
           avg((event_type IS NOT DISTINCT FROM 'click')::INT) AS click_share,
           ln(1 + count(DISTINCT url)) AS log_urls,
           ln(count(DISTINCT date_trunc('minute', {utc("arrived_at")}))) AS log_minutes,
           epoch_us(max(arrived_at)) AS last_us, is_bot,
           CASE WHEN is_bot IS NULL THEN 'none' WHEN {HOLDOUT_PREDICATE} THEN 'test' ELSE 'train' END AS fold
    FROM {events} LEFT JOIN verdicts USING (ip)
    WHERE ip IS NOT NULL
    GROUP BY ALL ORDER BY ip"""
    return run_sql(data_dir, sql).to_pandas()


def to_pandas_sorted_by_ip(df) -> pd.DataFrame:
    return df.toArrow().sort_by("ip").to_pandas()


def assert_same_columns(
    actual: pd.DataFrame, expected: pd.DataFrame, *columns: str
) -> None:
    for column in columns:
        assert actual[column].tolist() == expected[column].tolist(), column


def compute_holdout_auc(reference: pd.DataFrame, scores: pd.Series) -> float:
    bot_scores, human_scores = (
        scores[(reference.fold == "test") & (reference.is_bot == label)].to_numpy()
        for label in (True, False)
    )
    assert min(len(bot_scores), len(human_scores)) >= 25
    return (np.sign(bot_scores[:, None] - human_scores).mean() + 1) / 2


def report(output_dir, name: str):
    (path,) = (output_dir / "reports" / name).glob("*.json")
    return json.loads(path.read_text())


def test_classifier_assigns_fold_and_probability_to_every_ip(spark, data_dir):
    scored = to_pandas_sorted_by_ip(bot_classifier(spark, data_dir))
    assert_same_columns(scored, addresses(data_dir), "ip", "fold")
    assert scored.score.between(0, 1).all()


def test_classifier_meets_holdout_auc_without_label_leakage(
    spark, sample_dir, tmp_path
):
    reference = addresses(sample_dir)
    scored = to_pandas_sorted_by_ip(
        bot_classifier(spark, sample_dir, out=str(tmp_path))
    )
    auc = compute_holdout_auc(reference, scored.score)
    assert auc >= compute_holdout_auc(reference, reference.click_share) - 0.03
    assert report(tmp_path, "model_quality")["roc_auc"] == pytest.approx(auc)

    flipped_sql = f"SELECT ip, is_bot <> ({HOLDOUT_PREDICATE}) AS is_bot, labeled_at FROM ip_labels"
    flipped_dir = copy_tables_with_overrides(
        sample_dir, tmp_path / "flipped", ip_labels=flipped_sql
    )
    np.testing.assert_allclose(
        to_pandas_sorted_by_ip(bot_classifier(spark, flipped_dir)).score, scored.score
    )


def test_single_class_labels_yield_neutral_scores(spark, awkward_dir, tmp_path):
    data_dir = copy_tables_with_overrides(
        awkward_dir, tmp_path, ip_labels="FROM ip_labels WHERE is_bot"
    )
    assert rows_of(bot_classifier(spark, data_dir).select("score").distinct()) == [
        (0.5,)
    ]


def test_ips_are_scored_once_at_tenth_event(spark, data_dir, sample_dir):
    reference = addresses(data_dir, EARLY_EVENTS_SQL)
    scores = stream_early_scores(spark, data_dir)
    scored = to_pandas_sorted_by_ip(
        scores.selectExpr("*", "unix_micros(scored_at) AS last_us")
    )
    assert_same_columns(scored, reference, "ip", "last_us", "fold")
    assert scored.score.between(0, 1).all()
    assert (
        scored.score.groupby([reference[name] for name in FEATURES]).nunique() == 1
    ).all()
    if data_dir == sample_dir:
        assert (
            compute_holdout_auc(reference, scored.score)
            >= compute_holdout_auc(reference, reference.click_share) - 0.03
        )


def test_only_events_before_tenth_are_buffered_between_batches(spark, tmp_path):
    times_by_ip = {
        "fast": [0] * 10 + [*range(90)],
        "slow": range(0, 90, 9),
        "few": range(0, 90, 10),
    }
    events = [
        (ip, "click", at(s), None, at(s))
        for ip, times in times_by_ip.items()
        for s in times
    ]
    data_dir = write_tables(tmp_path / "data", site_events=events)
    scores = stream_early_scores(spark, data_dir, out=str(tmp_path))
    assert rows_of(scores.select("ip", "scored_at")) == [
        ("fast", at(0)),
        ("slow", at(81)),
    ]
    assert not (tmp_path / "checkpoints/early_scorer/state").exists()
    buffered_events = spark.read.parquet(
        f"{tmp_path}/checkpoints/early_scorer/waiting/data"
    )
    counts = dict(rows_of(buffered_events.groupBy("ip").sum("events")))
    assert (
        counts.keys() == {"few", "slow"} and counts["few"] == 9 and counts["slow"] < 10
    )


@pytest.mark.parametrize("data_dir", ["sample", "awkward"], indirect=True)
def test_anomaly_scores_are_mahalanobis_distances(spark, data_dir):
    reference = addresses(data_dir)
    scored = to_pandas_sorted_by_ip(ip_anomaly_scores(spark, data_dir))
    centred = (reference[FEATURES] - reference[FEATURES].mean()).to_numpy()
    inv_covariance = np.linalg.inv(
        centred.T @ centred / len(centred) + 1e-6 * np.eye(4)
    )
    expected = (centred @ inv_covariance * centred).sum(axis=1)
    assert_same_columns(scored, reference, "ip", "events")
    np.testing.assert_allclose(scored.score, expected, rtol=1e-8)
    assert scored.unusual.tolist() == (expected > 18.47).tolist()


@pytest.mark.parametrize("data_dir", ["sample", "awkward"], indirect=True)
def test_clusters_are_compact_and_converged(spark, data_dir, tmp_path):
    reference = addresses(data_dir)
    clustered = to_pandas_sorted_by_ip(
        behaviour_clusters(spark, data_dir, out=str(tmp_path))
    )
    assert_same_columns(clustered, reference, "ip", "events")
    assert clustered.cluster_no.between(0, 5).all()

    points = (reference[FEATURES] - reference[FEATURES].mean()) / reference[
        FEATURES
    ].std(ddof=0)
    clusters = points.groupby(clustered.cluster_no)
    assigned_sq_dists = ((points - clusters.transform("mean")) ** 2).sum(axis=1)
    centroid_sq_dists = (
        (points.to_numpy()[:, None] - clusters.mean().to_numpy()) ** 2
    ).sum(axis=2)
    assert (assigned_sq_dists <= centroid_sq_dists.min(axis=1) + 1e-9).mean() >= 0.9
    assert assigned_sq_dists.sum() <= 0.45 * (points**2).to_numpy().sum()
    assert [
        cluster["ips"] for cluster in report(tmp_path, "clusters")
    ] == clusters.size().tolist()


@pytest.mark.parametrize("count", [0, 1, 3])
def test_identical_features_yield_one_cluster_and_no_anomalies(spark, tmp_path, count):
    events = [(str(ip), None, None, None, at()) for ip in range(count)]
    data_dir = write_tables(tmp_path, site_events=events)
    assert rows_of(behaviour_clusters(spark, data_dir)) == [
        (ip, 1, 0) for ip, *_ in events
    ]
    assert rows_of(ip_anomaly_scores(spark, data_dir)) == [
        (ip, 1, 0, False) for ip, *_ in events
    ]


def test_forecast_beats_seasonal_naive_baseline(spark, data_dir):
    hours = pd.date_range("2024-03-06", periods=24, freq="h").to_pydatetime()
    sites = [
        site for (site,) in index_rows_by_key(run_sql(data_dir, "FROM site_list"), 1)
    ]
    sql = f"""WITH {SERVED_CTE}
    SELECT site, date_trunc('hour', {utc("arrived_at")}), count(DISTINCT ip)
    FROM served GROUP BY ALL"""
    ip_counts = {
        key: ips for key, (ips,) in index_rows_by_key(run_sql(data_dir, sql), 2).items()
    }
    result = index_rows_by_key(site_traffic_forecast(spark, data_dir).toArrow(), 2)
    assert result.keys() == {(site, hour) for site in sites for hour in hours}

    error = naive_error = 0
    for (site, hour), (actual, forecast) in result.items():
        assert actual == ip_counts.get((site, hour), 0)
        assert 0 <= forecast < np.inf
        error += abs(forecast - actual)
        naive_error += abs(ip_counts.get((site, hour.replace(day=5)), 0) - actual)
    assert error <= 0.95 * naive_error + 10


def test_forecast_does_not_use_future_data(spark, sample_dir, tmp_path):
    history_sql = (
        f"FROM site_events WHERE arrived_at < '{datetime(2024, 3, 6, tzinfo=UTC)}'"
    )
    with_future, without_future = (
        rows_of(site_traffic_forecast(spark, data_dir).drop("actual_ips"))
        for data_dir in (
            sample_dir,
            copy_tables_with_overrides(sample_dir, tmp_path, site_events=history_sql),
        )
    )
    assert with_future == without_future
