"""Tests for physical plan properties that only matter at cluster scale."""

import re
import uuid

import pytest
from pyspark.sql import functions as F

from clickwarden import session
from clickwarden.config import PRODUCTION, Profile
from clickwarden.operators import bloom, listing
from clickwarden.operators.bans import Bans
from clickwarden.operators.impressions import match_clicks_to_impressions
from clickwarden.operators.salting import replicate_rows, with_salted_aggregate
from clickwarden.plans import behaviour, offenders, tuning
from clickwarden.plans.botnets import find_lockstep_pairs
from clickwarden.plans.messages import decode_messages, routing_key_audit
from clickwarden.plans.windows import ip_window_stats, top_active_ips
from clickwarden.session import prepare_lookup_table, session_settings
from tests.support.statements import STATEMENTS
from tests.support.tables import assert_same_table, rows_of, run_sql

# Lower Spark's size thresholds so it treats the small test tables as large ones.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
}


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.fixture
def hot_events(spark):
    """Yield one hour of skewed events, all from a single IP to a single site."""
    timestamp = F.timestamp_millis(F.col("id") * 100)
    with session_settings(spark, LARGE_DATA_CONF):
        yield spark.range(0, 36_000, numPartitions=8).select(
            F.left(F.concat(F.lit("hot"), "id"), F.lit(3)).alias("ip"),
            F.when(F.col("id") % 2 == 0, "click")
            .otherwise("impression")
            .alias("event_type"),
            F.lit("a.example").alias("url"),
            timestamp.alias("arrived_at"),
        )


def compute_largest_task_share(df) -> float:
    partition_sizes = [
        row[1] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_window_stats_use_pushdown_partial_aggregation_and_two_shuffles(
    spark, sample_dir, plan_of
):
    plan = plan_of(ip_window_stats(spark, sample_dir))
    assert (
        "ReadSchema: struct<ip:string,event_time:timestamp,arrived_at:timestamp>"
        in plan
    )
    assert "PushedFilters: [IsNotNull(ip), IsNotNull(event_time)]" in plan
    assert "partial_count" in plan
    assert len(re.findall(r"\) Exchange", plan)) == 2


def test_rankings_apply_partial_limit_before_shuffle(spark, sample_dir, plan_of):
    assert (
        plan_of(top_active_ips(spark, sample_dir)).count("row_number(), 5, Partial")
        == 2
    )


@pytest.mark.parametrize(
    "job", [decode_messages, routing_key_audit], ids=lambda job: job.__name__
)
def test_filters_do_not_duplicate_json_parsing(spark, sample_dir, plan_of, job):
    plan = plan_of(job(spark, sample_dir))
    assert sum("from_json" in line for line in plan.splitlines()) == 1
    assert "Python" not in plan


@pytest.mark.parametrize(
    ("limit", "join"), [(10, "BroadcastHashJoin"), (9, "SortMergeJoin")]
)
def test_lookup_table_is_broadcast_only_within_row_limit(spark, plan_of, limit, join):
    assert join in plan_of(
        spark.range(100).join(prepare_lookup_table(spark.range(10), limit), "id")
    )


def test_ban_check_uses_aqe_skew_join_for_hot_ip(hot_events, plan_of):
    entries_df = hot_events.select("ip", F.col("arrived_at").alias("registered_at"))
    allowed_df = Bans(entries_df, expiry_s=3600).suppress(
        hot_events, F.unix_micros("arrived_at")
    )
    assert allowed_df.collect() == []
    assert "skew=true" in plan_of(allowed_df)


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: match_clicks_to_impressions(df, "arrived_at", 600).filter(
            "shown_us > 0"
        ),
        lambda df: with_salted_aggregate(
            df, ["ip"], "size", F.sum, F.lit(1), salt_by="arrived_at"
        ),
        lambda df: replicate_rows(df.groupBy("ip").count(), "count", lot_size=100),
    ],
    ids=["as-of join", "group value", "copies"],
)
def test_hot_ip_is_distributed_across_tasks(hot_events, operator):
    assert compute_largest_task_share(operator(hot_events)) < 0.25


def test_pairs_of_single_botnet_are_distributed_across_tasks(spark):
    traces_df = spark.range(4000).selectExpr(
        "string(id) ip", "'t' trace", "0 minute_s", "5 hits"
    )
    assert compute_largest_task_share(find_lockstep_pairs(traces_df)) < 0.25


def test_events_are_partially_aggregated_before_label_join(spark, hot_events, capsys):
    events_df = hot_events.withColumn("unix_time_s", F.unix_seconds("arrived_at"))
    labels_df = spark.range(3).selectExpr("string(id) ip", "id > 0 is_bot")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        tuning.compute_labeled_peaks(events_df, labels_df, PRODUCTION).explain()
    plan = capsys.readouterr().out
    assert plan.index("LeftSemi") < plan.index("partial_count")


@pytest.mark.parametrize(
    "job",
    [
        tuning.learn_count_threshold,
        tuning.detector_accuracy,
        tuning.profile_sweep,
        behaviour.site_path_surprise,
    ],
    ids=lambda job: job.__name__,
)
def test_task_count_scales_with_event_count(spark, awkward_dir, monkeypatch, job):
    event_count = len(run_sql(awkward_dir, "FROM site_events"))
    monkeypatch.setattr(session, "ROWS_PER_TASK", event_count // 20)
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setJobGroup(job_group_id, job.__name__)
    try:
        with session_settings(spark, LARGE_DATA_CONF):
            result = job(spark, awkward_dir).toArrow()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert_same_table(result, run_sql(awkward_dir, STATEMENTS[job]))
    tracker = sc.statusTracker()
    job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stages = (
        tracker.getStageInfo(stage_id)
        for info in job_infos
        for stage_id in info.stageIds
    )
    assert max(stage.numTasks for stage in stages if stage) >= 20
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_ip_is_evaluated_only_for_profiles_with_reachable_thresholds(
    spark, monkeypatch
):
    monkeypatch.setattr(
        listing, "_walk", lambda steps_df, keys, walk_fn: steps_df.select(*keys)
    )
    rows = [(f"sends {count}", 1000, count, 0, 0) for count in (4, 5, 49, 50)]
    stats_df = spark.createDataFrame(rows, ["ip", "tick_s", "cnt", "first_s", "last_s"])
    profiles = [Profile(f"from {count}", 60, 10, 60, 1, count) for count in (5, 50)]
    assert rows_of(listing.detect_listings(stats_df, profiles)) == [
        ("from 5", "sends 49"),
        ("from 5", "sends 5"),
        ("from 5", "sends 50"),
        ("from 50", "sends 50"),
    ]


def test_events_far_from_probes_are_filtered_before_shuffle(spark, hot_events, capsys):
    events_df = hot_events.withColumn("unix_time_s", F.unix_seconds("arrived_at"))
    probes_df = spark.range(3).selectExpr(
        "string(id) ip", "id * 600 bucket", "id phase"
    )
    offenders._aggregate_traffic_near_probes(probes_df, events_df, 600).explain()
    plan_above_scan = capsys.readouterr().out.partition("Range (0, 36000")[0]
    assert (
        "BroadcastHashJoin"
        in plan_above_scan.rpartition("Exchange hashpartitioning")[2]
    )


@pytest.mark.parametrize(("most_words", "most_kept"), [(1000, 1200), (2, 20_000)])
def test_bloom_prefilter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, most_words, most_kept
):
    monkeypatch.setattr(bloom, "MAX_BROADCAST_ROWS", most_words)
    prefilter = bloom.make_bloom_prefilter(spark.range(0, 20_000, 20), "id")
    matches = [row.id for row in prefilter(spark.range(20_000)).collect()]
    assert (
        set(range(0, 20_000, 20)) <= set(matches)
        and len(set(matches)) == len(matches) <= most_kept
    )


def test_counts_state_transitions_across_blocks_without_sort_aggregate(spark, plan_of):
    gap_us = 600_000_000
    path = [
        (-1, 3),
        (gap_us - 1, 0),
        (gap_us - 1, 1),
        (gap_us - 1, 1),
        (gap_us, 2),
        (2 * gap_us + 1, 0),
    ]
    events_df = spark.createDataFrame(
        [("a", *event) for event in path], ["ip", "at", "state"]
    )
    transitions_df = behaviour._count_transitions(events_df, states=4)
    assert rows_of(transitions_df.drop("ip")) == [
        (0, 1, 1),
        (1, 1, 1),
        (1, 2, 1),
        (3, 0, 1),
    ]
    assert "SortAggregate" not in plan_of(transitions_df)
