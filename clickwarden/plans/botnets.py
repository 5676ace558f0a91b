"""Detection of coordinated activity across IPs.

An IP's *trace* for a minute is the set of (URL, second) pairs that it hit. Identical traces suggest
that one script controls several IPs, which are then said to be in *lockstep*. IPs with exactly the
same set of shared traces form a *squad*.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwarden.catalog import job
from clickwarden.functions.bits import bit_at
from clickwarden.functions.times import MINUTE_S, floor_to
from clickwarden.operators.events import filter_not_null
from clickwarden.operators.graphs import connected_components, find_nearest_sources
from clickwarden.operators.pairs import (
    chunk_group_members,
    explode_chunk_pairs,
    generate_group_pairs,
)
from clickwarden.operators.salting import (
    reset_output_partitioning,
    with_salted_aggregate,
)
from clickwarden.session import materialize
from clickwarden.sources.captures import read_table, read_tables

# Traces with fewer hits can match by chance.
MIN_TRACE_HITS = 5

RISK_ITERATIONS = 10
RISK_DAMPING = 0.85


def _set_digest(*cols: Column | str) -> Column:
    """Aggregate a set into an order-independent 128-bit hash, without collecting or sorting it."""
    hashes = (F.bit_xor(F.xxhash64(F.lit(seed), *cols)) for seed in (1, 2))
    return F.concat_ws("-", *(F.hex(hash_col) for hash_col in hashes))


def find_shared_traces(site_events: DataFrame) -> DataFrame:
    """Return one row per ``ip`` and ``trace`` shared by another IP, with ``minute_s``, ``hits``."""
    event_s = F.unix_seconds("event_time")
    second_bit = bit_at(F.pmod(event_s, F.lit(MINUTE_S)))
    traces = materialize(
        filter_not_null(site_events, "ip", "url", "event_time")
        .groupBy("ip", floor_to(event_s, MINUTE_S).alias("minute_s"), "url")
        .agg(F.bit_or(second_bit).alias("seconds"))
        .groupBy("ip", "minute_s")
        .agg(
            _set_digest("minute_s", "url", "seconds").alias("trace"),
            F.sum(F.bit_count("seconds")).alias("hits"),
        )
        .filter(F.col("hits") >= MIN_TRACE_HITS)
    )
    traces_with_counts = with_salted_aggregate(
        traces, ["trace"], "sharers", F.sum, F.lit(1), salt_by="ip"
    )
    return materialize(traces_with_counts.filter(F.col("sharers") > 1).drop("sharers"))


def _group_ips_by_trace_set(traces: DataFrame) -> DataFrame:
    return traces.groupBy("ip").agg(_set_digest("trace").alias("squad"))


def _get_clique_memberships(traces: DataFrame) -> DataFrame:
    return traces.select(F.col("ip").alias("node"), F.col("trace").alias("clique"))


def find_lockstep_pairs(traces: DataFrame) -> DataFrame:
    """Return the pairs of IPs in lockstep, with their shared minute and hit counts.

    Overlap is computed once per pair of squads, so a long-running botnet does not generate the
    same pairs for every minute. Squad pairs are expanded into IP pairs only when producing the
    final result.
    """
    squads = materialize(_group_ips_by_trace_set(traces))
    squad_traces = materialize(traces.join(squads, "ip").drop("ip").distinct())
    squad_overlaps = (
        generate_group_pairs(squad_traces, "trace", "squad")
        .groupBy(F.col("a.squad").alias("squad_a"), F.col("b.squad").alias("squad_b"))
        .agg(
            F.count("*").alias("shared_minutes"),
            F.sum("a.hits").alias("shared_hits"),
            F.timestamp_seconds(F.min("a.minute_s")).alias("first_minute"),
        )
    )
    chunks = chunk_group_members(squads, "squad", "ip")
    chunk_pairs = squad_overlaps
    for side in "ab":
        chunk_pairs = chunk_pairs.join(
            chunks.toDF(f"squad_{side}", side), f"squad_{side}"
        )
    left_ip, right_ip = F.col("a.ip"), F.col("b.ip")
    return (
        explode_chunk_pairs(chunk_pairs)
        .filter((F.col("squad_a") != F.col("squad_b")) | (left_ip < right_ip))
        .select(
            F.least(left_ip, right_ip).alias("ip_a"),
            F.greatest(left_ip, right_ip).alias("ip_b"),
            "shared_minutes",
            "shared_hits",
            "first_minute",
        )
    )


def find_lockstep_groups(traces: DataFrame) -> DataFrame:
    """Label each IP in lockstep with the smallest IP and the size of its connected component."""
    groups = connected_components(_get_clique_memberships(traces)).toDF(
        "ip", "group_ip"
    )
    groups_with_size = with_salted_aggregate(
        groups, ["group_ip"], "group_size", F.sum, F.lit(1), salt_by="ip"
    )
    return groups_with_size.select("ip", "group_ip", "group_size")


def find_ips_linked_to_listed(
    traces: DataFrame, registry_entries: DataFrame
) -> DataFrame:
    """Find unlisted IPs reachable from a listed IP in the lockstep graph, with their hop counts.

    The members of a squad have the same neighbours, so the search uses one representative per
    squad, preferring a listed IP. An IP's distance is then the minimum over its traces plus one.
    """
    ip = F.col("ip")
    path = F.struct("hops", "nearest")
    listed_ips = registry_entries.select(
        ip, F.lit(0).alias("hops"), ip.alias("nearest")
    ).distinct()
    representatives = (
        _group_ips_by_trace_set(traces)
        .join(listed_ips, "ip", "left")
        .groupBy("squad")
        .agg(F.coalesce(F.min("nearest"), F.min(ip)).alias("ip"))
    )
    memberships = materialize(
        _get_clique_memberships(traces.join(representatives, "ip", "left_semi"))
    )
    ip_distances = listed_ips.union(
        find_nearest_sources(memberships, listed_ips.select(ip.alias("node")))
    )
    trace_distances = (
        traces.join(ip_distances, "ip").groupBy("trace").agg(F.min(path).alias("way"))
    )
    return (
        traces.join(reset_output_partitioning(trace_distances), "trace")
        .groupBy(ip)
        .agg(F.min("way").alias("way"))
        .join(listed_ips, "ip", "left_anti")
        .select(
            ip,
            (F.col("way.hops") + 1).alias("hops"),
            F.col("way.nearest").alias("nearest_ip"),
        )
    )


def propagate_risk(site_events: DataFrame, registry_entries: DataFrame) -> DataFrame:
    """Propagate risk over the bipartite graph of IPs and *slots*, which are (URL, minute) pairs.

    Listed IPs have a fixed risk, so their contribution is aggregated per slot once and they are
    excluded from the iterations.
    """
    minute_s = floor_to(F.unix_seconds("arrived_at"), MINUTE_S).alias("minute_s")
    slot_keys = ["url", "minute_s"]
    listed_ips = registry_entries.select("ip", F.lit(True).alias("known")).distinct()
    visits = materialize(
        filter_not_null(site_events, "ip", "url")
        .select("ip", "url", minute_s)
        .distinct()
        .join(listed_ips, "ip", "left")
        .fillna(False)
    )
    slot_nodes = materialize(
        visits.groupBy(slot_keys)
        .agg(F.count("*").alias("size"), F.count_if("known").alias("known_risk"))
        .withColumn("slot_no", F.monotonically_increasing_id())
    )
    ip_nodes = materialize(
        visits.groupBy("ip", "known")
        .agg(F.count("*").alias("slots"))
        .withColumn("ip_no", F.monotonically_increasing_id())
    )
    edges = materialize(
        visits.filter(~F.col("known"))
        .join(slot_nodes, slot_keys)
        .join(ip_nodes, "ip")
        .select("ip_no", "slot_no", "size", "known_risk")
    )

    slot_risks = slot_nodes.select(
        "slot_no", (F.col("known_risk") / F.col("size")).alias("value")
    )
    for _ in range(RISK_ITERATIONS):
        ip_risks = materialize(
            edges.join(slot_risks, "slot_no")
            .groupBy("ip_no")
            .agg((RISK_DAMPING * F.avg("value")).alias("risk"))
        )
        slot_risks = (
            edges.join(ip_risks, "ip_no")
            .groupBy("slot_no", "size", "known_risk")
            .agg(((F.col("known_risk") + F.sum("risk")) / F.col("size")).alias("value"))
            .select("slot_no", "value")
        )
    risk = F.when(F.col("known"), 1.0).otherwise(F.col("risk")).alias("risk")
    return ip_nodes.join(ip_risks, "ip_no", "left").select("ip", "known", "slots", risk)


@job
def lockstep_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of IPs that hit the same sites in exactly the same seconds."""
    return find_lockstep_pairs(
        find_shared_traces(read_table(spark, data_dir, "site_events"))
    )


@job
def botnet_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group IPs into botnets using the connected components of the lockstep graph."""
    return find_lockstep_groups(
        find_shared_traces(read_table(spark, data_dir, "site_events"))
    )


@job
def hops_from_listed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hop count from unlisted IPs to the nearest listed IP in the lockstep graph."""
    site_events, registry_entries = read_tables(
        spark, data_dir, "site_events", "registry_entries"
    )
    return find_ips_linked_to_listed(find_shared_traces(site_events), registry_entries)


@job
def risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate risk scores from listed IPs to the IPs that frequently co-occur with them."""
    return propagate_risk(
        *read_tables(spark, data_dir, "site_events", "registry_entries")
    )
