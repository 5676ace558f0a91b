"""Registry exports: per-tick snapshots, firewall commands, CIDR blocks and Bloom filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwarden.catalog import job
from clickwarden.config import PRODUCTION, Profile
from clickwarden.functions.addresses import (
    ipv4_to_long,
    long_to_ipv4,
    is_canonical_ipv4,
)
from clickwarden.functions.times import (
    HOUR_S,
    MICROS_PER_SECOND,
    ceil_to,
    floor_to,
    tick_at_or_after,
    to_utc_date,
)
from clickwarden.operators import bloom
from clickwarden.operators.bans import merge_ban_intervals
from clickwarden.operators.events import filter_not_null
from clickwarden.operators.ordered import with_island, with_running_aggregates
from clickwarden.operators.windows import explode_spans_to_ticks
from clickwarden.session import get_job_folder, prepare_lookup_table, materialize
from clickwarden.sources.captures import read_table, read_tables
from clickwarden.sources.tables import Export, VersionedTable

# Contiguous IP ranges are first found within /16 networks, then merged across their boundaries.
_NETWORK_SIZE = 2**16


def get_listed_ips_per_tick(registry_entries: DataFrame, profile: Profile) -> DataFrame:
    """Return the IPs listed at each tick, with the total count for that tick."""
    slide_s = profile.slide_s
    spans = merge_ban_intervals(registry_entries, profile.expiry_s).select(
        "ip",
        tick_at_or_after(F.col("from_us"), slide_s).alias("from_s"),
        (tick_at_or_after(F.col("until_us"), slide_s) - slide_s).alias("to_s"),
    )
    listed_ips = explode_spans_to_ticks(materialize(spans), slide_s)
    counts_per_tick = listed_ips.groupBy("tick_s").agg(F.count("*").alias("listed_ips"))
    return listed_ips.join(prepare_lookup_table(counts_per_tick), "tick_s")


def build_firewall_commands(registry_entries: DataFrame, profile: Profile) -> DataFrame:
    """Build block and unblock commands per merged ban interval, with the resulting list size."""
    commands = materialize(
        merge_ban_intervals(registry_entries, profile.expiry_s)
        .withColumnsRenamed({"from_us": "block", "until_us": "unblock"})
        .unpivot("ip", ["block", "unblock"], "command", "at")
    )
    size_delta = F.when(F.col("command") == "block", 1).otherwise(-1)
    changes = commands.groupBy("at").agg(F.sum(size_delta).alias("growth"))
    list_sizes = with_running_aggregates(
        changes, [], "at", [HOUR_S * MICROS_PER_SECOND], sums={"listed_ips": "growth"}
    )
    return commands.join(list_sizes, "at").select(
        "ip", F.timestamp_micros("at").alias("changed_at"), "command", "listed_ips"
    )


def _find_contiguous_ip_ranges(numeric_ips: DataFrame) -> DataFrame:
    """Find the maximal ranges ``first``..``last`` of consecutive IPs for each ``listed_day``."""

    def merge_adjacent_ranges(ranges: DataFrame, *keys: str) -> DataFrame:
        return (
            with_island(ranges, keys, "first", "last", max_gap=1)
            .groupBy(*keys, "island")
            .agg(F.max("last").alias("last"))
            .select("listed_day", F.col("island").alias("first"), "last")
        )

    ip_number = F.col("number")
    single_ip_ranges = numeric_ips.withColumns(
        {
            "first": ip_number,
            "last": ip_number,
            "network": floor_to(ip_number, _NETWORK_SIZE),
        }
    )
    network_ranges = merge_adjacent_ranges(single_ip_ranges, "listed_day", "network")
    first, last = F.col("first"), F.col("last")
    is_at_boundary = (first % _NETWORK_SIZE == 0) | ((last + 1) % _NETWORK_SIZE == 0)
    return merge_adjacent_ranges(
        network_ranges.withColumn("apart", F.when(~is_at_boundary, first)),
        "listed_day",
        "apart",
    )


def compute_cidr_blocks(listed_ips: DataFrame) -> DataFrame:
    """Compute the fewest CIDR blocks that exactly cover each ``listed_day``'s canonical IPv4s.

    Among the aligned blocks of one size within a range, only the first and last can lack a sibling
    to merge with, so a range needs at most two blocks per size.
    """
    numeric_ips = listed_ips.select(
        "listed_day", ipv4_to_long(F.col("ip")).alias("number")
    )
    size = F.col("addresses")
    start = ceil_to(F.col("first"), size)
    end = floor_to(F.col("last") + 1, size)
    unpaired_blocks = F.array(
        F.when(start % (2 * size) != 0, start),
        F.when(end % (2 * size) != 0, end - size),
    )
    cidr = F.concat(long_to_ipv4(F.col("base")), F.lit("/"), 32 - F.bit_count(size - 1))
    return (
        _find_contiguous_ip_ranges(numeric_ips.dropna().distinct())
        .withColumn("addresses", F.explode(F.lit([2**bits for bits in range(33)])))
        .filter(start < end)
        .withColumn("base", F.explode(F.array_compact(unpaired_blocks)))
        .select("listed_day", cidr.alias("cidr"), "addresses")
    )


def _get_listed_ips_by_day(registry_entries: DataFrame) -> DataFrame:
    return registry_entries.select(
        to_utc_date("registered_at").alias("listed_day"), "ip"
    )


@job
def registry_listing(
    spark: SparkSession, data_dir: str, *, profile: Profile = PRODUCTION
) -> DataFrame:
    """Return the deny list snapshot that a detector would read at each tick."""
    return get_listed_ips_per_tick(
        read_table(spark, data_dir, "registry_entries"), profile
    )


@job
def registry_change_feed(
    spark: SparkSession, data_dir: str, *, profile: Profile = PRODUCTION
) -> DataFrame:
    """Convert registry entries into firewall block and unblock commands."""
    return build_firewall_commands(
        read_table(spark, data_dir, "registry_entries"), profile
    )


@job
def deny_list_blocks(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Export each day's listed IPs as a minimal set of CIDR blocks.

    Writes ``blocks`` as text partitioned by day, and all but canonical IPv4 to ``other_addresses``.
    """
    output_dir = get_job_folder(spark, out)
    listed_ips = _get_listed_ips_by_day(read_table(spark, data_dir, "registry_entries"))
    blocks = materialize(compute_cidr_blocks(listed_ips))
    cidr_lines = blocks.select("listed_day", "cidr").hint("rebalance", "listed_day")
    other_addresses = listed_ips.filter(~is_canonical_ipv4(F.col("ip"))).distinct()
    Export(spark, f"{output_dir}/blocks").publish(
        cidr_lines.write.partitionBy("listed_day").text
    )
    Export(spark, f"{output_dir}/other_addresses").publish(other_addresses.write.json)
    return blocks


@job
def approx_deny_filter(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Build a daily Bloom filter of listed IPs and check each day's traffic against it.

    Writes the ``filters`` table.
    """
    registry_entries, events = read_tables(
        spark, data_dir, "registry_entries", "site_events"
    )
    filters_table = VersionedTable(
        spark,
        f"{get_job_folder(spark, out)}/filters",
        f"listed_day date, {bloom.PAGE_SCHEMA}",
    )
    filters_table.replace(
        bloom.build_bloom_filters(
            _get_listed_ips_by_day(registry_entries), "listed_day", "ip"
        )
    )
    daily_ip_counts = (
        filter_not_null(events, "ip")
        .groupBy(to_utc_date("arrived_at").alias("listed_day"), "ip")
        .agg(F.count("*").alias("events"))
    )
    possible_matches = bloom.apply_bloom_filters(
        daily_ip_counts, filters_table.read(), "listed_day", "ip"
    )
    return possible_matches.withColumnRenamed("listed_day", "arrival_day")
