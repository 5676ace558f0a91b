"""Maintain the registry and use it to filter traffic."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwarden.catalog import job
from clickwarden.config import PRODUCTION, Profile
from clickwarden.functions.times import epoch_micros, timestamp_literal
from clickwarden.operators.bans import Bans
from clickwarden.operators.salting import with_salted_aggregate
from clickwarden.session import get_job_folder
from clickwarden.sources.captures import read_table, read_tables
from clickwarden.sources.registry import ENTRY_COLUMNS, SCHEMA, Registry
from clickwarden.sources.tables import Load, VersionedTable

DEFAULT_SWEEP_AT = datetime(2024, 3, 5, 12, tzinfo=UTC)


def open_registry(
    spark: SparkSession, data_dir: str, job_dir: str, profile: Profile
) -> Registry:
    """Open the registry under ``job_dir``, seeding it from ``registry_entries`` on first use."""
    registry = Registry(spark, f"{job_dir}/registry", profile.expiry_s)
    registry.import_entries(
        read_table(spark, data_dir, "registry_entries"), Load("collected")
    )
    return registry


def with_status(entries: DataFrame, as_of: datetime) -> DataFrame:
    """Add a ``status`` column: pending, expired, live, or shadowed by an older live entry."""
    as_of_ts = timestamp_literal(epoch_micros(as_of))
    is_pending = F.col("registered_at") > as_of_ts
    is_expired = F.col("expires_at") <= as_of_ts
    sort_key = F.struct("registered_at", "last_seen")
    active_entries = with_salted_aggregate(
        entries.filter(~is_pending & ~is_expired),
        ["ip"],
        "winner",
        F.min,
        sort_key,
        salt_by=sort_key,
    )
    return active_entries.select(
        *entries.columns,
        F.when(sort_key == F.col("winner"), "live")
        .otherwise("shadowed")
        .alias("status"),
    ).unionByName(
        entries.filter(is_pending | is_expired).withColumn(
            "status", F.when(is_pending, "pending").otherwise("expired")
        )
    )


def sweep_registry(
    registry: Registry, deny_list: VersionedTable, as_of: datetime
) -> DataFrame:
    """Archive expired entries, publish live ones, and return every entry with its status."""
    registry.retire(epoch_micros(as_of))
    remaining = with_status(registry.table.read(), as_of)
    deny_list.replace(remaining.filter(F.col("status") == "live"))
    return remaining.unionByName(with_status(registry.history.read(), as_of))


@job
def registry_insert_if_absent(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    profile: Profile = PRODUCTION,
) -> DataFrame:
    """Insert each listing request unless its IP has a live entry, which is never extended.

    Writes ``registry``.
    """
    registry = open_registry(spark, data_dir, get_job_folder(spark, out), profile)
    registry.insert_requests(read_table(spark, data_dir, "registry_writes"))
    return registry.all_entries().select(*ENTRY_COLUMNS, "origin")


@job
def registry_expiry_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    profile: Profile = PRODUCTION,
    as_of: datetime = DEFAULT_SWEEP_AT,
) -> DataFrame:
    """Expire registry entries as of the given timestamp.

    Writes ``deny_list``, and moves expired entries from ``registry/entries`` to
    ``registry/history``.
    """
    job_dir = get_job_folder(spark, out)
    registry = open_registry(spark, data_dir, job_dir, profile)
    deny_list = VersionedTable(spark, f"{job_dir}/deny_list", SCHEMA)
    return sweep_registry(registry, deny_list, as_of).select(*ENTRY_COLUMNS, "status")


@job
def suppress_listed_events(
    spark: SparkSession, data_dir: str, *, profile: Profile = PRODUCTION
) -> DataFrame:
    """Filter out events whose IP was on the deny list when they arrived."""
    events, entries = read_tables(spark, data_dir, "site_events", "registry_entries")
    return Bans(entries, profile.expiry_s).suppress(events, F.unix_micros("arrived_at"))
