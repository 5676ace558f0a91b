"""Data quality checks and compaction for the spool files that sites deliver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwarden.catalog import job
from clickwarden.config import PRODUCTION, Profile
from clickwarden.errors import ReconciliationError
from clickwarden.functions.spool_files import (
    split_file_text,
    parse_file_name,
    site_label,
    extract_site,
)
from clickwarden.functions.times import DAY_S, HOUR_S, MINUTE_S, floor_to, period_start
from clickwarden.operators.decode import parse_messages, decode, split_lines
from clickwarden.operators.events import filter_not_null
from clickwarden.operators.ordered import with_running_aggregates
from clickwarden.operators.salting import with_salted_aggregate
from clickwarden.session import get_job_folder, materialize
from clickwarden.sources.captures import read_files, read_table
from clickwarden.sources.files import AtomicFolder
from clickwarden.sources.spool import MAX_LINES_PER_FILE, read_spool
from clickwarden.sources.tables import Export

# Writers normally deliver about two files in this interval.
SLOW_HANDOVER_S = MINUTE_S

# A wait that is negative or longer than this indicates clock skew.
MAX_PLAUSIBLE_WAIT_S = 2 * DAY_S

_FILE_NUMBER_BLOCK_WIDTHS = (2**20, 2**40)
_PARTITION_COLUMNS = ["site_label", "hour_s"]


def _parse_valid_file_names(files: DataFrame) -> DataFrame:
    """Parse ``site``, ``run_id`` and ``number`` from file names, dropping files that don't match."""
    return filter_not_null(
        files.select("*", F.inline(F.array(parse_file_name(F.col("file_name"))))),
        "number",
    )


def find_sequence_gaps(files: DataFrame) -> DataFrame:
    """Find ranges of missing file sequence numbers per site and writer run."""
    file_number = F.col("number")
    files_with_previous = with_running_aggregates(
        materialize(
            _parse_valid_file_names(files).select(
                "site", "run_id", "number", "arrived_at"
            )
        ),
        ["site", "run_id"],
        "number",
        _FILE_NUMBER_BLOCK_WIDTHS,
        maxima={"previous": file_number},
        inclusive=False,
    )
    return files_with_previous.select(
        "site",
        "run_id",
        (F.zeroifnull("previous") + 1).alias("missing_from"),
        (file_number - 1).alias("missing_to"),
        F.col("arrived_at").alias("next_arrived_at"),
    ).filter(F.col("missing_from") <= F.col("missing_to"))


def audit_files(files: DataFrame) -> DataFrame:
    """Count total and valid lines per file, and identify the original of each duplicate file.

    Files are compared by SHA-256 digest to avoid shuffling their contents.
    """
    text = F.col("file_text")
    is_valid = F.col("reason").isNull()
    hashed_files = files.withColumn("digest", F.sha2(text, 256))
    file_stats = materialize(
        parse_messages(split_lines(hashed_files))
        .groupBy("file_name", "arrived_at", "digest")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(is_valid).alias("valid_lines"),
            F.max_by(~is_valid, "line_no").alias("bad_ending"),
        )
    )
    arrival_key = F.struct("arrived_at", "file_name")
    with_original = with_salted_aggregate(
        file_stats, ["digest"], "original", F.min, arrival_key, salt_by="file_name"
    )
    copy_of = F.nullif("original.file_name", "file_name").alias("copy_of")
    empty_files = files.filter(text == "").select(
        "file_name", F.lit(0), F.lit(0), F.lit(False), F.lit(None)
    )
    audited_files = with_original.select(
        "file_name", "line_count", "valid_lines", "bad_ending", copy_of
    )
    return audited_files.union(empty_files)


def _quantile(column: str, probability: float) -> Column:
    """Compute an exact quantile of whole seconds. Keeps one count per distinct value in memory."""
    return F.expr(
        f"percentile_disc({probability}) WITHIN GROUP (ORDER BY {column})"
    ).cast("long")


def compute_handover_delays(files: DataFrame, profile: Profile) -> DataFrame:
    """Compute event delivery delays and intervals between consecutive files, per site and hour."""
    hour_column = {"hour_start": period_start("arrived_at", HOUR_S)}
    files = _parse_valid_file_names(files).withColumns(
        hour_column | {"arrived_s": F.unix_seconds("arrived_at")}
    )
    wait_s = F.col("arrived_s") - F.col("unix_time_s")
    wait_stats = (
        decode(split_lines(files))
        .withColumn("wait_s", F.when(wait_s.between(0, MAX_PLAUSIBLE_WAIT_S), wait_s))
        .groupBy("site", "hour_start")
        .agg(
            F.count("wait_s").alias("events"),
            F.count_if(F.col("wait_s") > profile.window_s).alias("stale_events"),
            F.count_if(F.col("wait_s").isNull()).alias("misdated_events"),
            _quantile("wait_s", 0.5).alias("median_wait_s"),
            _quantile("wait_s", 0.95).alias("p95_wait_s"),
        )
    )
    previous_files = files.selectExpr(
        "site", "run_id", "number + 1 AS number", "arrived_s AS before_s"
    )
    gap_stats = (
        files.join(previous_files, ["site", "run_id", "number"], "left")
        .withColumn("gap_s", F.col("arrived_s") - F.col("before_s"))
        .groupBy("site", "hour_start")
        .agg(
            F.count("*").alias("files"),
            _quantile("gap_s", 0.5).alias("median_gap_s"),
            F.max("gap_s").alias("longest_gap_s"),
        )
    )
    return (
        gap_stats.join(wait_stats, ["site", "hour_start"], "left")
        .fillna(0, ["events", "stale_events", "misdated_events"])
        .withColumn("held_back", F.zeroifnull("median_wait_s") > SLOW_HANDOVER_S)
    )


def _with_output_stats(
    spark: SparkSession, path: str, source_stats: DataFrame
) -> DataFrame:
    """Add each partition's ``line_count`` and ``line_bytes``, read from the output at ``path``."""
    if not AtomicFolder(spark, path).names():
        zero = F.lit(0).cast("long")
        return source_stats.withColumns({"line_count": zero, "line_bytes": zero})
    output_stats = (
        split_lines(read_spool(spark, path, "site_label string, hour_s long"))
        .groupBy(_PARTITION_COLUMNS)
        .agg(
            F.count("*").alias("line_count"),
            F.sum(F.octet_length("msg_value")).alias("line_bytes"),
        )
    )
    return materialize(
        source_stats.join(output_stats, _PARTITION_COLUMNS, "left").fillna(0)
    )


def compact(files: DataFrame, export: Export) -> DataFrame:
    """Compact all lines into a few files per site and hour, and return a summary of the output.

    The new version is read back and published only if every partition's line count matches the
    source. Large partitions are split across multiple tasks and files according to their size.
    """
    keyed_files = files.withColumn(
        "site", extract_site(F.col("file_name"))
    ).withColumns(
        {
            "site_label": site_label(F.col("site")),
            "hour_s": floor_to(F.unix_seconds("arrived_at"), HOUR_S),
        }
    )
    lines = (
        split_lines(keyed_files)
        .select(*_PARTITION_COLUMNS, "msg_value")
        .hint("rebalance", *_PARTITION_COLUMNS)
    )
    summary = keyed_files.groupBy("site", *_PARTITION_COLUMNS).agg(
        F.count("*").alias("source_files"),
        F.sum(F.size(split_file_text(F.col("file_text")))).alias("source_lines"),
    )

    def write_and_reconcile(path: str) -> None:
        nonlocal summary
        lines.write.partitionBy(_PARTITION_COLUMNS).option(
            "maxRecordsPerFile", MAX_LINES_PER_FILE
        ).text(path)
        summary = _with_output_stats(files.sparkSession, path, summary)
        if mismatch_count := summary.filter(
            F.col("line_count") != F.col("source_lines")
        ).count():
            raise ReconciliationError(
                f"{mismatch_count} compacted folders have a wrong number of lines"
            )

    export.publish(write_and_reconcile)
    hour_start = F.timestamp_seconds("hour_s").alias("hour_start")
    return summary.select(
        "site", hour_start, "source_files", "line_count", "line_bytes"
    )


@job
def spool_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing spool files from gaps in each writer's sequence numbers."""
    return find_sequence_gaps(read_table(spark, data_dir, "spool_files"))


@job
def spool_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every spool file for invalid lines, an invalid last line and duplicate delivery."""
    return audit_files(read_files(spark, data_dir))


@job
def spool_handover_delay(
    spark: SparkSession, data_dir: str, *, profile: Profile = PRODUCTION
) -> DataFrame:
    """Find sites whose writer buffers events too long, delaying every listing by the same amount.

    Returns one row per site and UTC hour with validly named files. A gap is the time since the
    previous file in the same run's sequence. Waits are measured on valid lines, excluding
    ``misdated_events``, whose timestamps are implausible. An event is stale if its wait exceeds the
    window length. ``held_back`` is true if the median wait exceeds one minute, so a few events
    that reach the site late cannot trigger it.
    """
    return compute_handover_delays(read_files(spark, data_dir), profile)


@job
def compact_spool(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Compact small spool files into fewer large ones, preserving every line unchanged.

    Writes a new version of ``compacted``, which replaces the previous one.
    """
    export = Export(spark, f"{get_job_folder(spark, out)}/compacted")
    return compact(read_files(spark, data_dir), export)
