"""Write typed events to per-site JSON Lines files in the spool folder."""

from __future__ import annotations

import uuid
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwarden.catalog import job
from clickwarden.functions.spool_files import site_label, extract_site
from clickwarden.functions.wire import EVENT_TYPES, encode_event
from clickwarden.operators.decode import split_lines
from clickwarden.services.feeds import StoredFeed
from clickwarden.services.runtime import Stream, batch_stream
from clickwarden.session import get_job_folder, session_settings, repartition_small_scan
from clickwarden.sources.captures import SCHEMAS, read_table
from clickwarden.sources.files import AtomicFolder
from clickwarden.sources.spool import MAX_LINES_PER_FILE, read_spool
from clickwarden.sources.tables import Load, VersionedTable

# How often the live service publishes files to the spool.
FLUSH_EVERY_S = 30

REJECTED_SCHEMA = f"{SCHEMAS['site_events']}, reason string"

# Rejected events are written in the same pass, under a partition label that no site can have.
_REJECTED = "~rejected"
_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
_MAX_CONCURRENT_SITES = 16
_FAST_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
# Open text writers use little memory. A task falls back to sorting only above this many sites.
_CONCURRENT_WRITER_OPTIONS = {"spark.sql.maxConcurrentOutputFileWriters": "64"}


def route_to_sites(events: DataFrame, site_list: DataFrame) -> DataFrame:
    """Add each event's matching ``site`` and a rejection ``reason``, which is null if valid."""
    rejection_reason = (
        F.when(F.col("site").isNull(), "unknown_site")
        .when(F.col("ip").isNull(), "no_ip")
        .when(F.col("event_time").isNull(), "no_time")
        .when(F.col("event_type").isin(*EVENT_TYPES), None)
        .otherwise("bad_type")
    )
    routed_df = events.join(site_list, F.col("url") == F.col("site"), "left")
    return routed_df.withColumn("reason", rejection_reason)


class SiteWriter:
    """Writes each site's events to files named ``SITE_RUN_N``; RUN is unique to each writer.

    The checkpoint and the ``rejected`` events table are stored in ``folder``. With
    ``stamp_arrival``, each line includes its event's arrival time. With ``compress``, the files
    are gzip-compressed but keep the same names.
    """

    def __init__(
        self,
        site_list: DataFrame,
        spool_path: str,
        folder: str,
        stamp_arrival: bool = False,
        compress: bool = False,
    ) -> None:
        spark = site_list.sparkSession
        self.rejected = VersionedTable(
            spark, f"{folder}/rejected_events", REJECTED_SCHEMA
        )
        self._site_list = site_list
        self._spool = AtomicFolder(spark, spool_path)
        self._checkpoint = AtomicFolder(spark, f"{folder}/checkpoints/site_writer")
        self._stamp_arrival = stamp_arrival
        self._file_options = _FAST_GZIP_OPTIONS if compress else {}
        self._run = uuid.uuid4()
        self._files_written: Counter[str] = Counter()
        self._renamers = ThreadPoolExecutor(_MAX_CONCURRENT_SITES)

    def stream(self, events: DataFrame) -> Stream:
        """Build the query. Nothing is buffered between batches, so stopping needs no flush."""
        return batch_stream(events, self._write, self._checkpoint.path)

    def lines(self) -> DataFrame:
        """Return every ``line`` in the spool folder, with the ``site`` its file belongs to."""
        files_df = read_spool(self._site_list.sparkSession, self._spool.create())
        join_condition = site_label(F.col("site")) == extract_site(F.col("file_name"))
        site_files_df = files_df.join(self._site_list, join_condition)
        return split_lines(site_files_df).select(
            "site", F.col("msg_value").alias("line")
        )

    def _write(self, events: DataFrame, load_id: Load) -> None:
        """Write a batch to a hidden staging folder in one pass, then move its files to the spool.

        A retry after a crash reuses the staging folder and moves only the remaining files.
        """
        commit_marker = f"handed_over/{load_id}.json"
        staging_dir = f"_batch-{load_id}"
        if self._checkpoint.has(commit_marker):
            return
        self._spool.publish(staging_dir, partial(self._write_lines, events))
        if self._spool.has(rejected_dir := f"{staging_dir}/label={_REJECTED}"):
            reader = events.sparkSession.read.schema(REJECTED_SCHEMA).options(
                **_TIMESTAMP_OPTIONS
            )
            self.rejected.append(
                reader.json(f"{self._spool.path}/{rejected_dir}"), load_id
            )
            self._spool.discard(rejected_dir)
        sites = {
            name.removeprefix("label=") for name in self._spool.names(staging_dir)
        } - {_REJECTED}
        list(self._renamers.map(partial(self._hand_over, staging_dir), sites))
        self._checkpoint.publish_json(commit_marker, str(self._run))
        self._checkpoint.discard(
            f"handed_over/{load_id._replace(number=load_id.number - 1)}.json"
        )
        self._spool.discard(staging_dir)

    def _write_lines(self, events: DataFrame, path: str) -> None:
        """Write events as JSON lines, partitioned by site label.

        Each task writes its own files for each site, so a large batch needs no shuffle.
        """
        sites_df = self._site_list.withColumn("label", site_label(F.col("site")))
        is_accepted = F.col("reason").isNull()
        rejected_json = F.to_json(
            F.struct(*events.columns, "reason"), _TIMESTAMP_OPTIONS
        )
        line = F.when(is_accepted, encode_event(self._stamp_arrival)).otherwise(
            rejected_json
        )
        lines_df = (
            route_to_sites(repartition_small_scan(events, by="url"), sites_df)
            .withColumn(
                "label", F.when(is_accepted, F.col("label")).otherwise(_REJECTED)
            )
            .select("label", line.alias("line"))
        )
        writer = lines_df.write.options(
            maxRecordsPerFile=MAX_LINES_PER_FILE, **self._file_options
        )
        with session_settings(lines_df.sparkSession, _CONCURRENT_WRITER_OPTIONS):
            writer.partitionBy("label").text(path)

    def _hand_over(self, staging_dir: str, site: str) -> None:
        for part_file in self._spool.names(site_dir := f"{staging_dir}/label={site}"):
            self._files_written[site] += 1
            self._spool.move(
                f"{site_dir}/{part_file}",
                f"{site}_{self._run}_{self._files_written[site]}",
            )


@job
def write_site_spool(
    spark: SparkSession, data_dir: str, *, out: str | None = None, compress: bool = True
) -> DataFrame:
    """Route events to their sites and publish them atomically as JSON Lines spool files.

    Writes ``spool`` and ``rejected_events``, and returns the lines in the spool. Plain text takes
    ten times the space of the source table, so the files are gzip-compressed by default.
    """
    folder = get_job_folder(spark, out)
    site_list = read_table(spark, data_dir, "site_list")
    writer = SiteWriter(site_list, f"{folder}/spool", folder, compress=compress)
    feed = StoredFeed(spark, data_dir, "site_events")
    feed.run(writer.stream(feed.rows))
    return writer.lines()
