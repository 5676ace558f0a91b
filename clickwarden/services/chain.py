"""End-to-end pipelines that chain the site writer, ingest and detector services.

Each stage passes data to the next through storage and resumes from its own checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from clickwarden.catalog import job
from clickwarden.config import PRODUCTION, Profile
from clickwarden.errors import ReconciliationError
from clickwarden.operators.decode import decode
from clickwarden.services.detector import Detector
from clickwarden.services.ingest import ingest_stream
from clickwarden.services.replay import Replay, SpoolReplay
from clickwarden.services.runtime import Stream
from clickwarden.services.site_writer import SiteWriter, route_to_sites
from clickwarden.session import get_job_folder
from clickwarden.sources.captures import read_table, read_tables
from clickwarden.sources.files import AtomicFolder
from clickwarden.sources.spool import read_spool_stream
from clickwarden.sources.tables import write_report
from clickwarden.sources.topics import FolderTopic, Topic


def ingest_and_detect(
    files: DataFrame,
    clock: DataFrame,
    topic: Topic,
    detector: Detector,
    folder: str,
    trust_stamps: bool = False,
) -> list[Stream]:
    """Build the ingest (spool files to topic) and detector (topic to registry) streams."""
    return [
        ingest_stream(files, topic, folder, trust_stamps),
        detector.stream(topic.subscribe(detector.checkpoint), clock),
    ]


def _count_topic_messages(topic: Topic) -> dict[str, int]:
    """Count the ``published`` and successfully ``decoded`` messages in one pass.

    The query has no shuffle, so task retries cannot inflate the observed counts.
    """
    published, decoded = Observation(), Observation()
    messages = (
        topic.read()
        .select("msg_value")
        .observe(published, F.count("*").alias("published"))
    )
    events = (
        decode(messages)
        .select(F.lit(1))
        .observe(decoded, F.count("*").alias("decoded"))
    )
    events.write.save(format="noop", mode="overwrite")
    return published.get | decoded.get


def reconcile(stages: dict[str, DataFrame | int]) -> dict[str, int]:
    """Return each stage's row count, counting DataFrames as needed. Raise if the counts differ."""
    counts = {
        name: stage if isinstance(stage, int) else stage.count()
        for name, stage in stages.items()
    }
    if len(set(counts.values())) > 1:
        raise ReconciliationError(
            f"events were lost or repeated between stages: {counts}"
        )
    return counts


@job
def spool_to_registry(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    profile: Profile = PRODUCTION,
) -> DataFrame:
    """Run the pipeline from spool files to the deny list.

    Stored files are replayed into a spool folder by arrival time, packed into archives if there are
    many. Writes ``topic`` and ``registry``. The ``chain`` command runs the same streams on a live
    spool folder.
    """
    folder = get_job_folder(spark, out)
    detector = Detector(spark, folder, profile)
    topic = FolderTopic(spark, f"{folder}/topic")
    files = read_table(spark, data_dir, "spool_files")
    replay = SpoolReplay(files, f"{folder}/replay", settle_s=detector.profile.horizon_s)
    replay.run(*ingest_and_detect(replay.rows, replay.clock, topic, detector, folder))
    return detector.registry.listings()


@job
def site_events_to_registry(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    profile: Profile = PRODUCTION,
) -> DataFrame:
    """Run the full pipeline, from events through site files and keyed messages to the registry.

    Writes ``spool``, ``topic`` and ``registry``, and each stage's output count to
    ``reports/stage_counts``. Spool files are compressed with gzip.

    Every input event the writer did not reject must appear in all stages. The input is routed again
    for a recount only on a count mismatch or in a resumed run, whose input may have changed.
    """
    folder = get_job_folder(spark, out)
    replay_state = AtomicFolder(spark, f"{folder}/replay")
    is_resumed = replay_state.has()
    events, site_list = read_tables(spark, data_dir, "site_events", "site_list")
    spool_dir = f"{folder}/spool"
    writer = SiteWriter(site_list, spool_dir, folder, stamp_arrival=True, compress=True)
    detector = Detector(spark, folder, profile)
    topic = FolderTopic(spark, f"{folder}/topic")
    replay = Replay(events, f"{folder}/replay", settle_s=detector.profile.horizon_s)
    files = read_spool_stream(spark, spool_dir)
    replay.run(
        writer.stream(replay.rows),
        *ingest_and_detect(
            files, replay.clock, topic, detector, folder, trust_stamps=True
        ),
    )
    topic_counts = _count_topic_messages(topic)
    accepted_count = (
        replay_state.read_json("plan.json")["size"] - writer.rejected.read().count()
    )
    if is_resumed or accepted_count != topic_counts["published"]:
        accepted_count = (
            route_to_sites(events, site_list).filter(F.col("reason").isNull()).count()
        )
    stages = {"accepted": accepted_count, "spooled": writer.lines(), **topic_counts}
    write_report(spark, folder, "stage_counts", reconcile(stages))
    return detector.registry.listings()
