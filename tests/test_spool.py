"""Tests for the ingestion path: site writer, spool directory and topic."""

import gzip
import json
import os
import re
import time
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from clickwarden.functions.times import DAY_S
from clickwarden.services.chain import site_events_to_registry
from clickwarden.services.ingest import ingest_spool_to_topic, ingest_stream
from clickwarden.services.runtime import batch_stream
from clickwarden.services.site_writer import REJECTED_SCHEMA, write_site_spool
from clickwarden.session import session_settings
from clickwarden.sources import captures
from clickwarden.sources.files import AtomicFolder
from clickwarden.sources.spool import read_spool, read_spool_stream
from clickwarden.sources.tables import VersionedTable
from clickwarden.sources.topics import FolderTopic, KafkaTopic, open_topic
from tests.support.rules import get_routing_key, split_spool_lines
from tests.support.tables import at, message, rows_of, run_sql, write_tables


def test_every_line_is_published_with_its_routing_key(spark, data_dir):
    texts = run_sql(data_dir, "FROM spool_files")["file_text"].to_pylist()
    published = rows_of(ingest_spool_to_topic(spark, data_dir))
    expected = Counter(
        (get_routing_key(line), line)
        for text in texts
        for line in split_spool_lines(text)
    )
    assert Counter((key, value) for key, value, _ in published) == expected

    key_partitions = {
        (key, partition) for key, _, partition in published if key is not None
    }
    keys_per_partition = Counter(partition for _, partition in key_partitions)
    assert len(key_partitions) == len(dict(key_partitions))
    assert {partition for *_, partition in published} <= {0, 1, 2}
    assert all(keys_per_partition[n] >= len(key_partitions) / 4 - 5 for n in range(3))


def test_ingest_detects_new_files_and_late_subscriber_skips_old_messages(
    spark, tmp_path
):
    spool_dir = tmp_path / "spool"
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    sink_table = VersionedTable(spark, f"{tmp_path}/received", "msg_value string")
    spool_dir.mkdir()
    for name, text in (
        ("first", "old\n"),
        ("second", f"carriage\rreturn\r\n\n{message('a')}"),
    ):
        (spool_dir / name).write_bytes(text.encode())
        ingest_stream(
            read_spool_stream(spark, str(spool_dir)), topic, str(tmp_path)
        ).catch_up()
        subscription = topic.subscribe(f"{tmp_path}/subscriber", latest=True)
        batch_stream(
            subscription, sink_table.append, f"{tmp_path}/subscriber"
        ).catch_up()

    new_rows = [("",), ("carriage\rreturn\r",), (message("a"),)]
    assert rows_of(topic.read().select("msg_value")) == sorted([("old",), *new_rows])
    assert rows_of(sink_table.read()) == new_rows


def test_files_of_any_age_are_ingested_in_bounded_batches_and_archived(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(captures, "BATCH_BYTES_PER_CORE", 1)
    spool_dir = tmp_path / "spool"
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    spool_dir.mkdir()
    for ages in ([0], [30, 8, 400]):
        for days in ages:
            (file := spool_dir / f"{days} days").write_text(f"{days:9}\n" * 100)
            os.utime(file, (time.time() - days * DAY_S,) * 2)
        files_df = read_spool_stream(
            spark, str(spool_dir), archive=f"{tmp_path}/archive"
        )
        with session_settings(
            spark, {"spark.sql.streaming.fileSource.cleaner.numThreads": "0"}
        ):
            ingest_stream(files_df, topic, str(tmp_path)).catch_up()

    published = rows_of(topic.read().select("msg_offset", "msg_value"))
    assert [int(line) for _, line in published[::100]] == [0, 400, 30, 8]
    assert (
        len(dict(published)) == 400
        and len(AtomicFolder(spark, f"{tmp_path}/topic").names()) == 4
    )
    assert {"0 days", "400 days", "30 days"} <= {
        f.name for f in tmp_path.glob("archive/**/*")
    }


def test_stored_files_are_replayed_as_text_with_original_timestamps(spark, tmp_path):
    files = [
        ("_../odd\nname", at(0, 1), "\ufeffa\rb"),
        ("x.gz", at(5), "c\n"),
        ("empty", at(), ""),
    ]
    data_dir = write_tables(tmp_path / "data", spool_files=files)
    ingest_spool_to_topic(spark, data_dir, out=str(tmp_path))
    published_df = (
        FolderTopic(spark, f"{tmp_path}/topic").read().select("arrived_at", "msg_value")
    )
    assert rows_of(published_df) == [(at(0, 1), "\ufeffa\rb"), (at(5), "c")]
    assert "@" in (tmp_path / "checkpoints/ingest/sources/0/0").read_text()
    assert not list(tmp_path.glob("replay/*/slice*"))


def test_number_of_files_tracked_by_driver_is_bounded(spark, tmp_path):
    files = [(f"f{n}", at(0, n), f"\ufeff{n}\r\n\n" * (n % 3)) for n in range(12_000)]
    data_dir = write_tables(tmp_path / "data", spool_files=files)
    ingest_spool_to_topic(spark, data_dir, out=str(tmp_path))
    published_df = (
        FolderTopic(spark, f"{tmp_path}/topic").read().select("arrived_at", "msg_value")
    )
    expected = [
        (arrival, line)
        for _, arrival, text in files
        for line in split_spool_lines(text)
    ]
    assert rows_of(published_df) == sorted(expected)
    tracked_file_count = (
        (tmp_path / "checkpoints/ingest/sources/0/0").read_text().count('"path"')
    )
    assert tracked_file_count <= spark.sparkContext.defaultParallelism


def test_decompresses_gzip_files_and_passes_corrupt_files_through(spark, tmp_path):
    compressed = gzip.compress(b"a\nb")
    # The last two are synthetic examples of corrupt files.
    files = {
        "plain": b"a\nb",
        "packed": compressed,
        "cut": compressed[:-9],
        "no.tar.gz": compressed,
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    result_df = read_spool(spark, str(tmp_path)).selectExpr(
        "file_name", "binary(file_text)"
    )
    assert dict(rows_of(result_df)) == files | {"packed": b"a\nb"}


def test_writer_crash_during_file_move_causes_no_data_loss_or_duplicates(
    spark, tmp_path, monkeypatch
):
    sites = ["a.example", "b_c.example"]
    accepted = [("a", "click", at(s), site, at(s)) for s in range(3) for site in sites]
    rejected = {
        "bad_type": ("a", "Click", at(0, 1), sites[0], at()),
        "no_ip": (None, "click", at(), sites[0], at()),
        "no_time": ("a", "click", None, sites[0], at()),
        "unknown_site": ("a", "click", at(), "A.example", at()),
    }
    data_dir = write_tables(
        tmp_path / "data",
        site_events=[*accepted, *rejected.values()],
        site_list=[(site,) for site in sites],
    )
    original_move = AtomicFolder.move

    def fail_at_second_site(self, source, target):
        if target.startswith(sites[1]):
            raise OSError("connection lost")
        original_move(self, source, target)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(AtomicFolder, "move", fail_at_second_site)
        write_site_spool(spark, data_dir, out=str(tmp_path))
    lines_df = write_site_spool(spark, data_dir, out=str(tmp_path))
    assert rows_of(lines_df) == [
        (url, message("a", s, url=url)) for url in sites for s in range(3)
    ]
    assert (
        not list(tmp_path.glob("spool/**/part-*"))
        and not (tmp_path / "replay").exists()
    )

    names = AtomicFolder(spark, f"{tmp_path}/spool").names()
    parsed_names = [
        re.fullmatch(r"(.+)_([0-9a-f-]{36})_([1-9]\d*)", name).groups()
        for name in names
    ]
    assert len({run_id for _, run_id, _ in parsed_names}) == 2
    for site_run_key, file_count in Counter(
        parts[:2] for parts in parsed_names
    ).items():
        assert (*site_run_key, str(file_count)) in parsed_names
    rejected_df = VersionedTable(
        spark, f"{tmp_path}/rejected_events", REJECTED_SCHEMA
    ).read()
    assert {row[-1]: row[:-1] for row in rows_of(rejected_df)} == rejected


@pytest.fixture
def burst_dir(tmp_path):
    events = [("bot", "click", at(n % 5), "a.example", at(n % 5)) for n in range(3000)]
    return write_tables(
        tmp_path / "data", site_events=events, site_list=[("a.example",)]
    )


def test_intermediate_stage_output_is_compressed(spark, burst_dir, tmp_path):
    listings_df = site_events_to_registry(spark, burst_dir, out=str(tmp_path))
    assert rows_of(listings_df.select("ip", "cnt")) == [("bot", 3000)]
    text = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("spool/a.*")
    )
    assert [json.loads(line)["ip"] for line in text.splitlines()] == ["bot"] * 3000
    assert {file.suffixes[-2] for file in tmp_path.glob("topic/*/part-*")} == {".zstd"}


def test_backfilled_spool_is_compressed_unless_compression_is_disabled(
    spark, burst_dir, tmp_path
):
    compressed_df = write_site_spool(spark, burst_dir, out=f"{tmp_path}/packed")
    compressed_bytes = sum(
        file.stat().st_size for file in tmp_path.glob("packed/spool/a.*")
    )
    assert compressed_bytes < 3000 * len(message("bot")) / 5
    plain_df = write_site_spool(
        spark, burst_dir, out=f"{tmp_path}/plain", compress=False
    )
    lines = "".join(
        file.read_text() for file in tmp_path.glob("plain/spool/a.*")
    ).splitlines()
    assert sorted(lines) == sorted(message("bot", n % 5) for n in range(3000))
    assert (
        rows_of(compressed_df)
        == rows_of(plain_df)
        == [("a.example", line) for line in sorted(lines)]
    )


def test_kafka_source_options_are_built_from_url_and_committed_offsets(spark, tmp_path):
    topic = open_topic(spark, "kafka://one:9092,two:9092/clicks")
    consumer_group = topic.group("test_group", str(tmp_path))
    assert topic.source_options(True, consumer_group) == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "clicks",
        "kafka.group.id": "test_group",
        "startingOffsets": "latest",
    }
    consumer_group.commit_offsets({0: 5, 2: 1})
    consumer_group.commit_offsets({0: 8})
    starting_offsets = json.loads(
        topic.source_options(True, consumer_group)["startingOffsets"]
    )
    assert starting_offsets == {"clicks": {"0": 8, "1": -1, "2": 1}}
    with pytest.raises(ValueError, match="HOST:PORT/NAME"):
        open_topic(spark, "kafka://one:9092")


def test_kafka_records_with_invalid_utf8_are_converted_to_messages(spark):
    records_df = spark.createDataFrame(
        [(2, 7, None, b"\xffok", at())],
        "partition int, offset long, key binary, value binary, timestamp timestamp",
    )
    messages_df = KafkaTopic.from_records(records_df)
    assert rows_of(messages_df) == [(2, 7, None, "�ok", at())]
    assert KafkaTopic.to_records(messages_df).columns == ["key", "value"]
