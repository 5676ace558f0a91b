"""Tests for idempotent loads and atomic writes to output tables."""

import threading
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from clickwarden.errors import ConcurrentWriteError
from clickwarden.functions.times import epoch_micros
from clickwarden.sources import tables
from clickwarden.sources.files import AtomicFolder
from clickwarden.sources.registry import Registry
from clickwarden.sources.tables import Export, Load, TableVersion, VersionedTable
from tests.support.tables import NOON_S, at, create_input_df, rows_of


def read_first_column(table) -> list:
    return [row[0] for row in rows_of(table.read())]


def test_append_is_idempotent_and_atomic(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id long")
    table.append(spark.range(2), Load("writer", 0))
    failing_df = spark.range(2, 4).filter(F.assert_true(F.col("id") < 3).isNull())
    with pytest.raises(PySparkException):
        table.append(failing_df, Load("writer", 1))
    assert read_first_column(table) == [0, 1]

    reopened_table = VersionedTable(spark, str(tmp_path), "id long")
    for batch_id in (0, 1, 1):
        reopened_table.append(spark.range(2, 4), Load("writer", batch_id))
    assert read_first_column(table) == [0, 1, 2, 3]


def test_replace_rejects_stale_base_version(spark, tmp_path):
    table, concurrent_table = (
        VersionedTable(spark, str(tmp_path), "id long") for _ in range(2)
    )
    base_version = table.current()
    concurrent_table.append(spark.range(1))
    with pytest.raises(ConcurrentWriteError):
        table.replace(spark.range(5), base=base_version)
    assert read_first_column(table) == [0]
    assert len(list((tmp_path / "data").iterdir())) == 1


@pytest.mark.parametrize("entry", ["file", "folder"])
def test_exactly_one_concurrent_publish_succeeds_per_name(spark, tmp_path, entry):
    barrier = threading.Barrier(2)

    def run_writer(writer_id: str) -> list[bool]:
        def write(path: str) -> None:
            file_path = Path(path, "content") if entry == "folder" else Path(path)
            file_path.parent.mkdir(exist_ok=True)
            file_path.write_text(writer_id)
            barrier.wait(timeout=60)

        folder = AtomicFolder(spark, str(tmp_path))
        return [folder.publish(str(index), write) for index in range(150)]

    with ThreadPoolExecutor(2) as executor:
        results = list(zip(*executor.map(run_writer, "ab")))
    for index, (a_succeeded, b_succeeded) in enumerate(results):
        published_path = (
            tmp_path / str(index) / ("content" if entry == "folder" else "")
        )
        assert (
            a_succeeded != b_succeeded
            and published_path.read_text() == "ab"[b_succeeded]
        )


def test_publish_detects_name_conflict_on_non_local_filesystem(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.far.link./in", tmp_path.as_uri()
    )
    folder, concurrent_folder = (
        AtomicFolder(spark, "viewfs://far/in/folder") for _ in range(2)
    )

    def write_with_conflict(path: str) -> None:
        AtomicFolder(spark, path).publish_json("content", "one")
        concurrent_folder.publish(
            "name",
            lambda path: AtomicFolder(spark, path).publish_json("content", "other"),
        )

    assert not folder.publish("name", write_with_conflict)
    assert (folder.names("name"), folder.read_json("name/content")) == (
        ["content"],
        "other",
    )


def test_upsert_writes_incrementally_and_compacts_small_writes(
    spark, tmp_path, monkeypatch
):
    def sum_totals_by_id(df):
        return df.groupBy("id").agg(F.sum("total").alias("total"))

    monkeypatch.setattr(tables, "MAX_FOLDERS", 3)
    table = VersionedTable(
        spark, str(tmp_path), "id long, total long", combine=sum_totals_by_id
    )
    table.append(spark.range(50_000).selectExpr("id", "1L AS total"))
    (large_folder,) = table.current().folders
    for _ in range(6):
        table.append(spark.range(2).selectExpr("id", "10L AS total"))
        assert (
            large_folder in table.current().folders
            and len(table.current().folders) <= 4
        )
    assert rows_of(table.last_write()) == [(0, 10), (1, 10)]
    assert rows_of(table.read().filter("id < 3")) == [(0, 61), (1, 61), (2, 1)]


def test_compaction_has_bounded_write_amplification():
    folders, total_rewritten = {}, 0
    for index in range(100_000):
        if compacted_size := sum(
            map(folders.pop, TableVersion(folders=folders).fragments())
        ):
            folders[f"merged {index}"] = compacted_size
        folders[f"write {index}"], total_rewritten = 1, total_rewritten + compacted_size
    assert len(folders) <= tables.MAX_FOLDERS + 1 and total_rewritten < 10 * 100_000


def test_cleanup_removes_only_expired_data_written_by_same_instance(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "KEPT_VERSIONS", 2)
    VersionedTable(spark, str(tmp_path), "id long").replace(spark.range(1))
    (other_writer_folder,) = (tmp_path / "data").iterdir()
    table = VersionedTable(spark, str(tmp_path), "id long")
    for row_count in range(2, 6):
        table.replace(spark.range(row_count))
    assert other_writer_folder.exists()
    assert len(list((tmp_path / "data").iterdir())) == 3
    assert read_first_column(table) == list(range(5))


def test_failed_export_keeps_previous_version_current(spark, tmp_path):
    export = Export(spark, str(tmp_path))
    first_export_path = export.publish(spark.range(1).write.parquet)

    def write_and_fail(path: str) -> None:
        spark.range(2).write.parquet(path)
        raise OSError("out of space")

    with pytest.raises(OSError, match="out of space"):
        export.publish(write_and_fail)
    assert (
        [str(path) for path in tmp_path.iterdir()]
        == [first_export_path]
        == [export.current()]
    )


def test_pinned_value_is_not_overwritten(spark, tmp_path):
    values = [
        AtomicFolder(spark, str(tmp_path)).pinned("value.json", factory)
        for factory in (list, dict)
    ]
    assert values == [[], []]


def listings(spark, *rows):
    rows = [(ip, NOON_S + offset_s, 1000, NOON_S) for ip, offset_s in rows]
    return spark.createDataFrame(
        rows, "ip string, registered_s long, cnt long, last_seen_s long"
    )


def test_concurrently_imported_entry_takes_precedence_over_overlapping_listing(
    spark, tmp_path
):
    registry, concurrent_registry = (
        Registry(spark, str(tmp_path), 600) for _ in range(2)
    )
    original_append = registry.table.append

    def append_after_concurrent_import(*args):
        concurrent_registry.import_entries(
            create_input_df(spark, "registry_entries", [("a", at(), at(-10))]),
            Load("b"),
        )
        original_append(*args)

    registry.table.append = append_after_concurrent_import
    registry.insert_listings(listings(spark, ("a", 580), ("a", 1180), ("b", 0)))
    assert rows_of(registry.all_entries().select("ip", "registered_at", "origin")) == [
        ("a", at(-10), "stored"),
        ("a", at(1180), "detected"),
        ("b", at(), "detected"),
    ]


def test_concurrent_detectors_do_not_lose_listings(spark, tmp_path):
    def run_detector(writer_id: str) -> None:
        registry = Registry(spark, str(tmp_path), 600)
        for batch_id in range(4):
            registry.insert_listings(
                listings(spark, (f"{writer_id}{batch_id}", 0)),
                Load(writer_id, batch_id),
            )

    with ThreadPoolExecutor(2) as executor:
        list(executor.map(run_detector, "ab"))
    listed_ips = read_first_column(Registry(spark, str(tmp_path), 600).table)
    assert listed_ips == [
        f"{writer_id}{batch_id}" for writer_id in "ab" for batch_id in range(4)
    ]


def test_interrupted_archival_does_not_lose_or_duplicate_entries(
    spark, tmp_path, monkeypatch
):
    registry = Registry(spark, str(tmp_path), 600)
    registry.insert_listings(listings(spark, ("expired", 0), ("live", 10)))
    original_listings = rows_of(registry.listings())
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(registry.table, "replace", None)
        registry.retire(epoch_micros(at(600)))
    assert rows_of(registry.listings()) == original_listings

    registry.retire(epoch_micros(at(600)))
    assert rows_of(registry.listings()) == original_listings
    assert (read_first_column(registry.history), read_first_column(registry.table)) == (
        ["expired"],
        ["live"],
    )
