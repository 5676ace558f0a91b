"""Tests for the CLI and its Spark session."""

import shutil
import threading
import time
from contextlib import nullcontext
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from clickwarden import cli
from clickwarden.catalog import all_jobs
from clickwarden.services.clocks import wall_clock
from clickwarden.services.runtime import batch_stream, serve
from clickwarden.session import session_settings, get_shared_folder
from clickwarden.sources.registry import Registry
from tests.support.tables import create_arrow_table, at, message, rows_of, write_tables

PROFILE_TOML = (
    "window_s = 60\nslide_s = 1\nexpiry_s = 60\nwindow_threshold = 1\nmin_count = 3\n"
)
EVENTS = [
    (ip, "click", at(), "a.example", at()) for ip in ("bot", "bot", "bot", "visitor")
]


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a CLI runner that uses the test session; ``@`` expands to a prepared temp directory."""
    write_tables(tmp_path / "data", site_events=EVENTS, site_list=[("a.example",)])
    (tmp_path / "quick.toml").write_text(PROFILE_TOML)
    monkeypatch.setattr(cli, "build_session", lambda *_: nullcontext(spark))
    return lambda command: cli.main(
        [arg.replace("@", str(tmp_path)) for arg in command.split()]
    )


def test_parser_resolves_every_job_by_name():
    parser = cli.build_parser()
    for name, job in all_jobs().items():
        assert parser.parse_args(["run", name, "--data", "tables"]).job is job


def test_rejects_invalid_profile_before_startup(capsys):
    with pytest.raises(SystemExit):
        cli.main(["detect", "--topic", "clicks", "--out", "state", "--profile", "prod"])
    assert "cannot read profile 'prod'" in capsys.readouterr().err


def test_profile_provides_defaults_for_omitted_options(tmp_path, capsys):
    def parse_options(command: str) -> tuple:
        args = cli.parse_arguments(command.split())
        return args.group, args.reports, args.out

    (tmp_path / "whole.toml").write_text(
        PROFILE_TOML + 'topic = "t"\nout = "state"\nreports = true'
    )
    assert parse_options("detect --out here") == ("app_group", False, "here")
    assert parse_options("detect --out here --profile test") == (
        "test_group",
        True,
        "here",
    )
    assert parse_options("detect --out o --profile test --no-reports --group g") == (
        "g",
        False,
        "o",
    )
    assert parse_options(f"detect --profile {tmp_path}/whole.toml") == (
        None,
        True,
        "state",
    )
    with pytest.raises(SystemExit):
        parse_options("chain")
    assert "gives --spool, --out" in capsys.readouterr().err


def test_job_applies_options_and_writes_result(spark, tmp_path, run):
    run(
        "run replay_listings --data @/data --out @/out --profile @/quick.toml --result @/result"
    )
    assert rows_of(spark.read.parquet(f"{tmp_path}/result").select("ip", "cnt")) == [
        ("bot", 3)
    ]


@pytest.mark.parametrize(
    "detector",
    ["detect --from-beginning --reports --learn-from @/data", "chain --spool @/spool"],
    ids=["detect", "chain"],
)
def test_pipeline_populates_registry_from_events(spark, tmp_path, run, detector):
    (tmp_path / "events").mkdir()
    pq.write_table(
        create_arrow_table("site_events", EVENTS), tmp_path / "events" / "first.parquet"
    )
    run(
        "write-sites --events @/events --data @/data --spool @/spool --out @/out --once"
    )
    run("ingest --spool @/spool --topic @/topic --out @/out --once")
    time.sleep(1)
    run(f"{detector} --topic @/topic --out @/out --profile @/quick.toml --once")
    listings = Registry(spark, f"{tmp_path}/out/registry", 60).listings()
    assert rows_of(listings.select("ip", "cnt")) == [("bot", 3)]


def test_detector_resumes_from_committed_offsets_after_checkpoint_loss(
    spark, tmp_path, run
):
    (tmp_path / "spool").mkdir()
    for ip in (
        "before the first start",
        "while it was down",
        "while it was down again",
    ):
        (tmp_path / "spool" / ip).write_text("\n".join([message(ip)] * 3))
        run("ingest --spool @/spool --topic @/topic --out @/out --once")
        time.sleep(1)
        run("detect --topic @/topic --out @/detector --profile @/quick.toml --once")
        listings = rows_of(
            Registry(spark, f"{tmp_path}/detector/registry", 60).listings()
        )
        assert [row[0] for row in listings] == ([ip] if "down" in ip else [])
        shutil.rmtree(tmp_path / "detector")


def test_service_resumes_after_shutdown(spark, tmp_path):
    load_ids, shutdown = [], threading.Event()

    def record_load_id(batch_df, load_id):
        load_ids.append(load_id)
        if len(load_ids) % 3 == 0:
            shutdown.set()

    for _ in range(2):
        shutdown.clear()
        serve(
            [batch_stream(wall_clock(spark), record_load_id, str(tmp_path))],
            1,
            shutdown,
        )
        assert not spark.streams.active
    assert load_ids == sorted(load_ids) and load_ids[-1].number >= 4


def test_cluster_requires_configured_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_session_settings_restores_original_conf(spark):
    original_conf = spark.conf.getAll
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.minPartitionNum": "3",
    }
    with session_settings(spark, overrides):
        assert spark.conf.getAll == original_conf | overrides
    assert spark.conf.getAll == original_conf
