"""Command-line interface for batch jobs and streaming services."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from clickwarden.catalog import Job, all_jobs
from clickwarden.config import (
    DEFAULT_GROUP,
    PRODUCTION,
    Profile,
    ProfileError,
    load_profile,
)
from clickwarden.services.adaptive import RETUNE_INTERVAL_S, LimitTuner
from clickwarden.services.clocks import wall_clock
from clickwarden.services.detector import Detector
from clickwarden.services.ingest import ingest_stream
from clickwarden.services.reports import TickReports
from clickwarden.services.runtime import Stream, serve, shutdown_signal
from clickwarden.services.site_writer import FLUSH_EVERY_S, SiteWriter
from clickwarden.session import SERVICE_OPTIONS, build_session
from clickwarden.sources.captures import read_table, read_table_stream
from clickwarden.sources.spool import read_spool_stream
from clickwarden.sources.topics import open_topic

INGEST_INTERVAL_S = 2


def _profile(source: str) -> Profile:
    try:
        return load_profile(source)
    except ProfileError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


_BOOLEAN_FLAG = argparse.BooleanOptionalAction
_OPTIONS = {
    "data": {"help": "folder with the input tables"},
    "out": {"help": "durable folder for tables and checkpoints"},
    "result": {
        "help": "new Parquet folder for the result; without it, the first rows are shown"
    },
    "live": {
        "help": "follow this topic or folder until shutdown instead of replaying the table"
    },
    "profile": {
        "type": _profile,
        "help": "production, test, or a TOML file with the settings",
    },
    "as_of": {
        "type": _parse_timestamp,
        "help": "instant of the sweep; UTC unless a zone is given",
    },
    "holdout_from": {
        "type": _parse_timestamp,
        "help": "verdicts from then on only test the model",
    },
    "stops": {
        "type": _parse_timestamp,
        "nargs": "+",
        "help": "arrival times at which to stop",
    },
    "day": {"type": date.fromisoformat, "help": "UTC day to forecast"},
    "speed": {
        "type": int,
        "help": "how many times faster than recorded the log is played",
    },
    "relearn_every_s": {
        "type": int,
        "help": "seconds between two adjustments of the limits",
    },
    "group": {"help": "consumer group"},
    "reports": {
        "action": _BOOLEAN_FLAG,
        "help": "report the top addresses and the deny list each tick",
    },
    "events": {"help": "folder in which Parquet files of site events appear"},
    "spool": {"help": "spool folder"},
    "compress": {"action": _BOOLEAN_FLAG, "help": "write the spool files with gzip"},
    "archive": {"help": "folder outside the spool to which finished files are moved"},
    "topic": {
        "help": "kafka://HOST:PORT/NAME, or a folder that stands in for the topic"
    },
    "registry": {"help": "folder of a registry that is shared with other detectors"},
    "learn_from": {"help": "folder with the table ip_labels; makes the limits adapt"},
    "from_beginning": {
        "action": _BOOLEAN_FLAG,
        "help": "first start at the topic's oldest message",
    },
    "once": {"action": _BOOLEAN_FLAG, "help": "process what is there now, then exit"},
}


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    result_df = args.job(
        spark,
        args.data,
        **{key: getattr(args, key) for key in _get_job_options(args.job)},
    )
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show(truncate=60)


def _run_streams(streams: Sequence[Stream], every_s: int, once: bool) -> None:
    if once:
        for stream in streams:
            stream.catch_up()
    else:
        serve(streams, every_s, shutdown_signal())


def _write_site_events(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write incoming site events to the spool folder, flushing pending events on shutdown."""
    writer = SiteWriter(read_table(spark, args.data, "site_list"), args.spool, args.out)
    stream = writer.stream(read_table_stream(spark, args.events, "site_events"))
    if not args.once:
        serve([stream], FLUSH_EVERY_S, shutdown_signal())
    stream.catch_up()


def _build_ingest_stream(spark: SparkSession, args: argparse.Namespace) -> Stream:
    files_df = read_spool_stream(spark, args.spool, args.archive)
    return ingest_stream(files_df, open_topic(spark, args.topic), args.out)


def _build_detector_stream(
    spark: SparkSession, args: argparse.Namespace, detector: Detector
) -> Stream:
    observers, limits_at = [], None
    if args.reports:
        observers.append(TickReports(spark, args.out, detector))
    if args.learn_from:
        tuner = LimitTuner(
            spark, args.out, detector, args.learn_from, args.relearn_every_s
        )
        observers.append(tuner)
        limits_at = tuner.limits_at
    topic = open_topic(spark, args.topic)
    group = topic.group(args.group or DEFAULT_GROUP, args.out)
    messages = topic.subscribe(detector.checkpoint, not args.from_beginning, group)
    clock = wall_clock(spark)
    return detector.stream(
        messages, clock, observers=observers, limits_at=limits_at, group=group
    )


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Watch the spool folder and publish its lines to the topic."""
    _run_streams([_build_ingest_stream(spark, args)], INGEST_INTERVAL_S, args.once)


def _run_detector(
    spark: SparkSession, args: argparse.Namespace, *upstream: Stream
) -> None:
    """Run the detector on a live topic, using wall-clock time for ticks."""
    detector = Detector(spark, args.out, args.profile, args.registry)
    streams = [*upstream, _build_detector_stream(spark, args, detector)]
    _run_streams(streams, detector.profile.slide_s, args.once)


def _run_pipeline(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run ingest and detector together, from the spool folder to the registry."""
    _run_detector(spark, args, _build_ingest_stream(spark, args))


def _get_job_options(job: Job) -> dict[str, object]:
    """Return a job's keyword-only parameters and their defaults."""
    parameters = inspect.signature(job).parameters.values()
    return {p.name: p.default for p in parameters if p.kind is p.KEYWORD_ONLY}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, using job and service docstrings as subcommand help."""
    parser = argparse.ArgumentParser(prog="clickwarden", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit has set it")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    run_parser = subparsers.add_parser("run", help="Run a job over stored tables.")
    job_subparsers = run_parser.add_subparsers(required=True, metavar="JOB")

    def add_command(
        parser_factory: Callable[..., argparse.ArgumentParser],
        name: str,
        function: Callable,
        required: Sequence[str],
        **defaults: object,
    ) -> argparse.ArgumentParser:
        docstring = inspect.getdoc(function)
        command = parser_factory(
            name, help=docstring.splitlines()[0], description=docstring
        )
        for key in (*required, *defaults):
            flag = "--" + key.replace("_", "-")
            command.add_argument(flag, required=key in required, **_OPTIONS[key])
        command.set_defaults(action=function, **defaults)
        return command

    for name, job in all_jobs().items():
        command = add_command(
            job_subparsers.add_parser,
            name,
            job,
            ["data"],
            result=None,
            **_get_job_options(job),
        )
        command.set_defaults(action=_run_job, job=job)

    def add_service(
        name: str, function: Callable, required: list[str], **defaults: object
    ) -> None:
        options = {
            "profile": PRODUCTION,
            **dict.fromkeys(required),
            **defaults,
            "once": False,
        }
        add_command(subparsers.add_parser, name, function, [], **options).set_defaults(
            needed=required
        )

    detector_defaults = dict.fromkeys(["group", "registry", "reports", "learn_from"])
    detector_defaults |= {"relearn_every_s": RETUNE_INTERVAL_S}
    pipeline_defaults = detector_defaults | {"archive": None, "from_beginning": True}
    add_service("write-sites", _write_site_events, ["events", "data", "spool", "out"])
    add_service("ingest", _run_ingest, ["spool", "topic", "out"], archive=None)
    add_service(
        "detect",
        _run_detector,
        ["topic", "out"],
        **detector_defaults,
        from_beginning=False,
    )
    add_service("chain", _run_pipeline, ["spool", "topic", "out"], **pipeline_defaults)
    return parser


def parse_arguments(argv: Sequence[str] | None) -> argparse.Namespace:
    """Parse CLI arguments, falling back to the profile for unset service options."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if "needed" in args:
        for key, value in args.profile.service.items():
            if getattr(args, key, None) is None:
                setattr(args, key, value)
        if missing := [f"--{key}" for key in args.needed if getattr(args, key) is None]:
            parser.error(
                f"neither the command line nor the profile gives {', '.join(missing)}"
            )
    return args


def main(argv: Sequence[str] | None = None) -> None:
    """Parse arguments, start a Spark session and run the selected command."""
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("clickwarden").setLevel(logging.INFO)
    with build_session(args.master, SERVICE_OPTIONS) as spark:
        args.action(spark, args)
