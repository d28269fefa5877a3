"""Command-line interface: ``python -m searoom``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import fields
from datetime import datetime, timezone

from pyspark.sql import Row, SparkSession

from searoom.config import DEFAULT_SEARCH, Search
from searoom.plans.catalogue import discover_jobs
from searoom.search import search_archive
from searoom.session import build_session
from searoom.sources.folders import Folder
from searoom.streaming.csv_ingest import ArchiveIngest
from searoom.streaming.feed import Feed
from searoom.streaming.job import StreamingJob
from searoom.streaming.monitors import (
    AreaTraffic,
    DistinctReports,
    LatestPositions,
    SilenceAlerts,
)
from searoom.streaming.search import (
    CandidateLeaderboard,
    EncounterAlerts,
    EncounterEpisodes,
    MovingPoints,
)

STREAMING_JOBS = {
    "reports": DistinctReports,
    "points": MovingPoints,
    "encounters": EncounterAlerts,
    "episodes": EncounterEpisodes,
    "board": CandidateLeaderboard,
    "traffic": AreaTraffic,
    "latest": LatestPositions,
    "silences": SilenceAlerts,
}


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def _parse_setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _add_search_options(parser: argparse.ArgumentParser) -> None:
    """Add a command-line option for each parameter of :class:`searoom.config.Search`."""
    for section in fields(DEFAULT_SEARCH):
        group = parser.add_argument_group(section.name, inspect.getdoc(section.default))
        for field in fields(section.default):
            default = field.default
            kwargs_by_type = {
                datetime: {"type": _parse_timestamp},
                tuple: {"nargs": "*"},
            }
            kwargs = kwargs_by_type.get(type(default), {"type": type(default)})
            group.add_argument(
                f"--{field.name.replace('_', '-')}",
                default=default,
                help=f"default: {default}",
                **kwargs,
            )


def _search_from_options(options: argparse.Namespace) -> Search:
    def get_option(name: str, default: object) -> object:
        value = getattr(options, name, default)
        return tuple(value) if isinstance(value, list) else value

    defaults = (section.default for section in fields(DEFAULT_SEARCH))
    return Search(
        *(
            type(section)(*(get_option(f.name, f.default) for f in fields(section)))
            for section in defaults
        )
    )


def format_event_summary(event: Row) -> str:
    """Format an event summary as human-readable text."""
    return (
        f"{event.vessel_name_a} ({event.mmsi_a}) and {event.vessel_name_b} ({event.mmsi_b}) reported positions "
        f"{event.distance_meters:.2f} m and {event.time_gap_seconds} s apart\n"
        f"at {event.timestamp_utc} UTC, latitude {event.latitude:.6f}, longitude {event.longitude:.6f}.\n"
        f"Their tracks have {event.trajectory_points_a} and {event.trajectory_points_b} points around that moment."
    )


def _search(spark: SparkSession, options: argparse.Namespace, search: Search) -> None:
    """Search a directory of CSV files for the closest credible encounter."""
    event = search_archive(spark, options.input, options.output, search).first()
    print(
        format_event_summary(event)
        if event
        else "No candidate has enough track support."
    )
    print(f"The outputs are in {options.output}")


def _run_batch_job(
    spark: SparkSession, options: argparse.Namespace, search: Search
) -> None:
    """Run a built-in batch job on a directory of tables and write the result as Parquet."""
    output = Folder(spark, options.output)
    if output.exists("result") and not options.overwrite:
        raise SystemExit(
            f"{output / 'result'} exists already; pass --overwrite to replace it"
        )
    job = discover_jobs()[options.job]
    available_kwargs = {"search": search, "output_dir": options.output}
    job_kwargs = {
        name: value
        for name, value in available_kwargs.items()
        if name in inspect.signature(job).parameters
    }
    job(spark, options.input, **job_kwargs).write.mode("overwrite").parquet(
        output / "result"
    )
    print(f"The result is in {output / 'result'}")


def _run_streaming_query(job: StreamingJob, trigger_interval: str | None) -> None:
    if trigger_interval is None:
        job.catch_up()
    else:
        job.start(processingTime=trigger_interval)
        job.spark.streams.awaitAnyTermination()


def _ingest(spark: SparkSession, options: argparse.Namespace, search: Search) -> None:
    """Ingest new CSV files from a directory into a table partitioned by day, quarantining malformed records."""
    _run_streaming_query(
        ArchiveIngest(spark, options.input, options.output), options.every
    )


def _watch_feed(
    spark: SparkSession, options: argparse.Namespace, search: Search
) -> None:
    """Run a streaming job on a live feed, resuming from the last checkpoint."""
    _run_streaming_query(
        STREAMING_JOBS[options.job](
            Feed(spark, options.input).read(), options.output, search
        ),
        options.every,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "searoom", description="Close encounters between vessels in AIS reports."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="List the ready-made jobs.")
    for name, action, choices in (
        ("search", _search, None),
        ("run", _run_batch_job, discover_jobs()),
        ("ingest", _ingest, None),
        ("watch", _watch_feed, STREAMING_JOBS),
    ):
        command = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        command.set_defaults(action=action)
        if choices:
            command.add_argument(
                "job", choices=choices, metavar="job", help="one of: %(choices)s"
            )
        command.add_argument("input", help="the folder to read")
        command.add_argument("output", help="the folder to write to")
        command.add_argument(
            "--conf",
            type=_parse_setting,
            action="append",
            default=[],
            help="a Spark setting, NAME=VALUE",
        )
        if action is _run_batch_job:
            command.add_argument(
                "--overwrite",
                action="store_true",
                help="replace the result of an earlier run",
            )
        if action in (_ingest, _watch_feed):
            command.add_argument(
                "--every",
                help="keep running and look for input this often, such as '1 minute'",
            )
        if action is not _ingest:
            _add_search_options(command)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (``sys.argv[1:]`` by default) and run the selected command."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "jobs":
        for name, job in discover_jobs().items():
            print(f"{name:28}{job.__doc__}")
        return
    try:
        search = _search_from_options(options)
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("searoom").setLevel(logging.INFO)
    try:
        options.action(
            SparkSession.getActiveSession() or build_session(dict(options.conf)),
            options,
            search,
        )
    except FileNotFoundError as error:
        raise SystemExit(str(error)) from error
