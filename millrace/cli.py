"""Command-line interface: ``millrace JOB --root FOLDER [options]`` and ``millrace report PLAN --data FOLDER``.

Job-specific options and their defaults are derived from the job function's signature.
"""

import argparse
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import SparkSession

from millrace.jobs import alerting, ingest, learning, posts, requests, traffic, visitors
from millrace.operators.posts import extract_feed_posts
from millrace.session import build_session
from millrace.sources.addresses import ADDRESSES, Source, open_source
from millrace.sources.tables import SCHEMAS
from millrace.sources.text import DEFAULT_HOST, DEFAULT_PORT
from millrace.streaming.console import print_rows
from millrace.streaming.run import Job, Run

DEFAULT_TEST_PORT = 7777

_SCALAR_TYPES = {int: int, int | None: int, float: float, str: str, bool: bool}
_NAME_VALUE_PAIRS = {
    "nargs": 2,
    "action": "append",
    "default": [],
    "metavar": ("NAME", "VALUE"),
}


@dataclass(frozen=True)
class Command:
    """A job function and its default trigger interval, in seconds, for live mode."""

    start: Callable[..., Job]
    interval: int = 1

    @property
    def parameters(self) -> dict[str, inspect.Parameter]:
        """The job function's parameters, keyed by name."""
        return dict(inspect.signature(self.start).parameters)

    @property
    def options(self) -> dict[str, type]:
        """The types of the job function's scalar parameters, keyed by name."""
        annotations = {
            name: parameter.annotation for name, parameter in self.parameters.items()
        }
        return {
            name: _SCALAR_TYPES[hint]
            for name, hint in annotations.items()
            if hint in _SCALAR_TYPES
        }


COMMANDS = {
    "hourly-status": Command(traffic.hourly_status_counts),
    "closed-hours": Command(traffic.closed_status_counts),
    "sliding-status": Command(traffic.sliding_status_counts),
    "sliding-health": Command(traffic.sliding_health_counts),
    "top-urls": Command(traffic.top_urls),
    "url-count-changes": Command(traffic.url_count_changes),
    "top-addresses": Command(traffic.top_addresses),
    "distinct-visitors": Command(traffic.distinct_visitors),
    "monitor": Command(traffic.monitor),
    "row-counts": Command(traffic.row_counts, interval=10),
    "alarm": Command(alerting.error_alarm),
    "notify": Command(alerting.notify),
    "agent-counts": Command(requests.agent_counts),
    "request-sql": Command(requests.request_sql),
    "archive-requests": Command(requests.json_archive),
    "latest-requests": Command(requests.latest_requests, interval=10),
    "export-requests": Command(requests.export_requests, interval=10),
    "sessions": Command(visitors.track_sessions),
    "session-changes": Command(visitors.session_changes),
    "session-updates": Command(visitors.session_updates),
    "event-time-sessions": Command(visitors.event_time_sessions),
    "visitor-totals": Command(visitors.visitor_totals),
    "print-posts": Command(posts.print_posts),
    "save-posts": Command(partial(posts.archive_texts, max_posts=1000)),
    "archive-posts": Command(partial(posts.archive_texts, batch_seconds=60)),
    "post-lengths": Command(posts.length_statistics),
    "length-quantiles": Command(posts.length_quantiles),
    "trending-hashtags": Command(posts.trending_hashtags),
    "trending-words": Command(posts.trending_words, interval=2),
    "dominant-words": Command(posts.dominant_words),
    "feed-dashboard": Command(posts.feed_dashboard),
    "land-lines": Command(ingest.land_lines),
    "land-posts": Command(ingest.land_posts),
    "drop-resends": Command(ingest.drop_resends),
    "account-files": Command(ingest.account_files),
    "kmeans": Command(learning.online_kmeans),
    "regression": Command(learning.online_regression),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job or report and block until it terminates."""
    args = build_parser().parse_args(argv)
    spark = build_session(f"millrace-{args.command}")
    spark.sparkContext.setLogLevel(args.log_level)
    if args.command in COMMANDS:
        start_job(spark, args).query.awaitTermination()
    elif args.command == "compact-requests":
        compacted_df = requests.compact_archive(
            spark, args.archive, args.table, args.hours
        )
        print_rows(
            "records", compacted_df.groupBy("hour_start").count(), ["hour_start"]
        )
    else:
        run_report(spark, args)


def run_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the plan specified in ``args`` and write or print its result."""
    qualified_name = args.plan if ":" in args.plan else f"millrace.plans.{args.plan}"
    report_df = pkgutil.resolve_name(qualified_name)(spark, args.data)
    if args.output:
        report_df.write.parquet(args.output)
    else:
        report_df.show(truncate=False)


def start_job(spark: SparkSession, args: argparse.Namespace) -> Job:
    """Open the sources specified in ``args`` and start the requested job."""
    command = COMMANDS[args.command]
    job_kwargs = {name: getattr(args, name) for name in command.options}

    def resolve_source(address: str | None, port: int) -> Source:
        address = address or f"socket:{args.host}:{port}"
        return open_source(
            spark, address, args.topics, dict(args.option), args.files_per_batch
        )

    source = resolve_source(args.source, args.port)
    if "identity" in command.parameters:
        job_kwargs["identity"] = (
            args.identity or source.identity or command.parameters["identity"].default
        )
    elif source.identity:
        raise SystemExit(
            f"{args.source} can hold copies; run land-lines on it first and read that table"
        )
    if "testing" in command.parameters:
        job_kwargs["testing"] = resolve_source(args.test_source, args.test_port).rows
    if "stored" in command.parameters and args.stored:
        job_kwargs["stored"] = spark.read.schema(SCHEMAS["stored_requests"]).parquet(
            args.stored
        )
    if "connector_options" in command.parameters:
        job_kwargs["connector_options"] = dict(args.connector_option)
        job_kwargs["columns"] = args.columns
    is_raw_feed = "posts" in command.parameters and "line" in source.rows.columns
    return command.start(
        extract_feed_posts(source.rows) if is_raw_feed else source.rows,
        run=_build_run(spark, args),
        **job_kwargs,
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(
        prog="millrace", description="Log, post and online-learning jobs on Spark."
    )
    parser.add_argument(
        "--log-level", default="ERROR", help="Spark's log level (default: %(default)s)"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    sources_help = "sources:\n" + "\n".join(
        f"  {address:22}{help_text}" for address, help_text in ADDRESSES.items()
    )
    for name, command in COMMANDS.items():
        doc = inspect.getdoc(getattr(command.start, "func", command.start))
        help_kwargs = {
            "description": doc,
            "epilog": sources_help,
            "formatter_class": argparse.RawDescriptionHelpFormatter,
        }
        job_parser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), **help_kwargs
        )
        _add_job_options(job_parser.add_argument_group("job"), command)
        _add_source_options(job_parser.add_argument_group("input"), command)
        _add_run_options(job_parser.add_argument_group("run"), command)
    compact_parser = subparsers.add_parser(
        "compact-requests",
        help="Compact a JSON archive of requests into an hourly table.",
    )
    compact_parser.add_argument(
        "--archive",
        required=True,
        help="the folder 'archive' of an archive-requests job",
    )
    compact_parser.add_argument(
        "--table", required=True, help="the folder of the Parquet table"
    )
    compact_parser.add_argument(
        "--hours",
        type=int,
        nargs="+",
        metavar="SECOND",
        help="their starts; by default all",
    )
    report_parser = subparsers.add_parser(
        "report", help="Run a ready-made plan over a folder of stored tables."
    )
    report_parser.add_argument(
        "plan",
        help="a function in millrace.plans, such as sessions.sessionize, or MODULE:FUNCTION",
    )
    report_parser.add_argument(
        "--data", required=True, help="the folder of Parquet tables"
    )
    report_parser.add_argument(
        "--output", help="a new folder for the result; without it, its head is printed"
    )
    return parser


def _add_job_options(group, command: Command) -> None:
    for name, option_type in command.options.items():
        default = command.parameters[name].default
        type_kwargs = (
            {"action": argparse.BooleanOptionalAction}
            if option_type is bool
            else {"type": option_type}
        )
        required = default is inspect.Parameter.empty
        default_kwargs = (
            {"required": True}
            if required
            else {"default": default, "help": "default: %(default)s"}
        )
        group.add_argument(
            f"--{name.replace('_', '-')}", **type_kwargs, **default_kwargs
        )
    if "stored" in command.parameters:
        group.add_argument(
            "--stored",
            metavar="PATH",
            help="a Parquet table with the store's first content",
        )
    if "connector_options" in command.parameters:
        group.add_argument("--connector-option", **_NAME_VALUE_PAIRS)
        columns = requests.EXPORTED_COLUMNS
        group.add_argument(
            "--columns",
            nargs=len(columns),
            default=columns,
            metavar=columns,
            help="the target's names",
        )
    if "identity" in command.parameters:
        group.add_argument(
            "--identity",
            nargs="+",
            metavar="COLUMN",
            help="rows equal in these columns count once",
        )


def _add_source_options(group, command: Command) -> None:
    group.add_argument(
        "--source",
        metavar="ADDRESS",
        help="see below; by default the socket at --host and --port",
    )
    group.add_argument("--host", default=DEFAULT_HOST, help="default: %(default)s")
    group.add_argument(
        "--port", type=int, default=DEFAULT_PORT, help="default: %(default)s"
    )
    if "testing" in command.parameters:
        group.add_argument(
            "--test-source", metavar="ADDRESS", help="the points to score"
        )
        group.add_argument(
            "--test-port",
            type=int,
            default=DEFAULT_TEST_PORT,
            help="default: %(default)s",
        )
    group.add_argument(
        "--topics", nargs="+", default=[], help="the broker topics to subscribe to"
    )
    group.add_argument(
        "--option", help="for Kafka or a custom source", **_NAME_VALUE_PAIRS
    )
    group.add_argument(
        "--files-per-batch", type=int, help="the most files that one micro-batch takes"
    )


def _add_run_options(group, command: Command) -> None:
    group.add_argument(
        "--root", required=True, help="the job's own folder; use it again to resume"
    )
    group.add_argument(
        "--mode",
        choices=["live", "catch-up", "backfill"],
        default="live",
        help="default: %(default)s",
    )
    group.add_argument(
        "--interval",
        type=float,
        default=command.interval,
        help="seconds; default: %(default)s",
    )
    group.add_argument(
        "--lateness",
        type=int,
        default=0,
        help="seconds to wait for rows that come out of order",
    )
    group.add_argument(
        "--wall-clock",
        action=argparse.BooleanOptionalAction,
        help="let real time close windows; on by default for a live socket or Kafka",
    )
    group.add_argument(
        "--console-rows",
        type=int,
        help="the most rows to print per micro-batch; 0 is silent",
    )


def _build_run(spark: SparkSession, args: argparse.Namespace) -> Run:
    is_live = args.mode == "live"
    is_backfill = args.mode == "backfill"
    uses_ingestion_time = (args.source or "socket:").startswith(("socket:", "kafka:"))
    wall_clock = (
        is_live and uses_ingestion_time if args.wall_clock is None else args.wall_clock
    )
    interval = args.interval if is_live else None
    run = Run(
        args.root, interval, is_backfill, args.lateness, wall_clock, args.console_rows
    )
    addresses = [
        vars(args)[name] or "socket:"
        for name in ("source", "test_source")
        if name in args
    ]
    return (
        run.on_new_checkpoint(spark)
        if any(address.startswith("socket:") for address in addresses)
        else run
    )
