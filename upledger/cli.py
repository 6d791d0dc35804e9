"""Command-line interface for the two text jobs, the named queries and the streaming jobs."""

import argparse
import inspect
import sys
from collections.abc import Sequence
from typing import NoReturn

from upledger.jobs import log_reports
from upledger.operators.profiles import DEFAULT_THRESHOLDS, Thresholds
from upledger.plans.catalog import QUERIES, takes_work_dir
from upledger.session import cluster_session
from upledger.sources.folders import all_or_nothing
from upledger.sources.store import Store
from upledger.sources.tables import Tables
from upledger.sources.text import read_lines_with_offsets
from upledger.streaming import (
    availability,
    flapping,
    hourly,
    landing,
    periods,
    restarts,
    silence,
    totals,
)
from upledger.streaming.runner import (
    process_available_and_stop,
    feed_stream,
    log_stream,
)

STREAMS = {
    "totals": (log_stream, totals),
    "availability": (log_stream, availability),
    "landing": (feed_stream, landing),
    "hourly": (feed_stream, hourly),
    "periods": (feed_stream, periods),
    "silence": (feed_stream, silence),
    "flapping": (feed_stream, flapping),
    "restarts": (feed_stream, restarts),
}


class _ArgumentParser(argparse.ArgumentParser):
    def error(self, message: str) -> NoReturn:
        self.print_usage(sys.stderr)
        self.exit(1, f"{self.prog}: {message}\n")


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. On invalid arguments, print the usage and exit with status 1."""
    arguments = _build_parser().parse_args(argv)
    arguments.run(arguments)


def _build_parser() -> _ArgumentParser:
    parser = _ArgumentParser(
        prog="upledger", description="Machine-availability analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    uptime_parser = subparsers.add_parser(
        "total-uptime", help="sum uptime per machine of a numeric-id log"
    )
    _add_text_job_arguments(uptime_parser)
    uptime_parser.set_defaults(run=_run_total_uptime)

    report_parser = subparsers.add_parser(
        "availability-report",
        help="list the regularly available machines of a named log",
    )
    _add_text_job_arguments(report_parser)
    report_parser.add_argument(
        "--min-days", type=int, default=DEFAULT_THRESHOLDS.min_days
    )
    report_parser.add_argument(
        "--min-avg-seconds", type=int, default=DEFAULT_THRESHOLDS.min_avg_seconds
    )
    report_parser.set_defaults(run=_run_availability_report)

    archive_parser = subparsers.add_parser(
        "archive", help="store a text log as a table of lines"
    )
    archive_parser.add_argument("input", help="log file, folder or pattern")
    archive_parser.add_argument("output", help="new folder for the table")
    archive_parser.set_defaults(run=_run_archive)

    subparsers.add_parser("list", help="show the named queries").set_defaults(
        run=_list_queries
    )

    query_parser = subparsers.add_parser(
        "query", help="write a named query's result as Parquet"
    )
    query_parser.add_argument("name", choices=QUERIES, metavar="name")
    query_parser.add_argument("data_dir", help="folder of the input tables")
    query_parser.add_argument("output", help="new folder for the result")
    query_parser.add_argument(
        "--work-dir", help="folder in which to keep stored tables or a model"
    )
    query_parser.set_defaults(run=_run_query)

    stream_parser = subparsers.add_parser(
        "stream", help="keep tables current as files land"
    )
    job_subparsers = stream_parser.add_subparsers(
        required=True, dest="job", metavar="job"
    )
    for name, (_, module) in STREAMS.items():
        job_parser = job_subparsers.add_parser(name, help=inspect.getdoc(module))
        job_parser.add_argument("inbox", help="folder in which files land")
        job_parser.add_argument(
            "store", help="folder of the job's tables and checkpoint"
        )
        if module is landing:
            job_parser.add_argument("data_dir", help="folder that holds the inventory")
        job_parser.add_argument("--files-per-batch", type=int)
        job_parser.add_argument(
            "--once", action="store_true", help="stop when nothing is left to read"
        )
        job_parser.set_defaults(run=_run_stream)
    return parser


def _add_text_job_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("input", help="log file, folder or pattern")
    parser.add_argument("output", help="new folder for the result")
    parser.add_argument(
        "shards", type=int, help="most files to write; 0 exports the intervals"
    )
    parser.add_argument(
        "--quarantine", help="new folder for fatal lines, which else fail the job"
    )


def _run_total_uptime(arguments: argparse.Namespace) -> None:
    log_reports.run_total_uptime(
        cluster_session("total-uptime"),
        arguments.input,
        arguments.output,
        arguments.shards,
        arguments.quarantine,
    )


def _run_availability_report(arguments: argparse.Namespace) -> None:
    log_reports.run_availability_report(
        cluster_session("availability-report"),
        arguments.input,
        arguments.output,
        arguments.shards,
        arguments.quarantine,
        Thresholds(arguments.min_days, arguments.min_avg_seconds),
    )


def _run_archive(arguments: argparse.Namespace) -> None:
    spark = cluster_session("archive")
    with all_or_nothing(spark, arguments.output) as staging_path:
        read_lines_with_offsets(spark, arguments.input).write.parquet(staging_path)


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in QUERIES.items():
        print(f"{name:28}{inspect.getdoc(query).splitlines()[0]}")


def _run_query(arguments: argparse.Namespace) -> None:
    query = QUERIES[arguments.name]
    options = {"work_dir": arguments.work_dir} if arguments.work_dir else {}
    if options and not takes_work_dir(query):
        sys.exit(f"upledger: {arguments.name} keeps nothing in a work folder")
    spark = cluster_session(arguments.name)
    with all_or_nothing(spark, arguments.output) as staging_path:
        query(spark, arguments.data_dir, **options).write.parquet(staging_path)


def _run_stream(arguments: argparse.Namespace) -> None:
    spark = cluster_session(f"stream-{arguments.job}")
    open_stream, module = STREAMS[arguments.job]
    static_inputs = (
        [Tables(spark, arguments.data_dir).machines] if module is landing else []
    )
    stream = open_stream(spark, arguments.inbox, arguments.files_per_batch)
    query = module.start(stream, Store(spark, arguments.store), *static_inputs)
    if arguments.once:
        process_available_and_stop(query)
    else:
        query.awaitTermination()
