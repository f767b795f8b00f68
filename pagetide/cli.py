"""Command-line interface with subcommands to run jobs, run queries and locate tables."""

import inspect
import logging
from argparse import ArgumentParser, BooleanOptionalAction
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pagetide.functions.periods import DayRange
from pagetide.jobs import collector, ingest, report
from pagetide.jobs.date_range import publish_range_top_pages
from pagetide.jobs.incremental import merge_new_files
from pagetide.jobs.resends import apply_resent_files
from pagetide.jobs.restatement import backfill_daily_lists
from pagetide.jobs.retention import apply_retention
from pagetide.jobs.top_pages import publish_top_pages
from pagetide.plans.catalog import Query, named_queries
from pagetide.plans.inputs import DataFolder
from pagetide.runtime import get_session
from pagetide.sources.access_log import read_access_log, stream_access_log
from pagetide.sources.count_files import stream_count_files
from pagetide.sources.deliveries import FolderArchive
from pagetide.sources.store import TableStore
from pagetide.streaming import bursts, counts, hot_pages, requests, runner


def _run_file_job(
    job: Callable, spark: SparkSession, source: str, output: str, **options
) -> None:
    job(spark, source, output, **options)


def _run_site_dump_job(
    job: Callable, spark: SparkSession, dump: list[list[str]], **options
) -> None:
    _run_file_job(
        job, spark, dumps={location: code for code, location in dump}, **options
    )


def _run_log_job(
    job: Callable, spark: SparkSession, source: str, output: str, **options
) -> None:
    job(read_access_log(spark, source), output, **options)


def _run_archive_job(
    job: Callable, spark: SparkSession, source: str, output: str, **options
) -> None:
    job(FolderArchive(spark, source), TableStore(spark, output), **options)


def _run_stream_job(
    read: Callable,
    update: Callable,
    spark: SparkSession,
    source: str,
    output: str,
    interval: str | None,
    files_per_batch: int | None,
    **options,
) -> None:
    stream = read(spark, source, files_per_batch)
    if update is hot_pages.hot_windows:
        stream = update(stream, **options)
        update = hot_pages.update_hot_pages
        options = {}
    store = TableStore(spark, output)
    runner.start(stream, partial(update, **options), store, interval).awaitTermination()


_run_count_stream_job = partial(_run_stream_job, stream_count_files)
_run_log_stream_job = partial(_run_stream_job, stream_access_log)

_JOBS = {
    "top-pages": (_run_file_job, publish_top_pages),
    "range-top-pages": (_run_file_job, publish_range_top_pages),
    "report": (_run_file_job, report.publish_reports),
    "ingest": (_run_file_job, ingest.ingest_count_files),
    "load-dump": (_run_file_job, ingest.ingest_page_dump),
    "load-site-dumps": (_run_site_dump_job, ingest.ingest_site_dumps),
    "collect": (_run_log_job, collector.collect_snapshots),
    "log-top-pages": (_run_log_job, collector.publish_log_top_pages),
    "merge": (_run_archive_job, merge_new_files),
    "retain": (_run_archive_job, apply_retention),
    "apply-resends": (_run_archive_job, apply_resent_files),
    "backfill": (_run_archive_job, backfill_daily_lists),
    "stream-hourly-views": (_run_count_stream_job, counts.update_hourly_views),
    "stream-top-pages": (_run_count_stream_job, counts.update_top_pages),
    "stream-spike-alerts": (_run_count_stream_job, counts.update_spike_alerts),
    "stream-snapshots": (_run_log_stream_job, requests.update_snapshots),
    "stream-unique-requests": (_run_log_stream_job, requests.update_unique_requests),
    "stream-lateness": (_run_log_stream_job, requests.update_lateness),
    "stream-dump-matches": (_run_log_stream_job, requests.update_dump_matches),
    "stream-bursts": (_run_log_stream_job, bursts.update_bursts),
    "stream-hot-pages": (_run_log_stream_job, hot_pages.hot_windows),
}


def _read_ingested_pages(folder: str) -> DataFrame:
    snapshot = TableStore(get_session(), folder).snapshot()
    if not snapshot.locations(ingest.PAGES.name):
        raise SystemExit(f"{folder} holds no loaded page dump")
    return requests.materialize_page_lookup(snapshot.read(ingest.PAGES))


def _run_query(
    named: Query, spark: SparkSession, source: str, output: str | None, **options
):
    days = DayRange.parse(options.pop("first_day"), options.pop("last_day"))
    result = named(spark, DataFolder(source, days, options.pop("counts")), **options)
    if output:
        result.write.parquet(output)
    else:
        result.show()


def _list_table_paths(spark: SparkSession, output: str, table: str) -> None:
    """List the Parquet folders of a published table."""
    snapshot = TableStore(spark, output).snapshot()
    if table not in snapshot.folders:
        raise SystemExit(
            f"{output} has no table {table}, only {sorted(snapshot.folders)}"
        )
    print(*snapshot.locations(table), sep="\n")


def _list_superseded_paths(spark: SparkSession, output: str) -> None:
    """List output folders that no published table references and that can be deleted."""
    for folder in TableStore(spark, output).superseded():
        print(folder)


def _add_command(
    subparsers, name: str, function: Callable, handler: Callable
) -> ArgumentParser:
    """Add a subcommand with an option for each parameter with a bool, int, str or None default."""
    docstring = inspect.getdoc(function)
    command = subparsers.add_parser(
        name, help=docstring.splitlines()[0], description=docstring
    )
    command.set_defaults(run=handler)
    for parameter in inspect.signature(function).parameters.values():
        flag = f"--{parameter.name.replace('_', '-')}"
        default = parameter.default
        common_kwargs = {"default": default, "help": "default: %(default)s"}
        if isinstance(default, bool):
            command.add_argument(flag, action=BooleanOptionalAction, **common_kwargs)
        elif default is None or isinstance(default, (int, str)):
            command.add_argument(
                flag, type=int if isinstance(default, int) else str, **common_kwargs
            )
    return command


def _parser() -> ArgumentParser:
    parser = ArgumentParser(
        "pagetide", description="Page-view analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, job) in _JOBS.items():
        command = _add_command(subparsers, name, job, partial(handler, job))
        command.add_argument("source", help="the input folder")
        command.add_argument("output", help="the output folder")
        if handler in (_run_count_stream_job, _run_log_stream_job):
            command.add_argument(
                "--interval", help="keep running, with a batch every '1 minute'"
            )
            command.add_argument(
                "--files-per-batch", type=int, help="the most files in one batch"
            )
        if job is ingest.ingest_site_dumps:
            dump_kwargs = {
                "nargs": 2,
                "metavar": ("CODE", "LOCATION"),
                "help": "one site's dump",
            }
            command.add_argument(
                "--dump", action="append", required=True, **dump_kwargs
            )
        if job is requests.update_dump_matches:
            help_text = "the output folder of load-dump"
            command.add_argument(
                "--pages", type=_read_ingested_pages, required=True, help=help_text
            )

    help_text = "Run a named query over Parquet tables, count files, or the output of ingest or merge."
    queries = subparsers.add_parser("query", help=help_text).add_subparsers(
        required=True, metavar="name"
    )
    for name, query in named_queries().items():
        command = _add_command(queries, name, query, partial(_run_query, query))
        command.add_argument("source", help="the folder of the input")
        command.add_argument("--counts", help="another folder to take the counts from")
        command.add_argument(
            "--first-day", help="count from this day on, like 2025-01-03"
        )
        command.add_argument("--last-day", help="count up to and including this day")
        command.add_argument(
            "output", nargs="?", help="a new Parquet folder; else show some rows"
        )

    locate = _add_command(subparsers, "locate", _list_table_paths, _list_table_paths)
    locate.add_argument("output", help="the output folder of a job")
    locate.add_argument("table")
    superseded = _add_command(
        subparsers, "superseded", _list_superseded_paths, _list_superseded_paths
    )
    superseded.add_argument("output", help="the output folder of a job")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (default: `sys.argv[1:]`) and run the selected command."""
    options = vars(_parser().parse_args(argv))
    logging.basicConfig()
    logging.getLogger("pagetide").setLevel(logging.INFO)
    handler = options.pop("run")
    handler(get_session(), **options)
