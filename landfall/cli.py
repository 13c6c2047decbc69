"""Command-line interface. Commands exit with status 1 on any reported error so schedulers can detect failures."""

import argparse
import inspect
import sys
from collections.abc import Sequence
from datetime import datetime
from decimal import Decimal

from pyspark.sql import SparkSession

from landfall.errors import LandfallError
from landfall.functions.clock import utc_now
from landfall.functions.runs import SUCCEEDED
from landfall.plans.cycle import run_cycle
from landfall.plans.maintenance import archive_table, compact_lake
from landfall.plans.monitoring import supervise_round
from landfall.plans.repair import repair
from landfall.plans.tasks import recover_round
from landfall.plans.upsert import upsert_new_loads, merged_table
from landfall.queries import Query, all_queries
from landfall.session import build_session
from landfall.sources.lake import Feed, Lake
from landfall.sources.raw_table import RawTable
from landfall.sources.storage import Folder, checkpoint_root, store
from landfall.streaming.ingest import LOAD_INTERVAL, start_ingest


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    arguments = _build_parser().parse_args(argv)
    try:
        errors = arguments.command(arguments) or []
    except LandfallError as error:
        errors = [str(error)]
    for message in errors:
        print(f"error: {message}", file=sys.stderr)
    return 1 if errors else 0


def _run_cycle(arguments: argparse.Namespace) -> list[str]:
    """Onboard, load, monitor, audit and publish a feed."""
    report = run_cycle(*_resolve_lake_and_feed(arguments))
    print(f"new tables: {', '.join(report.created_tables) or 'none'}")
    print(f"load: {report.load_verdict.status}")
    print(f"audit: {report.audit_result.status}")
    return [f"{error.job}: {error.message}" for error in report.errors.collect()]


def _run_recovery(arguments: argparse.Namespace) -> list[str]:
    """Complete a feed's load round after a crash."""
    lake, feed = _resolve_lake_and_feed(arguments)
    recover_round(lake, feed)
    load_result = supervise_round(lake, feed, utc_now())
    return [] if load_result.status == SUCCEEDED else [f"load: {load_result.status}"]


def _run_repair(arguments: argparse.Namespace) -> None:
    """Reconcile a raw table with its source files and print the file count for each repair action."""
    lake, feed = _resolve_lake_and_feed(arguments)
    landing_dir = Folder(lake.spark, feed.landing_root) / arguments.folder
    actions_df = repair(_get_onboarded_table(lake, feed, arguments.folder), landing_dir)
    for action, n_files in sorted(actions_df.groupBy("action").count().collect()):
        print(f"{action}: {n_files}")


def _run_archive(arguments: argparse.Namespace) -> None:
    """Archive a raw table's old, superseded change records."""
    archive_table(
        _get_onboarded_table(*_resolve_lake_and_feed(arguments), arguments.table),
        arguments.before,
    )


def _run_ingest(arguments: argparse.Namespace) -> None:
    """Stream an onboarded table's files into its raw table."""
    lake, feed = _resolve_lake_and_feed(arguments)
    table = _get_onboarded_table(lake, feed, arguments.folder)
    landing_dir = Folder(lake.spark, feed.landing_root) / arguments.folder
    start_ingest(
        table, landing_dir, LOAD_INTERVAL if arguments.follow else None
    ).awaitTermination()


def _merge(arguments: argparse.Namespace) -> None:
    """Upsert a raw table's new loads into a materialized merged table."""
    lake, feed = _resolve_lake_and_feed(arguments)
    upsert_new_loads(
        merged_table(Folder(lake.spark, arguments.output)),
        _get_onboarded_table(lake, feed, arguments.table),
    )


def _run_compaction(arguments: argparse.Namespace) -> None:
    """Compact a feed's raw tables and logs, and print the obsolete folders."""
    for path in compact_lake(*_resolve_lake_and_feed(arguments)):
        print(path)


def _run_query(arguments: argparse.Namespace) -> None:
    """Run a built-in query against an exported landing zone."""
    query = all_queries()[arguments.name]
    time_args = dict(arguments.time)
    if unknown_params := time_args.keys() - _get_time_parameters(query):
        raise LandfallError(
            f"{arguments.name} has no time parameter {', '.join(sorted(unknown_params))}"
        )
    spark = _get_spark_session()
    result_df = query(spark, arguments.data, **time_args)
    if arguments.output:
        store(result_df, Folder(spark, arguments.output))
    else:
        result_df.show()


def _list_queries(_arguments: argparse.Namespace) -> None:
    """List the built-in queries and their time parameters."""
    for name, query in sorted(all_queries().items()):
        time_params = ", ".join(_get_time_parameters(query))
        print(f"{name}({time_params}): {inspect.getdoc(query).splitlines()[0]}")


def _get_time_parameters(query: Query) -> list[str]:
    return [
        name
        for name, parameter in inspect.signature(query).parameters.items()
        if parameter.annotation is datetime
    ]


def _get_spark_session() -> SparkSession:
    """Get or create a Spark session, failing fast on a cluster with no shared checkpoint directory.

    Without this check, the error would only surface on the first large input.
    """
    spark = SparkSession.getActiveSession() or build_session()
    checkpoint_root(spark)
    return spark


def _resolve_lake_and_feed(arguments: argparse.Namespace) -> tuple[Lake, Feed]:
    feed = Feed(
        arguments.landing,
        arguments.database,
        arguments.raw_schema,
        arguments.merged_schema,
        arguments.feed_id,
        arguments.table_prefix,
        arguments.threshold,
    )
    return Lake(Folder(_get_spark_session(), arguments.lake)), feed


def _get_onboarded_table(lake: Lake, feed: Feed, name: str) -> RawTable:
    table = lake.raw_table(feed, name)
    if not table.exists():
        raise LandfallError(f"{name} has no raw table yet; run a cycle to onboard it")
    return table


def _parse_time_argument(text: str) -> tuple[str, datetime]:
    name, _, timestamp = text.partition("=")
    return name, datetime.fromisoformat(timestamp)


def _build_parser() -> argparse.ArgumentParser:
    feed_parser = argparse.ArgumentParser(add_help=False)
    feed_parser.add_argument(
        "--lake", required=True, help="root folder of everything that the jobs store"
    )
    feed_parser.add_argument(
        "--landing",
        required=True,
        help="folder with manifest.json and the change files",
    )
    feed_parser.add_argument("--database", required=True, help="such as PRD_MAIN_LAKE")
    feed_parser.add_argument("--raw-schema", required=True, help="such as SRC_PC_RAW")
    feed_parser.add_argument(
        "--merged-schema", required=True, help="such as SRC_PC_MERGED"
    )
    feed_parser.add_argument(
        "--feed-id", type=int, required=True, help="tells the lake's feeds apart"
    )
    feed_parser.add_argument(
        "--table-prefix", default="ALL", help="onboard only the tables with this prefix"
    )
    feed_parser.add_argument(
        "--threshold",
        type=Decimal,
        help="percent of missing rows that the audit accepts",
    )

    parser = argparse.ArgumentParser(prog="landfall", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=handler.__doc__, parents=parents)
        subparser.set_defaults(command=handler)
        return subparser

    add_command("cycle", _run_cycle, feed_parser)
    add_command("recover", _run_recovery, feed_parser)
    add_command("repair", _run_repair, feed_parser).add_argument(
        "folder", help="the table's folder in the landing zone"
    )
    archive_parser = add_command("archive", _run_archive, feed_parser)
    archive_parser.add_argument("table", help="the raw table's name")
    archive_parser.add_argument(
        "--before", type=datetime.fromisoformat, required=True, metavar="UTC"
    )
    ingest_parser = add_command("ingest", _run_ingest, feed_parser)
    ingest_parser.add_argument("folder", help="the table's folder in the landing zone")
    ingest_parser.add_argument(
        "--follow", action="store_true", help=f"keep loading every {LOAD_INTERVAL}"
    )
    merge_parser = add_command("merge", _merge, feed_parser)
    merge_parser.add_argument("table", help="the raw table's name")
    merge_parser.add_argument(
        "--output", required=True, help="the merged table's folder"
    )
    add_command("compact", _run_compaction, feed_parser)
    query_parser = add_command("query", _run_query)
    query_parser.add_argument("name", choices=sorted(all_queries()), metavar="name")
    query_parser.add_argument(
        "--data", required=True, help="folder that holds the exported tables"
    )
    query_parser.add_argument(
        "--output",
        help="new folder for the result; without it the first rows are shown",
    )
    query_parser.add_argument(
        "--time",
        type=_parse_time_argument,
        action="append",
        default=[],
        metavar="NAME=UTC",
        help="one of the query's time parameters, such as as_of=2025-03-15T06:00",
    )
    add_command("queries", _list_queries)
    return parser
