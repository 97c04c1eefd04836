"""Command-line interface with one subcommand per scheduled job. Locations are paths or URIs accessible to Spark."""

from __future__ import annotations

import argparse
import inspect
import os
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderloom.catalog import all_queries
from orderloom.plans.full_load import full_load
from orderloom.plans.incremental import (
    LOAD_RULES,
    IncrementalZone,
    incremental_load,
    seed_from_raw_zone,
)
from orderloom.plans.mapped_load import mapped_load
from orderloom.plans.migration import export_database, export_tables, load_database
from orderloom.quality.batch_checks import quarantine
from orderloom.quality.profiling import catalog_zone
from orderloom.reports import feed, publishing
from orderloom.reports.publishing import ShopSettings
from orderloom.reports.refresh import refresh_dashboard
from orderloom.schema import ORDER_ITEMS, RAW_TABLES, Table
from orderloom.session import build_session
from orderloom.sources.batches import DatedFiles, land_records
from orderloom.sources.database import Database
from orderloom.sources.tables import SourceTables
from orderloom.sources.zones import ParquetZone, Zone, run_sql
from orderloom.streaming.jobs import ingest_lines

PASSWORD_ENV_VAR = "ORDERLOOM_DATABASE_PASSWORD"

_PUBLISHERS = {
    "full": publishing.publish_reports,
    "incremental": publishing.publish_incremental_reports,
    "mapped": publishing.publish_analysis_reports,
}


def _get_database(spark: SparkSession, args: argparse.Namespace) -> Database:
    return Database(
        spark, args.url, args.user, os.environ.get(PASSWORD_ENV_VAR), args.connections
    )


def _zone(spark: SparkSession, args: argparse.Namespace) -> Zone:
    return (IncrementalZone if args.zone == "incremental" else ParquetZone)(
        spark, args.processed
    )


def _get_single_line_tables(args: argparse.Namespace) -> list[Table]:
    return [table for table in RAW_TABLES if table.name in args.single_line]


def _shop_settings(args: argparse.Namespace) -> ShopSettings:
    return ShopSettings(args.min_city_orders, args.first_month, args.by_leader)


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=60)


def _migrate(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load CSV files with headers into the source database. Exits with status 1 if a table is rejected."""
    results = load_database(_get_database(spark, args), args.files)
    print(*results, sep="\n")
    return int(any(result.status == "rejected" for result in results))


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the source database to the raw zone."""
    export_database(_get_database(spark, args), args.raw)


def _land(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export a folder's Parquet source tables to the raw zone, and its batch records to the dated raw zone."""
    source = SourceTables(spark, args.tables)
    export_tables(source, args.raw)
    land_records(source.batch_records, args.dated)


def _full_load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the processed zone from the raw zone, mapping columns by position."""
    full_load(
        spark, args.raw, args.processed, single_line=_get_single_line_tables(args)
    )


def _mapped_load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the processed zone from the raw zone, mapping columns by header name."""
    mapped_load(
        spark, args.raw, args.processed, single_line=_get_single_line_tables(args)
    )


def _screen(spark: SparkSession, args: argparse.Namespace) -> None:
    """Split a folder's batch records into accepted and quarantined rows, and show counts by reason."""
    quarantine(SourceTables(spark, args.tables).batch_records, args.screened).groupBy(
        "reason"
    ).count().show()


def _seed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Initialize the incremental zone with historical data from the raw zone."""
    seed_from_raw_zone(spark, args.raw, args.processed)


def _incremental_load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load dated folders into the incremental zone. Safe to rerun after a failure."""
    options = {
        "null_safe": not args.plain_match,
        "single_line": _get_single_line_tables(args),
    }
    print(
        *incremental_load(spark, args.dated, args.processed, args.dates, **options),
        sep="\n",
    )


def _stream_lines(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest and deduplicate order lines from the dated files, resuming from the last checkpoint."""
    files = DatedFiles(spark, args.dated, _get_single_line_tables(args))
    ingest_lines(files.stream(ORDER_ITEMS), args.target).start(
        args.every
    ).awaitTermination()


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact small files in the incremental zone's monthly partitions, and list folders eligible for cleanup."""
    for target in map(IncrementalZone(spark, args.processed).target, LOAD_RULES):
        if target.dated_by:
            target.compact()
        for folder in target.superseded_folders():
            print(folder)


def _catalog(spark: SparkSession, args: argparse.Namespace) -> None:
    """Profile every column of a zone's Parquet folders and save the results to a SQL table."""
    _write_or_show(catalog_zone(spark, args.processed, args.table), args)


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish a zone's five CSV reports, and optionally the dashboard's JSON documents."""
    report_names = _PUBLISHERS[args.zone](
        spark, args.processed, args.presentation, _shop_settings(args)
    )
    if args.feed:
        feed.publish_feed(spark, args.presentation, args.feed, report_names)
        feed.publish_kpis(_zone(spark, args).read, args.feed)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load one dated folder, and republish the dashboard's reports and JSON documents."""
    refresh_dashboard(
        spark,
        args.date,
        args.dated,
        args.processed,
        args.presentation,
        args.feed,
        _shop_settings(args),
    )


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a SQL statement against a zone's seven tables."""
    _write_or_show(run_sql(_zone(spark, args), args.statement), args)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a built-in query on a folder of Parquet source tables."""
    _write_or_show(all_queries()[args.name](spark, args.tables), args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="orderloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *positional_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        for argument in positional_args:
            subparser.add_argument(argument)
        return subparser

    for database_parser in (
        add_command("migrate", _migrate, "files"),
        add_command("export", _export, "raw"),
    ):
        database_parser.add_argument("--url", required=True, help="JDBC address")
        database_parser.add_argument(
            "--user", help=f"its password is read from ${PASSWORD_ENV_VAR}"
        )
        database_parser.add_argument(
            "--connections", type=int, default=Database.connections, help="per table"
        )
    add_command("land", _land, "tables", "raw", "dated")
    full_parser = add_command("full-load", _full_load, "raw", "processed")
    mapped_parser = add_command("mapped-load", _mapped_load, "raw", "processed")
    add_command("screen", _screen, "tables", "screened")

    add_command("seed", _seed, "raw", "processed")
    incremental_parser = add_command(
        "incremental-load", _incremental_load, "dated", "processed"
    )
    incremental_parser.add_argument("dates", nargs="+", type=date.fromisoformat)
    incremental_parser.add_argument(
        "--plain-match",
        action="store_true",
        help="null matches nothing, so such rows always append",
    )
    add_command("compact", _compact, "processed")
    stream_parser = add_command("stream-lines", _stream_lines, "dated", "target")
    stream_parser.add_argument(
        "--every",
        help="keep running and look for files at this interval, such as '1 minute'",
    )
    for ingest_parser in (
        full_parser,
        mapped_parser,
        incremental_parser,
        stream_parser,
    ):
        ingest_parser.add_argument(
            "--single-line",
            nargs="+",
            default=(),
            choices=[table.name for table in RAW_TABLES],
            metavar="table",
            help="tables in whose files no record spans lines, so that many tasks can share one file",
        )

    sql_parser = add_command("sql", _sql, "processed", "statement")
    publish_parser = add_command("publish", _publish, "processed", "presentation")
    publish_parser.add_argument("--feed", help="folder for the JSON documents")
    for zone_parser in (publish_parser, sql_parser):
        zone_parser.add_argument(
            "--zone",
            choices=_PUBLISHERS,
            default="full",
            help="the kind of load that filled it",
        )
    refresh_parser = add_command(
        "refresh", _refresh, "dated", "processed", "presentation", "feed"
    )
    refresh_parser.add_argument("date", type=date.fromisoformat)
    for report_parser in (publish_parser, refresh_parser):
        report_parser.add_argument(
            "--min-city-orders", type=int, default=ShopSettings.min_city_orders
        )
        report_parser.add_argument(
            "--first-month",
            default=ShopSettings.first_month,
            help="of the monthly report",
        )
        report_parser.add_argument(
            "--by-leader",
            action="store_true",
            help="name monthly columns after the top categories",
        )
    catalog_parser = add_command("catalog", _catalog, "processed")
    catalog_parser.add_argument(
        "--table",
        default="processed_catalog",
        help="the SQL table to create or replace",
    )

    query_parser = add_command("query", _query)
    query_parser.add_argument("name", choices=all_queries(), metavar="name")
    query_parser.add_argument("tables")
    query_parser.epilog = "\n".join(
        f"{name:34}{inspect.getdoc(query)}" for name, query in all_queries().items()
    )
    for output_parser in (sql_parser, catalog_parser, query_parser):
        output_parser.add_argument(
            "--output",
            help="a new folder for the whole result as Parquet, instead of a preview",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    return args.run(build_session(), args) or 0
