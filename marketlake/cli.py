"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from marketlake import registry
from marketlake.audits import files, zones
from marketlake.operators.cleaning import ColumnCollisionError, MissingKeyColumnError
from marketlake.plans import (
    dashboard,
    database,
    incremental,
    ingest,
    lake,
    refined,
    trusted,
)
from marketlake.plans.colocated import colocate_orders
from marketlake.plans.compaction import TARGET_FILE_BYTES, compact_table
from marketlake.plans.delivered import ingest_deliveries
from marketlake.plans.order_loads import load_order_updates
from marketlake.plans.run import Run
from marketlake.plans.sql_reports import run_sql_file
from marketlake.session import build_session, settings, get_shuffle_settings
from marketlake.sources import storage
from marketlake.sources.catalog import describe_tables, read_tables
from marketlake.sources.csv_tables import scan_large_file
from marketlake.sources.deliveries import scan_folder
from marketlake.sources.geojson import describe_features, read_features
from marketlake.sources.jdbc import DEFAULT_CONNECTIONS, Database
from marketlake.sources.large_csv import UnclosedQuoteError
from marketlake.sources.listing import list_files
from marketlake.sources.parquet import write_table
from marketlake.sources.stored_table import IncompleteTableError
from marketlake.specs import SPECS
from marketlake.streaming.feeds import read_file_stream
from marketlake.streaming.sinks import Sink
from marketlake.tables import Marketplace, Source, read_trusted_zone

log = logging.getLogger("marketlake")

Handler = Callable[[SparkSession, argparse.Namespace], DataFrame]

# Errors caused by invalid input, logged as a single line without a traceback.
INPUT_ERRORS = (
    ColumnCollisionError,
    FileNotFoundError,
    MissingKeyColumnError,
    UnclosedQuoteError,
    IncompleteTableError,
    zones.EmptyZonesError,
)

PATH_ARGUMENTS = {
    "source": "folder with one Parquet or CSV export per table",
    "lake": "root of the lake",
    "raw": "root of the raw layer",
    "trusted": "root of the trusted layer",
    "refined": "root of the refined layer",
    "deliveries": "folder of delivered CSV files, with one subfolder per table",
    "folder": "any folder",
    "orders": "trusted orders table",
    "table": "folder of one trusted table",
    "csv": "one CSV file",
    "catalog": "catalog database in which the trusted tables are registered",
    "rejects": "folder to replace with the list of rejected files",
    "geojson": "GeoJSON file, or a folder of them",
}


def _resolve_source(spark: SparkSession, args: argparse.Namespace) -> Source:
    if args.trusted:
        return read_trusted_zone(spark, args.trusted)
    if args.deliveries:
        return files.read_csv_source(spark, args.deliveries)
    if args.catalog:
        return read_tables(spark, args.catalog, SPECS)
    if args.source:
        return args.source
    raise SystemExit("This job needs --source, --trusted, --catalog or --deliveries")


def _get_input_bytes(spark: SparkSession, args: argparse.Namespace) -> int:
    paths = filter(
        None, (vars(args).get(name) for name in ("source", "trusted", "orders"))
    )
    return sum(
        storage.get_data_size_bytes(spark, path)
        for path in paths
        if storage.exists(spark, path)
    )


def _build_database(spark: SparkSession, args: argparse.Namespace) -> Database | None:
    if not args.url:
        return None
    properties = (
        json.loads(storage.read_text(spark, args.properties)) if args.properties else {}
    )
    return Database(args.url, properties, args.connections)


def _parse_parameter(text: str) -> tuple[str, Any]:
    """Parse `name=value`, decoding the value as JSON and falling back to a plain string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected name=value, not {text!r}")
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def _handle_run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    run = Run(args.run_id) if args.run_id else Run()
    log.info("To resume this run after a stop, give --run-id %s", run.id)
    layout = {"orders_by_month": args.orders_by_month, "database": args.database}
    return lake.run_lake(spark, args.source, lake_root=args.lake, run=run, **layout)


def _handle_clean(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    layout = {"orders_by_month": args.orders_by_month, "database": args.database}
    return trusted.build_trusted(
        spark, args.raw, args.trusted, skip_missing=args.skip_missing, **layout
    )


def _handle_verify(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    listing = args.source or zones.list_lake_layer(spark, args.lake, "raw")
    return zones.require_raw_zones(spark, listing)


def _handle_scan(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    table_path = storage.join_path(args.deliveries, args.table)
    return scan_folder(spark, table_path, SPECS[args.table].schema, args.rejects)


def _catalog(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    tables = trusted.register_trusted(spark, args.trusted, args.database)
    return describe_tables(spark, args.database, tables)


def _handle_report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    report = registry.reports()[args.name]
    params = list(inspect.signature(report).parameters)[2:]
    if unknown := [name for name, _ in args.set if name not in params]:
        raise SystemExit(
            f"{args.name} has no parameter {unknown[0]}; it has: {', '.join(params)}"
        )
    return report(spark, _resolve_source(spark, args), **dict(args.set))


def _handle_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    stream = registry.STREAMS[args.name]
    input_streams = [
        read_file_stream(
            spark,
            storage.join_path(args.inbox, spec.name),
            spec,
            file_format=args.format,
        )
        for spec in stream.feeds
    ]
    static_sources = [_resolve_source(spark, args)] if stream.needs_source else []
    sink = Sink(args.table, args.checkpoint, args.interval, args.state_partitions)
    stream.start(*input_streams, *static_sources, sink).awaitTermination()
    return stream.read(spark, sink.path)


class _CommandRegistry:
    """Registers subcommands that display their result or write it to `--output`."""

    def __init__(self, parser: argparse.ArgumentParser):
        self._commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        self, name: str, summary: str, handler: Handler, *path_args: str
    ) -> argparse.ArgumentParser:
        command = self._commands.add_parser(name, help=summary, description=summary)
        for path_arg in path_args:
            command.add_argument(
                f"--{path_arg}", required=True, help=PATH_ARGUMENTS[path_arg]
            )
        command.add_argument(
            "--output", help="replace this folder with the result, as Parquet"
        )
        command.add_argument(
            "--rows", type=int, default=100, help="rows to show without --output"
        )
        command.set_defaults(handler=handler)
        return command

    def add_with_source(
        self, name: str, summary: str, handler: Handler
    ) -> argparse.ArgumentParser:
        command = self.add(name, summary, handler)
        source_group = command.add_mutually_exclusive_group()
        for path_arg in ("source", "trusted", "catalog", "deliveries"):
            source_group.add_argument(f"--{path_arg}", help=PATH_ARGUMENTS[path_arg])
        return command


def _add_stage_commands(commands: _CommandRegistry) -> None:
    run = commands.add(
        "run", "land, check, clean and publish", _handle_run, "source", "lake"
    )
    run.add_argument(
        "--run-id", help="attempts with the same id keep each other's finished tables"
    )
    commands.add(
        "ingest",
        "land every source in its raw zone",
        lambda spark, args: ingest.zone_ingest(spark, args.source, lake_root=args.lake),
        "source",
        "lake",
    )
    verify = commands.add(
        "verify", "exit with status 1 unless every raw zone holds data", _handle_verify
    )
    source_group = verify.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--lake", help=PATH_ARGUMENTS["lake"])
    source_group.add_argument(
        "--source", help="folder with the inventory lake_objects of many lakes"
    )
    clean = commands.add(
        "clean", "turn raw CSV into trusted Parquet", _handle_clean, "raw", "trusted"
    )
    clean.add_argument(
        "--skip-missing", action="store_true", help="go on if a table is missing"
    )
    for command in (run, clean):
        command.add_argument(
            "--orders-by-month",
            action="store_true",
            help="give orders a folder per month",
        )
    catalog = commands.add(
        "catalog", "register the trusted tables by name", _catalog, "trusted"
    )
    colocate = commands.add(
        "colocate",
        "register the trusted tables, with those about orders bucketed by order",
        lambda spark, args: colocate_orders(
            spark, args.trusted, args.database, args.buckets, args.bucketed
        ),
        "trusted",
    )
    colocate.add_argument(
        "--bucketed", help="root for the bucketed copies of the order tables"
    )
    colocate.add_argument("--buckets", type=int, required=True)
    for command in (run, clean, catalog, colocate):
        required = command in (catalog, colocate)
        command.add_argument(
            "--database", required=required, help="catalog database to fill"
        )
    commands.add(
        "publish",
        "write the five refined tables",
        lambda spark, args: refined.build_refined(spark, args.trusted, args.refined),
        "trusted",
        "refined",
    )


def _add_dashboard_commands(commands: _CommandRegistry) -> None:
    commands.add(
        "dashboard",
        "the rows that the dashboard shows",
        lambda spark, args: dashboard.dashboard_feed(spark, args.refined),
        "refined",
    )
    commands.add(
        "trend",
        "monthly orders of the five leading categories",
        lambda spark, args: dashboard.trend_chart(spark, args.refined),
        "refined",
    )
    commands.add(
        "freshness",
        "when the refined layer last changed",
        lambda spark, args: zones.zone_freshness(
            spark, zones.list_lake_layer(spark, args.lake, "refined")
        ),
        "lake",
    )


def _add_source_commands(commands: _CommandRegistry) -> None:
    load = commands.add(
        "load-database",
        "replace the four operational tables in a database",
        lambda spark, args: database.load_source_database(
            spark, args.source, database=_build_database(spark, args)
        ),
        "source",
    )
    extract = commands.add(
        "extract-database",
        "land the four operational tables from a database",
        lambda spark, args: database.extract_source_database(
            spark, _build_database(spark, args), args.raw, readers=args.connections
        ),
        "raw",
    )
    for command in (load, extract):
        command.add_argument("--url", required=command is extract, help="JDBC URL")
        command.add_argument(
            "--properties", help="JSON file with user, password and the like"
        )
        command.add_argument("--connections", type=int, default=DEFAULT_CONNECTIONS)
    commands.add(
        "list",
        "every file under a folder",
        lambda spark, args: list_files(spark, args.folder),
        "folder",
    )
    commands.add(
        "deliveries",
        "which tables were delivered, with their files and records",
        lambda spark, args: files.expected_tables_status(spark, args.deliveries),
        "deliveries",
    )
    scan = commands.add(
        "scan",
        "read a table's delivered files, each by its header",
        _handle_scan,
        "deliveries",
        "rejects",
    )
    scan.add_argument("table", choices=SPECS, metavar="table", help="%(choices)s")
    commands.add(
        "boundaries",
        "one row per feature of the state boundaries",
        lambda spark, args: describe_features(read_features(spark, args.geojson)),
        "geojson",
    )
    commands.add(
        "ingest-deliveries",
        "take delivered CSV files to trusted tables, quarantining what does not fit",
        lambda spark, args: ingest_deliveries(spark, args.deliveries, args.lake),
        "deliveries",
        "lake",
    )
    scan_large = commands.add(
        "scan-large",
        "read one large CSV file with many tasks",
        lambda spark, args: scan_large_file(spark, args.csv, args.task_bytes),
        "csv",
    )
    scan_large.add_argument("--task-bytes", type=int, default=TARGET_FILE_BYTES)


def _add_maintenance_commands(commands: _CommandRegistry) -> None:
    compact = commands.add(
        "compact",
        "fold a table's pending changes in and merge its small files",
        lambda spark, args: compact_table(spark, args.table, args.target_bytes),
        "table",
    )
    compact.add_argument("--target-bytes", type=int, default=TARGET_FILE_BYTES)
    commands.add(
        "load-updates",
        "carry the source's order updates through to the refined tables",
        lambda spark, args: load_order_updates(
            spark, args.lake, Marketplace(spark, args.source).raw("order_updates")
        ),
        "source",
        "lake",
    )
    commands.add(
        "merge-updates",
        "merge the source's order updates into the trusted orders",
        lambda spark, args: incremental.merge_order_updates(
            spark, args.orders, Marketplace(spark, args.source).raw("order_updates")
        ),
        "source",
        "orders",
    )


def _add_analysis_commands(commands: _CommandRegistry) -> None:
    report = commands.add_with_source(
        "report", "run a report, audit or model by name", _handle_report
    )
    report.add_argument(
        "name", choices=registry.reports(), metavar="name", help="%(choices)s"
    )
    report.add_argument(
        "--set",
        type=_parse_parameter,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    )

    sql = commands.add_with_source(
        "sql",
        "run a SQL file against the trusted tables",
        lambda spark, args: run_sql_file(
            spark, _resolve_source(spark, args), args.file
        ),
    )
    sql.add_argument("file")

    stream = commands.add_with_source(
        "stream", "keep a table current as files arrive", _handle_stream
    )
    stream.add_argument(
        "name", choices=registry.STREAMS, metavar="name", help="%(choices)s"
    )
    stream.add_argument(
        "--inbox", required=True, help="folder with one subfolder per table"
    )
    stream.add_argument("--format", choices=("csv", "parquet"), default="csv")
    stream.add_argument(
        "--table", required=True, help="folder of the table to maintain"
    )
    stream.add_argument(
        "--checkpoint", required=True, help="shared folder for progress and state"
    )
    stream.add_argument(
        "--interval", help="such as '5 minutes'; without it, catch up and end"
    )
    stream.add_argument("--state-partitions", type=int)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="marketlake", description="Run a marketplace data lake."
    )
    parser.add_argument(
        "--master", help="such as local[8]; leave it out under spark-submit"
    )
    commands = _CommandRegistry(parser)
    for add_commands in (
        _add_stage_commands,
        _add_dashboard_commands,
        _add_source_commands,
        _add_maintenance_commands,
        _add_analysis_commands,
    ):
        add_commands(commands)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status, creating a session if `spark` is not given."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    spark = spark or build_session(args.master)
    try:
        with settings(
            spark, get_shuffle_settings(spark, _get_input_bytes(spark, args))
        ):
            result_df = args.handler(spark, args)
            if args.output:
                write_table(result_df, args.output)
            else:
                result_df.show(args.rows, truncate=False)
    except INPUT_ERRORS as exc:
        log.error("%s", exc)
        return 1
    return 0
