"""Load and maintain a clickstream warehouse. Every command is safe to rerun after a failure."""

import importlib
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from shoptrail.functions.times import days_between
from shoptrail.plans.backfill import run_backfill, run_staged_backfill
from shoptrail.plans.corrections import find_missed_days, reload_days
from shoptrail.plans.csv_load import import_csv_warehouse, load_staged_csv
from shoptrail.plans.daily import run_daily_load
from shoptrail.schemas import OBJECT_LISTING
from shoptrail.session import build_session, scratch_scope
from shoptrail.sources.csv_dataset import read_csv, write_csv
from shoptrail.sources.events import Source
from shoptrail.sources.jdbc import CHUNK_ROWS, EventDatabase
from shoptrail.sources.parquet import read_parquet
from shoptrail.sources.staged_csv import StagedCsv
from shoptrail.warehouse.compaction import ROWS_PER_FILE, compact_closed_days
from shoptrail.warehouse.erasure import erase_users
from shoptrail.warehouse.repair import deduplicate_table
from shoptrail.warehouse.retention import sweep
from shoptrail.warehouse.store import SCHEMAS, Warehouse

_DATE_OPTION = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD", "required": True}
_FLAG_OPTION = {"action": "store_true"}
_OPTIONS = {
    "--source": {"required": True, "help": "a Parquet path, or a JDBC URL"},
    "--source-table": {"help": "the table to read, for a JDBC source"},
    "--jdbc-properties": {
        "type": Path,
        "help": "a JSON file with the user, password and the like",
    },
    "--chunk-rows": {"type": int, "default": CHUNK_ROWS, "help": "rows per JDBC task"},
    "--max-connections": {"type": int, "help": "the most JDBC tasks that run at once"},
    "--warehouse": {"required": True, "help": "the warehouse's root folder"},
    "--staging": {"help": "the staging folder; by default inside the warehouse"},
    "--run-date": _DATE_OPTION
    | {"help": "the day of the run, which loads the day before"},
    "--first": _DATE_OPTION | {"help": "the first day to restate"},
    "--last": _DATE_OPTION | {"help": "the last day to restate"},
    "--retention-days": {
        "type": int,
        "default": 0,
        "help": "the age at which a batch expires",
    },
    "--extra-columns": _FLAG_OPTION
    | {"help": "carry further Parquet columns into error_values"},
    "--changed-days-only": _FLAG_OPTION
    | {"help": "refresh ml_data instead of rebuilding it"},
    "--rows-per-file": {
        "type": int,
        "default": ROWS_PER_FILE,
        "help": "the size to compact to",
    },
    "--users": {"required": True, "help": "a Parquet path with a user_id column"},
    "--crlf": _FLAG_OPTION
    | {"help": "lines end with a carriage return and a line feed"},
    "--table": {"required": True, "choices": list(SCHEMAS)},
    "--files": {"required": True, "help": "a folder whose subfolders hold CSV files"},
    "--csv": {
        "required": True,
        "help": "a folder of CSV files in the table's column order",
    },
    "--escape": {
        "default": '"',
        "help": "the character that escapes a quote inside a field",
    },
    "--listing": {"required": True, "help": "the store's inventory, as Parquet"},
    "--data": {"required": True, "help": "a data folder"},
    "--to": {"required": True, "help": "the folder to write"},
    "name": {"help": "a ready-made query, such as analytics.revenue_rollup"},
}
_SOURCE_OPTIONS = (
    "--source",
    "--source-table",
    "--jdbc-properties",
    "--chunk-rows",
    "--max-connections",
)
_LOAD_OPTIONS = (
    *_SOURCE_OPTIONS,
    "--warehouse",
    "--run-date",
    "--staging",
    "--extra-columns",
)


def _source(spark: SparkSession, args: Namespace) -> Source:
    """Build the Parquet or JDBC source. No rows are fetched until a job requests a date range."""
    if not args.source.startswith("jdbc:"):
        return read_parquet(spark, args.source)
    if not args.source_table or vars(args).get("extra_columns"):
        raise SystemExit(
            "a JDBC source needs --source-table, and cannot have extra columns"
        )
    properties = (
        json.loads(args.jdbc_properties.read_text()) if args.jdbc_properties else {}
    )
    return EventDatabase(
        spark,
        args.source,
        args.source_table,
        properties,
        args.chunk_rows,
        args.max_connections,
    )


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Rebuild all five tables from historical events. Resumable unless --extra-columns is set."""
    source = _source(spark, args)
    warehouse = Warehouse(spark, args.warehouse, args.staging)
    if args.extra_columns:
        run_backfill(source, warehouse, args.run_date, extra_columns=True)
    else:
        run_staged_backfill(source, warehouse.staging, warehouse, args.run_date)


def _daily(spark: SparkSession, args: Namespace) -> None:
    """Load the events from the day before the run date."""
    source = _source(spark, args)
    warehouse = Warehouse(spark, args.warehouse, args.staging)
    events = (
        source.read_day_before(args.run_date)
        if isinstance(source, EventDatabase)
        else source
    )
    options = args.retention_days, args.extra_columns, args.changed_days_only
    run_daily_load(events, warehouse, args.run_date, *options)


def _catch_up(spark: SparkSession, args: Namespace) -> None:
    """Load the days that are entirely missing from the warehouse."""
    warehouse = Warehouse(spark, args.warehouse)
    source = _source(spark, args)
    reload_days(source, warehouse, find_missed_days(source, warehouse.core))


def _restate(spark: SparkSession, args: Namespace) -> None:
    """Overwrite a date range with the current source data."""
    days = days_between(args.first, args.last)
    reload_days(_source(spark, args), Warehouse(spark, args.warehouse), days)


def _load_csv(spark: SparkSession, args: Namespace) -> None:
    """Load staged CSV extracts and quarantine malformed lines."""
    warehouse = Warehouse(spark, args.warehouse)
    load_staged_csv(StagedCsv(spark, args.files, crlf=args.crlf), warehouse)
    warehouse.rebuild_ml_data()


def _migrate_csv_warehouse(spark: SparkSession, args: Namespace) -> None:
    """Import a warehouse stored as one directory of CSV files per table."""
    import_csv_warehouse(args.files, Warehouse(spark, args.warehouse), args.crlf)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the partitions before the run date in every date-partitioned table."""
    for table in Warehouse(spark, args.warehouse).tables.values():
        if table.partition_by:
            compact_closed_days(table, args.run_date, args.rows_per_file)


def _erase_users(spark: SparkSession, args: Namespace) -> None:
    """Delete the given users' rows and exclude them from future loads."""
    erase_users(Warehouse(spark, args.warehouse), read_parquet(spark, args.users))


def _list_cleanup_candidates(spark: SparkSession, args: Namespace) -> None:
    """List the retired tables and expired staging data that can be deleted."""
    print(*Warehouse(spark, args.warehouse, args.staging).leftovers(), sep="\n")


def _deduplicate_table(spark: SparkSession, args: Namespace) -> None:
    """Rewrite a table with duplicate rows removed."""
    deduplicate_table(Warehouse(spark, args.warehouse).tables[args.table])


def _export(spark: SparkSession, args: Namespace) -> None:
    """Export a table to a directory of CSV files with headers."""
    write_csv(Warehouse(spark, args.warehouse).tables[args.table].read(), args.to)


def _import(spark: SparkSession, args: Namespace) -> None:
    """Merge a directory of CSV files with headers into a table, inserting only missing rows."""
    warehouse = Warehouse(spark, args.warehouse)
    schema = warehouse.tables[args.table].schema
    warehouse.merge_batch(args.table, read_csv(spark, args.csv, schema, args.escape))


def _classify_inventory(spark: SparkSession, args: Namespace) -> None:
    """Split an object store inventory into retained and expired objects."""
    listing = read_parquet(spark, args.listing, OBJECT_LISTING)
    sweep(listing, args.run_date, args.retention_days, args.to)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a data directory and write the result to a new Parquet path."""
    package, _, name = args.name.partition(".")
    try:
        query = getattr(importlib.import_module(f"shoptrail.{package}.queries"), name)
    except (ModuleNotFoundError, AttributeError) as error:
        raise SystemExit(f"there is no query {args.name}: {error}") from error
    query(spark, args.data).write.parquet(args.to)


_COMMANDS: dict[
    str, tuple[Callable[[SparkSession, Namespace], None], Sequence[str]]
] = {
    "backfill": (_backfill, _LOAD_OPTIONS),
    "daily": (_daily, [*_LOAD_OPTIONS, "--retention-days", "--changed-days-only"]),
    "catch-up": (_catch_up, [*_SOURCE_OPTIONS, "--warehouse"]),
    "restate": (_restate, [*_SOURCE_OPTIONS, "--warehouse", "--first", "--last"]),
    "load-csv": (_load_csv, ["--files", "--warehouse", "--crlf"]),
    "take-over": (_migrate_csv_warehouse, ["--files", "--warehouse", "--crlf"]),
    "compact": (_compact, ["--warehouse", "--run-date", "--rows-per-file"]),
    "erase": (_erase_users, ["--warehouse", "--users"]),
    "leftovers": (_list_cleanup_candidates, ["--warehouse", "--staging"]),
    "repair": (_deduplicate_table, ["--warehouse", "--table"]),
    "export": (_export, ["--warehouse", "--table", "--to"]),
    "import": (_import, ["--warehouse", "--table", "--csv", "--escape"]),
    "sweep": (
        _classify_inventory,
        ["--listing", "--run-date", "--retention-days", "--to"],
    ),
    "query": (_query, ["name", "--data", "--to"]),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="shoptrail", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger("shoptrail").setLevel(logging.INFO)
    spark = build_session(f"shoptrail {args.command}")
    with scratch_scope(spark):
        args.run(spark, args)
