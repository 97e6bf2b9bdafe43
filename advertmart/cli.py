"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import logging
import os
import sys
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from advertmart.jobs.archive import archive_export
from advertmart.jobs.backfill import correct_salaries
from advertmart.jobs.end_to_end import extract_and_load
from advertmart.jobs.landing_audit import (
    audit_files,
    superseded_records,
    without_damaged,
)
from advertmart.jobs.load import IncompleteWarehouse, Loader
from advertmart.jobs.maintenance import adopt_export, repair_export
from advertmart.jobs.release import release_quarantine
from advertmart.jobs.sql_import import import_warehouse
from advertmart.jobs.upload import upload_files
from advertmart.jobs.withdrawal import load_history, withdraw_load
from advertmart.operators.keys import KeyViolation, verify_keys
from advertmart.operators.views import ROLE_VIEWS
from advertmart.plans.catalogue import QUERIES
from advertmart.session import build_session
from advertmart.sources.boards import extra_field_names, read_boards
from advertmart.sources.catalog import WRITE_MODES
from advertmart.sources.jdbc import SqlDatabase
from advertmart.sources.key_export import KeyExport
from advertmart.sources.landing import LandingStore
from advertmart.sources.rewrites import UnfinishedRewrite
from advertmart.sources.tables import read_table
from advertmart.sources.warehouse import STORED_SCHEMAS, Warehouse
from advertmart.streaming.landing import load_arriving_files

# Credentials are taken from the environment so that they stay out of process listings.
CREDENTIAL_VARIABLES = {
    "user": "ADVERTMART_DB_USER",
    "password": "ADVERTMART_DB_PASSWORD",
}

_USER_ERRORS = (
    KeyViolation,
    IncompleteWarehouse,
    UnfinishedRewrite,
    FileExistsError,
    FileNotFoundError,
)

_OPTIONS = {
    "data": {"help": "folder with the input tables, each as NAME.parquet"},
    "landing": {"help": "landing folder with CSV files at any depth"},
    "source": {"help": "folder with the files to upload, which executors can read"},
    "warehouse": {"help": "folder of the warehouse tables"},
    "database": {"help": "also enter the tables and views in this catalog database"},
    "day": {
        "type": date.fromisoformat,
        "nargs": "+",
        "help": "load only these run days",
    },
    "last_only": {
        "action": "store_true",
        "help": "read only the last CSV file of each folder",
    },
    "hold_damaged": {
        "action": "store_true",
        "help": "leave out cut-off and unreadable files",
    },
    "unrepaired": {
        "action": "store_true",
        "help": "accept repeated ids in the stored dimensions",
    },
    "load_name": {"help": "the name by which a load is listed and withdrawn"},
    "buckets": {"type": int, "help": "number of buckets for each large dimension"},
    "width": {
        "nargs": 2,
        "action": "append",
        "metavar": ("FIELD", "WIDTH"),
        "help": "new width",
    },
    "checkpoint": {"help": "folder where the stream records its progress"},
    "every": {"help": "keep running at this interval, such as '5 minutes'"},
    "target": {"help": "new folder for the result"},
    "export": {
        "help": "folder with the stored_ tables, if not that of the input tables"
    },
    "url": {
        "help": f"JDBC URL; also reads {' and '.join(CREDENTIAL_VARIABLES.values())}"
    },
    "mode": {
        "choices": ["update", "mirror", *WRITE_MODES],
        "help": "for tables that exist",
    },
    "before": {
        "type": datetime.fromisoformat,
        "help": "archive what was seen before this time",
    },
    "since": {
        "type": datetime.fromisoformat,
        "help": "correct what was seen from this time on",
    },
    "board": {"help": "a website_name in job_boards"},
    "selector": {"help": "XPath of the salary on the board's new pages"},
    "view": {"choices": ROLE_VIEWS},
    "name": {"choices": QUERIES, "metavar": "NAME", "help": "one of: %(choices)s"},
}


def run(
    spark: SparkSession,
    data: str,
    landing: str,
    warehouse: str,
    database: str | None = None,
) -> None:
    """Extract postings from the stored searches, land them as CSV and load the warehouse."""
    target = Warehouse(spark, warehouse, database)
    extract_and_load(
        searches=read_table(spark, data, "board_searches"),
        listing_pages=read_table(spark, data, "listing_pages"),
        advert_pages=read_table(spark, data, "advert_pages"),
        board_settings=read_table(spark, data, "job_boards"),
        gazetteer=read_table(spark, data, "gazetteer"),
        store=LandingStore(spark, landing),
        warehouse=target,
    )
    _print_row_counts(target)


def upload(spark: SparkSession, source: str, landing: str) -> None:
    """Upload files that are missing or corrupt in the landing store."""
    source_store = LandingStore(spark, source)
    uploaded_df = upload_files(
        source_store, source_store.all_files(), LandingStore(spark, landing)
    )
    print(f"{uploaded_df.count():,} files sent")


def audit(
    spark: SparkSession,
    data: str,
    landing: str,
    day: list[date] | None = None,
    target: str | None = None,
) -> None:
    """Preview the landing files that fail the audit, or write the full list as Parquet."""
    store = LandingStore(spark, landing)
    boards = read_boards(read_table(spark, data, "job_boards"))
    audit_df = audit_files(store, store.files(day), extra_field_names(boards))
    _write_or_show(audit_df.filter("verdict != 'sound'"), target)


def superseded(
    spark: SparkSession,
    landing: str,
    day: list[date] | None = None,
    target: str | None = None,
) -> None:
    """Preview the records that 'load --last-only' would skip, or write them all as Parquet."""
    store = LandingStore(spark, landing)
    _write_or_show(superseded_records(store, store.files(day)), target)


def load(
    spark: SparkSession,
    data: str,
    warehouse: str,
    landing: str | None = None,
    day: list[date] | None = None,
    last_only: bool = False,
    hold_damaged: bool = False,
    unrepaired: bool = False,
    database: str | None = None,
    load_name: str | None = None,
) -> None:
    """Load a landing folder, or the job_postings table if no folder is given."""
    loader = Loader.from_folder(Warehouse(spark, warehouse, database), data, unrepaired)
    if landing:
        store = LandingStore(spark, landing)
        files = store.last_files(day) if last_only else store.files(day)
        if hold_damaged:
            files = without_damaged(store, files)
        loader.load_files(store, files, name=load_name)
    else:
        postings_df = read_table(spark, data, "job_postings")
        batch_df = (
            postings_df.filter(postings_df.load_date.isin(day)) if day else postings_df
        )
        loader.load(batch_df, name=load_name)
    _print_row_counts(loader.warehouse)


def watch(
    spark: SparkSession,
    data: str,
    landing: str,
    warehouse: str,
    checkpoint: str,
    every: str | None = None,
    hold_damaged: bool = False,
    database: str | None = None,
) -> None:
    """Incrementally load the files that have landed since the last checkpoint."""
    loader = Loader.from_folder(Warehouse(spark, warehouse, database), data)
    store = LandingStore(spark, landing)
    stream = load_arriving_files(
        store, loader, checkpoint, every, hold_damaged=hold_damaged
    )
    stream.awaitTermination()
    _print_row_counts(loader.warehouse)


def check(spark: SparkSession, warehouse: str) -> None:
    """Check all primary and foreign keys of a warehouse."""
    existing_warehouse = _open_existing_warehouse(spark, warehouse)
    verify_keys(existing_warehouse.tables())
    _print_row_counts(existing_warehouse)


def history(spark: SparkSession, warehouse: str, target: str | None = None) -> None:
    """Summarize the latest loads, or write the full load history as Parquet."""
    history_df = load_history(_open_existing_warehouse(spark, warehouse))
    _write_or_show(history_df.orderBy("load_name", ascending=False), target)


def withdraw(spark: SparkSession, warehouse: str, load_name: str) -> None:
    """Delete rows delivered only by the given load, and dimension members left unreferenced."""
    existing_warehouse = _open_existing_warehouse(spark, warehouse)
    if not withdraw_load(existing_warehouse, load_name):
        raise FileNotFoundError(f"no load named {load_name} in {warehouse}")
    _print_row_counts(existing_warehouse)


def release(
    spark: SparkSession,
    data: str,
    warehouse: str,
    width: list[tuple[str, str]],
    load_name: str | None = None,
) -> None:
    """Increase posting field widths and load the quarantined rows that now fit."""
    loader = Loader.from_folder(_open_existing_warehouse(spark, warehouse), data)
    count = release_quarantine(
        loader, {name: int(value) for name, value in width}, load_name
    )
    print(f"{count:,} rows released")


def compact(spark: SparkSession, warehouse: str, buckets: int | None = None) -> None:
    """Compact the small files added by loads, optionally changing the number of buckets."""
    existing_warehouse = _open_existing_warehouse(spark, warehouse, buckets)
    existing_warehouse.compact_dimensions()
    for name, count in existing_warehouse.compact_history().items():
        print(f"{count:,} files of {name} merged")


def repair(spark: SparkSession, data: str, target: str) -> None:
    """Write a copy of the stored_ tables with deduplicated members and contiguous ids."""
    repair_export(KeyExport.read(spark, data), target)


def adopt(
    spark: SparkSession, data: str, warehouse: str, export: str | None = None
) -> None:
    """Initialize a warehouse from the stored_ tables, preserving their ids."""
    loader = Loader.from_folder(Warehouse(spark, warehouse), data)
    adopt_export(KeyExport.read(spark, export or data), loader)
    _print_row_counts(loader.warehouse)


def take_over(spark: SparkSession, data: str, url: str, warehouse: str) -> None:
    """Initialize a warehouse from a relational database, quarantining rows with key violations."""
    loader = Loader.from_folder(Warehouse(spark, warehouse), data)
    import_warehouse(_create_database_client(spark, url), loader)
    _print_row_counts(loader.warehouse)


def archive(spark: SparkSession, data: str, before: datetime, target: str) -> None:
    """Split the stored_ tables into self-contained 'archive' and 'live' datasets."""
    archive_export(KeyExport.read(spark, data), before, target)


def backfill(
    spark: SparkSession,
    data: str,
    warehouse: str,
    board: str,
    since: datetime,
    selector: str,
) -> None:
    """Re-extract a board's salaries from its stored pages and correct the fact rows."""
    boards = {
        config.name: config
        for config in read_boards(read_table(spark, data, "job_boards"))
    }
    if board not in boards:
        raise FileNotFoundError(f"no settings for the board {board} in {data}")
    pages_df = read_table(spark, data, "advert_pages")
    changes_df = correct_salaries(
        _open_existing_warehouse(spark, warehouse),
        pages_df,
        boards[board],
        since,
        selector,
    )
    print(f"{changes_df.count():,} facts corrected")


def publish(
    spark: SparkSession, warehouse: str, url: str, mode: str = "update"
) -> None:
    """Sync the warehouse to a relational database, or publish a full copy of its tables."""
    database = _create_database_client(spark, url)
    tables = _open_existing_warehouse(spark, warehouse).tables()
    if mode == "update":
        database.bring_up_to_date(tables)
    elif mode == "mirror":
        database.mirror(tables)
    else:
        database.publish(tables, mode)
        if mode != "append":
            database.add_keys_and_views()


def show(
    spark: SparkSession, warehouse: str, view: str, target: str | None = None
) -> None:
    """Preview a role view, or write all its rows as Parquet."""
    _open_existing_warehouse(spark, warehouse).create_views()
    _write_or_show(spark.table(view), target)


def query(spark: SparkSession, name: str, data: str, target: str | None = None) -> None:
    """Preview a predefined query, or write its full result as Parquet."""
    _write_or_show(QUERIES[name](spark, data), target)


def main(argv: Sequence[str] | None = None) -> int:
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("advertmart").setLevel(logging.INFO)
    try:
        command(SparkSession.getActiveSession() or build_session(), **options)
    except _USER_ERRORS as error:
        print(f"advertmart: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    """Build the parser from the command signatures; parameters without a default are required."""
    parser = argparse.ArgumentParser(
        "advertmart", description="A job-advert warehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in (
        *(run, upload, audit, superseded, load, watch),
        *(check, history, withdraw, release, backfill, compact),
        *(repair, adopt, take_over, archive),
        *(publish, show, query),
    ):
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        subparser.set_defaults(command=command)
        for name, parameter in list(inspect.signature(command).parameters.items())[1:]:
            is_required = parameter.default is parameter.empty
            kwargs = (
                {"required": True} if is_required else {"default": parameter.default}
            )
            subparser.add_argument(
                f"--{name.replace('_', '-')}", **kwargs, **_OPTIONS[name]
            )
    return parser


def _create_database_client(spark: SparkSession, url: str) -> SqlDatabase:
    credentials = {
        k: os.environ[v] for k, v in CREDENTIAL_VARIABLES.items() if v in os.environ
    }
    return SqlDatabase(spark, url, credentials)


def _open_existing_warehouse(
    spark: SparkSession, path: str, buckets: int | None = None
) -> Warehouse:
    warehouse = Warehouse(spark, path, buckets=buckets)
    if not warehouse.stored_tables():
        raise FileNotFoundError(f"no warehouse tables in {path}")
    return warehouse


def _write_or_show(df: DataFrame, target: str | None) -> None:
    if target:
        df.write.parquet(target)
    else:
        df.show(truncate=40)


def _print_row_counts(warehouse: Warehouse) -> None:
    for name in STORED_SCHEMAS:
        print(f"{name:<20}{warehouse.scan(name).count():>16,}")
