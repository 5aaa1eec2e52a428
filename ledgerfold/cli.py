"""Command-line interface. Each command is a thin wrapper around a library function; its docstring is the help text."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from ledgerfold.days import every_day, month_starts
from ledgerfold.ingest.files import ingest_files, warn_on_layout_mismatch
from ledgerfold.ingest.lines import load_and_quarantine_lines
from ledgerfold.metrics.build import build_tables
from ledgerfold.plans.end_to_end import serve_from_files
from ledgerfold.plans.ready_made import get_all_queries
from ledgerfold.quality.expectations import check_expectations
from ledgerfold.session import build_session, read_settings
from ledgerfold.sources.bank import Bank
from ledgerfold.sources.catalog import Database
from ledgerfold.sources.delimited import Delivery
from ledgerfold.sources.upkeep import maintain_table
from ledgerfold.store.declarations import Declarations, read_declarations
from ledgerfold.store.definitions import BANK_SERVICE
from ledgerfold.store.erasure import erase_clients
from ledgerfold.store.feature_store import FeatureStore

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, Namespace], int | None]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code: 0 on success, 1 for a failed check, 2 for invalid input."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ledgerfold").setLevel(logging.INFO)
    spark = spark or build_session(args.master, dict(args.conf))
    if args.location:
        Database(spark, args.database, args.location)
    try:
        return args.command(spark, args) or 0
    except (AnalysisException, FileNotFoundError, ValueError) as error:
        log.error("%s", error)
        return 2


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Load a folder of delimited files into the eight source tables."""
    if args.quarantine and args.by_header:
        raise ValueError(
            "A strict load expects the usual layout, so it takes no --by-header"
        )
    if not args.by_header:
        warn_on_layout_mismatch(spark, args.folder)
    if args.quarantine:
        load_and_quarantine_lines(
            Delivery(spark, args.folder).lines(), Database(spark, args.database)
        )
    else:
        ingest_files(
            spark,
            args.folder,
            args.database,
            newest_only=args.newest_only,
            by_header=args.by_header,
        )


def check(spark: SparkSession, args: Namespace) -> int:
    """Check the source tables against what the metrics assume about them."""
    results = check_expectations(
        Bank.in_database(spark, args.database), read_settings(args.settings)
    ).collect()
    for rule, checked_count, failed_count, passed in sorted(results):
        print(
            f"{'ok' if passed else 'FAILED':7}{rule}: {failed_count} of {checked_count} rows fail"
        )
    return 0 if all(result.passed for result in results) else 1


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL statement against the source, metric, history and serving tables, and report its columns."""
    result_df = FeatureStore(spark, args.database).sql(args.statement, args.settings)
    if args.show:
        result_df.show(args.show, truncate=False)


def build(spark: SparkSession, args: Namespace) -> None:
    """Build the customer, account and loan metric tables for one date."""
    build_tables(spark, args.database, args.as_of)


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Add daily or monthly snapshots of the metric tables to the history."""
    dates = (month_starts if args.monthly else every_day)(args.first, args.last)
    FeatureStore(spark, args.database).backfill(dates, args.recompute)


def apply(spark: SparkSession, args: Namespace) -> None:
    """Check the feature views against their sources and register them."""
    declarations = (
        read_declarations(args.file) if args.file else Declarations.of(BANK_SERVICE)
    )
    changed = FeatureStore(
        spark, args.database, from_history=args.history, private=args.private
    ).apply(declarations)
    print(f"Applied {', '.join(changed)}" if changed else "Nothing has changed")


def views(spark: SparkSession, args: Namespace) -> None:
    """List the applied services, and the applied views with their features."""
    registry = FeatureStore(spark, args.database, private=args.private).registry
    for service, view_names in registry.services().items():
        print(f"service {service}: {', '.join(view_names)}")
    for view in registry.views().values():
        print(
            f"{view.name}: key {view.key}, time-to-live {view.ttl}, online {view.online}, tags {view.tags}"
        )
        for feature, dtype in view.features.items():
            print(f"  {feature} {dtype}")


def retrieve(spark: SparkSession, args: Namespace) -> None:
    """Give each request in a Parquet table its point-in-time features, and write them to a new folder."""
    store = FeatureStore(spark, args.database, args.name, args.history, args.private)
    store.historical_features(spark.read.parquet(args.requests)).write.parquet(
        args.output
    )


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish each entity's latest features to the serving tables."""
    if args.incremental and args.start:
        raise ValueError(
            "An incremental run starts where the last one ended, so it takes no --start"
        )
    store = FeatureStore(spark, args.database, args.name, args.history, args.private)
    if args.incremental:
        store.catch_up(args.end)
    elif args.key_values:
        store.serving.publish_key_values(store.sources(), args.start, args.end)
    else:
        store.publish(args.start, args.end)


def unused(spark: SparkSession, args: Namespace) -> None:
    """List the folders of replaced tables, which you can remove while no job is using the database."""
    for folder in FeatureStore(spark, args.database).unused_folders():
        print(folder)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Merge the small files of the history and serving tables, and list the expired folders for you to remove."""
    for table in FeatureStore(spark, args.database).stored_tables().values():
        for folder in maintain_table(
            table, timedelta(hours=args.retain_hours)
        ).left_to_remove:
            print(folder)


def erase(spark: SparkSession, args: Namespace) -> None:
    """Erase the clients in a Parquet table, and list the replaced folders that you must remove to complete that."""
    for folder in erase_clients(
        spark, args.database, spark.read.parquet(args.clients)
    ).left_to_remove:
        print(folder)


def run(spark: SparkSession, args: Namespace) -> None:
    """Go from a folder of delimited files to served features; a restart completes a stopped run."""
    serve_from_files(spark, args.folder, args.database, args.as_of)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query over a folder of Parquet extracts."""
    result_df = get_all_queries()[args.name](spark, args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ledgerfold", description="From a bank's files to served features."
    )
    parser.add_argument("--master", help="Spark master URL")
    parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="Spark setting",
    )
    parser.set_defaults(location=None)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    _add_load_commands(subparsers)
    _add_build_commands(subparsers)
    _add_store_commands(subparsers)
    _add_maintenance_commands(subparsers)
    return parser


def _add(
    subparsers, command: Command, in_database: bool = True
) -> argparse.ArgumentParser:
    subparser = subparsers.add_parser(
        command.__name__, help=command.__doc__, description=command.__doc__
    )
    subparser.set_defaults(command=command)
    if in_database:
        subparser.add_argument("--database", required=True)
        subparser.add_argument(
            "--location",
            help="the database's folder, if the catalog doesn't know it yet",
        )
    return subparser


def _add_load_commands(subparsers) -> None:
    settings_kwargs = {"metavar": "FILE", "help": "JSON settings"}
    subparser = _add(subparsers, ingest)
    subparser.add_argument("folder")
    subparser.add_argument(
        "--by-header",
        action="store_true",
        help="find columns by their names in each file",
    )
    modes = subparser.add_mutually_exclusive_group()
    modes.add_argument(
        "--newest-only", action="store_true", help="keep only the last line of each id"
    )
    modes.add_argument(
        "--quarantine",
        action="store_true",
        help="set faulty lines aside instead of nulling fields",
    )

    _add(subparsers, check).add_argument("--settings", **settings_kwargs)

    subparser = _add(subparsers, sql)
    subparser.add_argument("statement")
    subparser.add_argument("--settings", **settings_kwargs)
    subparser.add_argument(
        "--show", type=int, metavar="ROWS", help="also print so many rows"
    )


def _add_build_commands(subparsers) -> None:
    as_of_kwargs = {
        "type": date.fromisoformat,
        "default": datetime.now(UTC).date(),
        "help": "today in UTC by default",
    }
    _add(subparsers, build).add_argument("--as-of", **as_of_kwargs)

    subparser = _add(subparsers, backfill)
    subparser.add_argument("first", type=date.fromisoformat)
    subparser.add_argument("last", type=date.fromisoformat)
    subparser.add_argument(
        "--monthly", action="store_true", help="only the first of each month"
    )
    subparser.add_argument(
        "--recompute",
        action="store_true",
        help="replace the dates that are already stored",
    )

    subparser = _add(subparsers, run)
    subparser.add_argument("folder")
    subparser.add_argument("--as-of", **as_of_kwargs)

    subparser = _add(subparsers, query, in_database=False)
    subparser.add_argument(
        "name", choices=get_all_queries(), metavar="name", help="one of %(choices)s"
    )
    subparser.add_argument("data_dir")
    subparser.add_argument(
        "--output",
        help="a new folder for the result; without it, the first rows are printed",
    )


def _add_store_commands(subparsers) -> None:
    shared_flags = {
        "--private": {
            "metavar": "FOLDER",
            "help": "use a registry and serving tables of your own",
        },
        "--history": {
            "action": "store_true",
            "help": "read the backfilled snapshots instead of the current tables",
        },
        "--name": {
            "default": BANK_SERVICE.name,
            "help": "an applied service or view; %(default)s by default",
        },
    }

    def add_command(command: Command, *flags: str) -> argparse.ArgumentParser:
        subparser = _add(subparsers, command)
        for flag in flags:
            subparser.add_argument(flag, **shared_flags[flag])
        return subparser

    add_command(apply, "--private", "--history").add_argument(
        "--file", help="TOML declarations; the built-in ones by default"
    )
    add_command(views, "--private")

    subparser = add_command(retrieve, *shared_flags)
    subparser.add_argument("requests")
    subparser.add_argument("output")

    timestamp_kwargs = {
        "type": datetime.fromisoformat,
        "help": "ISO date or time, in UTC unless it has a zone",
    }
    subparser = add_command(publish, *shared_flags)
    subparser.add_argument("--start", **timestamp_kwargs)
    subparser.add_argument("--end", **timestamp_kwargs, required=True)
    modes = subparser.add_mutually_exclusive_group()
    modes.add_argument(
        "--incremental",
        action="store_true",
        help="start where the last run ended, and upsert",
    )
    modes.add_argument(
        "--key-values", action="store_true", help="write one row per entity and feature"
    )


def _add_maintenance_commands(subparsers) -> None:
    _add(subparsers, unused)
    _add(subparsers, compact).add_argument(
        "--retain-hours", type=float, default=24, help="for running readers"
    )
    _add(subparsers, erase).add_argument(
        "clients", help="a Parquet table with a column client_id"
    )
