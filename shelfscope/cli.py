"""Load a product catalog, keep its result tables up to date, and query them."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from shelfscope.jobs import get_all_jobs
from shelfscope.plans.requests import COUNT, RECENT, ROUTES
from shelfscope.session import build_session
from shelfscope.sources.csv_export import read_export, read_multiline_export
from shelfscope.sources.key_value import export_entries
from shelfscope.sources.tables import read_table, stream_table
from shelfscope.stores.restoring import restore_results
from shelfscope.stores.serving import StoredResults
from shelfscope.stores.store import CatalogStore
from shelfscope.streaming.feed import stream_feed_to_store

_POSITIONALS = {
    "store": {"help": "folder of the catalog and its result tables"},
    "csv": {"help": "CSV file, or folder of CSV files"},
    "data_dir": {"help": "folder of input tables"},
    "route": {"choices": ROUTES},
    "argument": {"help": "a day as yyyy-MM-dd, or a color"},
    "output": {"help": "folder of the export"},
    "job": {
        "choices": sorted(get_all_jobs()),
        "metavar": "job",
        "help": "a name that jobs lists",
    },
}


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a CSV export into a store, overwriting its catalog and results."""
    routes = ROUTES if args.all_colors else (RECENT, COUNT)
    CatalogStore(spark, args.store, routes, args.ignore_case).load(
        args.reader(spark, args.csv)
    )


def merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge an additional CSV export into a store."""
    CatalogStore(spark, args.store).merge(args.reader(spark, args.csv))


def follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream updates from a data directory's feed table into a store."""
    feed = stream_table(spark, args.data_dir, "catalog_feed", args.files_per_batch)
    stream_feed_to_store(
        feed, CatalogStore(spark, args.store), args.interval
    ).awaitTermination()


def ask(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print a day's latest item, a day's brand counts or a color's latest items as JSON."""
    open_store = StoredResults if args.read_only else _loaded_store
    print(
        open_store(spark, args.store, args.ignore_case).ask(args.route, args.argument)
    )


def export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a store's results as entries for a key-value serving store."""
    store = _loaded_store(spark, args.store, ignore_case=True)
    export_entries(store.entries(), args.output)


def restore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Restore a store's results from the key-value dumps in a data directory."""
    restore_results(read_table(spark, args.data_dir, "store_entries"), args.store)


def superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    """List a store's obsolete directories, which are safe to delete."""
    for folder in CatalogStore(spark, args.store).superseded():
        print(folder)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a job on a data directory, and write its result or show the first rows."""
    result = get_all_jobs()[args.job](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in sorted(get_all_jobs().items()):
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
    else:
        args.action(build_session(args.master), args)


def _loaded_store(spark: SparkSession, folder: str, ignore_case: bool) -> CatalogStore:
    store = CatalogStore(spark, folder, ignore_case=ignore_case)
    if not store.catalog.table.version:
        raise SystemExit(f"no catalog has been loaded into {folder}")
    return store


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfscope", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit names one")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(action: Callable, *positionals: str) -> argparse.ArgumentParser:
        summary = action.__doc__
        subparser = subparsers.add_parser(
            action.__name__, help=summary, description=summary
        )
        subparser.set_defaults(action=action)
        for name in positionals:
            subparser.add_argument(name, **_POSITIONALS[name])
        return subparser

    load_parser = add_command(load, "store", "csv")
    load_parser.add_argument(
        "--all-colors", action="store_true", help="precompute every color"
    )
    load_parser.add_argument(
        "--ignore-case", action="store_true", help="do so for colors in any case"
    )
    for subparser in (load_parser, add_command(merge, "store", "csv")):
        subparser.add_argument(
            "--multi-line",
            dest="reader",
            action="store_const",
            const=read_multiline_export,
            default=read_export,
            help="allow line breaks in quoted fields; each file is then read by one task",
        )
    follow_parser = add_command(follow, "store", "data_dir")
    follow_parser.add_argument(
        "--interval", help='keep running, such as every "1 minute"'
    )
    follow_parser.add_argument(
        "--files-per-batch", type=int, help="default: all that have arrived"
    )
    ask_parser = add_command(ask, "store", "route", "argument")
    ask_parser.add_argument(
        "--ignore-case", action="store_true", help="match a color in any case"
    )
    ask_parser.add_argument(
        "--read-only", action="store_true", help="use precomputed results only"
    )
    add_command(export, "store", "output")
    add_command(restore, "store", "data_dir")
    add_command(superseded, "store")
    run_parser = add_command(run, "job", "data_dir")
    run_parser.add_argument("--output", help="new folder for the result, as Parquet")
    subparsers.add_parser("jobs", help="List the jobs that run accepts.")
    return parser
