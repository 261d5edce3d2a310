"""The command line: `python -m smeltery --help`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc

from smeltery import schemas
from smeltery.incremental.feeds import apply_feeds
from smeltery.incremental.sales import compact_orders
from smeltery.loads import bronze, export, gold, rebuild, setup, silver
from smeltery.plans.layers import Layers
from smeltery.quality.certification import publish_certified_sales
from smeltery.quality.scorecard import run_checks
from smeltery.registry import all_queries
from smeltery.session import build_session
from smeltery.sources.csv_lines import MAX_BAD_LINES
from smeltery.storage.scratch import materialize
from smeltery.storage.warehouse import Warehouse
from smeltery.streaming.feeds import STREAMS, start_feed_stream

_MAX_DISPLAY_ROWS = 100


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("smeltery").setLevel(logging.INFO)
    args = _build_parser().parse_args(argv)
    try:
        args.run(args)
    except bronze.NothingToLoad as error:
        raise SystemExit(
            f"{error}. Nothing was changed; --allow-empty would empty bronze."
        ) from None


def _init(args: argparse.Namespace) -> None:
    """Create the layers and their tables."""
    warehouse = _open_warehouse(args)
    setup.init_warehouse(warehouse, args.reset)
    _write_or_show(setup.describe_tables(warehouse), args)


def _load_bronze(args: argparse.Namespace) -> None:
    """Replace bronze tables with CSV files."""
    source = _parse_source(args.sources)
    tables = list(source) if isinstance(source, dict) else bronze.ALL_TABLES
    files = bronze.load_bronze(
        _open_warehouse(args), source, tables, args.max_errors, args.allow_empty
    )
    _report_file_results(files, args.max_errors, args)


def _load_extracts(args: argparse.Namespace) -> None:
    """Replace the bronze tables with typed Parquet extracts."""
    bronze.load_typed_extracts(_open_warehouse(args), args.data_dir)


def _load_silver(args: argparse.Namespace) -> None:
    """Replace the silver tables with the cleansed bronze tables."""
    _write_or_show(silver.load_silver(_open_warehouse(args), args.as_of), args)


def _publish_gold(args: argparse.Namespace) -> None:
    """Create or replace the gold views."""
    gold.publish_gold(_open_warehouse(args))


def _rebuild(args: argparse.Namespace) -> None:
    """Load CSV files through bronze and silver, and publish gold."""
    source = _parse_source(args.sources)
    files = rebuild.rebuild_warehouse(
        _open_warehouse(args), source, args.as_of, args.allow_empty
    )
    _report_file_results(files, MAX_BAD_LINES, args)


def _check(args: argparse.Namespace) -> None:
    """Run the quality checks and store their violations."""
    warehouse = _open_warehouse(args)
    scorecard = run_checks(warehouse, Layers.of_warehouse(warehouse, args.as_of))
    _write_or_show(scorecard, args)
    if args.strict and not scorecard.where("NOT passed").isEmpty():
        raise SystemExit("some checks have violations")


def _merge(args: argparse.Namespace) -> None:
    """Merge the customer, product and order feeds into bronze and silver."""
    apply_feeds(_open_warehouse(args), args.data_dir, args.as_of)


def _compact(args: argparse.Namespace) -> None:
    """Rewrite the order lines without those that merged feeds have replaced."""
    compact_orders(_open_warehouse(args))


def _certify(args: argparse.Namespace) -> None:
    """Publish the sound order lines as a fact of their own, and quarantine the others."""
    _write_or_show(
        publish_certified_sales(_open_warehouse(args)).groupBy("verdict").count(), args
    )


def _stream(args: argparse.Namespace) -> None:
    """Run a stream until it has caught up or, with an interval, until it is stopped."""
    warehouse = _open_warehouse(args)
    layers = Layers.of_warehouse(warehouse, args.as_of)
    start_feed_stream(
        args.stream, warehouse, layers, args.data_dir, args.interval
    ).awaitTermination()


def _export(args: argparse.Namespace) -> None:
    """Write the star as Parquet files, and print where they are."""
    print(
        export.export_star(Layers.of_warehouse(_open_warehouse(args)).star, args.path)
    )


def _sql(args: argparse.Namespace) -> None:
    """Run a Spark SQL statement against the warehouse's tables and views."""
    warehouse = _open_warehouse(args)
    setup.init_warehouse(warehouse)
    if not gold.is_published(warehouse):
        gold.publish_gold(warehouse)
    _write_or_show(warehouse.spark.sql(args.statement), args)


def _superseded(args: argparse.Namespace) -> None:
    """Print the folders that are no longer read and may be expired."""
    for path in _open_warehouse(args).superseded_folders():
        print(path)


def _query(args: argparse.Namespace) -> None:
    """Run one query over a folder of extracts, without a warehouse."""
    _write_or_show(
        all_queries()[args.query](build_session(args.master), args.data_dir), args
    )


def _list(_: argparse.Namespace) -> None:
    """Print the queries and what they return."""
    for name, query in all_queries().items():
        print(f"{name:32} {inspect.getdoc(query).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="smeltery", description="A layered warehouse on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default spark-submit decides"
    )
    parser.add_argument(
        "--output", help="new folder for the whole result, instead of printing"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable, on_warehouse: bool = True) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        added = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        added.set_defaults(run=run)
        if on_warehouse:
            added.add_argument("warehouse", help="root folder of the warehouse")
            added.add_argument(
                "--name", default="dwh", help="prefix of the catalog's namespaces"
            )
            added.add_argument(
                "--as-of", type=datetime.fromisoformat, help="load time (now)"
            )
        return added

    sources = {"nargs": "+", "help": "the folder of a delivery, or TABLE=PATH pairs"}
    data_dir = {"help": "folder with one <table>.parquet per extract or feed"}
    command(_init).add_argument(
        "--reset", action="store_true", help="drop everything first"
    )
    load_bronze = command(_load_bronze)
    load_bronze.add_argument(
        "--max-errors", type=int, default=MAX_BAD_LINES, help="per file"
    )
    command(_load_extracts).add_argument("data_dir", **data_dir)
    command(_load_silver)
    command(_publish_gold)
    for load in (load_bronze, command(_rebuild)):
        load.add_argument("sources", **sources)
        load.add_argument(
            "--allow-empty", action="store_true", help="empty tables without a file"
        )
    command(_check).add_argument(
        "--strict", action="store_true", help="fail on any violation"
    )
    command(_merge).add_argument("data_dir", **data_dir)
    command(_compact)
    command(_certify)
    stream = command(_stream)
    stream.add_argument("stream", choices=STREAMS)
    stream.add_argument("data_dir", **data_dir)
    stream.add_argument("--interval", help='time between batches, such as "5 minutes"')
    command(_export).add_argument("path", help="folder that holds the exports")
    command(_sql).add_argument("statement")
    command(_superseded)
    query = command(_query, on_warehouse=False)
    query.add_argument(
        "query", choices=all_queries(), metavar="query", help="see the list command"
    )
    query.add_argument("data_dir", **data_dir)
    command(_list, on_warehouse=False)
    return parser


def _open_warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(args.master), args.warehouse, args.name)


def _parse_source(arguments: Sequence[str]) -> str | dict[str, str]:
    paths = {
        table: path
        for table, _, path in (argument.partition("=") for argument in arguments)
    }
    if paths.keys() <= schemas.BRONZE.keys() and all(paths.values()):
        return paths
    if len(arguments) > 1:
        raise SystemExit(
            f"give one folder, or TABLE=PATH for any of {', '.join(schemas.BRONZE)}"
        )
    return arguments[0]


def _report_file_results(
    files: DataFrame, max_errors: int, args: argparse.Namespace
) -> None:
    """The count covers all files, also those beyond the rows that are printed."""
    files = materialize(files, "files")
    _write_or_show(files.orderBy(desc("bad_lines"), "file_path"), args)
    count, refused = files.agg(
        F.count("*"), count_if(col("bad_lines") > max_errors)
    ).first()
    print(f"{refused} of {count} files were refused")


def _write_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)
