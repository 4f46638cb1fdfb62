"""Load, rebuild and query an order warehouse from the command line."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from starwharf.catalog import JOBS
from starwharf.errors import WarehouseError
from starwharf.plans.bronze import audit, load
from starwharf.plans.refresh import rebuild, update
from starwharf.plans.reporting import selection
from starwharf.schemas import INPUT_SCHEMAS
from starwharf.session import start_session
from starwharf.sources import exports, views
from starwharf.sources.star import StarSchema
from starwharf.sources.warehouse import RAW_TABLE, Warehouse
from starwharf.streaming.landing import ExportLanding

Command = Callable[[SparkSession, Namespace], DataFrame]

_PATH_ARG_HELP = {
    "exports": "a folder of Latin-1 CSV files, plain or ending in .gz or .zip",
    "feed": "a Parquet file or folder of feed messages",
    "warehouse": "the folder that holds the layers",
    "data": "a folder of input tables or, for jobs on the star, a rebuilt warehouse",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, job in JOBS.items():
            print(f"{name:33}{_get_doc_summary(job)}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starwharf").setLevel(logging.INFO)
    try:
        result_df = args.run(start_session(), args)
    except (AnalysisException, FileNotFoundError, ValueError, WarehouseError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.rows, truncate=40)
    return 0


def _refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Refresh all three layers from CSV exports and report the on-time rate by region."""
    warehouse = Warehouse.at(spark, args.warehouse)
    return rebuild.full_refresh(
        args.exports, warehouse, profile=args.profile, strict=args.strict
    )


def _audit(spark: SparkSession, args: Namespace) -> DataFrame:
    """Check CSV exports for header drift, malformed records and duplicates without loading them."""
    return audit.audit_files(exports.list_files(spark, args.exports))


def _load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Overwrite the raw layer with CSV exports."""
    loader = load.load_by_position if args.by_position else load.load_by_header
    return loader(args.exports, Warehouse.at(spark, args.warehouse)).select(
        *load.PREVIEW_COLUMNS
    )


def _land(spark: SparkSession, args: Namespace) -> DataFrame:
    """Append the CSV exports that have arrived since the last run, each exactly once."""
    job = ExportLanding(Warehouse.at(spark, args.warehouse))
    job.catch_up(exports.stream_new_files(spark, args.exports))
    return job.read()


def _rebuild(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild the clean layer and the star schema from the raw layer."""
    warehouse = Warehouse.at(spark, args.warehouse, args.run_id)
    raw_df = (
        ExportLanding(warehouse).landed.read()
        if args.landed
        else warehouse.read(RAW_TABLE)
    )
    rebuild.rebuild_from_raw(
        raw_df, warehouse, strict=args.strict, by_calendar=args.by_calendar
    )
    return rebuild.get_table_stats(warehouse)


def _update(spark: SparkSession, args: Namespace) -> DataFrame:
    """Incrementally apply new feed messages to the clean layer and the star schema."""
    warehouse = Warehouse.at(spark, args.warehouse)
    update.apply_feed(
        spark.read.schema(INPUT_SCHEMAS["order_feed"]).parquet(args.feed), warehouse
    )
    return update.build_monthly_region_report(StarSchema.built(warehouse))


def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a Spark SQL query against the bronze, silver and gold schemas."""
    views.register_views(Warehouse(spark, args.warehouse))
    return spark.sql(args.query)


def _measures(spark: SparkSession, args: Namespace) -> DataFrame:
    """Evaluate named measures with optional grouping and filters."""
    filters: dict[str, list[str | None]] = {}
    for column, value in args.where:
        filters.setdefault(column, []).append(value)
    star = StarSchema.at(spark, args.data)
    result_df = selection.evaluate(star, args.measures, args.by, filters, args.totals)
    group_cols = result_df.columns[: len(args.by)]
    sort_cols = ["rolled_up", *group_cols] if args.totals else group_cols
    return result_df.orderBy(*sort_cols) if sort_cols else result_df


def _run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a job by name."""
    job = JOBS[args.job]
    if args.output is None:
        return job(spark, args.data)
    if "output" not in inspect.signature(job).parameters:
        raise ValueError(f"{args.job} writes no tables; keep its result with --save.")
    return job(spark, args.data, output=args.output)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="starwharf", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the jobs that can be run by name.")

    def add_command(name: str, handler: Command, *path_args: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=_get_doc_summary(handler), description=_get_doc_summary(handler)
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(path_arg, help=_PATH_ARG_HELP[path_arg])
        subparser.add_argument(
            "--rows", type=int, default=30, help="how many result rows to print"
        )
        subparser.add_argument(
            "--save", help="write the whole result to this new Parquet folder"
        )
        return subparser

    def add_flag(subparser: ArgumentParser, name: str, help_text: str) -> None:
        subparser.add_argument(name, action="store_true", help=help_text)

    strict_help = "stop at an unreadable value or a failed check"

    subparser = add_command("refresh", _refresh, "exports", "warehouse")
    add_flag(subparser, "--profile", "profile the exports before loading them")
    add_flag(subparser, "--strict", strict_help)

    add_command("audit", _audit, "exports")

    subparser = add_command("load", _load, "exports", "warehouse")
    add_flag(
        subparser,
        "--by-position",
        "fill the columns in order, without headers or a profile",
    )

    add_command("land", _land, "exports", "warehouse")

    subparser = add_command("rebuild", _rebuild, "warehouse")
    subparser.add_argument(
        "--run-id", help="give the same id again to resume an interrupted run"
    )
    add_flag(subparser, "--landed", "start from what the land command has appended")
    add_flag(
        subparser,
        "--by-calendar",
        "compare a line's shipping dates as days and not as text",
    )
    add_flag(subparser, "--strict", strict_help)

    add_command("update", _update, "feed", "warehouse")

    add_command("sql", _sql, "warehouse").add_argument("query")

    subparser = add_command("measures", _measures, "data")
    subparser.add_argument(
        "measures", nargs="+", choices=selection.MEASURES, metavar="measure"
    )
    subparser.add_argument("--by", nargs="+", default=[], metavar="COLUMN")
    subparser.add_argument(
        "--where", nargs="+", type=_parse_filter, default=[], metavar="COLUMN=VALUE"
    )
    add_flag(subparser, "--totals", "add subtotals and a grand total")

    subparser = add_command("run", _run)
    subparser.add_argument(
        "job", choices=JOBS, metavar="job", help="a name from the list command"
    )
    subparser.add_argument("data", help=_PATH_ARG_HELP["data"])
    subparser.add_argument(
        "--output", help="where the job keeps its tables, reports and checkpoints"
    )
    return parser


def _parse_filter(text: str) -> tuple[str, str | None]:
    """Parse a filter such as ``market=EAST`` into (column, value). ``market=`` matches null."""
    column, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected COLUMN=VALUE, got {text}")
    return column, value or None


def _get_doc_summary(function: Callable[..., object]) -> str:
    return inspect.getdoc(function).partition("\n")[0]
