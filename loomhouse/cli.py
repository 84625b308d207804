"""Load marketplace orders into a warehouse, refresh the customer report, and query both."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from loomhouse.load.adoption import adopt_star
from loomhouse.load.merge import MergePolicy, OnDuplicate
from loomhouse.load.repair import deduplicate_dimensions
from loomhouse.plans.erasure import erase_dormant_customers
from loomhouse.plans.load import backfill, load_warehouse
from loomhouse.plans.maintenance import compact_tables, find_unreferenced_folders
from loomhouse.plans.nightly import load_and_refresh
from loomhouse.plans.refresh import FavouritesScope, RefreshPolicy, refresh_report
from loomhouse.registry import QUERIES, STREAMS
from loomhouse.session import build_session
from loomhouse.sources.extracts import ORDER_SYSTEMS, Extract, read_extracts
from loomhouse.sources.star import StarSchema
from loomhouse.sources.tables import (
    FORMAT_OPTIONS,
    CatalogTables,
    TableFolder,
    TableSource,
    export,
)
from loomhouse.storage.warehouse import MAX_SEGMENTS, Warehouse


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("loomhouse").setLevel(logging.INFO)
    args.run(build_session(), args)


def _run_adopt(spark: SparkSession, args: Namespace) -> None:
    """Initialize a warehouse from the four tables of an existing star schema."""
    adopt_star(Warehouse(spark, args.warehouse), _get_input_tables(spark, args))


def _run_load(spark: SparkSession, args: Namespace) -> None:
    """Load the source extracts into the star schema."""
    warehouse = Warehouse(spark, args.warehouse)
    for counts in load_warehouse(
        _read_input_extracts(spark, args),
        warehouse,
        args.run_time,
        _build_merge_policy(args),
    ):
        print(json.dumps(asdict(counts)))


def _run_backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill each order system's full history, publishing one year at a time."""
    for extract in _read_input_extracts(spark, args):
        backfill(
            extract,
            Warehouse(spark, args.warehouse),
            args.run_time,
            _build_merge_policy(args),
        )


def _run_refresh(spark: SparkSession, args: Namespace) -> None:
    """Refresh the customer report."""
    warehouse = _open_existing_warehouse(spark, args)
    policy = RefreshPolicy(
        args.favourites_from, args.mark_follows_facts, args.start_feed
    )
    star = StarSchema.read(warehouse.snapshot())
    status = refresh_report(
        star, warehouse, args.run_date, policy, rebuild=args.rebuild
    )
    print(json.dumps(asdict(status), default=str))


def _run_nightly(spark: SparkSession, args: Namespace) -> None:
    """Load the source extracts, then refresh the report."""
    extracts = _read_input_extracts(spark, args)
    warehouse = Warehouse(spark, args.warehouse)
    policy = _build_merge_policy(args)
    load_and_refresh(
        extracts,
        warehouse,
        args.run_time,
        policy,
        args.favourites_from,
        start_feed=args.start_feed,
    )


def _run_erase(spark: SparkSession, args: Namespace) -> None:
    """Erase dormant customers' personal data and list folders from older versions that may still contain it."""
    extracts = read_extracts(_get_input_tables(spark, args))
    warehouse = _open_existing_warehouse(spark, args)
    erasure = erase_dormant_customers(
        extracts, warehouse, args.run_time, args.idle_months
    )
    print(
        json.dumps(
            {
                "erased_rows": erasure.erased_rows,
                "folders_to_remove": erasure.folders_to_remove,
            }
        )
    )


def _run_repair(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate dimension rows by natural key. Run `refresh --rebuild` afterwards."""
    deduplicate_dimensions(_open_existing_warehouse(spark, args)).groupBy(
        "repointed", "surplus"
    ).count().show()


def _run_compact(spark: SparkSession, args: Namespace) -> None:
    """Compact tables by applying amendments and merging the small segments appended by streams and logs."""
    compact_tables(_open_existing_warehouse(spark, args), args.max_segments)


def _run_unused(spark: SparkSession, args: Namespace) -> None:
    """List data folders not referenced by recent versions. Nothing is deleted."""
    for folder in find_unreferenced_folders(
        _open_existing_warehouse(spark, args), args.keep_versions
    ):
        print(folder)


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that updates a warehouse table from files arriving in a folder."""
    job = STREAMS[args.name](
        TableFolder(spark, args.sources, args.format, args.files_per_batch)
    )
    job.start(Warehouse(spark, args.warehouse), args.interval).awaitTermination()


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a warehouse or a folder of tables."""
    query = QUERIES[args.name]
    options = {
        param.name: param.default
        for param in list(inspect.signature(query).parameters.values())[2:]
    }
    if unknown := sorted(set(dict(args.set)) - set(options)):
        raise SystemExit(
            f"{args.name} has no option {unknown[0]}; it takes: {', '.join(options) or 'none'}"
        )
    _write_output(
        query(
            spark,
            args.data,
            **{name: _parse_value(text, options[name]) for name, text in args.set},
        ),
        args,
    )


def _run_sql(spark: SparkSession, args: Namespace) -> None:
    """Run Spark SQL over the published tables."""
    _open_existing_warehouse(spark, args).snapshot(args.version).create_views()
    _write_output(spark.sql(args.statement), args)


def _open_existing_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    warehouse = Warehouse(spark, args.warehouse)
    if not warehouse.snapshot().tables:
        raise SystemExit(f"nothing has been published in {warehouse.root}")
    return warehouse


def _get_input_tables(spark: SparkSession, args: Namespace) -> TableSource:
    if args.sources:
        return TableFolder(spark, args.sources, args.format)
    return CatalogTables(spark, dict(args.table))


def _read_input_extracts(spark: SparkSession, args: Namespace) -> list[Extract]:
    systems = [
        system
        for system in ORDER_SYSTEMS
        if not args.system or system.name in args.system
    ]
    return read_extracts(_get_input_tables(spark, args), systems)


def _build_merge_policy(args: Namespace) -> MergePolicy:
    return MergePolicy(args.on_duplicate, args.changed_only, args.quarantine_null_keys)


def _write_output(df: DataFrame, args: Namespace) -> None:
    if args.output:
        export(df, args.output, args.format)
    elif args.output_table:
        df.writeTo(args.output_table).create()
    else:
        df.show(truncate=40)


def _parse_value(text: str, default: object) -> object:
    """Parse `text` as the same type as `default`."""
    if isinstance(default, tuple):
        return tuple(_parse_value(part, default[0]) for part in text.split(","))
    if isinstance(default, date):
        return type(default).fromisoformat(text)
    return text if default is None else type(default)(text)


def _parse_assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _add_warehouse_option(parser: ArgumentParser) -> None:
    parser.add_argument("--warehouse", required=True, help="the warehouse's folder")


def _add_format_option(parser: ArgumentParser) -> None:
    parser.add_argument("--format", choices=FORMAT_OPTIONS, default="parquet")


def _add_output_options(parser: ArgumentParser) -> None:
    output_group = parser.add_mutually_exclusive_group()
    output_group.add_argument(
        "--output",
        help="a new folder for the result; without it, the first rows are shown",
    )
    output_group.add_argument(
        "--output-table", help="a new catalog table for the result"
    )
    _add_format_option(parser)


def _add_input_options(parser: ArgumentParser) -> None:
    input_group = parser.add_mutually_exclusive_group(required=True)
    input_group.add_argument("--sources", help="the folder of input tables")
    input_group.add_argument(
        "--table",
        type=_parse_assignment,
        action="append",
        metavar="TABLE=CATALOG_TABLE",
    )
    _add_format_option(parser)


def _add_run_time_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=datetime.now(),
        help="the load time to stamp; pass the same one when retrying (default: now)",
    )


def _add_load_options(parser: ArgumentParser) -> None:
    _add_input_options(parser)
    _add_run_time_option(parser)
    parser.add_argument(
        "--system",
        choices=[system.name for system in ORDER_SYSTEMS],
        action="append",
        help="default: all",
    )
    parser.add_argument(
        "--on-duplicate",
        type=OnDuplicate,
        choices=OnDuplicate,
        default=OnDuplicate.LATEST,
    )
    parser.add_argument(
        "--changed-only",
        action="store_true",
        help="stamp only rows whose values change",
    )
    parser.add_argument(
        "--quarantine-null-keys",
        action="store_true",
        help="load only rows with whole keys",
    )


def _add_report_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--favourites-from",
        type=FavouritesScope,
        choices=FavouritesScope,
        default=FavouritesScope.DELTA,
    )
    parser.add_argument(
        "--start-feed",
        action="store_true",
        help="from now on, keep a feed of the report's changes",
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="loomhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *option_groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    add_command(
        "nightly",
        _run_nightly,
        _add_warehouse_option,
        _add_load_options,
        _add_report_options,
    )
    add_command("load", _run_load, _add_warehouse_option, _add_load_options)
    add_command("backfill", _run_backfill, _add_warehouse_option, _add_load_options)

    refresh = add_command(
        "refresh", _run_refresh, _add_warehouse_option, _add_report_options
    )
    refresh.add_argument("--run-date", type=date.fromisoformat, default=date.today())
    refresh.add_argument(
        "--rebuild", action="store_true", help="start from an empty report"
    )
    refresh.add_argument(
        "--mark-follows-facts",
        action="store_true",
        help="use after --changed-only loads",
    )

    erase = add_command(
        "erase",
        _run_erase,
        _add_warehouse_option,
        _add_input_options,
        _add_run_time_option,
    )
    erase.add_argument("--idle-months", type=int, default=24)

    add_command("adopt", _run_adopt, _add_warehouse_option, _add_input_options)
    add_command("repair", _run_repair, _add_warehouse_option)
    compact = add_command("compact", _run_compact, _add_warehouse_option)
    compact.add_argument("--max-segments", type=int, default=MAX_SEGMENTS)
    unused = add_command("unused", _run_unused, _add_warehouse_option)
    unused.add_argument("--keep-versions", type=int, required=True)

    stream = add_command(
        "stream", _run_stream, _add_warehouse_option, _add_format_option
    )
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--sources", required=True, help="the folder in which files arrive"
    )
    stream.add_argument(
        "--interval", help="such as '5 minutes'; without it, stop when nothing is left"
    )
    stream.add_argument("--files-per-batch", type=int)

    query = add_command("query", _run_query, _add_output_options)
    query.add_argument("name", choices=QUERIES, metavar="NAME", help=", ".join(QUERIES))
    query.add_argument(
        "--data", required=True, help="a warehouse or a folder of tables"
    )
    query.add_argument(
        "--set",
        type=_parse_assignment,
        action="append",
        default=[],
        metavar="OPTION=VALUE",
    )

    sql = add_command("sql", _run_sql, _add_warehouse_option, _add_output_options)
    sql.add_argument("statement")
    sql.add_argument(
        "--version", type=int, help="read an earlier version of the warehouse"
    )
    return parser
