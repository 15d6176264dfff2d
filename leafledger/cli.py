"""The command line: the whole pipeline, each of its steps, and any single job."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from leafledger.catalog import all_queries
from leafledger.frames import create_literal_df, union_by_name
from leafledger.model.columns import POSITION_COLUMNS, TEXT, schema
from leafledger.model.layouts import LAYOUTS, Layout
from leafledger.operators.ordered import sort_source_order
from leafledger.plans.audits.stored import audit_store
from leafledger.plans.loading import integration
from leafledger.plans.maintenance.change_log import build_change_log
from leafledger.plans.staging.jobs import InvalidWorkbookError, stage_workbooks
from leafledger.runtime import build_session, scratch_scope
from leafledger.sources.exports import write_delimited
from leafledger.sources.inputs import INPUT_SCHEMAS, scan_table
from leafledger.sources.warehouse import Warehouse
from leafledger.sources.workbooks import read_workbook_folder

STEPS = ("stage", "clean", "load")
_MAX_DISPLAY_ROWS = 100


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("leafledger").setLevel(logging.INFO)
    if args.command == "jobs":
        for name, query in all_queries().items():
            print(f"{name:28} {inspect.getdoc(query).splitlines()[0]}")
        return
    spark = SparkSession.getActiveSession() or build_session()
    with scratch_scope(spark):
        _output_result(args.action(spark, args), args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="leafledger", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="list the jobs that 'run' knows")

    def add_command(name: str, action, summary: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=action)
        subparser.add_argument(
            "--warehouse", required=name != "run", help="folder of the stored tables"
        )
        subparser.add_argument(
            "--output", help="new folder for the result; without it the top is shown"
        )
        subparser.add_argument(
            "--format", choices=["parquet", "tsv"], default="parquet"
        )
        return subparser

    integrate_parser = add_command(
        "integrate", _integrate, "take workbooks into the normalized store"
    )
    integrate_parser.add_argument(
        "--workbooks",
        nargs="+",
        type=_parse_key_value,
        default=[],
        metavar="KIND=FOLDER",
    )
    integrate_parser.add_argument(
        "--gazetteer", help="Parquet table of places, for plot coordinates"
    )
    integrate_parser.add_argument(
        "--register", help="Parquet table of published names, to correct typos"
    )
    integrate_parser.add_argument(
        "--strict", action="store_true", help="stop at a faulty workbook"
    )
    integrate_parser.add_argument(
        "--fresh", action="store_true", help="forget the workbooks staged before"
    )
    integrate_parser.add_argument(
        "--one-by-one", action="store_true", help="publish after every source"
    )
    integrate_parser.add_argument(
        "--sources", nargs="+", choices=LAYOUTS, default=integration.CORE_SOURCES
    )
    integrate_parser.add_argument("--steps", nargs="+", choices=STEPS, default=STEPS)
    integrate_parser.add_argument(
        "--sheets",
        nargs="+",
        type=_parse_key_value,
        default=[],
        metavar="SOURCE=SHEET",
        help="a source's own sheet names; repeat the source for each of its sheets",
    )

    add_command("audit", _audit, "check every key and rule of a store")
    table_parser = add_command("table", _table, "read a stored table, or list them all")
    table_parser.add_argument("name", nargs="?")
    add_command(
        "folders",
        _list_table_folders,
        "list the folders that the current release reads",
    )
    changes_parser = add_command(
        "changes", _list_changes, "list the cells that changed since an earlier release"
    )
    changes_parser.add_argument(
        "--since", type=int, help="its number; by default the last but one"
    )

    run_parser = add_command(
        "run", _run_query, "run one job on a folder of input tables"
    )
    run_parser.add_argument("job", choices=all_queries(), metavar="JOB")
    run_parser.add_argument("data_dir")
    return parser


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _resolve_layout(source: str, sheets: Sequence[tuple[str, str]]) -> Layout:
    sheet_overrides = [sheet for name, sheet in sheets if name == source]
    return (
        dataclasses.replace(LAYOUTS[source], sheets=sheet_overrides)
        if sheet_overrides
        else LAYOUTS[source]
    )


def _integrate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse(spark, args.warehouse)
    if "stage" in args.steps:
        layouts = [_resolve_layout(source, args.sheets) for source in args.sources]
        missing_kinds = {layout.kind for layout in layouts} - {
            kind for kind, _ in args.workbooks
        }
        if missing_kinds:
            raise SystemExit(
                f"Staging needs --workbooks of kind {', '.join(sorted(missing_kinds))}."
            )
        workbook_dfs = (
            read_workbook_folder(spark, folder, kind) for kind, folder in args.workbooks
        )
        workbooks = union_by_name(workbook_dfs)
        try:
            stage_workbooks(
                warehouse, workbooks, layouts, strict=args.strict, fresh=args.fresh
            )
        except InvalidWorkbookError as error:
            raise SystemExit(str(error)) from error
    if "clean" in args.steps:
        register = (
            scan_table(spark, args.register, ["binomial"]) if args.register else None
        )
        integration.clean_staged(warehouse, args.sources, register)
    if "load" in args.steps:
        gazetteer_schema = INPUT_SCHEMAS["gazetteer"]
        gazetteer = (
            scan_table(spark, args.gazetteer, gazetteer_schema.names)
            if args.gazetteer
            else create_literal_df(spark, [], gazetteer_schema)
        )
        integration.load_cleaned(
            warehouse, args.sources, gazetteer, one_by_one=args.one_by_one
        )
    return warehouse.current().load_counts()


def _audit(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return audit_store(Warehouse(spark, args.warehouse).current())


def _table(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    release = Warehouse(spark, args.warehouse).current()
    return release[args.name] if args.name else release.load_counts()


def _list_table_folders(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    release = Warehouse(spark, args.warehouse).current()
    folders = [
        (name, folder) for name in release for folder in sorted(release.folders(name))
    ]
    return create_literal_df(spark, folders, schema(table_name=TEXT, folder=TEXT))


def _list_changes(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse(spark, args.warehouse)
    current = warehouse.current()
    since = max(0, current.number - 1) if args.since is None else args.since
    if not 0 <= since <= current.number:
        raise SystemExit(f"The releases are numbered from 0 to {current.number}.")
    return build_change_log(warehouse.release(since), current)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    query = all_queries()[args.job]
    accepts_root = "root" in inspect.signature(query).parameters
    return query(
        spark, args.data_dir, **({"root": args.warehouse} if accepts_root else {})
    )


def _output_result(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output and args.format == "parquet":
        result.write.parquet(args.output)
        return
    if "source_row" in result.columns:
        result = sort_source_order(
            result, [name for name in POSITION_COLUMNS if name in result.columns]
        )
    if args.output:
        write_delimited(result, args.output)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=60)
