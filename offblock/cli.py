"""Command-line interface. Results go to stdout as JSON Lines, and logs go to stderr.

The exit code is 0 on success, 1 if data or a run was rejected, and 2 for invalid arguments
such as a location that is missing required tables.
"""

import argparse
import json
import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from offblock.catalog import all_queries
from offblock.monitoring.transform_runs import run_outcomes
from offblock.operators.csv_lines import FREE_FORM, STRICT
from offblock.plans.backfill import load_backlog
from offblock.plans.ingest import (
    stage_uploads,
    stage_uploads_in_turn,
    stage_valid_lines,
)
from offblock.plans.lookups import (
    LOOKUPS,
    copy_kpis,
    export_kpis,
    look_up_kpis,
    service_date,
)
from offblock.plans.repair import repair_codes
from offblock.plans.run_log import Run, read_run_log
from offblock.plans.transform import create_tables, transform
from offblock.schemas import CORE_TABLES, FACTS, STAGING
from offblock.session import start_session
from offblock.sources.jdbc import Database
from offblock.sources.json_lines import as_json, write_json_lines
from offblock.sources.uploads import read_uploads
from offblock.sources.warehouse import MissingTableError, Warehouse
from offblock.streaming.service import UploadService

Command = Callable[[SparkSession, argparse.Namespace], int]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("offblock").setLevel(logging.INFO)
    try:
        return args.command(start_session(), args)
    except MissingTableError as error:
        parser.error(str(error))


def _init(spark: SparkSession, args: argparse.Namespace) -> int:
    """Create the staging, fact and KPI tables if they do not exist."""
    create_tables(Warehouse(spark, args.warehouse))
    return 0


def _ingest(spark: SparkSession, args: argparse.Namespace) -> int:
    """Validate flight CSV files and overwrite the staging table with the accepted data."""
    line_format = replace(
        FREE_FORM if args.free_form else STRICT,
        empty_time_is_unknown=args.allow_empty_times,
    )
    uploads = read_uploads(spark, args.paths, line_format)
    warehouse = Warehouse(spark, args.warehouse)
    if args.quarantine:
        _output_rows(stage_valid_lines(warehouse, uploads))
        return 0
    results_df = (stage_uploads_in_turn if args.in_turn else stage_uploads)(
        warehouse, uploads
    )
    _output_rows(results_df)
    return int(
        results_df.isEmpty() or not results_df.where("reason IS NOT NULL").isEmpty()
    )


def _transform(spark: SparkSession, args: argparse.Namespace) -> int:
    """Atomically upsert staged rows into the fact table and rebuild both KPI tables."""
    warehouse = Warehouse(spark, args.warehouse)
    warehouse.current().require(STAGING)
    return transform(warehouse, _run(args), args.incremental).exit_code


def _normalize_codes(spark: SparkSession, args: argparse.Namespace) -> int:
    """Normalize airline and airport codes in the fact table and rebuild the KPI tables."""
    warehouse = Warehouse(spark, args.warehouse)
    warehouse.current().require(FACTS)
    result = repair_codes(warehouse, _run(args))
    counts = {"respelled": result.respelled, "merged": result.merged}
    print(json.dumps({**counts, "refusal": result.outcome.cause}))
    return result.outcome.exit_code


def _run(args: argparse.Namespace) -> Run:
    return Run(args.run_id, args.service, args.env)


def _backfill(spark: SparkSession, args: argparse.Namespace) -> int:
    """Backfill from CSV files and publish their KPIs. Newer files take precedence."""
    outcome = load_backlog(Warehouse(spark, args.warehouse), args.paths)
    if outcome.exit_code:
        print(json.dumps({"refusal": outcome.cause}))
    return outcome.exit_code


def _watch(spark: SparkSession, args: argparse.Namespace) -> int:
    """Poll a directory for CSV files, validate them and update the fact and KPI tables."""
    service = UploadService(Warehouse(spark, args.warehouse))
    service.catch_up(args.inbox)
    while not args.once:
        time.sleep(args.every)
        service.catch_up(args.inbox)
    return 0


def _lookup_kpis(spark: SparkSession, args: argparse.Namespace) -> int:
    """Rank the rows of this KPI table for a given date."""
    _output_rows(
        look_up_kpis(Warehouse(spark, args.warehouse), args.lookup, args.date),
        args.output,
    )
    return 0


def _export(spark: SparkSession, args: argparse.Namespace) -> int:
    """Export both KPI tables to JSON Lines files or a database."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.target.startswith("jdbc:"):
        copy_kpis(warehouse, Database(args.target))
    else:
        export_kpis(warehouse, args.target)
    return 0


def _list_unused_folders(spark: SparkSession, args: argparse.Namespace) -> int:
    """List core table directories that recent releases no longer reference."""
    warehouse = Warehouse(spark, args.warehouse)
    for table in CORE_TABLES:
        for folder in warehouse.unused_folders(table, args.keep_releases):
            print(json.dumps({"table": table.name, "folder": folder}))
    return 0


def _list_runs(spark: SparkSession, args: argparse.Namespace) -> int:
    """List the transform runs on a warehouse with their outcomes."""
    _output_rows(run_outcomes(read_run_log(Warehouse(spark, args.warehouse))))
    return 0


def _run_query(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a job, audit, report or model on a dataset directory."""
    _output_rows(all_queries()[args.name](spark, args.data_dir), args.output)
    return 0


def _output_rows(df: DataFrame, output_dir: str | None = None) -> None:
    if output_dir:
        write_json_lines(df, output_dir)
        return
    for row in as_json(df).toLocalIterator():
        print(row.json_text)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="offblock", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    paths_kwargs = {"nargs": "+", "help": "CSV files, folders or globs"}
    output_kwargs = {
        "help": "write JSON Lines files into this new folder instead of printing"
    }

    def add_command(
        name: str, command: Command, needs_warehouse: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        if needs_warehouse:
            subparser.add_argument("warehouse", help="the folder of the tables")
        return subparser

    add_command("init", _init)

    ingest_parser = add_command("ingest", _ingest)
    ingest_parser.add_argument("paths", **paths_kwargs)
    ingest_parser.add_argument(
        "--free-form", action="store_true", help="accept dates like 15-Jan-2026"
    )
    ingest_parser.add_argument(
        "--allow-empty-times", action="store_true", help="read them as unknown"
    )
    policy_group = ingest_parser.add_mutually_exclusive_group()
    policy_group.add_argument(
        "--quarantine", action="store_true", help="reject lines, not whole files"
    )
    policy_group.add_argument(
        "--in-turn", action="store_true", help="keep only the newest good file"
    )

    transform_parser = add_command("transform", _transform)
    transform_parser.add_argument(
        "--incremental", action="store_true", help="redo only the changed dates"
    )
    for run_parser in (transform_parser, add_command("repair-codes", _normalize_codes)):
        run_parser.add_argument(
            "--run-id", default=Run().run_id, help="for the log; fresh by default"
        )
        run_parser.add_argument(
            "--service", default=Run.service, help="for the log: %(default)s"
        )
        run_parser.add_argument(
            "--env", default=Run.env, help="for the log: %(default)s"
        )

    add_command("backlog", _backfill).add_argument("paths", **paths_kwargs)

    watch_parser = add_command("watch", _watch)
    watch_parser.add_argument("inbox", help="the folder that files are moved into")
    polling_group = watch_parser.add_mutually_exclusive_group()
    polling_group.add_argument(
        "--every", type=float, default=60, help="seconds between looks for files"
    )
    polling_group.add_argument(
        "--once", action="store_true", help="load what has arrived and stop"
    )

    for lookup in LOOKUPS:
        lookup_parser = add_command(lookup.name, _lookup_kpis)
        lookup_parser.set_defaults(lookup=lookup)
        lookup_parser.add_argument(
            "--date", type=service_date, required=True, help="as yyyy-MM-dd"
        )
        lookup_parser.add_argument("--output", **output_kwargs)

    add_command("export", _export).add_argument("target", help="a folder or a JDBC URL")
    add_command("runs", _list_runs)
    add_command("unused", _list_unused_folders).add_argument(
        "--keep-releases", type=int, default=10
    )

    query_parser = add_command("query", _run_query, needs_warehouse=False)
    query_parser.add_argument(
        "name", choices=sorted(all_queries()), metavar="name", help="%(choices)s"
    )
    query_parser.add_argument("data_dir", help="the folder of the input tables")
    query_parser.add_argument("--output", **output_kwargs)
    return parser
