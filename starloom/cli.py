"""The command line: ``python -m starloom <command>``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starloom.catalog import jobs
from starloom.clock import Clock
from starloom.plans import build
from starloom.plans.gold import FACT_SALES
from starloom.plans.layers import StoredLayers
from starloom.plans.loads import Load, read_audit_log, unused_folders
from starloom.plans.silver import Rules
from starloom.quality.suites import run_all_checks
from starloom.session import build_session
from starloom.sources.tables import from_records
from starloom.sources.warehouse import Warehouse
from starloom.upkeep.reporting import define_reporting_views
from starloom.upkeep.retention import erase_inactive_customers


def _rules(args: argparse.Namespace) -> Rules:
    return Rules(args.date_rule, args.price_rule)


def _build(spark: SparkSession, args: argparse.Namespace, clock: Clock) -> DataFrame:
    """Load all three layers from extract files, publish them together and run every check."""
    warehouse = Warehouse(spark, args.target)
    load = (
        Load.resume(warehouse, build.BUILD_JOB)
        if args.resume
        else Load(warehouse, build.BUILD_JOB, clock)
    )
    return build.build(load, args.source, args.max_rejects, _rules(args)).orderBy(
        "layer", "object_name"
    )


def _load_bronze(
    spark: SparkSession, args: argparse.Namespace, clock: Clock
) -> DataFrame:
    """Replace the raw layer from extract files."""
    return build.refresh_bronze(
        Warehouse(spark, args.target), args.source, clock, args.max_rejects
    )


def _load_silver(
    spark: SparkSession, args: argparse.Namespace, clock: Clock
) -> DataFrame:
    """Replace the cleansed layer from the raw one, and with it the star if there is one."""
    warehouse = Warehouse(spark, args.target)
    if f"gold.{FACT_SALES}" in warehouse.snapshot():
        return build.refresh_silver_and_gold(warehouse, clock, _rules(args))
    return build.refresh_silver(warehouse, clock, rules=_rules(args))


def _load_gold(
    spark: SparkSession, args: argparse.Namespace, clock: Clock
) -> DataFrame:
    """Replace the star from the cleansed layer."""
    return build.refresh_gold(Warehouse(spark, args.target), clock)


def _refresh_gold(
    spark: SparkSession, args: argparse.Namespace, clock: Clock
) -> DataFrame:
    """Rebuild only those tables of the star whose cleansed inputs have been loaded since."""
    stale = build.refresh_stale_gold(Warehouse(spark, args.target), clock)
    rows = [
        {"object_name": name, "stale_inputs": ",".join(inputs)}
        for name, inputs in stale.items()
    ]
    return from_records(spark, rows, "object_name string, stale_inputs string")


def _check(spark: SparkSession, args: argparse.Namespace, clock: Clock) -> DataFrame:
    """Run every check and store the findings. Exits with status 1 if any check fails."""
    warehouse = Warehouse(spark, args.target)
    return run_all_checks(StoredLayers(warehouse, clock), warehouse)


def _audit(spark: SparkSession, args: argparse.Namespace, clock: Clock) -> DataFrame:
    """Show the rows, durations and errors of past loads, newest first."""
    return read_audit_log(Warehouse(spark, args.target)).orderBy(
        "run_time", "load_id", "attempt", ascending=False
    )


def _unused(spark: SparkSession, args: argparse.Namespace, clock: Clock) -> DataFrame:
    """List the folders that can be removed once no running load or reader needs them."""
    folders = unused_folders(Warehouse(spark, args.target))
    return from_records(
        spark, [{"folder": folder} for folder in folders], "folder string"
    )


def _erase(spark: SparkSession, args: argparse.Namespace, clock: Clock) -> DataFrame:
    """Erase the people who were last active before a date. Lists what is left to remove, and then exits with 1."""
    folders = erase_inactive_customers(
        Warehouse(spark, args.target), args.cutoff, clock
    )
    return from_records(
        spark, [{"folder": folder} for folder in folders], "folder string"
    )


def _compact(spark: SparkSession, args: argparse.Namespace, clock: Clock) -> DataFrame:
    """Rewrite a table that batches have fragmented into well-sized files."""
    warehouse = Warehouse(spark, args.target)
    warehouse.compact(args.table)
    return warehouse.table(args.table).groupBy().count()


def _sql(spark: SparkSession, args: argparse.Namespace, clock: Clock) -> DataFrame:
    """Run Spark SQL over the warehouse's tables, named like gold.fact_sales, and its reporting views."""
    warehouse = Warehouse(spark, args.target)
    for layer in {name.partition(".")[0] for name in warehouse.snapshot()}:
        if layer in args.query.lower():
            warehouse.create_views(layer)
    if "reporting." in args.query.lower():
        warehouse.create_views("gold")
        define_reporting_views(warehouse)
    return spark.sql(args.query)


def _run(spark: SparkSession, args: argparse.Namespace, clock: Clock) -> DataFrame:
    """Run a job on a warehouse or on a folder of source tables."""
    job = jobs()[args.job]
    offered = {
        "clock": clock,
        "warehouse": Warehouse(spark, args.target) if args.target else None,
    }
    accepted = inspect.signature(job).parameters
    return job(
        spark,
        args.data,
        **{name: value for name, value in offered.items() if name in accepted},
    )


def _parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--run-time", help="ISO time to stamp on loaded rows (default: now)"
    )
    common.add_argument(
        "--as-of", help="ISO date that counts as today (default: the run time's day)"
    )
    common.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing it",
    )
    common.add_argument(
        "--show",
        type=int,
        default=50,
        metavar="ROWS",
        help="how many rows to show (default: 50)",
    )
    target = argparse.ArgumentParser(add_help=False)
    target.add_argument("--target", required=True, help="root folder of the warehouse")
    source = argparse.ArgumentParser(add_help=False)
    source.add_argument(
        "--source", required=True, help="folder with the comma-separated extract files"
    )
    source.add_argument(
        "--max-rejects",
        type=int,
        help="fail if an extract has more bad lines than this",
    )
    rules = argparse.ArgumentParser(add_help=False)
    rules.add_argument(
        "--date-rule",
        choices=["null", "error"],
        default="null",
        help="what an impossible date gives",
    )
    rules.add_argument(
        "--price-rule",
        choices=["standard", "consistent"],
        default="standard",
        help="price repair",
    )

    parser = argparse.ArgumentParser(
        prog="starloom", description="Build, check and query the sales warehouse."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("jobs", help="List the jobs that 'run' knows.")

    def command(action, *parents: argparse.ArgumentParser) -> argparse.ArgumentParser:
        name = action.__name__.strip("_").replace("_", "-")
        added = commands.add_parser(
            name, help=action.__doc__, parents=[*parents, common]
        )
        added.set_defaults(action=action)
        return added

    command(_build, source, target, rules).add_argument(
        "--resume", action="store_true", help="finish a stopped build"
    )
    command(_load_bronze, source, target)
    command(_load_silver, target, rules)
    for action in (_load_gold, _refresh_gold, _check, _audit, _unused):
        command(action, target)
    command(_erase, target).add_argument("cutoff", type=date.fromisoformat)
    command(_compact, target).add_argument("table")
    command(_sql, target).add_argument("query")
    run = command(_run)
    run.add_argument("job", choices=jobs(), metavar="job")
    run.add_argument(
        "data", help="root folder of a warehouse, or folder of source tables"
    )
    run.add_argument(
        "--target",
        help="warehouse for the tables that the job stores (default: a trial one)",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in jobs().items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("starloom").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    result = args.action(spark, args, Clock.parse(args.run_time, args.as_of))
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    if args.command == "erase":
        return int(not result.isEmpty())
    return int(args.command == "check" and not result.filter("NOT passed").isEmpty())
