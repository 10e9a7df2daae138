"""Command-line interface for the full pipeline, its individual stages and the predefined queries."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from arpent.plans import mart
from arpent.plans.backfill import YearlyRankings
from arpent.plans.ingest import ingest_files, read_input_files
from arpent.plans.merge import SalesLedger
from arpent.plans.publish import inventory, load_warehouse, publish
from arpent.plans.purchasing import store_purchasing_power
from arpent.plans.reconcile import reconcile
from arpent.plans.run import AffordabilityRun, RunSettings
from arpent.queries.catalog import discover_queries
from arpent.reports.coverage import geo_level_counts, preview_commune_incomes
from arpent.rules import (
    DEFAULT_DEPARTMENTS,
    DEFAULT_RULES,
    DEFAULT_YEAR,
    MIN_SALES,
    CleaningRules,
    parse_departments,
)
from arpent.schemas import INCOME_HEADER
from arpent.scratch import materialize
from arpent.session import create_session
from arpent.sources.datasets import Store
from arpent.sources.indicators import profile_indicators, read_indicators
from arpent.sources.tables import create_small_table
from arpent.sources.transactions import validate_transactions
from arpent.sources.warehouse import Warehouse
from arpent.streaming.files import ingest_arriving_files
from arpent.streaming.runner import run_available_now, start

# Exit status for a command that completed but failed a data quality check.
EXIT_DATA_ERROR = 3

_ALL = "all"

# Reports shown after each stage -> their sort columns.
_INGESTION_REPORTS = {
    "refused_files": ["file_name"],
    "cleaning_funnel": ["departement"],
    "price_summary": ["departement", "type_local"],
    "top_expensive_communes": ["departement", "place"],
}
_INCOME_REPORTS = {
    "join_match_rate": ["departement"],
    "top_affordable_communes": ["departement", "place"],
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("arpent").setLevel(logging.INFO)
    return args.command(create_session(), args) or 0


def _run(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run the full pipeline, from input files to the ranking."""
    settings = RunSettings(
        work_dir=args.work,
        lake_dir=args.lake,
        database=args.database,
        warehouse_dir=args.warehouse,
        departments=args.departments,
        years=args.years,
        rules=args.price_band,
        min_sales=args.min_sales,
        income_header=args.income_header,
        run_id=args.run_id,
        stated_year=args.stated_year,
    )
    run = AffordabilityRun.from_files(
        spark, args.transactions, args.indicators, settings
    )
    run.execute()
    _show_reports(run.work, _INGESTION_REPORTS | _INCOME_REPORTS, args.rows)
    return _build_and_check_ranking(run.warehouse, args)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest transaction files and write clean sales and commune prices."""
    store = Store(spark, args.work)
    ingest_files(
        args.transactions,
        store,
        args.departments,
        args.years,
        args.price_band,
        args.stated_year,
    )
    _show_reports(store, _INGESTION_REPORTS, args.rows)


def _purchasing_power(spark: SparkSession, args: argparse.Namespace) -> None:
    """Join stored prices to incomes."""
    store = Store(spark, args.work)
    indicators = read_indicators(spark, args.indicators, args.income_header)
    store_purchasing_power(store, indicators, args.departments)
    _show_reports(store, _INCOME_REPORTS, args.rows)


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy all processed datasets to the lake."""
    lake = Store(spark, args.lake)
    publish(Store(spark, args.work), lake)
    _show("lake", inventory(lake).orderBy("dataset", "departement", "annee"), args.rows)


def _reconcile(spark: SparkSession, args: argparse.Namespace) -> int:
    """List the departments whose published data is missing, stale or orphaned."""
    audit = reconcile(Store(spark, args.work), Store(spark, args.lake))
    mismatches = materialize(audit.filter("status <> 'current'"))
    _show(
        "not current", mismatches.orderBy("dataset", "departement", "annee"), args.rows
    )
    return 0 if mismatches.isEmpty() else EXIT_DATA_ERROR


def _rank(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load the warehouse from the lake, then rebuild and validate the ranking."""
    warehouse = Warehouse(spark, args.database, args.warehouse)
    load_warehouse(Store(spark, args.lake), warehouse, args.min_sales)
    return _build_and_check_ranking(warehouse, args)


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill a separate national ranking for each year."""
    store = Store(spark, args.work)
    indicators = read_indicators(spark, args.indicators, args.income_header)
    lines = read_input_files(args.transactions, store, args.years)
    rankings = YearlyRankings(store)
    rankings.backfill(lines, indicators, args.years, args.price_band, args.min_sales)
    _show("ranked markets", rankings.mart.read().groupBy("annee").count(), args.rows)


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream transaction files from a landing folder, updating raw lines, clean sales and prices."""
    store = Store(spark, args.work)
    ledger = None if args.raw_only else SalesLedger(store, args.price_band)
    job = ingest_arriving_files(spark, args.landing, store, ledger)
    if args.once:
        run_available_now(spark, job, args.checkpoint)
    else:
        start(spark, job, args.checkpoint, processingTime="1 minute").awaitTermination()


def _validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate the headers and row structure of transaction files."""
    _show(
        "files",
        validate_transactions(spark, args.transactions).orderBy("file_name"),
        args.rows,
    )


def _explore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Profile an indicator file and preview the first communes of the selected departments."""
    indicators = read_indicators(spark, args.indicators, args.income_header)
    codes = [(code,) for code in parse_departments(args.preview)]
    preview = preview_commune_incomes(
        indicators, create_small_table(spark, codes, "departement string")
    )
    _show(
        "columns",
        profile_indicators(spark, args.indicators).orderBy("column_no"),
        args.rows,
    )
    _show("levels", geo_level_counts(indicators).orderBy("place"), args.rows)
    _show("communes", preview.orderBy("departement", "place"), args.rows)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query on a folder of input tables."""
    result = discover_queries()[args.name].run(spark, args.data)
    if args.output is None:
        _show(args.name, result, args.rows)
    else:
        result.write.parquet(args.output)


def _build_and_check_ranking(warehouse: Warehouse, args: argparse.Namespace) -> int:
    if args.extract is not None:
        mart.export_mart(warehouse, args.extract)
    checks = warehouse.table(mart.CHECKS_TABLE)
    _show(
        mart.CHECKS_TABLE,
        checks.orderBy("model", "check_name", "column_name"),
        args.rows,
    )
    return 0 if checks.filter("NOT passed").isEmpty() else EXIT_DATA_ERROR


def _show_reports(store: Store, reports: dict[str, list[str]], limit: int) -> None:
    for name, sort_cols in reports.items():
        _show(name, store.report(name).orderBy(*sort_cols), limit)


def _show(title: str, df: DataFrame, limit: int) -> None:
    print(title)
    df.show(limit, truncate=False)


def _parse_departments_arg(text: str) -> list[str] | None:
    return None if text == _ALL else parse_departments(text)


def _parse_years_arg(text: str) -> list[int] | None:
    return None if text == _ALL else [int(year) for year in text.split(",")]


def _parse_price_band_arg(text: str) -> CleaningRules:
    low, high = map(float, text.split(","))
    return CleaningRules(min_price_m2=low, max_price_m2=high)


def _get_option_specs() -> dict[str, dict]:
    list_help = f"comma-separated, or '{_ALL}' (default: %(default)s)"
    default_band = f"{DEFAULT_RULES.min_price_m2:g},{DEFAULT_RULES.max_price_m2:g}"
    return {
        "--transactions": dict(
            required=True, nargs="+", help="files, folders or glob patterns"
        ),
        "--indicators": dict(required=True, help="the indicator file"),
        "--income-header": dict(
            default=INCOME_HEADER, help="its column of median incomes"
        ),
        "--landing": dict(
            required=True, help="folder into which finished files are moved"
        ),
        "--checkpoint": dict(
            required=True, help="folder that remembers the files already seen"
        ),
        "--once": dict(
            action="store_true", help="stop when the files that are there are done"
        ),
        "--raw-only": dict(
            action="store_true", help="store the lines without cleaning them"
        ),
        "--work": dict(required=True, help="folder of the processed datasets"),
        "--lake": dict(required=True, help="folder that they are published to"),
        "--database": dict(default=RunSettings.database, help="catalog database"),
        "--warehouse": dict(
            help="folder of the catalog tables (default: the catalog's own)"
        ),
        "--extract": dict(help="folder to export the mart to, as comma-separated text"),
        "--departments": dict(
            type=_parse_departments_arg, default=DEFAULT_DEPARTMENTS, help=list_help
        ),
        "--years": dict(
            type=_parse_years_arg, default=str(DEFAULT_YEAR), help=list_help
        ),
        "--stated-year": dict(
            type=int, help="the year of all files, whatever their names"
        ),
        "--price-band": dict(
            type=_parse_price_band_arg,
            default=default_band,
            help="per m2 (default: %(default)s)",
        ),
        "--min-sales": dict(
            type=int, default=MIN_SALES, help="least sales to rank a commune"
        ),
        "--run-id": dict(help="give the same id again to resume a stopped run"),
        "--preview": dict(default="91", help="departments to preview, comma-separated"),
        "name": dict(
            choices=sorted(discover_queries()),
            metavar="name",
            help="one of: %(choices)s",
        ),
        "--data": dict(required=True, help="folder of the input tables"),
        "--output": dict(help="new folder to write the result to, as Parquet"),
        "--rows": dict(type=int, default=200, help="most rows to print per table"),
    }


def _build_parser() -> argparse.ArgumentParser:
    cleaning_flags = ["--transactions", "--work", "--years", "--price-band"]
    ingest_flags = [*cleaning_flags, "--departments", "--stated-year"]
    income_flags = ["--indicators", "--income-header"]
    ranking_flags = ["--lake", "--database", "--warehouse", "--min-sales", "--extract"]
    watch_flags = ["--landing", "--work", "--checkpoint", "--once", "--raw-only"]
    commands = {
        "run": (_run, [*ingest_flags, *income_flags, *ranking_flags, "--run-id"]),
        "ingest": (_ingest, ingest_flags),
        "purchasing-power": (
            _purchasing_power,
            [*income_flags, "--work", "--departments"],
        ),
        "publish": (_publish, ["--work", "--lake"]),
        "reconcile": (_reconcile, ["--work", "--lake"]),
        "rank": (_rank, ranking_flags),
        "backfill": (_backfill, [*cleaning_flags, *income_flags, "--min-sales"]),
        "watch": (_watch, [*watch_flags, "--price-band"]),
        "validate": (_validate, ["--transactions"]),
        "explore": (_explore, [*income_flags, "--preview"]),
        "query": (_query, ["name", "--data", "--output"]),
    }
    options = _get_option_specs()
    parser = argparse.ArgumentParser(prog="arpent", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (command, flags) in commands.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for flag in [*flags, "--rows"]:
            subparser.add_argument(flag, **options[flag])
    return parser
