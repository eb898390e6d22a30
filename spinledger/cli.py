"""The command line: ``python -m spinledger <command>``. A failure gives exit status 1."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import datetime
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from spinledger.functions.times import utc_now
from spinledger.learning import queries as learning
from spinledger.models import queries as models
from spinledger.models.tables import Tables
from spinledger.plans import extraction, refresh
from spinledger.plans import queries as plans
from spinledger.plans.configured import FeedSettings
from spinledger.plans.erasure import erase_inactive
from spinledger.plans.full_run import run_etl
from spinledger.plans.increments import SalesWithPayouts
from spinledger.plans.publish import publish_gold
from spinledger.plans.reporting import refresh_reports
from spinledger.plans.sync import sync_sales
from spinledger.quality import overrides
from spinledger.quality import queries as quality
from spinledger.quality.landed import detect_run_mode
from spinledger.reports import queries as reports
from spinledger.runtime.session import map_concurrently, build_session
from spinledger.schemas import get_layer_tables
from spinledger.sources import queries as sources
from spinledger.sources.feeds import SETTLEMENTS_FOLDER, FeedInputs
from spinledger.sources.inputs import read_for_parsing, read_rule_table, read_rules
from spinledger.sources.pos_pages import read_pages
from spinledger.sources.pos_service import PosService
from spinledger.sources.pos_stand_in import create_mock_service
from spinledger.sources.watched import watch_folder
from spinledger.storage.database import Database
from spinledger.storage.warehouse import Warehouse
from spinledger.streaming.arrivals import ingest_new_files
from spinledger.streaming.ledger import CategorizedLedger
from spinledger.streaming.payouts import SalePayouts
from spinledger.streaming.revenue import HourlyRevenue
from spinledger.streaming.settlements import SettlementState

PASSWORD_ENV_VAR = "JDBC_PASSWORD"

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (sources, models, quality, reports, learning, plans)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and name[0] != "_"
    and "data_dir" in function.__annotations__
}

# Each stream's job, the raw tables that it follows, and the fixed tables that it needs.
STREAMS = {
    "settlement_state": (SettlementState, ["raw_bank2"], []),
    "hourly_revenue": (HourlyRevenue, ["raw_pos"], []),
    "sale_payouts": (SalePayouts, ["raw_pos", "raw_bank2"], []),
    "categorized_ledger": (
        CategorizedLedger,
        ["raw_bank1", "raw_bank3"],
        ["category_rules", "category_overrides"],
    ),
}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command, and return its exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    return int(
        bool(
            options.command(
                SparkSession.getActiveSession() or build_session(options.master),
                options,
            )
        )
    )


def _run(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Land the feeds, then rebuild the silver, rules and gold layers."""
    settings = FeedSettings.read(options.config)
    summary = run_etl(
        Warehouse(spark, options.warehouse),
        FeedInputs(
            spark,
            options.landing,
            {**settings.folders, **_pairs(options.folders)},
            settings.endings,
        ),
        read_rules(spark, options.rules) if options.rules else None,
        service=_create_pos_service(options) if options.service else None,
        mode=options.mode,
        feeds=options.feeds,
        configured=settings.feeds,
        strict=options.strict,
    )
    print(f"{summary.mode} run")
    for name, feed in summary.feeds.items():
        print(f"{name:<22}{feed.status:<14}{feed.detail}")
    _print_loads(summary.loads)
    return summary.failed


def _sync(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Request each company's sales since its high-water mark, and land the new ones."""
    if options.service:
        service = _create_pos_service(options)
    else:
        recorded = read_pages(FeedInputs(spark, options.recorded).recorded_pages())
        service = create_mock_service(recorded.records, companies=options.companies)
    synced = sync_sales(Warehouse(spark, options.warehouse), service, options.now)
    _save_or_print(synced.windows, options, "synced_windows")
    if synced.failures.count:
        _save_or_print(synced.failures.rows, options, "failed_windows")
    return synced.failures.count > 0


def _refresh(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Rebuild the silver, rules and gold layers without landing anything."""
    rules = read_rules(spark, options.rules) if options.rules else None
    loads = refresh.refresh(
        Warehouse(spark, options.warehouse),
        rules,
        only=options.only,
        strict=options.strict,
    )
    _print_loads(loads)
    return refresh.find_failed_load(loads) is not None


def _reports(spark: SparkSession, options: argparse.Namespace) -> None:
    """Store all reports in the warehouse."""
    _print_row_counts(refresh_reports(Warehouse(spark, options.warehouse)))


def _import(spark: SparkSession, options: argparse.Namespace) -> None:
    """Start a warehouse from the raw tables of a data folder."""
    warehouse = Warehouse(spark, options.warehouse)

    def copy(name: str) -> tuple[str, int]:
        return name, warehouse.raw(name).import_rows(
            read_for_parsing(spark, options.data, name)
        )

    _print_row_counts(dict(map_concurrently(spark, copy, get_layer_tables("raw"))))


def _migrate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Create missing tables, and add to the stored rule tables the columns that they lack."""
    warehouse = Warehouse(spark, options.warehouse)
    warehouse.create_missing()
    for name in get_layer_tables("rules"):
        print(
            f"{name:<22}added {', '.join(warehouse.table(name).add_missing_columns()) or 'nothing'}"
        )


def _superseded(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the folders of replaced rows, which can be cleared once no reader needs them."""
    for path in Warehouse(spark, options.warehouse).superseded_loads():
        print(path)


def _erase(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Erase the personal data of inactive customers. It fails until the replaced folders that it lists are removed."""
    erasure = erase_inactive(Warehouse(spark, options.warehouse), options.before)
    _print_row_counts(dict(erasure.changes.groupBy("action").count().collect()))
    for path in erasure.left_over:
        print(f"still to be removed: {path}")
    return bool(erasure.left_over)


def _plan(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show which periods to request from the banks and the point-of-sale service."""
    tables = Tables.open(spark, options.folder)
    modes = [options.mode or detect_run_mode(tables.layer("raw"))]
    now = options.now or utc_now()
    _save_or_print(
        tables.apply(extraction.statement_windows, today=now.date(), modes=modes),
        options,
        "statement_windows",
    )
    _save_or_print(
        tables.apply(extraction.api_windows, now=now, modes=modes),
        options,
        "api_windows",
    )


def _audit(spark: SparkSession, options: argparse.Namespace) -> None:
    """Count the manual overrides that still match a transaction, and list the others."""
    tables = Tables.open(spark, options.folder).keep("ledger", "cd_transacao")
    tables.apply(overrides.audit).show()
    _save_or_print(tables.apply(overrides.orphans), options, "orphan_overrides")


def _preview(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show which transactions other categorization rules would move, without storing anything."""
    proposed = read_rule_table(spark, options.proposal, "category_rules")
    _save_or_print(
        quality.preview_rule_change(spark, options.folder, proposed),
        options,
        "moved_transactions",
    )


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show or save a table, check, report or prediction."""
    rows = QUERIES[options.name](spark, options.folder)
    if options.output:
        rows.write.parquet(options.output)
    else:
        rows.show(options.rows, truncate=False)


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Replace the gold tables in the dashboards' database."""
    login = (
        {"user": options.user, "password": os.environ[PASSWORD_ENV_VAR]}
        if options.user
        else {}
    )
    database = Database(options.url, options.schema, _pairs(options.options) | login)
    _print_row_counts(publish_gold(Warehouse(spark, options.warehouse), database))


def _merge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Bring the table of sales and their payout status up to date with what has landed since."""
    warehouse = Warehouse(spark, options.warehouse)
    target = SalesWithPayouts(spark, warehouse.live_folder("sales_with_payouts"))
    merged_at = target.catch_up(
        warehouse.table("raw_pos"), warehouse.table("raw_bank2")
    )
    target.read(changes_of=merged_at).groupBy("change").count().show()


def _watch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Land settlement reports as they arrive in their landing folder."""
    warehouse = Warehouse(spark, options.warehouse)
    lines = watch_folder(
        spark,
        options.landing,
        _pairs(options.folders).get(SETTLEMENTS_FOLDER, SETTLEMENTS_FOLDER),
    )
    _await_termination(
        ingest_new_files(
            lines,
            warehouse.raw("raw_bank2"),
            warehouse.live_folder("arrivals"),
            every=options.every,
        )
    )


def _follow(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep a table up to date as rows land in the raw layer."""
    warehouse = Warehouse(spark, options.warehouse)
    warehouse.create_missing(get_layer_tables("raw"))
    job, followed, fixed = STREAMS[options.stream]
    inputs = [warehouse.table(name).read_stream() for name in followed] + [
        warehouse.stored(name) for name in fixed
    ]
    _await_termination(
        job(spark, warehouse.live_folder(options.stream)).start(
            *inputs, every=options.every
        )
    )


def _create_pos_service(options: argparse.Namespace) -> PosService:
    return PosService(options.service, options.companies, retries=options.retries)


def _await_termination(stream: StreamingQuery) -> None:
    try:
        stream.awaitTermination()
    finally:
        stream.stop()


def _pairs(settings: Sequence[str]) -> dict[str, str]:
    return dict(each.split("=", 1) for each in settings)


def _save_or_print(rows: DataFrame, options: argparse.Namespace, name: str) -> None:
    """Save all rows under their name in the output folder, or else print them all, a partition at a time."""
    if options.output:
        rows.write.parquet(f"{options.output}/{name}")
        return
    for row in chain([rows.columns], rows.toLocalIterator()):
        print(*row, sep="\t")


def _print_row_counts(sizes: dict[str, int]) -> None:
    for name, size in sizes.items():
        print(f"{name:<28}{size} rows")


def _print_loads(loads: Sequence[refresh.TableLoad]) -> None:
    for load in loads:
        size = (
            ""
            if load.row_count is None
            else f"{load.row_count} rows, {load.violations} violations"
        )
        print(f"{load.table:<22}{load.status:<14}{load.error or size}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="spinledger", description="A Spark warehouse for self-service laundries."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    commands = parser.add_subparsers(required=True)
    shared = {
        "warehouse": {"help": "the warehouse's folder"},
        "landing": {
            "help": "the folder that holds the landing folders or recorded input"
        },
        "folder": {"help": "a warehouse, or a data folder of <name>.parquet tables"},
        "--rules": {
            "help": "a folder with the three rule tables; without it the stored ones stay"
        },
        "--strict": {
            "action": "store_true",
            "help": "fail on unusable input, unreadable values and violations",
        },
        "--mode": {
            "choices": extraction.RUN_MODES,
            "help": "by default incremental once every raw table has rows",
        },
        "--rows": {"type": int, "default": 100, "help": "how many rows to show"},
        "--output": {"help": "a new folder for the whole result, as Parquet"},
        "--folders": {
            "nargs": "+",
            "default": [],
            "metavar": "NAME=PATH",
            "help": "landing folders kept elsewhere",
        },
        "--companies": {
            "nargs": "+",
            "default": [],
            "help": "tax ids of companies that have no sales yet",
        },
        "--retries": {
            "type": int,
            "default": 0,
            "help": "how often to ask again for a page after a transient failure",
        },
        "--now": {"type": datetime.fromisoformat, "help": "in UTC"},
        "--every": {
            "help": "keep running at an interval such as '1 minute', instead of ending when caught up"
        },
    }

    def command(handler: Callable, *names: str) -> argparse.ArgumentParser:
        own = commands.add_parser(
            handler.__name__.lstrip("_"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        own.set_defaults(command=handler)
        for name in names:
            own.add_argument(name, **shared[name])
        return own

    of_service = "--companies", "--retries"
    run = command(
        _run,
        "warehouse",
        "landing",
        "--folders",
        "--rules",
        "--mode",
        "--strict",
        *of_service,
    )
    run.add_argument(
        "--feeds", nargs="*", help="built-in or configured feeds; by default all"
    )
    run.add_argument(
        "--config",
        help="a TOML file with other folders and endings, and with feeds of your own",
    )
    run.add_argument(
        "--service",
        help="the base URL of the point-of-sale service, in place of recorded pages",
    )
    source = command(
        _sync, "warehouse", *of_service, "--now", "--output"
    ).add_mutually_exclusive_group(required=True)
    source.add_argument("--service", help="the base URL of the point-of-sale service")
    source.add_argument(
        "--recorded", help="a folder with recorded pages, whose sales a stand-in serves"
    )
    rebuild = command(_refresh, "warehouse", "--rules", "--strict")
    rebuild.add_argument(
        "--only",
        nargs="*",
        default=refresh.DERIVED_LAYERS,
        help="silver, gold, or names of their tables",
    )
    command(_reports, "warehouse")
    command(_import, "warehouse").add_argument(
        "data", help="a data folder with raw tables"
    )
    command(_migrate, "warehouse")
    command(_superseded, "warehouse")
    command(_erase, "warehouse").add_argument(
        "before", type=datetime.fromisoformat, help="the limit of activity, UTC"
    )
    command(_plan, "folder", "--mode", "--now", "--output")
    command(_audit, "folder", "--output")
    command(_preview, "folder", "--output").add_argument(
        "proposal", help="a folder with the proposed category_rules"
    )
    query = command(_query, "folder", "--rows", "--output")
    query.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="one of %(choices)s"
    )
    publish = command(_publish, "warehouse")
    publish.add_argument("url", help="the JDBC URL")
    publish.add_argument("--schema", help="an existing schema of the database")
    publish.add_argument(
        "--user",
        help=f"whose password is in the environment variable {PASSWORD_ENV_VAR}",
    )
    publish.add_argument(
        "--options",
        nargs="+",
        default=[],
        metavar="KEY=VALUE",
        help="Spark's JDBC options",
    )
    command(_merge, "warehouse")
    command(_watch, "warehouse", "landing", "--folders", "--every")
    command(_follow, "warehouse", "--every").add_argument("stream", choices=STREAMS)
    return parser
