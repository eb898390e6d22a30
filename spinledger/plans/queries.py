"""Batch jobs that run against a working copy of a data directory.

Each job runs in full against a temporary warehouse and returns what it wrote there. The data
directory is never modified, so these jobs act as dry runs.
"""

from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinledger.functions.parsing import any_date, number
from spinledger.models import layouts
from spinledger.models.tables import Tables
from spinledger.operators.payloads import Field, read_fields
from spinledger.plans import extraction, ingest, refresh
from spinledger.plans.configured import FileFeed
from spinledger.plans.custom import Step, run_steps
from spinledger.plans.erasure import erase_inactive
from spinledger.plans.publish import configured_database, publish_gold
from spinledger.plans.sync import sync_sales
from spinledger.quality import rules
from spinledger.runtime.frames import create_literal_df, union_by_name
from spinledger.runtime.session import map_concurrently
from spinledger.schemas import TABLES
from spinledger.sources import bills, pos_pages, statements
from spinledger.sources.feeds import FeedInputs
from spinledger.sources.inputs import read_rules
from spinledger.sources.parsers import LINE_PARSER
from spinledger.sources.pos_service import PosService
from spinledger.sources.pos_stand_in import create_mock_service
from spinledger.storage.warehouse import Warehouse

# Default reference date for planning extraction windows.
PLANNING_DAY = date(2026, 5, 1)

# Default erasure cutoff: customers last active before this time have their personal data erased.
INACTIVE_BEFORE = datetime(2025, 1, 1)

# Example feeds: multiple directories, a mixed directory filtered by source, and a custom parser with a new table.
FILE_FEEDS = (
    FileFeed("settlements", "raw_bank2", ["bank2", "bank2/antigos"]),
    FileFeed("statements", "raw_bank1", ["downloads"], source="bank1_contacorrente"),
    FileFeed("notes", "raw_notes", ["bank3"], [".txt", ".ofx"], parser=LINE_PARSER),
)

# Human-readable fields that identify an ingested settlement.
SETTLEMENT_DIGEST_FIELDS = {
    key: Field(key)
    for key in (
        "stone_id",
        "no_da_parcela",
        "data_de_vencimento",
        "valor_bruto",
        "valor_liquido",
        "ultimo_status",
    )
}


def cycles_by_service(silver_cycles: DataFrame) -> DataFrame:
    """Count machine cycles by service type."""
    return silver_cycles.groupBy("tiposervico").count()


# One example of each step type, to use as templates for custom steps.
SALES_COUNT_STEPS = (
    Step(
        "sales_by_status",
        "sql",
        "SELECT status, count(*) AS sales FROM {silver_sales} GROUP BY status",
    ),
    Step(
        "large_sales",
        "sql_with_params",
        "SELECT tipopagamento, count(*) AS sales FROM {silver_sales} WHERE valor >= :minimum GROUP BY tipopagamento",
        {"minimum": 50},
    ),
    Step("cycles_by_service", "function", cycles_by_service),
)


def plan_statement_windows(
    spark: SparkSession, data_dir: str, today: date = PLANNING_DAY
) -> DataFrame:
    """Return the date windows to request from bank 1 and the card acquirer, for both run modes."""
    return Tables.open(spark, data_dir).apply(extraction.statement_windows, today=today)


def plan_api_windows(
    spark: SparkSession, data_dir: str, now: datetime | None = None
) -> DataFrame:
    """Return each company's sales extraction windows, for both run modes."""
    now = now or datetime.fromordinal(PLANNING_DAY.toordinal())
    return Tables.open(spark, data_dir).apply(extraction.api_windows, now=now)


def ingest_pos_api(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest new POS API records and return their lineage metadata."""
    landed_df = pos_pages.with_record_id(_land(spark, data_dir, ingest.land_pos))
    return landed_df.select(
        "basename", "run_id", "window_no", "page_no", "pos", "record_id", "hashid"
    )


def sync_planned_sales(
    spark: SparkSession,
    data_dir: str,
    now: datetime | None = None,
    service: PosService | None = None,
) -> DataFrame:
    """Fetch each company's sales since its high-water mark, ingest the new ones, and return per-window results.

    If ``service`` is omitted, a mock service serves the sales from the recorded API pages.
    """
    service = service or create_mock_service(
        pos_pages.read_pages(FeedInputs(spark, data_dir).recorded_pages()).records
    )
    now = now or datetime.fromordinal(PLANNING_DAY.toordinal())
    return sync_sales(Warehouse.working_copy(spark, data_dir), service, now).windows


def ingest_bank1_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest new rows from the bank 1 workbooks and return their fields as strings."""
    string_fields = {
        name: Field(field.path, fallback=field.fallback)
        for name, field in layouts.BANK1_LINE.items()
    }
    landed_df = _land(spark, data_dir, ingest.land_bank1_statements)
    return select_landed_fields(
        landed_df, string_fields, "file_name", "row_no"
    ).withColumnRenamed("datatransacao", "data")


def ingest_settlement_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest new settlement versions from the acquirer's reports and return their identifying fields as strings."""
    return select_landed_fields(
        _land(spark, data_dir, ingest.land_settlement_reports),
        SETTLEMENT_DIGEST_FIELDS,
        "file_id",
        "row_no",
    )


def ingest_card_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and return new purchases from the card bills."""
    fields = {
        key: Field(key, array=key == "valores_extraidos")
        for key in bills.RECORD_FIELDS
        if key != "arquivo"
    }
    return select_landed_fields(
        _land(spark, data_dir, ingest.land_card_bills), fields, "arquivo", "line_no"
    )


def ingest_bank3_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest new entries from the bank 3 statements and return them with dates and amounts parsed."""
    parsers = dict.fromkeys(statements.DATE_COLUMNS, any_date) | dict.fromkeys(
        statements.AMOUNT_COLUMNS, number
    )
    fields = {key: Field(key, parsers.get(key)) for key in statements.COLUMNS}
    return select_landed_fields(
        _land(spark, data_dir, ingest.land_bank3_statements),
        fields,
        "file_id",
        "entry_no",
    )


def ingest_configured_feeds(
    spark: SparkSession, data_dir: str, feeds: Sequence[FileFeed] = FILE_FEEDS
) -> DataFrame:
    """Ingest user-defined file feeds and return the total and appended record counts for each file."""
    context = ingest.IngestContext(
        Warehouse.working_copy(spark, data_dir), FeedInputs(spark, data_dir)
    )
    feeds_by_name = {feed.name: feed for feed in feeds}

    def ingest_feed(name: str) -> DataFrame:
        feeds_by_name[name].land(context)
        report_df = feeds_by_name[name].file_report(context.warehouse).read()
        return report_df.select(
            F.lit(name).alias("feed"), "file_id", "records", "appended"
        )

    return union_by_name(
        ingest.run_feeds_by_table(
            context.warehouse,
            {feed.name: feed.raw_table for feed in feeds},
            ingest_feed,
        ).values()
    )


def erase_inactive_customers(
    spark: SparkSession, data_dir: str, before: datetime = INACTIVE_BEFORE
) -> DataFrame:
    """Erase the personal data of inactive customers and return the raw rows that were deleted or redacted."""
    return erase_inactive(Warehouse.working_copy(spark, data_dir), before).changes


def load_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and store the rule tables, and return the rules in evaluation order."""
    warehouse = Warehouse.working_copy(spark, data_dir)
    refresh.raise_on_failure(
        refresh.refresh(warehouse, read_rules(spark, data_dir), only=())
    )
    return Tables(warehouse.stored).apply(rules.summary)


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the silver, rules and gold layers, and return each table's row and violation counts."""
    warehouse = Warehouse.working_copy(spark, data_dir)
    loads = refresh.raise_on_failure(
        refresh.refresh(warehouse, read_rules(spark, data_dir))
    )
    rows = [
        (TABLES[load.table].layer, load.table, load.row_count, load.violations)
        for load in loads
    ]
    return create_literal_df(
        spark,
        rows,
        "layer string, table_name string, row_count bigint, violations bigint",
    )


def custom_models(
    spark: SparkSession, data_dir: str, steps: tuple[Step, ...] = SALES_COUNT_STEPS
) -> DataFrame:
    """Materialize user-defined models, each a count per group, and return the union of their rows."""
    model_dfs = run_steps(
        Warehouse.working_copy(spark, data_dir), steps, Tables.open(spark, data_dir)
    )
    labeled_dfs = (df.select(F.lit(name), "*") for name, df in model_dfs.items())
    return union_by_name(
        df.toDF("model", "group_value", "row_count") for df in labeled_dfs
    )


def publish_to_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the gold layer, and return each table's row count in the target database."""
    warehouse = Warehouse.working_copy(spark, data_dir)
    with configured_database(spark) as database:
        refresh.raise_on_failure(
            refresh.refresh(warehouse, read_rules(spark, data_dir))
        )
        published_tables = {
            name: TABLES[name].stored_as for name in publish_gold(warehouse, database)
        }
        rows = [
            (name, table, database.count(spark, table))
            for name, table in published_tables.items()
        ]
    return create_literal_df(
        spark, rows, "table_name string, database_table string, row_count bigint"
    )


def select_landed_fields(
    landed_df: DataFrame, fields: dict[str, Field], *origin: str
) -> DataFrame:
    """Select the ``origin`` lineage columns, the given payload fields and the content hash, in that order."""
    return read_fields(landed_df, fields, *origin, "hashid").select(
        *origin, *fields, "hashid"
    )


def _land(
    spark: SparkSession,
    data_dir: str,
    feed: Callable[[ingest.IngestContext], ingest.FeedResult],
) -> DataFrame:
    return feed(
        ingest.IngestContext(
            Warehouse.working_copy(spark, data_dir), FeedInputs(spark, data_dir)
        )
    ).landed.rows
