"""Ingest the five feeds into the raw layer. Ingestion is idempotent, so an interrupted run is safe to retry."""

from collections import ChainMap
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import datetime
from enum import StrEnum, auto

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinledger.errors import FeedError
from spinledger.functions.times import utc_now
from spinledger.operators.grids import extract_table_records
from spinledger.plans.extraction import (
    get_sales_watermarks,
    plan_windows_from_watermarks,
)
from spinledger.quality.landed import INCREMENTAL
from spinledger.runtime.frames import format_examples
from spinledger.runtime.scratch import materialize
from spinledger.runtime.session import map_concurrently
from spinledger.sources import bills, pos_pages, statements
from spinledger.sources.exports import parse_export_records
from spinledger.sources.feeds import BANK3_FOLDER, SETTLEMENTS_FOLDER, FeedInputs
from spinledger.sources.landing import ANY_EXTENSION
from spinledger.sources.pos_service import PosService, plan_requests
from spinledger.sources.pos_source import fetch_pages
from spinledger.storage.raw import LandingResult, RawTable, to_json_payload
from spinledger.storage.warehouse import Warehouse


class FeedStatus(StrEnum):
    SUCCESS = auto()
    FAILED = auto()
    SKIPPED = auto()
    NOT_SELECTED = auto()


@dataclass(frozen=True)
class FeedResult:
    """A feed's final status and the records it appended."""

    status: FeedStatus
    detail: str = ""
    landed: LandingResult | None = None

    @property
    def appended(self) -> int:
        return self.landed.appended if self.landed else 0


@dataclass(frozen=True)
class IngestContext:
    """Context shared by all feeds in a run. With ``strict``, any invalid input fails its feed."""

    warehouse: Warehouse
    inputs: FeedInputs
    service: PosService | None = None
    mode: str = INCREMENTAL
    strict: bool = False
    started_at: datetime = field(default_factory=utc_now)

    def set_aside(self, audit_table: str, invalid_inputs: DataFrame) -> int:
        """Record invalid inputs in ``audit_table`` and return their count."""
        report = self.warehouse.record_findings(audit_table, invalid_inputs)
        if report.count and self.strict:
            raise FeedError(f"{audit_table}: {format_examples(report.rows)}")
        return report.count


def land_pos(run: IngestContext) -> FeedResult:
    """Ingest sales, machines, stores and customers from successful POS API runs.

    With a live service, the run mode determines which windows are fetched, and any failed request
    fails the feed. Otherwise, recorded pages are replayed. Recorded failures are historical, so they
    fail the feed only if no records were read.
    """
    raw_table = run.warehouse.raw("raw_pos")
    if run.service:
        windows = plan_windows_from_watermarks(
            get_sales_watermarks(raw_table),
            now=run.started_at,
            modes=[run.mode],
            companies=run.service.companies,
        )
        pages = fetch_pages(plan_requests(windows), run.service)
    else:
        pages = run.inputs.recorded_pages()
    parsed_pages = pos_pages.read_pages(pages)
    failure_count = run.set_aside("failed_requests", parsed_pages.failures)
    landed = raw_table.land(
        parsed_pages.records.withColumn("basename", F.col("entity")),
        pos_pages.RECORD_POSITION_COLUMNS,
        run.started_at,
    )
    if failure_count and (run.service or not landed.offered):
        return FeedResult(
            FeedStatus.FAILED,
            f"{failure_count} requests failed; {landed.appended} records landed",
            landed,
        )
    return build_feed_result(landed, failure_count)


def land_bank1_statements(run: IngestContext) -> FeedResult:
    """Ingest the data rows of the bank 1 statements, preserving each file's columns."""
    decoded = run.inputs.bank1_rows()
    rejected_count = run.set_aside("unread_workbooks", decoded.problems)
    records = extract_table_records(decoded.rows, "file_name")
    landed = run.warehouse.raw("raw_bank1").land_cells(
        records, ["file_name", "row_no"], run.started_at
    )
    if not landed.offered:
        decoded.raise_if_damaged()
    return build_feed_result(landed, rejected_count)


def land_settlement_reports(run: IngestContext) -> FeedResult:
    """Ingest the acquirer's reports. A settlement whose status has changed is appended as a new version."""
    reports = run.inputs.csv_files(SETTLEMENTS_FOLDER)
    return build_feed_result(
        land_exports(run.warehouse.raw("raw_bank2"), reports, run.started_at)
    )


def land_card_bills(run: IngestContext) -> FeedResult:
    """Ingest card bill purchases. If none of the bills yields a record, assume a layout change and fail the feed."""
    decoded = run.inputs.bill_lines()
    records = materialize(bills.extract_purchase_records(decoded.rows))
    empty_bills = bills.bills_without_records(decoded.rows, records).withColumn(
        "problem", F.lit("no records")
    )
    rejected_count = run.set_aside(
        "bills_without_records", empty_bills.unionByName(decoded.problems)
    )
    payloads = records.withColumn(
        "payload", to_json_payload(records, bills.RECORD_FIELDS)
    )
    landed = run.warehouse.raw("raw_bank1_cartao").land(
        payloads, ["arquivo", "line_no"], run.started_at
    )
    if rejected_count and not landed.offered:
        raise FeedError(f"none of the {rejected_count} card bills gave a record")
    return build_feed_result(landed, rejected_count)


def land_bank3_statements(run: IngestContext) -> FeedResult:
    """Ingest bank 3 statement entries. Amounts are stored as numbers, so their original formatting is lost."""
    parsed = statements.read_statements(
        run.inputs.csv_files(BANK3_FOLDER), endings=ANY_EXTENSION
    )
    rejected_count = run.set_aside("rejected_statements", parsed.rejected)
    # Match the date format of existing raw rows; otherwise they would be re-ingested as duplicates.
    formatted_dates = {
        name: F.expr(f"ifnull(string({name}) || ' 00:00:00', 'NaT')")
        for name in statements.DATE_COLUMNS
    }
    entries = statements.numbered(parsed.entries).withColumns(formatted_dates)
    payloads = entries.withColumn(
        "payload", to_json_payload(entries, statements.COLUMNS)
    )
    return build_feed_result(
        run.warehouse.raw("raw_bank3").land(
            payloads, ["file_id", "entry_no"], run.started_at
        ),
        rejected_count,
    )


def land_exports(
    raw_table: RawTable, files: DataFrame, extracted_at: datetime | None = None
) -> LandingResult:
    """Ingest each data row of the CSV exports as a JSON object keyed by column name."""
    return raw_table.land_cells(
        parse_export_records(files, endings=ANY_EXTENSION),
        ["file_id", "row_no"],
        extracted_at,
    )


@dataclass(frozen=True)
class Feed:
    """A feed's target raw table and ingestion function."""

    raw_table: str
    land: Callable[[IngestContext], FeedResult]


FEEDS = {
    "pos": Feed("raw_pos", land_pos),
    "bank1_statements": Feed("raw_bank1", land_bank1_statements),
    "settlement_reports": Feed("raw_bank2", land_settlement_reports),
    "card_bills": Feed("raw_bank1_cartao", land_card_bills),
    "bank3_statements": Feed("raw_bank3", land_bank3_statements),
}


def run_feeds_by_table[R](
    warehouse: Warehouse, table_by_feed: Mapping[str, str], run_feed: Callable[[str], R]
) -> dict[str, R]:
    """Run feeds concurrently across raw tables. Feeds that share a table run sequentially, in the order given."""

    def run_table_feeds(table: str) -> dict[str, R]:
        return {
            name: run_feed(name)
            for name, target_table in table_by_feed.items()
            if target_table == table
        }

    results = ChainMap(
        *map_concurrently(warehouse.spark, run_table_feeds, set(table_by_feed.values()))
    )
    return {name: results[name] for name in table_by_feed}


def build_feed_result(landed: LandingResult, rejected_count: int = 0) -> FeedResult:
    """Build the result for a feed that did not fail. A feed with no input records is marked as skipped."""
    detail = (
        f"{landed.appended} of {landed.offered} records were new"
        if landed.offered
        else "no records"
    )
    if rejected_count:
        detail += f"; {rejected_count} inputs were set aside"
    return FeedResult(
        FeedStatus.SUCCESS if landed.offered else FeedStatus.SKIPPED, detail, landed
    )
