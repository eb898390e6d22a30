"""Incrementally extract sales into the raw layer, starting from each company's watermark."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spinledger.functions.times import utc_now
from spinledger.operators.payloads import read_fields
from spinledger.plans.extraction import (
    POS_SCHEDULE,
    Schedule,
    get_sales_watermarks,
    plan_windows_from_watermarks,
)
from spinledger.quality.landed import INCREMENTAL
from spinledger.runtime.frames import union_by_name
from spinledger.runtime.scratch import WriteResult, materialize, scratch_scope
from spinledger.sources.pos_pages import SALE_FILTERS, SALES, read_pages
from spinledger.sources.pos_service import PosService
from spinledger.sources.pos_source import fetch_pages
from spinledger.storage.raw import LandingResult
from spinledger.storage.warehouse import Warehouse

_WINDOW_KEYS = ("cnpj", "window_no")


@dataclass(frozen=True)
class SyncResult:
    """The outcome of a sync run. Both reports are stored in the warehouse's ``audit`` area."""

    windows: DataFrame
    """Each requested window, with its ``fetched`` and ``appended`` counts and the company's watermark (``new_mark``)."""
    failures: WriteResult
    """Each failed request, with its page, status and service response (``answer``)."""
    landed: LandingResult


def sync_sales(
    warehouse: Warehouse,
    service: PosService,
    now: datetime | None = None,
    *,
    mode: str = INCREMENTAL,
    schedule: Schedule[datetime] = POS_SCHEDULE,
) -> SyncResult:
    """Fetch each company's sales from its watermark up to ``now`` and ingest the new records.

    If a request fails, nothing is ingested for that company, so its watermark is unchanged and the next run retries. All
    others are ingested in one load. Watermarks are derived from the raw table, so an interrupted run is safe to retry.
    """
    raw_table = warehouse.raw("raw_pos")
    started_at = utc_now()
    with scratch_scope(warehouse.spark):
        window_options = {
            "now": now or started_at,
            "modes": [mode],
            "schedule": schedule,
        }
        windows = materialize(
            plan_windows_from_watermarks(
                get_sales_watermarks(raw_table),
                companies=service.companies,
                **window_options,
            )
        )
        requests = windows.withColumns(
            {"run_id": F.col("cnpj"), "entity": F.lit(SALES)}
        )
        parsed_pages = read_pages(fetch_pages(requests, service))
        failed_requests, records, page_sizes = (
            df.withColumnRenamed("run_id", "cnpj")
            for df in (parsed_pages.failures, parsed_pages.records, parsed_pages.sizes)
        )
        failures = warehouse.record_findings(
            "failed_windows", failed_requests.drop("entity")
        )
        landed = raw_table.land(
            records.withColumn("basename", F.lit(SALES)),
            [*_WINDOW_KEYS, "page_no", "pos"],
            started_at,
        )
        report = (
            warehouse.result("audit", "synced_windows")
            .stage(_build_sync_report(windows, page_sizes, landed.rows))
            .replace()
        )
    return SyncResult(report.rows, failures, landed)


def _build_sync_report(
    windows: DataFrame, page_sizes: DataFrame, landed: DataFrame
) -> DataFrame:
    """Build per-window metrics, deriving new watermarks from the old ones and the landed rows to avoid a raw table scan."""
    appended = read_fields(
        landed, {"sold_at": SALE_FILTERS["sold_at"]}, *_WINDOW_KEYS, "id"
    )
    window_metrics = (
        union_by_name([windows, page_sizes, appended])
        .groupBy(*_WINDOW_KEYS)
        .agg(
            F.max("window_start").alias("window_start"),
            F.max("window_end").alias("window_end"),
            F.expr("ifnull(sum(size), 0) AS fetched"),
            F.count("id").alias("appended"),
            F.expr("max(ifnull(sold_at, high_water_mark)) AS new_mark"),
        )
    )
    return window_metrics.withColumn(
        "new_mark", F.max("new_mark").over(Window.partitionBy("cnpj"))
    )
