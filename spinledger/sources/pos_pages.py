"""Parse live or recorded point-of-sale API pages into records.

A request is identified by ``run_id``, ``entity`` and ``window_no``. Each page has a ``page_no``, an ``http_status``
and a ``body`` containing a JSON array. A run is one extraction for one company.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinledger.functions.json_text import allow_duplicate_keys, parse_json_array
from spinledger.functions.parsing import iso_time, long_integer
from spinledger.operators.lookups import lookup, lookup_by_range, salted_lookup
from spinledger.operators.payloads import Field, read_fields
from spinledger.runtime.frames import union_by_name
from spinledger.runtime.scratch import materialize

SALES = "vendas"
MACHINES = "maquinas"
STORES = "lavanderias"
CUSTOMERS = "clientes"

# Entities in extraction order, mapped to their run report columns. Any others follow alphabetically.
ENTITIES = {
    SALES: "sales",
    MACHINES: "machines",
    STORES: "stores",
    CUSTOMERS: "customers",
}

# Fields the API filters sales by: company and UTC timestamp.
SALE_FILTERS = {
    "cnpj": Field("documentoEmpresa.identificador"),
    "sold_at": Field("data", iso_time),
}

REQUEST_KEYS = ("run_id", "entity", "window_no")
RECORD_POSITION_COLUMNS = (*REQUEST_KEYS, "page_no", "pos")


@dataclass(frozen=True)
class PaginationResult:
    """The result of paginating through a set of runs."""

    records: DataFrame
    """The ``RECORD_POSITION_COLUMNS`` and ``payload`` of each record from a successful run."""
    failures: DataFrame
    """The request keys, ``page_no``, ``http_status`` and response body (``answer``) of each page that failed its run."""
    requests: DataFrame
    """One row per request with the number of ``pages`` read, including a final empty or failed page."""
    sizes: DataFrame
    """The request keys and record count (``size``) of each page that ``records`` was read from."""


def read_pages(pages_df: DataFrame) -> PaginationResult:
    """Read each request's pages from page 0 until one is empty or missing. Stores have a single page.

    If any of these pages has an error status or is not a JSON array, its whole run fails: ingesting the
    remaining pages would advance the high-water mark past records that were never received.
    """
    allow_duplicate_keys(pages_df.sparkSession)
    payloads = F.when(F.col("http_status") == 200, parse_json_array(F.col("body")))
    parsed_df = materialize(
        pages_df.where(f"page_no = 0 OR page_no > 0 AND entity != '{STORES}'")
        .select(
            *REQUEST_KEYS, "page_no", "http_status", "body", payloads.alias("payloads")
        )
        .withColumns(
            {
                "size": F.array_size("payloads"),
                "body": F.when(F.isnull("payloads"), F.col("body")),
            }
        )
    )
    requests_df = _find_stop_pages(parsed_df)
    failed_requests_df = requests_df.where("http_status IS NOT NULL")
    failed_pages_df = failed_requests_df.selectExpr(
        *REQUEST_KEYS, "int(stop_no - 1) AS page_no", "http_status"
    )
    valid_requests_df = lookup(
        requests_df.drop("http_status"),
        failed_pages_df.select("run_id").distinct(),
        ["run_id"],
        how="left_anti",
    )
    page_ranges_df = valid_requests_df.selectExpr(
        *REQUEST_KEYS, "0 AS first_no", "stop_no - 1 AS last_no"
    )
    exploded_payloads = F.posexplode(
        F.expr("if(last_no IS NULL, null, payloads)")
    ).alias("pos", "payload")
    joined_df = lookup_by_range(
        parsed_df, page_ranges_df, REQUEST_KEYS, "page_no", "first_no", "last_no"
    )
    error_bodies_df = (
        parsed_df.where("body IS NOT NULL")
        .groupBy(*REQUEST_KEYS, "page_no")
        .agg(F.max("body").alias("answer"))
    )
    return PaginationResult(
        records=joined_df.select(*REQUEST_KEYS, "page_no", exploded_payloads),
        failures=failed_pages_df.join(
            error_bodies_df, [*REQUEST_KEYS, "page_no"], "left"
        ),
        requests=requests_df.selectExpr(*REQUEST_KEYS, "stop_no AS pages"),
        sizes=joined_df.where("last_no IS NOT NULL").select(*REQUEST_KEYS, "size"),
    )


def build_run_report(pagination: PaginationResult) -> DataFrame:
    """Build one row per run with record counts per entity, or its first failed page and the API's ``error_text``.

    Requests run concurrently, but are reported as if each run made them sequentially and stopped at its first
    failed page. This keeps the report deterministic.
    """
    entity_rank = F.nullif(
        F.array_position(F.lit(list(ENTITIES)), F.col("entity")), F.lit(0)
    )
    request_order = F.struct(
        F.ifnull(entity_rank, F.lit(len(ENTITIES) + 1)).alias("rank"),
        "entity",
        "window_no",
    )
    failure = F.struct(request_order.alias("turn"), "page_no", "http_status", "answer")
    first_failures_df = materialize(
        pagination.failures.groupBy("run_id").agg(F.min(failure).alias("failure"))
    )
    requests_df = salted_lookup(
        pagination.requests,
        first_failures_df.select("run_id", "failure.turn"),
        ["run_id"],
        REQUEST_KEYS,
    )
    reported_requests_df = requests_df.where(
        F.isnull("turn") | (request_order <= F.col("turn"))
    )
    record_counts = [
        F.expr(f"ifnull(sum(if(entity = '{entity}', size, 0)), 0) AS {name}")
        for entity, name in ENTITIES.items()
    ]
    runs_df = (
        union_by_name([reported_requests_df, pagination.sizes])
        .groupBy("run_id")
        .agg(F.sum("pages").alias("pages"), *record_counts)
    )
    return runs_df.join(first_failures_df, "run_id", "left").selectExpr(
        "run_id",
        "if(failure IS NULL, 'success', 'failed') AS status",
        "pages",
        *ENTITIES.values(),
        "failure.turn.entity AS failed_entity",
        "failure.turn.window_no AS failed_window",
        "failure.page_no AS failed_page",
        "failure.http_status",
        "failure.answer AS error_text",
    )


def with_record_id(records_df: DataFrame) -> DataFrame:
    """Add each record's source system ID as ``record_id``."""
    ids_df = read_fields(
        records_df,
        {"_sale": Field("idVenda"), "_other": Field("id")},
        *records_df.columns,
    )
    source_id = F.when(F.col("entity") == SALES, F.col("_sale")).otherwise(
        F.col("_other")
    )
    return ids_df.select(
        *records_df.columns, long_integer(source_id).alias("record_id")
    )


def _find_stop_pages(parsed_df: DataFrame) -> DataFrame:
    """Find each request's first unread page, ``stop_no``, and the status of the preceding page if it failed.

    Each page emits marker rows flagging itself as present, and page 0 and the next page as expected. This finds
    the first gap using only aggregation, regardless of how many pages a request has.
    """
    markers_df = parsed_df.selectExpr(
        *REQUEST_KEYS,
        """stack(3,
            0L, false, false, null,
            bigint(page_no), true, false, null,
            page_no + 1L, false, ifnull(size, 0) = 0, if(size IS NULL, http_status, null)
        ) AS (page_no, present, after_last, http_status)""",
    )
    return (
        markers_df.groupBy(*REQUEST_KEYS, "page_no")
        .agg(
            F.expr("NOT any(present) OR any(after_last) AS stops"),
            F.expr("max(http_status) AS http_status"),
        )
        .where("stops")
        .groupBy(*REQUEST_KEYS)
        .agg(
            F.expr("min(page_no) AS stop_no"),
            F.expr("min_by(http_status, page_no) AS http_status"),
        )
    )
