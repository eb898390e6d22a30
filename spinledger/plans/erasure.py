"""Erase the personal data (PII) of long-inactive customers while retaining their sales."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinledger.functions.content import content_hash
from spinledger.functions.json_text import allow_duplicate_keys, parse_variant
from spinledger.functions.parsing import iso_time, long_integer
from spinledger.functions.times import instant, utc_now
from spinledger.models.silver import entity
from spinledger.operators.lookups import semi_join_batch, salted_lookup
from spinledger.operators.payloads import Field, read_fields
from spinledger.plans.refresh import raise_on_failure, refresh
from spinledger.plans.reporting import REPORTS, refresh_reports
from spinledger.runtime.frames import create_literal_df, union_by_name
from spinledger.runtime.scratch import (
    WriteResult,
    materialize,
    create_scratch_path,
    scratch_scope,
    write_with_metrics,
)
from spinledger.schemas import SALE_RECORDS
from spinledger.sources.pos_pages import CUSTOMERS, SALES
from spinledger.storage.table import load_number
from spinledger.storage.warehouse import Warehouse

# Sale fields that contain customer PII.
PERSONAL_FIELDS = ("cpfCliente", "nomeCliente", "telefoneCliente", "emailCliente")

# Maps each entity to its customer tax id field and its activity timestamp fields.
ACTIVITY_FIELDS = {
    SALES: ("cpfCliente", ["data"]),
    CUSTOMERS: ("cpf", ["dataCadastro", "ultimaCompra"]),
}

# Derived tables and reports that identify customers.
TABLES_TO_REBUILD = (
    "silver_customers",
    "silver_sales",
    "silver_cycles",
    "dim_customers",
    "fact_sales",
    "fact_cycles",
)
PERSONAL_REPORTS = ("customer_rfm", "customer_visits")

_FINDINGS_REPORTS = ("violations", "unreadable")
_PERSONAL_VALUE_PATTERN = (
    rf'("(?:{"|".join(PERSONAL_FIELDS)})"\s*:\s*)(?:"(?:[^"\\]++|\\.)*+"|[-+.\w]++)'
)


@dataclass(frozen=True)
class ErasureResult:
    """The rows changed by an erasure, and the paths that the warehouse owner must clean up."""

    changes: DataFrame
    """Each changed raw row's ``id``, ``basename``, ``action`` (deleted or cleared) and updated ``payload``."""
    left_over: list[str]
    """Folders from earlier runs that may still contain the data, since a job deletes only folders that it wrote."""


def erase_inactive(warehouse: Warehouse, before: datetime) -> ErasureResult:
    """Delete the customer records and redact the sales of customers last active earlier than ``before`` (UTC).

    Customers are identified by tax id; those without a parseable activity timestamp are retained. Hashes of the
    erased records are kept to prevent re-ingestion. The raw table is updated atomically, and the erasure is logged
    only after the derived tables are rebuilt, so the next run completes an interrupted one and reruns are
    idempotent. Superseded loads written by this process are purged immediately.
    """
    spark = warehouse.spark
    raw_table = warehouse.raw("raw_pos")
    audit_log = warehouse.result("audit", "erasures")
    path = create_scratch_path(spark, "erased")
    with scratch_scope(spark):
        changes = write_with_metrics(
            _changes(raw_table.records(), before), path, range_of="id"
        )
        if changes.count:
            raw_table.amend(changes)
        if raw_table.erased.exists() and not audit_log.has(
            tag := f"through_{load_number(raw_table.erased.live_loads()[-1])}"
        ):
            _rebuild(warehouse)
            schema = "erased_at timestamp_ntz, inactive_before timestamp_ntz"
            audit_log.append(
                create_literal_df(spark, [(utc_now(), before)], schema), tag
            )

    pii_tables = [
        warehouse.sale_records(),
        *map(warehouse.table, ("raw_pos", *TABLES_TO_REBUILD)),
    ]
    pii_tables += [
        warehouse.result("audit", f"{name}_{kind}")
        for name in TABLES_TO_REBUILD
        for kind in _FINDINGS_REPORTS
    ]
    pii_tables += [warehouse.result("reports", name) for name in PERSONAL_REPORTS]
    unpurged_paths = (
        [path for table in pii_tables for path in table.purge()]
        if raw_table.erased.exists()
        else []
    )
    action_expr = "if(payload IS NULL, 'deleted', 'cleared') AS action"
    return ErasureResult(
        changes.rows.selectExpr("id", "basename", action_expr, "payload"),
        unpurged_paths,
    )


def _changes(raw_pos: DataFrame, before: datetime) -> DataFrame:
    """Return the rows to amend, with a redacted payload for sales and a null payload for rows to delete."""
    allow_duplicate_keys(raw_pos.sparkSession)
    payload = F.when(
        F.col("basename") == SALES, _redact_personal_fields(F.col("payload"))
    )
    # Inactive customers' rows cluster in the oldest files. Rebalance so that a few tasks do not do all the redaction.
    inactive_df = semi_join_batch(
        raw_pos, _find_inactive_rows(raw_pos, before), ["id"]
    ).hint("rebalance", "id")
    return inactive_df.select("id", "basename", payload.alias("payload"))


def _find_inactive_rows(raw_pos: DataFrame, before: datetime) -> WriteResult:
    def extract_activity(entity_name: str) -> DataFrame:
        tax_id_field, time_fields = ACTIVITY_FIELDS[entity_name]
        layout = {"person": Field(tax_id_field, long_integer)} | {
            name: Field(name, iso_time) for name in time_fields
        }
        active_at = F.array_max(F.array(*time_fields)).alias("active_at")
        return read_fields(entity(raw_pos, entity_name), layout, "id").select(
            "id", "person", active_at
        )

    activity_df = materialize(
        union_by_name(map(extract_activity, ACTIVITY_FIELDS)).where(
            "person IS NOT NULL"
        )
    )
    inactive_customers_df = (
        activity_df.groupBy("person")
        .agg(F.max("active_at").alias("last"))
        .where(F.col("last") < instant(before))
    )
    inactive_df = salted_lookup(
        activity_df,
        inactive_customers_df.select("person"),
        ["person"],
        ["id"],
        how="left_semi",
    )
    return write_with_metrics(inactive_df.select("id"), range_of="id")


def _redact_personal_fields(payload: Column) -> Column:
    """Set the PII fields of a sale payload to null, preserving the rest byte for byte where possible."""
    fields = parse_variant(payload).try_cast("map<string,variant>")
    reserialized = F.to_json(
        F.transform_values(
            fields, lambda key, value: F.when(~key.isin(*PERSONAL_FIELDS), value)
        )
    )
    patched = F.regexp_replace(payload, _PERSONAL_VALUE_PATTERN, "$1null")
    return F.when(
        content_hash(patched) == content_hash(payload, PERSONAL_FIELDS), patched
    ).otherwise(reserialized)


def _rebuild(warehouse: Warehouse) -> None:
    raise_on_failure(refresh(warehouse, only=[SALE_RECORDS, *TABLES_TO_REBUILD]))
    if existing_reports := {
        name: REPORTS[name]
        for name in PERSONAL_REPORTS
        if warehouse.result("reports", name).exists()
    }:
        refresh_reports(warehouse, existing_reports)
