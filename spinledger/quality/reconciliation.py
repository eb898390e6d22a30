"""Reconcile fact tables with their sources by running the fact models with row-level lineage."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinledger.functions.money import cents
from spinledger.functions.times import truncate_to_month
from spinledger.models.tables import Tables
from spinledger.operators import lineage
from spinledger.operators.lookups import salted_lookup
from spinledger.runtime.scratch import materialize
from spinledger.runtime.session import map_concurrently

FACTS = ("fact_account", "fact_card", "fact_sales", "fact_cycles")


@dataclass(frozen=True)
class FlowSpec:
    """SQL expressions for a source row's flow name, date and amount."""

    name: str
    date: str
    amount: str = "NULL"


FLOWS = {
    "account_ledger": FlowSpec("ds_banco", "dt_transacao", "vl_transacao"),
    "silver_cards": FlowSpec("'cards'", "dt_vencimento_fatura", "valores_extraidos"),
    "silver_sales": FlowSpec("'sales'", "data", "valor"),
    "silver_cycles": FlowSpec("'cycles'", "data"),
    "silver_settlements": FlowSpec("'settlements'", "datavencimento", "valorliquido"),
}


def reconcile_totals(tables: Tables) -> DataFrame:
    """Compare silver and gold row counts and amounts per flow and month.

    ``dropped`` counts source rows with no fact row, and ``extra`` counts fact rows that duplicate a source row, so
    ``gold_rows = silver_rows - dropped + extra``. Amounts are summed regardless of status or debit/credit direction.
    """

    def sum_weighted_amount(count_col: str) -> Column:
        return cents(F.expr(f"ifnull(sum(trace.amount * {count_col}), 0)"))

    _, row_lineage = _trace_sources_to_facts(tables)
    return row_lineage.groupBy("trace.flow", "trace.month").agg(
        F.expr("sum(copies) AS silver_rows"),
        F.expr("sum(greatest(copies - reach, 0)) AS dropped"),
        F.expr("sum(greatest(reach - copies, 0)) AS extra"),
        F.expr("sum(reach) AS gold_rows"),
        sum_weighted_amount("copies").alias("silver_amount"),
        sum_weighted_amount("reach").alias("gold_amount"),
    )


def find_misloaded_rows(tables: Tables) -> DataFrame:
    """Return each dropped or duplicated source row as a JSON ``record`` with its silver and gold row counts."""
    sources, row_lineage = _trace_sources_to_facts(tables)
    mismatches = materialize(row_lineage.where("copies != reach"))
    misloaded_records = salted_lookup(
        lineage.records(sources), mismatches, ["trace"], how="inner"
    ).distinct()
    count_exprs = ["copies AS silver_rows", "reach AS gold_rows"]
    return misloaded_records.selectExpr(
        "trace.flow", "trace.month", *count_exprs, "trace.amount", "record"
    )


def _trace_sources_to_facts(tables: Tables) -> tuple[list[DataFrame], DataFrame]:
    def trace_source(name: str) -> DataFrame:
        flow = FLOWS[name]
        trace_fields = {
            "flow": F.expr(flow.name),
            "month": truncate_to_month(flow.date),
            "amount": cents(F.expr(flow.amount)),
        }
        return lineage.with_trace(tables.keep(name)[name], name, **trace_fields)

    spark = tables["category_catalog"].sparkSession
    sources = map_concurrently(spark, trace_source, FLOWS)
    facts = map_concurrently(
        spark, tables.replacing(dict(zip(FLOWS, sources, strict=True))).derive, FACTS
    )
    return sources, lineage.compute_row_lineage(sources, facts)
