"""Rebuild the silver, rules and gold layers from the raw layer.

Independent tables are staged and validated concurrently, then published sequentially in a fixed
order. If a table fails, it and all subsequent tables keep their existing data.
"""

from collections.abc import Collection, Mapping, Sequence
from concurrent.futures import Future
from dataclasses import dataclass
from enum import StrEnum, auto

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinledger.errors import DataQualityError, LoadError
from spinledger.models import silver
from spinledger.models.tables import Model, Tables
from spinledger.operators.patterns import is_valid_regex
from spinledger.quality.gold import find_constraint_violations
from spinledger.quality.landed import find_unparseable_values
from spinledger.runtime.frames import format_examples
from spinledger.runtime.scratch import materialize, scratch_scope
from spinledger.runtime.session import run_in_background, run_concurrently
from spinledger.schemas import SALE_RECORDS, TABLES, get_layer_tables
from spinledger.storage.table import Staged
from spinledger.storage.warehouse import Warehouse

DERIVED_LAYERS = ("silver", "gold")

SALES_TABLES = ("silver_sales", "silver_cycles")

# Gold tables in load order. Each table depends only on gold tables from earlier stages.
GOLD_LOAD_STAGES = (
    ("dim_banks",),
    (
        "fact_account",
        "fact_card",
        "dim_stores",
        "dim_customers",
        "dim_machines",
        "dim_payment_methods",
        "dim_failures",
        "dim_vouchers",
        "dim_coupons",
    ),
    ("fact_sales", "fact_cycles"),
)


class LoadStatus(StrEnum):
    PUBLISHED = auto()
    FAILED = auto()
    NOT_RUN = auto()


@dataclass(frozen=True)
class TableLoad:
    """The outcome of a table load. ``row_count`` is set only when published, and ``error`` only on failure."""

    table: str
    status: LoadStatus
    row_count: int | None = None
    violations: int | None = None
    error: BaseException | None = None


def refresh(
    warehouse: Warehouse,
    rules: Mapping[str, DataFrame] | None = None,
    *,
    only: Collection[str] = DERIVED_LAYERS,
    strict: bool = False,
    models: Mapping[str, Model] | None = None,
) -> list[TableLoad]:
    """Overwrite the silver tables, the rule tables if ``rules`` are given, and the gold tables.

    ``only`` restricts the silver and gold refresh to specific layers or tables. The sales JSON is
    parsed once into ``SALE_RECORDS``, which can also be listed in ``only``.

    Unparseable values become null and constraint violations are reported; with ``strict``, either
    fails the table. Rules with null or duplicate keys always fail. Invalid regex patterns are reported
    and stored, but never match. Any table still missing afterwards is created empty.
    """
    layer_by_table = {
        name: spec.layer
        for name, spec in TABLES.items()
        if spec.layer in DERIVED_LAYERS
    }
    if unknown := set(only) - {*DERIVED_LAYERS, *layer_by_table, SALE_RECORDS}:
        raise ValueError(f"unknown layers or tables: {', '.join(sorted(unknown))}")
    selected_tables = {
        name for name, layer in layer_by_table.items() if name in only or layer in only
    } | set(rules or ())
    runner = _RefreshRunner(
        warehouse, Tables(warehouse.stored, models=models), rules or {}, strict
    )
    sales_tables = selected_tables.intersection(SALES_TABLES)
    if (
        SALE_RECORDS in only
        or len(sales_tables) > 1
        or sales_tables
        and warehouse.sale_records().exists()
    ):
        runner.parsing = run_in_background(warehouse.spark, runner.parse_sales)
    loads: list[TableLoad] = []
    for names in (
        get_layer_tables("silver") + get_layer_tables("rules"),
        *GOLD_LOAD_STAGES,
    ):
        stage_tables = [name for name in names if name in selected_tables]
        loads += (
            [TableLoad(name, LoadStatus.NOT_RUN) for name in stage_tables]
            if find_failed_load(loads)
            else runner.load(stage_tables)
        )
        if runner.parsing and runner.parsing.exception() and not sales_tables:
            raise LoadError(SALE_RECORDS, runner.parsing.exception())
    warehouse.create_missing(
        load.table for load in loads if load.status is not LoadStatus.PUBLISHED
    )
    return loads


def find_failed_load(loads: Sequence[TableLoad]) -> TableLoad | None:
    """Return the first failed load, if any."""
    return next((load for load in loads if load.status is LoadStatus.FAILED), None)


def raise_on_failure(loads: Sequence[TableLoad]) -> Sequence[TableLoad]:
    """Raise ``LoadError`` for the first failed table, or return the loads if none failed."""
    if failed := find_failed_load(loads):
        raise LoadError(failed.table, failed.error) from failed.error
    return loads


@dataclass
class _RefreshRunner:
    warehouse: Warehouse
    tables: Tables
    rules: Mapping[str, DataFrame]
    strict: bool
    parsing: Future[DataFrame] | None = None

    def parse_sales(self) -> DataFrame:
        """Parse and store the sales. In strict mode, they are published only if every value parses."""
        parsed_sales = silver.parse_sales(self.tables["raw_pos"], checked=self.strict)
        with self.warehouse.sale_records().stage(parsed_sales) as staged:
            if self.strict:
                finding_exprs = [
                    "'raw_pos' AS raw_table",
                    "raw_id AS id",
                    "inline(unreadable)",
                ]
                self._check(
                    "silver_sales_unreadable",
                    staged.written.rows.selectExpr(*finding_exprs),
                    fatal=True,
                )
            return staged.replace().rows

    def load(self, table_names: Sequence[str]) -> list[TableLoad]:
        """Stage and validate tables concurrently, then publish them in order, stopping at the first failure."""
        loads: list[TableLoad] = []
        for name, future in zip(
            table_names,
            run_concurrently(self.warehouse.spark, self._prepare, table_names),
            strict=True,
        ):
            if find_failed_load(loads):
                loads.append(TableLoad(name, LoadStatus.NOT_RUN))
                if not future.exception():
                    future.result()[0].discard()
                continue
            try:
                staged, violation_count = future.result()
                loads.append(
                    TableLoad(
                        name,
                        LoadStatus.PUBLISHED,
                        staged.replace().count,
                        violation_count,
                    )
                )
            except Exception as error:
                finding_count = (
                    error.findings if isinstance(error, DataQualityError) else None
                )
                loads.append(
                    TableLoad(
                        name, LoadStatus.FAILED, violations=finding_count, error=error
                    )
                )
        return loads

    def _prepare(self, name: str) -> tuple[Staged, int]:
        """Stage a table's new rows and count their constraint violations."""
        spec = TABLES[name]
        with scratch_scope(self.warehouse.spark):
            staged = self.warehouse.table(name).stage(self._rows(name))
        if not spec.constrained:
            return staged, 0
        try:
            violations = find_constraint_violations(name, staged.written.rows)
            return staged, self._check(
                f"{name}_violations", violations, self.strict or spec.layer == "rules"
            )
        except Exception:
            staged.discard()
            raise

    def _rows(self, name: str) -> DataFrame:
        if name == "category_rules":
            self._check(
                "unusable_rules",
                self.rules[name].where(~is_valid_regex(F.col("ds_regex"))),
                fatal=False,
            )
        if self.parsing and name in SALES_TABLES:
            self.tables[SALE_RECORDS] = self.parsing.result()
        elif self.strict and TABLES[name].layer == "silver":
            self._check(
                f"{name}_unreadable",
                find_unparseable_values(self.tables.layer("raw"), name),
                fatal=True,
            )
        df = (
            self.rules[name]
            if TABLES[name].layer == "rules"
            else self.tables.derive(name)
        )
        sort_column = TABLES[name].newest_first
        # A global sort samples its input first, so materialize the input to avoid computing it twice.
        return materialize(df).orderBy(F.desc(sort_column)) if sort_column else df

    def _check(self, audit_table: str, findings: DataFrame, fatal: bool) -> int:
        report = self.warehouse.record_findings(audit_table, findings)
        if report.count and fatal:
            raise DataQualityError(
                f"{audit_table}: {format_examples(report.rows)}", report.count
            )
        return report.count
