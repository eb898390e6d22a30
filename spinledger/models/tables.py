"""Resolve tables and views by name, reading them from storage or deriving them from upstream tables."""

import inspect
from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from spinledger.functions.times import instant, utc_now
from spinledger.models import (
    categories,
    dimensions,
    facts,
    identity,
    ledgers,
    sales,
    settlements,
    silver,
)
from spinledger.runtime.scratch import materialize
from spinledger.schemas import (
    INPUT_SCHEMAS,
    LOAD_TIME_COLUMN,
    SALE_RECORDS,
    get_layer_tables,
)
from spinledger.sources.inputs import read_for_parsing
from spinledger.storage.warehouse import Warehouse

Model = Callable[..., DataFrame]

MODELS: dict[str, Model] = {
    "silver_bank1": silver.bank1,
    "silver_bank3": silver.bank3,
    "silver_cards": silver.cards,
    "silver_settlements": silver.settlements,
    "silver_stores": silver.stores,
    "silver_machines": silver.machines,
    "silver_customers": silver.customers,
    SALE_RECORDS: silver.unparsed_sales,
    "silver_sales": silver.sales,
    "silver_cycles": silver.cycles,
    "account_ledger": ledgers.account_ledger,
    "card_ledger": ledgers.card_ledger,
    "ledger": categories.ledger,
    "rule_book": categories.rule_book,
    "account_transactions": categories.account_transactions,
    "card_transactions": categories.card_transactions,
    "transactions": categories.transactions,
    "sale_versions": sales.sale_versions,
    "current_sales": sales.current_sales,
    "purchases": sales.purchases,
    "settlement_versions": settlements.settlement_versions,
    "current_instalments": settlements.current_instalments,
    "settlement_status_history": settlements.status_history,
    "customer_identity_groups": identity.identity_groups,
    "dim_banks": dimensions.banks,
    "dim_stores": dimensions.stores,
    "dim_customers": dimensions.customers,
    "dim_machines": dimensions.machines,
    "dim_payment_methods": dimensions.payment_methods,
    "dim_failures": dimensions.failures,
    "dim_vouchers": dimensions.vouchers,
    "dim_coupons": dimensions.coupons,
    "fact_account": facts.account,
    "fact_card": facts.card,
    "fact_sales": facts.sales,
    "fact_cycles": facts.cycles,
}


class Tables:
    """A lazily resolved catalog of the tables used by one job.

    ``read_stored`` returns a stored table, or None if it must be derived. ``models`` adds or overrides
    models, for example to apply a different categorization policy.
    """

    def __init__(
        self,
        read_stored: Callable[[str], DataFrame | None],
        loaded_at: datetime | None = None,
        models: Mapping[str, Model] | None = None,
    ):
        self._stored = read_stored
        self._loaded_at = loaded_at or utc_now()
        self._models = MODELS | dict(models or {})
        self._known: dict[str, DataFrame] = {}

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str) -> "Tables":
        """Open a warehouse, or a data directory containing raw and rule tables as ``<name>.parquet``."""
        warehouse = Warehouse(spark, data_dir)
        if warehouse.exists():
            return cls(warehouse.stored)
        return cls(
            lambda name: (
                read_for_parsing(spark, data_dir, name)
                if name in INPUT_SCHEMAS
                else None
            )
        )

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._known:
            stored_df = self._stored(name)
            self._known[name] = self.derive(name) if stored_df is None else stored_df
        return self._known[name]

    def __setitem__(self, name: str, rows: DataFrame) -> None:
        self._known[name] = rows

    def replacing(self, overrides: Mapping[str, DataFrame]) -> "Tables":
        """Return a copy with the given tables overridden. Tables that are not stored are re-derived using them."""
        tables = Tables(self._stored, self._loaded_at, self._models)
        tables._known = dict(overrides)
        return tables

    def layer(self, layer: str) -> dict[str, DataFrame]:
        """Return all tables in a layer, keyed by name."""
        return {name: self[name] for name in get_layer_tables(layer)}

    def derive(self, name: str) -> DataFrame:
        """Compute a table from its inputs, even if it is stored. Silver tables get the job's load timestamp."""
        if name not in self._models:
            raise KeyError(f"{name} is neither stored nor a model")
        df = self.apply(self._models[name])
        return (
            df.withColumn(LOAD_TIME_COLUMN, instant(self._loaded_at))
            if name in get_layer_tables("silver")
            else df
        )

    def apply(self, model: Model, **options: object) -> DataFrame:
        """Call a model, injecting the tables that match its positional parameter names."""
        parameters = inspect.signature(model).parameters.values()
        return model(
            *[
                self[param.name]
                for param in parameters
                if param.kind is param.POSITIONAL_OR_KEYWORD
            ],
            **options,
        )

    def keep(self, name: str, *columns: str) -> "Tables":
        """Materialize a derived table, or a subset of its columns, to avoid recomputing it on every read."""
        if self._stored(name) is None:
            self[name] = materialize(self[name].select(*columns or "*"))
        return self
