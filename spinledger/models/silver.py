"""Silver layer models that parse raw JSON records into flat, typed tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinledger.models import layouts
from spinledger.operators.payloads import (
    Field,
    Layout,
    select_fields,
    read_fields,
    unreadable,
)
from spinledger.operators.versions import (
    first_per_key,
    first_per_stored_key,
    latest_per_key,
)
from spinledger.sources.pos_pages import CUSTOMERS, MACHINES, SALES, STORES

BANK1 = "bank1"
BANK3 = "bank3"

# These columns order the versions of a record from oldest to newest.
ARRIVAL_COLUMNS = ("timestampextraction", "raw_id")

# Deduplication key: sale versions with the same raw text in these fields describe the same machine cycles.
_CYCLE_KEYS = {
    f"_{key}": Field(key, digits=True)
    for key in ("idVenda", "data", "requisicao", "idLavanderia", "valor")
}

_SALE_RECORD = layouts.SALE | layouts.SALE_CODES | layouts.SALE_ITEMS | _CYCLE_KEYS

_SALE_COLUMNS = (
    "idlavanderia",
    "lavanderia",
    "documentoempresa",
    "idvenda",
    "data",
    "status",
    "tipopagamento",
    "bandeiracartao",
    "tipocartao",
    "codigoautorizacaoemissor",
    "coderro",
    "erro",
    "valor",
    "valorsemdesconto",
)
_CUSTOMER_COLUMNS = ("cpfcliente", "nomecliente", "telefonecliente", "emailcliente")


def entity(raw_pos: DataFrame, entity_name: str) -> DataFrame:
    """Filter raw POS records to one entity. In a warehouse, only that entity's files are scanned."""
    return raw_pos.where(F.col("basename") == entity_name)


def parse_versions(raw_df: DataFrame, layout: Layout, *extra_cols: Column) -> DataFrame:
    """Parse each raw row into the layout's fields, preceded by ``ARRIVAL_COLUMNS``."""
    return read_fields(
        raw_df, layout, "timestampextraction", F.col("id").alias("raw_id"), *extra_cols
    )


def bank1(raw_bank1: DataFrame) -> DataFrame:
    """Return distinct bank 1 lines, excluding balance lines, which lack a date or an amount."""
    lines_df = _trim_columns(
        _parse_statement_lines(raw_bank1, BANK1, layouts.BANK1_LINE),
        "documento",
        "historico",
        "descricao",
    )
    return lines_df.where(
        "datatransacao IS NOT NULL AND coalesce(debito, credito) IS NOT NULL"
    ).distinct()


def bank3(raw_bank3: DataFrame) -> DataFrame:
    """Return distinct bank 3 lines that have a raw date and amount, even if these cannot be parsed."""
    required_fields = {
        "_date": Field("data_lancamento"),
        "_amount": Field("entrada", fallback="saida"),
    }
    lines_df = _trim_columns(
        _parse_statement_lines(raw_bank3, BANK3, layouts.BANK3_LINE | required_fields),
        "titulo",
        "descricao",
    )
    return (
        lines_df.dropna(subset=list(required_fields)).drop(*required_fields).distinct()
    )


def cards(raw_bank1_cartao: DataFrame) -> DataFrame:
    """Parse every card bill record, keeping the first of its amounts."""
    return _parse_statement_lines(raw_bank1_cartao, BANK1, layouts.CARD_LINE)


def settlements(
    raw_bank2: DataFrame, *, key: tuple[str, ...] = ("stoneid",)
) -> DataFrame:
    """Return the latest version of each settlement. Instalments share an id, so the default key keeps only one."""
    return latest_per_key(
        parse_versions(raw_bank2, layouts.SETTLEMENT), key, ARRIVAL_COLUMNS
    ).drop(*ARRIVAL_COLUMNS)


def stores(raw_pos: DataFrame) -> DataFrame:
    """Return the latest version of each store, with its address fields concatenated."""
    latest_df = latest_per_key(
        parse_versions(entity(raw_pos, STORES), layouts.STORE), ["id"], ARRIVAL_COLUMNS
    )
    address = F.concat_ws(" ", "logradouro", "numero", "complemento")
    return latest_df.select(
        "id", "nome", "empresa", "cnpj", address.alias("endereco"), "cidade", "uf"
    )


def machines(raw_pos: DataFrame) -> DataFrame:
    """Return distinct machine records. Former machine names are retained so that historical cycles still join."""
    return read_fields(entity(raw_pos, MACHINES), layouts.MACHINE).distinct()


def customers(raw_pos: DataFrame, *, no_purchase_wins: bool = True) -> DataFrame:
    """Return each customer's snapshot with the latest purchase. By default, a null purchase date ranks first."""
    snapshots_df = parse_versions(entity(raw_pos, CUSTOMERS), layouts.CUSTOMER)
    return latest_per_key(
        snapshots_df, ["id"], ["ultimacompra", "raw_id"], nulls_win=no_purchase_wins
    ).drop(*ARRIVAL_COLUMNS)


def parse_sales(raw_pos: DataFrame, *, checked: bool = False) -> DataFrame:
    """Parse all sale fields used by downstream models. ``checked`` adds unparseable values as ``unreadable``."""
    validation_cols = [unreadable(_SALE_RECORD).alias("unreadable")] if checked else []
    return parse_versions(entity(raw_pos, SALES), _SALE_RECORD, *validation_cols)


def unparsed_sales(raw_pos: DataFrame) -> DataFrame:
    """Return the raw POS rows as a fallback when ``sale_records`` is not stored."""
    return raw_pos


def select_sale_fields(sale_records: DataFrame, *field_names: str) -> DataFrame:
    """Select ``ARRIVAL_COLUMNS`` and the given fields of every sale version. For raw input, parse only those fields."""
    if "payload" in sale_records.columns:
        return parse_versions(
            entity(sale_records, SALES), select_fields(_SALE_RECORD, *field_names)
        )
    return sale_records.select(*ARRIVAL_COLUMNS, *field_names)


def sales(sale_records: DataFrame) -> DataFrame:
    """Return every ingested version of each sale, in local time. Use ``current_sales`` for aggregations."""
    return select_sale_fields(sale_records, *layouts.SALE).drop(*ARRIVAL_COLUMNS)


def cycles(sale_records: DataFrame) -> DataFrame:
    """Explode each sale's first version into one row per item. Every row repeats the sale's total amount."""
    versions_df = select_sale_fields(
        sale_records, *_SALE_COLUMNS, *_CUSTOMER_COLUMNS, "items", *_CYCLE_KEYS
    )
    deduplicate = (
        first_per_key if "payload" in sale_records.columns else first_per_stored_key
    )
    first_versions_df = deduplicate(versions_df, list(_CYCLE_KEYS), ["raw_id"])
    items_df = first_versions_df.withColumn("payload", F.explode("items"))
    flattened_df = read_fields(
        items_df, layouts.ITEM, *_SALE_COLUMNS, *_CUSTOMER_COLUMNS
    )
    return flattened_df.select(*_SALE_COLUMNS, *layouts.ITEM, *_CUSTOMER_COLUMNS)


def _parse_statement_lines(raw_df: DataFrame, bank: str, layout: Layout) -> DataFrame:
    return read_fields(raw_df, layout, F.lit(bank).alias("ds_banco"))


def _trim_columns(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumns({name: F.trim(name) for name in columns})
