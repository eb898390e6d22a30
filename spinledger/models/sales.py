"""Sales deduplicated to their latest version, for aggregation in reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinledger.functions.money import cents
from spinledger.functions.parsing import long_integer
from spinledger.models.silver import ARRIVAL_COLUMNS, select_sale_fields
from spinledger.operators.versions import latest_per_key, latest_with_count

SUCCESS_CONDITION = "status = 'SUCESSO'"
FAILED = "status = 'FALHA'"

_PASSTHROUGH_COLUMNS = (
    "idvenda",
    "idlavanderia",
    "data",
    "status",
    "tipopagamento",
    "coderro",
    "cupom",
)


def extract_settlement_id(request_col: Column | str) -> Column:
    """Extract the settlement id from a sale's card request as a string. Some exports pad it or append ``.0``."""
    return F.regexp_replace(F.trim(request_col), r"\.\d+\z", "")


def sale_versions(sale_records: DataFrame) -> DataFrame:
    """Return every version of each sale, with exact amounts, customer (``cpf``), settlement id and cycle count."""
    return select_sale_fields(
        sale_records,
        *_PASSTHROUGH_COLUMNS,
        "valor",
        "valorsemdesconto",
        "requisicao",
        "cpf",
        "items",
    ).select(
        *ARRIVAL_COLUMNS,
        *_PASSTHROUGH_COLUMNS,
        cents("valor").alias("valor"),
        cents("valorsemdesconto").alias("valorsemdesconto"),
        "cpf",
        long_integer(extract_settlement_id("requisicao")).alias("stoneid"),
        F.expr("ifnull(array_size(items), 0) AS cycles"),
    )


def current_sales(
    sale_versions: DataFrame, *, count_versions: bool = False
) -> DataFrame:
    """Return the latest version of each sale with a non-null id, optionally with a ``versions`` count."""
    deduplicate = latest_with_count if count_versions else latest_per_key
    return deduplicate(
        sale_versions.where("idvenda IS NOT NULL"), ["idvenda"], ARRIVAL_COLUMNS
    ).drop(*ARRIVAL_COLUMNS)


def purchases(current_sales: DataFrame) -> DataFrame:
    """Return successful sales with a non-null customer and timestamp."""
    return current_sales.where(SUCCESS_CONDITION).dropna(subset=["cpf", "data"])
