"""The eight dimension tables of the gold layer. Surrogate keys are regenerated on every load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinledger.functions.parsing import integer
from spinledger.functions.times import truncate_to_day
from spinledger.models.sales import FAILED
from spinledger.operators.numbering import number_rows
from spinledger.schemas import LOAD_TIME_COLUMN

UNREGISTERED_VOUCHER = "Voucher não cadastrado no sistema"

# Maps the payment type, card brand and card type columns in sales to their dimension column names.
PAYMENT_METHOD_COLUMNS = {
    "tipopagamento": "ds_tipo",
    "bandeiracartao": "ds_bandeiracartao",
    "tipocartao": "ds_tipopagamento",
}


def banks(silver_bank1: DataFrame, silver_bank3: DataFrame) -> DataFrame:
    """Return the banks that have statement lines, with surrogate keys ordered by name."""
    # Each table contains a single bank, so reading one row is enough and avoids a full scan.
    banks_df = (
        silver_bank1.limit(1)
        .select("ds_banco")
        .union(silver_bank3.limit(1).select("ds_banco"))
    )
    names_df = banks_df.agg(F.sort_array(F.collect_set("ds_banco")).alias("names"))
    return names_df.select(F.posexplode("names")).selectExpr(
        "pos + 1 AS cd_banco", "col AS ds_banco"
    )


def stores(silver_stores: DataFrame) -> DataFrame:
    """Return each store's ID, name and company tax ID."""
    return silver_stores.select("id", "nome", "cnpj").toDF(
        "cd_lavanderia", "ds_lavanderia", "cd_cnpj"
    )


def customers(silver_customers: DataFrame) -> DataFrame:
    """Return customer accounts keyed by tax ID, the only customer join key available in sales."""
    return silver_customers.selectExpr(
        "cpf AS nr_cpfcliente",
        *[f"{name} AS ds_{name}" for name in ("nome", "email", "genero", "telefone")],
        "date(datanascimento) AS dt_nascimento",
        "date(datacadastro) AS dt_cadastro",
        LOAD_TIME_COLUMN,
    )


def machines(silver_machines: DataFrame) -> DataFrame:
    """Return one row for each current or historical name of each machine."""
    return silver_machines.select("id", "idlavanderia", "nome", "tipo").toDF(
        "cd_maquina", "cd_lavanderia", "ds_maquina", "ds_servico"
    )


def payment_methods(silver_sales: DataFrame) -> DataFrame:
    """Return distinct (payment type, card brand, card type) rows, with surrogate keys ordered by first-use date."""
    payments_df = silver_sales.withColumnsRenamed(PAYMENT_METHOD_COLUMNS)
    methods_df = payments_df.groupBy(*PAYMENT_METHOD_COLUMNS.values()).agg(
        F.min(truncate_to_day("data")).alias("first_use")
    )
    return number_rows(
        methods_df,
        "cd_modalidadepagamento",
        "first_use",
        *PAYMENT_METHOD_COLUMNS.values(),
    ).drop("first_use")


def failures(silver_sales: DataFrame) -> DataFrame:
    """Return the distinct error codes and messages of failed sales. Facts reference the API code, ``cd_erroapi``."""
    failed_sales_df = silver_sales.where(f"{FAILED} AND coderro != ''")
    errors_df = (
        failed_sales_df.select(integer(F.col("coderro")), "erro")
        .toDF("cd_erroapi", "ds_erro")
        .distinct()
    )
    return number_rows(errors_df, "cd_erro", "cd_erroapi", "ds_erro")


def vouchers(silver_sales: DataFrame) -> DataFrame:
    """Return the distinct voucher code and name pairs used in sales."""
    vouchers_df = (
        silver_sales.where("voucher != ''")
        .select("voucher", "nomecategoriavoucher")
        .toDF("cd_voucher", "ds_nome")
    )
    return vouchers_df.fillna({"ds_nome": UNREGISTERED_VOUCHER}).distinct()


def coupons(silver_sales: DataFrame) -> DataFrame:
    """Return distinct coupon codes without normalization, with surrogate keys in alphabetical order."""
    return number_rows(
        silver_sales.selectExpr("cupom AS ds_cupom").dropna().distinct(),
        "cd_cupom",
        "ds_cupom",
    )
