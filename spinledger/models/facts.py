"""The four fact tables of the gold layer.

Dimensions keep raw values, but join keys are normalized for case and padding, so dimension rows that differ
only in those cause join fan-out and duplicate fact rows. ``quality.gold.ambiguous_lookups`` reports them.
Every fact table propagates its sources' lineage columns (``get_trace_columns``), which
``quality.reconciliation`` uses to track source rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinledger.functions.parsing import integer, long_integer
from spinledger.functions.text import normalize_text, null_if_empty
from spinledger.models.sales import SUCCESS_CONDITION, extract_settlement_id
from spinledger.operators.lineage import get_trace_columns
from spinledger.operators.lookups import salted_lookup
from spinledger.schemas import LOAD_TIME_COLUMN, SALES_LOAD_TIME_COLUMN

# Most sales have no coupon and many have no card, which skews the join keys. Salt the joins with these columns.
_SALE_COLUMNS = ("idvenda", "data")


def account(
    account_transactions: DataFrame, dim_banks: DataFrame, category_catalog: DataFrame
) -> DataFrame:
    """Return checking account transactions with their bank and category keys."""
    return _with_bank_and_category(
        account_transactions, dim_banks, category_catalog
    ).selectExpr(
        "cd_transacao",
        "cd_banco",
        "dt_transacao",
        "fl_debito",
        "cd_detalhetransacao",
        "try_cast(vl_transacao AS decimal(14,2)) AS vl_transacao",
        *get_trace_columns(account_transactions),
    )


def card(
    card_transactions: DataFrame, dim_banks: DataFrame, category_catalog: DataFrame
) -> DataFrame:
    """Return card purchases with their bill, instalment and category. Refunds are negative and are not debits."""
    return _with_bank_and_category(
        card_transactions, dim_banks, category_catalog
    ).selectExpr(
        "cd_transacao",
        "cd_banco",
        "ds_portador",
        "nr_cartao",
        "dt_transacao",
        "dt_fatura",
        "fl_parcelado",
        "nr_parcela",
        "nr_totalparcelas",
        "vl_transacao > 0 AS fl_debito",
        "cd_detalhetransacao",
        "vl_transacao",
        *get_trace_columns(card_transactions),
    )


def sales(
    silver_sales: DataFrame,
    silver_settlements: DataFrame,
    dim_payment_methods: DataFrame,
    dim_coupons: DataFrame,
) -> DataFrame:
    """Return all versions of each sale, with the due date, status, fee and net amount of its card settlement."""
    sales_df = silver_sales.withColumns(
        {
            "coupon": normalize_text("cupom"),
            "settlement": null_if_empty(extract_settlement_id("requisicao")),
        }
    )
    coupons_df = dim_coupons.select(
        normalize_text("ds_cupom").alias("coupon"), "cd_cupom"
    )
    settlement_columns = [
        "datavencimento",
        "ultimostatus",
        "descontomdr",
        "valorliquido",
        *get_trace_columns(silver_settlements),
    ]
    settlements_df = silver_settlements.selectExpr(
        "string(stoneid) AS settlement", *settlement_columns
    )
    for join_key, lookup_df in {
        "coupon": coupons_df,
        "settlement": settlements_df,
    }.items():
        sales_df = salted_lookup(sales_df, lookup_df, [join_key], _SALE_COLUMNS)
    return _with_sale_keys(sales_df, dim_payment_methods).selectExpr(
        "data AS dh_venda",
        "datavencimento AS dt_compensacaopagamento",
        "ultimostatus AS ds_statuspagamento",
        "idvenda AS cd_venda",
        "idlavanderia AS cd_lavanderia",
        "fl_status",
        "nr_cpfcliente",
        "cd_modalidadepagamento",
        "cd_erro",
        "cd_cupom",
        "nullif(voucher, '') AS cd_voucher",
        "valor AS vl_bruto",
        "descontomdr AS vl_custooperacional",
        "valorsemdesconto AS vl_brutosemdesconto",
        "valorliquido AS vl_liquido",
        f"{LOAD_TIME_COLUMN} AS {SALES_LOAD_TIME_COLUMN}",
        *get_trace_columns(sales_df),
    )


def cycles(
    silver_cycles: DataFrame, dim_machines: DataFrame, dim_payment_methods: DataFrame
) -> DataFrame:
    """Return all machine cycles. Sales reference machines by name, so the join is on store, name and service type."""
    cycles_df = silver_cycles.withColumns(
        {"machine": normalize_text("maquina"), "service": normalize_text("tiposervico")}
    )
    join_keys = ["idlavanderia", "machine", "service"]
    machines_df = dim_machines.select(
        "cd_lavanderia",
        normalize_text("ds_maquina"),
        normalize_text("ds_servico"),
        "cd_maquina",
    )
    cycles_df = salted_lookup(
        cycles_df, machines_df.toDF(*join_keys, "cd_maquina"), join_keys, _SALE_COLUMNS
    )
    return _with_sale_keys(cycles_df, dim_payment_methods).selectExpr(
        "data AS dh_ciclo",
        "idvenda AS cd_venda",
        "idlavanderia AS cd_lavanderia",
        "cd_maquina",
        "fl_status",
        "cd_erro",
        "cd_modalidadepagamento",
        "nr_cpfcliente",
        *get_trace_columns(cycles_df),
    )


def _with_bank_and_category(
    transactions_df: DataFrame, dim_banks: DataFrame, category_catalog: DataFrame
) -> DataFrame:
    categories_df = category_catalog.selectExpr(
        "descricao AS label", "cd_descricao AS cd_detalhetransacao"
    )
    # There are at most two banks, so a scalar subquery can return all their keys as one map.
    bank_key_map = dim_banks.selectExpr(
        "map_from_entries(collect_list(struct(ds_banco, cd_banco)))"
    ).scalar()
    categorized_df = salted_lookup(transactions_df, categories_df, ["label"])
    return categorized_df.withColumn(
        "cd_banco", F.try_element_at(bank_key_map, "ds_banco")
    )


def _with_sale_keys(df: DataFrame, dim_payment_methods: DataFrame) -> DataFrame:
    """Add the status flag, customer key, error code and payment method key shared by the sales and cycles facts."""
    keyed_df = df.withColumns(
        {
            "fl_status": F.expr(SUCCESS_CONDITION),
            "nr_cpfcliente": long_integer(F.col("cpfcliente")),
            "cd_erro": integer(F.col("coderro")),
            "payment_type": normalize_text("tipopagamento"),
        }
    )
    methods_df = dim_payment_methods.select(
        normalize_text("ds_tipo").alias("payment_type"),
        F.col("ds_bandeiracartao").alias("bandeiracartao"),
        F.col("ds_tipopagamento").alias("tipocartao"),
        "cd_modalidadepagamento",
    )
    return salted_lookup(
        keyed_df,
        methods_df,
        ["payment_type"],
        null_safe=["bandeiracartao", "tipocartao"],
        spread_by=_SALE_COLUMNS,
    )
