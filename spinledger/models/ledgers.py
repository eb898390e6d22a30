"""Normalized account and card transactions, with the search text and fingerprint used for categorization."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinledger.functions.fingerprints import account_fingerprint, card_fingerprint
from spinledger.functions.parsing import integer
from spinledger.functions.text import fold, only_words, join_with_spaces
from spinledger.operators.lineage import get_trace_columns

# Card bill payments also appear on the checking account, so they are excluded here to avoid double counting.
BILL_PAYMENT_TEXT = "Pag de Fatura Via Deb Aut"

_INSTALMENT_PATTERN = r" - (\d+)/(\d+)\z"


def account_ledger(silver_bank1: DataFrame, silver_bank3: DataFrame) -> DataFrame:
    """Union both banks' entries, with amount, debit flag, normalized search text (``texto_busca``) and fingerprint."""
    return with_fingerprint(
        build_bank1_entries(silver_bank1).unionByName(build_bank3_entries(silver_bank3))
    )


def build_bank1_entries(silver_bank1: DataFrame, *extra_cols: str) -> DataFrame:
    """Map bank 1 lines to the ledger schema. Either debit or credit is set; a debit of 0 is still a debit."""
    return silver_bank1.withColumn(
        "texto_busca", join_with_spaces("documento", "historico", "descricao")
    ).selectExpr(
        "ds_banco",
        "datatransacao AS dt_transacao",
        "coalesce(debito, credito) AS vl_transacao",
        "debito IS NOT NULL AS fl_debito",
        "historico AS ds_historico",
        "string(null) AS ds_descricao_origem",
        "texto_busca",
        "saldo",
        *extra_cols,
    )


def build_bank3_entries(silver_bank3: DataFrame, *extra_cols: str) -> DataFrame:
    """Map bank 3 lines to the ledger schema.

    An outflow of 0 indicates a credit. If the outflow is null, so are the amount and the debit flag.
    """
    return silver_bank3.withColumn(
        "texto_busca", join_with_spaces("titulo", "descricao", F.lit(""))
    ).selectExpr(
        "ds_banco",
        "datatransacao AS dt_transacao",
        "if(saida = 0, entrada, saida) AS vl_transacao",
        "saida != 0 AS fl_debito",
        "string(null) AS ds_historico",
        "descricao AS ds_descricao_origem",
        "texto_busca",
        "saldo_do_dia AS saldo",
        *extra_cols,
    )


def with_fingerprint(entries_df: DataFrame) -> DataFrame:
    """Normalize the text columns of account entries and add ``canonical_text`` and the ``cd_transacao`` fingerprint."""
    fingerprint_cols = map(
        F.col, ("dt_transacao", "vl_transacao", "fl_debito", "canonical_text", "saldo")
    )
    text_cols = ("ds_historico", "ds_descricao_origem", "texto_busca")
    return (
        entries_df.withColumns({name: fold(F.col(name)) for name in text_cols})
        .withColumn("canonical_text", only_words(F.col("texto_busca")))
        .withColumn("cd_transacao", account_fingerprint(*fingerprint_cols))
    )


def card_ledger(
    silver_cards: DataFrame, *, bill_payment: str = BILL_PAYMENT_TEXT
) -> DataFrame:
    """Return card purchases and refunds. A description ending in `` - 2/10`` is parsed as instalment 2 of 10."""
    description = F.col("descricao")
    is_instalment = description.rlike(_INSTALMENT_PATTERN)
    instalment_number, total_instalments = (
        F.when(
            is_instalment,
            integer(F.regexp_extract(description, _INSTALMENT_PATTERN, group)),
        ).otherwise(1)
        for group in (1, 2)
    )
    return (
        silver_cards.where(~description.contains(bill_payment))
        .withColumn(
            "texto_busca",
            join_with_spaces(
                "portador",
                "cartao",
                F.regexp_replace(description, _INSTALMENT_PATTERN, ""),
            ),
        )
        .withColumn("texto_busca", fold(F.col("texto_busca")))
        .select(
            card_fingerprint(
                F.col("data_transacao"), only_words(F.col("texto_busca"))
            ).alias("cd_transacao"),
            F.col("portador").alias("ds_portador"),
            integer(F.col("cartao")).alias("nr_cartao"),
            F.col("data_transacao").alias("dt_transacao"),
            F.col("dt_vencimento_fatura").alias("dt_fatura"),
            is_instalment.alias("fl_parcelado"),
            instalment_number.alias("nr_parcela"),
            total_instalments.alias("nr_totalparcelas"),
            F.col("valores_extraidos").cast("double").alias("vl_transacao"),
            "texto_busca",
            "ds_banco",
            *get_trace_columns(silver_cards),
        )
    )
