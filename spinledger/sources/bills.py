"""Extract purchases from the text of credit card bills.

A bill has one section per cardholder: a line with the holder's name and card, a table header, the
purchases, and a total. The input has one row per line, with columns ``file_name``, ``line_no`` and ``line``.
"""

from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinledger.functions.text import strip, null_if_empty
from spinledger.operators.lookups import lookup_by_range
from spinledger.operators.running import forward_fill, get_row_block
from spinledger.sources.landing import PDF, has_extension


@dataclass(frozen=True)
class BillFormat:
    """Keywords and regex patterns for parsing an issuer's bills. Only ``stop_words`` are case-sensitive keywords."""

    holder_words: tuple[str, ...] = ("sisprime", "master")
    header_words: tuple[str, ...] = ("data", "descri")
    stop_words: tuple[str, ...] = ("Total", "*Valor", "Saldo")
    due_word: str = "venc"
    date: str = r"\d{2}/\d{2}/\d{4}"
    amount: str = r"-?\d{1,3}(?:\.\d{3})*,\d{2}"
    card_number: str = r"-\p{IsWhite_Space}*(\d+)"


BANK1_BILLS = BillFormat()

# Fields of a raw purchase record. The line number is excluded so that a moved line is not treated as a new record.
RECORD_FIELDS = (
    "arquivo",
    "portador",
    "cartao",
    "data_transacao",
    "descricao",
    "valores_extraidos",
    "linha_original",
    "dt_vencimento_fatura",
)


def classify_bill_lines(
    lines_df: DataFrame, bill_format: BillFormat = BANK1_BILLS
) -> DataFrame:
    """Label each line with its ``kind``, cardholder (``portador``), card (``cartao``) and the bill's due date.

    ``captured`` is true for lines inside a cardholder's purchase table.
    """
    line = F.col("line")
    line_lower = F.lower(line)
    kind = (
        F.when(
            reduce(and_, map(line_lower.contains, bill_format.holder_words)), "holder"
        )
        .when(
            reduce(and_, map(line_lower.contains, bill_format.header_words)), "header"
        )
        .when(reduce(or_, map(line.contains, bill_format.stop_words)), "stop")
        .otherwise("text")
    )
    # Forward-fill name and card as one struct, so that a holder without a card does not inherit the previous card.
    holder = F.struct(
        strip(F.substring_index(line, "|", 1)).alias("portador"),
        null_if_empty(F.regexp_extract(line, bill_format.card_number, 1)).alias(
            "cartao"
        ),
    )
    filled_df = forward_fill(
        lines_df.withColumn("kind", kind),
        ["file_name"],
        "line_no",
        get_row_block("line_no"),
        holder=F.when(F.col("kind") == "holder", holder),
        in_table=F.expr("if(kind = 'text', null, kind = 'header')"),
    )
    has_due_date = line_lower.contains(bill_format.due_word) & line.rlike(
        bill_format.date
    )
    due_date_match = F.when(
        has_due_date,
        F.struct("line_no", F.regexp_extract(line, bill_format.date, 0).alias("date")),
    )
    due_dates_df = (
        lines_df.select("file_name", "line_no", due_date_match.alias("due"))
        .groupBy("file_name")
        .agg(
            F.expr("min(due).date AS dt_vencimento_fatura"),
            F.expr("min(line_no) AS first_no"),
            F.expr("max(line_no) AS last_no"),
        )
    )
    return lookup_by_range(
        filled_df, due_dates_df, ["file_name"], "line_no", "first_no", "last_no"
    ).selectExpr(
        "file_name",
        "line_no",
        "line",
        "kind",
        "holder.*",
        "kind = 'text' AND holder IS NOT NULL AND in_table IS TRUE AS captured",
        "dt_vencimento_fatura",
    )


def extract_purchase_records(
    lines_df: DataFrame, bill_format: BillFormat = BANK1_BILLS
) -> DataFrame:
    """Return ``line_no`` and the ``RECORD_FIELDS`` for each captured PDF line that contains a date.

    The description is the line with its date and amounts removed.
    """
    captured_df = classify_bill_lines(
        lines_df.where(has_extension(PDF)), bill_format
    ).where("captured")
    purchases_df = captured_df.where(F.col("line").rlike(bill_format.date)).withColumns(
        {
            "arquivo": F.col("file_name"),
            "linha_original": strip(F.col("line")),
            "data_transacao": F.regexp_extract("line", bill_format.date, 0),
            "valores_extraidos": F.regexp_extract_all(
                "line", F.lit(bill_format.amount), 0
            ),
        }
    )
    line_without_date = F.replace("linha_original", "data_transacao")
    description = F.aggregate(
        "valores_extraidos",
        line_without_date,
        lambda text, amount: F.replace(text, amount),
    )
    return purchases_df.withColumn("descricao", strip(description)).select(
        "arquivo", "line_no", *RECORD_FIELDS[1:]
    )


def bills_without_records(lines_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Return the ``file_name`` of each PDF that produced no records, which may indicate a layout change."""
    bills_df = lines_df.where(has_extension(PDF)).select("file_name").distinct()
    return bills_df.join(
        records_df.select(F.col("arquivo").alias("file_name")).distinct(),
        "file_name",
        "left_anti",
    )
