"""Profile the raw layer. ``raw_tables`` maps raw table names to their DataFrames."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinledger.functions.content import with_content_hash
from spinledger.functions.json_text import read_json
from spinledger.functions.money import total
from spinledger.models import layouts
from spinledger.models.silver import entity
from spinledger.operators.lookups import find_hot_keys, lookup
from spinledger.operators.payloads import (
    Field,
    select_fields,
    read_fields,
    find_unparseable_fields,
)
from spinledger.runtime.frames import create_literal_df, union_by_name
from spinledger.runtime.scratch import materialize
from spinledger.sources.pos_pages import CUSTOMERS, MACHINES, SALES, STORES

FOUNDATION = "foundation"
INCREMENTAL = "incremental"

# The raw table, entity and payload layout for each silver table. Cycles are read from the same records as sales.
RECORD_SOURCES = {
    "silver_bank1": ("raw_bank1", None, layouts.BANK1_LINE),
    "silver_bank3": ("raw_bank3", None, layouts.BANK3_LINE),
    "silver_cards": ("raw_bank1_cartao", None, layouts.CARD_LINE),
    "silver_settlements": ("raw_bank2", None, layouts.SETTLEMENT),
    "silver_stores": ("raw_pos", STORES, layouts.STORE),
    "silver_machines": ("raw_pos", MACHINES, layouts.MACHINE),
    "silver_customers": ("raw_pos", CUSTOMERS, layouts.CUSTOMER),
    "silver_sales": ("raw_pos", SALES, layouts.SALE | layouts.SALE_CODES),
}

# Two bills are duplicates if they have the same set of lines, compared on these fields.
_BILL_CONTENT_FIELDS = ("portador", "cartao", "linha_original", "dt_vencimento_fatura")


def detect_run_mode(raw_tables: Mapping[str, DataFrame]) -> str:
    """Return ``FOUNDATION`` if any raw table is empty, otherwise ``INCREMENTAL``. Reads at most one row per table."""
    return (
        FOUNDATION if any(df.isEmpty() for df in raw_tables.values()) else INCREMENTAL
    )


def status(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count, load count and latest extraction time, along with the next run's mode."""
    load_counts = (
        _union_raw_tables(raw_tables)
        .groupBy("raw_table", "timestampextraction")
        .count()
    )
    zero_counts = create_literal_df(
        load_counts.sparkSession,
        [(name, 0) for name in raw_tables],
        "raw_table string, count bigint",
    )
    table_stats = (
        union_by_name([load_counts, zero_counts])
        .groupBy("raw_table")
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr("sum(count) > 0 AS has_rows"),
            F.count("timestampextraction").alias("loads"),
            F.max("timestampextraction").alias("last_extraction"),
        )
    )
    run_mode = F.when(F.every("has_rows"), INCREMENTAL).otherwise(FOUNDATION)
    layer_stats = table_stats.agg(
        F.collect_list(F.struct("*")).alias("tables"), run_mode.alias("run_mode")
    )
    return layer_stats.select(F.inline("tables"), "run_mode")


def compute_content_hashes(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each row's content hash, with the lowest ID (``first_id``) and row count (``copies``) for that content."""
    hashed = materialize(
        with_content_hash(_union_raw_tables(raw_tables)).select(
            "raw_table", "id", "basename", "hashid"
        )
    )
    duplicates = (
        hashed.groupBy("raw_table", "basename", "hashid")
        .agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    join_keys = ["raw_table", "hashid"]
    joined = lookup(
        hashed,
        duplicates,
        join_keys,
        ["basename"],
        spread_by=["id"],
        hot=find_hot_keys(hashed, *join_keys),
    )
    return joined.withColumn("first_id", F.ifnull("first_id", "id")).fillna(
        {"copies": 1}
    )


def profile_schema_drift(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report how often and when each top-level payload key occurs, to detect new, misspelled and removed fields."""
    feed_keys = ["raw_table", "basename"]
    payload_map = read_json(F.col("payload"), "map<string,string>")
    # Pre-aggregate by payload shape (which keys are present and non-null), since a few shapes cover most rows.
    shape_stats = materialize(
        _union_raw_tables(raw_tables)
        .withColumn(
            "shape",
            F.map_entries(
                F.transform_values(payload_map, lambda _, value: value.isNotNull())
            ),
        )
        .groupBy(*feed_keys, "shape")
        .agg(
            F.count("*").alias("rows"),
            F.min("timestampextraction").alias("first_seen"),
            F.max("timestampextraction").alias("last_seen"),
        )
    )
    field_stats = (
        shape_stats.withColumn("field", F.explode(F.array_distinct("shape.key")))
        .groupBy(*feed_keys, "field")
        .agg(
            F.sum("rows").alias("rows_with_key"),
            F.expr(
                "sum(if(element_at(filter(shape, entry -> entry.key = field), -1).value, rows, 0)) AS rows_filled"
            ),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    feed_totals = shape_stats.groupBy(*feed_keys).agg(F.sum("rows").alias("rows_total"))
    return lookup(
        field_stats, feed_totals, ["raw_table"], null_safe=["basename"]
    ).select(
        *feed_keys,
        "field",
        "rows_with_key",
        "rows_filled",
        "rows_total",
        "first_seen",
        "last_seen",
    )


def find_unparseable_values(
    raw_tables: Mapping[str, DataFrame], *silver_tables: str
) -> DataFrame:
    """Find unparseable numbers and dates in the raw records that feed the given silver tables (all by default)."""
    findings = []
    for name in silver_tables or RECORD_SOURCES:
        raw_table, basename, layout = RECORD_SOURCES[
            "silver_sales" if name == "silver_cycles" else name
        ]
        raw_df = (
            entity(raw_tables[raw_table], basename)
            if basename
            else raw_tables[raw_table]
        )
        findings.append(
            find_unparseable_fields(
                raw_df, layout, F.lit(raw_table).alias("raw_table"), "id"
            )
        )
    return union_by_name(findings)


def duplicate_bills(raw_bank1_cartao: DataFrame) -> DataFrame:
    """Find bills that duplicate an earlier bill under a different file name, with the double-counted amount.

    A bill's signature is the XOR of the SHA-256 hashes of its distinct lines. It is order-independent,
    so bills can be compared without collecting their lines or running pairwise comparisons.
    """
    layout = {
        name: Field(name) for name in ("arquivo", *_BILL_CONTENT_FIELDS)
    } | select_fields(layouts.CARD_LINE, "valores_extraidos")
    distinct_lines = (
        read_fields(raw_bank1_cartao, layout, "id")
        .where("arquivo IS NOT NULL")
        .groupBy(
            "arquivo",
            F.sha2(F.to_json(F.array(*_BILL_CONTENT_FIELDS)), 256).alias("digest"),
        )
        .agg(
            F.min("id").alias("id"),
            F.count("*").alias("records"),
            total("valores_extraidos").alias("amount"),
        )
    )
    xor_exprs = [
        f"bit_xor(bigint(conv(substr(digest, {start}, 15), 16, 10)))"
        for start in range(1, 65, 15)
    ]
    bills = materialize(
        distinct_lines.groupBy("arquivo").agg(
            F.expr(f"concat_ws(':', {', '.join(xor_exprs)}) AS signature"),
            F.min("id").alias("id"),
            F.sum("records").alias("records"),
            total("amount").alias("amount"),
        )
    )
    originals = bills.groupBy("signature").agg(
        F.min_by("arquivo", "id").alias("original")
    )
    joined = lookup(
        bills,
        originals,
        ["signature"],
        spread_by=["id"],
        hot=find_hot_keys(bills, "signature"),
    )
    return joined.where("arquivo != original").select(
        "arquivo", "original", "records", "amount"
    )


def _union_raw_tables(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    combined = union_by_name(
        df.withColumn("raw_table", F.lit(name)) for name, df in raw_tables.items()
    )
    return (
        combined
        if "basename" in combined.columns
        else combined.withColumn("basename", F.lit(None).cast("string"))
    )
