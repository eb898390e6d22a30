"""Current state and status history of card settlement instalments."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spinledger.functions.money import cents
from spinledger.models import layouts
from spinledger.models.silver import ARRIVAL_COLUMNS, parse_versions
from spinledger.operators.lookups import lookup
from spinledger.operators.running import get_row_block
from spinledger.operators.versions import latest_per_key
from spinledger.runtime.scratch import materialize

PAID_CONDITION = "ultimostatus = 'Pago'"
PENDING_CONDITION = "ultimostatus = 'Pendente'"

INSTALMENT_KEYS = ("stoneid", "noparcela")

_DETAIL_COLUMNS = (
    "documento",
    "bandeira",
    "produto",
    "datavenda",
    "datavencimento",
    "gross",
    "net",
)

# A block holds the versions from one load within a range of raw ids, which bounds its size.
_BLOCK_KEYS = ("timestampextraction", "id_block")


def settlement_versions(raw_bank2: DataFrame) -> DataFrame:
    """Return every version of each settlement with a non-null id, adding exact ``gross`` and ``net`` amounts."""
    parsed_df = parse_versions(raw_bank2, layouts.SETTLEMENT).where(
        "stoneid IS NOT NULL"
    )
    return parsed_df.withColumns(
        {"gross": cents("valorbruto"), "net": cents("valorliquido")}
    )


def current_instalments(settlement_versions: DataFrame) -> DataFrame:
    """Return the latest version of each instalment."""
    return latest_per_key(settlement_versions, INSTALMENT_KEYS, ARRIVAL_COLUMNS).select(
        *INSTALMENT_KEYS, "ultimostatus", *_DETAIL_COLUMNS
    )


def status_history(settlement_versions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per instalment status period, with the details of its last version.

    The number of versions per instalment is unbounded, so runs of the same status are computed within
    blocks. A run that continues into the next block keeps the same period number.
    """
    runs_df = materialize(_compute_status_runs(settlement_versions))
    instalment_window = Window.partitionBy(*INSTALMENT_KEYS).orderBy(*_BLOCK_KEYS)
    continues_run = (F.row_number().over(instalment_window) > 1) & F.lag(
        "closing_status"
    ).over(instalment_window).eqNullSafe(F.col("ultimostatus"))
    block_offsets_df = (
        runs_df.where("run_no = 1")
        .withColumn("new_periods", F.col("runs") - continues_run.cast("int"))
        .select(
            *INSTALMENT_KEYS,
            *_BLOCK_KEYS,
            (F.sum("new_periods").over(instalment_window) - F.col("runs")).alias(
                "periods_before"
            ),
            F.lead("timestampextraction")
            .over(instalment_window)
            .alias("next_block_from"),
        )
    )
    return (
        lookup(
            runs_df,
            block_offsets_df,
            ["stoneid", *_BLOCK_KEYS],
            null_safe=["noparcela"],
            how="inner",
        )
        .withColumn(
            "valid_to",
            F.expr("if(run_no < runs, timestampextraction, next_block_from)"),
        )
        .groupBy(
            *INSTALMENT_KEYS,
            F.expr("int(periods_before + run_no) AS period_no"),
            "ultimostatus",
        )
        .agg(
            F.min("timestampextraction").alias("valid_from"),
            F.sum("versions").alias("versions"),
            F.max_by(F.struct("valid_to", "details"), F.struct(*_BLOCK_KEYS)).alias(
                "last"
            ),
        )
        .selectExpr(
            *INSTALMENT_KEYS,
            "period_no",
            "ultimostatus",
            "valid_from",
            "last.valid_to",
            "last.valid_to IS NULL AS is_current",
            "versions",
            "last.details.*",
        )
    )


def _compute_status_runs(settlement_versions: DataFrame) -> DataFrame:
    """Return the runs of the same status in each block, with the block's ``runs`` count and ``closing_status``."""
    block_window = Window.partitionBy(*INSTALMENT_KEYS, *_BLOCK_KEYS)
    arrival_window = block_window.orderBy("raw_id")
    # Wrap in a struct to distinguish a null previous status from no previous version.
    status = F.struct("ultimostatus")
    status_changed = ~F.lag(status).over(arrival_window).eqNullSafe(status)
    return (
        settlement_versions.withColumn("id_block", get_row_block("raw_id"))
        .withColumn("changes", status_changed)
        .withColumn("run_no", F.count_if("changes").over(arrival_window))
        .groupBy(*INSTALMENT_KEYS, *_BLOCK_KEYS, "run_no", "ultimostatus")
        .agg(
            F.count("*").alias("versions"),
            F.max_by(F.struct(*_DETAIL_COLUMNS), "raw_id").alias("details"),
        )
        .withColumns(
            {
                "runs": F.count("*").over(block_window),
                "closing_status": F.max_by("ultimostatus", "run_no").over(block_window),
            }
        )
    )
