"""Fingerprint and categorize bank statement lines as they are ingested."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spinledger.models import ledgers, silver
from spinledger.models.categories import ACCOUNT_POLICY, LabelPolicy, categorize
from spinledger.operators.lookups import find_new_rows
from spinledger.runtime.frames import union_by_name
from spinledger.runtime.scratch import write_with_metrics
from spinledger.storage.table import Table
from spinledger.streaming.batches import start_foreach_batch

_LEDGER_SCHEMA = """ds_banco string, cd_transacao string, dt_transacao date, vl_transacao double, fl_debito boolean,
    label string, line_hash binary"""


class CategorizedLedger:
    """Maintains a ledger for both banks, deduplicating lines that were exported more than once.

    Distinct lines can share a fingerprint, so duplicates are detected by a hash of the entire parsed line.
    """

    def __init__(
        self, spark: SparkSession, folder: str, policy: LabelPolicy = ACCOUNT_POLICY
    ):
        self.folder = folder
        self.policy = policy
        self.ledger = Table(spark, f"{folder}/ledger", _LEDGER_SCHEMA)

    def read(self) -> DataFrame:
        return self.ledger.read().drop("line_hash")

    def start(
        self,
        raw_bank1: DataFrame,
        raw_bank3: DataFrame,
        category_rules: DataFrame,
        category_overrides: DataFrame,
        *,
        every: str | None = None,
    ) -> StreamingQuery:
        """Start a streaming query over both banks' raw lines, using static rules and overrides."""

        def process_batch(df: DataFrame, tag: str) -> None:
            bank = F.col("bank")
            bank1_df = ledgers.build_bank1_entries(
                _with_line_hash(silver.bank1(df.where(bank == silver.BANK1))),
                "line_hash",
            )
            bank3_df = ledgers.build_bank3_entries(
                _with_line_hash(silver.bank3(df.where(bank == silver.BANK3))),
                "line_hash",
            )
            incoming = write_with_metrics(
                bank1_df.unionByName(bank3_df), range_of="dt_transacao"
            )
            # The hash includes the transaction date, so files outside the batch's date range can be skipped.
            date_col = F.col("dt_transacao")
            existing_df = self.ledger.read().where(
                date_col.between(*incoming.ranges["dt_transacao"]) | date_col.isNull()
            )
            new_df = find_new_rows(existing_df, incoming, ["line_hash"])
            categorized_df = categorize(
                ledgers.with_fingerprint(new_df),
                category_rules,
                category_overrides,
                self.policy,
            )
            self.ledger.append(categorized_df, tag)
            self.ledger.compact(lambda ledger_df: ledger_df.orderBy("dt_transacao"))

        streams = {silver.BANK1: raw_bank1, silver.BANK3: raw_bank3}
        lines_df = union_by_name(
            raw_df.select(F.lit(bank).alias("bank"), "payload")
            for bank, raw_df in streams.items()
        )
        return start_foreach_batch(lines_df, self.folder, process_batch, every)


def _with_line_hash(df: DataFrame) -> DataFrame:
    return df.withColumn("line_hash", F.unhex(F.sha2(F.to_json(F.struct("*")), 256)))
