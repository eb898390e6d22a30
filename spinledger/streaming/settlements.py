"""Track the latest state of each card settlement."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from spinledger.models.settlements import settlement_versions
from spinledger.models.silver import ARRIVAL_COLUMNS
from spinledger.operators.versions import latest_with_count
from spinledger.storage.table import KeyedTable
from spinledger.streaming.batches import start_foreach_batch

_STATE_SCHEMA = """stoneid bigint, raw_id bigint, timestampextraction timestamp_ntz, noparcela int, ultimostatus string,
    datavencimento date, valorliquido double, versions bigint"""


class SettlementState:
    """Maintains a table with the latest version and version count of each settlement.

    The query is a stateful aggregation, so the cost of a batch depends on its row count rather than
    the table size. A late-arriving older version changes only the count.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.settlements = KeyedTable(
            spark, f"{folder}/settlements", _STATE_SCHEMA, ["stoneid"]
        )

    def read(self) -> DataFrame:
        return self.settlements.read()

    def start(
        self, raw_bank2: DataFrame, *, every: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query over raw settlement rows."""
        input_cols = [
            name for name in self.settlements.table.declared.names if name != "versions"
        ]
        state_df = latest_with_count(
            settlement_versions(raw_bank2).select(*input_cols),
            ["stoneid"],
            ARRIVAL_COLUMNS,
        )
        # Replayed batches are rewritten: the upsert is idempotent, and Spark must consume the batch to commit its state.
        return start_foreach_batch(
            state_df,
            self.folder,
            lambda df, _: self.settlements.upsert(df),
            every,
            "update",
        )
