"""Append-only tables of JSON records, deduplicated by content hash."""

import logging
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from spinledger.functions.content import cells_hash, with_content_hash
from spinledger.functions.times import instant, utc_now
from spinledger.operators.lookups import (
    BROADCAST_KEYS,
    find_new_rows,
    semi_join_batch,
    anti_join_batch,
)
from spinledger.operators.versions import first_per_key
from spinledger.runtime.frames import union_by_name
from spinledger.runtime.scratch import (
    WriteResult,
    materialize,
    scratch_scope,
    write_with_metrics,
)
from spinledger.storage.hash_index import HashIndex
from spinledger.storage.table import LOAD_COLUMN, Table

log = logging.getLogger(__name__)

_UP_TO_PREFIX = "up_to_"
# The history is treated as load 0, so replacing all loads from this ID onward also replaces the history.
_HISTORY_LOAD_ID = f"{0:010d}"


@dataclass(frozen=True)
class LandingResult:
    """Result of ingesting a batch: the appended rows, their count, and the count of distinct input records."""

    rows: DataFrame
    appended: int
    offered: int


def to_json_payload(rows: DataFrame, columns: Sequence[str]) -> Column:
    """Serialize the given columns of ``rows`` as a JSON object. Null and NaN both become JSON null."""
    float_cols = {
        field.name
        for field in rows.schema
        if isinstance(field.dataType, DoubleType | FloatType)
    }
    fields = [
        F.nanvl(name, F.lit(None)).alias(name) if name in float_cols else name
        for name in columns
    ]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


class RawTable:
    """Table of the raw records ingested from one feed.

    ``history`` holds rows that were ingested elsewhere and have no hash yet. They are treated as the table's
    oldest rows without being copied or modified, which allows a zero-copy clone of a table of any size.
    """

    def __init__(self, table: Table, history: DataFrame | None = None):
        self.table = table
        is_replaced = history is not None and any(
            load.endswith(f".{_HISTORY_LOAD_ID}") for load in table.live_loads()
        )
        self.history = None if is_replaced else history
        self.identity = [
            name for name in ("basename", "hashid") if name in table.declared.names
        ]
        key_schema = ", ".join(f"{name} string" for name in self.identity)
        self.erased = Table(
            table.spark, f"{table.folder.path}.erased", f"id bigint, {key_schema}"
        )
        self.index = HashIndex(table, self.identity, self._known)

    def read(self) -> DataFrame:
        """Return all rows, including their content hash and origin."""
        return self._chosen(lambda rows: rows)

    def records(self) -> DataFrame:
        """Return all rows, with only the columns that models read."""
        if self.history is not None and not self.table.exists():
            return self.history
        return self.read().drop("hashid", "origin")

    def import_rows(self, rows: DataFrame) -> int:
        """Seed an empty table with rows ingested elsewhere, preserving their IDs, timestamps and duplicates."""
        if not self.table.read().isEmpty():
            raise ValueError(f"{self.table.folder.path} already has rows")
        return self._indexed(self.table.append(_with_hash_and_origin(rows)))

    def amend(self, changes: WriteResult) -> None:
        """Update ``payload`` by ``id``, deleting rows whose new payload is null. This rewrites the table.

        The old hashes are first written to ``erased`` as tombstones, so the old payloads are never re-ingested.
        """
        with scratch_scope(self.table.spark):
            # Changed rows tend to be clustered in a few files, so rebalance them before hashing.
            changed = self._chosen(
                lambda rows: semi_join_batch(rows, changes, ["id"]).hint(
                    "rebalance", "id"
                )
            )
            old_rows = materialize(changed.drop("payload"))
            self.erased.append(old_rows)
            updated = old_rows.join(
                changes.rows.select("id", "payload").dropna(), "id"
            ).hint("rebalance", "id")
            unchanged = self._chosen(
                lambda rows: anti_join_batch(rows, changes, ["id"])
            )
            self.table.stage(
                unchanged.unionByName(with_content_hash(updated))
            ).replace_from(_HISTORY_LOAD_ID)
        self.history = None

    def land(
        self,
        records: DataFrame,
        origin: Sequence[str],
        extracted_at: datetime | None = None,
    ) -> LandingResult:
        """Append and return the records whose content hash is new.

        ``records`` must have a ``payload`` and the ``origin`` lineage columns. These define the sort order:
        the first of any duplicates is kept, and IDs increase in that order but are not consecutive.
        The operation is idempotent, so a rerun appends nothing.
        """
        return self._land(with_content_hash(records), origin, extracted_at)

    def land_cells(
        self,
        rows: DataFrame,
        origin: Sequence[str],
        extracted_at: datetime | None = None,
    ) -> LandingResult:
        """Like ``land``, but for export rows, whose payload is the ``record`` map of column names to cell values."""
        record = F.col("record")
        hashed = rows.withColumns(
            {"payload": F.to_json(record), "hashid": cells_hash(record)}
        )
        return self._land(hashed, origin, extracted_at)

    def require_unchanged(self, expected_loads: Sequence[str]) -> None:
        """Raise if a concurrent write has changed the table's loads since the job started."""
        if self.table.live_loads() != list(expected_loads):
            raise RuntimeError(
                f"another job has landed rows in {self.table.folder.path} meanwhile; run again"
            )

    def _land(
        self, records: DataFrame, origin: Sequence[str], extracted_at: datetime | None
    ) -> LandingResult:
        loads = self.table.live_loads()
        # Each ingestion records its max ID in the load name. Only imported rows need a scan to find it.
        recorded_max_id = loads and loads[-1].partition(_UP_TO_PREFIX)[2]
        next_id = (
            F.lit(int(recorded_max_id) + 1)
            if recorded_max_id
            else self._known().selectExpr("ifnull(max(id), 0) + 1").scalar()
        )
        hashed = records.select(*self.identity, *origin, "payload")
        with scratch_scope(self.table.spark):
            batch = write_with_metrics(first_per_key(hashed, self.identity, origin))
            metadata_cols = {
                "id": F.monotonically_increasing_id() + next_id,
                "timestampextraction": instant(extracted_at or utc_now()),
                "origin": F.to_json(F.struct(*origin)),
            }
            with self._absent(batch) as new_rows:
                # The sort is a total order, so a retried task assigns the same IDs.
                staged = self.table.stage(
                    new_rows.orderBy(*origin).withColumns(metadata_cols), range_of="id"
                )
            with staged:
                self.require_unchanged(loads)
                _, max_id = staged.written.ranges["id"]
                result = (
                    staged.append(f"{_UP_TO_PREFIX}{max_id}")
                    if staged.written.count
                    else staged.written
                )
        self._indexed(result.count)
        log.info(
            "%s: appended %d of %d distinct records",
            self.table.folder.path,
            result.count,
            batch.count,
        )
        with_origin = result.rows.withColumn(
            "origin", F.from_json("origin", records.select(*origin).schema)
        )
        return LandingResult(
            with_origin.select("*", "origin.*").drop("origin"),
            result.count,
            batch.count,
        )

    def _chosen(self, filter_fn: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Return the rows selected by ``filter_fn``. History is filtered first, so only selected rows are hashed."""
        stored = filter_fn(self.table.read())
        return (
            stored
            if self.history is None
            else stored.unionByName(_with_hash_and_origin(filter_fn(self.history)))
        )

    def _known(self, loads: Sequence[str] | None = None) -> DataFrame:
        """Return the rows of the given loads, or by default all rows to deduplicate against, including tombstones."""
        if loads is not None:
            return self.table.read_loads(loads).drop(LOAD_COLUMN)
        return (
            union_by_name([self.read(), self.erased.read()])
            if self.erased.exists()
            else self.read()
        )

    def _absent(self, batch: WriteResult) -> AbstractContextManager[DataFrame]:
        """Find a batch's new rows, using a broadcast join on its buckets if it is small or a bucketed join if large."""
        if batch.count > BROADCAST_KEYS:
            return self.index.absent(batch.rows)
        return nullcontext(
            find_new_rows(self.index.candidates(batch.rows), batch, self.identity)
        )

    def _indexed(self, appended: int) -> int:
        """Index a large load immediately. Small loads are deferred until many accumulate or a large batch arrives."""
        if appended > BROADCAST_KEYS or self.index.is_far_behind():
            self.index.catch_up()
        return appended


def _with_hash_and_origin(rows: DataFrame) -> DataFrame:
    return with_content_hash(rows).withColumn("origin", F.lit(None).cast("string"))
