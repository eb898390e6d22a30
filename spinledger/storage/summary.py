"""Materialized aggregates stored next to a raw table, so that incremental runs read only new loads."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from spinledger.storage.raw import RawTable
from spinledger.storage.table import LOAD_COLUMN, Table


class IncrementalAggregate:
    """Aggregate computed by applying ``combine`` to the rows that ``extract`` derives from a raw table.

    ``combine`` must return the same columns it receives, and produce the same result whether it aggregates all rows
    at once or its previous output plus new rows, as a max or sum per key does.

    The stored aggregate is named after the last raw load it includes. It is derived data, so a job can safely stop at
    any point: a stale aggregate is updated incrementally, and one whose raw loads were replaced is fully recomputed.
    """

    def __init__(
        self,
        raw: RawTable,
        name: str,
        extract: Callable[[DataFrame], DataFrame],
        combine: Callable[[DataFrame], DataFrame],
    ):
        self.table = Table(raw.table.spark, f"{raw.table.folder.path}.{name}")
        self._raw = raw
        self._extract = extract
        self._combine = combine

    def current(self) -> DataFrame:
        """Refresh and return the aggregate. Nothing is persisted if the raw table has no loads of its own."""
        loads = self._raw.table.live_loads()
        if not loads:
            return self._combine(self._extract(self._raw.records()))
        watermark = self._covered()
        if watermark == loads[-1]:
            return self.table.read()
        if watermark in loads:
            new_rows = self._raw.table.read_loads(
                loads[loads.index(watermark) + 1 :]
            ).drop(LOAD_COLUMN)
            rows = self.table.read().unionByName(self._extract(new_rows))
        else:
            rows = self._extract(self._raw.records())
        with self.table.stage(self._combine(rows)) as staged:
            self._raw.require_unchanged(loads)
            return staged.replace(loads[-1]).rows

    def _covered(self) -> str | None:
        aggregate_loads = self.table.live_loads()
        return aggregate_loads[-1].partition(".full.")[2] if aggregate_loads else None
