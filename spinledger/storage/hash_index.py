"""Bucketed index of a raw table's content hashes, used to deduplicate any batch without shuffling stored hashes.

The index is stored as a table next to the raw table. Each index load holds the hashes of one or more raw loads in
Spark's bucketed layout, and its name records the bucket count and the last raw load indexed. A hash is shuffled once
when indexed, and again only when its load is compacted or the index is rebucketed. Large batches are shuffled to match
the buckets, while small batches use bucket pruning. The index is derived data, so it may be stale or missing.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from math import ceil
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinledger.runtime.folders import Folder, OwnFolder
from spinledger.runtime.session import task_count
from spinledger.storage.table import LOAD_COLUMN, Table, load_number

# Maximum raw table bytes per bucket, and the headroom multiplier applied when sizing a new index.
BUCKET_BYTES = 4 << 30
GROWTH_FACTOR = 4

# Maximum number of unindexed raw loads, and the number of index loads at which the newest are compacted.
MOST_UNINDEXED = 64
MOST_LOADS = 16

_MAX_BUCKETS = 100_000
# A table location cannot be escaped, so this option stops Spark from treating brackets in it as glob patterns.
_GLOB_PATHS_OPTION = "__globPaths__"
# Spark appends the bucket ID to each bucket file's name.
_BUCKET_ID_EXPR = r"int(regexp_extract(_metadata.file_name, r'_(\d+)\.', 1))"


class HashIndex:
    """Index of a raw table's distinct ``keys``. ``read_fn`` returns the given loads' rows, or all rows for None."""

    def __init__(
        self,
        raw: Table,
        keys: Sequence[str],
        read_fn: Callable[[Sequence[str] | None], DataFrame],
    ):
        self.spark = raw.spark
        self._raw = raw
        self._keys = list(keys)
        self._read = read_fn
        self._columns = ", ".join(f"{key} string" for key in keys)
        self.table = Table(raw.spark, f"{raw.folder.path}.hashes", self._columns)

    @contextmanager
    def absent(self, batch: DataFrame) -> Iterator[DataFrame]:
        """Anti-join a batch to the index, shuffling only the batch. The result is valid only inside the context."""
        self.catch_up()
        loads = self._loads()
        with self._catalog_name() as name:
            keys = ", ".join(self._keys)
            location = re.sub(r"['\\]", r"\\\g<0>", self.table.folder.qualified())
            self.spark.sql(
                f"""CREATE TABLE {name} ({self._columns}, {LOAD_COLUMN} string) USING parquet OPTIONS ({_GLOB_PATHS_OPTION} false)
                PARTITIONED BY ({LOAD_COLUMN}) CLUSTERED BY ({keys}) INTO {self._state()[0]} BUCKETS LOCATION '{location}'"""
            )
            self.spark.sql(
                f"ALTER TABLE {name} ADD "
                + " ".join(f"PARTITION ({LOAD_COLUMN} = '{load}')" for load in loads)
            )
            yield batch.join(
                self.spark.table(name).hint("merge"), self._keys, "left_anti"
            )

    def candidates(self, batch: DataFrame) -> DataFrame:
        """Return the stored keys a batch could match: those in the buckets it hashes to, plus any unindexed keys."""
        num_buckets = self._state()[0]
        new_loads = self._unindexed(self._raw.live_loads())
        if not num_buckets or not _is_append_only(new_loads):
            return self._read(None).select(*self._keys)
        # The set collected to the driver is bounded by the bucket count.
        bucket_ids = batch.agg(
            F.collect_set(F.pmod(F.hash(*self._keys), num_buckets))
        ).first()[0]
        bucket_filter = (
            f"{_BUCKET_ID_EXPR} IN ({', '.join(map(str, bucket_ids))})"
            if bucket_ids
            else "false"
        )
        indexed = self.table.read_loads(self._loads()).where(bucket_filter)
        return indexed.select(*self._keys).union(
            self._read(new_loads).select(*self._keys)
        )

    def is_far_behind(self) -> bool:
        """Return whether enough raw loads are unindexed that indexing them is cheaper than scanning them per batch."""
        return len(self._unindexed(self._raw.live_loads())) > MOST_UNINDEXED

    def catch_up(self) -> None:
        """Index new raw loads, or rebuild the index if rows were replaced or the buckets have grown too large.

        Each load writes one file per bucket, so once there are many loads, the newest are compacted into the new one.
        """
        live_loads = self._raw.live_loads()
        num_buckets = self._state()[0]
        new_loads = self._unindexed(live_loads)
        if num_buckets and not new_loads:
            return
        watermark = load_number(live_loads[-1]) if live_loads else 0
        total_bytes = sum(
            Folder(self.spark, self._raw.path_of(load)).size() for load in live_loads
        )
        required_buckets = min(ceil(total_bytes / BUCKET_BYTES), _MAX_BUCKETS)
        if num_buckets < max(required_buckets, 1) or not _is_append_only(new_loads):
            num_buckets = min(
                max(GROWTH_FACTOR * required_buckets, task_count(self.spark)),
                _MAX_BUCKETS,
            )
            self._store(self._read(None), "full", num_buckets, watermark)
        elif to_merge := self.table.loads_to_merge(MOST_LOADS - 1):
            rows = (
                self.table.read_loads(to_merge)
                .select(*self._keys)
                .union(self._read(new_loads).select(*self._keys))
            )
            self._store(
                rows, f"merged.{to_merge[0].partition('.')[0]}", num_buckets, watermark
            )
        else:
            self._store(self._read(new_loads), "add", num_buckets, watermark)

    def _store(
        self, rows: DataFrame, kind: str, num_buckets: int, watermark: int
    ) -> None:
        staging = OwnFolder(self.spark, self.table.folder.path, "staging")
        hashes = (
            rows.select(*self._keys)
            .repartition(num_buckets, *map(F.col, self._keys))
            .distinct()
        )
        try:
            with self._catalog_name() as name:
                writer = hashes.write.option(_GLOB_PATHS_OPTION, False).bucketBy(
                    num_buckets, *self._keys
                )
                writer.saveAsTable(name, "parquet", path=staging.qualified())
            self.table.publish(
                staging, f"{kind}.{num_buckets}_buckets_through_{watermark}"
            )
        finally:
            staging.remove()

    def _loads(self) -> list[str]:
        return [load for load in self.table.live_loads() if "_buckets_" in load]

    def _unindexed(self, raw_loads: Sequence[str]) -> list[str]:
        watermark = self._state()[1]
        return [load for load in raw_loads if load_number(load) > watermark]

    def _state(self) -> tuple[int, int]:
        """Return the bucket count (0 if there is no index) and the watermark (the last indexed raw load number)."""
        loads = self._loads()
        *_, num_buckets, watermark = (
            map(int, re.findall(r"\d+", loads[-1])) if loads else (0, 0)
        )
        return num_buckets, watermark

    @contextmanager
    def _catalog_name(self) -> Iterator[str]:
        """Yield a temporary table name, as bucketing needs the catalog. Dropping the external table keeps its files."""
        name = f"spinledger_hashes_{uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")


def _is_append_only(raw_loads: Sequence[str]) -> bool:
    return all(".add" in load for load in raw_loads)
