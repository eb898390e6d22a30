"""Parquet tables with atomic commits.

Rows are written to a staging directory, which is then renamed to ``load=<number>.full`` or
``load=<number>.add``. A table consists of its latest full load and all subsequent appends. Compaction publishes
``load=<number>.merged.<first>``, which supersedes the loads from ``<first>`` onward. Any load name may end in a tag.
Published files are immutable, so a failed or interrupted job leaves existing data intact and concurrent readers are
unaffected. This requires a single writer per table and a file system with atomic directory renames.
"""

import dataclasses
import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from spinledger.operators.lookups import semi_join_batch
from spinledger.operators.versions import latest_per_key
from spinledger.runtime.folders import Folder, OwnFolder, escape_glob
from spinledger.runtime.frames import create_empty_df, schema_of
from spinledger.runtime.scratch import WriteResult, write_with_metrics

LOAD_COLUMN = "load"
MAX_LOADS = 64

# If set, a job deletes the loads it published once they have been superseded for this many seconds.
RETENTION_CONFIG_KEY = "spark.spinledger.retention.seconds"

# Tracked by path: loads published by this process, those subject to retention, and when each was first seen superseded.
_owned_loads: dict[str, OwnFolder] = {}
_expiring: set[str] = set()
_replaced_at: dict[str, float] = {}

_LOAD_FIELD = StructField(LOAD_COLUMN, StringType())


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns by name to match the schema. Raise ``ValueError`` if any are missing."""
    if missing := set(schema.names) - set(rows.columns):
        raise ValueError(f"missing columns: {', '.join(sorted(missing))}")
    return rows.to(schema)


def load_number(load: str) -> int:
    """Return the 1-based sequence number of a load within its table."""
    return int(load.partition(".")[0])


class Table:
    """A directory-backed table. If no schema is declared, the schema of the latest load is used."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.declared = schema_of(schema) if schema else None
        self.partition_by = partition_by

    def exists(self) -> bool:
        return bool(self._loads())

    def create(self) -> None:
        """Create an empty table with the declared schema if it does not exist."""
        if not self.exists():
            self.replace(create_empty_df(self.spark, self.declared))

    def read(self) -> DataFrame:
        """Read the current snapshot. A missing table with a declared schema reads as empty."""
        return self.read_loads(self.live_loads()).drop(LOAD_COLUMN)

    def read_loads(self, loads: Sequence[str]) -> DataFrame:
        """Read the given loads, with each row's load name in the ``load`` column."""
        schema = StructType([*(self.declared or self.stored_schema()), _LOAD_FIELD])
        if not loads:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.folder.path)
        return reader.parquet(*[escape_glob(self.path_of(load)) for load in loads])

    def read_stream(self, max_files_per_trigger: int | None = None) -> DataFrame:
        """Read an append-only table as a stream."""
        # Partition columns come last, in this order, even if the table has no partition directories yet.
        partition_fields = (
            [self.declared[self.partition_by]] if self.partition_by else []
        )
        data_fields = [
            field for field in self.declared if field not in partition_fields
        ]
        stream_schema = StructType([*data_fields, _LOAD_FIELD, *partition_fields])
        reader = self.spark.readStream.schema(stream_schema).option(
            "basePath", self.folder.path
        )
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(
            f"{escape_glob(self.folder.path)}/{LOAD_COLUMN}=*"
        ).select(*self.declared.names)

    def stage(self, rows: DataFrame, range_of: str | None = None) -> "Staged":
        """Write rows to a staging directory, where they can be validated before becoming visible to readers."""
        staging_folder = OwnFolder(self.spark, self.folder.path, "staging")
        rows = conform_to_schema(rows, self.declared) if self.declared else rows
        try:
            return Staged(
                self,
                staging_folder,
                write_with_metrics(
                    rows, staging_folder.path, range_of, self.partition_by
                ),
            )
        except Exception:
            staging_folder.remove()
            raise

    def replace(self, rows: DataFrame) -> int:
        """Overwrite the table and return the new row count."""
        return self.stage(rows).replace().count

    def append(self, rows: DataFrame, tag: str = "") -> int:
        """Append rows and return the number written. Appending with a previously used tag is a no-op."""
        return 0 if self.has(tag) else self.stage(rows).append(tag).count

    def has(self, tag: str) -> bool:
        """Return whether an append with this tag has been committed."""
        return any(load.endswith(f".add.{tag}") for load in self._loads())

    def stored_schema(self) -> StructType:
        """Return the schema of the latest load."""
        if not self.exists():
            raise FileNotFoundError(f"no such table: {self.folder.path}")
        return self.spark.read.parquet(
            escape_glob(self.path_of(self._loads()[-1]))
        ).schema

    def add_missing_columns(self) -> list[str]:
        """Evolve the stored schema to include all declared columns, and return the names of those added.

        No data is rewritten: columns missing from a Parquet file are read as null.
        """
        self.create()
        schema = self.stored_schema()
        missing = [field for field in self.declared if field.name not in schema.names]
        if missing:
            Table(self.spark, self.folder.path).append(
                create_empty_df(self.spark, StructType(schema.fields + missing))
            )
        return [field.name for field in missing]

    def live_loads(self) -> list[str]:
        """Return the names of the loads in the current snapshot. Names sort in commit order."""
        live: list[str] = []
        for load in self._loads():
            match load.split("."):
                case [_, "full", *_]:
                    live = []
                case [_, "merged", first, *_]:
                    live = [earlier for earlier in live if earlier < first]
            live.append(load)
        return live

    def compact(
        self, merge_fn: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ) -> None:
        """Merge the latest loads, applying ``merge_fn`` to their rows, once the load count exceeds ``MAX_LOADS``.

        Do not compact a table that is used as a streaming source.
        """
        if loads := self.loads_to_merge(MAX_LOADS):
            self.stage(merge_fn(self.read_loads(loads)).drop(LOAD_COLUMN)).replace_from(
                loads[0]
            )

    def loads_to_merge(self, max_loads: int) -> list[str]:
        """Return the latest loads to compact, or an empty list if there are at most ``max_loads``.

        A load is skipped while it is larger than all later loads combined, so the bulk of a table is rewritten
        only when the table has doubled in size.
        """
        loads = self.live_loads()
        if len(loads) <= max_loads:
            return []
        sizes = [Folder(self.spark, self.path_of(load)).size() for load in loads]
        start = next(
            (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
            len(loads) - 2,
        )
        return loads[start:]

    def superseded_loads(self) -> list[str]:
        """Return the paths of superseded loads, which a retention policy can delete once no reader needs them."""
        live = set(self.live_loads())
        return [self.path_of(load) for load in self._loads() if load not in live]

    def purge(self) -> list[str]:
        """Immediately delete superseded loads published by this process, even if they are still being read.

        Returns the paths left behind by other runs: their superseded loads and orphaned staging directories.
        """
        for path in _owned_loads.keys() & self.superseded_loads():
            _remove_owned_load(path)
        orphaned_paths = [
            f"{self.folder.path}/{name}"
            for name in self.folder.names()
            if name.startswith("staging-")
        ]
        return self.superseded_loads() + orphaned_paths

    def publish(self, folder: OwnFolder, kind: str) -> str:
        """Commit a staging directory as the table's next load and return its new path."""
        loads = self._loads()
        next_number = load_number(loads[-1]) + 1 if loads else 1
        path = self.path_of(f"{next_number:010d}.{kind}")
        _owned_loads[path] = folder.moved_to(path)
        if retention := self.spark.conf.get(RETENTION_CONFIG_KEY, None):
            _expiring.add(path)
            self._expire(float(retention))
        return path

    def path_of(self, load: str) -> str:
        return f"{self.folder.path}/{LOAD_COLUMN}={load}"

    def _expire(self, seconds: float) -> None:
        # Retain the latest tagged append so that a replayed batch can detect it was already committed.
        latest_tagged = [
            self.path_of(load) for load in self._loads() if ".add." in load
        ][-1:]
        now = time.monotonic()
        for path in _expiring.intersection(self.superseded_loads()).difference(
            latest_tagged
        ):
            if now - _replaced_at.setdefault(path, now) >= seconds:
                _remove_owned_load(path)

    def _loads(self) -> list[str]:
        return [
            name.partition("=")[2]
            for name in self.folder.names()
            if name.startswith(f"{LOAD_COLUMN}=")
        ]


def _remove_owned_load(path: str) -> None:
    _owned_loads.pop(path).remove()
    _expiring.discard(path)
    _replaced_at.pop(path, None)


class Staged:
    """An uncommitted write. As a context manager, it discards the rows on exit unless they were published."""

    def __init__(self, table: Table, folder: OwnFolder, write_result: WriteResult):
        self._table = table
        self._folder = folder
        self.written = write_result

    def __enter__(self) -> "Staged":
        return self

    def __exit__(self, *_: object) -> None:
        self.discard()

    def replace(self, tag: str = "") -> WriteResult:
        """Publish the staged rows, overwriting the table."""
        return self._publish(f"full.{tag}" if tag else "full")

    def replace_from(self, load: str) -> WriteResult:
        """Publish the staged rows, superseding the given load and all later ones."""
        return self._publish(f"merged.{load.partition('.')[0]}")

    def append(self, tag: str = "") -> WriteResult:
        """Publish the staged rows, appending to the table."""
        return self._publish(f"add.{tag}" if tag else "add")

    def discard(self) -> None:
        self._folder.remove()

    def _publish(self, kind: str) -> WriteResult:
        return dataclasses.replace(
            self.written, path=self._table.publish(self._folder, kind)
        )


class KeyedTable:
    """A merge-on-read table with one row per key, where an upsert writes only the changed rows.

    Reads return the latest row per key: the last one written, or the greatest by ``newest_by``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        newest_by: Sequence[str] = (LOAD_COLUMN,),
    ):
        self.table = Table(spark, path, schema)
        self.keys = list(keys)
        self.newest_by = newest_by

    def read(self) -> DataFrame:
        """Return the latest row per key. In the base load, which holds most rows, only changed keys are deduplicated."""
        loads = self.table.live_loads()
        base_df = self.table.read_loads(loads[:1])
        if len(loads) < 2:
            return base_df.drop(LOAD_COLUMN)
        updates_df = self.table.read_loads(loads[1:])
        changed_keys = updates_df.select(*self.keys)
        versions_df = base_df.join(changed_keys, self.keys, "left_semi").unionByName(
            updates_df
        )
        df = (
            base_df.join(changed_keys, self.keys, "left_anti")
            .drop(LOAD_COLUMN)
            .unionByName(self._newest(versions_df))
        )
        return df.to(self.table.declared)

    def rows_for(self, batch: WriteResult) -> DataFrame:
        """Return the current rows for the keys in a batch. Other rows are filtered out before any shuffle."""
        return self._newest(
            semi_join_batch(
                self.table.read_loads(self.table.live_loads()), batch, self.keys
            )
        )

    def upsert(self, rows: DataFrame, tag: str = "") -> int:
        """Upsert rows with unique keys and return the number written. Idempotent per tag."""
        row_count = self.table.append(rows, tag)
        self.compact()
        return row_count

    def compact(self) -> None:
        """Merge the latest loads, deduplicating by key, once the load count exceeds ``MAX_LOADS``."""
        self.table.compact(self._newest)

    def _newest(self, rows: DataFrame) -> DataFrame:
        return latest_per_key(rows, self.keys, self.newest_by).drop(LOAD_COLUMN)
