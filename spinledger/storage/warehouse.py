"""Storage for the raw, silver, rules and gold layers, with each table at ``<root>/<layer>/<table>``."""

import logging
import re
from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from spinledger.runtime.folders import Folder
from spinledger.runtime.scratch import WriteResult, create_scratch_path
from spinledger.runtime.session import map_concurrently
from spinledger.schemas import RAW_SCHEMA, SALE_RECORDS, TABLES, get_layer_tables
from spinledger.sources.inputs import read_for_parsing
from spinledger.storage.raw import RawTable
from spinledger.storage.table import Table

log = logging.getLogger(__name__)


def validate_name(name: str) -> str:
    """Return the name if it is safe to use unescaped in paths and SQL, otherwise raise ``ValueError``."""
    if not re.fullmatch("[A-Za-z][A-Za-z0-9_]*", name):
        raise ValueError(f"unsafe name: {name!r}")
    return name


def _validate_owned_name(name: str) -> str:
    if any(
        name.lower() in (builtin_name, spec.stored_as)
        for builtin_name, spec in TABLES.items()
    ):
        raise ValueError(f"{name} is the name of a built-in table")
    return validate_name(name)


class Warehouse:
    """The tables under a warehouse root directory.

    ``history`` optionally supplies externally stored data: previously ingested rows for a raw
    table, and fallback rows for a rule table that has not been loaded yet.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        history: Callable[[str], DataFrame] | None = None,
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.history = history

    @classmethod
    def working_copy(cls, spark: SparkSession, data_dir: str) -> "Warehouse":
        """Create a scratch warehouse seeded from the tables in ``data_dir``, which are never modified."""
        return cls(
            spark,
            create_scratch_path(spark, "warehouse"),
            partial(read_for_parsing, spark, data_dir),
        )

    def exists(self) -> bool:
        return Folder(self.spark, f"{self.root}/raw").exists()

    def table(self, name: str) -> Table:
        """Return a built-in table by name."""
        spec = TABLES[name]
        return Table(
            self.spark,
            f"{self.root}/{spec.layer}/{spec.stored_as}",
            spec.columns,
            spec.partition_by,
        )

    def raw(self, name: str) -> RawTable:
        """Return one of the five built-in raw tables, or a user-defined raw table for any other name."""
        if name in get_layer_tables("raw"):
            return RawTable(
                self.table(name), self.history(name) if self.history else None
            )
        return RawTable(
            Table(
                self.spark, f"{self.root}/raw/{_validate_owned_name(name)}", RAW_SCHEMA
            )
        )

    def sale_records(self) -> Table:
        """Return the table of parsed records for all ingested sales, as of the last sales refresh."""
        return self.result("parsed", SALE_RECORDS)

    def custom(self, name: str) -> Table:
        """Return a user-defined gold table."""
        return self.result("gold", _validate_owned_name(name))

    def result(self, layer: str, name: str) -> Table:
        """Return a table whose schema comes from the query that last wrote it."""
        return Table(
            self.spark, f"{self.root}/{validate_name(layer)}/{validate_name(name)}"
        )

    def live_folder(self, job_name: str) -> str:
        """Return the directory holding an incremental job's tables and checkpoint."""
        return f"{self.root}/live/{validate_name(job_name)}"

    def record_findings(self, name: str, findings_df: DataFrame) -> WriteResult:
        """Overwrite an ``audit`` table with a job's findings, and log a warning if there are any."""
        write_result = self.result("audit", name).stage(findings_df).replace()
        if write_result.count:
            log.warning(
                "%s: %d findings, listed in %s",
                name,
                write_result.count,
                write_result.path,
            )
        return write_result

    def stored(self, name: str) -> DataFrame | None:
        """Read a stored table, or return None if it must be derived. Missing raw and rule tables read as empty.

        A user-defined raw table is resolved only if its name starts with ``raw_``.
        """
        if (
            name in get_layer_tables("raw")
            or name.startswith("raw_")
            and self.raw(name).table.exists()
        ):
            return self.raw(name).records()
        if name not in TABLES and name != SALE_RECORDS:
            return None
        table = self.sale_records() if name == SALE_RECORDS else self.table(name)
        if table.exists():
            return table.read()
        if name in get_layer_tables("rules"):
            return self.history(name) if self.history else table.read()
        return None

    def superseded_loads(self) -> list[str]:
        """Return the paths of superseded loads across all batch tables."""
        layers = [
            layer
            for layer in Folder(self.spark, self.root).require().subfolders()
            if layer != "live"
        ]
        tables = [
            f"{layer}/{name}"
            for layer in layers
            for name in Folder(self.spark, f"{self.root}/{layer}").subfolders()
        ]
        return [
            path
            for table in tables
            for path in Table(self.spark, f"{self.root}/{table}").superseded_loads()
        ]

    def create_missing(self, names: Iterable[str] = TABLES) -> None:
        """Create any of the named tables that do not exist, empty and with their declared schemas."""
        map_concurrently(
            self.spark,
            Table.create,
            [table for table in map(self.table, names) if not table.exists()],
        )
