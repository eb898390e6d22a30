"""Materialize intermediate results in the cluster's shared checkpoint directory.

A materialized result survives executor loss, truncates lineage, and has a known size, which Spark uses
to decide whether to broadcast it.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import cache, cached_property

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spinledger.runtime.folders import OwnFolder, escape_glob
from spinledger.runtime.frames import create_empty_df
from spinledger.runtime.session import is_local

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[OwnFolder | None] = ContextVar("scratch_scope", default=None)


@dataclass(frozen=True)
class WriteResult:
    """A Parquet dataset and the metrics collected while writing it."""

    spark: SparkSession
    path: str
    schema: StructType
    count: int
    ranges: dict[str, tuple]

    @cached_property
    def rows(self) -> DataFrame:
        return (
            _read(self.spark, self.path, self.schema)
            if self.count
            else create_empty_df(self.spark, self.schema)
        )


def create_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique shared path that is deleted when the enclosing ``scratch_scope`` or the application exits."""
    parent = _scope.get() or _get_application_folder(spark, get_checkpoint_root(spark))
    return OwnFolder(spark, parent.path, prefix).path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate results on exit. Long-running jobs must use this to free scratch storage."""
    folder = OwnFolder(
        spark, _get_application_folder(spark, get_checkpoint_root(spark)).path, "scope"
    )
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, to avoid recomputing it on each use."""
    path = create_scratch_path(rows.sparkSession, "rows")
    _write_parquet(rows, path)
    return _read(rows.sparkSession, path, rows.schema)


def write_with_metrics(
    rows: DataFrame,
    path: str | None = None,
    range_of: str | None = None,
    partition_by: str | None = None,
) -> WriteResult:
    """Write rows to a new directory (in scratch storage by default) and count them in the same pass.

    If ``range_of`` is given, also collect the min and max of that column.
    """
    spark = rows.sparkSession
    path = path or create_scratch_path(spark, "rows")
    metric_exprs = [F.expr("count(*) AS count")]
    if range_of:
        metric_exprs += [F.min(range_of).alias("low"), F.max(range_of).alias("high")]
    observation = Observation()
    _write_parquet(rows.observe(observation, *metric_exprs), path, partition_by)
    metrics = observation.get
    ranges = {range_of: (metrics["low"], metrics["high"])} if range_of else {}
    return WriteResult(spark, path, rows.schema, metrics["count"], ranges)


def _write_parquet(rows: DataFrame, path: str, partition_by: str | None = None) -> None:
    # The output is only read after the write returns, so no _SUCCESS marker is needed.
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(path, partitionBy=partition_by)


def _read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).load(escape_glob(path), "parquet")


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the configured shared checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="spinledger-"))
    return sc.getCheckpointDir()


@cache
def _get_application_folder(spark: SparkSession, root: str) -> OwnFolder:
    folder = OwnFolder(spark, root, "spinledger")
    folder.remove_at_exit()
    return folder
