"""Read the tables of a data folder, each stored as ``<name>.parquet``."""

import logging

from pyspark.sql import DataFrame, SparkSession

from spinledger.runtime.folders import Folder, escape_glob
from spinledger.runtime.frames import create_empty_df
from spinledger.schemas import INPUT_SCHEMAS, get_layer_tables

log = logging.getLogger(__name__)

# Spark's minimum input split is 4 MB. Compressed JSON of that size takes a second to parse.
_MIN_SPLIT_BYTES = 4 << 20
_MIN_BYTES_PER_TASK = 96 << 10

_JSON_ROW_KEYS = {
    "api_pages": ("run_id", "entity", "window_no", "page_no")
} | dict.fromkeys(get_layer_tables("raw"), ("id",))


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. A missing raw table is treated as empty; other missing tables raise."""
    folder = Folder(spark, f"{data_dir}/{name}.parquet")
    if name in get_layer_tables("raw") and not folder.exists():
        Folder(spark, data_dir).require()
        log.warning("%s is missing and counts as empty", folder.path)
        return create_empty_df(spark, INPUT_SCHEMAS[name])
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(escape_glob(folder.path))


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table like ``read_input``, repartitioning JSON tables that have too few splits to use every core."""
    df = read_input(spark, data_dir, name)
    folder = Folder(spark, f"{data_dir}/{name}.parquet")
    if name not in _JSON_ROW_KEYS or not folder.exists():
        return df
    size_bytes = folder.size()
    num_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // _MIN_BYTES_PER_TASK
    )
    return (
        df.repartition(num_partitions, *_JSON_ROW_KEYS[name])
        if num_partitions > 2 * (size_bytes // _MIN_SPLIT_BYTES) + 1
        else df
    )


def read_rules(spark: SparkSession, rules_dir: str) -> dict[str, DataFrame]:
    """Read the three rule tables from ``rules_dir``."""
    return {
        name: read_rule_table(spark, rules_dir, name)
        for name in get_layer_tables("rules")
    }


def read_rule_table(spark: SparkSession, rules_dir: str, name: str) -> DataFrame:
    """Read a rule table. Rules are edited by hand, so a ``<name>.csv`` with a header takes precedence over Parquet."""
    csv_file = Folder(spark, f"{rules_dir}/{name}.csv")
    if not csv_file.exists():
        return read_input(spark, rules_dir, name)
    return spark.read.csv(
        escape_glob(csv_file.path),
        INPUT_SCHEMAS[name],
        header=True,
        escape='"',
        enforceSchema=False,
        mode="FAILFAST",
    )
