"""Read the tables of a corpus directory, each stored as ``<name>.parquet``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spinledger.runtime.folders import escape_glob


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table by name.

    ``documents`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and ``quality`` (1 for a good document);
    ``embeddings`` has ``vec_id``, ``embedding`` and ``label``; ``pages`` has ``page_id``, ``url`` and ``html``;
    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``. Each may have additional columns.
    """
    return spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))


def is_held_out(key: str) -> Column:
    """Return whether a document is in the 25% holdout set reserved for evaluation. False for a null key."""
    return (F.crc32(F.col(key).cast("string").cast("binary")) % 4).eqNullSafe(2)


def read_trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``doc_id`` of each document that is labelled good and not held out."""
    labels = read_table(spark, data_dir, "labels")
    return labels.where((F.col("quality") == 1) & ~is_held_out("doc_id")).select(
        "doc_id"
    )
