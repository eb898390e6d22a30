"""Publish the gold layer to the database that serves the dashboards."""

from collections.abc import Iterator
from contextlib import contextmanager, suppress
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from spinledger.errors import LoadError
from spinledger.plans.refresh import GOLD_LOAD_STAGES
from spinledger.runtime.session import map_concurrently, is_local
from spinledger.schemas import TABLES
from spinledger.storage.database import Database
from spinledger.storage.warehouse import Warehouse

JDBC_URL_SETTING = "spark.spinledger.jdbc.url"


def publish_gold(warehouse: Warehouse, database: Database) -> dict[str, int]:
    """Atomically replace each of the twelve gold tables in dependency order, and return their row counts."""

    def publish_table(name: str) -> int:
        table = warehouse.table(name)
        try:
            table.folder.require()
            return database.replace(TABLES[name].stored_as, table.read())
        except Exception as error:
            raise LoadError(name, error) from error

    row_counts = {}
    for stage_tables in GOLD_LOAD_STAGES:
        row_counts.update(
            zip(
                stage_tables,
                map_concurrently(warehouse.spark, publish_table, stage_tables),
                strict=True,
            )
        )
    return row_counts


@contextmanager
def configured_database(spark: SparkSession) -> Iterator[Database]:
    """Yield the database configured in the Spark session.

    A local session with no JDBC URL gets a temporary in-memory Derby database, which is dropped on exit.
    """
    if url := spark.conf.get(JDBC_URL_SETTING, None):
        yield Database(url)
        return
    if not is_local(spark):
        raise RuntimeError(
            f"set {JDBC_URL_SETTING} to a database that all executors can reach"
        )
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:trial_{uuid4().hex}"
    driver_manager = spark._jvm.java.sql.DriverManager
    driver_manager.getConnection(f"{url};create=true").close()
    try:
        yield Database(url, connections=1)
    finally:
        # Derby signals a successful drop by raising an exception.
        with suppress(Py4JJavaError):
            driver_manager.getConnection(f"{url};drop=true")
