"""Use DuckDB to evaluate the reference SQL definitions stored alongside the queries."""

import re
from functools import cache
from pathlib import Path
from threading import Lock

import duckdb

import spinledger
from spinledger.schemas import INPUT_SCHEMAS
from tests.support.rows import assert_rows

SQL_DEFINITIONS = {
    path.stem: path.read_text("utf-8")
    for path in Path(spinledger.__file__).parent.glob("*/sql/*.sql")
}

_database_lock = Lock()


@cache
def database(data_dir):
    connection = duckdb.connect()
    connection.execute(SQL_DEFINITIONS["macros"])
    for name in INPUT_SCHEMAS:
        connection.execute(
            f"CREATE TABLE {name} AS FROM read_parquet(?)",
            [f"{data_dir}/{name}.parquet"],
        )
    return connection


def run_reference_query(data_dir, sql):
    """Run a query that may reference any SQL definition and return its column names and rows."""
    with _database_lock:
        _create_input_tables(data_dir, sql)
        cursor = database(data_dir).execute(sql)
        return [column[0] for column in cursor.description], cursor.fetchall()


def assert_matches_definition(df, data_dir, name):
    columns, rows = run_reference_query(data_dir, f"SELECT * FROM {name}")
    assert df.columns == columns
    assert_rows(df, rows)


def _create_input_tables(data_dir, sql):
    for name in SQL_DEFINITIONS.keys() & re.findall(r"(?:FROM|JOIN) (\w+)", sql):
        _create_table(data_dir, name)


@cache
def _create_table(data_dir, name):
    _create_input_tables(data_dir, SQL_DEFINITIONS[name])
    database(data_dir).execute(f"CREATE TABLE {name} AS {SQL_DEFINITIONS[name]}")
