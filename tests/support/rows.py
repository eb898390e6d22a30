"""Helpers for building small test tables and comparing results."""

import json
from collections import Counter
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from spinledger.runtime.frames import create_literal_df
from spinledger.schemas import INPUT_SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def landed(*payloads, basename=None, first_id=1):
    """Build raw table rows with sequential IDs and load timestamps one day apart."""
    return [
        (
            raw_id,
            datetime(2025, 1, 1) + timedelta(days=raw_id),
            payload if isinstance(payload, str) else json.dumps(payload),
            *([basename] if basename else []),
        )
        for raw_id, payload in enumerate(payloads, first_id)
    ]


def table(spark, name, rows):
    """Create a DataFrame with the schema of the named input table."""
    return create_literal_df(spark, rows, INPUT_SCHEMAS[name])


def write_parquet(path, name, rows):
    columns = [column.split() for column in INPUT_SCHEMAS[name].split(",")]
    schema = pa.schema(
        [(column, ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_data_folder(folder, **tables):
    """Write every input table to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    for name in INPUT_SCHEMAS:
        write_parquet(f"{folder}/{name}.parquet", name, tables.get(name, []))
    return str(folder)


def write_files(folder, files):
    """Write files under ``folder`` from a mapping of relative path to text or bytes."""
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )


def corrupt_files(paths):
    """Overwrite test files with invalid bytes so that any job that reads them fails."""
    paths = list(paths)
    assert paths
    for path in paths:
        path.write_bytes(b"x" * path.stat().st_size)


def read_dicts(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def read_rows(data_dir, name):
    """Read a table as tuples in the column order that ``write_data_folder`` expects."""
    columns = [column.split()[0] for column in INPUT_SCHEMAS[name].split(",")]
    return [tuple(map(row.get, columns)) for row in read_dicts(data_dir, name)]


def values(df, column):
    return [row[0] for row in df.select(column).collect()]


def assert_rows(df, expected_rows):
    """Assert that the rows match, ignoring order. Doubles are compared to 12 significant digits."""
    actual, expected = (
        Counter(map(_normalize_value, rows)) for rows in (df.collect(), expected_rows)
    )
    assert (
        actual == expected
    ), f"missing {list(expected - actual)[:3]}, unexpected {list(actual - expected)[:3]}"


def _normalize_value(value):
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    if isinstance(value, dict):
        return tuple(sorted(value.items()))
    return float(f"{value:.12g}") if isinstance(value, float) else value
