"""Run a Python function on each file, for formats that expressions cannot read."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spinledger.functions.text import WHITESPACE
from spinledger.runtime.frames import schema_of
from spinledger.runtime.session import register_package_by_value

_ROWS_PER_BATCH = 10_000


@dataclass(frozen=True)
class FileParser:
    """A function from one whole file to its rows, and the schema of those rows."""

    parse: Callable[..., Iterable[tuple]]
    schema: str
    reads: str | tuple[str, ...] = "content"
    """What ``parse`` is handed: the text ``content``, the bytes in ``data``, which may be null, or ``file_name``."""


def _parse_nonempty_lines(
    file_name: str, content: str | None
) -> Iterator[tuple[str, str]]:
    lines = (line.strip(WHITESPACE) for line in (content or "").split("\n"))
    return ((file_name, line) for line in lines if line)


# Takes each line of a text that is not blank, with the name of its file.
LINE_PARSER = FileParser(
    _parse_nonempty_lines, "arquivo string, linha string", ("file_name", "content")
)


def parse_files(files: DataFrame, parser: FileParser, *keep: str) -> DataFrame:
    """Apply a parser to all files in parallel. Each row starts with the ``keep`` columns of its file."""
    register_package_by_value()
    schema = StructType(
        files.select(*keep).schema.fields + schema_of(parser.schema).fields
    )
    arrow_schema = to_arrow_schema(schema)
    parse = parser.parse
    reads = [parser.reads] if isinstance(parser.reads, str) else parser.reads

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for file in zip(*batch.columns, strict=True):
                values = [value.as_py() for value in file]
                yield from (
                    (*values[: len(keep)], *row) for row in parse(*values[len(keep) :])
                )

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(rows_of(batches), _ROWS_PER_BATCH):
            yield pa.record_batch(list(zip(*rows, strict=True)), schema=arrow_schema)

    handed = [F.col(name).alias(f"_handed_{name}") for name in reads]
    return files.select(*keep, *handed).mapInArrow(parse_batches, schema)
