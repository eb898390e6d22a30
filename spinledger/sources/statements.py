"""Read bank 3 statements: CSV files with a variable-length preamble before the header."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinledger.functions.parsing import bare_day_first_date, lenient_money
from spinledger.functions.text import WHITESPACE, column_names, has_text, strip
from spinledger.operators.lookups import lookup_by_range
from spinledger.operators.running import get_row_block, with_running_total
from spinledger.sources.delimited import BYTE_ORDER_MARK, parse_csv_grid
from spinledger.sources.landing import CSV, has_extension
from spinledger.sources.parsers import FileParser

HEADER_MARKER = "Data Lançamento"

# Required statement columns.
DATE_COLUMNS = ("data_lancamento", "data_contabil")
TEXT_COLUMNS = ("titulo", "descricao")
AMOUNT_COLUMNS = ("entrada", "saida", "saldo_do_dia")
COLUMNS = DATE_COLUMNS + TEXT_COLUMNS + AMOUNT_COLUMNS


@dataclass(frozen=True)
class ParsedStatements:
    """Parsed entries and rejected files from a set of statements."""

    entries: DataFrame
    """``file_id``, ``row_no`` and the typed ``COLUMNS`` of each record with a date and an amount."""
    rejected: DataFrame
    """``file_id``, ``file_name`` and ``problem`` for each file missing the header or a required column."""


def read_statements(
    files: DataFrame, marker: str = HEADER_MARKER, endings: Sequence[str] = CSV
) -> ParsedStatements:
    """Parse the CSV files in ``files``. Records are padded or truncated to match the header."""
    files = files.where(has_extension(endings))
    grid = parse_csv_grid(files.withColumn("delimiter", F.lit(",")))
    required_cols = F.lit(list(COLUMNS))
    names_without_units = F.transform(
        "header.cells", lambda cell: F.regexp_replace(cell, r"\([^)]*\)", "")
    )
    header_candidate = F.when(
        F.col("text").contains(marker), F.struct("row_no", "cells")
    )
    headers = (
        grid.select("file_id", "row_no", header_candidate.alias("candidate"))
        .groupBy("file_id")
        .agg(F.min("candidate").alias("header"), F.max("row_no").alias("last_no"))
        .withColumns(
            {
                "first_no": F.col("header.row_no") + 1,
                "names": column_names(names_without_units),
            }
        )
        .withColumn("missing", F.array_except(required_cols, "names"))
    )

    col_indices = F.transform(
        required_cols, lambda name: F.array_position("names", name).cast("int") - 1
    )
    accepted = headers.where("size(missing) = 0").select(
        "file_id", "first_no", "last_no", col_indices.alias("places")
    )
    data_rows = lookup_by_range(
        grid.drop("text"), accepted, ["file_id"], "row_no", "first_no", "last_no"
    )
    aligned = data_rows.withColumn(
        "cells", F.transform("places", lambda i: _clean_cell(F.get("cells", i)))
    )
    typed_cols = [
        _cast_cell(name, F.col("cells")[i]).alias(name)
        for i, name in enumerate(COLUMNS)
    ]
    entries = aligned.select(
        "file_id", "row_no", F.inline(F.array(F.struct(*typed_cols)))
    ).where("data_lancamento IS NOT NULL AND coalesce(entrada, saida) IS NOT NULL")

    reason = F.ifnull(
        F.concat(F.lit("missing columns: "), F.array_join("missing", ", ")),
        F.lit("no header"),
    )
    rejected = (
        files.select("file_id", "file_name")
        .join(headers, "file_id", "left")
        .where("missing IS NULL OR size(missing) > 0")
        .select("file_id", "file_name", reason.alias("problem"))
        .distinct()
    )
    return ParsedStatements(entries, rejected)


def numbered(entries: DataFrame) -> DataFrame:
    """Replace ``row_no`` with ``entry_no``, a 1-based sequence number within each file."""
    numbered_df = with_running_total(
        entries, ["file_id"], "row_no", get_row_block("row_no"), entry_no=F.lit(1)
    )
    return numbered_df.select("file_id", F.col("entry_no").cast("int"), *COLUMNS)


def preamble_lines(content: str | None) -> Iterator[tuple[int, str]]:
    """Yield ``(line_no, line)`` for the non-blank lines above the header, which identify the account and its owner."""
    preamble, marker, _ = (
        (content or "").removeprefix(BYTE_ORDER_MARK).partition(HEADER_MARKER)
    )
    if marker:
        stripped = (line.strip(WHITESPACE) for line in preamble.split("\n")[:-1])
        yield from ((line_no, line) for line_no, line in enumerate(stripped, 1) if line)


PREAMBLE_PARSER = FileParser(preamble_lines, "line_no int, line string")


def _clean_cell(cell: Column) -> Column:
    return F.when(has_text(cell), F.btrim(strip(cell), F.lit('"')))


def _cast_cell(name: str, cell: Column) -> Column:
    if name in DATE_COLUMNS:
        return bare_day_first_date(cell)
    return lenient_money(cell) if name in AMOUNT_COLUMNS else cell
