"""Decode binary workbooks and PDFs into numbered rows and lines, one file at a time on the executors.

Only the decoding step runs in Python. A file that cannot be decoded is reported and produces no rows.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinledger.errors import FeedError
from spinledger.runtime.scratch import materialize
from spinledger.sources.landing import PDF, WORKBOOK_EXTENSIONS, has_extension
from spinledger.sources.parsers import FileParser, parse_files
from spinledger.sources.pdf import text_lines
from spinledger.sources.workbook import first_sheet

NO_TEXT = "no text"

Decoder = Callable[[bytes], Iterable]


@dataclass(frozen=True)
class DecodeResult:
    """The ``rows`` of successfully decoded files, and a ``problem`` message for each file that produced no rows."""

    rows: DataFrame
    problems: DataFrame

    def raise_if_damaged(self) -> None:
        if failure := self.problems.where(F.col("problem") != NO_TEXT).first():
            raise FeedError(f"could not decode {failure[0]}: {failure.problem}")


def decode_workbooks(
    files_df: DataFrame, file_col: str = "file_name", decoder: Decoder = first_sheet
) -> DecodeResult:
    """Decode the first sheet of each workbook in ``files_df`` into ``row_no`` (1-based) and string ``cells``."""
    return _decode(
        files_df.where(has_extension(WORKBOOK_EXTENSIONS)),
        file_col,
        decoder,
        "row_no int, cells array<string>",
    )


def decode_pdfs(
    files_df: DataFrame,
    file_col: str = "file_name",
    decoder: Decoder = text_lines,
    endings: Sequence[str] = PDF,
) -> DecodeResult:
    """Extract the text of each PDF in ``files_df`` as ``line_no`` (1-based, in reading order) and ``line``."""
    return _decode(
        files_df.where(has_extension(endings)),
        file_col,
        decoder,
        "line_no int, line string",
    )


def _decode(
    files_df: DataFrame, file_col: str, decoder: Decoder, schema: str
) -> DecodeResult:
    def decode_file(data: bytes | None) -> Iterator[tuple]:
        try:
            items = list(decoder(data)) if data else []
        except Exception as error:
            yield None, None, f"{type(error).__name__}: {error}"
            return
        if not items:
            yield None, None, NO_TEXT
        yield from ((number, item, None) for number, item in enumerate(items, 1))

    decoded_df = materialize(
        parse_files(
            files_df,
            FileParser(decode_file, f"{schema}, problem string", "data"),
            file_col,
        )
    )
    return DecodeResult(
        decoded_df.where("problem IS NULL").drop("problem"),
        decoded_df.where("problem IS NOT NULL").select(file_col, "problem"),
    )
