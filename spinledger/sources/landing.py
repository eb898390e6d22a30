"""Route files in the landing folders to their feeds.

Each file is a row with ``file_id``, ``folder``, ``file_name`` and its text as ``content``. Rows come either from
a filesystem ``manifest``, which adds ``file_size`` and the raw bytes as ``data``, or from the
``landing_files`` archive in a data folder.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BANK3_STATEMENTS = "bank3_contacorrente"

# File name keywords that identify each source. The first matching source takes precedence.
SOURCE_KEYWORDS = {
    BANK3_STATEMENTS: ("bank3",),
    "bank1_contacorrente": ("bank1", "contacorrente"),
    "bank2_recebimentos": ("bank2", "recebimentos"),
}

CSV = (".csv",)
WORKBOOK_EXTENSIONS = (".xls", ".xlsx")
PDF = (".pdf",)
PARTIAL_FILE_EXTENSIONS = (".crdownload", ".part", ".tmp")
ANY_EXTENSION = ("",)


def has_extension(extensions: Sequence[str]) -> Column:
    """Check whether ``file_name`` ends with any of ``extensions``, ignoring case."""
    file_name = F.lower("file_name")
    return reduce(
        or_, [file_name.endswith(extension.lower()) for extension in extensions]
    )


def infer_source(
    source_keywords: Mapping[str, Sequence[str]] = SOURCE_KEYWORDS,
) -> Column:
    """Infer the source from keywords in ``file_name``, or return null if none match."""
    file_name = F.lower("file_name")
    return F.coalesce(
        *[
            F.when(reduce(or_, map(file_name.contains, keywords)), source)
            for source, keywords in source_keywords.items()
        ]
    )


def route(
    files_df: DataFrame,
    source_keywords: Mapping[str, Sequence[str]] = SOURCE_KEYWORDS,
    extensions: Sequence[str] = CSV + WORKBOOK_EXTENSIONS,
) -> DataFrame:
    """Add each file's ``source`` and ``decision`` (``read`` or a skip reason) without inspecting its contents."""
    decision = (
        F.when(F.col("folder").contains("/"), "subfolder")
        .when(has_extension(PARTIAL_FILE_EXTENSIONS), "unfinished")
        .when(~has_extension(extensions), "unsupported")
        .when(F.isnull("source"), "unrouted")
        .otherwise("read")
    )
    return files_df.withColumn("source", infer_source(source_keywords)).withColumn(
        "decision", decision
    )


def decode_text(data: Column, encoding: str) -> Column:
    """Decode bytes to text. For UTF-8, invalid byte sequences become the Unicode replacement character."""
    return (
        F.make_valid_utf8(data.cast("string"))
        if encoding.upper() == "UTF-8"
        else F.decode(data, encoding)
    )
