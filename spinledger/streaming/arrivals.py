"""Ingest export files as they arrive in a directory."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spinledger.plans.ingest import land_exports
from spinledger.sources.landing import CSV, has_extension
from spinledger.sources.watched import group_lines_into_chunks
from spinledger.storage.raw import RawTable
from spinledger.streaming.batches import start_foreach_batch


@dataclass(frozen=True)
class FileNamePattern:
    """A file name filter. Only the extension is case-insensitive; partial downloads have a different extension."""

    prefix: str = ""
    contains: str = ""
    endings: tuple[str, ...] = CSV

    def matches(self) -> Column:
        file_name = F.col("file_name")
        return (
            file_name.startswith(self.prefix)
            & file_name.contains(self.contains)
            & has_extension(self.endings)
        )


SETTLEMENT_REPORT_PATTERN = FileNamePattern("bank2", "recebimentos")


def ingest_new_files(
    lines_df: DataFrame,
    raw: RawTable,
    folder: str,
    pattern: FileNamePattern = SETTLEMENT_REPORT_PATTERN,
    every: str | None = None,
) -> StreamingQuery:
    """Append new content from a watched directory to a raw table, checkpointing under ``folder``.

    Content is deduplicated against the raw table itself, so the deduplication state never expires.
    """
    matched_df = lines_df.where(pattern.matches())
    return start_foreach_batch(
        matched_df,
        folder,
        lambda df, _: land_exports(raw, group_lines_into_chunks(df)),
        every,
    )
