"""User-defined file feeds, each with its own folders, file extensions, raw table and optional parser."""

import tomllib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path
from pkgutil import resolve_name

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinledger.operators.grids import extract_table_records
from spinledger.plans.ingest import FEEDS, FeedResult, IngestContext, build_feed_result
from spinledger.runtime.frames import schema_of, union_by_name
from spinledger.runtime.scratch import materialize
from spinledger.schemas import TABLES
from spinledger.sources.documents import decode_workbooks
from spinledger.sources.exports import parse_export_grid
from spinledger.sources.feeds import Recorded
from spinledger.sources.landing import (
    ANY_EXTENSION,
    CSV,
    SOURCE_KEYWORDS,
    WORKBOOK_EXTENSIONS,
    has_extension,
    infer_source,
)
from spinledger.sources.manifest import Manifest
from spinledger.sources.parsers import FileParser, parse_files
from spinledger.storage.raw import to_json_payload
from spinledger.storage.table import Table
from spinledger.storage.warehouse import Warehouse, validate_name

_ORIGIN_COLUMNS = ("file_id", "row_no")


@dataclass(frozen=True)
class FileFeed:
    """Ingests files from ``folders`` (non-recursively) whose extension is in ``endings`` (case-insensitive)."""

    name: str
    raw_table: str
    """Target table: a built-in raw table for files, or the name of a new table to create."""
    folders: Sequence[str]
    endings: Sequence[str] = CSV
    source: str | None = None
    """If set, only files whose names map to this source are ingested."""
    parser: FileParser | None = None
    """Parses each file into records. By default, workbooks are decoded, other files read as CSV, and both cleaned."""
    encoding: str = "UTF-8"

    def __post_init__(self) -> None:
        if validate_name(self.name) in FEEDS:
            raise ValueError(f"{self.name} is the name of a built-in feed")
        if (spec := TABLES.get(validate_name(self.raw_table))) and (
            spec.layer != "raw" or spec.partition_by
        ):
            raise ValueError(f"files cannot land in {self.raw_table}")
        if any(
            isinstance(names, str) or not names
            for names in (self.folders, self.endings)
        ):
            raise ValueError(
                f"feed {self.name} needs a list of folders and a list of endings"
            )
        if self.source not in (None, *SOURCE_KEYWORDS):
            raise ValueError(
                f"unknown source {self.source!r}; choose from {', '.join(SOURCE_KEYWORDS)}"
            )

    def land(self, context: IngestContext) -> FeedResult:
        """Append new records in file and row order, and write the ``file_report``."""
        raw_table = context.warehouse.raw(self.raw_table)
        files = context.inputs.files_in(self.folders, self.endings)
        if self.source:
            files = files.where(infer_source() == self.source)
        if self.parser:
            records_df, unread_count = self._parsed(files), 0
            landed = raw_table.land(records_df, _ORIGIN_COLUMNS, context.started_at)
        else:
            records_df, unread_count = self._cleaned(files, context)
            landed = raw_table.land_cells(
                records_df, _ORIGIN_COLUMNS, context.started_at
            )
        raw_table.table.create()
        self.file_report(context.warehouse).replace(
            _count_rows_per_file(files.listing, records_df, landed.rows)
        )
        return build_feed_result(landed, unread_count)

    def file_report(self, warehouse: Warehouse) -> Table:
        """Return the audit table of per-file ``records`` and ``appended`` counts for the feed's last run."""
        return warehouse.result("audit", f"{self.name}_files")

    def _parsed(self, files: Manifest | Recorded) -> DataFrame:
        parse = self.parser.parse
        fields = schema_of(self.parser.schema).names

        def parse_with_row_numbers(*file_args: object) -> Iterator[tuple]:
            return ((row_no, *row) for row_no, row in enumerate(parse(*file_args), 1))

        files_df = files.whole_files(self.encoding).withColumn(
            "_file_id", F.col("file_id")
        )
        parser = FileParser(
            parse_with_row_numbers,
            f"_row_no int, {self.parser.schema}",
            self.parser.reads,
        )
        rows = parse_files(files_df, parser, "_file_id")
        return materialize(
            rows.select("_file_id", "_row_no", to_json_payload(rows, fields)).toDF(
                *_ORIGIN_COLUMNS, "payload"
            )
        )

    def _cleaned(
        self, files: Manifest | Recorded, context: IngestContext
    ) -> tuple[DataFrame, int]:
        text_chunks = files.where(~has_extension(WORKBOOK_EXTENSIONS)).text_chunks(
            self.encoding
        )
        grid_df = parse_export_grid(text_chunks, endings=ANY_EXTENSION)
        unread_count = 0
        if any(
            ext.endswith(suffix) or suffix.endswith(ext)
            for ext in WORKBOOK_EXTENSIONS
            for suffix in map(str.lower, self.endings)
        ):
            workbooks = decode_workbooks(files.whole_files(), "file_id")
            grid_df = grid_df.unionByName(workbooks.rows)
            unread_count = context.set_aside(f"{self.name}_unread", workbooks.problems)
        return extract_table_records(grid_df, "file_id"), unread_count


@dataclass(frozen=True)
class FeedSettings:
    """Folder and extension overrides for built-in feeds, keyed by default landing folder, plus user-defined feeds."""

    folders: Mapping[str, Sequence[str]]
    endings: Mapping[str, Sequence[str]]
    feeds: Sequence[FileFeed]

    @classmethod
    def read(cls, path: str | None) -> "FeedSettings":
        """Load ``[landing.<folder>]`` and ``[feeds.<name>]`` from a TOML file. Parsers use ``module:object`` syntax."""
        config = tomllib.loads(Path(path).read_text("utf-8")) if path else {}
        landing = config.pop("landing", {})
        feeds = config.pop("feeds", {})
        if unknown_keys := [
            *config,
            *(
                key
                for section in landing.values()
                for key in section.keys() - {"folders", "endings"}
            ),
        ]:
            raise ValueError(f"unknown settings in {path}: {', '.join(unknown_keys)}")

        def build_feed(
            name: str, parser: str | None = None, **options: object
        ) -> FileFeed:
            return FileFeed(
                name, parser=resolve_name(parser) if parser else None, **options
            )

        overrides = (
            {name: section[key] for name, section in landing.items() if key in section}
            for key in ("folders", "endings")
        )
        return cls(
            *overrides, [build_feed(name, **options) for name, options in feeds.items()]
        )


def _count_rows_per_file(
    listing_df: DataFrame, records_df: DataFrame, appended_df: DataFrame
) -> DataFrame:
    dfs_by_metric = {"records": records_df, "appended": appended_df}
    flags_df = union_by_name(
        rows.selectExpr("file_id", f"true AS {name}")
        for name, rows in dfs_by_metric.items()
    )
    counts_df = flags_df.groupBy("file_id").agg(
        *[F.count(name).alias(name) for name in dfs_by_metric]
    )
    return (
        listing_df.select("file_id", "file_name")
        .join(counts_df, "file_id", "left")
        .fillna(0, list(dfs_by_metric))
    )
