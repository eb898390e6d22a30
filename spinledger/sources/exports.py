"""Read folders of CSV and workbook exports whose schemas vary between files."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinledger.operators.grids import extract_table_records
from spinledger.runtime.session import map_concurrently
from spinledger.sources.delimited import DELIMITERS, parse_csv_grid, with_delimiter
from spinledger.sources.documents import decode_workbooks
from spinledger.sources.landing import (
    CSV,
    SOURCE_KEYWORDS,
    WORKBOOK_EXTENSIONS,
    has_extension,
    route,
)
from spinledger.sources.manifest import list_folders
from spinledger.sources.parsers import FileParser, parse_files

# Cell values that represent null in exports.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None")


def parse_export_grid(
    files_df: DataFrame,
    *keep_cols: str,
    delimiter: str | None = None,
    endings: Sequence[str] = CSV,
) -> DataFrame:
    """Parse CSV files into rows of cells, replacing null tokens with null. The delimiter is detected unless given."""
    if delimiter not in (None, *DELIMITERS):
        raise ValueError(f"unsupported delimiter {delimiter!r}")
    files_df = files_df.where(has_extension(endings))
    grid_df = parse_csv_grid(
        (
            files_df.withColumn("delimiter", F.lit(delimiter))
            if delimiter
            else with_delimiter(files_df)
        ),
        *keep_cols,
    )
    cells = F.transform("cells", lambda cell: F.when(~cell.isin(*NULL_TOKENS), cell))
    return grid_df.withColumn("cells", cells).drop("text")


def parse_export_records(
    files_df: DataFrame, *keep_cols: str, endings: Sequence[str] = CSV
) -> DataFrame:
    """Parse the data rows of the CSV files in ``files_df`` into ``file_id``, ``row_no`` and a ``record`` map."""
    return extract_table_records(
        parse_export_grid(files_df, *keep_cols, endings=endings), "file_id"
    )


def scan_folders(
    spark: SparkSession,
    root: str,
    *folders: str,
    encoding: str = "UTF-8",
    **options: object,
) -> dict[str, DataFrame]:
    """Run ``read_sources`` on the files directly inside ``folders``. Raises if a folder is missing."""
    manifest = list_folders(spark, root, *folders)
    csv_files = manifest.where(has_extension(CSV)).text_chunks(encoding)
    return read_sources(manifest.whole_files(encoding), csv_files=csv_files, **options)


def read_sources(
    files_df: DataFrame,
    parsers: Mapping[str, FileParser] | None = None,
    sources: Sequence[str] | None = None,
    source_keywords: Mapping[str, Sequence[str]] = SOURCE_KEYWORDS,
    extensions: Sequence[str] = CSV + WORKBOOK_EXTENSIONS,
    csv_files: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Route files by name and return one DataFrame per source. ``sources`` defaults to all that have files.

    A source with a custom parser uses only that parser, which receives its files that match ``extensions``.
    Other sources use the default CSV and workbook parsing, with CSV input taken from ``csv_files`` if provided.
    Their output has ``file_id``, ``row_no`` and a ``record`` map of all named cells in the row, regardless of
    each file's schema. Use ``expand_record_columns`` to promote selected map keys to columns.
    """
    parsers = parsers or {}

    def filter_readable(df: DataFrame) -> DataFrame:
        return route(df, source_keywords, extensions).where("decision = 'read'")

    def read_source(source: str) -> DataFrame:
        source_files_df, source_csv_df = (
            filter_readable(df).where(F.col("source") == source)
            for df in (files_df, csv_files or files_df)
        )
        return (
            parse_files(source_files_df, parsers[source], "file_id")
            if source in parsers
            else _cleaned(source_files_df, source_csv_df)
        )

    if sources is None:
        sources = sorted(
            row.source
            for row in filter_readable(files_df).select("source").distinct().collect()
        )
    return dict(
        zip(
            sources,
            map_concurrently(files_df.sparkSession, read_source, sources),
            strict=True,
        )
    )


def profile_columns(records_df: DataFrame) -> DataFrame:
    """Count the ``files`` and ``cells`` that populate each ``column_name`` of a cleaned source."""
    columns_df = records_df.select(
        "file_id", F.explode(F.map_keys("record")).alias("column_name")
    )
    return columns_df.groupBy("column_name").agg(
        F.count_distinct("file_id").alias("files"), F.count("*").alias("cells")
    )


def expand_record_columns(
    records_df: DataFrame, column_names: Sequence[str]
) -> DataFrame:
    """Expand a cleaned source into ``_file_id``, ``_row_no``, the requested columns and the full ``_record`` map.

    A column is null for files that lack it. Cleaned names never start with an underscore, so they cannot collide.
    """
    prefixed_cols = {name: F.col(name).alias(f"_{name}") for name in records_df.columns}
    value_cols = [F.col("record")[name].alias(name) for name in column_names]
    return records_df.select(
        prefixed_cols["file_id"],
        prefixed_cols["row_no"],
        *value_cols,
        prefixed_cols["record"],
    )


def _cleaned(files_df: DataFrame, csv_files: DataFrame) -> DataFrame:
    grid_df = parse_export_grid(csv_files)
    if "data" in files_df.columns:
        workbooks = decode_workbooks(files_df, "file_id")
        workbooks.raise_if_damaged()
        grid_df = grid_df.unionByName(workbooks.rows)
    return extract_table_records(grid_df, "file_id")
