"""Queries that run the source readers on landing folders or recorded input, without writing to the raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinledger.operators.grids import extract_header_names, extract_table_records
from spinledger.runtime.findings import report_findings
from spinledger.runtime.frames import union_by_name
from spinledger.sources import bills, pos_pages, statements
from spinledger.sources.delimited import with_delimiter
from spinledger.sources.exports import read_sources
from spinledger.sources.feeds import BANK3_FOLDER, FeedInputs
from spinledger.sources.landing import BANK3_STATEMENTS, SOURCE_KEYWORDS, route


def route_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source of each file in the landing folders and whether the file will be read."""
    return route(FeedInputs(spark, data_dir).listing()).select(
        "file_id", "file_name", "source", "decision"
    )


def detect_delimiters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the delimiter of each CSV file."""
    files = FeedInputs(spark, data_dir).all_csv_files()
    first_chunks = files.where("chunk = 1") if "chunk" in files.columns else files
    return with_delimiter(first_chunks).select("file_id", "delimiter", "fallback")


def scan_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the CSV exports of all sources without a dedicated reader and return one row per cell."""
    sources = [source for source in SOURCE_KEYWORDS if source != BANK3_STATEMENTS]
    tables = read_sources(FeedInputs(spark, data_dir).all_csv_files(), sources=sources)
    records = union_by_name(
        table.withColumn("source", F.lit(source)) for source, table in tables.items()
    )
    return _explode_record_cells(records, "source", "file_id")


def clean_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the table from each workbook and return one row per cell, with its column name."""
    return _explode_record_cells(
        extract_table_records(
            FeedInputs(spark, data_dir).bank1_rows().rows, "file_name"
        ),
        "file_name",
    )


def standardize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a unique, normalized column name for each header cell in each workbook."""
    return extract_header_names(
        FeedInputs(spark, data_dir).bank1_rows().rows, "file_name"
    )


def scan_marker_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the bank 3 statements into typed entries, and report rejected files with the reason."""
    parsed = statements.read_statements(
        FeedInputs(spark, data_dir).csv_files(BANK3_FOLDER)
    )
    report_findings("rejected_statements", parsed.rejected)
    return statements.numbered(parsed.entries)


def parse_files_with(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bank 3 statement preambles using a parser registered for that source."""
    parsers = {BANK3_STATEMENTS: statements.PREAMBLE_PARSER}
    return read_sources(
        FeedInputs(spark, data_dir).all_files(), parsers, sources=list(parsers)
    )[BANK3_STATEMENTS]


def bill_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line type, cardholder, card and due date for each card bill line."""
    return bills.classify_bill_lines(
        FeedInputs(spark, data_dir).bill_lines().rows
    ).drop("line")


def extract_bill_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the date, description and amounts from the purchase lines of the card bills."""
    return bills.extract_purchase_records(FeedInputs(spark, data_dir).bill_lines().rows)


def scan_api_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the point-of-sale API records. Failed runs are excluded and reported with their status."""
    parsed = pos_pages.read_pages(FeedInputs(spark, data_dir).recorded_pages())
    report_findings("failed_requests", parsed.failures)
    return pos_pages.with_record_id(parsed.records).select(
        *pos_pages.RECORD_POSITION_COLUMNS, "record_id", "payload"
    )


def api_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each extraction run's record count per entity, or the request that aborted it and the API error text."""
    return pos_pages.build_run_report(
        pos_pages.read_pages(FeedInputs(spark, data_dir).recorded_pages())
    )


def _explode_record_cells(records: DataFrame, *id_cols: str) -> DataFrame:
    return records.select(
        *id_cols, "row_no", F.explode("record").alias("column_name", "cell")
    )
