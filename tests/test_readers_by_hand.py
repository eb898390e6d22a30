"""Test the readers and ingestion jobs against a plain Python reference that reads one file at a time."""

import json
import re
from collections import defaultdict

from spinledger.plans import queries as plans
from spinledger.quality import queries as quality
from spinledger.schemas import get_layer_tables
from spinledger.sources import queries as sources
from tests.support import by_hand
from tests.support.definitions import run_reference_query
from tests.support.rows import assert_rows, read_dicts


def csv_files(data_dir, folder):
    files = read_dicts(data_dir, "landing_files")
    return [
        file
        for file in files
        if file["folder"] == folder and file["file_name"].lower().endswith(".csv")
    ]


def sheet_records(data_dir):
    grids = by_hand.build_sheet_grids(read_dicts(data_dir, "sheet_rows"))
    return {
        (name, row_no): record
        for name, grid in grids.items()
        for row_no, record in by_hand.records(grid)
    }


def expected_statement_entries(data_dir):
    return {
        (file["file_id"], entry_no): entry
        for file in csv_files(data_dir, "bank3")
        for entry_no, entry in enumerate(
            by_hand.parse_statement_entries(file["content"]), 1
        )
    }


def report_records(data_dir):
    return {
        (file["file_id"], row_no): record
        for file in csv_files(data_dir, "bank2")
        for row_no, record in by_hand.parse_export_records(file["content"])
    }


def bill_records(data_dir):
    columns, rows = run_reference_query(data_dir, "SELECT * FROM extract_bill_records")
    return {
        row[:2]: dict(zip(columns, row, strict=True)) | {"line_no": None}
        for row in rows
    }


def statement_records(data_dir):
    def to_raw_record(posting_date, booking_date, *other_fields):
        dates = (
            f"{day} 00:00:00" if day else "NaT" for day in (posting_date, booking_date)
        )
        return dict(
            zip(by_hand.STATEMENT_COLUMNS, (*dates, *other_fields), strict=True)
        )

    return {
        origin: to_raw_record(*entry)
        for origin, entry in expected_statement_entries(data_dir).items()
    }


def service_records(data_dir):
    return {
        origin: record
        for origin, _, record in by_hand.extract_service_records(
            read_dicts(data_dir, "api_pages")
        )
    }


REFERENCE_READERS = {
    "raw_pos": service_records,
    "raw_bank1": sheet_records,
    "raw_bank1_cartao": bill_records,
    "raw_bank2": report_records,
    "raw_bank3": statement_records,
}


def expected_new_records(data_dir, raw_table):
    """Return the records that should be ingested, in order and keyed by source position."""
    records = REFERENCE_READERS[raw_table](data_dir)
    incoming = [
        (origin, origin[1] if raw_table == "raw_pos" else None, json.dumps(record))
        for origin, record in records.items()
    ]
    new_records = {
        origin: records[origin]
        for origin, _ in by_hand.filter_new_records(
            read_dicts(data_dir, raw_table), incoming
        )
    }
    assert 0 < len(new_records) < len(incoming)
    return new_records


def test_clean_sheets(spark, data_dir):
    expected = [
        (*origin, *cell)
        for origin, record in sheet_records(data_dir).items()
        for cell in record.items()
    ]
    assert_rows(sources.clean_sheets(spark, data_dir), expected)


def test_standardize_columns(spark, data_dir):
    expected = []
    for file_name, grid in by_hand.build_sheet_grids(
        read_dicts(data_dir, "sheet_rows")
    ).items():
        _, cells = grid[by_hand.find_header_index(grid)]
        headers = {
            position: cell for position, cell in enumerate(cells, 1) if cell is not None
        }
        header_name_pairs = zip(
            headers.items(), by_hand.names(headers.values()), strict=True
        )
        expected += [(file_name, *header, name) for header, name in header_name_pairs]
    assert_rows(sources.standardize_columns(spark, data_dir), expected)


def test_scan_csv_exports(spark, data_dir):
    _, files = run_reference_query(
        data_dir,
        """SELECT source, file_id, content FROM route_files NATURAL JOIN landing_files
        WHERE decision = 'read' AND source <> 'bank3_contacorrente' AND file_name ILIKE '%.csv'""",
    )
    expected = [
        (source, file_id, row_no, *cell)
        for source, file_id, content in files
        for row_no, record in by_hand.parse_export_records(content)
        for cell in record.items()
    ]
    assert_rows(sources.scan_csv_exports(spark, data_dir), expected)


def test_scan_marker_csv(spark, data_dir):
    expected = [
        (*origin, *entry)
        for origin, entry in expected_statement_entries(data_dir).items()
    ]
    assert_rows(sources.scan_marker_csv(spark, data_dir), expected)


def test_scan_api_pages(spark, data_dir):
    rows = sources.scan_api_pages(spark, data_dir).collect()
    actual = [(row[:5], row.record_id, json.loads(row.payload)) for row in rows]
    assert sorted(actual) == sorted(
        by_hand.extract_service_records(read_dicts(data_dir, "api_pages"))
    )


def test_content_hashes_match_iff_content_matches(spark, data_dir):
    groups, contents = defaultdict(list), {}
    for table_name in get_layer_tables("raw"):
        for row in read_dicts(data_dir, table_name):
            content = contents[table_name, row["id"]] = by_hand.content(row["payload"])
            groups[table_name, row.get("basename"), content].append(row["id"])
    hashes_df = quality.raw_content_hashes(spark, data_dir)
    expected = [
        (table_name, row_id, basename, min(ids), len(ids))
        for (table_name, basename, _), ids in groups.items()
        for row_id in ids
    ]
    assert_rows(hashes_df.drop("hashid"), expected)
    pairs = {
        (row.hashid, contents[row.raw_table, row.id]) for row in hashes_df.collect()
    }
    assert len(pairs) == len(dict(pairs)) == len(set(contents.values()))
    assert all(re.fullmatch("[0-9a-f]{64}", hashid) for hashid, _ in pairs)


def test_ingest_pos_api(spark, data_dir):
    new_records = expected_new_records(data_dir, "raw_pos")
    records = by_hand.extract_service_records(read_dicts(data_dir, "api_pages"))
    expected = [
        (origin[1], origin[0], *origin[2:], record_id)
        for origin, record_id, _ in records
        if origin in new_records
    ]
    assert_rows(plans.ingest_pos_api(spark, data_dir).drop("hashid"), expected)


def test_ingest_bank1_statements(spark, data_dir):
    misencoded_keys = {
        "historico": "histrico",
        "debito": "dbito",
        "credito": "crdito",
        "descricao": "descrio",
    }
    keys = ["data", "documento", "historico", "debito", "credito", "saldo", "descricao"]
    expected = [
        (
            *origin,
            *(record.get(misencoded_keys.get(key), record.get(key)) for key in keys),
        )
        for origin, record in expected_new_records(data_dir, "raw_bank1").items()
    ]
    assert_rows(plans.ingest_bank1_statements(spark, data_dir).drop("hashid"), expected)


def test_ingest_settlement_reports(spark, data_dir):
    new_records = expected_new_records(data_dir, "raw_bank2")
    expected = [
        (*origin, *map(record.get, plans.SETTLEMENT_DIGEST_FIELDS))
        for origin, record in new_records.items()
    ]
    assert_rows(
        plans.ingest_settlement_reports(spark, data_dir).drop("hashid"), expected
    )


def test_ingest_card_bills(spark, data_dir):
    new_records = expected_new_records(data_dir, "raw_bank1_cartao")
    expected = [
        (*origin, *list(record.values())[2:]) for origin, record in new_records.items()
    ]
    assert_rows(plans.ingest_card_bills(spark, data_dir).drop("hashid"), expected)


def test_ingest_bank3_statements(spark, data_dir):
    entries = expected_statement_entries(data_dir)
    expected = [
        (*origin, *entries[origin])
        for origin in expected_new_records(data_dir, "raw_bank3")
    ]
    assert_rows(plans.ingest_bank3_statements(spark, data_dir).drop("hashid"), expected)
