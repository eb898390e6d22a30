"""Tests for reading on-disk folders, binary documents and the POS API. All data, including the API key, is fake."""

import json
import sys
from datetime import date, datetime
from io import BytesIO
from urllib.error import HTTPError

import pytest

from spinledger.errors import FeedError
from spinledger.plans.extraction import api_windows, statement_windows
from spinledger.sources import (
    bills,
    documents,
    exports,
    pos_pages,
    pos_service,
    pos_source,
    statements,
)
from spinledger.sources.landing import BANK3_STATEMENTS
from spinledger.sources.manifest import list_folders, read_folders
from spinledger.sources.parsers import FileParser
from spinledger.sources.pdf import text_lines
from spinledger.sources.workbook import first_sheet
from tests.support.documents import make_pdf_page, make_pdf, make_workbook
from tests.support.rows import assert_rows, table, values, write_files
from tests.support.samples import BILL_LINES, EXPORT_CSV, STATEMENT_CSV, echoing_service


def test_read_folders_is_not_recursive(spark, tmp_path):
    write_files(
        tmp_path,
        {
            "in [1]/ação 100% +.csv": b"a\xff",
            "in [1]/old/b.csv": "b",
            "more/c.txt": "c",
        },
    )
    files_df = read_folders(spark, tmp_path, "in [1]", "more").select(
        "folder", "file_name", "content"
    )
    assert_rows(files_df, [("in [1]", "ação 100% +.csv", "a�"), ("more", "c.txt", "c")])


def test_read_folders_supports_custom_encoding(spark, tmp_path):
    write_files(tmp_path, {"in/a.csv": "ação".encode("latin-1")})
    assert values(
        read_folders(spark, tmp_path, "in", encoding="ISO-8859-1"), "content"
    ) == ["ação"]


def test_missing_folder_raises_but_empty_folder_does_not(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_folders(spark, tmp_path, "in")
    (tmp_path / "in").mkdir()
    assert exports.read_sources(read_folders(spark, tmp_path, "in")) == {}


def test_each_source_yields_one_table_using_custom_or_default_parser(spark, tmp_path):
    files = {
        "bank1.CSV": EXPORT_CSV,
        "bank1.xlsx": make_workbook([["Agência", "Data"], ["7", "07/03/2025"]]),
        "bank3.csv": "ab",
    }
    write_files(tmp_path / "in", files | {"notes.csv": "x", "bank2.csv.part": "x"})
    letter_parser = FileParser(enumerate, "place int, letter string")
    source_dfs = exports.read_sources(
        read_folders(spark, tmp_path, "in"), {BANK3_STATEMENTS: letter_parser}
    )
    assert list(source_dfs) == ["bank1_contacorrente", BANK3_STATEMENTS]
    assert_rows(source_dfs[BANK3_STATEMENTS].drop("file_id"), [(0, "a"), (1, "b")])
    columns = sorted(
        values(
            exports.profile_columns(source_dfs["bank1_contacorrente"]), "column_name"
        )
    )
    df = exports.expand_record_columns(source_dfs["bank1_contacorrente"], columns).drop(
        "_file_id", "_row_no", "_record"
    )
    assert df.columns == [
        "agencia",
        "credito",
        "data",
        "debito",
        "descricao",
        "documento",
        "historico",
        "saldo",
    ]
    expected = [
        (None, "05/03/2025", "8,00"),
        (None, "06/03/2025", None),
        ("7", "07/03/2025", None),
    ]
    assert_rows(df.select("agencia", "data", "debito"), expected)


def test_statements_are_aligned_to_header_or_rejected(spark, tmp_path):
    write_files(
        tmp_path / "in",
        {
            "a.csv": STATEMENT_CSV,
            "b.csv": STATEMENT_CSV.replace("Título", "Tipo"),
            "c.csv": "x",
        },
    )
    result = statements.read_statements(read_folders(spark, tmp_path, "in"))
    assert_rows(
        statements.numbered(result.entries).drop("file_id"),
        [
            (
                1,
                date(2025, 3, 7),
                date(2025, 3, 7),
                "Boleto",
                "NET Serviços",
                0.0,
                99.9,
                1234.56,
            ),
            (
                2,
                date(2025, 3, 8),
                None,
                "Pix recebido",
                'Tela 5" Maria',
                50.0,
                None,
                None,
            ),
        ],
    )
    assert_rows(
        result.rejected.drop("file_id"),
        [("b.csv", "missing columns: titulo"), ("c.csv", "no header")],
    )


def test_long_quoted_field_is_not_truncated(spark, tmp_path):
    field = 'a""\n;' * 50_000
    write_files(tmp_path / "in", {"a.csv": f'x;y\n1;"{field}"\n'})
    records = values(
        exports.parse_export_records(read_folders(spark, tmp_path, "in")), "record"
    )
    assert records == [{"x": "1", "y": field.replace('""', '"')}]


def test_chunked_read_matches_whole_file_read(spark, tmp_path, configure):
    lines = "".join(
        f'{n};"a ""{n}""\r\n\n;b"\r\n' + "\r\n" * (n % 3) for n in range(300)
    )
    write_files(
        tmp_path / "in",
        {"large.csv": f"\ufeffn;text\r\n{lines};\r\nx,y,z", "small.csv": "n,text\n7,b"},
    )
    configure(
        {"spark.sql.files.maxPartitionBytes": 300, "spark.sql.files.openCostInBytes": 0}
    )

    def collect_records(files_df):
        return values(
            exports.parse_export_records(files_df).orderBy("file_id", "row_no"),
            "record",
        )

    chunks_df = list_folders(spark, tmp_path, "in").text_chunks()
    assert chunks_df.count() > 20
    expected = [{"n": str(n), "text": f'a "{n}"\r\n\n;b'} for n in range(300)] + [
        {"n": "7", "text": "b"}
    ]
    assert (
        collect_records(chunks_df)
        == collect_records(read_folders(spark, tmp_path, "in"))
        == expected
    )


def test_excluded_files_are_not_opened(spark, tmp_path, configure):
    write_files(
        tmp_path / "in",
        {"a.csv": "x|y\n1;2|3", "huge.csv.part": "x" * 1000, "a=b/c.csv": "x\n1"},
    )
    configure({"spark.sql.sources.binaryFile.maxLength": 100})
    grid_df = exports.parse_export_grid(
        read_folders(spark, tmp_path, "in"), delimiter=";"
    )
    assert_rows(grid_df.drop("file_id"), [(1, ["x|y"]), (2, ["1", "2|3"])])


def test_extracts_purchases_from_multipage_bill(spark, tmp_path):
    files = {
        "a.PDF": make_pdf(
            make_pdf_page(*BILL_LINES[:4]), "", make_pdf_page(*BILL_LINES[4:])
        ),
        "scan.pdf": make_pdf(""),
        "broken.pdf": "x",
        "a.txt": "x",
    }
    write_files(tmp_path / "in", files)
    decoded = documents.decode_pdfs(read_folders(spark, tmp_path, "in"))
    assert_rows(
        decoded.rows,
        [("a.PDF", line_no, line) for line_no, line in enumerate(BILL_LINES, 1)],
    )
    assert sorted(values(decoded.problems, "file_name")) == ["broken.pdf", "scan.pdf"]
    assert_rows(
        bills.extract_purchase_records(decoded.rows).select(
            "portador", "cartao", "descricao", "valores_extraidos"
        ),
        [
            ("ANA LIMA", "0123", "Sabão & Cia - 2/10", ["1.234,56"]),
            ("ANA LIMA", "0123", "Cloud US", ["10,00", "58,30"]),
            ("RUI DIAS", None, "Estorno", ["-20,00"]),
        ],
    )


def test_pdf_text_fragments_are_joined_left_to_right():
    content_stream = r"BT 300 700 Td (9,90) Tj -260 0 Td [(Sa) 20 (b\343o) -300 (\(1\))] TJ 12 TL (a (b)) ' T* <6F6B> Tj ET"
    assert text_lines(make_pdf(content_stream)) == ["Sabão (1) 9,90", "a (b)", "ok"]


@pytest.mark.parametrize(
    "drawn",
    [
        "q 1 0 0 1 40 700 cm BT (first line) Tj ET Q q 1 0 0 1 40 680 cm BT (second line) Tj ET Q",
        "1 0 0 -1 0 842 cm BT 40 20 Td (top) Tj 0 20 Td (bottom) Tj ET",
        "BT 40 0 0 40 40 700 Tm (first line) Tj 0 -0.4 Td (second line) Tj ET",
    ],
)
def test_unsupported_pdf_transforms_raise_without_pdfplumber(monkeypatch, drawn):
    monkeypatch.setitem(sys.modules, "pdfplumber", None)
    with pytest.raises(ValueError, match="needs pdfplumber"):
        text_lines(make_pdf(drawn))


def test_workbook_rejects_date_cells_and_accepts_numeric_cells():
    assert list(
        first_sheet(make_workbook([["a", 45721]], number_format="[Red]0.00"))
    ) == [["a", "45721"]]
    with pytest.raises(ValueError, match="B1 is typed as a date"):
        list(first_sheet(make_workbook([["a", 45721]], number_format="dd/mm/yyyy")))


def test_workbook_preserves_empty_rows_and_cells(spark, tmp_path):
    write_files(
        tmp_path / "in",
        {
            "a.xls": make_workbook([[], ["a_x000D_", None, "é"], [], ["é"]]),
            "b.xlsx": "PK broken",
        },
    )
    decoded = documents.decode_workbooks(read_folders(spark, tmp_path, "in"))
    assert_rows(
        decoded.rows.drop("file_name"),
        [(1, []), (2, ["a\r", None, "é"]), (3, []), (4, ["é"])],
    )
    with pytest.raises(FeedError, match="b.xlsx"):
        decoded.raise_if_damaged()


def test_live_api_responses_are_parsed_like_recorded_pages(spark, monkeypatch):
    monkeypatch.setitem(spark.sparkContext.environment, "POS_API_KEY", "made-up-key")
    empty_df = table(spark, "raw_pos", [])
    windows_df = api_windows(
        empty_df, now=datetime(2024, 7, 1), modes=["incremental"], companies=["A", "B"]
    )
    service = pos_service.PosService(
        "https://pos.example.test", connections=2, transport=echoing_service
    )
    result = pos_pages.read_pages(
        pos_source.fetch_pages(pos_service.plan_requests(windows_df), service)
    )
    assert_rows(result.failures.drop("run_id"), [("maquinas", 0, 0, 500, "busy")])
    requests = {
        (row.entity, row.window_no, row.page_no): json.loads(row.payload)
        for row in result.records.collect()
    }
    paginated_requests = [
        ("vendas", 0),
        ("vendas", 1),
        ("maquinas", 0),
        ("clientes", 0),
    ]
    assert set(requests) == {
        ("lavanderias", 0, 0),
        *((*request, n) for request in paginated_requests for n in (0, 1)),
    }
    assert "cnpj" not in requests["clientes", 0, 0]
    assert requests["vendas", 1, 1] == {
        "cnpj": "A",
        "dataInicio": "2024-06-29T00:00:01Z",
        "dataTermino": "2024-07-01T23:59:59.999999Z",
        "somenteSucesso": "false",
        "pagina": "1",
        "quantidade": "1000",
        "x-api-key": "made-up-key",
    }


@pytest.mark.parametrize(
    ("error", "answer"),
    [
        (HTTPError("", 429, "", None, None), (429, None)),
        (HTTPError("", 403, "", None, BytesIO(b"key expired")), (403, "key expired")),
        (TimeoutError(), (pos_service.NO_RESPONSE_STATUS, None)),
    ],
)
def test_failed_request_returns_status_and_error_body(monkeypatch, error, answer):
    def failing_urlopen(request, timeout):
        raise error

    monkeypatch.setattr(pos_service, "urlopen", failing_urlopen)
    assert pos_service.http_get("https://pos.example.test", {}, 1) == answer


def test_incremental_run_without_watermark_uses_initial_start_date(spark):
    empty_df = table(spark, "raw_bank1", [])
    windows_df = statement_windows(
        empty_df, empty_df, today=date(2023, 12, 20), modes=["incremental"]
    )
    assert_rows(
        windows_df,
        [("bank1", "incremental", 0, date(2023, 12, 14), date(2023, 12, 22), None)],
    )
    with pytest.raises(ValueError, match="unknown run mode"):
        statement_windows(empty_df, empty_df, today=date(2025, 1, 1), modes=["full"])
