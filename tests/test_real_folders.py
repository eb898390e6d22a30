"""Test that files on disk give the same results as recorded inputs, for any size or name. All data is synthetic."""

from itertools import batched
from random import Random

import pytest
from pyspark.sql import functions as F

from spinledger.cli import QUERIES, main
from spinledger.errors import FeedError
from spinledger.plans.ingest import (
    IngestContext,
    land_bank3_statements,
    land_settlement_reports,
)
from spinledger.runtime.findings import FINDINGS_SETTING
from spinledger.runtime.frames import create_literal_df
from spinledger.sources import delimited, exports
from spinledger.sources.feeds import FEED_FOLDERS, FeedInputs
from spinledger.sources.manifest import list_folders
from spinledger.sources.parsers import FileParser
from spinledger.storage.warehouse import Warehouse
from tests.support.rows import assert_rows, values, write_data_folder, write_files
from tests.support.samples import EXPORT_CSV, STATEMENT_CSV

FILES = {
    "bank2/bank2_recebimentos.csv": EXPORT_CSV,
    "bank2/_bank2_recebimentos.csv": EXPORT_CSV.replace("123", "125"),
    "bank2/.bank2.CSV": "a,b\n1,2",
    "bank2/bank2_empty.csv": "",
    "bank2/bank2.csv.part": EXPORT_CSV,
    "bank2/antigos/bank2_old.csv": "a|b\n3|4",
    "bank3/bank3.csv": STATEMENT_CSV,
    "bank3/bank3_empty.csv": "",
    "downloads/contacorrente.csv": "\ufeffa\tb\r\n5\t6\r\n",
}


def grid_of(files_df):
    return delimited.parse_csv_grid(files_df.withColumn("delimiter", F.lit(";")))


@pytest.fixture
def real_dir(tmp_path):
    write_files(tmp_path / "real", FILES)
    for name in FEED_FOLDERS:
        (tmp_path / "real" / name).mkdir(exist_ok=True)
    return str(tmp_path / "real")


def test_records_do_not_depend_on_chunk_boundaries(spark):
    rng = Random(0)
    fragments = [
        '"',
        '"',
        '""',
        ";",
        ";",
        "\n",
        "\n",
        "\r\n",
        "\n\n",
        "a",
        '5" b',
        '"x\ny"',
        "\r",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 40))) + "\n"
        for _ in range(1500)
    ]
    chunks = []
    for file_id, text in enumerate(texts):
        lines, chunk_size = [
            f"{line}\n" for line in text.split("\n")[:-1]
        ], 1 + file_id % 4
        chunks += [
            (
                file_id,
                start // chunk_size + 1,
                "".join(lines[start : start + chunk_size]),
            )
            for start in range(0, len(lines), chunk_size)
        ]
    unchunked_df = grid_of(
        create_literal_df(spark, list(enumerate(texts)), "file_id int, content string")
    )
    assert_rows(
        grid_of(
            create_literal_df(spark, chunks, "file_id int, chunk int, content string")
        ),
        unchunked_df.collect(),
    )


@pytest.mark.parametrize("split_bytes", [397, 2000])
def test_row_numbers_and_cells_do_not_depend_on_split_size(
    spark, tmp_path, configure, split_bytes
):
    records = [
        f'{n};Tela 5" Maria' if n == 3 else f'{n};"aaaa\r\n\nb""b"' for n in range(300)
    ]
    write_files(tmp_path / "in", {"a.csv": "\ufeff" + "\r\n\n".join(records)})
    configure(
        {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.files.openCostInBytes": 0,
        }
    )
    expected = [
        (n + 1, [str(n), 'Tela 5" Maria' if n == 3 else 'aaaa\r\n\nb"b'])
        for n in range(300)
    ]
    assert_rows(
        grid_of(list_folders(spark, tmp_path, "in").text_chunks()).select(
            "row_no", "cells"
        ),
        expected,
    )


@pytest.mark.parametrize("stray", ['1;Tela 5" Maria\n', '1;"never closed\n'])
def test_unbalanced_quote_does_not_merge_remaining_chunks(spark, stray):
    rows = [
        (1, ";", chunk_no, stray if chunk_no == 2 else "1;a\n" * 5)
        for chunk_no in range(1, 16)
    ]
    chunks_df = create_literal_df(
        spark, rows, "file_id int, delimiter string, chunk int, content string"
    )
    assert (
        max(
            map(
                len,
                values(
                    delimited._align_chunks_to_records(
                        chunks_df, ["file_id", "delimiter"]
                    ),
                    "content",
                ),
            )
        )
        == 20
    )


@pytest.mark.parametrize(
    "query", ["route_files", "detect_delimiters", "scan_csv_exports", "scan_marker_csv"]
)
def test_files_on_disk_match_recorded_inputs(spark, tmp_path, real_dir, query):
    rows = [
        (file_id, *path.rsplit("/", 1), None, content or None)
        for file_id, (path, content) in enumerate(FILES.items())
    ]
    expected = (
        QUERIES[query](spark, write_data_folder(tmp_path, landing_files=rows))
        .drop("file_id")
        .collect()
    )
    assert expected
    assert_rows(QUERIES[query](spark, real_dir).drop("file_id"), expected)


def test_ingests_hidden_files_from_custom_feed_folder(spark, tmp_path, real_dir):
    inputs = FeedInputs(spark, str(tmp_path), {"bank2": f"{real_dir}/bank2"})
    assert (
        land_settlement_reports(
            IngestContext(Warehouse(spark, tmp_path / "warehouse"), inputs)
        ).appended
        == 4
    )


def test_empty_statement_raises_in_strict_mode(spark, tmp_path, real_dir):
    context = IngestContext(
        Warehouse(spark, tmp_path / "warehouse"),
        FeedInputs(spark, real_dir),
        strict=True,
    )
    with pytest.raises(FeedError, match="bank3_empty.csv"):
        land_bank3_statements(context)


def test_custom_parser_receives_files_with_requested_extensions(spark, tmp_path):
    write_files(tmp_path / "in", {"bank3.OFX": "ab", "bank3.txt": "c"})
    parsers = {"bank3_contacorrente": FileParser(enumerate, "place int, letter string")}
    tables = exports.scan_folders(
        spark, tmp_path, "in", parsers=parsers, extensions=[".ofx"]
    )
    assert_rows(tables["bank3_contacorrente"].drop("file_id"), [(0, "a"), (1, "b")])


@pytest.mark.parametrize("width", [499, 5000])
def test_source_keeps_fixed_schema_and_all_cells_for_any_column_count(spark, width):
    headers = list(batched((f"c{n}" for n in range(width)), 50))
    rows = [
        (file_id, "in", "bank2.csv", "\n".join([";".join(names)] * 2))
        for file_id, names in enumerate(headers)
    ]
    files_df = create_literal_df(
        spark, rows, "file_id bigint, folder string, file_name string, content string"
    )
    source_df = exports.read_sources(files_df)["bank2_recebimentos"]
    assert source_df.columns == ["file_id", "row_no", "record"]
    assert_rows(
        source_df,
        [
            (file_id, 2, {name: name for name in names})
            for file_id, names in enumerate(headers)
        ],
    )
    expanded_df = exports.expand_record_columns(source_df, ["c498", "record"])
    assert expanded_df.columns == ["_file_id", "_row_no", "c498", "record", "_record"]
    assert_rows(
        expanded_df.where("c498 IS NOT NULL").drop("_record"), [(9, 2, "c498", None)]
    )


@pytest.mark.parametrize(
    "query", ["override_audit", "scan_marker_csv", "scan_api_pages"]
)
def test_findings_are_reported_in_full(spark, tmp_path, query):
    data_dir = write_data_folder(
        tmp_path,
        category_overrides=[(f"{n:032x}", "label") for n in range(136)],
        landing_files=[(n, "bank3", f"{n}.csv", None, "no header") for n in range(136)],
        api_pages=[(n, "vendas", 0, 0, 500, "busy") for n in range(136)],
    )
    spark.conf.set(FINDINGS_SETTING, str(tmp_path / "findings"))
    try:
        QUERIES[query](spark, data_dir)
    finally:
        spark.conf.unset(FINDINGS_SETTING)
    (report_path,) = (tmp_path / "findings").iterdir()
    assert spark.read.parquet(str(report_path)).distinct().count() == 136


def test_audit_command_lists_all_orphaned_overrides(spark, tmp_path, capsys):
    main(
        [
            "audit",
            write_data_folder(
                tmp_path, category_overrides=[(f"{n:032x}", "lost") for n in range(136)]
            ),
        ]
    )
    assert capsys.readouterr().out.count("\tlost\n") == 136
