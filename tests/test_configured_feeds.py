"""Test user-configured feeds and file manifests built from folders on disk. All files are synthetic."""

import json
from collections import Counter
from random import Random

import pytest
from py4j.java_gateway import JavaMember

from spinledger.cli import QUERIES
from spinledger.functions.text import WHITESPACE
from spinledger.plans.configured import FileFeed
from spinledger.plans.ingest import IngestContext
from spinledger.sources.feeds import FeedInputs
from spinledger.sources.manifest import list_folders
from spinledger.storage.warehouse import Warehouse
from tests.support import by_hand
from tests.support.definitions import run_reference_query
from tests.support.documents import make_workbook
from tests.support.rows import assert_rows, read_dicts, values, write_files

SETTINGS = """
[landing.bank1]
folders = ["north", "south"]
endings = [".TXT"]

[feeds.notes]
raw_table = "raw_notes"
folders = ["notes", "notes/old"]
endings = [".ofx"]
parser = "spinledger.sources.parsers:LINE_PARSER"

[feeds.sheets]
raw_table = "raw_bank1"
folders = ["notes"]
endings = [".xlsx", ".dat"]
source = "bank1_contacorrente"
encoding = "ISO-8859-1"
"""

FILES = {
    "north/extrato.txt": "Data;Saldo\n01/03/2025;1\n",
    "south/extrato.txt": "Saldo,Data\n2,02/03/2025\n",
    "south/extrato.csv": "Data;Saldo\n03/03/2025;3\n",
    "notes/_a.OFX": " one \r\n\n two\none",
    "notes/.b.ofx": "",
    "notes/old/c.ofx": "three",
    "notes/older/d.ofx": "four",
    "notes/bank1.xlsx": make_workbook(
        [["Data", "Saldo"], ["01/03/2025", "1"], ["04/03/2025", "4"]]
    ),
    "notes/bank1.dat": "Data|Saldo\n05/03/2025|ç".encode("latin-1"),
    "notes/bank2.dat": "Data|Saldo\n06/03/2025|6",
}


def test_missing_folder_raises_and_empty_folder_creates_table(spark, tmp_path):
    feed = FileFeed("own", "raw_own", ["in"])
    context = IngestContext(
        Warehouse(spark, tmp_path), FeedInputs(spark, str(tmp_path))
    )
    with pytest.raises(FileNotFoundError):
        feed.land(context)
    (tmp_path / "in").mkdir()
    assert (
        feed.land(context).status == "skipped"
        and context.warehouse.stored("raw_own").count() == 0
    )


@pytest.mark.parametrize(
    "change",
    [
        {"raw_table": "raw; DROP TABLE x"},
        {"raw_table": "../gold"},
        {"raw_table": "fact_sales"},
        {"raw_table": "raw_pos"},
        {"name": "card_bills"},
        {"folders": "in"},
        {"endings": []},
        {"source": "bank9"},
    ],
)
def test_rejects_invalid_feed_config(change):
    with pytest.raises(ValueError):
        FileFeed(**{"name": "own", "raw_table": "raw_own", "folders": ["in"]} | change)


def test_batch_ingestion_matches_sequential_ingestion(spark, data_dir):
    def parse_export(name, text):
        return [record for _, record in by_hand.parse_export_records(text)]

    def parse_lines(name, text):
        stripped = (line.strip(WHITESPACE) for line in (text or "").split("\n"))
        return [{"arquivo": name, "linha": line} for line in stripped if line]

    feeds = {
        "settlements": (
            "folder IN ('bank2', 'bank2/antigos')",
            "csv",
            parse_export,
            "raw_bank2",
        ),
        "statements": (
            "folder = 'downloads' AND source LIKE 'bank1%'",
            "csv",
            parse_export,
            "raw_bank1",
        ),
        "notes": ("folder = 'bank3'", "txt|ofx", parse_lines, None),
    }
    expected = []
    for feed, (condition, extensions, parse, raw_table) in feeds.items():
        existing_rows = read_dicts(data_dir, raw_table) if raw_table else []
        _, files = run_reference_query(
            data_dir,
            f"""SELECT file_id, file_name, content FROM route_files NATURAL JOIN landing_files
            WHERE {condition} AND regexp_matches(lower(file_name), '[.]({extensions})$')""",
        )
        parsed = {file_id: parse(name, text) for file_id, name, text in files}
        incoming = [
            ((file_id, i), None, json.dumps(row))
            for file_id, rows in parsed.items()
            for i, row in enumerate(rows)
        ]
        appended_counts = Counter(
            origin[0]
            for origin, _ in by_hand.filter_new_records(existing_rows, incoming)
        )
        expected += [
            (feed, file_id, len(rows), appended_counts[file_id])
            for file_id, rows in parsed.items()
        ]
    assert_rows(QUERIES["ingest_configured_feeds"](spark, data_dir), expected)


def test_driver_py4j_calls_do_not_grow_with_file_count(spark, tmp_path, monkeypatch):
    calls = Counter()
    original_call = JavaMember.__call__

    def count_py4j_calls(num_files):
        files = {f"{'_.a'[n % 3]}{n}.csv": "x" * (n % 4) for n in range(num_files)}
        write_files(tmp_path / str(num_files), files)
        monkeypatch.setattr(
            JavaMember,
            "__call__",
            lambda *args: calls.update([num_files]) or original_call(*args),
        )
        manifest = list_folders(spark, tmp_path, str(num_files))
        dfs = manifest.whole_files(), manifest.text_chunks()
        monkeypatch.undo()
        for df in dfs:
            assert_rows(
                df.select("file_name", "content"),
                [(name, text or None) for name, text in files.items()],
            )
        return calls[num_files]

    assert count_py4j_calls(12) >= count_py4j_calls(1200)


@pytest.mark.parametrize("size", [1, 7])
def test_chunks_contain_each_line_exactly_once(spark, tmp_path, monkeypatch, size):
    monkeypatch.setattr("spinledger.sources.manifest.CHUNK_BYTES", size)
    rng = Random(size)
    files = {
        f"{n}.csv": "".join(rng.choices(["é🙂", "a", "\r", "\n", "b" * 20], k=n))
        for n in range(1, 30)
    }
    write_files(
        tmp_path / "in", {name: "\ufeff" + text for name, text in files.items()}
    )
    chunks = (
        list_folders(spark, tmp_path, "in").text_chunks().orderBy("chunk").collect()
    )
    for name, text in files.items():
        *leading, last = [chunk.content for chunk in chunks if chunk.file_name == name]
        assert "".join([*leading, last]) == text and all(
            content.endswith("\n") for content in leading
        )


def test_file_modified_after_listing_raises(spark, tmp_path):
    write_files(tmp_path, {"in/a.csv": "a"})
    manifest = list_folders(spark, tmp_path, "in")
    write_files(tmp_path, {"in/a.csv": "ab"})
    with pytest.raises(Exception, match="has changed since it was listed"):
        manifest.text_chunks()
