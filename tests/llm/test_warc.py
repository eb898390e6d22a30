"""Test that pages round-trip through WARC archives byte for byte. The pages and corruption are synthetic."""

import gzip
import io
from hashlib import sha1, sha256
from random import Random

import pytest
from pyspark.sql import functions as F

from spinledger.llm.queries import archived_pages
from spinledger.llm.warc import read_warc, resolve_revisit_records, write_warc
from spinledger.llm.warc_records import serialize_record, read_records
from spinledger.runtime.frames import create_literal_df
from tests.support.rows import assert_rows, write_files

PAGES_SCHEMA = "page_id bigint, url string, html string"
LARGE, SMALL = "é" * 500, "e" * 999
PAGES = [
    (1, "https://example.test/a", LARGE),
    (7, "https://example.test/b", LARGE),
    (None, "https://example.test/c", LARGE),
    (3, None, SMALL),
    (4, "https://example.test/\r\nWARC-Type: revisit", SMALL),
    (5, "https://example.test/é", None),
    (6, "", ""),
    (
        8,
        "https://example.test/d",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\x00🙂",
    ),
    (9, "https://example.test/e", Random(0).randbytes(3_000_000).hex()),
]


def make_pages_df(spark, rows):
    conflicting_columns = dict.fromkeys(
        ("page", "payload", "content", "original", "copies"), F.lit("mine")
    )
    return (
        create_literal_df(spark, rows, PAGES_SCHEMA)
        .repartition(3)
        .withColumns(conflicting_columns)
    )


def stored_as(key, html):
    return ("revisit", 7) if html == LARGE and key != 7 else ("response", None)


def parse_warc_records(data):
    return list(read_records(io.BufferedReader(io.BytesIO(data), 1000)))


def resource(body):
    return serialize_record({"WARC-Type": "resource"}, body)


def test_pages_round_trip(spark, tmp_path):
    rows = [*PAGES, *PAGES[:2]]
    archives_df = write_warc(make_pages_df(spark, rows), f"{tmp_path}/new [1]%")
    assert sum(archive.records for archive in archives_df.collect()) == len(rows)
    records_df = resolve_revisit_records(read_warc(spark, f"{tmp_path}/new [1]%"))
    result_df = records_df.selectExpr(
        "page_id", "string(payload)", "record_type", "original_page_id", "problem"
    )
    assert_rows(
        result_df,
        [
            (page_id, html or "", *stored_as(page_id, html), None)
            for page_id, _, html in rows
        ],
    )
    urls = dict(records_df.select("page_id", "url").collect())
    assert (urls[3], urls[4]) == (
        "about:blank",
        "https://example.test/%0D%0AWARC-Type:%20revisit",
    )


def test_each_record_is_a_gzip_member_at_its_offset(spark, tmp_path):
    write_warc(make_pages_df(spark, PAGES).coalesce(1), f"{tmp_path}/out")
    (archive,) = (tmp_path / "out").iterdir()
    data = archive.read_bytes()
    records = read_warc(spark, tmp_path / "out").collect()
    assert sum(record.length for record in records) == len(data)
    for record in records:
        header, _, body = gzip.decompress(
            data[record.offset : record.offset + record.length]
        ).partition(b"\r\n\r\n")
        assert header.startswith(b"WARC/1.1\r\n") and header.endswith(
            b"Content-Length: %d" % (len(body) - 4)
        )
        assert body == record.http_head.encode() + record.payload + b"\r\n\r\n"


@pytest.mark.parametrize("rows", [PAGES, []], ids=["odd", "empty"])
def test_archived_pages_lists_every_corpus_page(spark, tmp_path, rows):
    make_pages_df(spark, rows).write.parquet(f"{tmp_path}/pages.parquet")
    expected = [
        (page_id, len(data), sha1(data).hexdigest(), *stored_as(page_id, html))
        for page_id, _, html in rows
        for data in [(html or "").encode()]
    ]
    assert_rows(archived_pages(spark, str(tmp_path)), expected)


def test_duplicate_pages_are_written_by_multiple_tasks(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    pages_df = spark.range(0, 3000, 1, 8).selectExpr(
        "id AS page_id", "'' AS url", "repeat('x', 1000) AS html"
    )
    assert (
        write_warc(pages_df, f"{tmp_path}/out").agg(F.max("records")).first()[0] < 2000
    )
    records_df = resolve_revisit_records(read_warc(spark, f"{tmp_path}/out"))
    assert_rows(
        records_df.groupBy("original_page_id", "payload_bytes").count(),
        [(None, 1000, 1), (2999, 1000, 2999)],
    )


def test_rejects_existing_output_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        write_warc(make_pages_df(spark, []), str(tmp_path))


def test_revisit_requires_matching_original_record(spark, tmp_path):
    def make_revisit(record_id, digest):
        return serialize_record(
            {
                "WARC-Type": "revisit",
                "WARC-Refers-To": record_id,
                "WARC-Payload-Digest": digest,
            },
            b"",
        )

    digest = f"sha256:{sha256(b'body').hexdigest()}"
    original = serialize_record(
        {
            "WARC-Type": "resource",
            "WARC-Record-ID": "<a>",
            "WARC-Payload-Digest": digest,
        },
        b"body",
    )
    revisits = (
        make_revisit("<a>", digest)
        + make_revisit("<a>", "sha256:00")
        + make_revisit("<b>", digest)
    )
    write_files(
        tmp_path,
        {
            "1.warc.gz": original,
            "old/2.warc.gz": revisits,
            "3.warc.gz": b"",
            "notes.txt": "no",
        },
    )
    result_df = resolve_revisit_records(read_warc(spark, tmp_path)).selectExpr(
        "string(payload)", "problem"
    )
    assert_rows(result_df, [("body", None)] * 2 + [(None, "no sound original")] * 2)


@pytest.mark.parametrize(
    ("content", "problem"),
    [
        (b"WARC/1.0\r\nX: a\r\n b\r\ncontent-length: 2\r\n\r\nab\r\n\r\n", None),
        (b"WARC/1.0\r\nContent-Length: 1\r\n\r\nab\r\n\r\n", "Content-Length says"),
        (
            b"WARC/1.0\r\nContent-Length: 99999999999999\r\n\r\nab\r\n\r\n",
            "Content-Length says",
        ),
        (b"WARC/1.0\r\nContent-Length: -2\r\n\r\nab\r\n\r\n", "no Content-Length"),
        (
            b"WARC/1.0\r\nWARC-Block-Digest: sha1:AAAA\r\nContent-Length: 2\r\n\r\nab\r\n\r\n",
            "wrong block digest",
        ),
        (
            b"WARC/1.0\r\nWARC-Payload-Digest: md5:00\r\nContent-Length: 2\r\n\r\nab\r\n\r\n",
            "wrong payload digest",
        ),
        (b"<html>", "no WARC record"),
    ],
)
def test_reports_malformed_record_and_reads_adjacent_records(content, problem):
    first, middle, last = parse_warc_records(
        resource(b"first") + gzip.compress(content) + resource(b"last")
    )
    assert (first["payload"], first["problem"], last["payload"], last["problem"]) == (
        b"first",
        None,
        b"last",
        None,
    )
    assert (
        problem in middle["problem"]
        if problem
        else middle["headers"]["x"] == "a b" and not middle["problem"]
    )


def test_detects_and_isolates_corrupt_or_truncated_records():
    bodies = [b"first", Random(0).randbytes(300), b"last"]
    first, middle, last = map(resource, bodies)
    # Skip the 10-byte gzip member header, most of which is not covered by a checksum.
    for offset in range(10, len(middle)):
        for corrupted in (
            middle[:offset] + bytes([middle[offset] ^ 0x81]) + middle[offset + 1 :],
            middle[:offset],
        ):
            records = parse_warc_records(first + corrupted + last)
            assert [record.get("payload") for record in records] == [
                b"first",
                None,
                b"last",
            ]
            assert records[1]["problem"] and records[1]["length"] == len(corrupted)
    assert "ends inside" in parse_warc_records(first + middle[:-1])[-1]["problem"]
