"""Test decoding archived HTTP responses into the original pages. The responses and corruption are synthetic."""

import gzip
import zlib

from pyspark.sql import functions as F

from spinledger.llm.warc import read_warc, resolve_revisit_records, write_warc
from spinledger.llm.warc_pages import decode_pages
from spinledger.llm.warc_records import serialize_record
from spinledger.runtime.frames import create_literal_df
from tests.support.rows import assert_rows, write_files

TEXT = "<p>Café – 5 €</p>\r\n0\r\n" * 3
TEXT_BYTES = TEXT.encode()
META_CHARSET_HTML = "<meta charset=koi8-r>я"


def encode_chunked(data):
    chunks = [data[offset : offset + 11] for offset in range(0, len(data), 11)]
    return b"".join(
        b"%X;note=1\r\n%s\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""]
    )


def make_response_record(key, http_headers, body, record_type="response"):
    warc_headers = {
        "WARC-Type": record_type,
        "Page-ID": key,
        "Content-Type": "application/http",
    }
    return serialize_record(
        warc_headers,
        f"HTTP/1.1 404 Not Found\r\n{http_headers}\r\n\r\n".encode() + body,
    )


CASES = [
    ("Content-Encoding: identity", TEXT_BYTES, TEXT, None),
    (
        "Transfer-Encoding: chunked\r\nCONTENT-ENCODING: GZIP",
        encode_chunked(gzip.compress(TEXT_BYTES)),
        TEXT,
        None,
    ),
    (
        "Content-Encoding: gzip",
        gzip.compress(TEXT_BYTES[:7]) + gzip.compress(TEXT_BYTES[7:]),
        TEXT,
        None,
    ),
    (
        "Content-Encoding: deflate, gzip",
        gzip.compress(zlib.compress(TEXT_BYTES)),
        TEXT,
        None,
    ),
    ("Content-Encoding: deflate", zlib.compress(TEXT_BYTES, wbits=-15), TEXT, None),
    ("X-Crawler-Content-Encoding: gzip", TEXT_BYTES, TEXT, None),
    (
        'Content-Type: text/html; charset="ISO-8859-1"',
        TEXT.encode("cp1252"),
        TEXT,
        None,
    ),
    ("Content-Type: text/html; charset=latin1", TEXT.encode("utf-16"), TEXT, None),
    (
        "Content-Type: text/html; charset=none",
        META_CHARSET_HTML.encode("koi8-r"),
        META_CHARSET_HTML,
        None,
    ),
    ("Content-Type: text/html; charset=hex", b"ab\xff", "ab\ufffd", None),
    ("Content-Type: text/html; charset=utf-7", b"+2AA-", "\ufffd", None),
    ("Content-Encoding: gzip", b"", "", None),
    (
        "Content-Encoding: gzip",
        gzip.compress(TEXT_BYTES)[:-9],
        None,
        "broken gzip coding",
    ),
    (
        "Content-Encoding: gzip",
        gzip.compress(b" " * 1001),
        None,
        "inflates to more than 1000 bytes",
    ),
    ("Content-Encoding: br", TEXT_BYTES, None, "unknown coding br"),
    (
        "Transfer-Encoding: chunked",
        encode_chunked(TEXT_BYTES)[:30],
        None,
        "broken chunked coding",
    ),
    (
        "Transfer-Encoding: chunked",
        b"F" * 40 + b"\r\nab",
        None,
        "broken chunked coding",
    ),
]


def test_decodes_http_encodings_and_charsets(spark, tmp_path):
    responses = [
        make_response_record(page_id, *case[:2]) for page_id, case in enumerate(CASES)
    ]
    write_files(
        tmp_path,
        {
            "crawl.warc.gz": b"".join(
                [make_response_record(-1, "Host: a", b"", "request"), *responses]
            )
        },
    )
    pages_df = decode_pages(
        read_warc(spark, tmp_path).withColumn("charset", F.lit("mine")), largest=1000
    )
    expected = [
        (page_id, 404, "text/html" if "Type" in http_headers else None, html, problem)
        for page_id, (http_headers, _, html, problem) in enumerate(CASES)
    ]
    assert_rows(pages_df.drop("url"), expected)


def test_written_pages_round_trip(spark, tmp_path):
    rows = [
        (1, "a:1", TEXT * 20),
        (2, "a:2", TEXT * 20),
        (None, "a:3", "\ufeff🙂" * 500_000),
        *[(4, "a:4", "")] * 2,
    ]
    write_warc(
        create_literal_df(
            spark, rows, "page_id bigint, url string, html string"
        ).coalesce(1),
        f"{tmp_path}/out",
    )
    records_df = read_warc(spark, f"{tmp_path}/out")
    assert_rows(
        decode_pages(resolve_revisit_records(records_df)).select(
            "page_id", "url", "html"
        ),
        rows,
    )
    assert_rows(
        decode_pages(records_df).where("html IS NULL").select("page_id", "problem"),
        [(1, "no payload")],
    )
    assert decode_pages(records_df.where("false")).collect() == []
