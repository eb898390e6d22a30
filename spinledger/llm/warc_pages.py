"""Decode WARC records into web pages.

Archives store raw HTTP responses, so crawled payloads may be chunked, compressed and in any character set.
"""

import codecs
import re
import zlib
from collections.abc import Iterator
from contextlib import suppress

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from spinledger.llm.batches import LOT_SIZE, split_batches
from spinledger.runtime.frames import schema_of
from spinledger.runtime.session import register_package_by_value

_PAGE_SCHEMA = "page_id bigint, url string, status int, media_type string, html string, problem string"

# zlib wbits values to try for each content encoding. Servers send "deflate" with and without the zlib wrapper.
_WBITS_BY_ENCODING = {"gzip": [31], "x-gzip": [31], "deflate": [15, -15]}
_BOM_ENCODINGS = {
    codecs.BOM_UTF8: "utf-8",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
# On the web, both of these charsets are aliases for Windows-1252.
_WESTERN_CHARSETS = ("ascii", "iso8859-1")
_META_CHARSET = re.compile(rb"""(?i)<meta[^>]+charset\s*=\s*["']?([-\w]+)""")
_CHUNK_HEADER = re.compile(rb"(?:\r?\n)?([0-9A-Fa-f]+)[ \t]*(?:;[^\n]*)?\r?\n")


def decode_pages(records_df: DataFrame, largest: int = 256 << 20) -> DataFrame:
    """Decode each response and revisit from ``read_warc`` or, preferably, ``resolve_revisit_records`` into a page.

    Each page has ``page_id``, ``url``, the HTTP ``status`` and ``media_type``, and the decoded text in ``html``. The
    charset is the first recognized one from the byte order mark, HTTP headers or a ``meta`` tag, falling back to UTF-8.
    Undecodable bytes are replaced with U+FFFD.

    ``html`` is null and ``problem`` gives the reason if the record is corrupt, the payload is missing, the content or
    transfer encoding is malformed or unknown, or the payload decompresses to more than ``largest`` bytes. An empty
    payload produces an empty page, and duplicate records produce duplicate pages. Other columns are ignored, empty
    input produces no rows, and no shuffle is required.
    """
    register_package_by_value()
    arrow_schema = to_arrow_schema(schema_of(_PAGE_SCHEMA))

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages, batch_bytes = [], 0
        for row in (
            row
            for batch in split_batches(batches, "payload")
            for row in batch.to_pylist()
        ):
            pages.append(row | _decode_page(row, largest))
            batch_bytes += (
                len(row["payload"] or b"")
                + len(pages[-1].get("html", ""))
                + len(row["url"] or "")
                + 1
            )
            if batch_bytes >= LOT_SIZE:
                yield pa.RecordBatch.from_pylist(pages, arrow_schema)
                pages, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(pages, arrow_schema)

    has_payload = (F.col("record_type") == "response") | F.lit(
        "original_page_id" in records_df.columns
    )
    responses_df = records_df.where("record_type IN ('response', 'revisit')").select(
        "page_id",
        "url",
        "problem",
        F.when(has_payload, F.col("payload")).alias("payload"),
        F.regexp_extract("http_head", r"^HTTP/\S+ +([0-9]{3})", 1)
        .try_cast("int")
        .alias("status"),
        F.nullif(
            F.trim(F.substring_index(_get_http_header("content-type"), ";", 1)),
            F.lit(""),
        ).alias("media_type"),
        F.regexp_extract(
            _get_http_header("content-type"), r"""charset\s*=\s*["']?([-\w]+)""", 1
        ).alias("charset"),
        F.concat_ws(
            ",",
            _get_http_header("content-encoding"),
            _get_http_header("transfer-encoding"),
        ).alias("codings"),
    )
    return responses_df.mapInArrow(decode_partition, _PAGE_SCHEMA)


def _get_http_header(name: str) -> Column:
    """Return all values of an HTTP header, lowercased and comma-separated."""
    return F.array_join(
        F.regexp_extract_all(F.lower("http_head"), F.lit(rf"\n{name}:([^\r\n]*)")), ","
    )


def _decode_page(row: dict, largest: int) -> dict:
    if row["problem"] or (body := row["payload"]) is None:
        return {"problem": row["problem"] or "no payload"}
    try:
        for encoding in reversed(re.findall(r"[^,\s]+", row["codings"])):
            if body and encoding != "identity":
                body = (
                    _decode_chunked(body)
                    if encoding == "chunked"
                    else _decompress_body(body, encoding, largest)
                )
    except ValueError as error:
        return {"problem": str(error)}
    return {"html": _decode_text(body, row["charset"])}


def _decode_chunked(body: bytes) -> bytes:
    chunks, offset = [], 0
    while chunk_header := _CHUNK_HEADER.match(body, min(offset, len(body))):
        offset = chunk_header.end() + int(chunk_header[1], 16)
        if offset == chunk_header.end():
            return b"".join(chunks)
        chunks.append(body[chunk_header.end() : offset])
    raise ValueError("broken chunked coding")


def _decompress_body(body: bytes, encoding: str, largest: int) -> bytes:
    if encoding not in _WBITS_BY_ENCODING:
        raise ValueError(f"unknown coding {encoding}")
    for wbits in _WBITS_BY_ENCODING[encoding]:
        with suppress(zlib.error):
            data, remaining, is_complete = bytearray(), body, True
            while remaining and is_complete:
                decompressor = zlib.decompressobj(wbits)
                data += decompressor.decompress(remaining, largest + 1 - len(data))
                if len(data) > largest:
                    raise ValueError(f"inflates to more than {largest} bytes")
                remaining, is_complete = decompressor.unused_data, decompressor.eof
            if is_complete:
                return bytes(data)
    raise ValueError(f"broken {encoding} coding")


def _decode_text(body: bytes, charset: str | None) -> str:
    bom_charsets = [
        name for bom, name in _BOM_ENCODINGS.items() if body.startswith(bom)
    ]
    for name in filter(
        None,
        [
            *bom_charsets,
            charset,
            *map(bytes.decode, _META_CHARSET.findall(body[:1024])),
        ],
    ):
        with suppress(LookupError, UnicodeError):
            text = body.decode(
                "cp1252" if codecs.lookup(name).name in _WESTERN_CHARSETS else name,
                "replace",
            )
            # Some codecs can produce lone surrogates, which are invalid in Arrow strings.
            return re.sub(r"[\ud800-\udfff]", "\ufffd", text)
    return body.decode("utf-8", "replace")
