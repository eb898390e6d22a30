"""Write web pages to WARC archives, and read archives with verification.

Each task streams one archive at a time, so memory use is independent of archive size. Spark deduplicates payloads on
write and joins revisit records back to their originals.
"""

import io
import re
from collections.abc import Iterator
from datetime import datetime
from itertools import chain
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from spinledger.functions.times import utc_now
from spinledger.llm.batches import LOT_SIZE, split_batches
from spinledger.llm.steps import leaving_only_result
from spinledger.llm.warc_records import (
    compute_labelled_digest,
    serialize_record,
    read_records,
)
from spinledger.operators.lookups import salted_lookup
from spinledger.runtime.folders import Folder, escape_glob
from spinledger.runtime.frames import schema_of
from spinledger.runtime.scratch import write_with_metrics
from spinledger.runtime.session import register_package_by_value
from spinledger.runtime.task_files import resolve_filesystem

# WARC extension header that stores the record's page ID.
PAGE_HEADER = "Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BUFFER_SIZE = 1 << 20
_RECORD_SCHEMA = (
    "archive string, offset bigint, length bigint, headers map<string, string>, http_head string, "
    "payload binary, payload_bytes bigint, payload_digest string, problem string"
)
# WARC headers that are extracted into top-level columns.
_HEADER_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "refers_to": "warc-refers-to",
    "url": "warc-target-uri",
    "date": "warc-date",
}


@leaving_only_result
def write_warc(
    pages: DataFrame,
    folder: str,
    revisit_from: int = 1000,
    captured_at: datetime | None = None,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Write one record per page to ``.warc.gz`` files in a new folder and return each ``archive``'s ``records`` count.

    Identical payloads of at least ``revisit_from`` bytes are deduplicated: the page with the highest ``key`` is written
    as a response and the rest as revisits of it. Null keys sort lowest, and the highest URL breaks ties. Rows that tie
    on both count as one capture and are written identically. Null pages are written as empty, and pages are never
    truncated. A null URL becomes ``about:blank``, and control characters in URLs are percent-encoded. Other columns are
    ignored, and empty input produces an empty folder. ``captured_at`` is in UTC and defaults to the current time.

    Each task writes one archive to a temporary file and renames it on completion. A retried task overwrites it.
    """
    output_folder = Folder(pages.sparkSession, folder)
    if output_folder.exists():
        raise FileExistsError(f"{folder} exists already")
    output_path = output_folder.qualified()
    warc_date = f"{captured_at or utc_now():%Y-%m-%dT%H:%M:%SZ}"
    fs, fs_path = resolve_filesystem(output_path)
    fs.create_dir(fs_path)
    register_package_by_value()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            _build_gzip_member(row, warc_date)
            for batch in split_batches(batches, "payload")
            for row in batch.to_pylist()
        )
        if first_member := next(members, None):
            archive = (
                f"{output_path}/part-{TaskContext.get().partitionId():06d}.warc.gz"
            )
            yield pa.record_batch(
                {
                    "archive": [archive],
                    "records": [_store(archive, chain([first_member], members))],
                }
            )

    page = F.struct(
        F.col(key).cast("bigint").alias("id"),
        F.ifnull(F.make_valid_utf8(url), F.lit("")).alias("url"),
    )
    payloads_df = pages.select(
        page.alias("page"),
        F.ifnull(F.col(html).cast("binary"), F.lit(b"")).alias("payload"),
    )
    # Deduplicate on SHA-256 because SHA-1 has known collisions.
    payloads_df = payloads_df.withColumn(
        "content",
        F.when(F.length("payload") >= revisit_from, F.unhex(F.sha2("payload", 256))),
    )
    counts_df = payloads_df.groupBy("content").agg(
        F.max("page").alias("original"), F.count("content").alias("copies")
    )
    duplicates = write_with_metrics(counts_df.where("copies > 1").drop("copies"))
    records_df = salted_lookup(payloads_df, duplicates.rows, ["content"], ["page"])
    return records_df.drop("content").mapInArrow(
        write_partition, "archive string, records bigint"
    )


def read_warc(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read all records from the ``.warc.gz`` files in a folder, recursively.

    Each row contains the ``archive`` path, the ``offset`` and ``length`` of the gzip member, and a ``headers`` map
    keyed by lowercase name, with the main headers also exposed as columns. The record block is split into
    ``http_head``, if present, and the raw ``payload`` as transferred. ``payload_bytes`` and ``payload_digest`` (hex
    SHA-1) are computed from the raw payload. With ``payloads=False`` both are still computed, but the payload is
    omitted, so memory use stays low for any record size.

    ``problem`` is null if the record's length and digests are valid. An unparseable byte range produces a row with only
    its location and problem, and reading resumes after it. Empty files and folders produce no rows.
    """
    register_package_by_value()
    arrow_schema = to_arrow_schema(schema_of(_RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in (
            path for batch in batches for path in batch["path"].to_pylist()
        ):
            fs, fs_path = resolve_filesystem(archive)
            records, batch_bytes = [], 0
            with io.BufferedReader(fs.open_input_file(fs_path), _BUFFER_SIZE) as stream:
                for record in read_records(stream, payloads):
                    records.append(record | {"archive": archive})
                    batch_bytes += record["length"] + len(record.get("payload") or b"")
                    if batch_bytes >= LOT_SIZE:
                        yield pa.RecordBatch.from_pylist(records, arrow_schema)
                        records, batch_bytes = [], 0
            yield pa.RecordBatch.from_pylist(records, arrow_schema)

    # Selecting only the path lets Spark assign archives to tasks by file size without opening them.
    read_options = {"pathGlobFilter": "*.warc.gz", "recursiveFileLookup": True}
    archives_df = spark.read.load(
        escape_glob(str(folder)), "binaryFile", **read_options
    ).select("path")
    headers = F.col("headers")
    header_columns = {name: headers[header] for name, header in _HEADER_COLUMNS.items()}
    page_id = headers[PAGE_HEADER.lower()].try_cast("bigint")
    return archives_df.mapInArrow(read_partition, _RECORD_SCHEMA).withColumns(
        {"page_id": page_id} | header_columns
    )


def resolve_revisit_records(records_df: DataFrame) -> DataFrame:
    """Fill in each revisit's payload, size and digest from its original record, and add ``original_page_id``.

    If the original is missing, corrupt or has a different digest, the revisit gets nulls and a ``problem``. If several
    originals share an ID, an arbitrary one is used. Every input row is returned exactly once. The input is scanned
    several times, so materialize it first.
    """
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    declared_digest = F.col("headers")["warc-payload-digest"]
    payload_columns = ("payload", "payload_bytes", "payload_digest")
    revisits_df = records_df.where(is_revisit)
    valid_df = records_df.where(~is_revisit & F.isnull("problem")).select(
        F.col("record_id").alias("refers_to"),
        F.struct(*payload_columns, "page_id", declared_digest.alias("claimed")).alias(
            "_own"
        ),
    )
    referenced_df = salted_lookup(
        valid_df,
        revisits_df.select("refers_to").distinct(),
        ["refers_to"],
        how="left_semi",
    )
    originals = write_with_metrics(
        referenced_df.groupBy("refers_to").agg(F.first("_own").alias("_original"))
    )

    original = F.when(
        F.ifnull(declared_digest == F.col("_original.claimed"), F.lit(True)),
        F.col("_original"),
    )
    problem = F.ifnull("problem", F.when(original.isNull(), "no sound original"))
    updates = {name: original[name] for name in payload_columns} | {
        "original_page_id": original["page_id"]
    }
    resolved_df = salted_lookup(
        revisits_df, originals.rows, ["refers_to"], ["archive", "offset"]
    )
    non_revisits_df = records_df.where(~is_revisit).withColumn(
        "original_page_id", F.lit(None).cast("bigint")
    )
    return non_revisits_df.unionByName(
        resolved_df.withColumns(updates | {"problem": problem}).drop("_original")
    )


def _build_gzip_member(row: dict, warc_date: str) -> bytes:
    page = row["page"]
    original = row["original"]
    payload = row["payload"]
    digest = compute_labelled_digest(payload)

    def build_target_uri(page_ref: dict) -> str:
        return (
            re.sub(
                r"[\x00-\x20\x7f]",
                lambda match: f"%{ord(match[0]):02X}",
                page_ref["url"],
            )
            or "about:blank"
        )

    def build_record_id(page_ref: dict) -> str:
        return f"<urn:uuid:{uuid5(NAMESPACE_URL, ' '.join([str(page_ref['id']), digest, page_ref['url']]))}>"

    http_headers = _HTTP_HEADER_TEMPLATE % len(payload)
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": build_record_id(page),
        "WARC-Date": warc_date,
        "WARC-Target-URI": build_target_uri(page),
        "WARC-Payload-Digest": digest,
        PAGE_HEADER: page["id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original in (None, page):
        return serialize_record(headers, http_headers + payload)
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": build_record_id(original),
        "WARC-Refers-To-Target-URI": build_target_uri(original),
        "WARC-Refers-To-Date": warc_date,
    }
    return serialize_record(headers | revisit_headers, http_headers)


def _store(archive: str, members: Iterator[bytes]) -> int:
    """Write an archive to a temporary path unique to this attempt, rename it, and return the record count."""
    fs, fs_path = resolve_filesystem(archive)
    temp_path = f"{fs_path}.{uuid4().hex}.open"
    record_count = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_SIZE
    ) as stream:
        for member in members:
            stream.write(member)
            record_count += 1
    fs.move(temp_path, fs_path)
    return record_count
