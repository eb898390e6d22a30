"""Hash-bucketed shuffles for data with one record per word of a corpus.

As Spark rows, these records would be several times the size of the text. Instead, each chunk of texts serializes
its records into one binary value (a packet) per bucket, and each task processes its buckets one array at a time.

A chunk is split into at most ``FAN_OUT`` packets to avoid tiny packets. With more buckets than that, the shuffle
runs in multiple stages: packets are first routed to a bucket group, where they are merged and repartitioned.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from math import ceil, inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinledger.llm.batches import split_batches, flag_run_starts
from spinledger.llm.words import mix_hash64
from spinledger.runtime.session import register_package_by_value, task_count

# The bucket count scales with the corpus, so each bucket holds records for at most this many bytes of text.
BUCKET_TEXT_BYTES = 8 << 20
FAN_OUT = 4096

# Bytes of packets to buffer for a bucket group before repartitioning them.
_RELAY_BUFFER_BYTES = 16 << 20

_PACKET_SCHEMA = "bucket int, packet binary"

# A probe's tag packs 30 hash bits and two flags. Its bucket id implicitly encodes additional hash bits.
_PROBE_DTYPE = np.dtype([("tag", "<u4"), ("position", "<i4"), ("id", "<i8")])
_INDEXED, _KNOWN_HIT = np.uint32(1), np.uint32(2)

# Maps texts to four per-probe arrays: text index, position in the text, hash, and whether the probe is indexed.
ProbeFn = Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]


def estimate_bucket_count(texts: DataFrame) -> int:
    """Estimate the bucket count for the ``text`` column, as a multiple of the task count. Triggers a full scan."""
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_tasks = task_count(texts.sparkSession)
    return num_tasks * max(ceil(total_bytes / BUCKET_TEXT_BYTES / num_tasks), 1)


def shuffle_by_hash(
    texts: DataFrame,
    buckets: int,
    record_dtype: np.dtype,
    map_fn: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]],
    reduce_fn: Callable[[np.ndarray], pa.RecordBatch],
    output_schema: str,
) -> DataFrame:
    """Shuffle records so that those with the same hash land in the same bucket.

    ``map_fn`` converts a chunk of ``id`` and ``text`` rows into ``record_dtype`` records and a 64-bit hash per
    record. ``reduce_fn`` converts all records in a bucket into rows matching ``output_schema``.
    """
    register_package_by_value()
    num_tasks = task_count(texts.sparkSession)
    routed_dtype = np.dtype([("record", record_dtype), ("bucket", "<u4")])

    def pack_records(
        records: np.ndarray, bucket_ids: np.ndarray, group_size: int
    ) -> pa.RecordBatch:
        """Build one packet per group of ``group_size`` buckets. Records in multi-bucket groups include their bucket id."""
        if group_size == 1:
            return _packets(np.ascontiguousarray(records), bucket_ids)
        return _packets(
            np.rec.fromarrays([records, bucket_ids], routed_dtype),
            bucket_ids // group_size,
        )

    def map_partition(
        batches: Iterator[pa.RecordBatch], group_size: int
    ) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, "text"):
            records, hashes = map_fn(chunk)
            yield pack_records(
                records,
                ((hashes >> 32) * buckets >> 32).astype(np.min_scalar_type(buckets)),
                group_size,
            )

    def repack_partition(
        batches: Iterator[pa.RecordBatch], group_size: int
    ) -> Iterator[pa.RecordBatch]:
        return (
            pack_records(routed["record"], routed["bucket"], group_size)
            for routed in _unpack_packets(batches, routed_dtype, _RELAY_BUFFER_BYTES)
        )

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(reduce_fn, _unpack_packets(batches, record_dtype))

    group_sizes = [1]
    while group_sizes[0] * FAN_OUT < buckets:
        group_sizes.insert(0, group_sizes[0] * FAN_OUT)
    # Sort so that a retried task builds the same chunks and emits records consistent with its first attempt.
    packets = texts.sortWithinPartitions("id", "text").mapInArrow(
        partial(map_partition, group_size=group_sizes[0]), _PACKET_SCHEMA
    )
    for prev_group_size, group_size in pairwise(group_sizes):
        salt = F.spark_partition_id() % ceil(num_tasks * prev_group_size / buckets)
        grouped = (
            packets.withColumn("lane", salt)
            .repartition(num_tasks, "bucket", "lane")
            .sortWithinPartitions("bucket")
        )
        packets = grouped.mapInArrow(
            partial(repack_partition, group_size=group_size), _PACKET_SCHEMA
        )
    return (
        packets.repartitionById(num_tasks, "bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(reduce_partition, output_schema)
    )


def find_probe_hits(texts: DataFrame, buckets: int, probe_fn: ProbeFn) -> DataFrame:
    """Return the ``id`` and ``position`` of probes whose hash is duplicated and occurs in at least one indexed probe.

    The result may contain false positives, so callers must verify the hits. Hashes duplicated within a chunk are
    marked as hits on the map side. One representative probe goes to the hash's bucket and the rest are salted to
    avoid hot keys.
    """

    def build_probe_records(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        text_indices, positions, hashes, is_indexed = probe_fn(chunk["text"])
        records = np.empty(len(hashes), _PROBE_DTYPE)
        records["id"], records["position"] = (
            chunk["id"].to_numpy()[text_indices],
            positions,
        )
        records["tag"] = hashes.astype(np.uint32) << 2 | is_indexed
        duplicate_indices, is_group_start = _find_duplicates(hashes)
        any_indexed = np.logical_or.reduceat(
            is_indexed[duplicate_indices], np.flatnonzero(is_group_start)
        )
        records["tag"][duplicate_indices[is_group_start]] |= _KNOWN_HIT | any_indexed
        salted_indices = duplicate_indices[~is_group_start]
        records["tag"][salted_indices] = _KNOWN_HIT
        hashes[salted_indices] = salts(records[salted_indices])
        return records, hashes

    def select_hits(records: np.ndarray) -> pa.RecordBatch:
        tags = records["tag"]
        is_hit = tags & _KNOWN_HIT > 0
        duplicate_indices, is_group_start = _find_duplicates(tags >> 2)
        any_indexed = np.logical_or.reduceat(
            tags[duplicate_indices] & _INDEXED > 0, np.flatnonzero(is_group_start)
        )
        is_hit[duplicate_indices] |= any_indexed[np.cumsum(is_group_start) - 1]
        return pa.record_batch(
            {name: records[name][is_hit] for name in ("id", "position")}
        )

    return shuffle_by_hash(
        texts.select("id", "text"),
        buckets,
        _PROBE_DTYPE,
        build_probe_records,
        select_hits,
        "id bigint, position int",
    )


def salts(records: np.ndarray) -> np.ndarray:
    """Return evenly distributed hashes for records that need no co-location. Nearby records in a text stay together."""
    return mix_hash64(
        mix_hash64(records["id"]) + (records["position"] >> 10).astype(np.uint64)
    )


def _find_duplicates(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of all duplicated values, grouped by value, and a mask marking the start of each group."""
    order = np.argsort(values)
    is_run_start = flag_run_starts(values[order])
    duplicate_indices = np.sort(order[~(is_run_start & np.roll(is_run_start, -1))])
    grouped_indices = duplicate_indices[
        np.argsort(values[duplicate_indices], kind="stable")
    ]
    return grouped_indices, flag_run_starts(values[grouped_indices])


def _packets(records: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    """Serialize records into one row per bucket, transposing the bytes (byte stream split) to improve compression."""
    order = np.argsort(buckets, kind="stable")
    byte_matrix = (
        records.view(np.uint8).reshape(-1, records.itemsize).take(order, axis=0)
    )
    starts = np.flatnonzero(flag_run_starts(buckets[order]))
    packets = [
        byte_matrix[start:end].T.copy().tobytes()
        for start, end in pairwise([*starts, len(byte_matrix)])
    ]
    schema = pa.schema({"bucket": pa.int32(), "packet": pa.binary()})
    return pa.record_batch([buckets[order[starts]], packets], schema=schema)


def _unpack_packets(
    batches: Iterable[pa.RecordBatch], record_dtype: np.dtype, max_bytes: float = inf
) -> Iterator[np.ndarray]:
    """Deserialize packets sorted by bucket, yielding one record array per bucket or several of about ``max_bytes``."""
    rows = (
        row
        for batch in batches
        for row in zip(batch["bucket"].to_numpy(), batch["packet"], strict=True)
    )
    for _, bucket_rows in groupby(rows, lambda row: row[0]):
        records = bytearray()
        for _, packet in bucket_rows:
            if len(records) >= max_bytes:
                yield np.frombuffer(records, record_dtype)
                records = bytearray()
            records += (
                np.frombuffer(packet.as_buffer(), np.uint8)
                .reshape(record_dtype.itemsize, -1)
                .T.copy()
                .data
            )
        yield np.frombuffer(records, record_dtype)
