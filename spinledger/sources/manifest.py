"""List and read files on the executors.

The listing is materialized, so a job sees the same set of files on every read, and neither file names nor contents
pass through the driver. Spark's built-in file sources would skip empty files and names like ``_x.csv``.
"""

import io
from codecs import BOM_UTF8
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import batched, islice

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spinledger.runtime.folders import Folder
from spinledger.runtime.frames import create_literal_df
from spinledger.runtime.scratch import materialize
from spinledger.runtime.session import register_package_by_value, task_count
from spinledger.runtime.task_files import resolve_filesystem
from spinledger.sources.delimited import SAMPLE_LINES
from spinledger.sources.landing import decode_text

# Maximum bytes per text chunk, excluding any extra needed to complete its last line.
CHUNK_BYTES = 1 << 20

_BATCH_BYTES = 8 << 20
_MAX_NAMES_PER_BATCH = 10_000
_LISTING_SCHEMA = "file_id string, folder string, file_name string, file_size bigint"


@dataclass(frozen=True)
class Manifest:
    """A file listing. Each file's path is its ``file_id``, so files are ingested in path order."""

    listing: DataFrame
    """One row per file, with ``file_id``, ``folder``, ``file_name`` and ``file_size``."""

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        root: str,
        folders: Mapping[str, str],
        subfolders: bool = False,
    ) -> "Manifest":
        """List ``folders``, a mapping of path to label, with one task per folder. Raises if a folder is missing.

        Paths are absolute or relative to ``root``. With ``subfolders``, nested folders get labels like ``bank2/old``.
        """
        register_package_by_value()
        labels_by_path = {
            Folder(spark, root).resolve(path).require().qualified(): label
            for path, label in folders.items()
        }

        def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for folder in (row for batch in batches for row in batch.to_pylist()):
                for rows in batched(
                    _iter_file_entries(folder["path"], folder["label"], subfolders),
                    _MAX_NAMES_PER_BATCH,
                ):
                    yield pa.record_batch(
                        list(zip(*rows, strict=True)), _LISTING_SCHEMA.split()[::2]
                    )

        folders_df = create_literal_df(
            spark, list(labels_by_path.items()), "path string, label string"
        )
        return cls(materialize(folders_df.mapInArrow(list_files, _LISTING_SCHEMA)))

    def where(self, condition: Column) -> "Manifest":
        """Filter the manifest by a condition on its listing columns."""
        return Manifest(self.listing.where(condition))

    def with_unique_names(self) -> "Manifest":
        """Disambiguate duplicate file names by using the full path for all but the first occurrence."""
        is_first = (
            F.row_number().over(Window.partitionBy("file_name").orderBy("file_id")) == 1
        )
        unique_name = F.when(is_first, F.col("file_name")).otherwise(F.col("file_id"))
        return Manifest(self.listing.withColumn("file_name", unique_name))

    def whole_files(self, encoding: str = "UTF-8") -> DataFrame:
        """Read each file into one row, with bytes as ``data`` and text as ``content``, for non-splittable formats.

        Both are null for an empty file. Files excluded by a file name filter are never opened.
        """
        spark = self.listing.sparkSession
        max_file_bytes = int(spark.conf.get("spark.sql.sources.binaryFile.maxLength"))

        def read_files(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                contents, buffered_bytes = [], 0
                for file in batch.to_pylist():
                    if file["file_size"] > max_file_bytes:
                        raise OSError(
                            f"{file['file_id']} is too large to be read whole"
                        )
                    with _open_file(file) as stream:
                        contents.append(stream.read() or None)
                    if (
                        buffered_bytes := buffered_bytes + file["file_size"]
                    ) >= _BATCH_BYTES:
                        yield pa.array(contents, pa.binary())
                        contents, buffered_bytes = [], 0
                if contents:
                    yield pa.array(contents, pa.binary())

        data = F.arrow_udf(read_files, "binary")(F.struct("file_id", "file_size"))
        files_df = self.listing.repartition(task_count(spark), "file_id").withColumn(
            "data", data
        )
        return files_df.withColumn("content", decode_text(F.col("data"), encoding))

    def text_chunks(self, encoding: str = "UTF-8") -> DataFrame:
        """Read files of any size as line-aligned chunks, the format that ``parse_csv_grid`` expects.

        Each file yields one row per ``chunk``, numbered from 1; an empty file yields one row with null content. Rows
        hold the chunk's lines as ``content`` and the file's first lines as ``head``. Tasks read their own byte ranges.
        """
        spark = self.listing.sparkSession
        chunk_size = min(
            CHUNK_BYTES,
            spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes(),
        )
        metadata_cols = ["file_id", "folder", "file_name", "chunk"]

        def read_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), _BATCH_BYTES // CHUNK_BYTES):
                    splits = batch.slice(start, _BATCH_BYTES // CHUNK_BYTES)
                    text_columns = zip(
                        *(
                            _read_chunk_lines(split, chunk_size)
                            for split in splits.to_pylist()
                        ),
                        strict=True,
                    )
                    text_arrays = [
                        pa.array(column, pa.binary()) for column in text_columns
                    ]
                    yield pa.record_batch(
                        [*splits.select(metadata_cols).columns, *text_arrays],
                        [*metadata_cols, "content", "head"],
                    )

        chunk_numbers = F.expr(
            f"explode(sequence(1, int(greatest(file_size - 1, 0) div {chunk_size}) + 1))"
        )
        splits_df = self.listing.withColumn("chunk", chunk_numbers).repartition(
            task_count(spark), "file_id", "chunk"
        )
        schema = "file_id string, folder string, file_name string, chunk int, content binary, head binary"
        chunks_df = splits_df.mapInArrow(read_chunks, schema).where(
            "content IS NOT NULL OR chunk = 1"
        )
        return materialize(
            chunks_df.withColumns(
                {
                    name: decode_text(F.col(name), encoding)
                    for name in ("content", "head")
                }
            )
        )


def list_folders(spark: SparkSession, root: str, *folders: str) -> Manifest:
    """List the files directly inside ``folders``, labelled by folder base name. Raises if a folder is missing."""
    return Manifest.of(
        spark,
        root,
        {folder: str(folder).rstrip("/").rpartition("/")[2] for folder in folders},
    )


def read_folders(
    spark: SparkSession, root: str, *folders: str, encoding: str = "UTF-8"
) -> DataFrame:
    """Read the files directly inside ``folders``, one row per file."""
    return list_folders(spark, root, *folders).whole_files(encoding)


def _iter_file_entries(folder: str, label: str, subfolders: bool) -> Iterator[tuple]:
    filesystem, path = resolve_filesystem(folder)
    for entry in filesystem.get_file_info(FileSelector(path, recursive=subfolders)):
        if entry.is_file:
            relative_path = entry.path.removeprefix(path)
            yield folder + relative_path, label + relative_path.rpartition("/")[
                0
            ], entry.base_name, entry.size


def _open_file(file: dict) -> io.BufferedReader:
    filesystem, path = resolve_filesystem(file["file_id"])
    stream = filesystem.open_input_file(path)
    if stream.size() != file["file_size"]:
        raise OSError(f"{file['file_id']} has changed since it was listed")
    return io.BufferedReader(stream)


def _read_chunk_lines(
    split: dict, chunk_size: int
) -> tuple[bytes | None, bytes | None]:
    """Return the lines that start within the chunk's byte range, along with the first lines of the file."""
    end_offset = split["chunk"] * chunk_size
    with _open_file(split) as stream:
        if end_offset > chunk_size:
            stream.seek(end_offset - chunk_size - 1)
            stream.readline(chunk_size + 1)
        lines = stream.read(end_offset - stream.tell())
        if not lines:
            return None, None
        if not lines.endswith(b"\n"):
            lines += stream.readline()
        stream.seek(0)
        head = b"".join(islice(stream, SAMPLE_LINES))
    return (
        lines if end_offset > chunk_size else lines.removeprefix(BOM_UTF8)
    ), head.removeprefix(BOM_UTF8)
