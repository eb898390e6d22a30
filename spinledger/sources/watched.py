"""Stream files as they arrive in a folder, in line-aligned chunks like those of a ``Manifest``."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spinledger.operators.running import get_row_block
from spinledger.runtime.folders import Folder, escape_glob
from spinledger.runtime.scratch import materialize
from spinledger.sources.delimited import SAMPLE_LINES, concat_in_order
from spinledger.sources.landing import decode_text

_FILE_COLUMNS = ("file_id", "folder", "file_name")


def watch_folder(
    spark: SparkSession,
    root: str,
    folder: str,
    files_per_batch: int | None = None,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Return a streaming DataFrame of the lines in a folder's files, as input for ``group_lines_into_chunks``.

    Each file is read once, in a single micro-batch. A file is ignored while its name starts with a dot or underscore.
    """
    # By default Spark ignores files over a week older than the newest one, which could skip copied files.
    reader = (
        spark.readStream.format("text")
        .option("lineSep", "\n")
        .option("maxFileAge", "36500d")
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    location = Folder(spark, root).resolve(folder).require()
    # Without recursiveFileLookup, a subfolder named like a partition would make Spark skip all other files.
    lines = reader.option("recursiveFileLookup", True).load(escape_glob(location.path))
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    file_name = F.substring_index(path, "/", -1)
    return lines.where(
        path.endswith(F.concat(F.lit(f"{location.absolute()}/"), file_name))
    ).select(
        F.concat(F.lit(f"{location.qualified()}/"), file_name).alias("file_id"),
        F.lit(location.path.rpartition("/")[2]).alias("folder"),
        file_name.alias("file_name"),
        "_metadata.file_block_start",
        decode_text(F.col("value").cast("binary"), encoding).alias("line"),
    )


def group_lines_into_chunks(lines: DataFrame) -> DataFrame:
    """Concatenate consecutive lines into one row per ``chunk``, numbered from 1 within each file.

    ``content`` holds the chunk's lines and ``head`` holds the first lines of the file. An empty file produces a
    single row with no content.
    """
    chunks = materialize(
        lines.withColumn("place", F.monotonically_increasing_id())
        .groupBy(
            *_FILE_COLUMNS,
            F.struct("file_block_start", get_row_block("place").alias("block")).alias(
                "position"
            ),
        )
        .agg(concat_in_order(F.concat("line", F.lit("\n")), "place").alias("content"))
    )
    file_window = Window.partitionBy("file_id").orderBy("position")
    chunk_head = F.regexp_extract("content", rf"^(?:[^\n]*+\n){{0,{SAMPLE_LINES}}}", 0)
    combined_heads = F.concat_ws(
        "",
        *[
            F.lead("opening", offset).over(file_window)
            for offset in range(SAMPLE_LINES)
        ],
    )
    chunk_index = (
        chunks.select("file_id", "position", chunk_head.alias("opening"))
        .withColumns(
            {"chunk": F.row_number().over(file_window), "openings": combined_heads}
        )
        .select(
            "file_id",
            "position",
            "chunk",
            F.first("openings").over(file_window).alias("head"),
        )
    )
    return chunks.join(chunk_index, ["file_id", "position"]).drop("position")
