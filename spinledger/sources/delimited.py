"""Parse CSV files of unknown layout into numbered rows of cells.

Spark's CSV reader requires the same delimiter and header for all files and does not preserve row order. These
exports vary by file and have a preamble before the header, so they are parsed with column expressions instead.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spinledger.operators.grids import repartition_by_slice
from spinledger.runtime.scratch import materialize

# Candidate delimiters in order of preference. The first is also the fallback.
DELIMITERS = (";", ",", "\t", "|")
SAMPLE_LINES = 5
BYTE_ORDER_MARK = "\ufeff"

# RFC 4180, with D as the delimiter placeholder. A quote opens a cell only at its start; elsewhere it is literal.
_QUOTED_CONTENT_PATTERN = '(?:[^"]++|"")*+'
_QUOTED_CELL_PATTERN = f'"{_QUOTED_CONTENT_PATTERN}"'
_RECORD_PATTERN = rf'(?:[^"\r\n]++|(?<![^D\n]){_QUOTED_CELL_PATTERN}|"|\r(?!\n))++'
_CELL_PATTERN = rf"\G((?:{_QUOTED_CELL_PATTERN})?+[^D]*+)[D]"
_CLOSED_OR_LITERAL_QUOTE_PATTERN = rf'(?<![^D\n]){_QUOTED_CELL_PATTERN}|(?<=[^D\n])"'
_BALANCED_QUOTES_PATTERN = rf'^(?:[^"]++|{_CLOSED_OR_LITERAL_QUOTE_PATTERN})*+\z'
_FIRST_RECORD_PATTERN = rf'^(?:[^"\n]++|{_CLOSED_OR_LITERAL_QUOTE_PATTERN})*+\n'


def with_delimiter(files_df: DataFrame, sample_lines: int = SAMPLE_LINES) -> DataFrame:
    """Add each file's detected ``delimiter`` and a ``fallback`` flag that is true if none was detected.

    Selects the candidate whose count outside quotes is consistent across the most of the first ``sample_lines`` lines.
    """
    sample_col = "head" if "head" in files_df.columns else "content"
    lines = F.split(F.substring_index(sample_col, "\n", sample_lines), "\n")
    unquoted_lines = F.transform(
        lines, lambda line: F.regexp_replace(line, r'"[^"]*+"?', "")
    )

    def score_delimiter(candidate: Column, preference_index: Column) -> Column:
        counts = F.transform(
            "_lines", lambda line: F.length(line) - F.length(F.replace(line, candidate))
        )

        def score_count(count: Column) -> Column:
            num_matching_lines = F.size(F.filter(counts, lambda other: other == count))
            return F.struct(
                num_matching_lines,
                count,
                -preference_index,
                candidate.alias("delimiter"),
            )

        return F.array_max(
            F.transform(F.array_distinct(F.array_remove(counts, 0)), score_count)
        )

    detected_delimiter = F.array_max(
        F.transform(F.lit(list(DELIMITERS)), score_delimiter)
    )["delimiter"]
    return (
        files_df.withColumn("_lines", unquoted_lines)
        .withColumn("_found", detected_delimiter)
        .withColumns(
            {
                "delimiter": F.ifnull("_found", F.lit(DELIMITERS[0])),
                "fallback": F.isnull("_found"),
            }
        )
        .drop("_lines", "_found")
    )


def parse_csv_grid(files_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse files with a ``delimiter`` column into one row per record: ``file_id``, ``row_no``, ``text``, ``cells``.

    Empty lines are skipped and not numbered. Only record splitting runs in the task that reads the content;
    records are then repartitioned by slice, so even a single large file is parsed across the whole cluster.
    The output is the same for whole files and for chunks of lines, regardless of chunk boundaries.
    """
    delimiter = F.col("delimiter")
    if "chunk" in files_df.columns:
        parts_df = _align_chunks_to_records(
            files_df, ["file_id", *passthrough_cols, "delimiter"]
        )
    else:
        content = F.regexp_replace("content", f"^{BYTE_ORDER_MARK}", "")
        parts_df = files_df.withColumns({"content": content, "rows_before": F.lit(0)})
    quoted_cells = F.regexp_extract_all(
        F.concat("text", delimiter), _substitute_delimiter(_CELL_PATTERN)
    )
    cells = F.when(
        F.col("text").contains('"'), F.transform(quoted_cells, _unquote_cell)
    ).otherwise(F.split("text", F.concat(F.lit("\\"), delimiter)))
    records = F.regexp_extract_all("content", _substitute_delimiter(_RECORD_PATTERN), 0)
    records_df = parts_df.select(
        "*", F.posexplode(records).alias("index", "text")
    ).selectExpr(
        "file_id",
        *passthrough_cols,
        "delimiter",
        "rows_before + index + 1 AS row_no",
        "text",
    )
    return repartition_by_slice(records_df, "file_id", *passthrough_cols).select(
        "file_id", *passthrough_cols, "row_no", "text", cells.alias("cells")
    )


def concat_in_order(text: Column, order_col: str) -> Column:
    """Return an aggregate expression that concatenates ``text`` values sorted by ``order_col``."""
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(order_col, text.alias("text"))))["text"],
        "",
    )


def _align_chunks_to_records(chunks_df: DataFrame, group_cols: list[str]) -> DataFrame:
    """Shift chunk boundaries to the next record boundary, and add each resulting part's row offset (``rows_before``).

    Only the tail of a record that started in an earlier chunk is moved, so no part exceeds one chunk plus one record.
    """
    content = F.col("content")
    fragments = F.array(
        F.struct(
            F.col("open_part").alias("part"), F.left(content, "lead_in").alias("piece")
        ),
        F.struct(
            F.col("chunk").alias("part"),
            F.substr(content, F.col("lead_in") + 1).alias("piece"),
        ),
    )
    parts_df = materialize(
        chunks_df.join(_find_record_continuations(chunks_df), ["file_id", "chunk"])
        .select(*group_cols, "chunk", F.inline(fragments))
        .groupBy(*group_cols, "part")
        .agg(concat_in_order(F.col("piece"), "chunk").alias("content"))
        .withColumn(
            "rows", F.regexp_count("content", _substitute_delimiter(_RECORD_PATTERN))
        )
    )
    row_offset = F.sum("rows").over(
        Window.partitionBy("file_id").orderBy("part")
    ) - F.col("rows")
    offsets_df = parts_df.select(
        "file_id", "part", row_offset.cast("int").alias("rows_before")
    )
    return parts_df.join(offsets_df, ["file_id", "part"])


def _find_record_continuations(chunks_df: DataFrame) -> DataFrame:
    """For each chunk, return how many leading characters continue an earlier record, and that record's first chunk.

    A chunk starts either outside or inside a quoted cell. Scanning both cases shows whether it sets, preserves or
    toggles the quote state. These state transitions are then composed in file order, using one small row per chunk.
    """
    content = F.col("content")
    quote_prefixed_content = F.concat(F.lit('"'), "content")
    first_record_length = (
        F.length(
            F.regexp_substr(
                quote_prefixed_content, _substitute_delimiter(_FIRST_RECORD_PATTERN)
            )
        )
        - 1
    )
    transitions_df = chunks_df.select(
        "file_id",
        "chunk",
        (
            ~F.regexp_like(content, _substitute_delimiter(_BALANCED_QUOTES_PATTERN))
        ).alias("opens"),
        (
            ~F.regexp_like(
                quote_prefixed_content, _substitute_delimiter(_BALANCED_QUOTES_PATTERN)
            )
        ).alias("stays_open"),
        quote_prefixed_content.rlike(f"^{_QUOTED_CELL_PATTERN}").alias("closes"),
        first_record_length.alias("first_record"),
        F.length(content).alias("length"),
    )
    file_window = Window.partitionBy("file_id")
    cumulative_window = file_window.orderBy("chunk").rowsBetween(
        Window.unboundedPreceding, 0
    )
    preceding_window = file_window.orderBy("chunk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    toggle_count = F.expr("count_if(opens AND NOT stays_open)")
    # For a chunk that sets the state: that state minus the toggles so far. The parity of the latest such
    # value plus all preceding toggles gives the current state.
    base_state = F.when(
        F.col("opens") == F.col("stays_open"),
        F.col("opens").cast("int") - toggle_count.over(cumulative_window),
    )
    has_open_quote = (
        F.ifnull(F.last("setting", True).over(preceding_window), F.lit(0))
        + toggle_count.over(preceding_window)
    ) % 2 == 1
    # A quote that is never closed in the rest of the file is treated as a literal.
    starts_in_quotes = has_open_quote & (
        F.col("chunk")
        <= F.max(F.when(F.col("closes"), F.col("chunk")).otherwise(0)).over(file_window)
    )
    record_start_chunk = F.expr(
        "if(NOT inside OR first_record IS NOT NULL, chunk, null)"
    )
    return (
        transitions_df.withColumn("setting", base_state)
        .withColumn("inside", starts_in_quotes)
        .select(
            "file_id",
            "chunk",
            F.expr("if(inside, ifnull(first_record, length), 0) AS lead_in"),
            F.ifnull(F.max(record_start_chunk).over(preceding_window), "chunk").alias(
                "open_part"
            ),
        )
    )


def _substitute_delimiter(pattern: str) -> Column:
    return F.replace(F.lit(pattern), F.lit("D"), "delimiter")


def _unquote_cell(cell: Column) -> Column:
    unquoted = F.regexp_replace(cell, f'^"({_QUOTED_CONTENT_PATTERN})"', "$1")
    return F.when(
        cell.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"'))
    ).otherwise(cell)
