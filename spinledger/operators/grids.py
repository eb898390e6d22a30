"""Extract tabular data from exports that include title rows, footers and unused columns.

A grid is a DataFrame with a file identifier column, ``row_no`` and a ``cells`` array. All files are
cleaned together. Each file's metadata is aggregated into one row and joined back, so no task ever
needs all rows of a file.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spinledger.functions.text import column_names, has_text, strip
from spinledger.operators.lookups import lookup_by_range
from spinledger.operators.running import get_row_block
from spinledger.runtime.session import task_count

# Minimum number of non-blank cells in both the header row and the row after it.
MIN_FILLED_CELLS = 4

_ROWS_PER_SLICE = 512


def repartition_by_slice(
    df: DataFrame, file_col: str, *metadata_cols: str
) -> DataFrame:
    """Repartition by file and row range, so that a single large file is spread across the cluster.

    The cleaning steps read the result several times. They reuse this shuffle only if none can push a filter
    below it or prune a column from it, so the file's ``metadata_cols`` are included in the partitioning key.
    """
    valid_df = df.where(F.isnotnull(file_col) & F.isnotnull("row_no"))
    slice_id = F.expr(f"row_no div {_ROWS_PER_SLICE}")
    return valid_df.repartition(
        task_count(df.sparkSession), file_col, *metadata_cols, slice_id
    )


def detect_header_rows(
    grid_df: DataFrame, file_col: str, min_filled: int = MIN_FILLED_CELLS
) -> DataFrame:
    """Return each file's header row number (``header_no``) and last row number (``last_no``).

    The header is the first of two consecutive rows with at least ``min_filled`` non-blank cells each,
    falling back to the file's first row.
    """
    is_filled = F.size(F.filter("cells", has_text)) >= min_filled
    flagged_df = grid_df.select(
        file_col,
        get_row_block("row_no").alias("block"),
        "row_no",
        is_filled.alias("filled"),
    )
    blocks_df = (
        flagged_df.withColumn(
            "next_filled",
            F.lead("filled").over(
                Window.partitionBy(file_col, "block").orderBy("row_no")
            ),
        )
        .groupBy(file_col, "block")
        .agg(
            F.expr("min(row_no) FILTER (WHERE filled AND next_filled) AS pair_no"),
            F.expr("min(row_no) AS first_no"),
            F.expr("max(row_no) AS last_no"),
            F.expr("min_by(filled, row_no) AS opens_filled"),
            F.expr("max_by(filled, row_no) AS closes_filled"),
        )
    )
    pair_spans_blocks = F.col("closes_filled") & F.lead("opens_filled").over(
        Window.partitionBy(file_col).orderBy("block")
    )
    return (
        blocks_df.withColumn(
            "pair_no",
            F.coalesce("pair_no", F.when(pair_spans_blocks, F.col("last_no"))),
        )
        .groupBy(file_col)
        .agg(
            F.expr("coalesce(min(pair_no), min(first_no)) AS header_no"),
            F.expr("max(last_no) AS last_no"),
        )
    )


def extract_header_names(
    grid_df: DataFrame, file_col: str, min_filled: int = MIN_FILLED_CELLS
) -> DataFrame:
    """Return each file's non-null header cells as ``position`` (1-based), ``header`` and ``column_name``."""
    headers_df = grid_df.join(
        detect_header_rows(grid_df, file_col, min_filled).withColumnRenamed(
            "header_no", "row_no"
        ),
        [file_col, "row_no"],
    )
    indexed_cells_expr = "transform(cells, (cell, index) -> named_struct('position', index + 1, 'header', cell))"
    return (
        headers_df.select(
            file_col,
            F.expr(
                f"filter({indexed_cells_expr}, cell -> cell.header IS NOT NULL) AS cells"
            ),
        )
        .select(
            file_col,
            "cells.position",
            "cells.header",
            column_names(F.col("cells.header")).alias("column_name"),
        )
        .select(file_col, F.inline(F.arrays_zip("position", "header", "column_name")))
    )


def extract_table_records(
    grid_df: DataFrame,
    file_col: str,
    min_filled: int = MIN_FILLED_CELLS,
    cut_footer: bool = True,
    drop_ghost_columns: bool = True,
) -> DataFrame:
    """Return each file's data rows, replacing ``cells`` with ``record``, a map of column name to non-null value.

    Data starts after the header; ``min_filled=0`` treats the first row as the header. The footer starts at the
    first all-null row. ``drop_ghost_columns`` drops columns whose header starts with "unnamed", and columns that
    are empty in all data rows unless another column with the same header has data. Columns without a header are
    always dropped.
    """
    layouts_df = _infer_layouts(
        grid_df, file_col, min_filled, cut_footer, drop_ghost_columns
    )
    cell_map_expr = (
        "map_from_arrays(names, transform(places, place -> get(cells, place)))"
    )
    record_expr = f"map_filter({cell_map_expr}, (_, cell) -> cell IS NOT NULL)"
    # Dropping rows with explode instead of a filter builds each record once and keeps the grid from being broadcast.
    return (
        lookup_by_range(
            grid_df, layouts_df, [file_col], "row_no", "first_no", "last_no"
        )
        .withColumn(
            "record",
            F.expr(
                f"explode(filter(array({record_expr}), record -> size(record) > 0))"
            ),
        )
        .drop("cells", "first_no", "last_no", "names", "places")
    )


def _infer_layouts(
    grid_df: DataFrame,
    file_col: str,
    min_filled: int,
    cut_footer: bool,
    drop_ghost_columns: bool,
) -> DataFrame:
    """Return one row per file with its first and last data row numbers and its column indices and names."""
    body_df = lookup_by_range(
        grid_df,
        detect_header_rows(grid_df, file_col, min_filled),
        [file_col],
        "row_no",
        "header_no",
        "last_no",
    )
    group_cols = [file_col, "header_no", "last_no"]
    # An all-null row explodes to a null index, so the first occurrence of that index marks the footer.
    exploded_cells = F.posexplode_outer(
        F.expr("if(exists(cells, cell -> cell IS NOT NULL), cells, null)")
    )
    column_stats_df = (
        body_df.where("header_no IS NOT NULL")
        .select(*group_cols, "row_no", exploded_cells.alias("place", "cell"))
        .where("place IS NULL OR cell IS NOT NULL")
        .groupBy(
            *group_cols, "place", F.expr("if(row_no = header_no, cell, null) AS header")
        )
        .agg(F.expr("min(row_no) FILTER (WHERE row_no > header_no) AS first_use"))
    )
    footer_row_no = F.min(
        F.when(F.isnull("place") & F.lit(cut_footer), F.col("first_use"))
    )
    files_df = column_stats_df.groupBy(*group_cols).agg(
        F.ifnull(footer_row_no, F.lit(2**62)).alias("footer_no"),
        F.expr(
            "sort_array(collect_list(struct(place, header)) FILTER (WHERE header IS NOT NULL)) AS kept"
        ),
        F.expr(
            "collect_list(struct(place, first_use)) FILTER (WHERE header IS NULL) AS uses"
        ),
    )
    if drop_ghost_columns:
        has_data_expr = (
            "exists(uses, use -> use.place = col.place AND use.first_use < footer_no)"
        )
        files_df = files_df.withColumn(
            "used", F.expr(f"filter(kept, col -> {has_data_expr}).header")
        )
        files_df = files_df.withColumn(
            "kept",
            F.filter("kept", lambda column: _is_named_and_used(column["header"])),
        )
    names = column_names(F.col("kept.header")).alias("names")
    row_bounds = [
        F.expr("header_no + 1L AS first_no"),
        F.expr("least(footer_no - 1, last_no) AS last_no"),
    ]
    return files_df.select(
        file_col, *row_bounds, F.col("kept.place").alias("places"), names
    )


def _is_named_and_used(header: Column) -> Column:
    return F.array_contains("used", header) & ~F.lower(strip(header)).startswith(
        "unnamed"
    )
