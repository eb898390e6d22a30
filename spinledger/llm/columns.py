"""Shared column expressions and helpers for adding columns without name collisions."""

import json
from codecs import BOM_UTF32_BE
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sanitize_utf8(text: Column | str) -> Column:
    """Replace invalid UTF-8 bytes with U+FFFD and nulls with the empty string."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark has no subexpression elimination in higher-order functions."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a single literal column from nested lists and dictionaries."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array. Doubling the stride takes O(n log n) work instead of O(n^2)."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    return let(
        values,
        lambda arr: F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(arr) + 1).cast("int")), arr, scan_step
        ),
    )


def slice_utf32(utf32_bytes: Column, start: Column, end: Column) -> Column:
    """Return code points ``[start, end)`` of UTF-32 text. The fixed-width encoding avoids scanning the text."""
    # The decoder strips one leading byte order mark, so prepend one to preserve a U+FEFF at the start of the slice.
    return F.decode(
        F.concat(
            F.lit(BOM_UTF32_BE),
            F.substring(utf32_bytes, 4 * start + 1, 4 * (end - start)),
        ),
        "UTF-32",
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, overwriting any columns with the same names."""
    temp_col = f"fields_{uuid4().hex}"
    # The generator blocks predicate pushdown, which would recompute the struct for each filter on its fields.
    df = df.withColumn(temp_col, F.explode(F.array(struct)))
    return df.withColumns(
        {name: F.col(temp_col)[name] for name in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def unpack_columns(
    df: DataFrame, struct_col: str, updates: dict[str, Column]
) -> DataFrame:
    """Restore the caller's columns from ``struct_col``, adding or overwriting those in ``updates``."""
    struct = F.col(struct_col)
    for name, value in updates.items():
        struct = struct.withField(f"`{name}`", value)
    return df.select(struct.alias(struct_col)).select(f"{struct_col}.*")
