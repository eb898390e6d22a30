"""Checks for primary key and not-null constraints, which Parquet does not enforce."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def violations(
    df: DataFrame, key: str | None = None, required_cols: Sequence[str] = ()
) -> DataFrame:
    """Find duplicate or null values in ``key`` and null values in ``required_cols``.

    Returns ``column_name``, ``kind``, ``key_value`` and ``row_count``: one row of kind ``duplicate`` per
    duplicated key, and one row of kind ``null`` per column containing nulls.
    """
    violation_dfs = []
    if key:
        violation_dfs.append(
            df.groupBy(F.col(key).alias("key_value"))
            .agg(F.count("*").alias("row_count"))
            .where("key_value IS NULL OR row_count > 1")
            .select(
                F.lit(key).alias("column_name"),
                F.expr("if(key_value IS NULL, 'null', 'duplicate') AS kind"),
                F.col("key_value").cast("string"),
                "row_count",
            )
        )
    if required_cols:
        null_col_names = F.array(
            *[F.when(F.isnull(name), name) for name in required_cols]
        )
        violation_dfs.append(
            # Spark pushes this filter below the joins of a derived table, so valid rows skip them.
            df.where(reduce(or_, map(F.isnull, required_cols)))
            .select(F.explode(null_col_names).alias("column_name"))
            .where("column_name IS NOT NULL")
            .groupBy("column_name")
            .count()
            .selectExpr(
                "column_name",
                "'null' AS kind",
                "cast(null as string) AS key_value",
                "count AS row_count",
            )
        )
    return reduce(DataFrame.unionByName, violation_dfs)
