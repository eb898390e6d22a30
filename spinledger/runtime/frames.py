"""Helpers for creating and combining DataFrames."""

from collections.abc import Iterable, Sequence
from functools import cache, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_EXAMPLES = 20


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], ddl: str
) -> DataFrame:
    """Create a small DataFrame, such as a job summary, with its rows embedded in the query plan."""
    schema = schema_of(ddl)
    if not rows:
        return create_empty_df(spark, schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_empty_df(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    null_struct = F.lit(None).cast(
        schema_of(schema) if isinstance(schema, str) else schema
    )
    return (
        spark.range(0).where("false").select(null_struct.alias("row")).select("row.*")
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def format_examples(findings_df: DataFrame) -> str:
    """Format up to ``MAX_EXAMPLES`` rows of a stored report as a single line for an error message."""
    rows = [str(tuple(row)) for row in findings_df.take(MAX_EXAMPLES + 1)]
    return ", ".join(rows[:MAX_EXAMPLES]) + (
        " and more" if len(rows) > MAX_EXAMPLES else ""
    )


@cache
def schema_of(ddl: str) -> StructType:
    """Parse a DDL schema such as ``id bigint, name string``. The result is cached and must not be mutated."""
    return StructType.fromDDL(ddl)
