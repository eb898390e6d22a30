"""Generate surrogate keys without an unpartitioned window."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinledger.runtime.scratch import write_with_metrics

# monotonically_increasing_id stores a row's offset within its partition in this many low bits.
_ROW_OFFSET_BITS = 33


def number_rows(
    rows: DataFrame, output_col: str, *order: Column | str, data_type: str = "int"
) -> DataFrame:
    """Number distinct rows 1, 2, 3, ... by ``order``, ascending with nulls last.

    The rows are sorted globally and written with their offset within each partition. A row's number is
    derived from that offset plus the sizes of the preceding partitions. Only the counts are collected.
    """
    sorted_df = rows.orderBy(*[F.asc_nulls_last(column) for column in order])
    indexed = write_with_metrics(
        sorted_df.withColumn("_slot", F.monotonically_increasing_id()), range_of="_slot"
    )
    index = F.col("_slot")
    if indexed.count and indexed.ranges["_slot"][1] >= indexed.count:
        partition_id = F.shiftright(index, _ROW_OFFSET_BITS).cast("int")
        partition_sizes = dict(indexed.rows.groupBy(partition_id).count().collect())
        offsets = accumulate(
            (partition_sizes.get(i, 0) for i in range(max(partition_sizes))), initial=0
        )
        index = F.get(
            F.expr(f"array({', '.join(map(str, offsets))})"), partition_id
        ) + index % (1 << _ROW_OFFSET_BITS)
    return indexed.rows.select((index + 1).cast(data_type).alias(output_col), "*").drop(
        "_slot"
    )
