"""Limit a multi-step operator's disk and memory usage to that of its largest step."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from spinledger.llm.batches import LOT_SIZE
from spinledger.runtime.scratch import (
    create_scratch_path,
    scratch_scope,
    write_with_metrics,
)

_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True,
    # Python workers process data in chunks anyway. Larger batches only grow the executor's off-heap buffers.
    "spark.sql.execution.arrow.maxBytesPerBatch": LOT_SIZE,
}


def leaving_only_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to run eagerly and materialize its result in shared scratch space.

    Each step reads the previous step's materialized output, so shuffle files are released as soon as a step finishes.
    Intermediate outputs are deleted once the result has been written.
    """

    @wraps(operator)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        spark = df.sparkSession
        path = create_scratch_path(spark, "result")
        with _override_spark_conf(spark), scratch_scope(spark):
            return write_with_metrics(operator(df, *args, **kwargs), path).rows

    return wrapper


@contextmanager
def _override_spark_conf(spark: SparkSession) -> Iterator[None]:
    with ExitStack() as stack:
        for key, value in _SPARK_CONF.items():
            stack.callback(spark.conf.set, key, spark.conf.get(key))
            spark.conf.set(key, value)
        yield
