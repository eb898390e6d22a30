"""Process a stream in micro-batches with ``foreachBatch``."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from spinledger.runtime.scratch import scratch_scope


def start_foreach_batch(
    stream_df: DataFrame,
    folder: str,
    batch_fn: Callable[[DataFrame, str], object],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``batch_fn`` with each micro-batch and a tag that is stable across replays.

    If ``every`` is a trigger interval such as ``"1 minute"``, the query keeps running. Otherwise it processes
    all available data and stops.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            batch_fn(batch_df, f"batch{batch_id}")

    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{folder}/progress"
    )
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.foreachBatch(process_batch).trigger(**trigger).start()
