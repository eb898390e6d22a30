"""Spark data source for the point-of-sale API, with one partition per company and time window, or per request file.

register_service(spark, service)
pages = spark.read.format("pos_service").load(requests_path)
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spinledger.runtime.folders import Folder
from spinledger.runtime.frames import schema_of, union_by_name
from spinledger.runtime.scratch import WriteResult, materialize, write_with_metrics
from spinledger.runtime.session import set_active_session, register_package_by_value
from spinledger.runtime.task_files import resolve_filesystem
from spinledger.sources.pos_pages import REQUEST_KEYS
from spinledger.sources.pos_service import PosService, is_last_page

# The "more" column is true when the next page should be requested.
_RESPONSE_SCHEMA = "page_no int, http_status int, body string, more boolean"


def register_service(
    spark: SparkSession, service: PosService, name: str = "pos_service"
) -> None:
    """Register a service as the data source format ``name``. The load path is a Parquet directory of requests.

    The path must include its URI scheme. Each request is a row from ``plan_requests``. All of its pages are fetched,
    unless the ``first_page``, ``page_step`` and ``page_count`` columns select a subset. With the ``per_file`` option,
    each partition is a whole file of requests, sent in order, and only the file names pass through the driver.
    """
    register_package_by_value()
    set_active_session(spark)

    class PosSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return name

        def schema(self) -> str:
            return f"run_id bigint, entity string, window_no int, {_RESPONSE_SCHEMA}"

        def reader(self, schema: StructType) -> DataSourceReader:
            reader_cls = (
                _RequestFileReader
                if self.options.get("per_file", "false").lower() == "true"
                else _PageReader
            )
            return reader_cls(service, self.options["path"], to_arrow_schema(schema))

    spark.dataSource.register(PosSource)


def fetch_pages(requests: DataFrame, service: PosService) -> DataFrame:
    """Send the requests from the executors and return the responses in the recorded pages schema.

    Requests are range-partitioned across ``service.connections`` tasks, which fetch up to ``service.solo_pages`` pages
    per request. The few requests with more pages are then split across ``service.lanes`` tasks. Responses are
    materialized immediately, so the API is called again only if a task is retried.
    """
    spark = requests.sparkSession
    format_name = f"pos_service_{uuid4().hex}"
    register_service(spark, service, format_name)
    schema = StructType(
        [*requests.select(*REQUEST_KEYS).schema, *schema_of(_RESPONSE_SCHEMA)]
    ).toNullable()

    def fetch(df: DataFrame, *keys: str) -> WriteResult:
        partitioned = write_with_metrics(
            df.repartitionByRange(service.connections, *keys).sortWithinPartitions(
                *keys
            )
        )
        responses = spark.read.load(
            Folder(spark, partitioned.path).qualified(),
            format_name,
            schema,
            per_file=True,
        )
        return write_with_metrics(
            responses.coalesce(service.connections), range_of="page_no"
        )

    planned = materialize(requests)
    results = [
        fetch(
            planned.withColumn("page_count", F.lit(service.solo_pages)), *REQUEST_KEYS
        )
    ]
    last_sequential_page = service.solo_pages - 1
    if results[0].ranges["page_no"][1] == last_sequential_page:
        unfinished = results[0].rows.where(f"page_no = {last_sequential_page} AND more")
        start_pages = F.explode(
            F.lit(list(range(service.solo_pages, service.solo_pages + service.lanes)))
        )
        remaining = planned.join(unfinished, list(REQUEST_KEYS), "left_semi").drop(
            "page_count"
        )
        shards = remaining.withColumns(
            {"first_page": start_pages, "page_step": F.lit(service.lanes)}
        )
        # Adjacent rows share a connection, so sort by first_page to spread a request's shards across connections.
        results.append(fetch(shards, "first_page", *REQUEST_KEYS))
    return union_by_name(result.rows for result in results).drop("more")


@dataclass
class _PageReader(DataSourceReader):
    service: PosService
    requests: str
    layout: pa.Schema

    def partitions(self) -> list[InputPartition]:
        fs, folder = resolve_filesystem(self.requests)
        requests = pq.read_table(folder, filesystem=fs).to_pylist()
        # Adjacent partitions share a connection, so sort by first_page to spread a request's shards across connections.
        return [
            InputPartition(request)
            for request in sorted(requests, key=lambda req: req.get("first_page", 0))
        ]

    def read(self, partition: InputPartition | None) -> Iterator[pa.RecordBatch]:
        if partition is not None:
            for request in self._requests(partition):
                yield from self._answers(request)

    def _requests(self, partition: InputPartition) -> Iterator[dict]:
        yield partition.value

    def _answers(self, request: dict) -> Iterator[pa.RecordBatch]:
        pages = self.service.pages(
            request, request.get("first_page", 0), request.get("page_step", 1)
        )
        for page_no, status, body in islice(pages, request.get("page_count")):
            response = {"page_no": page_no, "http_status": status, "body": body}
            has_more = not is_last_page(request["entity"], status, body)
            yield pa.RecordBatch.from_pylist(
                [request | response | {"more": has_more}], self.layout
            )


class _RequestFileReader(_PageReader):
    def partitions(self) -> list[InputPartition]:
        fs, folder = resolve_filesystem(self.requests)
        file_names = sorted(
            file.base_name for file in fs.get_file_info(FileSelector(folder))
        )
        return [
            InputPartition(name) for name in file_names if name.endswith(".parquet")
        ]

    def _requests(self, partition: InputPartition) -> Iterator[dict]:
        fs, path = resolve_filesystem(f"{self.requests}/{partition.value}")
        with pq.ParquetFile(path, filesystem=fs) as file:
            for batch in file.iter_batches(use_threads=False):
                yield from batch.to_pylist()
