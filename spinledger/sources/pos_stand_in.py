"""Mock point-of-sale service for dry runs and for replaying recorded sales.

Spark writes the sales sorted by company and timestamp to files of bounded size, with an index of each file's key range.
To serve a page, a task looks up its time window in the index and reads only the files needed for that page.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import datetime
from urllib.parse import parse_qsl, urlsplit

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinledger.functions.content import with_content_hash
from spinledger.operators.payloads import read_fields
from spinledger.operators.versions import first_per_key
from spinledger.runtime.folders import Folder, escape_glob
from spinledger.runtime.scratch import create_scratch_path
from spinledger.runtime.task_files import resolve_filesystem
from spinledger.sources.pos_pages import RECORD_POSITION_COLUMNS, SALE_FILTERS, SALES
from spinledger.sources.pos_service import PosService

SALES_PER_FILE = 50_000


def create_mock_service(records: DataFrame, **settings: object) -> PosService:
    """Create a mock service that serves the sales in the paginated ``records``, deduplicated by content hash.

    Sales without a company or a parseable timestamp match no time window, so they are never returned.
    """
    spark = records.sparkSession
    folder = Folder(spark, create_scratch_path(spark, "stand-in")).qualified()
    sales = with_content_hash(records.where(F.col("entity") == SALES))
    valid = read_fields(
        sales, SALE_FILTERS, *RECORD_POSITION_COLUMNS, "hashid", "payload"
    ).dropna(subset=list(SALE_FILTERS))
    deduped = first_per_key(valid, ["hashid"], RECORD_POSITION_COLUMNS).orderBy(
        *SALE_FILTERS, "hashid"
    )
    deduped.select(*SALE_FILTERS, "payload").write.save(
        f"{folder}/sales", "parquet", maxRecordsPerFile=SALES_PER_FILE
    )

    stored = spark.read.schema("cnpj string, sold_at timestamp_ntz").parquet(
        escape_glob(f"{folder}/sales")
    )
    sort_key = F.struct(*SALE_FILTERS)
    index = stored.groupBy("_metadata.file_name").agg(
        F.min(sort_key).alias("first"),
        F.max(sort_key).alias("last"),
        F.count("*").alias("sales"),
    )
    index.write.parquet(f"{folder}/index")
    return PosService(
        "stand-in:",
        api_key_variable=None,
        transport=StoredSalesTransport(folder),
        **settings,
    )


@dataclass(frozen=True, order=True)
class _SalesFileRange:
    """Index entry for a sales file: its min and max (company, timestamp) keys, name and row count."""

    first: tuple[str, datetime]
    last: tuple[str, datetime]
    name: str
    sales: int


@dataclass
class StoredSalesTransport:
    """Transport that serves sales requests from the directory written by ``create_mock_service``.

    It caches the index and the last files read, so a task that iterates over companies reads a shared file only once.
    """

    folder: str
    _index: list[_SalesFileRange] | None = field(default=None, repr=False)
    _open: dict[str, pa.Table] = field(default_factory=dict, repr=False)
    _spans: tuple[tuple, list[tuple[str, int, int]]] = field(
        default=((), []), repr=False
    )

    def __call__(self, url: str, headers: object, timeout: float) -> tuple[int, str]:
        parsed_url = urlsplit(url)
        query = dict(parse_qsl(parsed_url.query, keep_blank_values=True))
        if (
            not parsed_url.path.endswith(f"/{SALES}")
            or query.get("somenteSucesso") != "false"
        ):
            return (
                501,
                "the stand-in serves only sales, with the failed ones among them",
            )
        bounds = (
            datetime.fromisoformat(query[key]).replace(tzinfo=None)
            for key in ("dataInicio", "dataTermino")
        )
        if (window := tuple((query["cnpj"], bound) for bound in bounds)) != self._spans[
            0
        ]:
            self._spans = window, list(self._locate(*window))
        page_size = int(query["quantidade"])
        return (
            200,
            f"[{','.join(self._page(int(query['pagina']) * page_size, page_size))}]",
        )

    def _page(self, offset: int, limit: int) -> list[str]:
        payloads: list[str] = []
        for name, file_offset, count in self._spans[1]:
            if (length := min(count - offset, limit - len(payloads))) > 0:
                payloads += (
                    self._sales(name)["payload"]
                    .slice(file_offset + offset, length)
                    .to_pylist()
                )
            offset = max(offset - count, 0)
        return payloads

    def _locate(
        self, start: tuple[str, datetime], end: tuple[str, datetime]
    ) -> Iterator[tuple[str, int, int]]:
        """Yield the file name, row offset and matching row count for each file that overlaps the window."""
        files = self._files()
        first_file_idx = bisect_left(files, start, key=lambda file: file.last)
        for file in files[
            first_file_idx : bisect_right(files, end, key=lambda file: file.first)
        ]:
            start_row = (
                0 if start <= file.first else self._search(file, bisect_left, start)
            )
            stop_row = (
                file.sales
                if file.last <= end
                else self._search(file, bisect_right, end)
            )
            yield file.name, start_row, max(stop_row - start_row, 0)

    def _search(
        self,
        file: _SalesFileRange,
        bisect_fn: Callable[..., int],
        sort_key: tuple[str, datetime],
    ) -> int:
        companies, timestamps = (
            self._sales(file.name).select(["cnpj", "sold_at"]).columns
        )
        return bisect_fn(
            range(file.sales),
            sort_key,
            key=lambda i: (companies[i].as_py(), timestamps[i].as_py()),
        )

    def _files(self) -> list[_SalesFileRange]:
        if self._index is None:
            self._index = sorted(
                _SalesFileRange(
                    tuple(file["first"].values()),
                    tuple(file["last"].values()),
                    file["file_name"],
                    file["sales"],
                )
                for file in self._read("index").to_pylist()
            )
        return self._index

    def _sales(self, name: str) -> pa.Table:
        # Cache two files, because a company's windows overlap and the overlap may cross a file boundary.
        if name not in self._open:
            self._open = dict(list(self._open.items())[-1:]) | {
                name: self._read(f"sales/{name}")
            }
        return self._open[name]

    def _read(self, path: str) -> pa.Table:
        fs, location = resolve_filesystem(f"{self.folder}/{path}")
        return pq.read_table(
            location, filesystem=fs, partitioning=None, use_threads=False
        )
