"""HTTP client for the paginated point-of-sale API. ``pos_source`` issues these requests concurrently."""

import os
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass
from datetime import datetime
from http.client import HTTPException
from itertools import count
from time import sleep
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import Request, urlopen

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinledger.runtime.frames import union_by_name
from spinledger.sources.pos_pages import (
    CUSTOMERS,
    MACHINES,
    REQUEST_KEYS,
    SALES,
    STORES,
)

# Maximum page size the API allows for each entity.
PAGE_SIZES = {SALES: 1000, MACHINES: 100, STORES: 100, CUSTOMERS: 1000}

NO_RESPONSE_STATUS = 0

# Statuses of transient failures: no response, timeout, rate limiting or server errors.
RETRYABLE_STATUSES = (NO_RESPONSE_STATUS, 408, 429, 500, 502, 503, 504)

Transport = Callable[[str, Mapping[str, str], float], tuple[int, str | None]]
"""Takes a URL, headers and a timeout in seconds, and returns the HTTP status and the body."""


def http_get(
    url: str, headers: Mapping[str, str], timeout: float
) -> tuple[int, str | None]:
    """Send a GET request (the default transport). The status is ``NO_RESPONSE_STATUS`` if there is no response."""
    request = Request(url)
    for name, value in headers.items():
        request.add_unredirected_header(name, value)
    try:
        with urlopen(request, timeout=timeout) as response:
            return response.status, response.read().decode("utf-8", "replace")
    except HTTPError as error:
        with suppress(OSError, HTTPException):
            return error.code, error.read().decode("utf-8", "replace") or None
        return error.code, None
    except (OSError, HTTPException):
        return NO_RESPONSE_STATUS, None


@dataclass(frozen=True)
class PosService:
    """Point-of-sale API client and its connection settings.

    The API key is read from an environment variable on the executors, so it never appears in query plans or logs.
    """

    base_url: str
    companies: Sequence[str] = ()
    """Tax IDs of companies to fetch, in addition to those whose sales have already been ingested."""
    api_key_variable: str | None = "POS_API_KEY"
    timeout: float = 60
    connections: int = 16
    solo_pages: int = 32
    """Number of initial pages per request that a single task fetches sequentially. Most requests have fewer."""
    lanes: int = 16
    """Number of tasks that fetch the remaining pages round-robin."""
    transport: Transport = http_get
    retries: int = 0
    """Maximum retries per page after a transient failure. One failed page fails the company's whole run."""
    pause: float = 1
    """Initial retry backoff in seconds. Doubles with each subsequent retry."""

    def pages(
        self, request: Mapping, first: int = 0, step: int = 1
    ) -> Iterator[tuple[int, int, str | None]]:
        """Yield the page number, status and body of every ``step``-th page of a request, until one is empty or fails."""
        entity = request["entity"]
        headers = (
            {"x-api-key": os.environ[self.api_key_variable]}
            if self.api_key_variable
            else {}
        )
        for page_no in count(first, step):
            query = urlencode(
                {
                    **_build_query_params(request),
                    "pagina": page_no,
                    "quantidade": PAGE_SIZES[entity],
                }
            )
            status, body = self._answer(f"{self.base_url}/{entity}?{query}", headers)
            yield page_no, status, body
            if is_last_page(entity, status, body):
                return

    def _answer(self, url: str, headers: Mapping[str, str]) -> tuple[int, str | None]:
        for attempt in range(self.retries):
            status, body = self.transport(url, headers, self.timeout)
            if status not in RETRYABLE_STATUSES:
                return status, body
            sleep(self.pause * 2**attempt)
        return self.transport(url, headers, self.timeout)


def is_last_page(entity: str, status: int, body: str | None) -> bool:
    """Check whether pagination should stop: the page failed or is empty, or the entity has only one page."""
    return (
        status != 200
        or entity == STORES
        or not re.match(r"\s*\[\s*[^\s\]]", body or "")
    )


def plan_requests(windows_df: DataFrame) -> DataFrame:
    """Plan one run per company (``cnpj``), with a request for each sales window, one for machines and one for stores.

    Customers cannot be filtered by company, so they get one separate run. An empty ``windows_df`` produces no runs.
    """
    entities = F.when(
        F.col("window_no") == 0, F.lit([SALES, MACHINES, STORES])
    ).otherwise(F.lit([SALES]))
    company_requests_df = windows_df.withColumn(
        "run_id", F.xxhash64("cnpj")
    ).withColumn("entity", F.explode(entities))
    customer_requests_df = windows_df.selectExpr(
        "0L AS run_id", f"'{CUSTOMERS}' AS entity", "0 AS window_no"
    ).distinct()
    return union_by_name(
        [
            company_requests_df.select(
                *REQUEST_KEYS, "cnpj", "window_start", "window_end"
            ),
            customer_requests_df,
        ]
    )


def _build_query_params(request: Mapping) -> dict[str, str]:
    """Build the query parameters that select an entity's records. Failed sales are intentionally included."""
    if request["entity"] == CUSTOMERS:
        return {"campoOrdenacao": "dataCadastro", "direcaoOrdenacao": "asc"}
    filters = {"cnpj": request["cnpj"]}
    if request["entity"] == SALES:
        time_range = {
            "dataInicio": _format_utc_timestamp(request["window_start"]),
            "dataTermino": _format_utc_timestamp(request["window_end"]),
        }
        filters |= time_range | {"somenteSucesso": "false"}
    return filters


def _format_utc_timestamp(timestamp: datetime) -> str:
    return f"{timestamp.isoformat()}Z"
