"""Fault-tolerant fetching of payloads named by a URL column, on the executors.

Each task fetches the URLs of its rows (``mapInPandas``), retrying failed
requests with exponential backoff; a URL that still fails is reported in
``error`` with a NULL ``content`` instead of failing the job, so a missing
month is skipped and reported.  Spread the URLs over tasks with
``repartition`` before fetching.  Secrets such as an API key are added by the
``fetcher`` on the executor and never become a column.
"""

from __future__ import annotations

import datetime as dt
import http.client
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FETCH_SCHEMA = "url string, http_status int, content binary, error string, fetched_at timestamp_ntz"


def url_fetcher(timeout: float = 60.0) -> Callable[[str], tuple[int, bytes]]:
    """A fetcher for http(s) and file URLs: (status, body); raises on failure."""
    def fetch(url: str) -> tuple[int, bytes]:
        with urllib.request.urlopen(url, timeout=timeout) as reply:
            return getattr(reply, "status", 200) or 200, reply.read()
    return fetch


def _fetch_with_retries(fetch, request, retries: int, backoff: float) -> tuple[int | None, bytes | None, str | None, int]:
    """(status, body, error, tries made) of one request; each further try waits twice as long."""
    last_error = None
    for attempt in range(retries + 1):
        try:
            status, body = fetch(request)
            return status, body, None, attempt + 1
        except urllib.error.HTTPError as e:
            if e.code < 500:
                return e.code, None, f"HTTP {e.code}", attempt + 1
            last_error = f"HTTP {e.code}"
        except (OSError, ValueError, http.client.HTTPException) as e:  # the last: a transfer cut short
            last_error = f"{type(e).__name__}: {e}"
        if attempt < retries:
            time.sleep(backoff * (2 ** attempt))
    return None, None, last_error, retries + 1


def fetch_payloads(requests: DataFrame, retries: int = 5, backoff: float = 0.2,
                   fetcher: Callable[[str], tuple[int, bytes]] | None = None) -> DataFrame:
    """One row per request: url, http_status, content (NULL on failure), error, fetched_at."""
    fetch = fetcher or url_fetcher()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for url in batch["url"]:
                status, body, error, _ = _fetch_with_retries(fetch, url, retries, backoff)
                out.append({"url": url, "http_status": status, "content": body, "error": error,
                            "fetched_at": dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)})
            yield pd.DataFrame(out, columns=["url", "http_status", "content", "error", "fetched_at"])

    return requests.select("url").mapInPandas(run, FETCH_SCHEMA)


def fetch_exports(requests: DataFrame, target: str, retries: int = 5, backoff: float = 0.2,
                  fetcher: Callable[[dict], tuple[int, bytes | None]] | None = None) -> DataFrame:
    """Fetch exports (archive_id, url) into a new table at ``target``; one report row per request.

    ``outcome`` is 'fetched', 'http_error' (answered without content or with
    another status than 200) or 'unreachable' (every try broke off).  The table
    holds the content of each fetched export; the report has its size and
    digest.  A ``fetcher`` gets the whole request row, with any further columns.
    """
    by_url = url_fetcher()
    fetch = fetcher or (lambda request: by_url(request["url"]))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for request in batch.to_dict("records"):
                status, body, _, attempts = _fetch_with_retries(fetch, request, retries, backoff)
                outcome = "unreachable" if status is None else "fetched" if status == 200 and body is not None else "http_error"
                # One export at a time, so that a task never holds more than one.
                yield pd.DataFrame({
                    "archive_id": [request["archive_id"]], "url": [request["url"]], "outcome": [outcome], "attempts": [attempts],
                    "http_status": pd.array([status], dtype="Int32"), "content": [body if outcome == "fetched" else None]})

    schema = "archive_id long, url string, outcome string, attempts int, http_status int, content binary"
    requests.repartition("archive_id").mapInPandas(run, schema).write.parquet(target)
    return requests.sparkSession.read.schema(schema).parquet(target).select(
        "archive_id", "url", "outcome", "attempts", "http_status", F.octet_length("content").cast("long").alias("bytes"),
        F.sha2("content", 256).alias("sha256"))
