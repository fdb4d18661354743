"""Fetching pages and documents on the executors.

A table of requests is spread over tasks and each task fetches its URLs with
a transport, returning the HTTP status and body. Bodies are meant to be
stored (landing) before any parsing, so that recomputing a later step never
fetches again. The default transport uses ``urllib`` and understands http,
https and file URLs; callers can pass their own (for sessions, headers or
retries), as long as it can be pickled.
"""

from __future__ import annotations

import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ledgerlark.session import ship_package

Transport = Callable[[str, float], tuple[int | None, str | None]]


def urllib_transport(url: str, timeout: float) -> tuple[int | None, str | None]:
    """GET ``url``; (status, body text). Errors with a response keep its
    status and body; a failure without one gives (None, None)."""
    req = urllib.request.Request(url, headers={"User-Agent": "Mozilla/5.0"})
    try:
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            data = resp.read()
            status = getattr(resp, "status", None) or 200
            charset = resp.headers.get_content_charset() if resp.headers else None
    except urllib.error.HTTPError as e:
        data, status, charset = e.read(), e.code, None
    except (urllib.error.URLError, OSError, ValueError):
        return None, None
    return status, data.decode(charset or "utf-8", errors="replace")


FETCH_FIELDS = [
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
]


def fetch_documents(
    requests: DataFrame,
    url_col: str = "url",
    keep: list[str] | None = None,
    transport: Transport | None = None,
    timeout: float = 30.0,
    tasks: int | None = None,
) -> DataFrame:
    """Fetch every request's URL; returns ``keep`` columns, the URL, status,
    body and fetch time. ``tasks`` sets how many fetches run at once."""
    keep = [c for c in (keep or requests.columns) if c != url_col]
    get = transport or urllib_transport
    schema = T.StructType([requests.schema[c] for c in keep] + [requests.schema[url_col]] + FETCH_FIELDS)
    ship_package(requests.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for rec in pdf[keep + [url_col]].itertuples(index=False, name=None):
                status, body = get(rec[-1], timeout)
                out.append(rec + (status, body, datetime.now(timezone.utc)))
            yield pd.DataFrame(out, columns=keep + [url_col, "status", "body", "fetched_at"])

    width = tasks or requests.sparkSession.sparkContext.defaultParallelism
    return requests.select(*keep, url_col).repartition(width).mapInPandas(run, schema)
