"""Fetch quote pages over HTTP inside Spark tasks.

Requests are spread over ``partitions`` tasks by symbol; each task opens one
HTTP client and has up to ``at_once`` requests under way, so the product of both
is the cap on concurrent requests to the site.  A fetch records the markup or
the failure (HTTP status, timeout, redirect loop, connection error); one
failing symbol never stops the others.  A polling round may have an end: pages
that have not come by then are failures too, so a slow site never delays the
next round.  The transport is a parameter so that
tests and replays run without a network.
"""

from __future__ import annotations

import datetime as dt
import socket
import time
import urllib.error
import urllib.request
from concurrent.futures import ThreadPoolExecutor, wait
from typing import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

USER_AGENT = "Mozilla/5.0"

# A transport takes a URL and returns the page text, or raises FetchError.
Transport = Callable[[str], str]


class FetchError(Exception):
    """A fetch that produced no page; the message is recorded as the error."""


class UrllibTransport:
    """Plain HTTP GET with a browser user agent, redirects and a timeout."""

    def __init__(self, timeout: float = 30.0, user_agent: str = USER_AGENT):
        self.timeout = timeout
        self.user_agent = user_agent
        self.opener = urllib.request.build_opener()

    def __call__(self, url: str) -> str:
        req = urllib.request.Request(url, headers={"User-Agent": self.user_agent})
        try:
            with self.opener.open(req, timeout=self.timeout) as resp:
                charset = resp.headers.get_content_charset() or "utf-8"
                return resp.read().decode(charset, errors="replace")
        except urllib.error.HTTPError as e:
            if e.code in (301, 302, 303, 307, 308):
                raise FetchError("too many redirects") from e
            raise FetchError(f"HTTP {e.code}") from e
        except (socket.timeout, TimeoutError) as e:
            raise FetchError("timeout") from e
        except urllib.error.URLError as e:
            if isinstance(e.reason, (socket.timeout, TimeoutError)):
                raise FetchError("timeout") from e
            raise FetchError(f"connection error: {e.reason}") from e


TOO_LATE = "no answer before the end of the round"


def _fetch(transport: Transport, url: str) -> tuple[str | None, str | None, dt.datetime]:
    try:
        text, error = transport(url), None
    except FetchError as e:
        text, error = None, str(e)
    except Exception as e:
        text, error = None, f"{type(e).__name__}: {e}"
    return text, error, dt.datetime.now(dt.timezone.utc)


def _fetch_partition(make_transport: Callable[[], Transport], url_col: str, at_once: int, until: float | None):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = make_transport()
        pool = ThreadPoolExecutor(at_once)
        try:
            for pdf in batches:
                asked = [pool.submit(_fetch, transport, url) for url in pdf[url_col]]
                done, _ = wait(asked, None if until is None else max(until - time.time(), 0))
                late = None, TOO_LATE, dt.datetime.now(dt.timezone.utc)
                html, error, fetched = zip(*(f.result() if f in done else late for f in asked)) if asked else ((), (), ())
                out = pdf.copy()
                out["html"] = pd.Series(html, dtype=object, index=pdf.index)
                out["fetched_at"] = pd.to_datetime(pd.Series(fetched, index=pdf.index), utc=True)
                out["error"] = pd.Series(error, dtype=object, index=pdf.index)
                yield out
        finally:
            # Requests still under way end by the transport's own timeout; nobody waits for them.
            pool.shutdown(wait=False, cancel_futures=True)
    return run


def fetch_pages(requests: DataFrame, make_transport: Callable[[], Transport] = UrllibTransport,
                partitions: int | None = None, url_col: str = "url", at_once: int = 1,
                until: float | None = None) -> DataFrame:
    """Each request row with ``html``, ``fetched_at`` and ``error`` added.

    ``make_transport`` builds one transport per task, which ``at_once`` threads
    share.  Requests are hashed by symbol into ``partitions`` tasks (default:
    leave the partitioning as is).  ``until`` (seconds since 1970) ends the
    round: requests without an answer by then fail with ``TOO_LATE``.
    """
    if partitions:
        requests = requests.repartition(partitions, "symbol")
    schema = StructType(list(requests.schema.fields) + [
        StructField("html", StringType()),
        StructField("fetched_at", TimestampType()),
        StructField("error", StringType()),
    ])
    return requests.mapInPandas(_fetch_partition(make_transport, url_col, at_once, until), schema)
