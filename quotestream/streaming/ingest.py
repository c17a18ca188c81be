"""The producer as a Structured Streaming job: poll, fetch, scrape, publish.

Rounds come from Spark's ``rate-micro-batch`` source: each micro-batch is
one polling round, due ``period`` after the one before.  A round expands the
distinct watched symbols into requests, fetches their pages (live over HTTP,
or from an archive of earlier fetches), scrapes name and price, and writes
the records keyed by symbol plus the failures with their reasons.

Per-round output goes to folders named by the batch id and is overwritten
when a round is run again, so a restart from the checkpoint neither loses
nor repeats the quotes of a round.  Fetched pages are first written to the
round's page table and read back, which cuts the lineage: scraping,
publishing and reporting never fetch again, even when an executor is lost.
"""

from __future__ import annotations

import datetime as dt
import time
from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotestream.functions.timecols import DEFAULT_ZONE, capture_time
from quotestream.operators.encode import payload
from quotestream.operators.pages import split_failed_quotes
from quotestream.operators.watchlist import DEFAULT_BASE_URL
from quotestream.sources.console import print_lines
from quotestream.functions.lines import quote_line
from quotestream.sources.http import UrllibTransport, fetch_pages

# A fetcher turns request rows (tick, due_at, symbol, url) into page rows
# with html, fetched_at and error.
Fetcher = Callable[[DataFrame], DataFrame]


def live_fetcher(partitions: int | None = None, make_transport=UrllibTransport, at_once: int = 1,
                 round_seconds: float | None = None) -> Fetcher:
    """Fetch over HTTP in ``partitions`` tasks of ``at_once`` requests, for ``round_seconds`` at most."""
    def fetch(requests: DataFrame) -> DataFrame:
        until = None if round_seconds is None else time.time() + round_seconds
        return fetch_pages(requests, make_transport, partitions, at_once=at_once, until=until)
    return fetch


def archive_fetcher(archive: DataFrame, period_seconds: int) -> Fetcher:
    """Serve each request from archived fetches of its symbol within its round.

    A request due at ``t`` gets the archived fetches of the same symbol with
    ``t <= fetched_at < t + period``; it is an equi-join on (symbol, round
    bucket), so it scales like any join.
    """
    us = int(period_seconds) * 1_000_000

    def bucket(col: str):
        return F.expr(f"(unix_micros(`{col}`) - pmod(unix_micros(`{col}`), {us}L)) div {us}L")

    pages = archive.select("symbol", "html", "fetched_at", "error",
                           bucket("fetched_at").alias("_b"))

    def fetch(requests: DataFrame) -> DataFrame:
        return (requests.withColumn("_b", bucket("due_at"))
                .join(pages, ["symbol", "_b"], "inner").drop("_b"))
    return fetch


def _round_requests(symbols: DataFrame, rounds: list, base_url: str) -> DataFrame:
    ticks = F.array(*[F.struct(F.lit(int(t)).alias("tick"),
                               F.lit(due).cast("timestamp").alias("due_at"))
                      for t, due in rounds])
    unique = symbols.select("symbol").distinct()
    return unique.select(F.inline(ticks), "symbol",
                         F.concat(F.lit(base_url), F.col("symbol")).alias("url"))


def _path(root: str, batch_id: int) -> str:
    sep = "" if root.endswith("/") else "/"
    return f"{root}{sep}batch_id={batch_id}"


def process_round(batch: DataFrame, batch_id: int, symbols: DataFrame, fetcher: Fetcher,
                  records_path: str, failures_path: str, pages_path: str,
                  base_url: str = DEFAULT_BASE_URL, zone: str = DEFAULT_ZONE,
                  show_lines: bool = True) -> None:
    """One polling round: fetch every watched symbol once and publish the quotes."""
    # The batch holds one row per round (the source's rowsPerBatch).
    rounds = [(r["value"], r["timestamp"]) for r in batch.select("value", "timestamp").collect()]
    if not rounds:
        return
    spark = batch.sparkSession
    requests = _round_requests(symbols, rounds, base_url)
    fetched = (fetcher(requests)
               .select("tick", "symbol", "html", "fetched_at", "error")
               .withColumn("fetch_id", F.monotonically_increasing_id()))
    fetched.write.mode("overwrite").parquet(_path(pages_path, batch_id))
    pages = spark.read.parquet(_path(pages_path, batch_id))
    split = (split_failed_quotes(pages)
             .join(pages.select("fetch_id", "tick"), "fetch_id"))
    ok = split.filter(F.col("ok")).withColumn("_time", capture_time("fetched_at", zone))
    records = ok.select(F.col("symbol").alias("key"),
                        payload(time="_time").alias("value"),
                        F.col("fetched_at").alias("ts"), "tick")
    records.write.mode("overwrite").parquet(_path(records_path, batch_id))
    (split.filter(~F.col("ok"))
     .select("tick", "symbol", "fetched_at", "error")
     .write.mode("overwrite").parquet(_path(failures_path, batch_id)))
    if show_lines:
        print_lines(ok.select(quote_line().alias("line")))


def rounds_source(spark, start: dt.datetime | str, period_seconds: int = 10) -> DataFrame:
    """One row per polling round: ``value`` is the round number, ``timestamp`` its due time."""
    if isinstance(start, str):
        start = dt.datetime.fromisoformat(start)
    if start.tzinfo is None:
        start = start.replace(tzinfo=dt.timezone.utc)
    start_ms = int(start.timestamp() * 1000)
    return (spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .option("startTimestamp", start_ms)
            .option("advanceMillisPerBatch", int(period_seconds) * 1000)
            .load())


def run_ingest(rounds: DataFrame, symbols: DataFrame, fetcher: Fetcher,
               records_path: str, failures_path: str, checkpoint: str,
               pages_path: str | None = None, trigger: dict | None = None,
               base_url: str = DEFAULT_BASE_URL, show_lines: bool = True):
    """Start the producer; with ``{"processingTime": "10 seconds"}`` it polls live.

    ``pages_path`` keeps each round's fetched pages (default: beside the
    checkpoint, under ``<checkpoint>/pages``).
    """
    pages_path = pages_path or checkpoint.rstrip("/") + "/pages"
    writer = (rounds.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda b, bid: process_round(
                  b, bid, symbols, fetcher, records_path, failures_path, pages_path,
                  base_url, show_lines=show_lines)))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def publish_pages(batch: DataFrame, batch_id: int, records_path: str, failures_path: str,
                  zone: str = DEFAULT_ZONE) -> None:
    """Scrape one batch of polled pages; publish its quotes round by round, store its failures."""
    split = split_failed_quotes(batch, keep=("round_at",)).persist()
    try:
        (split.filter("ok").withColumn("_time", capture_time("fetched_at", zone))
         .select(F.col("symbol").alias("key"), payload(time="_time").alias("value"),
                 F.col("fetched_at").alias("ts"), "round_at")
         .repartitionByRange("round_at", "ts").sortWithinPartitions("round_at", "ts")
         .write.mode("overwrite").parquet(_path(records_path, batch_id)))
        (split.filter("NOT ok").select("round_at", "symbol", "fetched_at", "error")
         .write.mode("overwrite").parquet(_path(failures_path, batch_id)))
    finally:
        split.unpersist()


def run_page_ingest(pages: DataFrame, records_path: str, failures_path: str, checkpoint: str,
                    trigger: dict | None = None):
    """Start the producer over a stream of polled pages; returns the query.

    Each batch has its own folder, overwritten when the batch is run again: a
    stop at any point and a new start neither lose nor repeat a quote.
    """
    writer = (pages.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda b, bid: publish_pages(b, bid, records_path, failures_path)))
    return (writer.trigger(**trigger) if trigger else writer).start()
