"""Quotes to topic records, and the producer's batch job.

A record's key is the symbol and its value the compact JSON payload
``{"name":N,"price":P,"time":T}`` with the scraped texts unchanged; only
``"``, ``\\`` and control characters are escaped, so a name holding either
survives the trip through the consumer's decoder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotestream.functions.jsontext import json_object
from quotestream.functions.timecols import DEFAULT_ZONE, capture_time
from quotestream.operators.decode import valid_quotes
from quotestream.operators.pages import split_failed_quotes
from quotestream.operators.windows import WINDOW_SECONDS, window_stats_of


def payload(name="name", price="price", time="time"):
    """The JSON payload column of a quote."""
    return json_object(name=F.col(name), price=F.col(price), time=F.col(time))


def encode_messages(raw_quotes: DataFrame) -> DataFrame:
    """Scraped quotes as topic records keyed by symbol."""
    return raw_quotes.select("quote_id", F.col("symbol").alias("key"),
                             payload().alias("value"))


def ingest(pages: DataFrame, symbols: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """The producer's output for fetches of watched symbols.

    Fetches of symbols not on the watchlist are left out; a symbol on several
    lines still gives one record per fetch, since the watchlist is first
    reduced to its distinct symbols (a semi join, no duplication).  A failed
    fetch or scrape gives a null value and its reason; a success the encoded
    quote stamped with its local capture time.
    """
    watched = symbols.select("symbol").distinct()
    fetched = pages.join(watched, "symbol", "left_semi")
    split = split_failed_quotes(fetched)
    value = F.when(F.col("ok"), payload(time="_time"))
    return (split.withColumn("_time", capture_time("fetched_at", zone))
            .select("fetch_id", F.col("symbol").alias("key"), value.alias("value"),
                    F.col("fetched_at").alias("ts"), "error"))


def page_window_stats(records: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Window results of the producer's successful records, by fetch time."""
    ok = records.filter(F.col("error").isNull()).select("value", "ts")
    return window_stats_of(valid_quotes(ok), ["name"], seconds)
