"""Named batch queries over a folder of input tables.

Each query takes a session and the folder holding the tables
(``messages.parquet``, ``quote_pages.parquet``, ...) and returns a lazy
DataFrame.  Nothing is collected; the caller decides where results go.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotestream.operators import decode as dec
from quotestream.operators import delivery as dlv
from quotestream.operators import encode as enc
from quotestream.operators import page_fields
from quotestream.operators import pages as pg
from quotestream.operators import report as rep
from quotestream.operators import stored as st
from quotestream.operators import watchlist as wl
from quotestream.operators import windows as win
from quotestream.sources.tables import read_table


def _messages(spark, d):
    return read_table(spark, d, "messages")


def _symbols(spark, d):
    return wl.normalize_watchlist(read_table(spark, d, "watchlist_lines"))


# Decoding and validation

def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every topic record decoded to name and price, or a reject reason."""
    return dec.decode_messages(_messages(spark, tables_dir))


def clean_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Displayed prices of the scraped quotes parsed to numbers."""
    from quotestream.functions.prices import clean_price as parse
    rq = read_table(spark, tables_dir, "raw_quotes")
    return rq.select("quote_id", "price", parse("price").alias("price_value"))


def drop_invalid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic records whose payload decodes to a name and a price."""
    return dec.valid_quotes(_messages(spark, tables_dir))


def rejected_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic records that fail to decode, verbatim, with the reason."""
    return dec.rejected_messages(_messages(spark, tables_dir))


def reject_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per decode outcome."""
    return dec.reject_counts(_messages(spark, tables_dir))


def typed_quote_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid quotes rendered as typed JSON."""
    v = dec.valid_quotes(_messages(spark, tables_dir).select("value", "partition", "offset"))
    return dec.typed_quote_json(v)


def decode_raw_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scraped quotes typed as the consumer would type them."""
    return dec.decode_raw_quotes(read_table(spark, tables_dir, "raw_quotes"))


# Windows

def window_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and mean price per display name and 10-second window."""
    return win.window_stats(_messages(spark, tables_dir))


def window_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid quotes per display name and 10-second window."""
    return win.window_count(_messages(spark, tables_dir))


def window_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean valid price per display name and 10-second window."""
    return win.window_average(_messages(spark, tables_dir))


def window_price_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, average, low, high, open and close price per name and 10-second window."""
    return win.window_price_range(_messages(spark, tables_dir))


def window_close_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closing price change from each window with quotes to the next, per name."""
    return win.window_close_changes(_messages(spark, tables_dir))


def window_stats_hourly(spark: SparkSession, tables_dir: str,
                        seconds: int = 3600) -> DataFrame:
    """Count and mean price per display name and hour."""
    return win.window_stats(_messages(spark, tables_dir), seconds)


def window_stats_by_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and mean price per record key and 10-second window."""
    return win.window_stats_by_symbol(_messages(spark, tables_dir))


def assign_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid quote with its window bounds."""
    return win.assign_windows(_messages(spark, tables_dir))


def window_end_ms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record labelled with its window end in epoch ms."""
    return win.label_window_end(_messages(spark, tables_dir))


def backfill_window_stats(spark: SparkSession, tables_dir: str,
                          start=None, end=None) -> DataFrame:
    """Window results recomputed for a time range of the topic."""
    return win.backfill_window_stats(_messages(spark, tables_dir), start, end)


def rejected_share_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and share of rejects per 10-second window."""
    return win.rejected_share_per_window(_messages(spark, tables_dir))


def capture_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay from local capture time to record time per valid record."""
    return win.capture_lag(_messages(spark, tables_dir))


def event_time_window_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window results by the quote's capture instant."""
    return win.event_time_window_stats(_messages(spark, tables_dir))


# Report lines

def count_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Printed count line per window result."""
    return rep.count_lines(window_stats(spark, tables_dir))


def average_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Printed average line per window result."""
    return rep.average_lines(window_stats(spark, tables_dir))


def short_count_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Short name-and-count line per window result."""
    return rep.short_count_lines(window_stats(spark, tables_dir))


def console_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both printed lines per window result."""
    return rep.console_report(window_stats(spark, tables_dir))


# Topic audits

def read_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic's records with the declared record schema."""
    return _messages(spark, tables_dir)


# Stored results

def latest_stored_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored results collapsed to the latest write per window."""
    return st.latest_stored_stats(read_table(spark, tables_dir, "stored_stats"))


def stored_stats_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored windows written with different values."""
    return st.stored_stats_conflicts(read_table(spark, tables_dir, "stored_stats"))


def stored_stats_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored results rolled up to hours."""
    return st.stored_stats_rollup(latest_stored_stats(spark, tables_dir))


def results_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New window results merged into the stored results."""
    return st.merge_window_stats(window_stats(spark, tables_dir),
                                 latest_stored_stats(spark, tables_dir))


def reconcile_stored_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored windows that differ from a recomputation."""
    return st.reconcile_stored_stats(latest_stored_stats(spark, tables_dir),
                                     window_stats(spark, tables_dir))


# Watchlist

def normalize_watchlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watchlist lines to symbols."""
    return _symbols(spark, tables_dir)


def dropped_watchlist_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watchlist lines that give no symbol."""
    return wl.dropped_watchlist_lines(read_table(spark, tables_dir, "watchlist_lines"))


def unique_watch_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct symbols to poll."""
    return wl.unique_watch_symbols(_symbols(spark, tables_dir))


def quote_url(spark: SparkSession, tables_dir: str,
              base: str = wl.DEFAULT_BASE_URL) -> DataFrame:
    """Quote page address per watched line."""
    return wl.quote_url(_symbols(spark, tables_dir), base)


def poll_watchlist(spark: SparkSession, tables_dir: str, start="2026-05-04 01:00:00",
                   period_seconds: int = 10, rounds: int = 3) -> DataFrame:
    """Request rows per watched line and polling round."""
    return wl.poll_watchlist(_symbols(spark, tables_dir), start, period_seconds, rounds)


def silent_watch_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watched symbols with no valid quote on the topic."""
    return wl.silent_watch_symbols(_symbols(spark, tables_dir), _messages(spark, tables_dir))


# Pages and the producer

def extract_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name and raw price scraped from each fetched page."""
    return pg.extract_quotes(read_table(spark, tables_dir, "quote_pages"))


def extract_field(spark: SparkSession, tables_dir: str, tag: str = "span",
                  fragments=("Fz(20px)", "Fw(b)")) -> DataFrame:
    """One configurable text field scraped from each fetched page."""
    return pg.extract_field(read_table(spark, tables_dir, "quote_pages"), tag, fragments)


def find_page_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page elements whose texts are names or prices that the topic already holds."""
    return page_fields.find_page_fields(read_table(spark, tables_dir, "quote_pages"), _messages(spark, tables_dir))


def split_failed_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetches split into quotes and failures."""
    return pg.split_failed_quotes(read_table(spark, tables_dir, "quote_pages"))


def capture_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Local capture time of day of each fetch."""
    return pg.capture_times(read_table(spark, tables_dir, "quote_pages"))


def quote_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Echo line of each successful scrape."""
    return pg.quote_lines(split_failed_quotes(spark, tables_dir))


def failure_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed fetches per symbol and reason."""
    return pg.failure_counts(split_failed_quotes(spark, tables_dir))


def encode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scraped quotes as topic records."""
    return enc.encode_messages(read_table(spark, tables_dir, "raw_quotes"))


def ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The producer's records for fetches of watched symbols."""
    return enc.ingest(read_table(spark, tables_dir, "quote_pages"),
                      _symbols(spark, tables_dir))


def page_window_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window results of scraped pages by fetch time."""
    return enc.page_window_stats(ingest_job(spark, tables_dir))


# From polling rounds to the topic

def delivery_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scraped quotes that reached the topic not at all or more than once, and unexplained records."""
    return dlv.delivery_audit(read_table(spark, tables_dir, "polled_pages"),
                              read_table(spark, tables_dir, "live_messages"))


def polling_rounds(spark: SparkSession, tables_dir: str, period_seconds: int = 10) -> DataFrame:
    """Fetches, failures and punctuality of each polling round."""
    return dlv.polling_rounds(read_table(spark, tables_dir, "polled_pages"), period_seconds)
