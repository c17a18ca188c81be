"""The watchlist: typed lines to ticker symbols, and the polling schedule.

Lines are trimmed of edge characters at or below U+0020 and upper-cased by
the Unicode rules.  Blank lines and the end word ``done`` (any case) give no
symbol; duplicates stay, and there is no format check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotestream.functions.text import trim_controls
from quotestream.operators.decode import valid_quotes

END_WORD = "done"
DEFAULT_BASE_URL = "https://quotes.example.test/quote/"


def _with_trimmed(lines: DataFrame) -> DataFrame:
    return lines.withColumn("_t", trim_controls("line"))


def _dropped(t) -> F.Column:
    return (t == F.lit("")) | (F.lower(t) == F.lit(END_WORD))


def normalize_watchlist(lines: DataFrame) -> DataFrame:
    """One symbol per line that gives one: trimmed and upper-cased."""
    t = F.col("_t")
    return (_with_trimmed(lines)
            .filter(~_dropped(t))
            .select("line_no", "list_name", F.upper(t).alias("symbol")))


def dropped_watchlist_lines(lines: DataFrame) -> DataFrame:
    """Lines that give no symbol, with reason ``blank`` or ``end_word``."""
    t = F.col("_t")
    return (_with_trimmed(lines)
            .filter(_dropped(t))
            .select("line_no", "line",
                    F.when(t == F.lit(""), F.lit("blank"))
                    .otherwise(F.lit("end_word")).alias("reason")))


def unique_watch_symbols(symbols: DataFrame) -> DataFrame:
    """Distinct symbols to poll, with their line count, lists and first line."""
    return (symbols.groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sort_array(F.collect_set("list_name")).alias("lists"),
                 F.min("line_no").alias("first_line_no")))


def quote_url(symbols: DataFrame, base: str = DEFAULT_BASE_URL) -> DataFrame:
    """The quote page address of each watched symbol: base plus symbol."""
    return symbols.select("line_no", "symbol",
                          F.concat(F.lit(base), F.col("symbol")).alias("url"))


def poll_watchlist(symbols: DataFrame, start="2026-05-04 01:00:00",
                   period_seconds: int = 10, rounds: int = 3) -> DataFrame:
    """One request row per watched line and polling round.

    Round r is due at ``start + r * period``.  Each line is expanded in place
    into its ``rounds`` rows by a generator, so nothing is joined or shuffled.
    """
    if rounds <= 0:
        return symbols.select(F.lit(0).cast("bigint").alias("tick"),
                              F.lit(start).cast("timestamp").alias("due_at"),
                              "line_no", "symbol").limit(0)
    tick = F.explode(F.sequence(F.lit(0).cast("bigint"),
                                F.lit(rounds - 1).cast("bigint"))).alias("tick")
    return (symbols.select(tick, "line_no", "symbol")
            .withColumn("due_at", F.lit(start).cast("timestamp")
                        + F.make_dt_interval(secs=F.col("tick") * F.lit(period_seconds)))
            .select("tick", "due_at", "line_no", "symbol"))


def silent_watch_symbols(symbols: DataFrame, messages: DataFrame) -> DataFrame:
    """Watched symbols that never sent a valid quote under exactly that key.

    Valid keys are first reduced to one row per key (partial aggregation),
    so only the key set, not the topic, meets the watchlist.
    """
    valid_keys = (valid_quotes(messages.filter(F.col("key").isNotNull())
                               .select("key", "value"))
                  .groupBy("key").agg(F.count(F.lit(1)).alias("_n"))
                  .select(F.col("key").alias("symbol")))
    silent = symbols.join(valid_keys, "symbol", "left_anti")
    return (silent.groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.min("line_no").alias("first_line_no")))
