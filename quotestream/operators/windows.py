"""Tumbling-window counts and averages of valid quotes.

The consumer's result is one row per exact display name and 10-second
window: how many valid quotes arrived and their mean price.  Count and
average come from one aggregate over the same rows.

Scale: the grouping key is (name, window end), so even a name that carries a
third of all quotes spreads over its windows; Spark's partial aggregation
collapses each map task's rows to one (count, sum) per key before the
shuffle, so a hot key costs one row per task, never a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotestream.functions.jsontext import is_complete_object, parse_payload
from quotestream.functions.timecols import (DEFAULT_ZONE, capture_instant,
                                            millis_between, window_end,
                                            window_end_ms, window_start)
from quotestream.operators.decode import classify_messages, valid_quotes

WINDOW_SECONDS = 10


def window_stats_of(valid: DataFrame, keys: list[str] | None = None,
                    seconds: int = WINDOW_SECONDS, ts: str = "ts") -> DataFrame:
    """Count and mean price of rows per key columns and window of ``ts``.

    ``keys`` defaults to the display name.  The mean is NaN when any price
    is NaN; +Infinity with -Infinity gives NaN.
    """
    keys = keys or ["name"]
    return (valid
            .groupBy(*keys, window_end_ms(ts, seconds).alias("window_end_ms"))
            .agg(F.count(F.lit(1)).alias("quote_count"),
                 F.avg("price").alias("price_avg")))


def window_stats(messages: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """The consumer's result over a table of topic records."""
    valid = valid_quotes(messages.select("value", "ts"))
    return window_stats_of(valid, ["name"], seconds)


def window_price_range(messages: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Price range of each display name and window, beside count and average.

    ``price_min`` and ``price_max`` are the lowest and highest valid price;
    NaN ranks above every number, so it is the maximum when present and the
    minimum only when every price is NaN.  ``price_open`` and ``price_close``
    are the prices of the first and last quote in record order (time, then
    topic partition, then offset); repeated records are copies, so ties do
    not matter.  Every column is a partial aggregate, so each map task sends
    one row per name and window to the shuffle whatever the key's share.
    """
    valid = valid_quotes(messages.select("value", "ts", "partition", "offset"))
    order = F.struct("ts", "partition", "offset", "price")
    return (valid
            .groupBy("name", window_end_ms("ts", seconds).alias("window_end_ms"))
            .agg(F.count(F.lit(1)).alias("quote_count"),
                 F.avg("price").alias("price_avg"),
                 F.min("price").alias("price_min"),
                 F.max("price").alias("price_max"),
                 F.min(order).getField("price").alias("price_open"),
                 F.max(order).getField("price").alias("price_close")))


# Windows per block when ordering a name's windows: one day of 10-second windows.
DEFAULT_BLOCK_WINDOWS = 8640


def window_close_changes(messages: DataFrame, seconds: int = WINDOW_SECONDS,
                         block_windows: int = DEFAULT_BLOCK_WINDOWS) -> DataFrame:
    """Change of closing price from each window with quotes to the name's next one.

    The close is ``price_close`` of ``window_price_range``.  Every window of
    a name but its first gets the previous window with quotes, its close,
    and ``change`` = close minus previous close (NaN or infinite as the
    arithmetic gives).

    A name's windows are cut into blocks of ``block_windows`` consecutive
    window slots: the previous window is found by a lag inside the block,
    or, for a block's first window, from the last window of the nearest
    earlier block, by a lag over one row per block.  No task ever orders
    more than one block of a name, however many windows the name has.
    """
    closes = window_price_range(messages, seconds).select(
        "name", "window_end_ms", "price_close")
    block_ms = int(seconds) * 1000 * int(block_windows)
    x = closes.withColumn("_block", F.expr(f"(window_end_ms - 1) div {block_ms}L"))
    in_block = Window.partitionBy("name", "_block").orderBy("window_end_ms")
    x = (x.withColumn("_prev_end", F.lag("window_end_ms").over(in_block))
         .withColumn("_prev_close", F.lag("price_close").over(in_block)))
    by_block = Window.partitionBy("name").orderBy("_block")
    before = (x.select("name", "_block", "window_end_ms", "price_close")
              .groupBy("name", "_block")
              .agg(F.max(F.struct("window_end_ms", "price_close")).alias("_last"))
              .withColumn("_before", F.lag("_last").over(by_block))
              .select("name", "_block", "_before"))
    j = x.join(before, ["name", "_block"], "inner")
    in_same = F.col("_prev_end").isNotNull()
    prev_end = F.when(in_same, F.col("_prev_end")).otherwise(F.col("_before.window_end_ms"))
    prev_close = F.when(in_same, F.col("_prev_close")).otherwise(F.col("_before.price_close"))
    return (j.select("name", "window_end_ms", "price_close",
                     prev_end.alias("prev_window_end_ms"), prev_close.alias("prev_close"))
            .filter(F.col("prev_window_end_ms").isNotNull())
            .withColumn("change", F.col("price_close") - F.col("prev_close")))


def window_count(messages: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Valid quotes per display name and window, repeats counted each time."""
    return window_stats(messages, seconds).select("name", "window_end_ms", "quote_count")


def window_average(messages: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Mean valid price per display name and window."""
    return window_stats(messages, seconds).select("name", "window_end_ms", "price_avg")


def window_stats_by_symbol(messages: DataFrame,
                           seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Count and mean per record key, so symbols sharing a name stay apart."""
    valid = valid_quotes(messages.filter(F.col("key").isNotNull())
                         .select("key", "value", "ts"))
    return (window_stats_of(valid, ["key"], seconds)
            .withColumnRenamed("key", "symbol"))


def backfill_window_stats(messages: DataFrame, start=None, end=None,
                          seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Window results recomputed for records with ``start <= ts < end``.

    Bounds are timestamps (or text) on window boundaries; either may be left
    open.  The time filter reaches the Parquet scan.
    """
    m = messages
    if start is not None:
        m = m.filter(F.col("ts") >= F.lit(start).cast("timestamp"))
    if end is not None:
        m = m.filter(F.col("ts") < F.lit(end).cast("timestamp"))
    return window_stats(m, seconds)


def assign_windows(messages: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Each valid quote with the bounds of its window of record time."""
    valid = valid_quotes(messages.select("value", "ts", "partition", "offset"))
    return valid.select("partition", "offset", "name", "price",
                        window_start("ts", seconds).alias("window_start"),
                        window_end("ts", seconds).alias("window_end"))


def label_window_end(messages: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Every record, valid or not, labelled with its window end in epoch ms."""
    return messages.select("partition", "offset", "ts",
                           window_end_ms("ts", seconds).alias("window_end_ms"))


def rejected_share_per_window(messages: DataFrame,
                              seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Records and the share of rejects per window of record time."""
    c = classify_messages(messages.select("value", "ts"))
    return (c.groupBy(window_end_ms("ts", seconds).alias("window_end_ms"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count("error").alias("rejected"))
            .withColumn("reject_share", F.col("rejected") / F.col("records")))


def _payload_time(value: str = "value") -> Column:
    """The payload's ``time`` field when it is a JSON string, else null."""
    j = parse_payload(value, "time VARIANT")
    t = j.getField("time")
    return F.when(is_complete_object(value, j)
                  & (F.schema_of_variant(t) == F.lit("STRING")),
                  F.variant_get(t, "$", "string"))


def capture_lag(messages: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Delay from the payload's local capture time to the record time.

    The capture instant is the payload time of day in ``zone`` on the local
    date of the record, or the day before when that lies after the record.
    """
    c = classify_messages(messages.select("key", "value", "ts", "partition", "offset"))
    v = (c.filter(F.col("error").isNull())
         .withColumn("time", _payload_time())
         .withColumn("_captured", capture_instant(F.col("time"), F.col("ts"), zone)))
    return v.select("key", "partition", "offset", "ts", "time",
                    F.when(F.col("_captured").isNotNull(),
                           millis_between("ts", "_captured")).alias("lag_ms"))


def event_time_window_stats(messages: DataFrame, zone: str = DEFAULT_ZONE,
                            seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Counts and means per name and window of the quote's capture instant.

    Late records land in the window they were captured in; records without
    a usable capture time are left out.
    """
    c = classify_messages(messages.select("value", "ts"))
    v = (c.filter(F.col("error").isNull())
         .withColumn("captured", capture_instant(_payload_time(), F.col("ts"), zone))
         .filter(F.col("captured").isNotNull()))
    return window_stats_of(v, ["name"], seconds, ts="captured")
