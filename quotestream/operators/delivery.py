"""Follow quotes from the polling rounds to the topic, and mend the topic: lost sends, scattered symbols."""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotestream.functions.timecols import DEFAULT_ZONE, capture_time
from quotestream.operators.decode import valid_quotes
from quotestream.operators.encode import payload
from quotestream.operators.pages import split_failed_quotes


def delivery_audit(pages: DataFrame, records: DataFrame) -> DataFrame:
    """Symbols and fetch times whose successful scrapes and topic records differ in number.

    A record belongs to the fetch with its key and time.  Copies of one
    partition and offset count once; a retry under a new offset counts again.
    Records that no fetch explains, those without a key included, are
    ``unknown``; the others are ``lost`` or ``repeated``.
    """
    scraped = split_failed_quotes(pages).filter("ok").select(
        "symbol", F.col("fetched_at").alias("ts"), F.lit(1).alias("_q"), F.lit(0).alias("_r"))
    sent = records.select("key", "ts", "partition", "offset").distinct().select(
        F.col("key").alias("symbol"), "ts", F.lit(0).alias("_q"), F.lit(1).alias("_r"))
    # Grouping the union, unlike a join, also keeps records without a key.
    totals = (scraped.unionByName(sent).groupBy("symbol", "ts")
              .agg(F.sum("_q").alias("quotes"), F.sum("_r").alias("records")))
    outcome = (F.when(F.col("quotes") == 0, "unknown")
               .when(F.col("records") < F.col("quotes"), "lost").otherwise("repeated"))
    return totals.filter("quotes <> records").withColumn("outcome", outcome)


def polling_rounds(pages: DataFrame, period_seconds: int = 10) -> DataFrame:
    """Fetches, failures, delay and duration of every polling round, and rounds missed before it."""
    period = int(period_seconds) * 1_000_000
    day = F.to_date("round_at")
    rounds = (split_failed_quotes(pages, keep=("round_at",)).groupBy("round_at")
              .agg(F.count(F.lit(1)).alias("fetches"), F.count_if(~F.col("ok")).alias("failed"),
                   F.unix_micros(F.min("fetched_at")).alias("_first"),
                   F.unix_micros(F.max("fetched_at")).alias("_last"))
              .withColumn("_due", F.unix_micros("round_at")).withColumn("_day", day))
    # The round before a day's first one is the last of an earlier day: only one
    # row per day is ordered as a whole.
    days = (pages.groupBy(day.alias("_day")).agg(F.unix_micros(F.max("round_at")).alias("_end"))
            .select("_day", F.lag("_end").over(Window.orderBy("_day")).alias("_day_before")))
    before = F.coalesce(F.lag("_due").over(Window.partitionBy("_day").orderBy("_due")), F.col("_day_before"))
    return rounds.join(days, "_day").withColumn("_before", before).select(
        "round_at", "fetches", "failed",
        F.floor((F.col("_first") - F.col("_due")) / 1000).alias("delay_ms"),
        F.floor((F.col("_last") - F.col("_first")) / 1000).alias("took_ms"),
        (F.col("_last") >= F.col("_due") + period).alias("overran"),
        F.coalesce(F.expr(f"(_due - _before - 1) div {period}L"), F.lit(0).cast("long")).alias("missed_before"))


def quote_history(records: DataFrame) -> DataFrame:
    """Each symbol's quotes numbered in time order, retried sends counted as one quote.

    Records with the same key, payload and time are one quote; ``sends`` tells
    how many offsets it has and ``partition`` where it first arrived.
    """
    sends = (records.filter("key IS NOT NULL").groupBy("key", "value", "ts", "partition", "offset")
             .agg(F.min("appended_at").alias("appended_at")))
    quotes = valid_quotes(
        sends.groupBy("key", "value", "ts")
        .agg(F.count(F.lit(1)).alias("sends"),
             F.min(F.struct("appended_at", "partition", "offset")).alias("first"))
    ).withColumn("_day", F.to_date("ts"))
    # Quotes are ordered within a day and numbered on from the days before, so
    # that no task holds the whole history of a busy symbol.
    earlier = Window.partitionBy("key").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = (quotes.groupBy("key", "_day").agg(F.count(F.lit(1)).alias("_n"))
            .select("key", "_day", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")))
    within = F.row_number().over(Window.partitionBy("key", "_day").orderBy("ts", "first"))
    return quotes.join(days, ["key", "_day"]).select(
        F.col("key").alias("symbol"), (F.col("_before") + within).alias("position"), "ts", "name",
        "price", "sends", F.col("first.partition").alias("partition"))


def lost_quotes(pages: DataFrame, records: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """The record of every scraped quote that the topic lacks, with its ``fetch_id``.

    Of several fetches of a symbol at the same time, the last ones are taken for lost, as many as records are missing.
    """
    sent = (records.select("key", "ts", "partition", "offset").distinct().groupBy("key", "ts")
            .agg(F.count(F.lit(1)).alias("_sent")).withColumnRenamed("key", "symbol").withColumnRenamed("ts", "fetched_at"))
    place = F.row_number().over(Window.partitionBy("symbol", "fetched_at").orderBy("fetch_id"))
    quotes = split_failed_quotes(pages).filter("ok").withColumn("_place", place)
    return (quotes.join(sent, ["symbol", "fetched_at"], "left").filter("_place > coalesce(_sent, 0)")
            .withColumn("_time", capture_time("fetched_at", zone))
            .select("fetch_id", F.col("symbol").alias("key"), payload(time="_time").alias("value"),
                    F.col("fetched_at").alias("ts")))


@lru_cache(maxsize=100_000)
def key_hash(key: str) -> int:
    """The 32-bit MurmurHash2 by which Kafka's producer deals keys to partitions, without its sign."""
    data, step, low = key.encode(), 0x5BD1E995, 0xFFFFFFFF
    value = 0x9747B28C ^ len(data)
    whole = len(data) & ~3
    for at in range(0, whole, 4):
        word = int.from_bytes(data[at:at + 4], "little") * step & low
        value = value * step & low ^ (word ^ word >> 24) * step & low
    if data[whole:]:
        value = (value ^ int.from_bytes(data[whole:], "little")) * step & low
    value = (value ^ value >> 13) * step & low
    return (value ^ value >> 15) & 0x7FFFFFFF


def repartition_topic(records: DataFrame, partitions: int = 8) -> DataFrame:
    """Every record once, on the partition its key belongs to, numbered in the order of arrival.

    ``old_partition`` and ``old_offset`` tell where it came from.  Records without a key keep
    their partition, modulo the new number of partitions.
    """

    @F.pandas_udf("int")
    def dealt(keys: pd.Series) -> pd.Series:
        return keys.map(lambda key: key_hash(key) % partitions, na_action="ignore").astype("Int32")

    old = ["appended_at", "old_partition", "old_offset"]
    rows = (records.dropDuplicates(["partition", "offset"])
            .withColumnsRenamed({"partition": "old_partition", "offset": "old_offset"})
            .withColumn("partition", F.coalesce(dealt("key"), F.pmod("old_partition", F.lit(partitions))).cast("int"))
            .withColumn("_minute", F.date_trunc("minute", "appended_at")))
    # Records are ordered within a minute and numbered on from the minutes before,
    # so that no task holds a whole partition.
    earlier = Window.partitionBy("partition").orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = (rows.groupBy("partition", "_minute").agg(F.count(F.lit(1)).alias("_n"))
               .select("partition", "_minute", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")))
    within = F.row_number().over(Window.partitionBy("partition", "_minute").orderBy(*old))
    return rows.join(minutes, ["partition", "_minute"]).select(
        "key", "value", "ts", "partition", (F.col("_before") + within - 1).alias("offset"), "old_partition", "old_offset")
