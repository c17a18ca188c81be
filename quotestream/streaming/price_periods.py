"""A history table of each symbol's price and the time it held, kept by a running consumer.

A period is a longest run of successive quotes of a symbol with one price.  To
find the price at some moment, take the symbol's period with ``valid_from`` at or
before it and ``valid_to`` after it or null; a feed that is frozen shows as a
period whose ``quotes`` and ``last_seen`` grow while its price stays.

A late quote may split, join or move periods, so quotes are kept as well.  A batch
adds its quotes and works out again only the stretches of record time they fall
in.  There, runs are found within short blocks, so a busy symbol is never ordered
in one piece.  Only the first and last run of a block can go on in another one;
``periods`` joins those when the table is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotestream.functions.dealing import deal
from quotestream.operators.decode import valid_quotes
from quotestream.streaming.partials import matching
from quotestream.streaming.stretches import own_folder, read_latest, read_stretches, replace_stretches

#: Record time of one folder of the tables, and of one block in which runs are found.
STRETCH_SECONDS, BLOCK_SECONDS = 6 * 3600, 600

_QUOTES = "symbol STRING, ts TIMESTAMP, partition INT, offset BIGINT, price DOUBLE, stretch BIGINT, batch_id BIGINT"
_RUNS = ("symbol STRING, price DOUBLE, valid_from TIMESTAMP, valid_to TIMESTAMP, last_seen TIMESTAMP, "
         "quotes BIGINT, first_in_block BOOLEAN, stretch BIGINT")


def _since(ts: str, seconds: int):
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000)).cast("long")


def _numbered(rows: DataFrame, starts, *keys: str) -> DataFrame:
    """Rows with ``run``, which counts the starts up to each row of its keys in order of time."""
    return rows.withColumn("run", F.sum(F.when(starts, 1).otherwise(0)).over(Window.partitionBy(*keys).orderBy("ts")))


def price_runs(quotes: DataFrame) -> DataFrame:
    """Runs of one price within each block; ``valid_to`` is null for a block's last run.

    Of quotes with the same symbol and time, the one with the greatest partition,
    then offset, counts.
    """
    keys = ["stretch", "block", "symbol"]
    # Dealing the quotes by these keys serves all the steps below.
    placed = deal(quotes.withColumn("block", _since("ts", BLOCK_SECONDS)), *keys)
    single = placed.groupBy(*keys, "ts").agg(
        F.max(F.struct("partition", "offset", "price")).getField("price").alias("price"))
    before = F.lag("price").over(Window.partitionBy(*keys).orderBy("ts"))
    marked = single.withColumn("starts", ~F.col("price").eqNullSafe(before))
    runs = _numbered(marked, F.col("starts"), *keys).groupBy(*keys, "run").agg(
        F.min_by("price", "ts").alias("price"), F.min("ts").alias("valid_from"), F.max("ts").alias("last_seen"),
        F.count(F.lit(1)).alias("quotes"))
    following = F.lead("valid_from").over(Window.partitionBy(*keys).orderBy("run"))
    return runs.select("symbol", "price", "valid_from", following.alias("valid_to"), "last_seen", "quotes",
                       (F.col("run") == 1).alias("first_in_block"), "stretch")


def join_runs(runs: DataFrame) -> DataFrame:
    """Periods from the runs of all blocks.

    Runs inside a block are periods as they are.  The others, at most two for
    each symbol and block, are joined where the price goes on in the next block.
    """
    columns = ["symbol", "price", "valid_from", "valid_to", "last_seen", "quotes"]
    at_edge = F.col("first_in_block") | F.col("valid_to").isNull()
    edges = deal(runs.where(at_edge).withColumn("ts", F.col("valid_from")), "symbol")
    before = F.lag("price").over(Window.partitionBy("symbol").orderBy("ts"))
    marked = edges.withColumn("starts", ~F.col("first_in_block") | ~F.col("price").eqNullSafe(before))
    joined = _numbered(marked, F.col("starts"), "symbol").groupBy("symbol", "run").agg(
        F.min_by("price", "ts").alias("price"), F.min("ts").alias("valid_from"),
        F.max_by("valid_to", "ts").alias("valid_to"), F.max("last_seen").alias("last_seen"),
        F.sum("quotes").alias("quotes"))
    following = F.lead("valid_from").over(Window.partitionBy("symbol").orderBy("run"))
    return runs.where(~at_edge).select(*columns).unionByName(
        joined.withColumn("valid_to", F.coalesce("valid_to", following)).select(*columns))


def add_batch(batch: DataFrame, batch_id: int, out: str) -> None:
    """Add one batch of topic records to the history under ``out``; adding it again changes nothing.

    Records without a key, and those that don't decode, play no part.
    """
    spark = batch.sparkSession
    folder = own_folder(spark, out)
    new = (valid_quotes(batch.select("key", "value", "ts", "partition", "offset").where("key is not null"))
           .select(F.col("key").alias("symbol"), "ts", "partition", "offset", "price",
                   _since("ts", STRETCH_SECONDS).alias("stretch"), F.lit(batch_id).cast("long").alias("batch_id")))
    replace_stretches(new, f"{folder}/quotes", "stretch", "batch_id")
    touched = [int(path.split("/stretch=")[-1].split("/")[0])
               for path in matching(spark, f"{folder}/quotes/stretch=*/batch_id={batch_id}")]
    if touched:
        quotes = read_stretches(spark, f"{folder}/quotes", touched, _QUOTES).where(F.col("batch_id") <= batch_id)
        replace_stretches(price_runs(quotes), f"{folder}/runs", "stretch")


def run_price_periods(records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None):
    """Start the consumer over a stream of topic records; returns the query."""
    writer = (records.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: add_batch(df, bid, out)))
    return (writer.trigger(**trigger) if trigger else writer).start()


def periods(spark: SparkSession, out: str) -> DataFrame:
    """The history as it stands: one row per symbol and period; the last one has no ``valid_to``."""
    return join_runs(read_latest(spark, out, "runs", _RUNS))
