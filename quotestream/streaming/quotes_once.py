"""The consumer for topics with retried sends: every quote counts once.

Records with the same key, payload and time are one quote, whatever their offset
and however far apart they arrive.  The quotes counted so far are kept as a table
cut into stretches of record time.  A batch looks only at the stretches that its
records fall in, adds the quotes that are new there and computes the results of
these stretches again, with exact averages.  Any order, batching, stop or restart
therefore gives the same results to the last bit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quotestream.functions.exactsum import exact_averages
from quotestream.functions.timecols import window_end_ms
from quotestream.operators.decode import classify_messages
from quotestream.operators.windows import WINDOW_SECONDS
from quotestream.streaming.stretches import own_folder, read_latest, read_stretches, replace_stretches

#: Record time covered by one stretch; windows must not reach over its end.
STRETCH_SECONDS = 600

_QUOTES = "name STRING, price DOUBLE, ts TIMESTAMP, digest STRING, stretch BIGINT, batch_id BIGINT"
_RESULTS = "name STRING, window_end_ms BIGINT, quote_count BIGINT, price_avg DOUBLE, stretch BIGINT"
_OUTCOMES = "valid BIGINT, rejected BIGINT"


def count_batch(batch: DataFrame, batch_id: int, out: str, seconds: int = WINDOW_SECONDS) -> None:
    """Add one batch of records to the results under ``out``; adding it again changes nothing."""
    spark = batch.sparkSession
    folder = own_folder(spark, out)
    quotes, results = f"{folder}/quotes", f"{folder}/results"
    decoded = (classify_messages(batch.select("key", "value", "ts"))
               .withColumn("stretch", F.floor(F.unix_micros("ts") / (STRETCH_SECONDS * 1_000_000)).cast("long")).persist())
    try:
        # The outcomes are counted while the touched stretches are looked up, not in a pass of their own.
        outcomes = Observation()
        seen = decoded.observe(outcomes, F.count_if(F.col("error").isNull()).alias("valid"),
                               F.count_if(F.col("error").isNotNull()).alias("rejected"))
        touched = [r.stretch for r in seen.groupBy("stretch").agg(F.count_if(F.col("error").isNull()).alias("n")).collect()
                   if r.n]
        counts = outcomes.get
        (spark.createDataFrame([(counts.get("valid", 0), counts.get("rejected", 0))], _OUTCOMES).coalesce(1)
         .write.mode("overwrite").parquet(f"{folder}/outcomes/batch_id={batch_id}"))
        if not touched:
            return
        # A key that is null leaves no field behind, unlike one that is a text.
        digest = F.sha2(F.to_json(F.struct("key", "value")), 256)
        valid = (decoded.where("error is null").select("name", "price", "ts", digest.alias("digest"), "stretch")
                 .dropDuplicates(["stretch", "ts", "digest"]))
        before = read_stretches(spark, quotes, touched, _QUOTES).where(F.col("batch_id") < batch_id)
        new = valid.join(before.select("stretch", "ts", "digest"), ["stretch", "ts", "digest"], "left_anti")
        replace_stretches(new.withColumn("batch_id", F.lit(batch_id).cast("long")), quotes, "stretch", "batch_id")
    finally:
        decoded.unpersist()
    rows = read_stretches(spark, quotes, touched, _QUOTES).withColumn("window_end_ms", window_end_ms("ts", seconds))
    replace_stretches(exact_averages(rows, ["stretch", "name", "window_end_ms"]), results, "stretch")


def run_quotes_once(records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                    seconds: int = WINDOW_SECONDS):
    """Start the consumer over a stream of topic records; returns the query."""
    if STRETCH_SECONDS % seconds:
        raise ValueError(f"windows must divide {STRETCH_SECONDS} seconds")
    writer = (records.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: count_batch(df, bid, out, seconds)))
    return (writer.trigger(**trigger) if trigger else writer).start()


def results(spark: SparkSession, out: str) -> DataFrame:
    """Current count and average per name and window."""
    return read_latest(spark, out, "results", _RESULTS).drop("stretch")


def outcomes(spark: SparkSession, out: str) -> DataFrame:
    """Valid and rejected records of every batch."""
    return read_latest(spark, out, "outcomes", _OUTCOMES + ", batch_id BIGINT")
