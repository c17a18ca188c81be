"""Windows that a consumer has not closed yet, read from the state it saved.

The consumer writes a window's count and price sum when its clock, the greatest
record time read less a delay, reaches the window's end.  What is still open
stays in the checkpoint, where Spark's state reader finds it after a stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotestream.operators.decode import classify_messages
from quotestream.operators.windows import WINDOW_SECONDS


def run_closing_consumer(records: DataFrame, closed: str, checkpoint: str, delay_seconds: int = 60,
                         trigger: dict | None = None, seconds: int = WINDOW_SECONDS):
    """Start a consumer that writes each window to ``closed`` once its clock reaches the end; returns the query."""
    # Rejected records move the clock too, so the watermark comes before the filter.
    timed = records.select("value", "ts").withWatermark("ts", f"{int(delay_seconds)} seconds")
    sums = (classify_messages(timed).where("error is null")
            .groupBy(F.window("ts", f"{int(seconds)} seconds"), "name")
            .agg(F.count(F.lit(1)).alias("quote_count"), F.sum("price").alias("price_sum"))
            .select("name", F.unix_millis("window.end").alias("window_end_ms"), "quote_count", "price_sum"))
    writer = (sums.writeStream.outputMode("append").format("parquet").option("path", closed)
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(**trigger) if trigger else writer).start()


def open_windows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """``name``, ``window_end_ms``, ``quote_count`` and ``price_sum`` of the windows a stopped consumer holds."""
    state = spark.read.format("statestore").load(checkpoint)
    count, total = (F.col(f"value.`{f.name}`") for f in state.schema["value"].dataType.fields[:2])
    return state.select(F.col("key.name").alias("name"), F.unix_millis(F.col("key.window.end")).alias("window_end_ms"),
                        count.alias("quote_count"), total.alias("price_sum"))
