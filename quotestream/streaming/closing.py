"""Print each window's lines once, with final figures, when the window closes.

Windows follow the time a record reached the topic, which never runs back, so
no record is late.  A quiet topic does not move the clock; time marks do.  They
are rows without a payload in a folder of their own, read beside the topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotestream.functions.lines import average_line, count_line
from quotestream.operators.decode import classify_messages
from quotestream.operators.windows import WINDOW_SECONDS
from quotestream.sources.console import print_lines

_MARKS = "value STRING, appended_at TIMESTAMP"
CLOSED_WINDOWS = ("name STRING, window_end_ms BIGINT, quote_count BIGINT, price_avg DOUBLE, "
                  "count_line STRING, average_line STRING")


def mark_time(spark: SparkSession, marks: str, at: DataFrame | None = None) -> None:
    """Add time marks (``appended_at``); without any, only make the folder of marks."""
    rows = spark.createDataFrame([], _MARKS) if at is None else at.select(
        F.lit(None).cast("string").alias("value"), "appended_at")
    rows.write.mode("append").parquet(marks)


def _print_closed(closed: DataFrame, batch_id: int, report: str) -> None:
    path = f"{report.rstrip('/')}/batch_id={batch_id}"
    closed.write.mode("overwrite").parquet(path)
    written = closed.sparkSession.read.schema(CLOSED_WINDOWS).parquet(path)
    print_lines(written.select(F.explode(F.array("count_line", "average_line")).alias("line")))


def run_printed_windows(records: DataFrame, marks: str, report: str, checkpoint: str,
                        trigger: dict | None = None, seconds: int = WINDOW_SECONDS):
    """Start the consumer over records with ``appended_at``; returns the query.

    Windows are written to ``report`` and printed when the clock passes their
    end; an open window is neither.
    """
    clock = records.sparkSession.readStream.schema(_MARKS).parquet(marks)
    timed = (records.select("value", "appended_at").unionByName(clock)
             .withWatermark("appended_at", "0 seconds"))
    closed = (classify_messages(timed).filter("error IS NULL")
              .groupBy(F.window("appended_at", f"{int(seconds)} seconds").alias("w"), "name")
              .agg(F.count(F.lit(1)).alias("quote_count"), F.avg("price").alias("price_avg"))
              .select("name", F.unix_millis("w.end").alias("window_end_ms"), "quote_count", "price_avg")
              .select("*", count_line().alias("count_line"), average_line().alias("average_line")))
    writer = (closed.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: _print_closed(df, bid, report)))
    return (writer.trigger(**trigger) if trigger else writer).start()
