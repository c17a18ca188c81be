"""Odd inputs that must not stop a job or lose results; all rows are made up for the tests."""

import datetime as dt
import os

import pytest
from compare import diff_multisets
from pyspark.sql import functions as F

from quotestream.functions.html import ElementSpec, first_texts
from quotestream.functions.timecols import capture_instant
from quotestream.operators.decode import decode_messages
from quotestream.plans import jobs, queries as q
from quotestream.schemas import MESSAGES
from quotestream.sources import jdbc


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_streams_read_a_table_folder(spark, data_root, tmp_path):
    source = os.path.join(data_root, "sf0.001", "messages.parquet")
    spark.read.parquet(source).repartition(3).write.parquet(str(tmp_path / "messages.parquet"))
    want = _rows(q.window_stats(spark, os.path.join(data_root, "sf0.001")))
    got = jobs.analytics_job(spark, str(tmp_path)).select("name", "window_end_ms", "quote_count", "price_avg")
    assert want and not diff_multisets(_rows(got), want)
    assert jobs.closed_windows(spark, str(tmp_path)).count() > 0


def test_topic_of_rejects_gives_an_empty_result(spark, tmp_path):
    rows = [("k", "not json", dt.datetime(2026, 5, 4, 2), 0, k) for k in range(3)]
    spark.createDataFrame(rows, MESSAGES).write.parquet(str(tmp_path / "messages.parquet"))
    assert jobs.analytics_job(spark, str(tmp_path)).collect() == []


def test_rows_staged_twice_leave_one_per_key(spark, tmp_path):
    settings = jdbc.JdbcSettings(f"jdbc:derby:{tmp_path}/db;create=true",
                                 driver="org.apache.derby.jdbc.EmbeddedDriver")
    once = spark.createDataFrame([("a", k, 0.1) for k in range(20)], "name string, window_end_ms long, price_avg double")
    again = once.withColumn("price_avg", F.lit(0.1 + 1e-16 * 3))
    jdbc.upsert_table(once.union(again), settings, "STATS", ["name", "window_end_ms"])
    back = jdbc.read_table(spark, settings, "STATS", "window_end_ms")
    assert back.rdd.getNumPartitions() > 1
    assert sorted(r.window_end_ms for r in back.collect()) == list(range(20))


@pytest.mark.parametrize("odd", ["<![foo[x]]>", "<![if x]>", "<![ if", "<!DOCTYPE [<!x", "<?p", "</"])
def test_odd_markup_does_not_stop_a_page(odd):
    name = ElementSpec("h1")
    assert first_texts(f"<h1>A &amp; B</h1>{odd}", [name]) == ["A & B"]
    assert first_texts(f"<h1>A</h1>{odd}", [name, ElementSpec("h2")]) == ["A", None]


def test_time_with_a_line_feed_is_no_time(spark):
    rows = [("09:30:00",), ("09:30:00\n",), ("9:30:00",)]
    at = F.lit("2026-05-04 02:00:00").cast("timestamp")
    got = spark.createDataFrame(rows, "t string").select(capture_instant(F.col("t"), at)).collect()
    assert [r[0] is None for r in got] == [False, True, True]


def test_quoted_infinity_is_no_price(spark):
    values = [r'{"name":"a","price":"\"Infinity\""}', '{"name":"a","price":"Infinity"}', '{"name":"a","price":1e999}']
    rows = [("k", v, None, 0, k) for k, v in enumerate(values)]
    got = decode_messages(spark.createDataFrame(rows, MESSAGES)).orderBy("offset").collect()
    assert [r.error for r in got] == ["bad_price", None, None]
