"""The price history against a plain walk over each symbol's quotes, in any order and batching."""

import datetime as dt
import json
import math
import random
from collections import defaultdict

from pyspark.sql import functions as F

from quotestream import schemas
from quotestream.functions import dealing
from quotestream.streaming import price_periods

START = dt.datetime(2026, 5, 4, 1)


def same(a, b):
    return a == b or math.isnan(a) and math.isnan(b)


def made_up_records(rng):
    """Records of three symbols with few prices, long pauses, repeated times, and payloads without a price."""
    rows = []
    for offset in range(900):
        symbol = rng.choice(["A", "A", "A", "b", "", None])
        # Some hours lie in two folders of the table, some quotes right at the start of a block.
        seconds = rng.choice([rng.randrange(0, 40_000), rng.randrange(0, 67) * 600, 17_900 + rng.randrange(200)])
        price = rng.choice(["10", "10.0", "10", "0", "-0", "NaN", "11", "-"])
        rows.append((symbol, json.dumps({"name": rng.choice("xy"), "price": price, "time": "09:00:00"}),
                     START + dt.timedelta(seconds=seconds), rng.randrange(3), offset))
    return rows + rows[:40]


def expected(rows):
    single = {}
    for key, value, ts, partition, offset in rows:
        price = json.loads(value)["price"]
        if key is not None and price != "-":
            single[key, ts] = max(single.get((key, ts), (-1, -1, "")), (partition, offset, price))
    by_symbol = defaultdict(list)
    for (key, ts), (_, _, price) in sorted(single.items()):
        runs = by_symbol[key]
        if runs and same(runs[-1][0], float(price)):
            runs[-1][2] = ts
            runs[-1][3] += 1
        else:
            runs.append([float(price), ts, ts, 1])
    return {(key, run[1]): (run[0], following[1] if following else None, run[2], run[3])
            for key, runs in by_symbol.items() for run, following in zip(runs, [*runs[1:], None])}


def check(got, want):
    got = {(r.symbol, r.valid_from): (r.price, r.valid_to, r.last_seen, r.quotes) for r in got.collect()}
    assert got.keys() == want.keys()
    for key, (price, *rest) in want.items():
        assert same(got[key][0], price) and list(got[key][1:]) == rest, key


def test_history_is_the_same_after_any_batches_and_restarts(spark, tmp_path):
    rng = random.Random(4)
    rows = made_up_records(rng)
    want = expected(rows)
    schema = "key string, value string, ts timestamp, partition int, offset bigint"
    rng.shuffle(rows)
    source, out, checkpoint = (str(tmp_path / name) for name in ("topic", "out", "checkpoint"))
    for part in (rows[:500], rows[500:520], rows[520:]):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(source)
        # Every part is read by a consumer that starts again from its saved progress.
        stream = spark.readStream.schema(schemas.TABLES["messages"]).parquet(source)
        price_periods.run_price_periods(stream, out, checkpoint, {"availableNow": True}).awaitTermination()
    check(price_periods.periods(spark, out), want)
    again = str(tmp_path / "again")
    price_periods.add_batch(spark.createDataFrame(rows, schema), 0, again)
    price_periods.add_batch(spark.createDataFrame(rows, schema), 0, again)
    check(price_periods.periods(spark, again), want)


def test_no_records_give_an_empty_history(spark, tmp_path):
    schema = "key string, value string, ts timestamp, partition int, offset bigint"
    price_periods.add_batch(spark.createDataFrame([], schema), 0, str(tmp_path / "out"))
    assert price_periods.periods(spark, str(tmp_path / "out")).collect() == []


def test_runs_are_found_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(dealing, "ROWS", 100)
    quotes = spark.range(2000).select(
        F.concat(F.lit("S"), F.col("id") % 50).alias("symbol"), F.timestamp_seconds(F.col("id")).alias("ts"),
        F.lit(0).alias("partition"), F.col("id").alias("offset"), F.col("id").cast("double").alias("price"),
        F.floor(F.col("id") / 5000).alias("stretch"))
    runs = price_periods.price_runs(quotes)
    tasks = [r["count"] for r in runs.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(tasks) == 2000 and max(tasks) <= 500
