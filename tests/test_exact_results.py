"""Quotes counted once with exact averages, open windows, and mended topics, against plain Python."""

import datetime as dt
import math
import os
import random
from collections import defaultdict
from fractions import Fraction

from pyspark.sql import functions as F

from quotestream import schemas
from quotestream.functions.exactsum import exact_averages
from quotestream.operators import delivery as dlv
from quotestream.operators.decode import valid_quotes
from quotestream.plans import jobs
from quotestream.sources.tables import read_table
from quotestream.streaming import quotes_once


def nearest(values):
    if not all(map(math.isfinite, values)):
        return sum(v for v in values if not math.isfinite(v))
    total = sum(map(Fraction, values))
    try:
        return total.numerator / total.denominator
    except OverflowError:
        return math.inf if total > 0 else -math.inf


def same(a, b):
    return a == b or math.isnan(a) and math.isnan(b)


def test_sums_are_the_nearest_double(spark):
    rng = random.Random(2)
    special = [0.0, -0.0, 5e-324, -5e-324, 2.0 ** -900, 1.7e308, -1.7e308, 2.0 ** 53, 1.0, 0.1, -0.3, 1e16, 1e-300]
    groups = [[rng.choice(special) if rng.random() < 0.4 else rng.uniform(-1, 1) * 10.0 ** rng.randint(-320, 307)
               for _ in range(rng.randint(1, 12))] for _ in range(300)]
    groups += [[2.0 ** k, 2.0 ** k * (1 - 2.0 ** -53), 3.0] for k in range(-1000, 1000, 37)]
    groups += [[math.inf, 1.0], [math.inf, -math.inf], [math.nan, 2.0], [1.7e308] * 3, [0.1] * 10]
    rows = [(i, v) for i, g in enumerate(groups) for v in g]
    rng.shuffle(rows)
    got = exact_averages(spark.createDataFrame(rows, "g int, price double").repartition(5), ["g"]).collect()
    assert len(got) == len(groups)
    for r in got:
        assert r.quote_count == len(groups[r.g]) and same(r.price_avg, nearest(groups[r.g]) / r.quote_count), groups[r.g]


def expected_once(messages):
    quotes = valid_quotes(messages.select("key", "value", "ts").distinct().withColumn("value_", F.col("value"))).distinct()
    prices = defaultdict(list)
    for r in quotes.withColumn("us", F.unix_micros("ts")).collect():
        prices[r.name, r.us // 10_000_000 * 10_000 + 10_000].append(r.price)
    return {k: (len(v), nearest(v) / len(v)) for k, v in prices.items()}


def check_once(got, want):
    got = {(r.name, r.window_end_ms): (r.quote_count, r.price_avg) for r in got.collect()}
    assert got.keys() == want.keys() and all(got[k][0] == n and same(got[k][1], a) for k, (n, a) in want.items())


def test_any_batching_counts_each_quote_once(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "odd")
    records = read_table(spark, folder, "live_messages")
    want = expected_once(records)
    check_once(jobs.count_quotes_once(spark, folder), want)
    source, out = str(tmp_path / "in"), str(tmp_path / "out")

    def run(checkpoint, files):
        stream = spark.readStream.schema(schemas.TABLES["live_messages"]).option("maxFilesPerTrigger", files).parquet(source)
        quotes_once.run_quotes_once(stream, out, str(tmp_path / checkpoint), {"availableNow": True}).awaitTermination()

    assert quotes_once.results(spark, out).collect() == []
    records.where("offset % 2 = 0").repartition(2).write.mode("append").parquet(source)
    run("a", 1)
    records.repartition(2).write.mode("append").parquet(source)
    run("a", 1)
    check_once(quotes_once.results(spark, out), want)
    seen = quotes_once.outcomes(spark, out)
    assert seen.count() == 4
    assert seen.agg(F.sum(F.col("valid") + F.col("rejected"))).first()[0] == spark.read.parquet(source).count()
    # A batch run twice, as after a stop before its progress was saved, and a start without saved progress.
    for _ in range(2):
        quotes_once.count_batch(records.where("partition < 3"), 4, out)
    check_once(quotes_once.results(spark, out), want)
    run("b", 9)
    check_once(quotes_once.results(spark, out), want)


def test_open_windows_end_after_the_clock(spark, data_root):
    folder = os.path.join(data_root, "odd")
    records = read_table(spark, folder, "live_messages")
    for delay in (60, 200):
        clock = records.agg(F.unix_micros(F.max("ts"))).first()[0] // 1000 - delay * 1000
        sums = defaultdict(list)
        for r in valid_quotes(records.select("value", "ts")).withColumn("us", F.unix_micros("ts")).collect():
            end = r.us // 10_000_000 * 10_000 + 10_000
            if end > clock:
                sums[r.name, end].append(r.price)
        got = {(r.name, r.window_end_ms): r for r in jobs.open_windows(spark, folder, delay).collect()}
        assert sums and got.keys() == sums.keys()
        for k, prices in sums.items():
            total = sum(prices)
            assert got[k].quote_count == len(prices)
            assert same(got[k].price_sum, total) or math.isclose(got[k].price_sum, total, rel_tol=1e-12)


def test_repartitioned_topic(spark, data_root):
    assert dlv.key_hash("9001.TW") % 8 == 6 and dlv.key_hash("9002.TW") % 8 == 2
    folder = os.path.join(data_root, "odd")
    rows = {(r.partition, r.offset): r for r in read_table(spark, folder, "live_messages").collect()}
    for partitions in (8, 3):
        dealt = defaultdict(list)
        for r in rows.values():
            dealt[(r.partition if r.key is None else dlv.key_hash(r.key)) % partitions].append(r)
        want = {(p, i): (r.key, r.value, r.ts, r.partition, r.offset) for p, group in dealt.items()
                for i, r in enumerate(sorted(group, key=lambda r: (r.appended_at, r.partition, r.offset)))}
        got = jobs.write_repartitioned_topic(spark, folder, partitions).collect()
        assert len(got) == len(want)
        assert {(r.partition, r.offset): (r.key, r.value, r.ts, r.old_partition, r.old_offset) for r in got} == want
