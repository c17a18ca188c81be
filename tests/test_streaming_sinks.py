"""Streaming jobs, restarts, and the topic, JDBC and HTTP edges."""

import datetime as dt
import math
import os
import sys
import tempfile
import time

from pyspark import cloudpickle

from compare import diff_multisets
from quotestream.operators import windows as win
from quotestream.sources import jdbc
from quotestream.sources.http import TOO_LATE, FetchError, fetch_pages
from quotestream.streaming import ingest as ing

T0 = dt.datetime(2024, 1, 1)
SCHEMA = "key string, value string, ts timestamp, partition int, offset long"


def _msgs(spark, rows, first_offset=0):
    data = [("K", f'{{"name":"{n}","price":"{p}"}}', T0 + dt.timedelta(seconds=s), 0,
             first_offset + i) for i, (n, p, s) in enumerate(rows)]
    return spark.createDataFrame(data, SCHEMA)


FIRST = [("A", "1,000.00", 0), ("A", "1,001.00", 4), ("B", "50.25", 5), ("A", "-", 6),
         ("A", "1,005.00", 9.999999), ("A", "990.00", 10), ("B", "50.75", 35)]
SECOND = [("A", "7", 3), ("A", "8", 50)]


def _folder():
    return tempfile.mkdtemp(prefix="qs-test-")


def _read_out(spark, path):
    return sorted(tuple(r) for r in spark.read.schema(
        "name string, window_end_ms long, quote_count long, price_avg double").parquet(path)
        .collect())


def test_jdbc_upsert_is_idempotent(spark):
    url = f"jdbc:derby:{_folder()}/db;create=true"
    s = jdbc.JdbcSettings(url=url, driver="org.apache.derby.jdbc.EmbeddedDriver")
    df = spark.createDataFrame([("A", 1, 1, 2.0), ("B\"'", 2, 3, math.nan),
                                ("C", 3, 1, math.inf)],
                               "name string, window_end_ms long, quote_count long, "
                               "price_avg double")
    jdbc.upsert_table(df, s, "WS", ["name", "window_end_ms"])
    jdbc.upsert_table(df, s, "WS", ["name", "window_end_ms"])
    jdbc.upsert_table(df.filter("name = 'A'").selectExpr("name", "window_end_ms",
                                                          "5L as quote_count",
                                                          "price_avg"),
                      s, "WS", ["name", "window_end_ms"])
    got = sorted(tuple(r) for r in jdbc.read_table(spark, s, "WS").collect())
    assert [g[:3] for g in got] == [("A", 1, 5), ("B\"'", 2, 3), ("C", 3, 1)]
    assert math.isnan(got[1][3]) and got[2][3] == math.inf


# Ship this module's helpers to the Python workers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FakeTransport:
    """Serves made-up pages; one symbol fails."""

    def __call__(self, url):
        if url.endswith("BAD"):
            raise FetchError("HTTP 404")
        return f"<h1 class='C($c-link-text)'>{url[-3:]}</h1><span class='Fz(32px) Fw(b)'>1</span>"


def test_fetch_with_injected_transport(spark):
    req = spark.createDataFrame([("AAA", "http://x/AAA"), ("BAD", "http://x/BAD")],
                                "symbol string, url string")
    got = {r.symbol: r for r in fetch_pages(req, FakeTransport, partitions=2).collect()}
    assert got["BAD"].error == "HTTP 404" and got["BAD"].html is None
    assert "AAA" in got["AAA"].html and got["AAA"].fetched_at is not None


class SlowTransport:
    """Answers after a fifth of a second; one made-up symbol takes far too long."""

    def __call__(self, url):
        time.sleep(20 if url.endswith("SLOW") else 0.2)
        return url[-4:]


def test_round_ends_in_time(spark):
    symbols = [f"S{i:03}" for i in range(300)] + ["SLOW"]
    requests = spark.createDataFrame([(s, "http://x/" + s) for s in symbols], "symbol string, url string")
    fetch_pages(requests.limit(2), SlowTransport, 2).collect()
    began = time.time()
    got = {r.symbol: r for r in ing.live_fetcher(4, SlowTransport, 40, 8)(requests).collect()}
    assert time.time() - began < 10 and len(got) == 301
    assert got.pop("SLOW").error == TOO_LATE
    assert all(r.html == s and r.error is None for s, r in got.items())


def test_export_keeps_names_that_the_database_holds_equal(spark, tmp_path):
    from quotestream.plans import jobs
    names = ["A", "A ", "a", "\u00e9", "e\u0301"]
    _msgs(spark, [(n, str(i), 1) for i, n in enumerate(names)]).write.parquet(str(tmp_path / "messages.parquet"))
    for _ in range(2):
        got = sorted(tuple(r) for r in jobs.export_window_stats(spark, str(tmp_path)).collect() if r[1] == 1704067210000)
        assert got == sorted((n, 1704067210000, 1, float(i)) for i, n in enumerate(names))


def test_ingest_stream_restart(spark):
    root = _folder()
    syms = spark.createDataFrame([(1, "AAA"), (2, "AAA"), (3, "BAD")],
                                 "line_no long, symbol string")
    fetcher = ing.live_fetcher(2, FakeTransport)
    for _ in range(2):
        rounds = ing.rounds_source(spark, "2026-05-04 01:00:00", 10)
        ing.run_ingest(rounds, syms, fetcher, root + "/rec", root + "/fail", root + "/chk",
                       trigger={"availableNow": True}, show_lines=False).awaitTermination()
    rec = spark.read.parquet(root + "/rec").collect()
    assert sorted((r.tick, r.key) for r in rec) == [(0, "AAA"), (1, "AAA")]
    fails = spark.read.parquet(root + "/fail").collect()
    assert sorted((r.tick, r.error) for r in fails) == [(0, "HTTP 404"), (1, "HTTP 404")]


def test_closed_windows_rule_on_odd_rows(spark, data_root):
    from pyspark.sql import functions as F
    from quotestream.operators.decode import valid_quotes
    from quotestream.plans import jobs
    from quotestream.sources.tables import read_table
    d = os.path.join(data_root, "odd")
    m = read_table(spark, d, "messages")
    max_ms = valid_quotes(m).agg(F.unix_millis(F.max("ts"))).first()[0]
    for delay in (0, 30):
        got = [tuple(r) for r in jobs.closed_windows(spark, d, delay).collect()]
        want = [tuple(r) for r in win.window_stats(m)
                .filter(F.col("window_end_ms") <= max_ms - delay * 1000).collect()]
        assert not diff_multisets(got, want), delay


def test_compaction_job_equals_batch_windows(spark, data_root):
    from quotestream.plans import jobs, queries as q
    for d in (os.path.join(data_root, "odd"), os.path.join(data_root, "sf0.001")):
        got = [tuple(r) for r in jobs.compact_window_partials(spark, d).collect()]
        want = [tuple(r) for r in q.window_stats(spark, d).collect()]
        assert got and not diff_multisets(got, want)
