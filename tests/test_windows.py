"""Window counts and averages against hand cases and a plain-Python version."""

import datetime as dt
import math
import os
from collections import defaultdict

import pytest

import bruteforce as B
from compare import diff_multisets
from quotestream.operators import report as rep
from quotestream.operators import windows as win
from quotestream.sources.tables import read_table

T0 = dt.datetime(2024, 1, 1)


def _msg(spark, rows):
    data = [(None, f'{{"name":"{n}","price":"{p}"}}', T0 + dt.timedelta(seconds=s), 0, i)
            for i, (n, p, s) in enumerate(rows)]
    return spark.createDataFrame(data, "key string, value string, ts timestamp, "
                                       "partition int, offset long")


FIXTURE = [("A", "1,000.00", 0), ("A", "1,001.00", 4), ("B", "50.25", 5), ("A", "-", 6),
           ("A", "1,005.00", 9.999999), ("A", "990.00", 10), ("B", "50.75", 35)]


def test_fixture_windows(spark):
    got = sorted(tuple(r) for r in win.window_stats(_msg(spark, FIXTURE)).collect())
    assert got == [("A", 1704067210000, 3, 1002.0), ("A", 1704067220000, 1, 990.0),
                   ("B", 1704067210000, 1, 50.25), ("B", 1704067240000, 1, 50.75)]


def test_fixture_lines(spark):
    stats = win.window_stats(_msg(spark, FIXTURE)).filter("name = 'A' and quote_count = 3")
    assert rep.count_lines(stats).first().line == "Key: A, Count: 3 (Window: 1704067210000)"
    assert rep.average_lines(stats).first().line == \
        "Key: A, Price_avg: 1002.0 (Window: 1704067210000)"
    assert rep.short_count_lines(stats).first().line == "A: 3"
    kinds = sorted(r.kind for r in rep.console_report(stats).collect())
    assert kinds == ["average", "count"]


def test_window_boundaries(spark):
    m = _msg(spark, [("A", "1", 10), ("A", "2", 9.999999)])
    rows = sorted(win.assign_windows(m).collect(), key=lambda r: r.offset)
    assert rows[0].window_start == T0 + dt.timedelta(seconds=10)
    assert rows[0].window_end == T0 + dt.timedelta(seconds=20)
    assert rows[1].window_end == T0 + dt.timedelta(seconds=10)


def test_nan_and_infinities(spark):
    m = _msg(spark, [("A", "NaN", 0), ("A", "1", 1), ("B", "Infinity", 0),
                     ("B", "-Infinity", 1), ("C", "Infinity", 0), ("C", "5", 1)])
    got = {r.name: r.price_avg for r in win.window_stats(m).collect()}
    assert math.isnan(got["A"]) and math.isnan(got["B"]) and got["C"] == math.inf


def _brute_stats(pdf, seconds, key="name"):
    acc = defaultdict(lambda: [0, 0.0])
    for value, ts, k in zip(pdf["value"], pdf["ts"], pdf["key"]):
        name, price, error = B.decode(value)
        if error is not None or (key == "key" and k is None):
            continue
        u = ts.value // 1000
        end = (u // (seconds * 1_000_000) + 1) * seconds * 1000
        g = acc[(name if key == "name" else k, end)]
        g[0] += 1
        g[1] += price
    return [(k[0], k[1], n, s / n) for k, (n, s) in acc.items()]


@pytest.mark.parametrize("seconds", [10, 3600])
def test_window_stats_match_plain_python(spark, data_root, seconds):
    m = read_table(spark, os.path.join(data_root, "odd"), "messages")
    got = [tuple(r) for r in win.window_stats(m, seconds).collect()]
    want = _brute_stats(m.toPandas(), seconds)
    assert not diff_multisets(got, want)
    total = sum(r[2] for r in got)
    from quotestream.operators.decode import valid_quotes
    assert total == valid_quotes(m).count()


def test_backfill_defaults_equal_window_stats(spark, data_root):
    m = read_table(spark, os.path.join(data_root, "sf0.001"), "messages")
    a = [tuple(r) for r in win.backfill_window_stats(m).collect()]
    b = [tuple(r) for r in win.window_stats(m).collect()]
    assert not diff_multisets(a, b)
    part = win.backfill_window_stats(m, "2026-05-05 00:00:00", "2026-05-06 00:00:00")
    assert part.filter("window_end_ms <= 1777939200000 or window_end_ms > 1778025600000") \
        .count() == 0


def test_capture_lag_and_event_time(spark):
    # Made-up payload times at UTC+8; the record is 1.5 s after capture.
    rows = [("1.TW", '{"name":"A","price":"1","time":"09:00:01"}',
             dt.datetime(2026, 5, 4, 1, 0, 2, 500000), 0, 0),
            ("1.TW", '{"name":"A","price":"3","time":"23:59:59"}',
             dt.datetime(2026, 5, 4, 16, 0, 0, 200000), 0, 1),
            ("1.TW", '{"name":"A","price":"2","time":12}',
             dt.datetime(2026, 5, 4, 1, 0, 3), 0, 2),
            ("1.TW", '{"name":"A","price":"2","time":"24:00:00"}',
             dt.datetime(2026, 5, 4, 1, 0, 3), 0, 3)]
    m = spark.createDataFrame(rows, "key string, value string, ts timestamp, "
                                    "partition int, offset long")
    got = {r.offset: (r.time, r.lag_ms) for r in win.capture_lag(m).collect()}
    assert got[0] == ("09:00:01", 1500)
    assert got[1] == ("23:59:59", 1200)
    assert got[2] == (None, None)
    assert got[3] == ("24:00:00", None)
    ev = sorted(tuple(r) for r in win.event_time_window_stats(m).collect())
    assert ev == [("A", 1777856410000, 1, 1.0), ("A", 1777910400000, 1, 3.0)]


def test_price_range_fixture(spark):
    m = _msg(spark, [("A", "12", 3), ("A", "10", 1), ("A", "15", 2), ("A", "11", 4),
                     ("B", "NaN", 0), ("B", "7", 1), ("C", "NaN", 0), ("D", "-Infinity", 5),
                     ("D", "Infinity", 6), ("A", "-", 0)])
    got = {r.name: r for r in win.window_price_range(m).collect()}
    a = got["A"]
    assert (a.quote_count, a.price_avg, a.price_min, a.price_max) == (4, 12.0, 10.0, 15.0)
    assert (a.price_open, a.price_close) == (10.0, 11.0)
    b = got["B"]
    assert b.price_min == 7.0 and math.isnan(b.price_max) and math.isnan(b.price_open)
    assert b.price_close == 7.0
    assert math.isnan(got["C"].price_min) and math.isnan(got["C"].price_max)
    d = got["D"]
    assert (d.price_min, d.price_max, d.price_open, d.price_close) == \
        (-math.inf, math.inf, -math.inf, math.inf)


def _brute_price_range(pdf, seconds=10):
    groups = defaultdict(list)
    for value, ts, part, off in zip(pdf["value"], pdf["ts"], pdf["partition"], pdf["offset"]):
        name, price, error = B.decode(value)
        if error is not None:
            continue
        u = ts.value // 1000
        end = (u // (seconds * 1_000_000) + 1) * seconds * 1000
        groups[(name, end)].append((u, part, off, price))
    out = []
    for (name, end), quotes in groups.items():
        prices = [q[3] for q in quotes]
        numbers = [p for p in prices if not math.isnan(p)]
        # NaN ranks above every number, as Spark orders doubles.
        low = min(numbers) if numbers else math.nan
        high = math.nan if len(numbers) < len(prices) else max(numbers)
        quotes.sort(key=lambda q: q[:3])
        out.append((name, end, len(prices), sum(prices) / len(prices), low, high,
                    quotes[0][3], quotes[-1][3]))
    return out


def test_price_range_matches_plain_python(spark, data_root):
    for folder in ("odd", "sf0.001"):
        m = read_table(spark, os.path.join(data_root, folder), "messages")
        got = [tuple(r) for r in win.window_price_range(m).collect()]
        assert not diff_multisets(got, _brute_price_range(m.toPandas())), folder
        stats = {(r.name, r.window_end_ms): (r.quote_count, r.price_avg)
                 for r in win.window_stats(m).collect()}
        assert {(r[0], r[1]): (r[2], r[3]) for r in got}.keys() == stats.keys()


def _brute_close_changes(pdf):
    by_name = defaultdict(list)
    for name, end, _n, _avg, _lo, _hi, _open, close in _brute_price_range(pdf):
        by_name[name].append((end, close))
    out = []
    for name, windows in by_name.items():
        windows.sort()
        for (pe, pc), (e, c) in zip(windows, windows[1:]):
            out.append((name, e, c, pe, pc, c - pc))
    return out


def test_close_changes_fixture(spark):
    # Windows of A at 10 s, 20 s and 60 s; B has one window only.
    m = _msg(spark, [("A", "10", 1), ("A", "12", 3), ("A", "11", 15), ("A", "20", 55),
                     ("B", "5", 2)])
    for block in (1, 2, 8640):
        got = sorted(tuple(r) for r in win.window_close_changes(m, block_windows=block).collect())
        assert got == [("A", 1704067220000, 11.0, 1704067210000, 12.0, -1.0),
                       ("A", 1704067260000, 20.0, 1704067220000, 11.0, 9.0)], block


@pytest.mark.parametrize("block", [1, 3, 8640])
def test_close_changes_match_plain_python(spark, data_root, block):
    for folder in ("odd", "sf0.001"):
        m = read_table(spark, os.path.join(data_root, folder), "messages")
        got = [tuple(r) for r in win.window_close_changes(m, block_windows=block).collect()]
        assert not diff_multisets(got, _brute_close_changes(m.toPandas())), (folder, block)
