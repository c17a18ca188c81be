"""Stored results: latest writes, conflicts, roll-up, merge and reconcile."""

import datetime as dt
import math

from quotestream.operators import stored as st

T = dt.datetime(2026, 5, 3, 1, 0, 0)


def _stored(spark, rows):
    return spark.createDataFrame(
        [(n, w, c, a, T + dt.timedelta(seconds=s)) for n, w, c, a, s in rows],
        "name string, window_end_ms long, quote_count long, price_avg double, "
        "updated_at timestamp")


def test_latest_and_conflicts(spark):
    s = _stored(spark, [("A", 10000, 1, 5.0, 0), ("A", 10000, 2, 6.0, 5),
                        ("A", 20000, 1, math.nan, 0), ("A", 20000, 1, math.nan, 3),
                        ("B", 10000, 3, 1.0, 7), ("B", 10000, 4, 2.0, 7)])
    latest = {(r.name, r.window_end_ms): r for r in st.latest_stored_stats(s).collect()}
    assert latest[("A", 10000)].quote_count == 2 and latest[("A", 10000)].writes == 2
    assert math.isnan(latest[("A", 20000)].price_avg)
    assert latest[("B", 10000)].quote_count == 4
    conflicts = {(r.name, r.window_end_ms): r for r in st.stored_stats_conflicts(s).collect()}
    assert set(conflicts) == {("A", 10000), ("B", 10000)}
    assert conflicts[("A", 10000)].versions == 2


def test_rollup_weights_by_count(spark):
    s = _stored(spark, [("A", 3600000, 1, 10.0, 0), ("A", 3590000, 3, 20.0, 0),
                        ("A", 3610000, 2, 1.0, 0), ("B", 3600000, 0, 1.0, 0)])
    got = {(r.name, r.hour_end_ms): r for r in
           st.stored_stats_rollup(st.latest_stored_stats(s)).collect()}
    assert got[("A", 3600000)].quote_count == 4 and got[("A", 3600000)].price_avg == 17.5
    assert got[("A", 7200000)].windows == 1
    assert got[("B", 3600000)].price_avg is None


def test_merge_is_idempotent(spark):
    stored = st.latest_stored_stats(_stored(spark, [("A", 10000, 1, 5.0, 0),
                                                     ("B", 10000, 2, 6.0, 0)]))
    new = spark.createDataFrame([("A", 10000, 9, 9.0), ("C", 20000, 1, 1.0)],
                                "name string, window_end_ms long, quote_count long, "
                                "price_avg double")
    once = st.merge_window_stats(new, stored)
    twice = st.merge_window_stats(new, once)
    a = sorted(tuple(r) for r in once.collect())
    assert a == [("A", 10000, 9, 9.0, "new"), ("B", 10000, 2, 6.0, "stored"),
                 ("C", 20000, 1, 1.0, "new")]
    assert sorted(tuple(r) for r in twice.collect()) == a


def test_reconcile(spark):
    stored = st.latest_stored_stats(_stored(spark, [
        ("A", 10000, 1, 5.0, 0), ("B", 10000, 2, 6.0, 0), ("C", 20000, 1, math.nan, 0),
        ("D", 90000, 1, 1.0, 0), ("E", 30000, 1, 1.0, 0)]))
    new = spark.createDataFrame(
        [("A", 10000, 1, 5.0 * (1 + 1e-12)), ("B", 10000, 2, 6.5), ("C", 20000, 1, 1.0),
         ("F", 30000, 1, 1.0)],
        "name string, window_end_ms long, quote_count long, price_avg double")
    got = {r.name: r.status for r in st.reconcile_stored_stats(stored, new).collect()}
    assert got == {"B": "differs", "C": "differs", "E": "stored_only", "F": "new_only"}
