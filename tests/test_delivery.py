"""Quotes followed from polling rounds to the topic, on small made-up rows."""

import datetime as dt

from quotestream import schemas
from quotestream.operators import decode, delivery
from quotestream.streaming import closing, ingest

START = dt.datetime(2026, 5, 4, 23, 59, 50, tzinfo=dt.timezone.utc)
# A made-up page in the layout that the scraper expects.
PAGE = '<h1 class="C($c-link-text)">{}</h1><span class="Fz(32px) Fw(b)">{}</span>'


def at(seconds):
    return START + dt.timedelta(seconds=seconds)


def pages(spark, rows):
    """Rows of (symbol, name or None for a failed fetch, seconds fetched, seconds due)."""
    return spark.createDataFrame(
        [(i, s, "u", PAGE.format(n, "5.0") if n else None, at(f), None if n else "timeout", at(r))
         for i, (s, n, f, r) in enumerate(rows)], schemas.POLLED_PAGES)


def records(spark, rows):
    """Rows of (key, value, seconds of ts, partition, offset, seconds of arrival)."""
    return spark.createDataFrame(
        [(k, v, at(t), p, o, at(a)) for k, v, t, p, o, a in rows], schemas.LIVE_MESSAGES)


def quote(price, name="N"):
    return f'{{"name":"{name}","price":"{price}"}}'


def test_audit_finds_lost_repeated_and_unknown_records(spark):
    polled = pages(spark, [("A", "a", 1, 0), ("B", "b", 1, 0), ("C", "c", 1, 0), ("D", None, 1, 0)])
    sent = records(spark, [("A", "x", 1, 0, 0, 2), ("A", "x", 1, 0, 0, 2), ("B", "x", 1, 0, 1, 2),
                           ("B", "x", 1, 1, 0, 3), ("D", "x", 1, 1, 1, 3), (None, None, 1, 1, 2, 3)])
    got = {(r.symbol, r.quotes, r.records, r.outcome)
           for r in delivery.delivery_audit(polled, sent).collect()}
    assert got == {("B", 1, 2, "repeated"), ("C", 1, 0, "lost"), ("D", 0, 1, "unknown"),
                   (None, 0, 1, "unknown")}


def test_rounds_tell_delay_overrun_and_missed_rounds_across_days(spark):
    polled = pages(spark, [("A", "a", 0.2505, 0), ("B", None, 3, 0), ("A", "a", 42, 30), ("A", "a", 44, 43)])
    got = [tuple(r)[1:] for r in delivery.polling_rounds(polled).orderBy("round_at").collect()]
    assert got == [(2, 1, 250, 2749, False, 0), (1, 0, 12000, 0, True, 2), (1, 0, 1000, 0, False, 1)]


def test_history_numbers_quotes_across_days_and_partitions(spark):
    sent = records(spark, [
        ("A", quote(2), 20, 1, 0, 21), ("A", quote(1), 1, 0, 0, 2), ("A", quote(1), 1, 2, 7, 1.5),
        ("A", quote(3), 20, 0, 5, 20.5), ("A", quote(3), 20, 0, 5, 20.5), ("A", "{", 21, 0, 6, 22),
        (None, quote(9), 1, 0, 9, 2), ("A", None, 1, 0, 8, 2)])
    got = [(r.symbol, r.position, r.price, r.sends, r.partition)
           for r in delivery.quote_history(sent).orderBy("position").collect()]
    assert got == [("A", 1, 1.0, 2, 2), ("A", 2, 3.0, 1, 0), ("A", 3, 2.0, 1, 1)]


def test_repair_takes_unescaped_names_whole(spark):
    rows = {'{"name":"a "b" \\c\n", "price":"1,000", "time":"t"}': (True, 'a "b" \\c\n', 1000.0),
            '{"name":""x"", "price":"-", "time":"t"}': (False, None, None),
            '{"name":""x"", "price":"1", "time":"t"}\n': (False, None, None),
            '{"name":"", "price":"7", "time":"t"", "price":"NaN", "time":""}':
                (True, '", "price":"7", "time":"t"', float("nan")),
            None: (False, None, None)}
    msgs = spark.createDataFrame([("k", v, START, 0, i) for i, v in enumerate(rows)], schemas.MESSAGES)
    got = {r.offset: (r.repaired, r.name, r.price)
           for r in decode.repair_rejected_messages(msgs).collect()}
    # The fourth payload begins with a whole object followed by more text; it counts only if it is a reject.
    rejected = {r.offset for r in decode.rejected_messages(msgs).collect()}
    assert set(got) == rejected and {0, 1, 4} <= rejected
    assert {i: str(got[i]) for i in got} == {i: str(w) for i, w in enumerate(rows.values()) if i in rejected}


def test_each_window_is_reported_once_when_the_clock_passes_it(spark, tmp_path):
    source, marks, report = (str(tmp_path / n) for n in ("in", "marks", "report"))
    closing.mark_time(spark, marks)

    def consume():
        stream = spark.readStream.schema(schemas.LIVE_MESSAGES).parquet(source)
        closing.run_printed_windows(stream, marks, report, str(tmp_path / "c"),
                                    {"availableNow": True}).awaitTermination()
        return sorted((r.name, r.quote_count, r.price_avg) for r in
                      spark.read.schema(closing.CLOSED_WINDOWS).parquet(report).collect())

    records(spark, [("A", quote(1), -500, 0, 0, 1), ("A", quote(9, "M"), 0, 0, 1, 12)]).write.parquet(source)
    assert consume() == [("N", 1, 1.0)]
    records(spark, [("A", quote(3, "M"), 0, 0, 2, 13)]).write.mode("append").parquet(source)
    assert consume() == [("N", 1, 1.0)]
    closing.mark_time(spark, marks, spark.createDataFrame([(at(20),)], "appended_at timestamp"))
    assert consume() == [("M", 2, 6.0), ("N", 1, 1.0)]


def test_page_ingest_resumes_without_loss_or_repeats(spark, tmp_path):
    source, out, failed = (str(tmp_path / n) for n in ("in", "out", "failed"))

    def run():
        ingest.run_page_ingest(spark.readStream.schema(schemas.POLLED_PAGES).parquet(source), out, failed,
                               str(tmp_path / "c"), {"availableNow": True}).awaitTermination()

    pages(spark, [("A", "a", 1, 0), ("A", "a", 1, 0), ("B", None, 1, 0)]).write.parquet(source)
    run()
    pages(spark, [("A", 'q"', 11, 10)]).write.mode("append").parquet(source)
    run()
    got = sorted((r.key, r.value) for r in spark.read.parquet(out).collect())
    first = ("A", '{"name":"a","price":"5.0","time":"07:59:51"}')
    assert got == sorted([first, first, ("A", '{"name":"q\\"","price":"5.0","time":"08:00:01"}')])
    assert [r.error for r in spark.read.parquet(failed).collect()] == ["timeout"]
