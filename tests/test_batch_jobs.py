"""Batch jobs that write their tables: quarantine, quote split, producer, backfill, merge."""

import os

import pytest

from compare import diff_multisets
from quotestream import schemas
from quotestream.operators import decode as dec
from quotestream.operators import pages as pg
from quotestream.operators import report as rep
from quotestream.operators import stored as st
from quotestream.operators import windows as win
from quotestream.plans import jobs
from quotestream.plans import queries as q
from quotestream.sources.tables import read_table


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_quarantine_holds_every_reject(spark, data_root, tmp_path):
    d = os.path.join(data_root, "odd")
    out = str(tmp_path / "quarantine")
    got = jobs.quarantine_rejected_messages(spark, d, quarantine=out)
    want = dec.rejected_messages(read_table(spark, d, "messages"))
    assert not diff_multisets(_rows(got), _rows(want))
    stored = spark.read.schema(schemas.REJECTS).parquet(out)
    assert stored.count() == want.count() > 0


def test_quotes_and_failures_are_two_tables(spark, data_root, tmp_path):
    d = os.path.join(data_root, "odd")
    quotes, failures = str(tmp_path / "quotes"), str(tmp_path / "failures")
    got = jobs.deliver_quotes_and_failures(spark, d, quotes=quotes, failures=failures)
    want = pg.split_failed_quotes(read_table(spark, d, "quote_pages"))
    assert not diff_multisets(_rows(got), _rows(want.select(*got.columns)))
    good = spark.read.parquet(quotes)
    bad = spark.read.parquet(failures)
    assert "error" not in good.columns and "name" not in bad.columns
    assert good.count() == want.filter("ok").count()
    assert bad.count() == want.filter("not ok").count()
    assert good.count() + bad.count() == read_table(spark, d, "quote_pages").count()


@pytest.mark.parametrize("span", [("2026-05-05 00:00:00", "2026-05-06 00:00:00"), (None, None)])
def test_backfill_keeps_other_stored_windows(spark, data_root, tmp_path, span):
    d = os.path.join(data_root, "sf0.001")
    out = str(tmp_path / "backfilled")
    got = jobs.backfill_stored_stats(spark, d, *span, results=out)
    want = win.backfill_window_stats(read_table(spark, d, "messages"), *span)
    assert not diff_multisets(_rows(got), _rows(want))
    keys = ["name", "window_end_ms"]
    table = spark.read.schema(schemas.WINDOW_STATS).parquet(out)
    stored = q.latest_stored_stats(spark, d).select(*keys, "quote_count", "price_avg")
    others = stored.join(want, keys, "left_anti")
    assert others.count() > 0
    assert not diff_multisets(_rows(table.join(want, keys, "left_anti").select(*others.columns)), _rows(others))
    assert table.count() == others.count() + want.count()


def test_backfill_defaults_equal_window_stats(spark, data_root, tmp_path):
    d = os.path.join(data_root, "odd")
    got = jobs.backfill_stored_stats(spark, d, results=str(tmp_path / "all"))
    assert not diff_multisets(_rows(got), _rows(q.window_stats(spark, d)))


def test_merge_is_written_back_and_idempotent(spark, data_root, tmp_path):
    d = os.path.join(data_root, "sf0.001")
    got = jobs.upsert_stored_stats(spark, d, results=str(tmp_path / "merged"))
    want = q.results_upsert(spark, d)
    assert not diff_multisets(_rows(got), _rows(want))
    again = st.merge_window_stats(q.window_stats(spark, d), got.drop("source"))
    assert not diff_multisets(_rows(again.drop("source")), _rows(got.drop("source")))


def test_console_report_rows(spark, data_root, tmp_path):
    d = os.path.join(data_root, "odd")
    got = jobs.print_console_report(spark, d, report=str(tmp_path / "report"))
    want = rep.console_report(q.window_stats(spark, d))
    assert not diff_multisets(_rows(got), _rows(want))
    assert got.count() == 2 * q.window_stats(spark, d).count()
