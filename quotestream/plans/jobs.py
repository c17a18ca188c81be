"""Named queries that run a sink or a stream and read the result back.

Each writes under a fresh folder below the session's checkpoint folder
(``spark.checkpoint.dir``), so runs never collide, and returns a lazy
DataFrame over what was written.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotestream import schemas
from quotestream.operators import decode as dec
from quotestream.operators import delivery as dlv
from quotestream.operators import encode as enc
from quotestream.operators import pages as pg
from quotestream.operators import report as rep
from quotestream.operators import stored as st
from quotestream.operators import topic as tp
from quotestream.operators import windows as win
from quotestream.sources.console import print_lines
from quotestream.plans import queries as q
from quotestream.session import ensure_utc, scratch_path
from quotestream.sources import jdbc
from quotestream.sources.tables import read_table, table_path
from quotestream.sources.topic import Topic, read_record_stream, read_records, write_records
from quotestream.streaming import analytics as an
from quotestream.streaming import closing, open_windows as held, price_periods as history, quotes_once

WINDOW_STATS_TABLE = "NAMED_WINDOW_STATS"
QUOTES_TABLE = "QUOTES"


def results_database(spark: SparkSession) -> jdbc.JdbcSettings:
    """The configured results database.

    A local session without ``spark.quotestream.jdbc.url`` gets an embedded
    Derby database in its checkpoint folder, visible only to this process.
    """
    url = spark.conf.get(jdbc.CONF_PREFIX + "url", None)
    if not url and spark.sparkContext.master.startswith("local"):
        path = scratch_path(spark, "results-db")
        if path.startswith("file:"):
            path = path[len("file:"):]
        spark.conf.set(jdbc.CONF_PREFIX + "url", f"jdbc:derby:{path};create=true")
        spark.conf.set(jdbc.CONF_PREFIX + "driver", "org.apache.derby.jdbc.EmbeddedDriver")
    return jdbc.JdbcSettings.from_conf(spark)


def message_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic records written to a record folder and read back unchanged."""
    topic = Topic("parquet", scratch_path(spark, "topic"))
    write_records(read_table(spark, tables_dir, "messages"), topic)
    return read_records(spark, topic)


def publish_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scraped quotes published as topic records, read back with their quote id."""
    topic = Topic("parquet", scratch_path(spark, "topic"))
    records = enc.encode_messages(read_table(spark, tables_dir, "raw_quotes"))
    write_records(records, topic, extra_columns=["quote_id"])
    return spark.read.schema("key STRING, value STRING, quote_id BIGINT") \
        .parquet(topic.location).select("quote_id", "key", "value")


def export_window_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window results stored in the results database and read back.

    A digest stands for the name in the key: databases hold some different
    names equal, such as those that differ by a trailing space.
    """
    settings = results_database(spark)
    stats = q.window_stats(spark, tables_dir).withColumn("name_id", F.sha2("name", 256))
    jdbc.upsert_table(stats, settings, WINDOW_STATS_TABLE, ["name_id", "window_end_ms"], index_keys=True)
    return jdbc.read_table(spark, settings, WINDOW_STATS_TABLE, "window_end_ms").select(
        "name", "window_end_ms", "quote_count", "price_avg")


def export_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid decoded quotes stored once per (partition, offset) and read back."""
    settings = results_database(spark)
    msgs = tp.distinct_messages(read_table(spark, tables_dir, "messages"))
    quotes = dec.valid_quotes(msgs).select(
        "partition", "offset", F.col("key").alias("symbol"), "name", "price", "ts")
    jdbc.upsert_table(quotes, settings, QUOTES_TABLE, ["partition", "offset"],
                      text_columns=["name"])
    return jdbc.read_table(spark, settings, QUOTES_TABLE, "offset").select(
        F.col("partition").cast("int"), F.col("offset").cast("bigint"), "symbol",
        "name", "price", "ts")



def quarantine_rejected_messages(spark: SparkSession, tables_dir: str,
                                 quarantine: str | None = None) -> DataFrame:
    """Rejected topic records written to a quarantine table and read back.

    Each record is kept verbatim with its reason, so a payload problem can be
    inspected and the records replayed once it is fixed.
    """
    quarantine = quarantine or scratch_path(spark, "quarantine")
    dec.rejected_messages(read_table(spark, tables_dir, "messages")) \
        .write.mode("overwrite").parquet(quarantine)
    return spark.read.schema(schemas.REJECTS).parquet(quarantine)


QUOTES_COLUMNS = "fetch_id BIGINT, symbol STRING, fetched_at TIMESTAMP, name STRING, price STRING"
FAILURES_COLUMNS = "fetch_id BIGINT, symbol STRING, fetched_at TIMESTAMP, error STRING"


def deliver_quotes_and_failures(spark: SparkSession, tables_dir: str,
                                quotes: str | None = None,
                                failures: str | None = None) -> DataFrame:
    """Page fetches split into a quotes table and a failures table.

    Pages are scraped once: the split, which no longer holds the markup, is
    persisted for the two writes.  Returns both tables read back as one
    frame with an ``ok`` flag, so every fetch is accounted for.
    """
    quotes = quotes or scratch_path(spark, "quotes")
    failures = failures or scratch_path(spark, "failures")
    split = pg.split_failed_quotes(read_table(spark, tables_dir, "quote_pages")) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    try:
        (split.filter(F.col("ok"))
         .select("fetch_id", "symbol", "fetched_at", "name", "price")
         .write.mode("overwrite").parquet(quotes))
        (split.filter(~F.col("ok"))
         .select("fetch_id", "symbol", "fetched_at", "error")
         .write.mode("overwrite").parquet(failures))
    finally:
        split.unpersist()
    good = spark.read.schema(QUOTES_COLUMNS).parquet(quotes).select(
        "*", F.lit(None).cast("string").alias("error"), F.lit(True).alias("ok"))
    bad = spark.read.schema(FAILURES_COLUMNS).parquet(failures).select(
        "fetch_id", "symbol", "fetched_at", F.lit(None).cast("string").alias("name"),
        F.lit(None).cast("string").alias("price"), "error", F.lit(False).alias("ok"))
    return good.unionByName(bad)


def publish_ingest(spark: SparkSession, tables_dir: str, topic: Topic | None = None,
                   failures: str | None = None) -> DataFrame:
    """The producer as a batch: watched pages scraped, quotes published, failures stored.

    Quotes go to the topic keyed by symbol, with the fetch id beside each
    record; failed fetches and scrapes go to their own table with the
    reason.  Returns the published records and the failures read back, one
    row per fetch of a watched symbol.
    """
    topic = topic or Topic("parquet", scratch_path(spark, "stock"))
    failures = failures or scratch_path(spark, "ingest-failures")
    records = q.ingest_job(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_records(records.filter(F.col("error").isNull()), topic,
                      extra_columns=["fetch_id"])
        (records.filter(F.col("error").isNotNull())
         .select("fetch_id", F.col("key").alias("symbol"),
                 F.col("ts").alias("fetched_at"), "error")
         .write.mode("overwrite").parquet(failures))
    finally:
        records.unpersist()
    published = spark.read.schema("key STRING, value STRING, ts TIMESTAMP, fetch_id BIGINT") \
        .parquet(topic.location).select(
            "fetch_id", "key", "value", "ts", F.lit(None).cast("string").alias("error"))
    failed = spark.read.schema(FAILURES_COLUMNS).parquet(failures).select(
        "fetch_id", F.col("symbol").alias("key"), F.lit(None).cast("string").alias("value"),
        F.col("fetched_at").alias("ts"), "error")
    return published.unionByName(failed)


def backfill_stored_stats(spark: SparkSession, tables_dir: str, start=None, end=None,
                          results: str | None = None) -> DataFrame:
    """Window results recomputed for ``[start, end)`` and put in place of the stored ones.

    Only stored rows of the same name and window are replaced; every other
    stored window stays, also inside the range.  The new table is written to
    ``results``, where ``source`` tells recomputed rows (``new``) from
    ``stored`` ones; the recomputed windows are returned, read back from it.
    """
    results = results or scratch_path(spark, "backfilled")
    recomputed = win.backfill_window_stats(read_table(spark, tables_dir, "messages"),
                                           start, end)
    stored = q.latest_stored_stats(spark, tables_dir)
    st.merge_window_stats(recomputed, stored).write.mode("overwrite").parquet(results)
    back = spark.read.schema(schemas.WINDOW_STATS + ", source STRING").parquet(results)
    return back.filter("source = 'new'").drop("source")


def upsert_stored_stats(spark: SparkSession, tables_dir: str,
                        results: str | None = None) -> DataFrame:
    """New window results merged into the stored results and written back.

    The merged table is written to ``results`` and returned as read back;
    merging the same new results into it again gives the same rows.
    """
    results = results or scratch_path(spark, "merged")
    merged = st.merge_window_stats(q.window_stats(spark, tables_dir),
                                   q.latest_stored_stats(spark, tables_dir))
    merged.write.mode("overwrite").parquet(results)
    return spark.read.schema(schemas.WINDOW_STATS + ", source STRING").parquet(results)


REPORT_COLUMNS = "name STRING, window_end_ms BIGINT, kind STRING, line STRING"


def print_console_report(spark: SparkSession, tables_dir: str,
                         report: str | None = None) -> DataFrame:
    """Both result lines of every window printed in full, and returned as a table.

    The lines are computed once and written to ``report``; the tasks reading
    that table print them, so none passes through the Spark driver or is cut
    short, and the returned rows are exactly the lines printed.
    """
    report = report or scratch_path(spark, "report")
    rep.console_report(q.window_stats(spark, tables_dir)) \
        .write.mode("overwrite").parquet(report)
    lines = spark.read.schema(REPORT_COLUMNS).parquet(report)
    print_lines(lines)
    return lines


def _messages_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    # A file source streams folders; the pattern matches the table as a file and as a folder.
    sep = "" if tables_dir.endswith("/") else "/"
    return read_record_stream(spark, Topic("parquet", f"{tables_dir}{sep}{{messages.parquet}}"))


def analytics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The consumer run as a stream over the topic table until it is consumed.

    Returns its results table, one row per name and window end.
    """
    out = an.AnalyticsOutput(partials=scratch_path(spark, "partials"),
                             rejects=scratch_path(spark, "rejects"),
                             results=scratch_path(spark, "results"))
    query = an.run_analytics(_messages_stream(spark, tables_dir), out,
                             scratch_path(spark, "checkpoint"),
                             trigger={"availableNow": True})
    query.awaitTermination()
    return an.read_results(spark, out.results).drop("window_hour")


def compact_window_partials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The consumer's partials compacted into one snapshot, read back as results.

    The consumer runs over the topic table until it is consumed; then every
    batch's partials are rolled into one snapshot per window hour, and the
    current results are read from the snapshot alone.  They equal the
    results summed from the batch partials.
    """
    out = an.AnalyticsOutput(partials=scratch_path(spark, "partials"),
                             rejects=scratch_path(spark, "rejects"),
                             snapshots=scratch_path(spark, "snapshots"))
    query = an.run_analytics(_messages_stream(spark, tables_dir), out,
                             scratch_path(spark, "checkpoint"),
                             trigger={"availableNow": True}, show_lines=False)
    query.awaitTermination()
    progress = query.lastProgress
    an.compact_partials(spark, out.partials, out.snapshots,
                        upto=progress["batchId"] if progress else None)
    return an.current_window_stats(spark, out.partials, out.snapshots)


def analytics_processing_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The consumer with windows on the wall clock at processing time."""
    out = an.AnalyticsOutput(partials=scratch_path(spark, "partials"),
                             rejects=scratch_path(spark, "rejects"))
    query = an.run_analytics_processing_time(
        _messages_stream(spark, tables_dir), out, scratch_path(spark, "checkpoint"),
        trigger={"availableNow": True})
    query.awaitTermination()
    return an.current_window_stats(spark, out.partials)


def _watermarked(spark: SparkSession, tables_dir: str, delay_seconds: int) -> DataFrame:
    output = scratch_path(spark, "closed-windows")
    query = an.run_watermarked(_messages_stream(spark, tables_dir), output,
                               scratch_path(spark, "checkpoint"), delay_seconds,
                               trigger={"availableNow": True})
    query.awaitTermination()
    return spark.read.schema(
        "name STRING, window_end_ms BIGINT, quote_count BIGINT, price_avg DOUBLE"
    ).parquet(output)


def closed_windows(spark: SparkSession, tables_dir: str,
                   delay_seconds: int = 0) -> DataFrame:
    """Windows the stream has closed, each emitted once in append mode."""
    return _watermarked(spark, tables_dir, delay_seconds)


def watermarked_window_stats(spark: SparkSession, tables_dir: str,
                             delay_seconds: int = 30) -> DataFrame:
    """Append-mode window results with a watermark delay of 30 seconds."""
    return _watermarked(spark, tables_dir, delay_seconds)


def _watched(spark: SparkSession, tables_dir: str) -> DataFrame:
    from quotestream.operators.watchlist import normalize_watchlist
    return normalize_watchlist(read_table(spark, tables_dir, "watchlist_lines"))


def fetch_pages(spark: SparkSession, tables_dir: str, partitions: int = 8) -> DataFrame:
    """One live HTTP fetch of every distinct watched symbol's quote page."""
    from quotestream.operators.watchlist import DEFAULT_BASE_URL
    from quotestream.sources.http import fetch_pages as fetch
    requests = _watched(spark, tables_dir).select("symbol").distinct().select(
        "symbol", F.concat(F.lit(DEFAULT_BASE_URL), F.col("symbol")).alias("url"))
    pages = fetch(requests, partitions=partitions)
    out = scratch_path(spark, "pages")
    pages.write.parquet(out)
    return spark.read.parquet(out)


def fetch_round_in_time(spark: SparkSession, tables_dir: str, period_seconds: float = 10,
                        make_transport=None, partitions: int = 8, at_once: int = 64) -> DataFrame:
    """One polling round of all watched symbols, over before the next one is due.

    Every symbol has a row: its page, or why there is none.  A tenth of the
    period is left for storing the pages.
    """
    from quotestream.operators.watchlist import DEFAULT_BASE_URL
    from quotestream.sources.http import UrllibTransport
    from quotestream.streaming.ingest import live_fetcher
    requests = _watched(spark, tables_dir).select("symbol").distinct().select(
        "symbol", F.concat(F.lit(DEFAULT_BASE_URL), F.col("symbol")).alias("url"))
    fetch = live_fetcher(partitions, make_transport or UrllibTransport, at_once, 0.9 * period_seconds)
    out = scratch_path(spark, "round")
    fetch(requests).write.parquet(out)
    return spark.read.parquet(out)


def _run_rounds(spark, rounds_df, symbols, fetcher, records, failures, checkpoint, n):
    from quotestream.streaming import ingest as ing
    for _ in range(n):
        query = ing.run_ingest(rounds_df, symbols, fetcher, records, failures, checkpoint,
                               trigger={"availableNow": True})
        query.awaitTermination()


def _published(spark: SparkSession, records: str) -> DataFrame:
    return spark.read.schema(
        "key STRING, value STRING, ts TIMESTAMP, tick BIGINT, batch_id BIGINT"
    ).parquet(records)


def ingest_stream(spark: SparkSession, tables_dir: str, rounds: int = 2,
                  period_seconds: int = 10) -> DataFrame:
    """The producer polling live: ``rounds`` rounds, then the records published."""
    import datetime as dt
    from quotestream.streaming import ingest as ing
    records, failures = scratch_path(spark, "records"), scratch_path(spark, "failures")
    start = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    _run_rounds(spark, ing.rounds_source(spark, start, period_seconds),
                _watched(spark, tables_dir), ing.live_fetcher(partitions=8),
                records, failures, scratch_path(spark, "checkpoint"), rounds)
    published = _published(spark, records).select(
        "tick", "key", "value", "ts", F.lit(None).cast("string").alias("error"))
    failed = spark.read.schema(
        "tick BIGINT, symbol STRING, fetched_at TIMESTAMP, error STRING, batch_id BIGINT"
    ).parquet(failures).select("tick", F.col("symbol").alias("key"),
                               F.lit(None).cast("string").alias("value"),
                               F.col("fetched_at").alias("ts"), "error")
    return published.unionByName(failed)


def ingest_restart(spark: SparkSession, tables_dir: str, period_seconds: int = 86400,
                   stop_after: int = 2) -> DataFrame:
    """The producer replaying archived fetches, stopped and restarted midway.

    Rounds are ``period_seconds`` long from the first archived fetch.  After
    ``stop_after`` rounds the job stops; a new start from the same checkpoint
    runs the remaining rounds.  The result is every record published, which
    holds each successful fetch of a watched symbol exactly once.
    """
    import datetime as dt
    from quotestream.streaming import ingest as ing
    archive = read_table(spark, tables_dir, "quote_pages")
    # Two scalars bound the replay: the first and last archived fetch.
    span = archive.agg(F.unix_micros(F.min("fetched_at")).alias("lo"),
                       F.unix_micros(F.max("fetched_at")).alias("hi")).first()
    if span["lo"] is None:
        return _published(spark, scratch_path(spark, "records"))
    us = period_seconds * 1_000_000
    first = span["lo"] - span["lo"] % us
    total = (span["hi"] - first) // us + 1
    start = dt.datetime.fromtimestamp(first / 1e6, dt.timezone.utc)
    records, failures = scratch_path(spark, "records"), scratch_path(spark, "failures")
    checkpoint = scratch_path(spark, "checkpoint")
    fetcher = ing.archive_fetcher(archive, period_seconds)
    symbols = _watched(spark, tables_dir)
    rounds_df = ing.rounds_source(spark, start, period_seconds)
    _run_rounds(spark, rounds_df, symbols, fetcher, records, failures, checkpoint,
                min(stop_after, total))
    # Restart: a new query over the same checkpoint resumes with the next round.
    rounds_df = ing.rounds_source(spark, start, period_seconds)
    _run_rounds(spark, rounds_df, symbols, fetcher, records, failures, checkpoint,
                max(total - stop_after, 0))
    return _published(spark, records)


def _table_stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    # The braces make the path a pattern, which matches the table as a file and as a folder.
    folder, _, file = table_path(tables_dir, name).rpartition("/")
    ensure_utc(spark)
    return spark.readStream.schema(schemas.TABLES[name]).parquet(f"{folder}/{{{file}}}")


REPAIRED = "key STRING, ts TIMESTAMP, partition INT, offset BIGINT, error STRING, name STRING, price DOUBLE"
UNREPAIRED = "key STRING, ts TIMESTAMP, partition INT, offset BIGINT, error STRING"


def deliver_repaired_messages(spark: SparkSession, tables_dir: str, repaired: str | None = None,
                              remaining: str | None = None) -> DataFrame:
    """Rejected records split into a table of recovered quotes and one of remaining rejects."""
    repaired = repaired or scratch_path(spark, "repaired")
    remaining = remaining or scratch_path(spark, "remaining-rejects")
    rows = dec.repair_rejected_messages(read_table(spark, tables_dir, "messages")) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows.filter("repaired").drop("repaired").write.mode("overwrite").parquet(repaired)
        (rows.filter("NOT repaired").drop("repaired", "name", "price")
         .write.mode("overwrite").parquet(remaining))
    finally:
        rows.unpersist()
    good = spark.read.schema(REPAIRED).parquet(repaired).withColumn("repaired", F.lit(True))
    bad = spark.read.schema(UNREPAIRED).parquet(remaining).withColumn("repaired", F.lit(False))
    return good.unionByName(bad, allowMissingColumns=True).select(
        "key", "ts", "partition", "offset", "error", "repaired", "name", "price")


def write_quote_history(spark: SparkSession, tables_dir: str, history: str | None = None) -> DataFrame:
    """Every symbol's quotes in time order, written as a table and read back."""
    history = history or scratch_path(spark, "quote-history")
    rows = dlv.quote_history(read_table(spark, tables_dir, "live_messages"))
    rows.write.mode("overwrite").parquet(history)
    return spark.read.schema(rows.schema).parquet(history)


def analytics_to_database(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The running consumer keeping its results in the results database, read back from there."""
    out = an.AnalyticsOutput(partials=scratch_path(spark, "partials"),
                             rejects=scratch_path(spark, "rejects"),
                             database=results_database(spark),
                             # A table of this run's own: the database may hold earlier runs' results.
                             database_table=f"WINDOW_STATS_{uuid.uuid4().hex[:12]}".upper())
    an.run_analytics(_messages_stream(spark, tables_dir), out, scratch_path(spark, "checkpoint"),
                     trigger={"availableNow": True}, show_lines=False).awaitTermination()
    return jdbc.read_table(spark, out.database, out.database_table, "window_end_ms").select(
        "name", "window_end_ms", "quote_count", "price_avg")


def publish_polled_rounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The producer run over the polled pages round by round; returns the records published."""
    from quotestream.streaming import ingest as ing
    records, failures = scratch_path(spark, "stock"), scratch_path(spark, "failed-fetches")
    ing.run_page_ingest(_table_stream(spark, tables_dir, "polled_pages"), records, failures,
                        scratch_path(spark, "checkpoint"), {"availableNow": True}).awaitTermination()
    return spark.read.schema("key STRING, value STRING").parquet(records).select("key", "value")


def print_windows_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The consumer on arrival time: both lines of each window printed once, when it closes."""
    marks, report = scratch_path(spark, "time-marks"), scratch_path(spark, "closed-windows")
    checkpoint = scratch_path(spark, "checkpoint")
    closing.mark_time(spark, marks)

    def consume() -> None:
        closing.run_printed_windows(_table_stream(spark, tables_dir, "live_messages"), marks, report,
                                    checkpoint, {"availableNow": True}).awaitTermination()

    consume()
    # The clock runs on after the last record, which closes the windows still open.
    last = read_table(spark, tables_dir, "live_messages").agg(F.max("appended_at").alias("appended_at"))
    closing.mark_time(spark, marks, last.select(
        (F.col("appended_at") + F.expr(f"INTERVAL {closing.WINDOW_SECONDS} SECONDS")).alias("appended_at")))
    consume()
    return spark.read.schema(closing.CLOSED_WINDOWS).parquet(report).drop("batch_id")


def count_quotes_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The consumer that counts retried sends once, run over the live records; returns its results."""
    out = scratch_path(spark, "quotes-once")
    quotes_once.run_quotes_once(_table_stream(spark, tables_dir, "live_messages"), out, scratch_path(spark, "checkpoint"),
                                {"availableNow": True}).awaitTermination()
    return quotes_once.results(spark, out)


def price_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The price history consumer, run over the topic; returns each symbol's prices and the time they held."""
    out = scratch_path(spark, "price-periods")
    history.run_price_periods(_table_stream(spark, tables_dir, "messages"), out, scratch_path(spark, "checkpoint"),
                              {"availableNow": True}).awaitTermination()
    return history.periods(spark, out)


def open_windows(spark: SparkSession, tables_dir: str, delay_seconds: int = 60) -> DataFrame:
    """A consumer run over the live records and stopped; returns the windows it has not closed yet."""
    checkpoint = scratch_path(spark, "checkpoint")
    held.run_closing_consumer(_table_stream(spark, tables_dir, "live_messages"), scratch_path(spark, "closed-windows"),
                              checkpoint, delay_seconds, {"availableNow": True}).awaitTermination()
    return held.open_windows(spark, checkpoint)


RESENT = "fetch_id BIGINT, key STRING, value STRING, ts TIMESTAMP"


def resend_lost_quotes(spark: SparkSession, tables_dir: str, topic: Topic | None = None) -> DataFrame:
    """Scraped quotes that the topic lacks, published to ``topic`` with their own time; returns the records sent.

    Records sent by an earlier run into the same topic count as delivered, so a
    run that is started again sends only what is still missing.
    """
    topic = topic or Topic("parquet", scratch_path(spark, "stock"))
    spark.createDataFrame([], RESENT).write.mode("append").parquet(topic.location)
    sent = spark.read.schema(RESENT).parquet(topic.location)
    known = read_table(spark, tables_dir, "live_messages").select("key", "ts", "partition", "offset").unionByName(
        sent.select("key", "ts", F.lit(-1).alias("partition"), F.col("fetch_id").alias("offset")))
    write_records(dlv.lost_quotes(read_table(spark, tables_dir, "polled_pages"), known), topic, ["fetch_id"])
    return spark.read.schema(RESENT).parquet(topic.location)


def write_repartitioned_topic(spark: SparkSession, tables_dir: str, partitions: int = 8,
                              topic: Topic | None = None) -> DataFrame:
    """The live records written as a new topic with each symbol on one partition, and read back."""
    topic = topic or Topic("parquet", scratch_path(spark, "stock"))
    rows = dlv.repartition_topic(read_table(spark, tables_dir, "live_messages"), partitions)
    write_records(rows, topic, ["old_partition", "old_offset"])
    return spark.read.schema(rows.schema).parquet(topic.location)
