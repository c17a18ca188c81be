"""Reference SQL for the queries whose result plain SQL can state exactly.

Written for DuckDB over the input tables registered as views under their
names; the tests run each one beside the Spark query and compare.  Queries
that need the strict JSON payload rules (decoding, windows of valid quotes)
have no entry here; they are checked against a plain-Python decoder.
"""

# Edge characters trimmed from watchlist lines: every code point up to U+0020.
_EDGE = "chr(0)" + "".join(f" || chr({i})" for i in range(1, 0x21))

READ_MESSAGES_SQL = """
SELECT key, value, ts, "partition", "offset" FROM messages
"""

DISTINCT_MESSAGES_SQL = """
SELECT DISTINCT key, value, ts, "partition", "offset" FROM messages
"""

WINDOW_END_MS_SQL = """
SELECT "partition", "offset", ts,
       (epoch_us(ts) // 10000000 + 1) * 10000 AS window_end_ms
FROM messages
"""

TOPIC_OFFSETS_SQL = """
SELECT "partition",
       min("offset") AS min_offset,
       max("offset") AS max_offset,
       count(*) AS records,
       count(DISTINCT "offset") AS distinct_offsets,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing_offsets,
       min(ts) AS first_ts,
       max(ts) AS last_ts
FROM messages GROUP BY "partition"
"""

OUT_OF_ORDER_RECORDS_SQL = """
WITH d AS (SELECT DISTINCT "partition", "offset", key, ts FROM messages),
p AS (
  SELECT *, max(ts) OVER (PARTITION BY "partition" ORDER BY "offset"
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM d)
SELECT "partition", "offset", key, ts,
       (epoch_us(prior) - epoch_us(ts)) // 1000 AS behind_ms
FROM p WHERE ts < prior
"""

KEYS_ON_SEVERAL_PARTITIONS_SQL = """
SELECT key AS symbol,
       list_sort(list(DISTINCT "partition")) AS partitions,
       count(*) AS records
FROM messages WHERE key IS NOT NULL
GROUP BY key HAVING count(DISTINCT "partition") >= 2
"""

LATEST_STORED_STATS_SQL = """
SELECT name, window_end_ms,
       arg_max(quote_count, (updated_at, quote_count)) AS quote_count,
       arg_max(price_avg, (updated_at, quote_count)) AS price_avg,
       max(updated_at) AS updated_at,
       count(*) AS writes
FROM stored_stats GROUP BY name, window_end_ms
"""

STORED_STATS_CONFLICTS_SQL = """
WITH v AS (
  SELECT name, window_end_ms, quote_count,
         CASE WHEN isnan(price_avg) THEN 'NaN' ELSE CAST(price_avg AS VARCHAR) END AS avg_key,
         updated_at
  FROM stored_stats)
SELECT name, window_end_ms,
       count(*) AS writes,
       count(DISTINCT (quote_count, avg_key)) AS versions,
       min(quote_count) AS min_count,
       max(quote_count) AS max_count,
       min(updated_at) AS first_updated,
       max(updated_at) AS last_updated
FROM v GROUP BY name, window_end_ms
HAVING count(DISTINCT (quote_count, avg_key)) >= 2
"""

STORED_STATS_ROLLUP_SQL = """
WITH latest AS (
  SELECT name, window_end_ms,
         arg_max(quote_count, (updated_at, quote_count)) AS quote_count,
         arg_max(price_avg, (updated_at, quote_count)) AS price_avg
  FROM stored_stats GROUP BY name, window_end_ms)
SELECT name,
       ((window_end_ms - 1) // 3600000 + 1) * 3600000 AS hour_end_ms,
       count(*) AS windows,
       sum(quote_count) AS quote_count,
       CASE WHEN sum(quote_count) = 0 THEN NULL
            ELSE sum(quote_count * price_avg) / sum(quote_count) END AS price_avg
FROM latest GROUP BY 1, 2
"""

NORMALIZE_WATCHLIST_SQL = f"""
WITH t AS (SELECT line_no, list_name, trim(line, {_EDGE}) AS t FROM watchlist_lines)
SELECT line_no, list_name, upper(t) AS symbol
FROM t WHERE t <> '' AND lower(t) <> 'done'
"""

DROPPED_WATCHLIST_LINES_SQL = f"""
WITH t AS (SELECT line_no, line, trim(line, {_EDGE}) AS t FROM watchlist_lines)
SELECT line_no, line, CASE WHEN t = '' THEN 'blank' ELSE 'end_word' END AS reason
FROM t WHERE t = '' OR lower(t) = 'done'
"""

UNIQUE_WATCH_SYMBOLS_SQL = f"""
WITH t AS (SELECT line_no, list_name, trim(line, {_EDGE}) AS t FROM watchlist_lines),
s AS (SELECT line_no, list_name, upper(t) AS symbol FROM t
      WHERE t <> '' AND lower(t) <> 'done')
SELECT symbol, count(*) AS lines, list_sort(list(DISTINCT list_name)) AS lists,
       min(line_no) AS first_line_no
FROM s GROUP BY symbol
"""

QUOTE_URL_SQL = f"""
WITH t AS (SELECT line_no, trim(line, {_EDGE}) AS t FROM watchlist_lines)
SELECT line_no, upper(t) AS symbol,
       'https://quotes.example.test/quote/' || upper(t) AS url
FROM t WHERE t <> '' AND lower(t) <> 'done'
"""

POLL_WATCHLIST_SQL = f"""
WITH t AS (SELECT line_no, trim(line, {_EDGE}) AS t FROM watchlist_lines),
s AS (SELECT line_no, upper(t) AS symbol FROM t WHERE t <> '' AND lower(t) <> 'done')
SELECT r.tick, TIMESTAMP '2026-05-04 01:00:00' + r.tick * INTERVAL 10 SECOND AS due_at,
       s.line_no, s.symbol
FROM s, (SELECT range AS tick FROM range(3)) r
"""

CAPTURE_TIME_SQL = """
SELECT fetch_id, strftime(fetched_at + INTERVAL 8 HOUR, '%H:%M:%S') AS time
FROM quote_pages
"""

# Prices in the scraped table are plain decimals, so dropping a d/f suffix
# and casting states the same rule as the library's parser.
CLEAN_PRICE_SQL = f"""
WITH t AS (SELECT quote_id, price, trim(replace(price, ',', ''), {_EDGE}) AS t
           FROM raw_quotes)
SELECT quote_id, price,
       CASE WHEN regexp_full_match(t, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?')
            THEN TRY_CAST(regexp_replace(t, '[dDfF]$', '') AS DOUBLE)
            WHEN t = 'NaN' THEN CAST('NaN' AS DOUBLE)
            WHEN regexp_full_match(t, '[+-]?Infinity') THEN CAST(t AS DOUBLE)
       END AS price_value
FROM t
"""

DECODE_RAW_QUOTES_SQL = f"""
WITH t AS (SELECT quote_id, symbol, name, trim(replace(price, ',', ''), {_EDGE}) AS t
           FROM raw_quotes),
v AS (
  SELECT quote_id, symbol, name,
         CASE WHEN regexp_full_match(t, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?')
              THEN TRY_CAST(regexp_replace(t, '[dDfF]$', '') AS DOUBLE)
              WHEN t = 'NaN' THEN CAST('NaN' AS DOUBLE)
              WHEN regexp_full_match(t, '[+-]?Infinity') THEN CAST(t AS DOUBLE)
         END AS price_value
  FROM t)
SELECT quote_id, symbol, name, price_value,
       CASE WHEN price_value IS NULL THEN 'bad_price' END AS error
FROM v
"""
