"""Declared schemas of every table the library reads or writes.

Schemas are always declared, never inferred: a topic export or a stream of
files must not change type because one file happens to look different.
"""

# Records of the quote topic as exported from the broker.
MESSAGES = "key STRING, value STRING, ts TIMESTAMP, partition INT, offset BIGINT"

# One fetch of a quote page; html is null exactly when error is set.
QUOTE_PAGES = (
    "fetch_id BIGINT, symbol STRING, url STRING, html STRING, "
    "fetched_at TIMESTAMP, error STRING"
)

# Quotes as scraped, before they are encoded for the topic.
RAW_QUOTES = "quote_id BIGINT, symbol STRING, name STRING, price STRING, time STRING"

# Lines a user typed to choose symbols.
WATCHLIST_LINES = "line_no BIGINT, list_name STRING, line STRING"

# Window results written earlier by the consumer.
STORED_STATS = (
    "name STRING, window_end_ms BIGINT, quote_count BIGINT, price_avg DOUBLE, "
    "updated_at TIMESTAMP"
)

# The consumer's result.
WINDOW_STATS = "name STRING, window_end_ms BIGINT, quote_count BIGINT, price_avg DOUBLE"

# Rejected topic records kept verbatim with a reason.
REJECTS = (
    "key STRING, value STRING, ts TIMESTAMP, partition INT, offset BIGINT, error STRING"
)

# Page fetches with the time their polling round was due.
POLLED_PAGES = QUOTE_PAGES + ", round_at TIMESTAMP"

# Topic records with the time each reached the topic.
LIVE_MESSAGES = MESSAGES + ", appended_at TIMESTAMP"

TABLES = {
    "messages": MESSAGES,
    "quote_pages": QUOTE_PAGES,
    "raw_quotes": RAW_QUOTES,
    "watchlist_lines": WATCHLIST_LINES,
    "stored_stats": STORED_STATS,
    "polled_pages": POLLED_PAGES,
    "live_messages": LIVE_MESSAGES,
}

MESSAGES_COLUMNS = ["key", "value", "ts", "partition", "offset"]
