"""Market-quote analytics on Spark.

A watchlist of ticker symbols is polled, quote pages are fetched and scraped,
quotes travel as JSON records on a topic, and a consumer validates them and
counts and averages prices per display name and 10-second window.  Every step
is a DataFrame transformation that serves batch tables and Structured
Streaming alike; reading and writing sit at the edges in ``sources``.

Layout:

* ``functions``  column expressions (price parsing, JSON text, window labels,
  report lines, watchlist trimming, HTML text extraction helper)
* ``operators``  DataFrame -> DataFrame steps (decode, windows, topic audits,
  stored results, watchlist, pages)
* ``sources``    table, topic, JDBC, HTTP and console readers and writers
* ``streaming``  long-running producer and consumer jobs
* ``plans``      named end-to-end queries over a folder of tables
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans"]
