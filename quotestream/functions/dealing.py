"""Deal rows into tasks of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows of a task, about.
ROWS = 250_000


def deal(rows: DataFrame, *keys: str) -> DataFrame:
    """Rows of the same keys in one task, and about ``ROWS`` rows in each.

    Left to itself, Spark sizes tasks by compressed bytes.  Offsets, times and
    prices in order compress so well that one task would get millions of rows,
    which need many times that memory once they are sorted.  Counting the rows of a
    Parquet table reads only its footers.
    """
    return rows.repartition(max(-(-rows.count() // ROWS), 1), *keys)
