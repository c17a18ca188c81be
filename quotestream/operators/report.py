"""Printed result lines of the consumer, as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotestream.functions.lines import average_line, count_line, short_count_line


def count_lines(stats: DataFrame) -> DataFrame:
    """``Key: <name>, Count: <n> (Window: <end>)`` per window result."""
    return stats.select("name", "window_end_ms", count_line().alias("line"))


def average_lines(stats: DataFrame) -> DataFrame:
    """``Key: <name>, Price_avg: <avg> (Window: <end>)`` per window result."""
    return stats.select("name", "window_end_ms", average_line().alias("line"))


def short_count_lines(stats: DataFrame) -> DataFrame:
    """``<name>: <n>`` per window result."""
    return stats.select("name", "window_end_ms", short_count_line().alias("line"))


def console_report(stats: DataFrame) -> DataFrame:
    """Both lines, count and average, of every window result.

    The two lines come from one pass over the results (a generator, not a
    union that would compute the results twice).
    """
    pair = F.array(
        F.struct(F.lit("count").alias("kind"), count_line().alias("line")),
        F.struct(F.lit("average").alias("kind"), average_line().alias("line")))
    return (stats.select("name", "window_end_ms", F.inline(pair)))
