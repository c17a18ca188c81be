"""The stored results table: collapse, audit, roll up, merge and reconcile.

The consumer writes one row per (name, window end) and may write a window
again; the latest write is current.  Merges are full outer joins on the
exact key, so a rerun with the same new rows changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOUR_MS = 3_600_000


def latest_stored_stats(stored: DataFrame) -> DataFrame:
    """One row per (name, window end): the latest write and how many there were.

    Ties on ``updated_at`` go to the larger count.  The pick is a max over a
    struct, an ordinary partial aggregate.
    """
    last = F.max(F.struct("updated_at", "quote_count", "price_avg"))
    return (stored.groupBy("name", "window_end_ms")
            .agg(last.alias("_last"), F.count(F.lit(1)).alias("writes"))
            .select("name", "window_end_ms", "_last.quote_count", "_last.price_avg",
                    "_last.updated_at", "writes"))


def stored_stats_conflicts(stored: DataFrame) -> DataFrame:
    """Windows written more than once with different (count, average) pairs.

    NaN equals NaN here, as grouping treats it.
    """
    versions = (stored.groupBy("name", "window_end_ms", "quote_count", "price_avg")
                .agg(F.count(F.lit(1)).alias("n"),
                     F.min("updated_at").alias("t0"), F.max("updated_at").alias("t1")))
    return (versions.groupBy("name", "window_end_ms")
            .agg(F.sum("n").alias("writes"),
                 F.count(F.lit(1)).alias("versions"),
                 F.min("quote_count").alias("min_count"),
                 F.max("quote_count").alias("max_count"),
                 F.min("t0").alias("first_updated"),
                 F.max("t1").alias("last_updated"))
            .filter(F.col("versions") >= 2))


def stored_stats_rollup(latest: DataFrame, hour_ms: int = HOUR_MS) -> DataFrame:
    """Hourly count and count-weighted mean per name from 10-second results.

    A window belongs to the hour holding its last instant, ``end - 1``.
    The mean is NaN when any window's mean is NaN, null when the count is 0.
    """
    last_instant = F.col("window_end_ms") - 1
    hour_end = (last_instant - F.pmod(last_instant, F.lit(hour_ms))) + F.lit(hour_ms)
    g = (latest.groupBy("name", hour_end.alias("hour_end_ms"))
         .agg(F.count(F.lit(1)).alias("windows"),
              F.sum("quote_count").alias("quote_count"),
              F.sum(F.col("quote_count") * F.col("price_avg")).alias("_weighted")))
    return g.select("name", "hour_end_ms", "windows", "quote_count",
                    F.when(F.col("quote_count") != 0,
                           F.col("_weighted") / F.col("quote_count")).alias("price_avg"))


def merge_window_stats(new: DataFrame, stored: DataFrame) -> DataFrame:
    """Stored results with new windows replacing stored ones of the same key.

    ``source`` says which side each row came from.  Running the merge again
    on its own output with the same new rows gives the same rows.
    """
    n = new.select("name", "window_end_ms",
                   F.col("quote_count").alias("_nc"), F.col("price_avg").alias("_na"),
                   F.lit(True).alias("_is_new"))
    s = stored.select("name", "window_end_ms",
                      F.col("quote_count").alias("_sc"), F.col("price_avg").alias("_sa"))
    j = n.join(s, ["name", "window_end_ms"], "full_outer")
    is_new = F.col("_is_new").isNotNull()
    return j.select("name", "window_end_ms",
                    F.when(is_new, F.col("_nc")).otherwise(F.col("_sc")).alias("quote_count"),
                    F.when(is_new, F.col("_na")).otherwise(F.col("_sa")).alias("price_avg"),
                    F.when(is_new, F.lit("new")).otherwise(F.lit("stored")).alias("source"))


def _differs(a, b):
    a_nan, b_nan = F.isnan(a), F.isnan(b)
    both_num = ~a_nan & ~b_nan
    rel = F.abs(a - b) / F.greatest(F.abs(a), F.abs(b))
    return ((a_nan != b_nan)
            | (both_num & (a != b)
               & (F.isnull(rel) | F.isnan(rel) | (rel > F.lit(1e-9)))))


def reconcile_stored_stats(latest: DataFrame, new: DataFrame) -> DataFrame:
    """Windows that differ between stored results and a recomputation.

    Only windows inside the recomputation's range take part.  Status is
    ``stored_only``, ``new_only`` or ``differs``; matching windows are left out.
    """
    # One scalar subquery over the recomputation; Spark reuses its shuffle.
    bounds = new.agg(F.struct(F.min("window_end_ms").alias("lo"),
                              F.max("window_end_ms").alias("hi"))).scalar()
    lo, hi = bounds.getField("lo"), bounds.getField("hi")
    s = (latest.filter((F.col("window_end_ms") >= lo) & (F.col("window_end_ms") <= hi))
         .select("name", "window_end_ms",
                 F.col("quote_count").alias("stored_count"),
                 F.col("price_avg").alias("stored_avg"),
                 F.lit(True).alias("_s")))
    n = new.select("name", "window_end_ms",
                   F.col("quote_count").alias("new_count"),
                   F.col("price_avg").alias("new_avg"),
                   F.lit(True).alias("_n"))
    j = s.join(n, ["name", "window_end_ms"], "full_outer")
    status = (F.when(F.col("_n").isNull(), F.lit("stored_only"))
              .when(F.col("_s").isNull(), F.lit("new_only"))
              .when((F.col("stored_count") != F.col("new_count"))
                    | _differs(F.col("stored_avg"), F.col("new_avg")),
                    F.lit("differs")))
    return (j.withColumn("status", status)
            .filter(F.col("status").isNotNull())
            .select("name", "window_end_ms", "status", "stored_count", "stored_avg",
                    "new_count", "new_avg"))
