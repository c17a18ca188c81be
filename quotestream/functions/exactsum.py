"""Exact sums of doubles that merge in any order.

A finite double is a whole number divided by a power of two.  Whole numbers of
one power add up exactly as decimals, so a sum is kept as one decimal per power
and rounded to a double once, at the end.  However rows are batched or ordered,
the result is the double nearest to the true sum.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

#: Doubles below 2 ** -900 are scaled in two steps, as no double is as large as the factor.
_TINY, _LIFT = 2.0 ** -900, 200


def power(value: Column) -> Column:
    """The power of two whose multiple of a finite ``value`` is whole; null for NaN and infinities."""
    size = F.abs(value)
    lifted = F.when(size < _TINY, size * 2.0 ** _LIFT).otherwise(size)
    # The logarithm may be off by one near a power of two; two spare bits make up for that.
    fine = F.lit(54) - F.floor(F.log2(lifted)) + F.when(size < _TINY, _LIFT).otherwise(0)
    return F.when(F.isnan(value) | (size == float("inf")), None).when(size == 0, 0).otherwise(fine).cast("int")


def whole(value: Column, at: Column) -> Column:
    """``value`` times two to the power ``at``, as a decimal."""
    some = F.least(at, F.lit(900))
    scaled = value * F.pow(F.lit(2.0), some) * F.pow(F.lit(2.0), at - some)
    return F.when(at.isNotNull(), scaled).cast("long").cast("decimal(20,0)")


def _nearest(parts) -> float:
    most = max((p["power"] for p in parts), default=0)
    total = sum(int(p["total"]) << (most - p["power"]) for p in parts)
    try:
        return total / (1 << most) if most >= 0 else float(total << -most)
    except OverflowError:
        return math.inf if total > 0 else -math.inf


@F.pandas_udf(DoubleType())
def nearest_double(parts: pd.Series) -> pd.Series:
    """The double nearest to the sum of ``total / 2 ** power`` over an array of both."""
    return parts.map(_nearest).astype("float64")


def exact_averages(rows, keys: list[str], value: str = "price"):
    """``quote_count`` and ``price_avg`` of each group: the exact sum, rounded once, divided by the count.

    Any NaN makes the average NaN, and so do infinities of both signs.
    """
    at = power(F.col(value))
    parts = (rows.withColumn("power", at).withColumn("whole", whole(F.col(value), F.col("power"))).groupBy(*keys, "power")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("whole").alias("total"),
                  F.sum(F.when(F.col("power").isNull(), F.col(value))).alias("odd")))
    finite = F.collect_list(F.when(F.col("power").isNotNull(), F.struct("power", "total")))
    groups = parts.groupBy(*keys).agg(F.sum("n").alias("quote_count"), finite.alias("parts"), F.sum("odd").alias("odd"))
    return groups.select(*keys, "quote_count",
                         (F.coalesce("odd", nearest_double("parts")) / F.col("quote_count")).alias("price_avg"))
