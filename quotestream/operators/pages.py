"""Scrape quotes from fetched pages and split successes from failures.

The name is the text of the first ``h1`` whose class contains
``C($c-link-text)``; the price the text of the first ``span`` whose class
contains both ``Fz(32px)`` and ``Fw(b)``.  Tag names and class fragments are
parameters, matched in any letter case.  HTML parsing is the one step that
needs Python on the executors: an Arrow-batched pandas UDF parses each page
once for all requested fields, and pages stay in their input partitions.
"""

from __future__ import annotations

from typing import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotestream.functions.html import ElementSpec, first_texts
from quotestream.functions.lines import quote_line as quote_line_expr
from quotestream.functions.timecols import DEFAULT_ZONE, capture_time

# Where the default quote page layout keeps the display name and the price.
NAME_SPEC = ("h1", ("C($c-link-text)",))
PRICE_SPEC = ("span", ("Fz(32px)", "Fw(b)"))

NO_NAME = "no_name"
NO_PRICE = "no_price"


def element_texts(html: Column | str,
                  fields: dict[str, tuple[str, Sequence[str]]]) -> Column:
    """A struct of the first matching element's text for each named field.

    ``fields`` maps an output field to ``(tag, class fragments)``.  A field
    with no matching element is null.
    """
    names = list(fields)
    specs = [ElementSpec(tag, frags) for tag, frags in fields.values()]
    schema = ", ".join(f"`{n}` STRING" for n in names)

    @F.pandas_udf(schema)
    def _extract(pages: pd.Series) -> pd.DataFrame:
        rows = [first_texts(p, specs) for p in pages]
        return pd.DataFrame(rows, columns=names, dtype=object)

    col = F.col(html) if isinstance(html, str) else html
    return _extract(col)


def extract_quotes(pages: DataFrame, name_spec=NAME_SPEC,
                   price_spec=PRICE_SPEC) -> DataFrame:
    """Display name and raw price text of every fetched page."""
    q = (pages.filter(F.col("html").isNotNull())
         .withColumn("_q", element_texts("html", {"name": name_spec,
                                                  "price": price_spec})))
    return q.select("fetch_id", "symbol", "_q.name", "_q.price")


def extract_field(pages: DataFrame, tag: str, fragments: Sequence[str] = ()) -> DataFrame:
    """Text of the first element with ``tag`` whose class holds every fragment."""
    q = (pages.filter(F.col("html").isNotNull())
         .withColumn("_q", element_texts("html", {"value": (tag, tuple(fragments))})))
    return q.select("fetch_id", "_q.value")


def split_failed_quotes(pages: DataFrame, name_spec=NAME_SPEC,
                        price_spec=PRICE_SPEC, keep: Sequence[str] = ()) -> DataFrame:
    """Every fetch with its quote or its failure reason, and an ``ok`` flag.

    A fetch error is kept as it is; a page without the name element fails
    with ``no_name``, else one without the price element with ``no_price``.
    Price text is not validated here.  ``keep`` names further columns to carry.
    """
    q = pages.withColumn(
        "_q", F.when(F.col("html").isNotNull(),
                     element_texts("html", {"name": name_spec, "price": price_spec})))
    name, price = F.col("_q.name"), F.col("_q.price")
    error = (F.when(F.col("error").isNotNull(), F.col("error"))
             .when(name.isNull(), F.lit(NO_NAME))
             .when(price.isNull(), F.lit(NO_PRICE)))
    ok = error.isNull()
    # A one-row generator keeps later filters above the scrape, so each page is parsed once.
    return q.select("fetch_id", "symbol", "fetched_at", *keep, F.inline(F.array(F.struct(
        F.when(ok, name).alias("name"), F.when(ok, price).alias("price"),
        error.alias("error"), ok.alias("ok")))))


def successful_quotes(split: DataFrame) -> DataFrame:
    """The usable quotes of a split."""
    return split.filter(F.col("ok")).drop("error", "ok")


def failed_fetches(split: DataFrame) -> DataFrame:
    """The failures of a split, with their reasons."""
    return split.filter(~F.col("ok")).select("fetch_id", "symbol", "fetched_at", "error")


def capture_times(pages: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Each fetch stamped with its local capture time of day ``HH:mm:ss``."""
    return pages.select("fetch_id", capture_time("fetched_at", zone).alias("time"))


def quote_lines(split: DataFrame) -> DataFrame:
    """The echo line of every successful scrape."""
    return successful_quotes(split).select("fetch_id", quote_line_expr().alias("line"))


def failure_counts(split: DataFrame) -> DataFrame:
    """Failed fetches per symbol and reason, with the symbol's total fetches.

    One aggregate per (symbol, outcome); the per-symbol total is then a sum
    over those few rows, not over the fetches.
    """
    per = (split.groupBy("symbol", F.coalesce("error", F.lit("")).alias("_o"),
                         F.col("ok"))
           .agg(F.count(F.lit(1)).alias("rows")))
    fetches = F.sum("rows").over(Window.partitionBy("symbol"))
    return (per.withColumn("fetches", fetches).filter(~F.col("ok"))
            .select("symbol", F.col("_o").alias("error"), "rows", "fetches"))
