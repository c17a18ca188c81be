"""Find the page elements that hold the name and the price, from quotes already known.

When the site changes its layout, the scraper's tags and classes no longer match.
This survey compares the elements of fetched pages with names and prices that the
topic holds for the same symbols; the tag and classes with the most hits are the
new places to scrape.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotestream.functions.html import SPACE_RUN, texts_by_class
from quotestream.functions.prices import clean_price
from quotestream.operators.decode import valid_quotes

_ELEMENTS = pa.schema([("symbol", pa.string()), ("tag", pa.string()), ("sets", pa.list_(pa.list_(pa.string()))),
                       ("text", pa.string())])


def _elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first element of each tag and classes on every page; one batch for each page."""
    for batch in batches:
        for symbol, html in zip(batch.column("symbol"), batch.column("html")):
            rows = [{"symbol": symbol.as_py(), "tag": tag, "sets": sets, "text": text}
                    for tag, sets, text in texts_by_class(html.as_py())]
            yield pa.RecordBatch.from_pylist(rows, schema=_ELEMENTS)


def find_page_fields(pages: DataFrame, messages: DataFrame) -> DataFrame:
    """How often the elements of each tag and one or two classes hold a known name or price.

    Looks at fetched pages of symbols with a valid quote among ``messages``.  On
    each page only the first element of a tag and classes is compared: its text
    with the symbol's names, and its number with the range of the symbol's finite
    prices.  Returns ``tag``, ``classes`` (sorted), ``pages`` with such an element,
    ``name_hits`` and ``price_hits``.
    """
    quotes = valid_quotes(messages.select("key", "value").where("key is not null")).withColumnRenamed("key", "symbol")
    finite = F.when(F.abs("price") < float("inf"), F.col("price"))
    prices = quotes.groupBy("symbol").agg(F.min(finite).alias("lowest"), F.max(finite).alias("highest"))
    # Texts may be as long as a page, so they are compared by digest.
    names = quotes.select("symbol", F.sha2(F.btrim(F.regexp_replace("name", SPACE_RUN, " ")), 256).alias("digest"),
                          F.lit(True).alias("is_name")).distinct()
    found = (pages.where("html is not null").select("symbol", "html")
             .mapInArrow(_elements, "symbol string, tag string, sets array<array<string>>, text string"))
    elements = found.select("symbol", "tag", "sets", clean_price("text").alias("number"),
                            F.when(F.col("text") != "", F.sha2("text", 256)).alias("digest"))
    compared = elements.join(prices, "symbol").join(names, ["symbol", "digest"], "left")
    return (compared.select("tag", F.explode("sets").alias("classes"), "is_name",
                            F.col("number").between(F.col("lowest"), F.col("highest")).alias("is_price"))
            .groupBy("tag", "classes").agg(F.count(F.lit(1)).alias("pages"), F.count_if("is_name").alias("name_hits"),
                                           F.count_if("is_price").alias("price_hits")))
