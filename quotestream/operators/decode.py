"""Decode topic payloads into typed quotes, and set rejects aside.

Each record's JSON payload yields a display name and a numeric price, or one
reject reason:

* ``bad_json``      value null, empty, or not starting with one complete
                    JSON object in strict syntax;
* ``missing_name``  no field spelled exactly ``name``;
* ``bad_price``     ``price`` missing, null, an array or an object, or its
                    text not a number after commas are removed.

A string name is kept as is; a JSON null name becomes the text ``null``; a
number its shortest text; an array or object its compact JSON text.  All of
this is built-in expressions, so decoding stays inside whole-stage code
generation and scales with the number of input partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotestream.functions.jsontext import (has_field, is_complete_object,
                                            json_object, number_text,
                                            parse_payload)
from quotestream.functions.prices import clean_price

OUTCOME_VALID = "valid"
BAD_JSON = "bad_json"
MISSING_NAME = "missing_name"
BAD_PRICE = "bad_price"

# A JSON number too large for a double is rendered by the parser as one of
# these quoted texts; they stand for the number itself.
_NONFINITE_NUMBER_TEXT = {'"Infinity"': "Infinity", '"-Infinity"': "-Infinity"}


# A price given as a JSON number, not as a text that holds such a quoted word.
_NUMBER_PRICE = r'"price"\s*:\s*-?[0-9]'


def _price_text(raw: Column, payload: Column) -> Column:
    out = raw
    for quoted, plain in _NONFINITE_NUMBER_TEXT.items():
        out = F.when((raw == F.lit(quoted)) & payload.rlike(_NUMBER_PRICE), F.lit(plain)).otherwise(out)
    return out


def with_decoded(messages: DataFrame, value: str = "value") -> DataFrame:
    """Add ``name``, ``price`` and ``error`` decoded from the payload column.

    The payload is parsed once into a struct and the three columns are read
    off it.  They come out of a one-row generator: a later filter on them
    (such as keeping valid rows) then stays above the parse instead of being
    pushed below it with the parse copied into the condition, which would
    parse every payload twice.  On error, name and price are null.
    """
    staged = messages.withColumn("_j", parse_payload(value, "name STRING, price STRING"))
    j = F.col("_j")
    complete = is_complete_object(value, j)
    raw_name = j.getField("name")
    name_present = raw_name.isNotNull() | has_field(value, "name")
    price = clean_price(_price_text(j.getField("price"), F.col(value)))
    error = (F.when(~complete, F.lit(BAD_JSON))
             .when(~name_present, F.lit(MISSING_NAME))
             .when(price.isNull(), F.lit(BAD_PRICE)))
    staged = staged.withColumn("_price", price).withColumn("_error", error)
    ok = F.col("_error").isNull()
    decoded = F.struct(
        F.when(ok, F.coalesce(raw_name, F.lit("null"))).alias("name"),
        F.when(ok, F.col("_price")).alias("price"),
        F.col("_error").alias("error"))
    keep = [c for c in staged.columns if c not in ("_j", "_price", "_error")]
    return staged.select(*keep, F.inline(F.array(decoded)))


def decode_messages(messages: DataFrame, value: str = "value") -> DataFrame:
    """Every record with its decoded name and price, or its reject reason.

    Keeps all input columns except the payload and adds ``name``, ``price``
    and ``error``.
    """
    keep = [c for c in messages.columns if c != value]
    return with_decoded(messages, value).select(*keep, "name", "price", "error")


def classify_messages(messages: DataFrame, value: str = "value") -> DataFrame:
    """Every record unchanged, payload included, plus its decode outcome.

    Both the valid quotes and the rejects are filters of this one frame, so
    a job that needs both decodes each payload once.
    """
    return with_decoded(messages, value)


def valid_quotes(messages: DataFrame) -> DataFrame:
    """Records whose payload decodes to a name and a price.

    NaN and infinite prices and empty names are valid.  Repeated records stay.
    """
    d = decode_messages(messages)
    return d.filter(F.col("error").isNull()).drop("error")


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Records that fail to decode, verbatim, with the reason."""
    c = classify_messages(messages)
    return (c.filter(F.col("error").isNotNull())
            .select(*messages.columns, "error"))


# The layout of a producer that writes names unescaped: the last two fields hold
# no quotation mark, so the name is whatever stands before them.
_UNESCAPED_QUOTE = r'(?s)\A\{"name":"(.*)", "price":"([^"]*)", "time":"[^"]*"\}\z'


def repair_rejected_messages(messages: DataFrame) -> DataFrame:
    """Every rejected record, with name and price where only unescaped names broke its JSON.

    ``repaired`` tells the recovered quotes from the remaining rejects, whose
    name and price are null.  The name is taken character for character.
    """
    price = clean_price(F.regexp_extract("value", _UNESCAPED_QUOTE, 2))
    repaired = F.coalesce(F.col("value").rlike(_UNESCAPED_QUOTE) & price.isNotNull(), F.lit(False))
    return rejected_messages(messages).select(
        "key", "ts", "partition", "offset", "error", repaired.alias("repaired"),
        F.when(repaired, F.regexp_extract("value", _UNESCAPED_QUOTE, 1)).alias("name"),
        F.when(repaired, price).alias("price"))


def reject_counts(messages: DataFrame) -> DataFrame:
    """Number of records per decode outcome: ``valid`` or the reject reason."""
    d = decode_messages(messages.select("value"))
    return (d.groupBy(F.coalesce("error", F.lit(OUTCOME_VALID)).alias("outcome"))
            .agg(F.count(F.lit(1)).alias("rows")))


def typed_quote_json(valid: DataFrame) -> DataFrame:
    """A valid quote as ``{"name":N,"price":P,"time":"null"}``.

    The price is a JSON string in shortest double text; the time is never
    set on a decoded quote, so it is the text ``null``.
    """
    return valid.select(
        "partition", "offset",
        json_object(name=F.col("name"), price=number_text("price"),
                    time=F.lit("null")).alias("json"))


def decode_raw_quotes(raw_quotes: DataFrame) -> DataFrame:
    """Scraped quotes typed as the consumer would type them after publishing.

    The price is parsed the same way; a price that does not parse carries the
    consumer's reason ``bad_price``.  Names are kept unchanged.
    """
    price = clean_price("price")
    return raw_quotes.select(
        "quote_id", "symbol", "name",
        price.alias("price_value"),
        F.when(price.isNull(), F.lit(BAD_PRICE)).alias("error"))
