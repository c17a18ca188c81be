"""JSON payload parsing and rendering as column expressions.

Payloads are parsed in strict JSON: double quotes only, no NaN or Infinity
literals, no leading zeros, no trailing commas.  A payload must start with one
complete object; text after it is ignored and a repeated field keeps its last
value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CORRUPT = "_corrupt_record"

# Parser options for strict JSON; malformed payloads land in the corrupt column.
STRICT_JSON = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}


def parse_payload(value: Column | str, fields: str) -> Column:
    """Parse a JSON object with the given fields plus the corrupt-record column.

    A non-string token read into a STRING field comes back as its compact
    JSON text (``2330``, ``[1,"x"]``); a JSON null comes back as SQL null.
    """
    col = F.col(value) if isinstance(value, str) else value
    return F.from_json(col, f"{fields}, {CORRUPT} STRING", STRICT_JSON)


def is_complete_object(value: Column | str, parsed: Column) -> Column:
    """True when the payload starts with one well-formed JSON object."""
    col = F.col(value) if isinstance(value, str) else value
    return (col.isNotNull() & parsed.isNotNull()
            & parsed.getField(CORRUPT).isNull())


def has_field(value: Column | str, field: str) -> Column:
    """True when a well-formed payload object has a top-level field ``field``.

    Only meaningful on payloads that parsed; it tells a JSON null apart from a
    missing field, which the parser maps to the same SQL null.
    """
    col = F.col(value) if isinstance(value, str) else value
    return F.array_contains(F.json_object_keys(col), F.lit(field))


def number_text(col: Column | str) -> Column:
    """A double as its shortest text: ``1085.0``, ``12.5``, ``1.0E7``, ``NaN``.

    Plain notation from 0.001 up to below 10^7, otherwise scientific, with at
    least one digit after the point.
    """
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")


def json_object(**fields: Column) -> Column:
    """A compact JSON object of string fields, in the order given.

    Only ``"``, ``\\`` and control characters are escaped; other characters,
    non-ASCII included, are written as they are.  Null fields are written as
    JSON null rather than left out.
    """
    return F.to_json(F.struct(*[c.alias(k) for k, c in fields.items()]),
                     {"ignoreNullFields": "false"})
