"""Price text to number.

Quote pages show prices with thousands separators (``1,085.00``).  The
consumer drops every comma and parses what is left with the usual
floating-point literal grammar; anything else is not a price.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotestream.functions.text import trim_controls

# Accepted number texts, after commas are removed and the edges trimmed:
# NaN; or an optional sign followed by Infinity, a decimal literal with an
# optional exponent and an optional d/D/f/F suffix, or a hexadecimal float
# literal with a binary exponent.  Digits are ASCII only.
PRICE_PATTERN = (
    r"^(NaN|[+-]?(Infinity"
    r"|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?"
    r"|0[xX]([0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[dDfF]?))$"
)


def clean_price(text: Column | str) -> Column:
    """Parse a displayed price: remove commas, trim, parse; null if invalid.

    ``1.085,50`` becomes 1.0855 and ``1,2,3`` becomes 123, as the commas are
    dropped before parsing.  ``NaN`` and ``Infinity`` are prices; ``nan``,
    ``inf``, ``12%``, ``$5`` and full-width digits are not.

    The cast yields a finite number only for texts in the literal grammar of
    the pattern, but it also takes ``inf``, ``nan`` and signed ``NaN``.  So
    the pattern is checked only where the cast gives NaN or an infinity,
    which keeps the regular expression off nearly every row.
    """
    col = F.col(text) if isinstance(text, str) else text
    t = trim_controls(F.replace(col, F.lit(","), F.lit("")))
    v = t.try_cast("double")
    non_finite = F.isnan(v) | (F.abs(v) == F.lit(float("inf")))
    return F.when(non_finite, F.when(t.rlike(PRICE_PATTERN), v)).otherwise(v)
