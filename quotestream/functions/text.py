"""Text trimming shared by the watchlist and price parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character at or below U+0020: space, tab, CR, LF and other controls.
CONTROL_AND_SPACE = "".join(chr(i) for i in range(0x21))


def trim_controls(col: Column | str) -> Column:
    """Remove leading and trailing characters at or below U+0020.

    Plain ``trim`` removes only the space character, leaving tabs and CR.
    No-break space (U+00A0) and ideographic space (U+3000) are kept.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(CONTROL_AND_SPACE))
