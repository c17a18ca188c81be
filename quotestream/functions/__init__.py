"""Column expressions shared by the operators."""
from quotestream.functions.prices import clean_price
from quotestream.functions.text import trim_controls
from quotestream.functions.timecols import (capture_instant, capture_time,
                                            millis_between, window_end,
                                            window_end_ms, window_start)

__all__ = [
    "capture_instant", "capture_time", "clean_price",
    "millis_between", "trim_controls",
    "window_end", "window_end_ms", "window_start",
]
