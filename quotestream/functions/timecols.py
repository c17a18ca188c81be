"""Time columns: window labels and the local capture time.

Windows are tumbling, aligned to the Unix epoch, start inclusive and end
exclusive.  Labels are computed in exact integer arithmetic on microseconds,
so a record at exactly a window end belongs to the next window.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_ZONE = "+08:00"


def _micros(ts: str) -> str:
    return f"unix_micros(`{ts}`)"


def window_end_ms(ts: str, seconds: int = 10) -> Column:
    """Exclusive end of the ``seconds``-wide window holding ``ts``, in epoch ms.

    ``(floor(u / size_us) + 1) * size_ms`` for ``u`` the microseconds of ts.
    """
    us = int(seconds) * 1_000_000
    ms = int(seconds) * 1_000
    u = _micros(ts)
    return F.expr(f"({u} - pmod({u}, {us}L)) div 1000L + {ms}L")


def window_start(ts: str, seconds: int = 10) -> Column:
    """Inclusive start of the window holding ``ts``, as a timestamp."""
    us = int(seconds) * 1_000_000
    u = _micros(ts)
    return F.expr(f"timestamp_micros({u} - pmod({u}, {us}L))")


def window_end(ts: str, seconds: int = 10) -> Column:
    """Exclusive end of the window holding ``ts``, as a timestamp."""
    us = int(seconds) * 1_000_000
    u = _micros(ts)
    return F.expr(f"timestamp_micros({u} - pmod({u}, {us}L) + {us}L)")


def millis_between(later: str, earlier: str) -> Column:
    """Whole milliseconds from ``earlier`` to ``later``, rounded down."""
    d = f"({_micros(later)} - {_micros(earlier)})"
    return F.expr(f"({d} - pmod({d}, 1000L)) div 1000L")


def capture_time(ts: Column | str, zone: str = DEFAULT_ZONE) -> Column:
    """Local time of day ``HH:mm:ss`` of a UTC timestamp; fractions dropped."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(F.from_utc_timestamp(c, zone), "HH:mm:ss")


# A local time of day exactly as HH:mm:ss in 24-hour form.
TIME_OF_DAY_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def capture_instant(time_text: Column, ts: Column, zone: str = DEFAULT_ZONE) -> Column:
    """The instant a quote was captured, from its local time of day and ``ts``.

    The time of day is placed on the local date of ``ts`` in ``zone``, or on
    the day before when that would lie after ``ts``.  Null unless the text is
    exactly ``HH:mm:ss``.
    """
    local_date = F.to_date(F.from_utc_timestamp(ts, zone))
    same_day = F.to_utc_timestamp(
        F.to_timestamp(F.concat(local_date.cast("string"), F.lit(" "), time_text),
                       "yyyy-MM-dd HH:mm:ss"),
        zone)
    day_before = F.to_utc_timestamp(
        F.to_timestamp(F.concat(F.date_sub(local_date, 1).cast("string"), F.lit(" "),
                                time_text),
                       "yyyy-MM-dd HH:mm:ss"),
        zone)
    return F.when(time_text.rlike(TIME_OF_DAY_PATTERN),
                  F.when(same_day > ts, day_before).otherwise(same_day))
