"""Time-of-day and calendar helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# h:mm or hh:mm, then AM or PM; spaces between are allowed, case is ignored.
TIME_TEXT = r"^\s*([0-9]{1,2}):([0-5][0-9])\s*([AaPp][Mm])\s*$"


def hour_of_day(c: Column | str) -> Column:
    """Hour 0-23 of a 12-hour clock text; null for text that is not a time.

    12 AM is hour 0 and 12 PM is hour 12.
    """
    text = F.col(c) if isinstance(c, str) else c
    hour = F.regexp_extract(text, TIME_TEXT, 1)
    half = F.upper(F.regexp_extract(text, TIME_TEXT, 3))
    h = hour.try_cast("int")
    valid = text.rlike(TIME_TEXT) & h.between(1, 12)
    return F.when(valid, (h % 12) + F.when(half == "PM", 12).otherwise(0))


def iso_weekday(c: Column | str) -> Column:
    """1 = Monday ... 7 = Sunday."""
    d = F.col(c) if isinstance(c, str) else c
    return ((F.dayofweek(d) + 5) % 7) + 1
