"""Column helpers for times and calendar keys.

Calendar dates are UTC dates. ``utc_date`` derives them from the epoch seconds
of a timestamp, so the result does not depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from qastar.functions.text import trim

# Timestamp text accepted from sources that deliver times as strings: a date,
# optionally followed by a time with optional fraction and zone
# (``2019-03-04``, ``2019-03-04 10:00:00``, ``2019-03-04T10:00:00.25Z``).
TIMESTAMP_TEXT = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?"
    r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$"
)


def parse_timestamp(col: Column) -> Column:
    """Safe conversion to a timestamp; text that is not a valid time is NULL.

    Typed timestamps pass through. Text is accepted only in the ISO-like shapes
    of ``TIMESTAMP_TEXT`` and must name a real calendar instant, so
    ``'31/02/2015'``, ``'0000-00-00 00:00:00'`` and ``'junk'`` all give NULL.
    Text without a zone is read in the session time zone, which the jobs pin
    to UTC.
    """
    text = trim(col.cast("string"))
    return F.when(text.rlike(TIMESTAMP_TEXT), text.try_cast("timestamp"))


def is_timestamp_text(col: Column) -> Column:
    """True when non-NULL text converts to a timestamp under ``parse_timestamp``."""
    return parse_timestamp(col).isNotNull()


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def date_key(d: Column) -> Column:
    """A date as the 64-bit integer YYYYMMDD."""
    return F.date_format(d, "yyyyMMdd").cast("long")


def month_start(d: Column) -> Column:
    """The first day of the date's month."""
    return F.trunc(d, "month")


def calendar_key(d: Column, start: dt.date, end: dt.date) -> Column:
    """YYYYMMDD key of a date that lies in the calendar ``[start, end]``, else NULL.

    Equivalent to looking the date up in ``dim_date`` and reading its key, but
    needs no join: the calendar is a contiguous run of days.
    """
    return F.when(d.between(F.lit(start), F.lit(end)), date_key(d))


def days_between(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end`` as a 64-bit integer."""
    return F.datediff(end, start).cast("long")


def day_of_week(d: Column) -> Column:
    """Weekday with Sunday = 1 through Saturday = 7."""
    return F.dayofweek(d).cast("long")


def hours_between(start_ts: Column, end_ts: Column) -> Column:
    """Hours from ``start_ts`` to ``end_ts`` as a double (negative if earlier)."""
    return (F.unix_micros(end_ts) - F.unix_micros(start_ts)) / F.lit(3_600_000_000.0)
