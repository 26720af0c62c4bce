"""Calendar buckets and time differences on zone-less timestamps.

Event times are ``timestamp_ntz``.  Every helper here is independent of the
session time zone.  Spark's ``timestamp_diff`` and ``date_format`` pass
zone-less values through the session zone, so across a daylight-saving change
they would move times by an hour; instead, microseconds since the epoch are
assembled from the date and clock fields, which carry no zone.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_micros(ts) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a ``timestamp_ntz`` column (wall clock, no zone)."""
    c = _col(ts)
    days = F.datediff(c.cast("date"), F.lit(datetime.date(1970, 1, 1))).cast("long")
    seconds = F.extract(F.lit("SECOND"), c)  # seconds with 6 fractional digits
    return (
        days * 86_400_000_000
        + F.hour(c).cast("long") * 3_600_000_000
        + F.minute(c).cast("long") * 60_000_000
        + (seconds * 1_000_000).cast("long")
    )


def micros_between(start, end) -> Column:
    """Microseconds from ``start`` to ``end`` (wall clock, no zone)."""
    return epoch_micros(end) - epoch_micros(start)


def longer_than(start, end, minutes: float) -> Column:
    """True when ``end - start`` exceeds ``minutes``.

    Subtracting zone-less timestamps gives a zone-less interval, so this is
    exact across daylight-saving changes and compiles to one comparison.
    """
    gap = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(round(minutes * 60, 6)).cast("decimal(18,6)"))
    return (_col(end) - _col(start)) > gap


def minutes_between(start, end) -> Column:
    """Fractional minutes from ``start`` to ``end`` (microsecond precision)."""
    return micros_between(start, end) / F.lit(float(MICROS_PER_MINUTE))


def hour_label(ts) -> Column:
    """The hour of ``ts`` as text ``yyyy-MM-dd HH:00:00``.

    Built from the date and hour fields: ``date_format`` would pass through
    the session time zone and move times inside a daylight-saving gap.
    """
    c = _col(ts)
    return F.concat(
        c.cast("date").cast("string"), F.lit(" "), F.lpad(F.hour(c).cast("string"), 2, "0"), F.lit(":00:00")
    )


def week_start(d) -> Column:
    """Monday of the calendar week of a date or timestamp."""
    return F.trunc(_col(d).cast("date"), "week")


def month_start(d) -> Column:
    """First day of the calendar month of a date or timestamp."""
    return F.trunc(_col(d).cast("date"), "month")
