"""Calendar labels of ``timestamp_ntz`` order times.

All of them work on the stored wall-clock value, so the session time zone
never changes a report.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_column(value: "Column | str") -> Column:
    return F.col(value) if isinstance(value, str) else value


def month_label(ts: "Column | str") -> Column:
    """``yyyy-MM`` text of a timestamp."""
    return F.date_format(_as_column(ts), "yyyy-MM")


def year_quarter_label(ts: "Column | str") -> Column:
    """``yyyy-Qn`` text of a timestamp, e.g. ``2024-Q3``."""
    c = _as_column(ts)
    return F.concat(F.year(c).cast("string"), F.lit("-Q"), F.quarter(c).cast("string"))


def weekday_name(ts: "Column | str") -> Column:
    """Full English weekday name (Monday ... Sunday)."""
    return F.date_format(_as_column(ts), "EEEE")


def day_of(ts: "Column | str") -> Column:
    """Calendar date of a timestamp, time of day dropped."""
    return F.to_date(_as_column(ts))


def months_between_labels(later: "Column | str", earlier: "Column | str") -> Column:
    """Whole calendar months from one timestamp's month to another's."""
    a, b = _as_column(later), _as_column(earlier)
    return ((F.year(a) - F.year(b)) * 12 + F.month(a) - F.month(b)).cast("int")


MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def micros_between(start: "Column | str", end: "Column | str") -> Column:
    """Microseconds from ``start`` to ``end`` on the wall clock.

    Computed on the stored values, so a daylight-saving change in the
    session time zone never adds or removes an hour.
    """
    return F.timestamp_diff("MICROSECOND", _as_column(start), _as_column(end))
