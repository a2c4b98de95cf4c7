"""Date arithmetic of the marts, and the run parameters that replace a clock.

Differences count calendar boundaries crossed, not whole elapsed periods:
from 2023-12-31 to 2024-01-01 is one year and one month.  Going back n months
keeps the day number and clamps it to the month end (2024-08-31 less six
months is 2024-02-29), which is what ``add_months`` does.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DateLike = dt.date | str | Column
TimestampLike = dt.datetime | str | Column


def resolve_as_of(as_of: dt.date | str | None = None) -> dt.date:
    """Fix the reporting date once for a run; ``None`` means today in UTC."""
    if as_of is None:
        return dt.datetime.now(dt.timezone.utc).date()
    if isinstance(as_of, dt.datetime):
        return as_of.date()
    if isinstance(as_of, dt.date):
        return as_of
    return dt.date.fromisoformat(str(as_of))


def resolve_loaded_at(loaded_at: dt.datetime | str | None = None) -> dt.datetime:
    """Fix the load stamp once for a run; ``None`` means now, to the second.

    The present keeps its time zone, so the same instant is stored wherever the process runs.
    """
    if loaded_at is None:
        return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    if isinstance(loaded_at, dt.datetime):
        return loaded_at
    return dt.datetime.fromisoformat(str(loaded_at))


def date_col(value: DateLike) -> Column:
    """A date literal (or an existing column) as a DATE column."""
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        value = value.date()
    return F.lit(str(value)).cast("date")


def timestamp_col(value: TimestampLike) -> Column:
    """A load-stamp literal as a TIMESTAMP column.

    The wall-clock value is passed as a Python ``datetime``, so it reads back
    unchanged in the same process whatever the session time zone is.
    """
    if isinstance(value, Column):
        return value
    stamp = value if isinstance(value, dt.datetime) else dt.datetime.fromisoformat(str(value))
    return F.lit(stamp).cast("timestamp")


def months_back(day: DateLike, months: int) -> Column:
    """The date ``months`` calendar months before ``day``, clamped to month end."""
    return F.add_months(date_col(day), -months)


def year_boundaries(later: DateLike, earlier: DateLike) -> Column:
    """Calendar years between two dates: year(later) - year(earlier), as BIGINT."""
    return (F.year(date_col(later)) - F.year(date_col(earlier))).cast("bigint")


def month_boundaries(later: DateLike, earlier: DateLike) -> Column:
    """Calendar months between two dates, counting month boundaries, as BIGINT."""
    a, b = date_col(later), date_col(earlier)
    return ((F.year(a) - F.year(b)) * 12 + F.month(a) - F.month(b)).cast("bigint")


def month_number(day: DateLike) -> Column:
    """Month number 1-12 of a date, the year ignored, as BIGINT."""
    return F.month(date_col(day)).cast("bigint")


def year_number(day: DateLike) -> Column:
    """Calendar year of a date, as BIGINT."""
    return F.year(date_col(day)).cast("bigint")
