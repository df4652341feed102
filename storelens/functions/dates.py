"""Calendar helpers for timestamp_ntz columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(col: Column | str) -> Column:
    """First day of the calendar month, as a date."""
    return F.trunc(F.to_date(col), "month")


def as_date(value: str | dt.date | None) -> dt.date:
    """Parse an ``as_of`` parameter; None means today."""
    if value is None:
        return dt.date.today()
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def midnight(day: dt.date) -> Column:
    """Midnight starting ``day`` as a timestamp_ntz literal.

    Built from text: a Python datetime literal would pass through the
    process's and the session's time zones on its way to timestamp_ntz.
    """
    return F.lit(f"{day.isoformat()} 00:00:00").cast("timestamp_ntz")


def churn_cutoff(as_of: str | dt.date | None, days: int) -> Column:
    """Midnight starting the day ``as_of`` minus ``days``."""
    return midnight(as_date(as_of) - dt.timedelta(days=days))
