"""Calendar years and year ranges, always in UTC."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone.

    The instant is turned into a day number since the epoch, which has no zone.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_year(ts: Column | str) -> Column:
    """UTC calendar year of a timestamp, whatever the session time zone."""
    return F.year(utc_date(ts)).cast("int")


def utc_month(ts: Column | str) -> Column:
    """First day of a timestamp's UTC calendar month."""
    return F.trunc(utc_date(ts), "month")


def utc_year_start(year: int) -> datetime:
    return datetime(year, 1, 1, tzinfo=timezone.utc)


def in_year_range(ts: Column | str, start: int, end: int) -> Column:
    """True when ``ts`` lies in UTC years ``start``..``end`` inclusive.

    Written as a half-open timestamp range with literals of the column's own
    type, so the bounds reach the Parquet scan as pushed filters.  Null dates
    give null and drop out of a filter.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    return (ts >= F.lit(utc_year_start(start))) & (ts < F.lit(utc_year_start(end + 1)))
