"""Date-range and calendar-period filters on sale time.

Bounds are literals computed once on the driver, so the predicate on the bare
``Date`` column is pushed through the cleaning projection and the join down to
the Parquet scan of purchase lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.functions.exprs import date_lit, ts_ntz

# Stored sales tables are partitioned by the first day of the sale month; filters on
# such a table also constrain this column, so whole partitions are skipped.
PARTITION_COLUMN = "sale_month"

DEFAULT_START = dt.date(1980, 1, 1)
DEFAULT_END = dt.date(2030, 1, 1)
PERIODS = ("today", "week", "month", "quarter", "year")


def _as_date(value: dt.date | str | None) -> dt.date:
    if value is None:
        return dt.date.today()
    if isinstance(value, str):
        return dt.date.fromisoformat(value)
    if isinstance(value, dt.datetime):
        return value.date()
    return value


def _prune(df: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    """On a table partitioned by sale month, keep only the months touching [lo, hi]."""
    if PARTITION_COLUMN not in df.columns:
        return df
    return df.where((F.col(PARTITION_COLUMN) >= date_lit(lo.replace(day=1)))
                    & (F.col(PARTITION_COLUMN) <= date_lit(hi.replace(day=1))))


def filter_date_range(df: DataFrame, start: dt.date | str = DEFAULT_START,
                      end: dt.date | str = DEFAULT_END, whole_end_day: bool = False) -> DataFrame:
    """Lines with ``start 00:00 <= Date <= end 00:00``.

    Later sales on the end date are out unless ``whole_end_day``; null dates are out.
    """
    lo, hi = _as_date(start), _as_date(end)
    if whole_end_day:
        return _prune(df, lo, hi).where((F.col("Date") >= ts_ntz(lo))
                                        & (F.col("Date") < ts_ntz(hi + dt.timedelta(days=1))))
    return _prune(df, lo, hi).where((F.col("Date") >= ts_ntz(lo)) & (F.col("Date") <= ts_ntz(hi)))


def drop_invalid_dates(df: DataFrame) -> DataFrame:
    """Lines whose ``Date`` is not null."""
    return df.where(F.col("Date").isNotNull())


def period_bounds(period: str, as_of: dt.date | str | None = None) -> tuple[dt.date, dt.date, bool]:
    """``(lower, upper, upper_inclusive)`` midnight bounds of a reporting period around ``as_of``.

    today: that day. week: Monday of the ISO week to the following Sunday 00:00
    inclusive. month, quarter, year: the whole calendar period, days after ``as_of``
    included.
    """
    day = _as_date(as_of)
    if period == "today":
        return day, day + dt.timedelta(days=1), False
    if period == "week":
        monday = day - dt.timedelta(days=day.weekday())
        return monday, monday + dt.timedelta(days=6), True
    if period == "month":
        first = day.replace(day=1)
        nxt = dt.date(first.year + (first.month == 12), first.month % 12 + 1, 1)
        return first, nxt, False
    if period == "quarter":
        q_month = 3 * ((day.month - 1) // 3) + 1
        first = dt.date(day.year, q_month, 1)
        nxt = dt.date(day.year + (q_month == 10), (q_month + 2) % 12 + 1, 1)
        return first, nxt, False
    if period == "year":
        return dt.date(day.year, 1, 1), dt.date(day.year + 1, 1, 1), False
    raise ValueError(f"unknown period {period!r}; expected one of {', '.join(PERIODS)}")


def period_condition(period: str, as_of: dt.date | str | None = None):
    """The ``Date`` predicate of a reporting period, as a Column."""
    lo, hi, inclusive = period_bounds(period, as_of)
    upper = F.col("Date") <= ts_ntz(hi) if inclusive else F.col("Date") < ts_ntz(hi)
    return (F.col("Date") >= ts_ntz(lo)) & upper


def filter_period(df: DataFrame, period: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Lines of the reporting period ``period`` around ``as_of`` (default: today)."""
    lo, hi, _ = period_bounds(period, as_of)
    return _prune(df, lo, hi).where(period_condition(period, as_of))
