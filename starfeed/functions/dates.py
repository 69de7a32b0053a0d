"""Calendar attributes derived from yyyymmdd date keys.

The warehouse has no calendar table; every attribute a report needs follows
from the key itself, so reports derive them with integer arithmetic and
built-in date functions instead of joining a calendar. Weeks start on Sunday
and week 1 is the week holding 1 January (not ISO weeks); month names are full
English names.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The calendar the reports resolve date keys against: 2021-01-01 to 2025-12-31.
DEFAULT_SPAN = (dt.date(2021, 1, 1), dt.date(2025, 12, 31))


def to_key(day: dt.date) -> int:
    return day.year * 10000 + day.month * 100 + day.day


def month_ends(span: tuple[dt.date, dt.date] = DEFAULT_SPAN) -> list[dt.date]:
    """The last day of every month of ``span``."""
    days = (span[0] + dt.timedelta(n) for n in range((span[1] - span[0]).days + 1))
    return [day for day in days if (day + dt.timedelta(1)).day == 1]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_year(key: Column | str) -> Column:
    return F.floor(_col(key) / 10000).cast("int")


def key_month(key: Column | str) -> Column:
    return (F.floor(_col(key) / 100) % 100).cast("int")


def key_day(key: Column | str) -> Column:
    return (_col(key) % 100).cast("int")


def is_leap_year(year: Column) -> Column:
    return ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)


def days_in_month(year: Column, month: Column) -> Column:
    return (F.when(month == 2, F.when(is_leap_year(year), 29).otherwise(28))
            .when(month.isin(4, 6, 9, 11), 30)
            .otherwise(31))


def valid_key(key: Column | str, span: tuple[dt.date, dt.date] | None = DEFAULT_SPAN) -> Column:
    """True when ``key`` is a real yyyymmdd date inside ``span`` (null keys give null).

    The span test is a plain integer range on the key, so Parquet can prune
    row groups with it; the calendar test is integer arithmetic.
    """
    key = _col(key)
    lo, hi = (10000101, 99991231) if span is None else (to_key(span[0]), to_key(span[1]))
    y, m, d = key_year(key), key_month(key), key_day(key)
    return (key.between(lo, hi) & m.between(1, 12)
            & (d >= 1) & (d <= days_in_month(y, m)))


def key_date(key: Column | str) -> Column:
    """The date of a yyyymmdd key; null unless the key is a real date."""
    key = _col(key)
    return F.when(valid_key(key, None), F.make_date(key_year(key), key_month(key), key_day(key)))


def date_key(day: Column | str) -> Column:
    day = _col(day)
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("int")


def quarter_of_month(month: Column) -> Column:
    return F.floor((month + 2) / 3).cast("int")


def month_name(month: Column) -> Column:
    """Full English month name of a month number 1-12."""
    return F.date_format(F.make_date(F.lit(2000), month, F.lit(1)), "MMMM")


def week_of_year(day: Column | str) -> Column:
    """Week number with weeks starting on Sunday and week 1 holding 1 January."""
    day = _col(day)
    first_weekday = F.dayofweek(F.trunc(day, "year"))  # Sunday = 1
    return (F.floor((F.dayofyear(day) + first_weekday - 2) / 7) + 1).cast("int")


def calendar_columns(day: Column | str) -> dict[str, Column]:
    """All calendar attributes of a date column, named as in the date dimension."""
    day = _col(day)
    return {
        "DateKey": date_key(day),
        "FullDateAlternateKey": day,
        "CalendarYear": F.year(day).cast("int"),
        "CalendarQuarter": F.quarter(day).cast("int"),
        "MonthNumberOfYear": F.month(day).cast("int"),
        "EnglishMonthName": F.date_format(day, "MMMM"),
        "DayNumberOfWeek": F.dayofweek(day).cast("int"),
        "WeekNumberOfYear": week_of_year(day),
    }


def utc_wall_clock(ts: Column | str) -> Column:
    """A UTC instant as a timestamp without time zone (its UTC wall-clock time)."""
    ts = _col(ts)
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz"))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.to_date(utc_wall_clock(ts))


# DuckDB rendering of the report calendar, used by the check SQL of the
# reports: every real date from 2021-01-01 to 2025-12-31 with its attributes.
CALENDAR_CTE_SQL = """cal AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS DateKey,
         CAST(d AS DATE) AS FullDateAlternateKey,
         CAST(year(d) AS INTEGER) AS CalendarYear,
         CAST(quarter(d) AS INTEGER) AS CalendarQuarter,
         CAST(month(d) AS INTEGER) AS MonthNumberOfYear,
         monthname(d) AS EnglishMonthName,
         CAST((dayofyear(d) + dayofweek(date_trunc('year', d)) - 1) // 7 + 1 AS INTEGER) AS WeekNumberOfYear
  FROM generate_series(TIMESTAMP '2021-01-01', TIMESTAMP '2025-12-31', INTERVAL 1 DAY) t(d))"""
