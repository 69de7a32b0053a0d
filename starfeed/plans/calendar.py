"""The date dimension, derived from the date keys the facts actually use."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfeed.functions import dates as D

CALENDAR_COLUMNS = ["DateKey", "FullDateAlternateKey", "CalendarYear", "CalendarQuarter",
                    "MonthNumberOfYear", "EnglishMonthName", "DayNumberOfWeek", "WeekNumberOfYear"]


def calendar_span_years(date_keys: list[DataFrame]) -> DataFrame:
    """One row with the first and last year among the valid keys of every input.

    Each input is a one-column DataFrame of yyyymmdd keys; invalid and null keys
    are ignored. Every input is reduced map-side to its own minimum and maximum.
    """
    bounds = [k.toDF("k").where(D.valid_key("k", None))
              .agg(F.min("k").alias("lo"), F.max("k").alias("hi")) for k in date_keys]
    both = reduce(DataFrame.unionByName, bounds)
    return both.agg(D.key_year(F.min("lo")).alias("first_year"), D.key_year(F.max("hi")).alias("last_year"))


def calendar_from_years(span: DataFrame) -> DataFrame:
    """Every date from 1 January of ``first_year`` to 31 December of ``last_year`` with its attributes.

    The span row expands into one row per day; a calendar is bounded by the
    number of days in the span, not by the size of any fact.
    """
    days = span.where(F.col("first_year").isNotNull()).select(F.explode(F.sequence(
        F.make_date(F.col("first_year"), F.lit(1), F.lit(1)),
        F.make_date(F.col("last_year"), F.lit(12), F.lit(31)))).alias("d"))
    cols = D.calendar_columns(F.col("d"))
    return days.select(*[cols[c].alias(c) for c in CALENDAR_COLUMNS])


def calendar_build(fact_internet_sales: DataFrame, fact_finance: DataFrame, fact_call_center: DataFrame,
                   fact_survey_response: DataFrame, fact_product_inventory: DataFrame,
                   fact_sales_quota: DataFrame) -> DataFrame:
    """The date dimension covering every year in which any fact has a valid date key."""
    keys = [fact_internet_sales.select("OrderDateKey")] + [
        f.select("DateKey") for f in (fact_finance, fact_call_center, fact_survey_response,
                                      fact_product_inventory, fact_sales_quota)]
    return calendar_from_years(calendar_span_years(keys))


CALENDAR_BUILD_SQL = """
WITH keys AS (
  SELECT OrderDateKey AS k FROM fact_internet_sales
  UNION ALL SELECT DateKey FROM fact_finance UNION ALL SELECT DateKey FROM fact_call_center
  UNION ALL SELECT DateKey FROM fact_survey_response UNION ALL SELECT DateKey FROM fact_product_inventory
  UNION ALL SELECT DateKey FROM fact_sales_quota),
valid AS (
  SELECT k FROM keys
  WHERE k BETWEEN 10000101 AND 99991231
    AND try_strptime(lpad(CAST(k AS VARCHAR), 8, '0'), '%Y%m%d') IS NOT NULL
    AND strftime(try_strptime(lpad(CAST(k AS VARCHAR), 8, '0'), '%Y%m%d'), '%Y%m%d') = CAST(k AS VARCHAR)),
span AS (SELECT min(k) // 10000 AS y0, max(k) // 10000 AS y1 FROM valid),
days AS (
  SELECT CAST(d AS DATE) AS d FROM span,
  generate_series(make_date(CAST(y0 AS INTEGER), 1, 1)::TIMESTAMP, make_date(CAST(y1 AS INTEGER), 12, 31)::TIMESTAMP,
                  INTERVAL 1 DAY) t(d))
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS DateKey, d AS FullDateAlternateKey,
       CAST(year(d) AS INTEGER) AS CalendarYear, CAST(quarter(d) AS INTEGER) AS CalendarQuarter,
       CAST(month(d) AS INTEGER) AS MonthNumberOfYear, monthname(d) AS EnglishMonthName,
       CAST(dayofweek(d) + 1 AS INTEGER) AS DayNumberOfWeek,
       CAST((dayofyear(d) + dayofweek(date_trunc('year', d)) - 1) // 7 + 1 AS INTEGER) AS WeekNumberOfYear
FROM days
"""
