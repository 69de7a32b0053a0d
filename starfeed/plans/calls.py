"""Call-centre reports over ``fact_call_center`` (one row per shift report).

Integer sums are ``bigint``, skip nulls and are null when every value is null;
repeated reports count each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfeed.functions import dates as D
from starfeed.functions.numeric import truncated_quotient


def calls_totals(fact_call_center: DataFrame) -> DataFrame:
    """Grand totals of calls, issues raised and operators; one row of nulls on empty input."""
    return fact_call_center.agg(
        F.sum("Calls").cast("bigint").alias("TotalCalls"),
        F.sum("IssuesRaised").cast("bigint").alias("TotalIssuesRaised"),
        F.sum("TotalOperators").cast("bigint").alias("TotalOperators"))


def calls_by_date_shift(fact_call_center: DataFrame, span=D.DEFAULT_SPAN) -> DataFrame:
    """Calls per calendar day and shift, newest day first."""
    per_key = (fact_call_center.where(D.valid_key("DateKey", span))
               .groupBy("DateKey", "Shift").agg(F.sum("Calls").cast("bigint").alias("TotalCalls")))
    return (per_key.select(D.key_date("DateKey").alias("CallDate"), "Shift", "TotalCalls")
            .orderBy(F.col("CallDate").desc(), "Shift"))


def calls_by_month_day_type(fact_call_center: DataFrame, span=D.DEFAULT_SPAN) -> DataFrame:
    """Calls and the truncated mean time per issue per month and day type (``WageType``).

    The mean weighs every report the same: sum of the non-null times divided
    by their number, truncated to an integer.
    """
    f = fact_call_center.where(D.valid_key("DateKey", span))
    out = f.groupBy(D.key_year("DateKey").alias("CalendarYear"),
                    D.key_month("DateKey").alias("MonthNumberOfYear"),
                    F.col("WageType").alias("DayType")).agg(
        F.sum("Calls").cast("bigint").alias("TotalCalls"),
        F.sum("AverageTimePerIssue").alias("t"), F.count("AverageTimePerIssue").alias("n"))
    return (out.select("CalendarYear", "MonthNumberOfYear",
                       D.month_name(F.col("MonthNumberOfYear")).alias("EnglishMonthName"),
                       "DayType", "TotalCalls",
                       truncated_quotient(F.col("t"), F.col("n")).alias("AvgTimePerIssue"))
            .orderBy("CalendarYear", "MonthNumberOfYear", "DayType"))


CALLS_TOTALS_SQL = """
SELECT CAST(SUM(Calls) AS BIGINT) AS TotalCalls, CAST(SUM(IssuesRaised) AS BIGINT) AS TotalIssuesRaised,
       CAST(SUM(TotalOperators) AS BIGINT) AS TotalOperators
FROM fact_call_center
"""

CALLS_BY_DATE_SHIFT_SQL = f"""
WITH {D.CALENDAR_CTE_SQL}
SELECT c.FullDateAlternateKey AS CallDate, f.Shift, CAST(SUM(f.Calls) AS BIGINT) AS TotalCalls
FROM fact_call_center f JOIN cal c ON f.DateKey = c.DateKey
GROUP BY 1, 2
"""

CALLS_BY_MONTH_DAY_TYPE_SQL = f"""
WITH {D.CALENDAR_CTE_SQL}
SELECT c.CalendarYear, c.MonthNumberOfYear, c.EnglishMonthName, f.WageType AS DayType,
       CAST(SUM(f.Calls) AS BIGINT) AS TotalCalls,
       CAST(trunc(SUM(f.AverageTimePerIssue)::HUGEINT / NULLIF(COUNT(f.AverageTimePerIssue), 0)) AS BIGINT)
         AS AvgTimePerIssue
FROM fact_call_center f JOIN cal c ON f.DateKey = c.DateKey
GROUP BY 1, 2, 3, 4
"""
