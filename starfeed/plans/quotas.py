"""Sales-quota and employee reports over ``fact_sales_quota`` and ``dim_employee``.

The quota drill-down (year, quarter, month) takes year and quarter from the
fact's own columns and the month from the date key, even where they
disagree. Reports group by names, not keys, exactly as listed. One head
employee holds a few percent of quota rows; facts are aggregated per employee
key before any join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starfeed.functions import bands as B
from starfeed.functions import dates as D
from starfeed.functions.numeric import percent_half_up
from starfeed.operators.hierarchy import paths_beside_loops, subtree_totals, tree_paths
from starfeed.operators.preagg import money_total, sum_by_key


def _guard(condition: bool) -> Column:
    """A constant filter; a false one is folded into an empty plan that reads nothing."""
    return F.lit(bool(condition))


def quota_by_year(fact_sales_quota: DataFrame, year: int | None = None, quarter: int | None = None) -> DataFrame:
    """Top drill-down level: quota per year, only when neither year nor quarter is chosen."""
    return (fact_sales_quota.where(_guard(year is None and quarter is None))
            .groupBy("CalendarYear").agg(money_total("SalesAmountQuota").alias("TotalSalesQuota"))
            .orderBy("CalendarYear"))


def quota_by_quarter(fact_sales_quota: DataFrame, year: int | None = None,
                     quarter: int | None = None) -> DataFrame:
    """Second level: quota per quarter of ``year``; rows only when a year and no quarter are chosen."""
    f = fact_sales_quota.where(_guard(year is not None and quarter is None))
    if year is not None:
        f = f.where(F.col("CalendarYear") == F.lit(year))
    return (f.groupBy("CalendarYear", "CalendarQuarter")
            .agg(money_total("SalesAmountQuota").alias("TotalSalesQuota"))
            .orderBy("CalendarYear", F.col("CalendarQuarter").asc_nulls_first()))


def quota_by_month(fact_sales_quota: DataFrame, year: int | None = None, quarter: int | None = None,
                   span=D.DEFAULT_SPAN) -> DataFrame:
    """Third level: quota per month of one year and quarter; rows only when both are chosen."""
    f = fact_sales_quota.where(_guard(year is not None and quarter is not None))
    if year is not None and quarter is not None:
        f = f.where((F.col("CalendarYear") == F.lit(year)) & (F.col("CalendarQuarter") == F.lit(quarter)))
    out = (f.where(D.valid_key("DateKey", span))
           .groupBy("CalendarYear", "CalendarQuarter", D.key_month("DateKey").alias("MonthNumberOfYear"))
           .agg(money_total("SalesAmountQuota").alias("TotalSalesQuota")))
    return (out.select("CalendarYear", "CalendarQuarter", "MonthNumberOfYear",
                       D.month_name(F.col("MonthNumberOfYear")).alias("EnglishMonthName"), "TotalSalesQuota")
            .orderBy("CalendarYear", "CalendarQuarter", "MonthNumberOfYear"))


def quota_drilldown_all(fact_sales_quota: DataFrame, span=D.DEFAULT_SPAN) -> DataFrame:
    """All three drill-down levels in one result, each row tagged with its level.

    The fact is summed once per (year, quarter, date key); the three levels
    are rolled up from that small result.
    """
    base = sum_by_key(fact_sales_quota, ["CalendarYear", "CalendarQuarter", "DateKey"],
                      {"q": F.sum("SalesAmountQuota")})
    years = base.groupBy("CalendarYear").agg(money_total("q").alias("TotalSalesQuota")).select(
        F.lit("year").alias("level"), "CalendarYear", F.lit(None).cast("int").alias("CalendarQuarter"),
        F.lit(None).cast("int").alias("MonthNumberOfYear"), "TotalSalesQuota")
    quarters = base.groupBy("CalendarYear", "CalendarQuarter").agg(
        money_total("q").alias("TotalSalesQuota")).select(
        F.lit("quarter").alias("level"), "CalendarYear", "CalendarQuarter",
        F.lit(None).cast("int").alias("MonthNumberOfYear"), "TotalSalesQuota")
    months = (base.where(F.col("CalendarQuarter").isNotNull() & D.valid_key("DateKey", span))
              .groupBy("CalendarYear", "CalendarQuarter", D.key_month("DateKey").alias("MonthNumberOfYear"))
              .agg(money_total("q").alias("TotalSalesQuota"))
              .select(F.lit("month").alias("level"), "CalendarYear", "CalendarQuarter", "MonthNumberOfYear",
                      "TotalSalesQuota"))
    return (years.unionByName(quarters).unionByName(months)
            .orderBy("CalendarYear", F.col("CalendarQuarter").asc_nulls_first(),
                     F.col("MonthNumberOfYear").asc_nulls_first(), "level"))


def _per_employee(fact_sales_quota: DataFrame) -> DataFrame:
    return sum_by_key(fact_sales_quota, ["EmployeeKey"], {"q": F.sum("SalesAmountQuota")})


def quota_by_department(fact_sales_quota: DataFrame, dim_employee: DataFrame) -> DataFrame:
    """Total quota per employee department."""
    joined = _per_employee(fact_sales_quota).join(dim_employee.select("EmployeeKey", "DepartmentName"),
                                                  "EmployeeKey")
    return (joined.groupBy("DepartmentName").agg(money_total("q").alias("TotalSalesQuota"))
            .orderBy(F.col("TotalSalesQuota").desc_nulls_last(), "DepartmentName"))


def quota_by_employee(fact_sales_quota: DataFrame, dim_employee: DataFrame) -> DataFrame:
    """Total quota per first name, last name and title (namesakes merge)."""
    joined = _per_employee(fact_sales_quota).join(
        dim_employee.select("EmployeeKey", "FirstName", "LastName", "Title"), "EmployeeKey")
    return (joined.groupBy("FirstName", "LastName", "Title").agg(money_total("q").alias("TotalSalesQuota"))
            .orderBy(F.col("TotalSalesQuota").desc_nulls_last(), "FirstName", "LastName", "Title"))


def quota_by_manager(fact_sales_quota: DataFrame, dim_employee: DataFrame, span=D.DEFAULT_SPAN) -> DataFrame:
    """Monthly quota of each direct report under the name of the report's manager.

    Groups are formed on the four name parts before they are joined with a
    blank, so ('A B', 'C') and ('A', 'B C') stay two rows; a null part makes
    the joined name null. Employees without a known manager drop out.
    """
    monthly = sum_by_key(fact_sales_quota.where(D.valid_key("DateKey", span)),
                         ["EmployeeKey", "CalendarYear", "CalendarQuarter",
                          D.key_month("DateKey").alias("MonthNumberOfYear")],
                         {"q": F.sum("SalesAmountQuota")})
    emp = dim_employee.select("EmployeeKey", F.col("ParentEmployeeKey").alias("ManagerKey"),
                              F.col("FirstName").alias("child_first"), F.col("LastName").alias("child_last"))
    mgr = dim_employee.select(F.col("EmployeeKey").alias("ManagerKey"),
                              F.col("FirstName").alias("parent_first"), F.col("LastName").alias("parent_last"))
    joined = monthly.join(emp, "EmployeeKey").join(mgr, "ManagerKey")
    out = joined.groupBy("parent_first", "parent_last", "child_first", "child_last", "CalendarYear",
                         "CalendarQuarter", "MonthNumberOfYear").agg(money_total("q").alias("TotalSalesQuota"))
    parent = F.concat(F.col("parent_first"), F.lit(" "), F.col("parent_last"))
    child = F.concat(F.col("child_first"), F.lit(" "), F.col("child_last"))
    return (out.select(parent.alias("ParentEmployee"), child.alias("ChildEmployee"), "CalendarYear",
                       "CalendarQuarter", "MonthNumberOfYear",
                       D.month_name(F.col("MonthNumberOfYear")).alias("EnglishMonthName"), "TotalSalesQuota")
            .orderBy("ParentEmployee", "ChildEmployee", "CalendarYear", "CalendarQuarter", "MonthNumberOfYear"))


def employee_vacation_value(dim_employee: DataFrame, dim_sales_territory: DataFrame) -> DataFrame:
    """Roster with decoded gender, sales region and the money value of unused vacation hours."""
    gender = (F.when(F.col("Gender") == "M", "Male").when(F.col("Gender") == "F", "Female")
              .otherwise("Unknown"))
    joined = dim_employee.join(dim_sales_territory.select("SalesTerritoryKey", "SalesTerritoryRegion"),
                               "SalesTerritoryKey", "left")
    return (joined.select("FirstName", "LastName", gender.alias("Gender"), "HireDate",
                          F.col("DepartmentName").alias("Department"), "SalesTerritoryRegion", "VacationHours",
                          (F.col("VacationHours") * F.col("BaseRate")).cast("decimal(10,2)")
                          .alias("VacationValueAmount"))
            .orderBy("LastName", "FirstName"))


def quota_by_age(fact_sales_quota: DataFrame, dim_employee: DataFrame,
                 as_of: dt.date = B.DEFAULT_AS_OF) -> DataFrame:
    """Total quota per employee age band (calendar years at ``as_of``)."""
    joined = _per_employee(fact_sales_quota).join(dim_employee.select("EmployeeKey", "BirthDate"), "EmployeeKey")
    out = (joined.groupBy(B.age_band(F.col("BirthDate"), B.EMPLOYEE_AGE_BANDS, as_of).alias("AgeRange"))
           .agg(money_total("q").alias("TotalSalesQuota")))
    return out.orderBy(B.band_order("AgeRange", B.EMPLOYEE_AGE_BANDS))


def employee_hierarchy_paths(dim_employee: DataFrame) -> DataFrame:
    """Each employee's management chain from the top: root, depth and the key path.

    Employees on or leading into a reporting loop get null root, depth and path.
    """
    paths = tree_paths(dim_employee.select("EmployeeKey", "ParentEmployeeKey"), "EmployeeKey",
                       "ParentEmployeeKey")
    return paths.select("EmployeeKey", F.col("RootKey").alias("RootEmployeeKey"), "Depth",
                        F.col("Path").cast("array<bigint>").alias("Path")).orderBy("EmployeeKey")


def quota_rollup_by_manager_tree(fact_sales_quota: DataFrame, dim_employee: DataFrame) -> DataFrame:
    """Quota per employee plus that of everyone below them, and the size of that team.

    Nobody counts through a reporting loop; teams below or beside one count as usual.
    """
    paths = paths_beside_loops(dim_employee.select("EmployeeKey", "ParentEmployeeKey"), "EmployeeKey",
                               "ParentEmployeeKey")
    totals = subtree_totals(paths, "EmployeeKey", _per_employee(fact_sales_quota), "q")
    return (totals.select("EmployeeKey", F.col("q").cast("decimal(29,4)").alias("OwnQuota"),
                          F.col("team_total").cast("decimal(29,4)").alias("TeamQuota"),
                          F.coalesce(F.col("team_size"), F.lit(0)).cast("bigint").alias("TeamSize"))
            .orderBy("EmployeeKey"))


QUOTA_BY_YEAR_SQL = """
SELECT CalendarYear, CAST(SUM(SalesAmountQuota) AS DECIMAL(29,4)) AS TotalSalesQuota
FROM fact_sales_quota GROUP BY 1
"""

QUOTA_BY_QUARTER_SQL = """
SELECT CalendarYear, CalendarQuarter, CAST(SUM(SalesAmountQuota) AS DECIMAL(29,4)) AS TotalSalesQuota
FROM fact_sales_quota WHERE CalendarYear = 2024 GROUP BY 1, 2
"""

QUOTA_BY_MONTH_SQL = f"""
WITH {D.CALENDAR_CTE_SQL}
SELECT f.CalendarYear, f.CalendarQuarter, c.MonthNumberOfYear, c.EnglishMonthName,
       CAST(SUM(f.SalesAmountQuota) AS DECIMAL(29,4)) AS TotalSalesQuota
FROM fact_sales_quota f JOIN cal c ON f.DateKey = c.DateKey
WHERE f.CalendarYear = 2024 AND f.CalendarQuarter = 2
GROUP BY 1, 2, 3, 4
"""

QUOTA_DRILLDOWN_ALL_SQL = f"""
WITH {D.CALENDAR_CTE_SQL}
SELECT 'year' AS level, CalendarYear, CAST(NULL AS INTEGER) AS CalendarQuarter,
       CAST(NULL AS INTEGER) AS MonthNumberOfYear, CAST(SUM(SalesAmountQuota) AS DECIMAL(29,4)) AS TotalSalesQuota
FROM fact_sales_quota GROUP BY CalendarYear
UNION ALL
SELECT 'quarter', CalendarYear, CalendarQuarter, NULL, CAST(SUM(SalesAmountQuota) AS DECIMAL(29,4))
FROM fact_sales_quota GROUP BY CalendarYear, CalendarQuarter
UNION ALL
SELECT 'month', f.CalendarYear, f.CalendarQuarter, c.MonthNumberOfYear, CAST(SUM(f.SalesAmountQuota) AS DECIMAL(29,4))
FROM fact_sales_quota f JOIN cal c ON f.DateKey = c.DateKey
WHERE f.CalendarQuarter IS NOT NULL
GROUP BY f.CalendarYear, f.CalendarQuarter, c.MonthNumberOfYear
"""

QUOTA_BY_DEPARTMENT_SQL = """
SELECT e.DepartmentName, CAST(SUM(f.SalesAmountQuota) AS DECIMAL(29,4)) AS TotalSalesQuota
FROM fact_sales_quota f JOIN dim_employee e ON f.EmployeeKey = e.EmployeeKey GROUP BY 1
"""

QUOTA_BY_EMPLOYEE_SQL = """
SELECT e.FirstName, e.LastName, e.Title, CAST(SUM(f.SalesAmountQuota) AS DECIMAL(29,4)) AS TotalSalesQuota
FROM fact_sales_quota f JOIN dim_employee e ON f.EmployeeKey = e.EmployeeKey GROUP BY 1, 2, 3
"""

QUOTA_BY_MANAGER_SQL = f"""
WITH {D.CALENDAR_CTE_SQL}
SELECT m.FirstName || ' ' || m.LastName AS ParentEmployee, e.FirstName || ' ' || e.LastName AS ChildEmployee,
       f.CalendarYear, f.CalendarQuarter, c.MonthNumberOfYear, c.EnglishMonthName,
       CAST(SUM(f.SalesAmountQuota) AS DECIMAL(29,4)) AS TotalSalesQuota
FROM fact_sales_quota f JOIN dim_employee e ON f.EmployeeKey = e.EmployeeKey
JOIN dim_employee m ON e.ParentEmployeeKey = m.EmployeeKey
JOIN cal c ON f.DateKey = c.DateKey
GROUP BY m.FirstName, m.LastName, e.FirstName, e.LastName, f.CalendarYear, f.CalendarQuarter,
         c.MonthNumberOfYear, c.EnglishMonthName
"""

EMPLOYEE_VACATION_VALUE_SQL = """
SELECT e.FirstName, e.LastName,
       CASE WHEN e.Gender = 'M' THEN 'Male' WHEN e.Gender = 'F' THEN 'Female' ELSE 'Unknown' END AS Gender,
       e.HireDate, e.DepartmentName AS Department, t.SalesTerritoryRegion, e.VacationHours,
       CAST(e.VacationHours * e.BaseRate AS DECIMAL(10,2)) AS VacationValueAmount
FROM dim_employee e LEFT JOIN dim_sales_territory t ON e.SalesTerritoryKey = t.SalesTerritoryKey
"""

QUOTA_BY_AGE_SQL = """
SELECT CASE WHEN 2026 - year(e.BirthDate) <= 30 THEN '<=30'
            WHEN 2026 - year(e.BirthDate) <= 40 THEN '31-40'
            WHEN 2026 - year(e.BirthDate) <= 50 THEN '41-50'
            ELSE '>50' END AS AgeRange,
       CAST(SUM(f.SalesAmountQuota) AS DECIMAL(29,4)) AS TotalSalesQuota
FROM fact_sales_quota f JOIN dim_employee e ON f.EmployeeKey = e.EmployeeKey GROUP BY 1
"""

QUOTA_ROLLUP_BY_MANAGER_TREE_SQL = """
WITH RECURSIVE closure(Anc, Member) AS (
  SELECT EmployeeKey, EmployeeKey FROM dim_employee
  UNION
  SELECT cl.Anc, c.EmployeeKey FROM dim_employee c JOIN closure cl ON c.ParentEmployeeKey = cl.Member
),
own AS (SELECT EmployeeKey, SUM(SalesAmountQuota) AS q FROM fact_sales_quota GROUP BY 1)
SELECT e.EmployeeKey, CAST(own.q AS DECIMAL(29,4)) AS OwnQuota,
       CAST((SELECT SUM(x.q) FROM closure cl JOIN own x ON x.EmployeeKey = cl.Member
             WHERE cl.Anc = e.EmployeeKey) AS DECIMAL(29,4)) AS TeamQuota,
       CAST((SELECT COUNT(*) - 1 FROM closure cl WHERE cl.Anc = e.EmployeeKey) AS BIGINT) AS TeamSize
FROM dim_employee e LEFT JOIN own ON own.EmployeeKey = e.EmployeeKey
"""

EMPLOYEE_HIERARCHY_PATHS_SQL = """
WITH RECURSIVE walk(EmployeeKey, RootEmployeeKey, Depth, Path) AS (
  SELECT EmployeeKey, EmployeeKey, 0, [EmployeeKey]
  FROM dim_employee
  WHERE ParentEmployeeKey IS NULL
     OR ParentEmployeeKey NOT IN (SELECT EmployeeKey FROM dim_employee WHERE EmployeeKey IS NOT NULL)
  UNION ALL
  SELECT e.EmployeeKey, w.RootEmployeeKey, w.Depth + 1, list_append(w.Path, e.EmployeeKey)
  FROM dim_employee e JOIN walk w ON e.ParentEmployeeKey = w.EmployeeKey
)
SELECT d.EmployeeKey, w.RootEmployeeKey, CAST(w.Depth AS INTEGER) AS Depth, w.Path
FROM dim_employee d LEFT JOIN walk w ON w.EmployeeKey = d.EmployeeKey
"""


def quota_attainment_by_employee(fact_sales_quota: DataFrame, fact_internet_sales: DataFrame,
                                 fact_order_credit: DataFrame, dim_employee: DataFrame) -> DataFrame:
    """Quota per employee and quarter against the sales credited to the employee and those of the territory.

    Sales are summed per order and per territory before they meet employees. A
    credit counts once, however often it is repeated.
    """
    period = ["CalendarYear", "CalendarQuarter"]
    quarter = [D.key_year("OrderDateKey").alias("CalendarYear"),
               D.quarter_of_month(D.key_month("OrderDateKey")).alias("CalendarQuarter")]
    dated = fact_internet_sales.where(D.valid_key("OrderDateKey", None))
    per_order = sum_by_key(dated, ["SalesOrderNumber", *quarter], {"amount": F.sum("SalesAmount")})
    credited = (per_order.join(fact_order_credit.distinct(), "SalesOrderNumber")
                .groupBy("EmployeeKey", *period).agg(money_total("amount").alias("credited")))
    in_territory = sum_by_key(dated, ["SalesTerritoryKey", *quarter], {"territory": F.sum("SalesAmount")})
    quotas = sum_by_key(fact_sales_quota, ["EmployeeKey", *period], {"quota": F.sum("SalesAmountQuota")})
    joined = (quotas.join(dim_employee.select("EmployeeKey", "SalesTerritoryKey"), "EmployeeKey")
              .join(credited, ["EmployeeKey", *period], "left")
              .join(in_territory, ["SalesTerritoryKey", *period], "left"))
    territory = F.when(F.col("SalesTerritoryKey").isNotNull(), F.coalesce("territory", F.lit(0)))
    sums = joined.select("EmployeeKey", *period, F.col("quota").cast("decimal(29,4)").alias("TotalSalesQuota"),
                         F.coalesce("credited", F.lit(0)).cast("decimal(29,4)").alias("CreditedSalesAmount"),
                         territory.cast("decimal(29,4)").alias("TerritorySalesAmount"))
    return (sums.withColumn("AttainmentPct", percent_half_up(F.col("CreditedSalesAmount"), F.col("TotalSalesQuota")))
            .orderBy("EmployeeKey", *period))


QUOTA_ATTAINMENT_BY_EMPLOYEE_SQL = """
WITH line AS (SELECT SalesOrderNumber, SalesTerritoryKey, SalesAmount, OrderDateKey // 10000 AS y,
                     ((OrderDateKey // 100) % 100 + 2) // 3 AS q
              FROM fact_internet_sales WHERE TRY_STRPTIME(CAST(OrderDateKey AS VARCHAR), '%Y%m%d') IS NOT NULL),
own AS (SELECT c.EmployeeKey, y, q, SUM(SalesAmount) AS s FROM line
        JOIN (SELECT DISTINCT * FROM fact_order_credit) c ON c.SalesOrderNumber = line.SalesOrderNumber GROUP BY 1, 2, 3),
area AS (SELECT SalesTerritoryKey, y, q, SUM(SalesAmount) AS s FROM line GROUP BY 1, 2, 3),
quota AS (SELECT EmployeeKey, CalendarYear, CalendarQuarter, SUM(SalesAmountQuota) AS s FROM fact_sales_quota GROUP BY 1, 2, 3),
r AS (SELECT k.*, COALESCE(own.s, 0) AS credit, CASE WHEN e.SalesTerritoryKey IS NOT NULL THEN COALESCE(area.s, 0) END AS near,
             CAST(COALESCE(own.s, 0) * 10000 AS HUGEINT) AS part, CAST(k.s * 10000 AS HUGEINT) AS whole
      FROM quota k JOIN dim_employee e ON e.EmployeeKey = k.EmployeeKey
      LEFT JOIN own ON own.EmployeeKey = k.EmployeeKey AND own.y = k.CalendarYear AND own.q = k.CalendarQuarter
      LEFT JOIN area ON area.SalesTerritoryKey = e.SalesTerritoryKey AND area.y = k.CalendarYear AND area.q = k.CalendarQuarter)
SELECT EmployeeKey, CalendarYear, CalendarQuarter, CAST(s AS DECIMAL(29,4)) AS TotalSalesQuota,
       CAST(credit AS DECIMAL(29,4)) AS CreditedSalesAmount, CAST(near AS DECIMAL(29,4)) AS TerritorySalesAmount,
       CASE WHEN whole <> 0 THEN CAST(SIGN(part) * SIGN(whole) * ((ABS(part) * 20000 + ABS(whole)) // (2 * ABS(whole)))
                                      AS DECIMAL(20,0)) * CAST(0.01 AS DECIMAL(3,2)) END AS AttainmentPct
FROM r
"""
