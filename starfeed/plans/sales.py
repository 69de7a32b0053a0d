"""Internet-sales reports over ``fact_internet_sales`` (the largest fact).

One product holds about a tenth of all lines; every grouping aggregates by key
before any join, so partial aggregation absorbs it. Sums skip null amounts
and repeated (reloaded) lines count each time, as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starfeed.functions import dates as D
from starfeed.operators.preagg import money_total, sum_by_key
from starfeed.operators.topk import top_n
from starfeed.plans.finance import calendar_rollup

# Rank accuracy of the approximate quantiles: rank error at most 1/accuracy of a group.
QUANTILE_ACCURACY = 10000


def _dated(fact_internet_sales: DataFrame, span) -> DataFrame:
    return fact_internet_sales.where(D.valid_key("OrderDateKey", span))


def sales_by_year(fact_internet_sales: DataFrame, span=D.DEFAULT_SPAN) -> DataFrame:
    """Sales amount per calendar year of the order date."""
    return (_dated(fact_internet_sales, span)
            .groupBy(D.key_year("OrderDateKey").alias("CalendarYear"))
            .agg(money_total("SalesAmount").alias("TotalSalesAmount")).orderBy("CalendarYear"))


def sales_by_quarter(fact_internet_sales: DataFrame, span=D.DEFAULT_SPAN) -> DataFrame:
    """Sales amount per calendar quarter of the order date."""
    return (_dated(fact_internet_sales, span)
            .groupBy(D.key_year("OrderDateKey").alias("CalendarYear"),
                     D.quarter_of_month(D.key_month("OrderDateKey")).alias("CalendarQuarter"))
            .agg(money_total("SalesAmount").alias("TotalSalesAmount"))
            .orderBy("CalendarYear", "CalendarQuarter"))


def _monthly(fact_internet_sales: DataFrame, span) -> DataFrame:
    return (_dated(fact_internet_sales, span)
            .groupBy(D.key_year("OrderDateKey").alias("CalendarYear"),
                     D.key_month("OrderDateKey").alias("MonthNumberOfYear"))
            .agg(F.sum("SalesAmount").alias("TotalSalesAmount")))


def sales_by_month(fact_internet_sales: DataFrame, span=D.DEFAULT_SPAN) -> DataFrame:
    """Sales amount per calendar month of the order date, with the English month name."""
    return (_monthly(fact_internet_sales, span)
            .select("CalendarYear", "MonthNumberOfYear",
                    D.month_name(F.col("MonthNumberOfYear")).alias("EnglishMonthName"),
                    F.col("TotalSalesAmount").cast("decimal(29,4)").alias("TotalSalesAmount"))
            .orderBy("CalendarYear", "MonthNumberOfYear"))


def sales_calendar_rollup(fact_internet_sales: DataFrame, span=D.DEFAULT_SPAN) -> DataFrame:
    """Sales per year, quarter and month of the order date, each row tagged with its level."""
    return calendar_rollup(_monthly(fact_internet_sales, span), "TotalSalesAmount")


def sales_top_products(fact_internet_sales: DataFrame, dim_product: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best-selling product names (keys sharing a name form one group)."""
    per_product = sum_by_key(fact_internet_sales, ["ProductKey"], {"amount": F.sum("SalesAmount")})
    joined = per_product.join(dim_product.select("ProductKey", "EnglishProductName"), "ProductKey")
    totals = joined.groupBy("EnglishProductName").agg(money_total("amount").alias("TotalSalesAmount"))
    return top_n(totals, [F.col("TotalSalesAmount").desc_nulls_last(),
                          F.col("EnglishProductName").asc_nulls_first()], n)


def sales_by_territory(fact_internet_sales: DataFrame, dim_sales_territory: DataFrame,
                       territory_group: str | None = None) -> DataFrame:
    """Sales per territory group, country and region; optionally one group (exact match)."""
    territories = dim_sales_territory.select(
        "SalesTerritoryKey", "SalesTerritoryGroup", "SalesTerritoryCountry", "SalesTerritoryRegion")
    if territory_group is not None:
        territories = territories.where(F.col("SalesTerritoryGroup") == F.lit(territory_group))
    per_territory = sum_by_key(fact_internet_sales, ["SalesTerritoryKey"], {"amount": F.sum("SalesAmount")})
    joined = per_territory.join(territories, "SalesTerritoryKey")
    return (joined.groupBy("SalesTerritoryGroup", "SalesTerritoryCountry", "SalesTerritoryRegion")
            .agg(money_total("amount").alias("TotalSalesAmount"))
            .orderBy(F.col("TotalSalesAmount").desc_nulls_last(), "SalesTerritoryGroup",
                     "SalesTerritoryCountry", "SalesTerritoryRegion"))


def sales_by_territory_year(fact_internet_sales: DataFrame, dim_sales_territory: DataFrame,
                            span=D.DEFAULT_SPAN) -> DataFrame:
    """Sales amount and line count per territory group and order year."""
    per_key = sum_by_key(_dated(fact_internet_sales, span),
                         ["SalesTerritoryKey", D.key_year("OrderDateKey").alias("CalendarYear")],
                         {"amount": F.sum("SalesAmount"), "lines": F.count(F.lit(1))})
    joined = per_key.join(dim_sales_territory.select("SalesTerritoryKey", "SalesTerritoryGroup"),
                          "SalesTerritoryKey")
    return (joined.groupBy("SalesTerritoryGroup", "CalendarYear")
            .agg(money_total("amount").alias("TotalSalesAmount"), F.sum("lines").alias("Lines"))
            .orderBy("SalesTerritoryGroup", "CalendarYear"))


def sales_net_amount(fact_internet_sales: DataFrame) -> DataFrame:
    """Every line with its amount net of tax and freight (exact; null if any part is null).

    The result is a multiset with one row per stored line; it is not sorted,
    so no global sort of the largest fact is paid for.
    """
    return fact_internet_sales.select(
        "SalesOrderNumber", "SalesOrderLineNumber", "SalesAmount", "TaxAmt", "Freight",
        (F.col("SalesAmount") - F.col("TaxAmt") - F.col("Freight")).alias("NetAmount"))


def days_to_ship(order_date="OrderDate", ship_date="ShipDate"):
    """Midnights crossed from order to shipment: date difference ignoring the time of day."""
    return F.datediff(F.to_date(F.col(ship_date)), F.to_date(F.col(order_date))).cast("int")


def sales_days_to_ship(fact_internet_sales: DataFrame) -> DataFrame:
    """Every line with the calendar days from order to shipment (negative allowed; unsorted)."""
    return fact_internet_sales.select("SalesOrderNumber", "OrderDate", "ShipDate",
                                      days_to_ship().alias("DaysToShip"))


def sales_days_to_ship_quantiles(fact_internet_sales: DataFrame, dim_sales_territory: DataFrame,
                                 accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of days to ship per territory group.

    The quantile sketches are partial aggregates: each task folds its lines
    into a bounded summary and only summaries cross the shuffle, so a group
    holding most lines still costs one small merge. Returned values are
    actual day counts of the group.
    """
    shipped = (fact_internet_sales.where(F.col("ShipDate").isNotNull())
               .select("SalesTerritoryKey", days_to_ship().alias("DaysToShip")))
    joined = shipped.join(dim_sales_territory.select("SalesTerritoryKey", "SalesTerritoryGroup"),
                          "SalesTerritoryKey")
    q = F.percentile_approx("DaysToShip", [0.5, 0.9], accuracy)
    return (joined.groupBy("SalesTerritoryGroup")
            .agg(q.alias("q"), F.count(F.lit(1)).alias("Lines"))
            .select("SalesTerritoryGroup", F.col("q")[0].cast("int").alias("p50_days"),
                    F.col("q")[1].cast("int").alias("p90_days"), "Lines")
            .orderBy("SalesTerritoryGroup"))


SALES_BY_YEAR_SQL = f"""
WITH {D.CALENDAR_CTE_SQL}
SELECT c.CalendarYear, CAST(SUM(f.SalesAmount) AS DECIMAL(29,4)) AS TotalSalesAmount
FROM fact_internet_sales f JOIN cal c ON f.OrderDateKey = c.DateKey GROUP BY 1
"""

SALES_BY_QUARTER_SQL = f"""
WITH {D.CALENDAR_CTE_SQL}
SELECT c.CalendarYear, c.CalendarQuarter, CAST(SUM(f.SalesAmount) AS DECIMAL(29,4)) AS TotalSalesAmount
FROM fact_internet_sales f JOIN cal c ON f.OrderDateKey = c.DateKey GROUP BY 1, 2
"""

SALES_BY_MONTH_SQL = f"""
WITH {D.CALENDAR_CTE_SQL}
SELECT c.CalendarYear, c.MonthNumberOfYear, c.EnglishMonthName,
       CAST(SUM(f.SalesAmount) AS DECIMAL(29,4)) AS TotalSalesAmount
FROM fact_internet_sales f JOIN cal c ON f.OrderDateKey = c.DateKey GROUP BY 1, 2, 3
"""

SALES_CALENDAR_ROLLUP_SQL = f"""
WITH {D.CALENDAR_CTE_SQL},
j AS (SELECT c.CalendarYear, c.CalendarQuarter, c.MonthNumberOfYear, f.SalesAmount
      FROM fact_internet_sales f JOIN cal c ON f.OrderDateKey = c.DateKey)
SELECT 'year' AS level, CalendarYear, CAST(NULL AS INTEGER) AS CalendarQuarter,
       CAST(NULL AS INTEGER) AS MonthNumberOfYear, CAST(SUM(SalesAmount) AS DECIMAL(29,4)) AS TotalSalesAmount
FROM j GROUP BY CalendarYear
UNION ALL
SELECT 'quarter', CalendarYear, CalendarQuarter, NULL, CAST(SUM(SalesAmount) AS DECIMAL(29,4))
FROM j GROUP BY CalendarYear, CalendarQuarter
UNION ALL
SELECT 'month', CalendarYear, CalendarQuarter, MonthNumberOfYear, CAST(SUM(SalesAmount) AS DECIMAL(29,4))
FROM j GROUP BY CalendarYear, CalendarQuarter, MonthNumberOfYear
"""

SALES_TOP_PRODUCTS_SQL = """
SELECT p.EnglishProductName, CAST(SUM(f.SalesAmount) AS DECIMAL(29,4)) AS TotalSalesAmount
FROM fact_internet_sales f JOIN dim_product p ON f.ProductKey = p.ProductKey
GROUP BY 1 ORDER BY TotalSalesAmount DESC NULLS LAST, EnglishProductName ASC NULLS FIRST LIMIT 10
"""

SALES_BY_TERRITORY_SQL = """
SELECT t.SalesTerritoryGroup, t.SalesTerritoryCountry, t.SalesTerritoryRegion,
       CAST(SUM(f.SalesAmount) AS DECIMAL(29,4)) AS TotalSalesAmount
FROM fact_internet_sales f JOIN dim_sales_territory t ON f.SalesTerritoryKey = t.SalesTerritoryKey
GROUP BY 1, 2, 3
"""

SALES_BY_TERRITORY_YEAR_SQL = f"""
WITH {D.CALENDAR_CTE_SQL}
SELECT t.SalesTerritoryGroup, c.CalendarYear, CAST(SUM(f.SalesAmount) AS DECIMAL(29,4)) AS TotalSalesAmount,
       COUNT(*) AS Lines
FROM fact_internet_sales f JOIN dim_sales_territory t ON f.SalesTerritoryKey = t.SalesTerritoryKey
JOIN cal c ON f.OrderDateKey = c.DateKey
GROUP BY 1, 2
"""

SALES_NET_AMOUNT_SQL = """
SELECT SalesOrderNumber, SalesOrderLineNumber, SalesAmount, TaxAmt, Freight,
       CAST(SalesAmount - TaxAmt - Freight AS DECIMAL(21,4)) AS NetAmount
FROM fact_internet_sales
"""

SALES_DAYS_TO_SHIP_SQL = """
SELECT SalesOrderNumber, OrderDate, ShipDate,
       CAST(date_diff('day', CAST(OrderDate AS DATE), CAST(ShipDate AS DATE)) AS INTEGER) AS DaysToShip
FROM fact_internet_sales
"""


def sales_by_customer_cohort(fact_internet_sales: DataFrame, dim_customer: DataFrame,
                             span=D.DEFAULT_SPAN) -> DataFrame:
    """Internet sales per acquisition cohort (month of first purchase) and order month.

    Lines are summed per customer and order month before the customer join, so
    the join sees one row per customer and month; ``Customers`` counts the
    distinct buying customers of the cell exactly. Customers without a first
    purchase date in the calendar have no cohort and drop out.
    """
    lo, hi = span
    per_customer = sum_by_key(
        _dated(fact_internet_sales, span),
        ["CustomerKey", D.key_year("OrderDateKey").alias("OrderYear"),
         D.key_month("OrderDateKey").alias("OrderMonth")],
        {"amount": F.sum("SalesAmount"), "lines": F.count(F.lit(1))})
    cohorts = (dim_customer.where(F.col("DateFirstPurchase").between(F.lit(lo), F.lit(hi)))
               .select("CustomerKey", F.year("DateFirstPurchase").cast("int").alias("CohortYear"),
                       F.month("DateFirstPurchase").cast("int").alias("CohortMonth")))
    return (per_customer.join(cohorts, "CustomerKey")
            .groupBy("CohortYear", "CohortMonth", "OrderYear", "OrderMonth")
            .agg(money_total("amount").alias("TotalSalesAmount"),
                 F.count(F.lit(1)).alias("Customers"), F.sum("lines").alias("Lines"))
            .orderBy("CohortYear", "CohortMonth", "OrderYear", "OrderMonth"))


SALES_BY_CUSTOMER_COHORT_SQL = f"""
WITH {D.CALENDAR_CTE_SQL}
SELECT CAST(year(c.DateFirstPurchase) AS INTEGER) AS CohortYear, CAST(month(c.DateFirstPurchase) AS INTEGER) AS CohortMonth,
       k.CalendarYear AS OrderYear, k.MonthNumberOfYear AS OrderMonth,
       CAST(SUM(f.SalesAmount) AS DECIMAL(29,4)) AS TotalSalesAmount,
       COUNT(DISTINCT f.CustomerKey) AS Customers, COUNT(*) AS Lines
FROM fact_internet_sales f JOIN cal k ON f.OrderDateKey = k.DateKey
JOIN dim_customer c ON f.CustomerKey = c.CustomerKey
WHERE c.DateFirstPurchase BETWEEN DATE '2021-01-01' AND DATE '2025-12-31'
GROUP BY 1, 2, 3, 4
"""


def sales_products_bought_together(fact_internet_sales: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Every pair of product names found in one order, with how much more often than chance it occurs.

    An order becomes one row with its set of names, built map-side, so repeated
    lines and a hot order cost little; the set is at most the product range.
    """
    names = dim_product.select("ProductKey", F.col("EnglishProductName").alias("name"))
    baskets = (fact_internet_sales.select("SalesOrderNumber", "ProductKey").join(names, "ProductKey")
               .groupBy("SalesOrderNumber").agg(F.array_sort(F.collect_set("name")).alias("names")))
    orders = baskets.agg(F.count(F.lit(1))).scalar()
    holding = baskets.select(F.explode("names").alias("name")).groupBy("name").agg(F.count(F.lit(1)).alias("n"))
    later = F.slice("names", F.col("at") + 2, F.size("names"))
    pairs = (baskets.select("names", F.posexplode("names").alias("at", "ProductA"))
             .select("ProductA", F.explode(later).alias("ProductB"))
             .groupBy("ProductA", "ProductB").agg(F.count(F.lit(1)).alias("OrdersTogether")))
    counted = (pairs.join(holding.select(F.col("name").alias("ProductA"), F.col("n").alias("OrdersA")), "ProductA")
               .join(holding.select(F.col("name").alias("ProductB"), F.col("n").alias("OrdersB")), "ProductB"))
    by_chance = F.col("OrdersA").cast("double") * F.col("OrdersB")
    return (counted.select("ProductA", "ProductB", "OrdersTogether", "OrdersA", "OrdersB",
                           (F.col("OrdersTogether").cast("double") * orders / by_chance).alias("Lift"))
            .orderBy(F.col("OrdersTogether").desc(), "ProductA", "ProductB"))


SALES_PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH held AS (SELECT DISTINCT f.SalesOrderNumber AS o, p.EnglishProductName AS name
              FROM fact_internet_sales f JOIN dim_product p ON f.ProductKey = p.ProductKey),
n AS (SELECT name, COUNT(*) AS orders FROM held GROUP BY 1)
SELECT a.name AS ProductA, b.name AS ProductB, COUNT(*) AS OrdersTogether, na.orders AS OrdersA, nb.orders AS OrdersB,
       COUNT(*)::DOUBLE * (SELECT COUNT(DISTINCT o) FROM held) / (na.orders::DOUBLE * nb.orders) AS Lift
FROM held a JOIN held b ON a.o = b.o AND a.name < b.name
JOIN n na ON na.name = a.name JOIN n nb ON nb.name = b.name GROUP BY 1, 2, 4, 5
"""


def sales_open_orders_by_day(fact_internet_sales: DataFrame, span=D.DEFAULT_SPAN) -> DataFrame:
    """Orders placed, completed and still open on each day of ``span``.

    An order is complete when its last line has shipped, and never while a line
    is unshipped. Each order adds one to the day it is placed and takes one from the day
    it is completed; running totals over the days, a few thousand rows at most,
    give the backlog. Orders placed before ``span`` count in its first day's backlog.
    """
    orders = fact_internet_sales.groupBy("SalesOrderNumber").agg(
        F.to_date(F.min("OrderDate")).alias("placed"),
        F.when(F.count_if(F.col("ShipDate").isNull()) == 0, F.to_date(F.max("ShipDate"))).alias("shipped"))
    completed = F.when(F.col("shipped").isNotNull(), F.greatest("placed", "shipped"))
    ends = F.array(F.struct(F.col("placed").alias("day"), F.lit(1).alias("placed"), F.lit(0).alias("completed")),
                   F.struct(completed.alias("day"), F.lit(0).alias("placed"), F.lit(1).alias("completed")))
    events = orders.select(F.explode(ends).alias("e")).select("e.*").where("day IS NOT NULL")
    first, last = (F.lit(day) for day in span)
    calendar = fact_internet_sales.sparkSession.range(1).select(
        F.explode(F.sequence(first, last)).alias("day"), F.lit(0).alias("placed"), F.lit(0).alias("completed"))
    daily = events.groupBy("day").agg(*[F.sum(c).alias(c) for c in ("placed", "completed")]).unionByName(calendar)
    daily = daily.groupBy("day").agg(*[F.sum(c).alias(c) for c in ("placed", "completed")])
    still_open = F.sum(F.col("placed") - F.col("completed")).over(Window.orderBy("day"))
    return (daily.withColumn("OpenOrders", still_open).where(F.col("day").between(first, last))
            .select(F.col("day").alias("CalendarDate"), F.col("placed").alias("OrdersPlaced"),
                    F.col("completed").alias("OrdersCompleted"), "OpenOrders").orderBy("CalendarDate"))


SALES_OPEN_ORDERS_BY_DAY_SQL = f"""
WITH {D.CALENDAR_CTE_SQL},
orders AS (
  SELECT SalesOrderNumber, CAST(min(OrderDate) AS DATE) AS placed,
         CASE WHEN count(*) = count(ShipDate) THEN greatest(CAST(min(OrderDate) AS DATE), CAST(max(ShipDate) AS DATE)) END AS completed
  FROM fact_internet_sales GROUP BY 1)
SELECT c.FullDateAlternateKey AS CalendarDate,
       (SELECT count(*) FROM orders o WHERE o.placed = c.FullDateAlternateKey) AS OrdersPlaced,
       (SELECT count(*) FROM orders o WHERE o.completed = c.FullDateAlternateKey) AS OrdersCompleted,
       (SELECT count(*) FROM orders o WHERE o.placed <= c.FullDateAlternateKey
          AND (o.completed IS NULL OR o.completed > c.FullDateAlternateKey)) AS OpenOrders
FROM cal c
"""
