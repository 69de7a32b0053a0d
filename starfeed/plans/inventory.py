"""Stock reports over ``fact_product_inventory`` and ``dim_product``.

Several movement rows of one product on one day add up. The safety-stock and
finished-goods reports add ``UnitsBalance`` over *all* dates, as the original
reports do, although the column is named as a current balance; only the
value-at-date reports pick dates.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfeed.functions import dates as D
from starfeed.functions.numeric import decimal_lit, ratio_half_up
from starfeed.operators.asof import carried_forward
from starfeed.operators.preagg import sum_by_key
from starfeed.operators.topk import top_n


def _stock_value(units: str = "UnitsBalance", cost: str = "UnitCost"):
    return F.sum(F.col(units) * F.col(cost))


def inventory_value_at_date(fact_product_inventory: DataFrame, dim_product: DataFrame,
                            selected_date=None) -> DataFrame:
    """Stock and its cost value per product name and list price on one date.

    ``selected_date`` defaults to the latest ``MovementDate`` of the whole
    table, planned as a scalar subquery evaluated once.
    """
    fpi = fact_product_inventory
    day = (F.lit(selected_date) if selected_date is not None
           else fpi.agg(F.max("MovementDate")).scalar())
    per_product = sum_by_key(fpi.where(F.col("MovementDate") == day), ["ProductKey"], {
        "units": F.sum("UnitsBalance"), "value": _stock_value()})
    joined = per_product.join(dim_product.select("ProductKey", "EnglishProductName", "ListPrice"),
                              "ProductKey")
    return (joined.groupBy("EnglishProductName", "ListPrice").agg(
        F.sum("units").cast("bigint").alias("TotalUnitsBalance"),
        F.sum("value").cast("decimal(38,4)").alias("UnitCostValueOfUnitsBalance"))
        .orderBy(F.col("TotalUnitsBalance").desc_nulls_last(), "EnglishProductName", "ListPrice"))


def inventory_value_by_date(fact_product_inventory: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Stock and its cost value per movement date, product name and list price."""
    per_product = sum_by_key(fact_product_inventory, ["MovementDate", "ProductKey"], {
        "units": F.sum("UnitsBalance"), "value": _stock_value()})
    joined = per_product.join(dim_product.select("ProductKey", "EnglishProductName", "ListPrice"),
                              "ProductKey")
    return (joined.groupBy("MovementDate", "EnglishProductName", "ListPrice").agg(
        F.sum("units").cast("bigint").alias("TotalUnitsBalance"),
        F.sum("value").cast("decimal(38,4)").alias("UnitCostValueOfUnitsBalance"))
        .orderBy("MovementDate", F.col("TotalUnitsBalance").desc_nulls_last(), "EnglishProductName"))


def _balance_by_product(fact_product_inventory: DataFrame) -> DataFrame:
    return sum_by_key(fact_product_inventory, ["ProductKey"], {"units": F.sum("UnitsBalance")})


def inventory_safety_stock(fact_product_inventory: DataFrame, dim_product: DataFrame,
                           threshold_pct=80) -> DataFrame:
    """Products whose balance reaches ``threshold_pct`` percent of safety stock.

    The ratio is compared unrounded and exactly (integer cross-multiplication),
    then rounded half up to two decimals for display, so 99.996 shows as
    100.00 yet is labelled nearing. Zero or null safety stock drops the group.
    A ratio of 100 million percent or more does not fit its column: it shows as
    null, and its row comes first.
    """
    joined = _balance_by_product(fact_product_inventory).join(
        dim_product.select("ProductKey", "EnglishProductName", "SafetyStockLevel"), "ProductKey")
    groups = joined.groupBy("EnglishProductName", "SafetyStockLevel").agg(
        F.sum("units").cast("bigint").alias("CurrentUnitsBalance"))
    ssl = F.col("SafetyStockLevel")
    scaled = F.col("CurrentUnitsBalance").cast("decimal(38,0)") * 100
    stock = ssl.cast("decimal(38,0)")

    def reaches(pct) -> "F.Column":
        bound = decimal_lit(pct) * stock
        return F.when(ssl > 0, scaled >= bound).otherwise(scaled <= bound)

    kept = groups.where(ssl.isNotNull() & (ssl != 0) & F.col("CurrentUnitsBalance").isNotNull()
                        & reaches(threshold_pct))
    return (kept.select(
        "EnglishProductName", "SafetyStockLevel", "CurrentUnitsBalance",
        ratio_half_up(scaled, ssl, 10, 2).alias("PctOfSafetyStock"),
        F.when(reaches(Decimal(100)), "EXCEEDS Stock Level").otherwise("Nearing Stock Level")
        .alias("StockStatus"))
        .orderBy(F.col("PctOfSafetyStock").desc_nulls_first(), "EnglishProductName", "SafetyStockLevel"))


def inventory_top_finished_goods(fact_product_inventory: DataFrame, dim_product: DataFrame,
                                 n: int = 5) -> DataFrame:
    """The ``n`` finished goods with the largest balance summed over all dates."""
    goods = dim_product.where(F.col("FinishedGoodsFlag")).select(
        "ProductKey", "EnglishProductName", "StandardCost", "ListPrice", "DealerPrice")
    joined = _balance_by_product(fact_product_inventory).join(goods, "ProductKey")
    groups = joined.groupBy("EnglishProductName", "StandardCost", "ListPrice", "DealerPrice").agg(
        F.sum("units").cast("bigint").alias("TotalUnitsBalance"))
    order = [F.col("TotalUnitsBalance").desc_nulls_last()] + [
        F.col(c).asc_nulls_first() for c in ("EnglishProductName", "StandardCost", "ListPrice", "DealerPrice")]
    return top_n(groups.select("EnglishProductName", "StandardCost", "ListPrice", "DealerPrice",
                               "TotalUnitsBalance"), order, n)


def inventory_slowest_movers(fact_product_inventory: DataFrame, dim_product: DataFrame,
                             n: int = 10) -> DataFrame:
    """The ``n`` product names with the fewest units out; a null total ranks lowest."""
    per_product = sum_by_key(fact_product_inventory, ["ProductKey"], {"out": F.sum("UnitsOut")})
    joined = per_product.join(dim_product.select("ProductKey", "EnglishProductName"), "ProductKey")
    groups = joined.groupBy("EnglishProductName").agg(F.sum("out").cast("bigint").alias("TotalUnitsOut"))
    return top_n(groups, [F.col("TotalUnitsOut").asc_nulls_first(),
                          F.col("EnglishProductName").asc_nulls_first()], n)


INVENTORY_VALUE_AT_DATE_SQL = """
SELECT p.EnglishProductName, p.ListPrice, CAST(SUM(f.UnitsBalance) AS BIGINT) AS TotalUnitsBalance,
       CAST(SUM(f.UnitsBalance * f.UnitCost) AS DECIMAL(38,4)) AS UnitCostValueOfUnitsBalance
FROM fact_product_inventory f JOIN dim_product p ON f.ProductKey = p.ProductKey
WHERE f.MovementDate = (SELECT max(MovementDate) FROM fact_product_inventory)
GROUP BY 1, 2
"""

INVENTORY_VALUE_BY_DATE_SQL = """
SELECT f.MovementDate, p.EnglishProductName, p.ListPrice, CAST(SUM(f.UnitsBalance) AS BIGINT) AS TotalUnitsBalance,
       CAST(SUM(f.UnitsBalance * f.UnitCost) AS DECIMAL(38,4)) AS UnitCostValueOfUnitsBalance
FROM fact_product_inventory f JOIN dim_product p ON f.ProductKey = p.ProductKey
GROUP BY 1, 2, 3
"""

INVENTORY_SAFETY_STOCK_SQL = """
WITH g AS (
  SELECT p.EnglishProductName, p.SafetyStockLevel, CAST(SUM(f.UnitsBalance) AS BIGINT) AS b
  FROM fact_product_inventory f JOIN dim_product p ON f.ProductKey = p.ProductKey
  GROUP BY 1, 2)
SELECT EnglishProductName, SafetyStockLevel, b AS CurrentUnitsBalance,
       TRY_CAST(CAST(sign(b) * sign(SafetyStockLevel) * ((2 * abs(b::HUGEINT * 10000) + abs(SafetyStockLevel))
                     // (2 * abs(SafetyStockLevel))) AS DECIMAL(35,0)) * CAST(0.01 AS DECIMAL(3,2))
                AS DECIMAL(10,2)) AS PctOfSafetyStock,
       CASE WHEN b::HUGEINT * 100 * sign(SafetyStockLevel) >= 100 * abs(SafetyStockLevel)
            THEN 'EXCEEDS Stock Level' ELSE 'Nearing Stock Level' END AS StockStatus
FROM g
WHERE SafetyStockLevel IS NOT NULL AND SafetyStockLevel <> 0 AND b IS NOT NULL
  AND b::HUGEINT * 100 * sign(SafetyStockLevel) >= 80 * abs(SafetyStockLevel)
"""

INVENTORY_TOP_FINISHED_GOODS_SQL = """
SELECT p.EnglishProductName, p.StandardCost, p.ListPrice, p.DealerPrice,
       CAST(SUM(f.UnitsBalance) AS BIGINT) AS TotalUnitsBalance
FROM fact_product_inventory f JOIN dim_product p ON f.ProductKey = p.ProductKey
WHERE p.FinishedGoodsFlag
GROUP BY 1, 2, 3, 4
ORDER BY TotalUnitsBalance DESC NULLS LAST, EnglishProductName ASC NULLS FIRST, StandardCost ASC NULLS FIRST,
         ListPrice ASC NULLS FIRST, DealerPrice ASC NULLS FIRST
LIMIT 5
"""

INVENTORY_SLOWEST_MOVERS_SQL = """
SELECT p.EnglishProductName, CAST(SUM(f.UnitsOut) AS BIGINT) AS TotalUnitsOut
FROM fact_product_inventory f JOIN dim_product p ON f.ProductKey = p.ProductKey
GROUP BY 1
ORDER BY TotalUnitsOut ASC NULLS FIRST, EnglishProductName ASC NULLS FIRST
LIMIT 10
"""


def inventory_stockout_days(fact_product_inventory: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Per product name: movement dates whose summed balance was zero or negative, and the last one.

    Balances are summed per product and date first (several rows of one day
    add up); a day with only null balances is not counted. Products without
    such a day do not appear.
    """
    daily = sum_by_key(fact_product_inventory, ["ProductKey", "MovementDate"], {"units": F.sum("UnitsBalance")})
    short = daily.where(F.col("units") <= 0)
    joined = short.join(dim_product.select("ProductKey", "EnglishProductName"), "ProductKey")
    return (joined.groupBy("EnglishProductName")
            .agg(F.count(F.lit(1)).alias("StockoutDays"), F.max("MovementDate").alias("LastStockoutDate"))
            .orderBy(F.col("StockoutDays").desc(), "EnglishProductName"))


INVENTORY_STOCKOUT_DAYS_SQL = """
WITH daily AS (
  SELECT ProductKey, MovementDate, SUM(UnitsBalance) AS units
  FROM fact_product_inventory GROUP BY 1, 2)
SELECT p.EnglishProductName, COUNT(*) AS StockoutDays, max(d.MovementDate) AS LastStockoutDate
FROM daily d JOIN dim_product p ON d.ProductKey = p.ProductKey
WHERE d.units <= 0
GROUP BY 1
"""


def inventory_stock_as_of(fact_product_inventory: DataFrame, dim_product: DataFrame,
                          dates: Iterable[dt.date] | None = None) -> DataFrame:
    """Stock and its cost value per product as of each date, from the product's last day with a balance.

    ``dates`` defaults to the last day of every month of the report calendar.
    Rows without a balance say nothing about the stock and are passed over.
    """
    known = fact_product_inventory.where("UnitsBalance IS NOT NULL AND MovementDate IS NOT NULL")
    daily = sum_by_key(known, ["ProductKey", "MovementDate"], {
        "UnitsBalance": F.sum("UnitsBalance"),
        "UnitCostValueOfUnitsBalance": _stock_value().cast("decimal(38,4)")})
    stock = carried_forward(daily, "ProductKey", "MovementDate", ["UnitsBalance", "UnitCostValueOfUnitsBalance"],
                            D.month_ends() if dates is None else dates)
    return (stock.join(dim_product.select("ProductKey"), "ProductKey")
            .select("AsOfDate", "ProductKey", F.col("MovementDate").alias("LastMovementDate"), "UnitsBalance",
                    "UnitCostValueOfUnitsBalance").orderBy("AsOfDate", "ProductKey"))


INVENTORY_STOCK_AS_OF_SQL = """
WITH days AS (
  SELECT CAST(last_day(m) AS DATE) AS AsOfDate FROM generate_series(DATE '2021-01-01', DATE '2025-12-01', INTERVAL 1 MONTH) t(m)),
known AS (SELECT * FROM fact_product_inventory WHERE UnitsBalance IS NOT NULL AND MovementDate IS NOT NULL),
latest AS (
  SELECT d.AsOfDate, f.ProductKey, max(f.MovementDate) AS LastMovementDate
  FROM days d JOIN known f ON f.MovementDate <= d.AsOfDate GROUP BY 1, 2)
SELECT l.AsOfDate, l.ProductKey, l.LastMovementDate, CAST(SUM(f.UnitsBalance) AS BIGINT) AS UnitsBalance,
       CAST(SUM(f.UnitsBalance * f.UnitCost) AS DECIMAL(38,4)) AS UnitCostValueOfUnitsBalance
FROM latest l JOIN known f ON f.ProductKey = l.ProductKey AND f.MovementDate = l.LastMovementDate
JOIN dim_product p ON p.ProductKey = l.ProductKey
GROUP BY 1, 2, 3
"""
