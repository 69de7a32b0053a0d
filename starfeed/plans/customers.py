"""Customer and survey reports over ``fact_survey_response`` and ``dim_customer``.

Gender and marital status group as stored (exact text; null is its own group).
Age is counted in calendar years at ``as_of`` and ignores the birthday.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starfeed.functions import bands as B
from starfeed.functions import dates as D
from starfeed.functions.numeric import approx_distinct
from starfeed.operators.preagg import money_total, sum_by_key

# Size of the distinct-count sketches for estimates that must stay within 2 %.
SKETCH_LG_K = 17


def survey_by_gender(fact_survey_response: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Number of survey responses per respondent gender."""
    per_customer = fact_survey_response.groupBy("CustomerKey").agg(F.count(F.lit(1)).alias("n"))
    return (per_customer.join(dim_customer.select("CustomerKey", "Gender"), "CustomerKey")
            .groupBy("Gender").agg(F.sum("n").alias("NumberOfResponses"))
            .orderBy("Gender"))


def _cohorts(dim_customer: DataFrame, span):
    lo, hi = span
    return (dim_customer.where(F.col("DateFirstPurchase").between(F.lit(lo), F.lit(hi)))
            .select("CustomerKey",
                    F.year("DateFirstPurchase").cast("int").alias("FirstPurchaseYear"),
                    F.month("DateFirstPurchase").cast("int").alias("FirstPurchaseMonth")))


def customers_by_first_purchase(dim_customer: DataFrame, span=D.DEFAULT_SPAN) -> DataFrame:
    """Acquisition cohorts: distinct customers per month of first purchase, over all customers."""
    out = (_cohorts(dim_customer, span).groupBy("FirstPurchaseYear", "FirstPurchaseMonth")
           .agg(F.count_distinct("CustomerKey").alias("NumberOfCustomers")))
    return (out.select("FirstPurchaseYear", "FirstPurchaseMonth",
                       D.month_name(F.col("FirstPurchaseMonth")).alias("MonthName"), "NumberOfCustomers")
            .orderBy("FirstPurchaseYear", "FirstPurchaseMonth"))


def customers_by_first_purchase_approx(dim_customer: DataFrame, span=D.DEFAULT_SPAN,
                                       lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Acquisition cohorts with a mergeable distinct-count sketch instead of an exact distinct.

    The sketch aggregates map-side, so no shuffle of customer keys is needed.
    """
    out = (_cohorts(dim_customer, span).groupBy("FirstPurchaseYear", "FirstPurchaseMonth")
           .agg(approx_distinct("CustomerKey", lg_k).alias("approx_customers")))
    return (out.select("FirstPurchaseYear", "FirstPurchaseMonth",
                       D.month_name(F.col("FirstPurchaseMonth")).alias("MonthName"), "approx_customers")
            .orderBy("FirstPurchaseYear", "FirstPurchaseMonth"))


def survey_categories_by_demographic(fact_survey_response: DataFrame, dim_customer: DataFrame,
                                     span=D.DEFAULT_SPAN) -> DataFrame:
    """Distinct product categories asked about per response month, gender and marital status."""
    asked = (fact_survey_response.where(D.valid_key("DateKey", span))
             .select("CustomerKey", D.key_year("DateKey").alias("CalendarYear"),
                     D.key_month("DateKey").alias("MonthNumberOfYear"), "ProductCategoryKey")
             .distinct())
    joined = asked.join(dim_customer.select("CustomerKey", "Gender", "MaritalStatus"), "CustomerKey")
    out = joined.groupBy("CalendarYear", "MonthNumberOfYear", "Gender", "MaritalStatus").agg(
        F.count_distinct("ProductCategoryKey").alias("NumberOfProducts"))
    return (out.select("CalendarYear", "MonthNumberOfYear",
                       D.month_name(F.col("MonthNumberOfYear")).alias("EnglishMonthName"),
                       "Gender", "MaritalStatus", "NumberOfProducts")
            .orderBy("CalendarYear", "MonthNumberOfYear", "Gender", "MaritalStatus"))


def survey_categories_by_age(fact_survey_response: DataFrame, dim_customer: DataFrame,
                             as_of: dt.date = B.DEFAULT_AS_OF) -> DataFrame:
    """Distinct product categories asked about per respondent age band (youngest band first)."""
    asked = fact_survey_response.select("CustomerKey", "ProductCategoryKey").distinct()
    joined = asked.join(dim_customer.select("CustomerKey", "BirthDate"), "CustomerKey")
    out = (joined.groupBy(B.age_band(F.col("BirthDate"), B.SURVEY_AGE_BANDS, as_of).alias("AgeRange"))
           .agg(F.count_distinct("ProductCategoryKey").alias("NumberOfProducts")))
    return out.orderBy(B.band_order("AgeRange", B.SURVEY_AGE_BANDS))


def survey_age_gender_approx(fact_survey_response: DataFrame, dim_customer: DataFrame,
                             as_of: dt.date = B.DEFAULT_AS_OF, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Approximate distinct respondents per age band and gender.

    Respondent keys are deduplicated map-side before the join, then counted
    with a mergeable sketch per band and gender.
    """
    respondents = fact_survey_response.select("CustomerKey").distinct()
    joined = respondents.join(dim_customer.select("CustomerKey", "BirthDate", "Gender"), "CustomerKey")
    out = (joined.groupBy(B.age_band(F.col("BirthDate"), B.SURVEY_AGE_BANDS, as_of).alias("AgeRange"),
                          "Gender")
           .agg(approx_distinct("CustomerKey", lg_k).alias("approx_respondents")))
    return out.orderBy(B.band_order("AgeRange", B.SURVEY_AGE_BANDS), "Gender")


SURVEY_BY_GENDER_SQL = """
SELECT c.Gender, COUNT(*) AS NumberOfResponses
FROM fact_survey_response f JOIN dim_customer c ON f.CustomerKey = c.CustomerKey
GROUP BY 1
"""

CUSTOMERS_BY_FIRST_PURCHASE_SQL = f"""
WITH {D.CALENDAR_CTE_SQL}
SELECT c.CalendarYear AS FirstPurchaseYear, c.MonthNumberOfYear AS FirstPurchaseMonth,
       c.EnglishMonthName AS MonthName, COUNT(DISTINCT d.CustomerKey) AS NumberOfCustomers
FROM dim_customer d JOIN cal c ON c.FullDateAlternateKey = d.DateFirstPurchase
GROUP BY 1, 2, 3
"""

SURVEY_CATEGORIES_BY_DEMOGRAPHIC_SQL = f"""
WITH {D.CALENDAR_CTE_SQL}
SELECT c.CalendarYear, c.MonthNumberOfYear, c.EnglishMonthName, d.Gender, d.MaritalStatus,
       COUNT(DISTINCT f.ProductCategoryKey) AS NumberOfProducts
FROM fact_survey_response f JOIN dim_customer d ON f.CustomerKey = d.CustomerKey
JOIN cal c ON f.DateKey = c.DateKey
GROUP BY 1, 2, 3, 4, 5
"""

SURVEY_CATEGORIES_BY_AGE_SQL = """
SELECT CASE WHEN 2026 - year(d.BirthDate) < 16 THEN '<16'
            WHEN 2026 - year(d.BirthDate) <= 25 THEN '16-25'
            WHEN 2026 - year(d.BirthDate) <= 40 THEN '26-40'
            ELSE '>40' END AS AgeRange,
       COUNT(DISTINCT f.ProductCategoryKey) AS NumberOfProducts
FROM fact_survey_response f JOIN dim_customer d ON f.CustomerKey = d.CustomerKey
GROUP BY 1
"""


def customer_sales_profile(dim_customer: DataFrame, fact_internet_sales: DataFrame, dim_product: DataFrame,
                           fact_survey_response: DataFrame) -> DataFrame:
    """One row per customer: orders, sales, first and last order, best category and surveyed interest.

    Sales are summed per customer and product before the product join, so a
    customer with very many lines costs one row for each product there.
    """
    totals = fact_internet_sales.groupBy("CustomerKey").agg(
        F.count_distinct("SalesOrderNumber").alias("Orders"), money_total("SalesAmount").alias("TotalSalesAmount"),
        F.to_date(F.min("OrderDate")).alias("FirstOrderDate"), F.to_date(F.max("OrderDate")).alias("LastOrderDate"))
    per_product = sum_by_key(fact_internet_sales, ["CustomerKey", "ProductKey"], {"amount": F.sum("SalesAmount")})
    categories = dim_product.select("ProductKey", F.col("EnglishProductCategoryName").alias("category"))
    per_category = (per_product.join(categories.where("category IS NOT NULL"), "ProductKey")
                    .groupBy("CustomerKey", "category").agg(F.sum("amount").alias("amount")))
    best_first = F.struct(F.col("amount").isNull(), -F.col("amount"), F.col("category"))
    bought = per_category.groupBy("CustomerKey").agg(F.min_by("category", best_first).alias("TopCategory"),
                                                     F.collect_set("category").alias("bought"))
    asked = fact_survey_response.groupBy("CustomerKey").agg(
        F.collect_set("EnglishProductCategoryName").alias("asked"))
    none = F.array().cast("array<string>")
    both = F.array_intersect(F.coalesce("asked", none), F.coalesce("bought", none))
    return (dim_customer.select("CustomerKey").join(totals, "CustomerKey", "left").join(bought, "CustomerKey", "left")
            .join(asked, "CustomerKey", "left")
            .select("CustomerKey", F.coalesce("Orders", F.lit(0)).cast("bigint").alias("Orders"), "TotalSalesAmount",
                    "FirstOrderDate", "LastOrderDate", "TopCategory",
                    F.size(F.coalesce("asked", none)).cast("bigint").alias("CategoriesAsked"),
                    F.size(both).cast("bigint").alias("CategoriesAskedAndBought")))


CUSTOMER_SALES_PROFILE_SQL = """
WITH line AS (SELECT f.*, p.EnglishProductCategoryName AS category
              FROM fact_internet_sales f LEFT JOIN dim_product p ON f.ProductKey = p.ProductKey),
total AS (SELECT CustomerKey, COUNT(DISTINCT SalesOrderNumber) AS n, SUM(SalesAmount) AS amount,
                 MIN(OrderDate) AS lo, MAX(OrderDate) AS hi FROM line GROUP BY 1),
cat AS (SELECT CustomerKey, category, ROW_NUMBER() OVER (PARTITION BY CustomerKey
               ORDER BY SUM(SalesAmount) DESC NULLS LAST, category) AS place
        FROM line WHERE category IS NOT NULL GROUP BY 1, 2),
asked AS (SELECT DISTINCT CustomerKey, EnglishProductCategoryName AS category FROM fact_survey_response
          WHERE EnglishProductCategoryName IS NOT NULL),
answer AS (SELECT a.CustomerKey, COUNT(*) AS n, COUNT(c.category) AS both_n FROM asked a
           LEFT JOIN cat c ON c.CustomerKey = a.CustomerKey AND c.category = a.category GROUP BY 1)
SELECT d.CustomerKey, COALESCE(t.n, 0) AS Orders, CAST(t.amount AS DECIMAL(29,4)) AS TotalSalesAmount,
       CAST(t.lo AS DATE) AS FirstOrderDate, CAST(t.hi AS DATE) AS LastOrderDate, c.category AS TopCategory,
       COALESCE(a.n, 0) AS CategoriesAsked, COALESCE(a.both_n, 0) AS CategoriesAskedAndBought
FROM dim_customer d LEFT JOIN total t ON t.CustomerKey = d.CustomerKey
LEFT JOIN cat c ON c.CustomerKey = d.CustomerKey AND c.place = 1
LEFT JOIN answer a ON a.CustomerKey = d.CustomerKey
"""

# Size of the audience sketches: estimates within 2 % of either audience, five standard errors.
AUDIENCE_LG_K = 16


def survey_audience_overlap(fact_survey_response: DataFrame, dim_customer: DataFrame,
                            lg_k: int = AUDIENCE_LG_K) -> DataFrame:
    """Approximate number of customers that each pair of surveyed subcategories shares.

    Every audience is folded map-side into a theta sketch, which unlike a
    HyperLogLog sketch can be intersected. Only sketches are paired, one for each
    subcategory; audiences below 2^lg_k customers are exact.
    """
    known = fact_survey_response.join(dim_customer.select("CustomerKey"), "CustomerKey", "left_semi")
    audiences = (known.groupBy("EnglishProductSubcategoryName")
                 .agg(F.theta_sketch_agg("CustomerKey", lg_k).alias("sketch")))
    a, b = (audiences.select(F.col("EnglishProductSubcategoryName").alias(f"Subcategory{side}"),
                             F.col("sketch").alias(f"sketch_{side}")) for side in "AB")
    pairs = a.join(b, F.col("SubcategoryA") < F.col("SubcategoryB"))
    return pairs.select("SubcategoryA", "SubcategoryB",
                        F.theta_sketch_estimate(F.theta_intersection("sketch_A", "sketch_B")).alias("approx_shared"),
                        F.theta_sketch_estimate(F.theta_union("sketch_A", "sketch_B", lg_k)).alias("approx_either")
                        ).orderBy("SubcategoryA", "SubcategoryB")


AUDIENCE_OVERLAP_EXACT_SQL = """
WITH asked AS (
  SELECT DISTINCT f.EnglishProductSubcategoryName AS s, f.CustomerKey AS c
  FROM fact_survey_response f JOIN dim_customer d ON f.CustomerKey = d.CustomerKey),
sizes AS (SELECT s, count(*) AS n FROM asked GROUP BY 1),
shared AS (SELECT a.s AS x, b.s AS y, count(*) AS n FROM asked a JOIN asked b ON a.c = b.c AND a.s < b.s GROUP BY 1, 2)
SELECT a.s AS SubcategoryA, b.s AS SubcategoryB, coalesce(h.n, 0) AS shared, a.n + b.n - coalesce(h.n, 0) AS either
FROM sizes a JOIN sizes b ON a.s < b.s LEFT JOIN shared h ON h.x = a.s AND h.y = b.s
"""


def survey_purchase_conversion(fact_survey_response: DataFrame, dim_customer: DataFrame, fact_internet_sales: DataFrame,
                               dim_product: DataFrame, days: int = 90, span=D.DEFAULT_SPAN) -> DataFrame:
    """Survey answers per month and category, and how many were followed by a purchase within ``days`` days.

    Answers and purchase days of a customer and category are put in one order by
    date, and each answer looks at the next purchase only. No answer is paired
    with all purchases that follow it.
    """
    answers = (fact_survey_response.where(D.valid_key("DateKey", span)).dropDuplicates(["SurveyResponseKey"])
               .join(dim_customer.select("CustomerKey"), "CustomerKey", "left_semi")
               .select("CustomerKey", F.col("EnglishProductCategoryName").alias("category"),
                       D.key_date("DateKey").alias("day"), F.lit(True).alias("is_answer")))
    bought = (fact_internet_sales.select("CustomerKey", "ProductKey", F.to_date("OrderDate").alias("day")).distinct()
              .join(dim_product.select("ProductKey", F.col("EnglishProductCategoryName").alias("category")), "ProductKey")
              .select("CustomerKey", "category", "day", F.lit(False).alias("is_answer")).distinct())
    later = Window.partitionBy("CustomerKey", "category").orderBy(F.col("day").desc(), "is_answer")
    following = F.last(F.when(~F.col("is_answer"), F.col("day")), ignorenulls=True).over(
        later.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    followed = answers.unionByName(bought).withColumn("next", following).where("is_answer")
    return (followed.groupBy(F.year("day").alias("CalendarYear"), F.month("day").alias("MonthNumberOfYear"),
                             F.col("category").alias("EnglishProductCategoryName"))
            .agg(F.count(F.lit(1)).alias("Responses"),
                 F.count_if(F.date_diff("next", "day") <= days).alias("ConvertedResponses"))
            .orderBy("CalendarYear", "MonthNumberOfYear", "EnglishProductCategoryName"))


SURVEY_PURCHASE_CONVERSION_SQL = f"""
WITH {D.CALENDAR_CTE_SQL},
answers AS (
  SELECT DISTINCT f.SurveyResponseKey, f.CustomerKey, f.EnglishProductCategoryName AS category, c.*
  FROM fact_survey_response f JOIN cal c ON f.DateKey = c.DateKey JOIN dim_customer d ON f.CustomerKey = d.CustomerKey),
bought AS (
  SELECT DISTINCT s.CustomerKey, p.EnglishProductCategoryName AS category, CAST(s.OrderDate AS DATE) AS day
  FROM fact_internet_sales s JOIN dim_product p ON s.ProductKey = p.ProductKey)
SELECT a.CalendarYear, a.MonthNumberOfYear, a.category AS EnglishProductCategoryName, count(*) AS Responses,
       count(*) FILTER (WHERE EXISTS (
         SELECT 1 FROM bought b WHERE b.CustomerKey = a.CustomerKey AND b.category = a.category
           AND b.day BETWEEN a.FullDateAlternateKey AND a.FullDateAlternateKey + 90)) AS ConvertedResponses
FROM answers a GROUP BY 1, 2, 3
"""
