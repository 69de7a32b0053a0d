"""Clean raw fact extracts: one row of each set of copies, and faulty rows kept apart.

A fault is a date key that is null or no real date (``bad_date_key:<column>``),
or a reference that its dimension does not know (``orphan:<column>``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfeed.functions import dates as D
from starfeed.operators.copies import count_copies
from starfeed.plans.integrity import DATE_KEYS, DIMENSION_KEYS, FACTS, REFERENCES

CLEANED_FACTS = [*FACTS, "fact_order_credit"]
CLEANED_REFERENCES = [r for r in REFERENCES if r[0] in FACTS] + [("fact_order_credit", "EmployeeKey", "dim_employee")]


def unknown_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Each key that a fact refers to and its dimension lacks: table_name, column_name, key."""
    parts = []
    for table, column, dim in CLEANED_REFERENCES:
        known = tables[dim].select(F.col(DIMENSION_KEYS[dim]).alias("key"))
        used = tables[table].select(F.col(column).alias("key")).where("key IS NOT NULL").distinct()
        parts.append(used.join(known, "key", "left_anti")
                     .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "key"))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def checked_rows(table: str, fact: DataFrame, unknown: DataFrame) -> DataFrame:
    """The distinct rows of ``fact`` with ``_rows`` (how often each occurs) and ``faults`` (sorted, empty if none).

    ``unknown`` comes from :func:`unknown_references`. It is usually far smaller
    than the dimensions, so most facts are checked without being shuffled by key.
    """
    checked = count_copies(fact, "_rows")
    faults = [F.when(F.col(column).isNull() | ~D.valid_key(column, None), F.lit(f"bad_date_key:{column}"))
              for name, column in DATE_KEYS if name == table]
    for name, column, _ in CLEANED_REFERENCES:
        if name == table:
            keys = (unknown.where((F.col("table_name") == table) & (F.col("column_name") == column))
                    .select(F.col("key").alias(column), F.lit(f"orphan:{column}").alias(f"_{column}")))
            checked = checked.join(keys, column, "left")
            faults.append(F.col(f"_{column}"))
    return checked.select(*fact.columns, "_rows", F.array_sort(F.array_compact(F.array(*faults))).alias("faults"))


WAREHOUSE_CLEAN_LOAD_SQL = """
WITH sales AS (SELECT f.*, COUNT(*) AS n FROM fact_internet_sales f GROUP BY ALL),
inventory AS (SELECT f.*, COUNT(*) AS n FROM fact_product_inventory f GROUP BY ALL),
finance AS (SELECT f.*, COUNT(*) AS n FROM fact_finance f GROUP BY ALL),
calls AS (SELECT f.*, COUNT(*) AS n FROM fact_call_center f GROUP BY ALL),
survey AS (SELECT f.*, COUNT(*) AS n FROM fact_survey_response f GROUP BY ALL),
quota AS (SELECT f.*, COUNT(*) AS n FROM fact_sales_quota f GROUP BY ALL),
credit AS (SELECT f.*, COUNT(*) AS n FROM fact_order_credit f GROUP BY ALL),
kept AS (
  SELECT 'fact_internet_sales' AS t, n, OrderDateKey AS d,
         (ProductKey IS NOT NULL AND NOT EXISTS (FROM dim_product p WHERE p.ProductKey = sales.ProductKey))
         OR (CustomerKey IS NOT NULL AND NOT EXISTS (FROM dim_customer c WHERE c.CustomerKey = sales.CustomerKey))
         OR (SalesTerritoryKey IS NOT NULL
             AND NOT EXISTS (FROM dim_sales_territory s WHERE s.SalesTerritoryKey = sales.SalesTerritoryKey)) AS orphan
  FROM sales
  UNION ALL SELECT 'fact_product_inventory', n, DateKey,
         ProductKey IS NOT NULL AND NOT EXISTS (FROM dim_product p WHERE p.ProductKey = inventory.ProductKey) FROM inventory
  UNION ALL SELECT 'fact_finance', n, DateKey, OrganizationKey IS NOT NULL
         AND NOT EXISTS (FROM dim_organization o WHERE o.OrganizationKey = finance.OrganizationKey) FROM finance
  UNION ALL SELECT 'fact_call_center', n, DateKey, FALSE FROM calls
  UNION ALL SELECT 'fact_survey_response', n, DateKey,
         CustomerKey IS NOT NULL AND NOT EXISTS (FROM dim_customer c WHERE c.CustomerKey = survey.CustomerKey) FROM survey
  UNION ALL SELECT 'fact_sales_quota', n, DateKey,
         EmployeeKey IS NOT NULL AND NOT EXISTS (FROM dim_employee e WHERE e.EmployeeKey = quota.EmployeeKey) FROM quota
  UNION ALL SELECT 'fact_order_credit', n, 20240101,
         EmployeeKey IS NOT NULL AND NOT EXISTS (FROM dim_employee e WHERE e.EmployeeKey = credit.EmployeeKey) FROM credit),
judged AS (SELECT t, n, orphan OR TRY_STRPTIME(CAST(d AS VARCHAR), '%Y%m%d') IS NULL AS bad FROM kept)
SELECT t AS table_name, CAST(SUM(n) AS BIGINT) AS rows_read, CAST(SUM(n - 1) AS BIGINT) AS copies_removed,
       COUNT(*) FILTER (bad) AS rows_quarantined, COUNT(*) FILTER (NOT bad) AS rows_loaded
FROM judged GROUP BY 1
"""
