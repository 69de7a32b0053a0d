"""General-ledger reports over ``fact_finance`` and ``dim_organization``.

Amounts are ``decimal(19,4)`` and add up exactly; sums skip nulls and are null
when every amount of a group is null. Department groups, scenarios and
accounts carry no names in the extract, so those reports group by key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starfeed.functions import dates as D
from starfeed.functions.numeric import percent_half_up, ratio_half_up
from starfeed.operators.hierarchy import subtree_totals, tree_paths
from starfeed.operators.preagg import money_total, sum_by_key
from starfeed.operators.topk import top_n


def _by_organization(fact_finance: DataFrame, organizations: DataFrame, *attrs: str) -> DataFrame:
    per_org = sum_by_key(fact_finance, ["OrganizationKey"], {
        "rows": F.count(F.lit(1)), "amount": F.sum("Amount"), "amounts": F.count("Amount")})
    return per_org.join(organizations.select("OrganizationKey", *attrs), "OrganizationKey")


def finance_by_ownership(fact_finance: DataFrame, dim_organization: DataFrame) -> DataFrame:
    """Row count, total and mean amount per ownership share of the posting organization."""
    joined = _by_organization(fact_finance, dim_organization, "PercentageOfOwnership")
    out = joined.groupBy("PercentageOfOwnership").agg(
        F.sum("rows").alias("RecordCount"), F.sum("amount").alias("total"),
        F.sum("amounts").alias("n"))
    return (out.select("PercentageOfOwnership", "RecordCount",
                       F.col("total").cast("decimal(29,4)").alias("TotalAmount"),
                       ratio_half_up(F.col("total"), F.col("n"), 23, 8).alias("AvgAmount"))
            .orderBy("PercentageOfOwnership"))


def _calendar_facts(fact_finance: DataFrame, span=D.DEFAULT_SPAN) -> DataFrame:
    return fact_finance.where(D.valid_key("DateKey", span))


def finance_by_quarter(fact_finance: DataFrame, span=D.DEFAULT_SPAN) -> DataFrame:
    """Total amount per calendar year and quarter of the posting date."""
    f = _calendar_facts(fact_finance, span)
    month = D.key_month("DateKey")
    return (f.groupBy(D.key_year("DateKey").alias("CalendarYear"),
                      D.quarter_of_month(month).alias("CalendarQuarter"))
            .agg(money_total("Amount").alias("TotalAmount"))
            .orderBy("CalendarYear", "CalendarQuarter"))


def finance_by_month(fact_finance: DataFrame, span=D.DEFAULT_SPAN) -> DataFrame:
    """Total amount per calendar month, with the English month name."""
    f = _calendar_facts(fact_finance, span)
    monthly = f.groupBy(D.key_year("DateKey").alias("CalendarYear"),
                        D.key_month("DateKey").alias("MonthNumberOfYear")).agg(
        money_total("Amount").alias("TotalAmount"))
    return (monthly.select("CalendarYear", "MonthNumberOfYear",
                           D.month_name(F.col("MonthNumberOfYear")).alias("EnglishMonthName"),
                           "TotalAmount")
            .orderBy("CalendarYear", "MonthNumberOfYear"))


def finance_by_week(fact_finance: DataFrame, span=D.DEFAULT_SPAN) -> DataFrame:
    """Total amount per calendar week (Sunday-start weeks, week 1 holds 1 January).

    The fact is first summed per date key, so the date arithmetic of the week
    number runs once per day rather than once per ledger row.
    """
    daily = (_calendar_facts(fact_finance, span).groupBy("DateKey")
             .agg(F.sum("Amount").alias("amount")))
    day = D.key_date("DateKey")
    return (daily.groupBy(F.year(day).cast("int").alias("CalendarYear"),
                          D.week_of_year(day).alias("WeekNumberOfYear"))
            .agg(money_total("amount").alias("TotalAmount"))
            .orderBy("CalendarYear", "WeekNumberOfYear"))


def finance_top_currencies(fact_finance: DataFrame, dim_organization: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` currencies with the largest unconverted totals (ties by name)."""
    joined = _by_organization(fact_finance, dim_organization, "CurrencyName")
    totals = joined.groupBy("CurrencyName").agg(money_total("amount").alias("TotalAmount"))
    return top_n(totals, [F.col("TotalAmount").desc_nulls_last(), F.col("CurrencyName").asc_nulls_first()], n)


def finance_by_organization(fact_finance: DataFrame, dim_organization: DataFrame) -> DataFrame:
    """Total amount per organization name (names compare as exact text)."""
    joined = _by_organization(fact_finance, dim_organization, "OrganizationName")
    return (joined.groupBy("OrganizationName").agg(money_total("amount").alias("TotalAmount"))
            .orderBy(F.col("TotalAmount").desc_nulls_last(), "OrganizationName"))


def _by_fact_key(fact_finance: DataFrame, key: str) -> DataFrame:
    return (fact_finance.where(F.col(key).isNotNull()).groupBy(key)
            .agg(money_total("Amount").alias("TotalAmount"))
            .orderBy(F.col("TotalAmount").desc_nulls_last(), key))


def finance_by_department_group(fact_finance: DataFrame) -> DataFrame:
    """Total amount per department group key."""
    return _by_fact_key(fact_finance, "DepartmentGroupKey")


def finance_by_scenario(fact_finance: DataFrame) -> DataFrame:
    """Total amount per scenario key (actual, budget and forecast are never netted)."""
    return _by_fact_key(fact_finance, "ScenarioKey")


def finance_by_account(fact_finance: DataFrame) -> DataFrame:
    """Total amount per account key, credits included."""
    return _by_fact_key(fact_finance, "AccountKey")


def calendar_rollup(monthly: DataFrame, total: str) -> DataFrame:
    """Year, quarter and month levels of a per-month total in one result.

    ``monthly`` holds ``CalendarYear``, ``MonthNumberOfYear`` and ``total``; it
    is already aggregated, so the grouping-set expansion runs on at most one
    row per month rather than on the fact.
    """
    with_quarter = monthly.withColumn("CalendarQuarter", D.quarter_of_month(F.col("MonthNumberOfYear")))
    rolled = (with_quarter.rollup("CalendarYear", "CalendarQuarter", "MonthNumberOfYear")
              .agg(F.sum(total).cast("decimal(29,4)").alias(total),
                   F.grouping_id().alias("gid")))
    level = (F.when(F.col("gid") == 0, "month").when(F.col("gid") == 1, "quarter")
             .when(F.col("gid") == 3, "year"))
    return (rolled.where(F.col("gid") != 7)
            .select(level.alias("level"), "CalendarYear", "CalendarQuarter", "MonthNumberOfYear", total)
            .orderBy("CalendarYear", F.col("CalendarQuarter").asc_nulls_first(),
                     F.col("MonthNumberOfYear").asc_nulls_first()))


def finance_calendar_rollup(fact_finance: DataFrame, span=D.DEFAULT_SPAN) -> DataFrame:
    """Ledger totals per year, quarter and month, each row tagged with its level."""
    monthly = (_calendar_facts(fact_finance, span)
               .groupBy(D.key_year("DateKey").alias("CalendarYear"),
                        D.key_month("DateKey").alias("MonthNumberOfYear"))
               .agg(F.sum("Amount").alias("TotalAmount")))
    return calendar_rollup(monthly, "TotalAmount")


def organization_finance_rollup(fact_finance: DataFrame, dim_organization: DataFrame) -> DataFrame:
    """Per organization: its own total and the total of its whole ownership subtree.

    Ownership shares do not weight the amounts.
    """
    orgs = dim_organization.select("OrganizationKey", "ParentOrganizationKey", "OrganizationName")
    paths = tree_paths(orgs, "OrganizationKey", "ParentOrganizationKey")
    own = sum_by_key(fact_finance.where(F.col("OrganizationKey").isNotNull()), ["OrganizationKey"],
                     {"OwnAmount": F.sum("Amount")})
    totals = subtree_totals(paths, "OrganizationKey", own, "OwnAmount")
    return (totals.join(paths.select("OrganizationKey", "Depth"), "OrganizationKey")
            .join(orgs.select("OrganizationKey", "OrganizationName"), "OrganizationKey")
            .select("OrganizationKey", "OrganizationName", "Depth",
                    F.col("OwnAmount").cast("decimal(29,4)").alias("OwnAmount"),
                    F.col("team_total").cast("decimal(29,4)").alias("SubtreeAmount"))
            .orderBy("OrganizationKey"))


# Check SQL (DuckDB) giving the expected result of each finance report, over views named as
# the tables; the tests compare the reports with it.
FINANCE_BY_OWNERSHIP_SQL = """
SELECT o.PercentageOfOwnership, COUNT(*) AS RecordCount,
       CAST(SUM(f.Amount) AS DECIMAL(29,4)) AS TotalAmount,
       CAST(CAST(sign(SUM(f.Amount)) * ((2 * abs(CAST(SUM(f.Amount) * 10000 AS HUGEINT)) * 10000
                                         + COUNT(f.Amount)) // (2 * NULLIF(COUNT(f.Amount), 0)))
                 AS DECIMAL(23,0)) * CAST(0.00000001 AS DECIMAL(9,8)) AS DECIMAL(23,8)) AS AvgAmount
FROM fact_finance f JOIN dim_organization o ON f.OrganizationKey = o.OrganizationKey
GROUP BY o.PercentageOfOwnership
"""

FINANCE_BY_QUARTER_SQL = f"""
WITH {D.CALENDAR_CTE_SQL}
SELECT c.CalendarYear, c.CalendarQuarter, CAST(SUM(f.Amount) AS DECIMAL(29,4)) AS TotalAmount
FROM fact_finance f JOIN cal c ON f.DateKey = c.DateKey
GROUP BY 1, 2
"""

FINANCE_BY_MONTH_SQL = f"""
WITH {D.CALENDAR_CTE_SQL}
SELECT c.CalendarYear, c.MonthNumberOfYear, c.EnglishMonthName,
       CAST(SUM(f.Amount) AS DECIMAL(29,4)) AS TotalAmount
FROM fact_finance f JOIN cal c ON f.DateKey = c.DateKey
GROUP BY 1, 2, 3
"""

FINANCE_BY_WEEK_SQL = f"""
WITH {D.CALENDAR_CTE_SQL}
SELECT c.CalendarYear, c.WeekNumberOfYear, CAST(SUM(f.Amount) AS DECIMAL(29,4)) AS TotalAmount
FROM fact_finance f JOIN cal c ON f.DateKey = c.DateKey
GROUP BY 1, 2
"""

FINANCE_TOP_CURRENCIES_SQL = """
SELECT o.CurrencyName, CAST(SUM(f.Amount) AS DECIMAL(29,4)) AS TotalAmount
FROM fact_finance f JOIN dim_organization o ON f.OrganizationKey = o.OrganizationKey
GROUP BY 1 ORDER BY TotalAmount DESC NULLS LAST, CurrencyName ASC NULLS FIRST LIMIT 5
"""

FINANCE_BY_ORGANIZATION_SQL = """
SELECT o.OrganizationName, CAST(SUM(f.Amount) AS DECIMAL(29,4)) AS TotalAmount
FROM fact_finance f JOIN dim_organization o ON f.OrganizationKey = o.OrganizationKey
GROUP BY 1
"""

FINANCE_BY_DEPARTMENT_GROUP_SQL = """
SELECT DepartmentGroupKey, CAST(SUM(Amount) AS DECIMAL(29,4)) AS TotalAmount
FROM fact_finance WHERE DepartmentGroupKey IS NOT NULL GROUP BY 1
"""

FINANCE_BY_SCENARIO_SQL = """
SELECT ScenarioKey, CAST(SUM(Amount) AS DECIMAL(29,4)) AS TotalAmount
FROM fact_finance WHERE ScenarioKey IS NOT NULL GROUP BY 1
"""

FINANCE_BY_ACCOUNT_SQL = """
SELECT AccountKey, CAST(SUM(Amount) AS DECIMAL(29,4)) AS TotalAmount
FROM fact_finance WHERE AccountKey IS NOT NULL GROUP BY 1
"""

FINANCE_CALENDAR_ROLLUP_SQL = f"""
WITH {D.CALENDAR_CTE_SQL},
j AS (SELECT c.CalendarYear, c.CalendarQuarter, c.MonthNumberOfYear, f.Amount
      FROM fact_finance f JOIN cal c ON f.DateKey = c.DateKey)
SELECT 'year' AS level, CalendarYear, CAST(NULL AS INTEGER) AS CalendarQuarter,
       CAST(NULL AS INTEGER) AS MonthNumberOfYear, CAST(SUM(Amount) AS DECIMAL(29,4)) AS TotalAmount
FROM j GROUP BY CalendarYear
UNION ALL
SELECT 'quarter', CalendarYear, CalendarQuarter, NULL, CAST(SUM(Amount) AS DECIMAL(29,4))
FROM j GROUP BY CalendarYear, CalendarQuarter
UNION ALL
SELECT 'month', CalendarYear, CalendarQuarter, MonthNumberOfYear, CAST(SUM(Amount) AS DECIMAL(29,4))
FROM j GROUP BY CalendarYear, CalendarQuarter, MonthNumberOfYear
"""

ORGANIZATION_FINANCE_ROLLUP_SQL = """
WITH RECURSIVE walk(OrganizationKey, RootKey, Depth, Anc) AS (
  SELECT o.OrganizationKey, o.OrganizationKey, 0, o.OrganizationKey
  FROM dim_organization o
  WHERE o.ParentOrganizationKey IS NULL
     OR o.ParentOrganizationKey NOT IN (SELECT OrganizationKey FROM dim_organization)
  UNION ALL
  SELECT c.OrganizationKey, w.RootKey, w.Depth + 1, NULL
  FROM dim_organization c JOIN walk w ON c.ParentOrganizationKey = w.OrganizationKey
),
closure(Anc, Member) AS (
  SELECT OrganizationKey, OrganizationKey FROM dim_organization
  UNION
  SELECT cl.Anc, c.OrganizationKey FROM dim_organization c JOIN closure cl ON c.ParentOrganizationKey = cl.Member
),
own AS (SELECT OrganizationKey, SUM(Amount) AS amt FROM fact_finance GROUP BY 1)
SELECT o.OrganizationKey, o.OrganizationName, CAST(w.Depth AS INTEGER) AS Depth,
       CAST(own.amt AS DECIMAL(29,4)) AS OwnAmount,
       CAST((SELECT SUM(x.amt) FROM closure cl JOIN own x ON x.OrganizationKey = cl.Member
             WHERE cl.Anc = o.OrganizationKey) AS DECIMAL(29,4)) AS SubtreeAmount
FROM dim_organization o
LEFT JOIN walk w ON w.OrganizationKey = o.OrganizationKey
LEFT JOIN own ON own.OrganizationKey = o.OrganizationKey
"""


def finance_scenario_variance(fact_finance: DataFrame, scenario_a: int = 1, scenario_b: int = 2,
                              span=D.DEFAULT_SPAN) -> DataFrame:
    """Ledger amounts of two scenarios side by side, per month, department group and account.

    Both sums come from one pass over the ledger. ``Variance`` counts a missing
    side as 0; ``VariancePct`` relates it to the size of scenario B.
    """
    if scenario_a == scenario_b:
        raise ValueError("two different scenarios are needed")

    def amount(scenario: int) -> Column:
        return F.sum(F.when(F.col("ScenarioKey") == scenario, F.col("Amount"))).cast("decimal(29,4)")

    both = (fact_finance.where(F.col("ScenarioKey").isin(scenario_a, scenario_b) & D.valid_key("DateKey", span))
            .groupBy(D.key_year("DateKey").alias("CalendarYear"), D.key_month("DateKey").alias("MonthNumberOfYear"),
                     "DepartmentGroupKey", "AccountKey")
            .agg(amount(scenario_a).alias("AmountA"), amount(scenario_b).alias("AmountB")))
    difference = F.coalesce("AmountA", F.lit(0)) - F.coalesce("AmountB", F.lit(0))
    known = F.col("AmountA").isNotNull() | F.col("AmountB").isNotNull()
    compared = both.withColumn("Variance", F.when(known, difference).cast("decimal(30,4)"))
    return (compared.withColumn("VariancePct", percent_half_up(F.col("Variance"), F.abs("AmountB")))
            .orderBy("CalendarYear", "MonthNumberOfYear", "DepartmentGroupKey", "AccountKey"))


FINANCE_SCENARIO_VARIANCE_SQL = f"""
WITH {D.CALENDAR_CTE_SQL},
s AS (SELECT c.CalendarYear, c.MonthNumberOfYear, f.DepartmentGroupKey, f.AccountKey,
             SUM(f.Amount) FILTER (f.ScenarioKey = 1) AS a, SUM(f.Amount) FILTER (f.ScenarioKey = 2) AS b
      FROM fact_finance f JOIN cal c ON f.DateKey = c.DateKey WHERE f.ScenarioKey IN (1, 2) GROUP BY 1, 2, 3, 4),
v AS (SELECT *, CASE WHEN a IS NOT NULL OR b IS NOT NULL THEN COALESCE(a, 0) - COALESCE(b, 0) END AS d FROM s),
u AS (SELECT *, CAST(ABS(d) * 10000 AS HUGEINT) AS part, CAST(ABS(b) * 10000 AS HUGEINT) AS whole FROM v)
SELECT CalendarYear, MonthNumberOfYear, DepartmentGroupKey, AccountKey, CAST(a AS DECIMAL(29,4)) AS AmountA,
       CAST(b AS DECIMAL(29,4)) AS AmountB, CAST(d AS DECIMAL(30,4)) AS Variance,
       CASE WHEN whole <> 0 THEN CAST(SIGN(d) * ((part * 20000 + whole) // (2 * whole)) AS DECIMAL(20,0))
                                 * CAST(0.01 AS DECIMAL(3,2)) END AS VariancePct
FROM u
"""
