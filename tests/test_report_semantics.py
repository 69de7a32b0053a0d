"""Report semantics on small hand-built rows (made up for the tests), and plan shape checks."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starfeed.functions import dates as D
from starfeed.functions.numeric import ratio_half_up, truncated_quotient
from starfeed.plans import calls, customers, finance, inventory, quotas, sales
from starfeed.sources.schemas import WAREHOUSE_SCHEMAS


def table(spark, name, rows):
    """A warehouse table built from partial rows (missing columns are null)."""
    schema = WAREHOUSE_SCHEMAS[name]
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def test_age_bands_count_calendar_years(spark):
    born = [dt.date(2000, 12, 31), None] + [dt.date(2026 - a, 6, 1) for a in (15, 16, 25, 26, 40, 41)]
    cust = table(spark, "dim_customer", [dict(CustomerKey=i, BirthDate=b) for i, b in enumerate(born)])
    facts = table(spark, "fact_survey_response", [dict(CustomerKey=i, ProductCategoryKey=i, DateKey=20240101)
                                                  for i in range(len(born))])
    got = {r["AgeRange"]: r["NumberOfProducts"] for r in customers.survey_categories_by_age(facts, cust).collect()}
    assert got == {"26-40": 3, ">40": 2, "<16": 1, "16-25": 2}
    emp_born = [dt.date(2026 - a, 1, 1) for a in (30, 31, 40, 41, 50, 51)] + [None]
    emp = table(spark, "dim_employee", [dict(EmployeeKey=i, BirthDate=b) for i, b in enumerate(emp_born)])
    quota = table(spark, "fact_sales_quota", [dict(EmployeeKey=i, SalesAmountQuota=Decimal(1)) for i in range(7)])
    got = {r["AgeRange"]: r["TotalSalesQuota"] for r in quotas.quota_by_age(quota, emp).collect()}
    assert got == {"<=30": 1, "31-40": 2, "41-50": 2, ">50": 2}


def test_days_to_ship_counts_midnights(spark):
    rows = [dict(SalesOrderNumber="SO1", OrderDate=dt.datetime(2024, 1, 1, 23), ShipDate=dt.datetime(2024, 1, 2, 1)),
            dict(SalesOrderNumber="SO2", OrderDate=dt.datetime(2024, 1, 5, 1), ShipDate=dt.datetime(2024, 1, 3, 23)),
            dict(SalesOrderNumber="SO3", OrderDate=dt.datetime(2024, 1, 5, 1), ShipDate=None)]
    got = {r[0]: r[3] for r in sales.sales_days_to_ship(table(spark, "fact_internet_sales", rows)).collect()}
    assert got == {"SO1": 1, "SO2": -2, "SO3": None}


def test_integer_mean_truncates(spark):
    rows = [dict(DateKey=20240105, WageType="weekday", Calls=3, AverageTimePerIssue=1),
            dict(DateKey=20240106, WageType="weekday", Calls=None, AverageTimePerIssue=2),
            dict(DateKey=20240107, WageType="holiday", Calls=None, AverageTimePerIssue=None)]
    got = {r["DayType"]: (r["TotalCalls"], r["AvgTimePerIssue"])
           for r in calls.calls_by_month_day_type(table(spark, "fact_call_center", rows)).collect()}
    assert got == {"weekday": (3, 1), "holiday": (None, None)}


def test_empty_call_centre_gives_one_row_of_nulls(spark):
    got = calls.calls_totals(table(spark, "fact_call_center", [])).collect()
    assert [tuple(r) for r in got] == [(None, None, None)]


def test_sunday_weeks(spark):
    days = spark.createDataFrame([(dt.date(2011, 1, 1),), (dt.date(2011, 1, 2),), (dt.date(2000, 12, 31),),
                                  (dt.date(2022, 1, 1),), (dt.date(2022, 1, 2),)], "d date")
    got = [r[0] for r in days.select(D.week_of_year("d")).collect()]
    assert got == [1, 2, 54, 1, 2]


def test_date_key_validity(spark):
    keys = spark.createDataFrame([(20240229,), (20230229,), (20251301,), (2025123,), (None,), (20201231,)], "k int")
    got = [r[0] for r in keys.select(D.valid_key("k")).collect()]
    assert got == [True, False, False, False, None, False]


def test_manager_names_and_grouping(spark):
    emp = table(spark, "dim_employee", [
        dict(EmployeeKey=1, FirstName="Boss", LastName=None),
        dict(EmployeeKey=2, ParentEmployeeKey=1, FirstName="A B", LastName="C"),
        dict(EmployeeKey=3, ParentEmployeeKey=1, FirstName="A", LastName="B C"),
        dict(EmployeeKey=4, ParentEmployeeKey=2, FirstName="D", LastName="E"),
        dict(EmployeeKey=5, ParentEmployeeKey=99, FirstName="F", LastName="G")])
    quota = table(spark, "fact_sales_quota", [
        dict(EmployeeKey=k, DateKey=20240510, CalendarYear=2024, CalendarQuarter=2, SalesAmountQuota=Decimal(k))
        for k in (2, 3, 4, 5)])
    rows = quotas.quota_by_manager(quota, emp).collect()
    got = sorted(((r["ParentEmployee"], r["ChildEmployee"], r["TotalSalesQuota"]) for r in rows), key=str)
    assert got == sorted([(None, "A B C", Decimal(2)), (None, "A B C", Decimal(3)),
                          ("A B C", "D E", Decimal(4))], key=str)


def test_names_compare_as_exact_text_and_top_k_breaks_ties(spark):
    prod = table(spark, "dim_product", [dict(ProductKey=i, EnglishProductName=n) for i, n in
                                        enumerate(["a", "A ", "a", "b"] + [f"p{j:02d}" for j in range(11)])])
    fis = table(spark, "fact_internet_sales", [dict(ProductKey=i, SalesAmount=Decimal("1.5")) for i in range(4)])
    got = {r[0]: r[1] for r in sales.sales_top_products(fis, prod).collect()}
    assert got == {"a": Decimal("3.0"), "A ": Decimal("1.5"), "b": Decimal("1.5")}
    inv = table(spark, "fact_product_inventory", [dict(ProductKey=i, UnitsOut=0) for i in range(4, 15)])
    slow = [r[0] for r in inventory.inventory_slowest_movers(inv, prod).collect()]
    assert slow == [f"p{j:02d}" for j in range(10)]


def test_safety_stock_compares_unrounded_ratio(spark):
    prod = table(spark, "dim_product", [dict(ProductKey=i, EnglishProductName=f"p{i}", SafetyStockLevel=s)
                                        for i, s in enumerate([100000, 100000, 100000, 0, 100000])])
    inv = table(spark, "fact_product_inventory", [
        dict(ProductKey=0, UnitsBalance=79996), dict(ProductKey=1, UnitsBalance=99996),
        dict(ProductKey=2, UnitsBalance=100000), dict(ProductKey=3, UnitsBalance=5),
        dict(ProductKey=4, UnitsBalance=40000), dict(ProductKey=4, UnitsBalance=40000)])
    got = {r[0]: (r[3], r[4]) for r in inventory.inventory_safety_stock(inv, prod).collect()}
    assert got == {"p1": (Decimal("100.00"), "Nearing Stock Level"),
                   "p2": (Decimal("100.00"), "EXCEEDS Stock Level"),
                   "p4": (Decimal("80.00"), "Nearing Stock Level")}


def test_safety_stock_ratio_too_large_for_its_column_is_null(spark):
    prods = table(spark, "dim_product", [dict(ProductKey=i, EnglishProductName=n, SafetyStockLevel=3)
                                         for i, n in enumerate(["fits", "too large"])])
    inv = table(spark, "fact_product_inventory", [dict(ProductKey=0, UnitsBalance=2_999_999)]
                + [dict(ProductKey=1, UnitsBalance=1_000_000)] * 3)
    assert [tuple(r) for r in inventory.inventory_safety_stock(inv, prods).collect()] == [
        ("too large", 3, 3_000_000, None, "EXCEEDS Stock Level"),
        ("fits", 3, 2_999_999, Decimal("99999966.67"), "EXCEEDS Stock Level")]


def test_balances_sum_over_all_dates_but_value_at_date_picks_one(spark):
    prod = table(spark, "dim_product", [dict(ProductKey=1, EnglishProductName="p", FinishedGoodsFlag=True,
                                             SafetyStockLevel=1)])
    inv = table(spark, "fact_product_inventory", [
        dict(ProductKey=1, MovementDate=dt.date(2024, 1, 1), UnitsBalance=5, UnitCost=Decimal("2")),
        dict(ProductKey=1, MovementDate=dt.date(2024, 1, 2), UnitsBalance=5, UnitCost=None)])
    at = inventory.inventory_value_at_date(inv, prod).collect()
    assert [(r[2], r[3]) for r in at] == [(5, None)]
    assert [r[4] for r in inventory.inventory_top_finished_goods(inv, prod).collect()] == [10]
    assert [r[2] for r in inventory.inventory_safety_stock(inv, prod).collect()] == [10]


def test_amounts_add_exactly_across_partitions(spark):
    ff = table(spark, "fact_finance", [dict(FinanceKey=1, DateKey=20240101, Amount=Decimal("0.1")),
                                       dict(FinanceKey=2, DateKey=20240102, Amount=Decimal("0.2"))]).repartition(2)
    assert finance.finance_by_quarter(ff).collect()[0]["TotalAmount"] == Decimal("0.3")


def test_drilldown_guards(spark):
    quota = table(spark, "fact_sales_quota", [dict(EmployeeKey=1, DateKey=20240510, CalendarYear=2024,
                                                   CalendarQuarter=2, SalesAmountQuota=Decimal(1))])
    assert quotas.quota_by_year(quota, None, 2).count() == 0
    assert quotas.quota_by_quarter(quota, None, 2).count() == 0
    assert quotas.quota_by_month(quota, None, 2).count() == 0
    assert quotas.quota_by_year(quota, 2024, None).count() == 0
    assert quotas.quota_by_quarter(quota, 2024, None).count() == 1
    assert quotas.quota_by_month(quota, 2024, 2).count() == 1


def test_hierarchy_loops_and_roots(spark):
    emp = table(spark, "dim_employee", [dict(EmployeeKey=k, ParentEmployeeKey=p) for k, p in
                                        [(1, None), (2, 1), (3, 2), (4, 77), (5, 6), (6, 5), (7, 6)]])
    got = {r[0]: (r[1], r[2], list(r[3]) if r[3] else None) for r in quotas.employee_hierarchy_paths(emp).collect()}
    assert got == {1: (1, 0, [1]), 2: (1, 1, [1, 2]), 3: (1, 2, [1, 2, 3]), 4: (4, 0, [4]),
                   5: (None, None, None), 6: (None, None, None), 7: (None, None, None)}
    quota = table(spark, "fact_sales_quota", [dict(EmployeeKey=k, SalesAmountQuota=Decimal(k)) for k in (1, 3, 5, 99)])
    roll = {r[0]: (r[1], r[2], r[3]) for r in quotas.quota_rollup_by_manager_tree(quota, emp).collect()}
    assert roll[1] == (Decimal(1), Decimal(4), 2)
    assert roll[2] == (None, Decimal(3), 1)
    assert roll[5] == (Decimal(5), Decimal(5), 0)
    assert roll[4] == (None, None, 0)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(-10**4, 10**4).filter(lambda x: x != 0)),
                min_size=1, max_size=20))
def test_ratio_rounding_matches_decimal_arithmetic(spark, pairs):
    from decimal import ROUND_HALF_UP, localcontext

    df = spark.createDataFrame([(Decimal(n) / 10000, d) for n, d in pairs], "n decimal(19,4), d bigint")
    got = [r[0] for r in df.select(ratio_half_up(F.col("n"), F.col("d"), 23, 8)).collect()]
    with localcontext() as ctx:
        ctx.prec = 60
        want = [((Decimal(n) / 10000) / d).quantize(Decimal("1E-8"), rounding=ROUND_HALF_UP) for n, d in pairs]
    assert got == want
    trunc = [r[0] for r in df.select(truncated_quotient(F.col("n") * 10000, F.col("d"))).collect()]
    assert trunc == [int(Decimal(n) / d) for n, d in pairs]


def test_results_do_not_depend_on_partitioning(spark):
    from helpers import data_dir
    from starfeed.jobs import reports as R

    base = data_dir("sf0.01")
    a = sorted(tuple(r) for r in R.sales_by_territory_year(spark, base).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        b = sorted(tuple(r) for r in R.sales_by_territory_year(spark, base).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_push_filters_and_stay_in_the_jvm(spark):
    from helpers import data_dir
    from starfeed.jobs import reports as R

    base = data_dir("sf0.01")
    plan = _plan(R.sales_by_year(spark, base))
    assert "PushedFilters: [IsNotNull(OrderDateKey), GreaterThanOrEqual(OrderDateKey,20210101)" in plan
    assert "ReadSchema: struct<OrderDateKey:int,SalesAmount:decimal(19,4)>" in plan
    top = _plan(R.sales_top_products(spark, base))
    assert "TakeOrderedAndProject" in top
    for job in (R.sales_top_products, R.quota_by_manager, R.survey_categories_by_demographic,
                R.inventory_safety_stock, R.finance_by_ownership):
        p = _plan(job(spark, base))
        assert "Python" not in p and "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p
