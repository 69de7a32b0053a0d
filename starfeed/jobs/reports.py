"""Warehouse report jobs: read the extracts under ``base_dir`` and run one report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from starfeed.plans import calendar, calls, customers, finance, integrity, inventory, quotas, sales
from starfeed.sources.schemas import WAREHOUSE_SCHEMAS
from starfeed.sources.warehouse import Warehouse


def _wh(spark: SparkSession, base_dir: str) -> Warehouse:
    return Warehouse(spark, base_dir)


def finance_by_ownership(spark: SparkSession, base_dir: str) -> DataFrame:
    w = _wh(spark, base_dir)
    return finance.finance_by_ownership(w.fact_finance, w.dim_organization)


def finance_by_quarter(spark: SparkSession, base_dir: str) -> DataFrame:
    return finance.finance_by_quarter(_wh(spark, base_dir).fact_finance)


def finance_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return finance.finance_by_month(_wh(spark, base_dir).fact_finance)


def finance_by_week(spark: SparkSession, base_dir: str) -> DataFrame:
    return finance.finance_by_week(_wh(spark, base_dir).fact_finance)


def finance_top_currencies(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    w = _wh(spark, base_dir)
    return finance.finance_top_currencies(w.fact_finance, w.dim_organization, n)


def finance_by_organization(spark: SparkSession, base_dir: str) -> DataFrame:
    w = _wh(spark, base_dir)
    return finance.finance_by_organization(w.fact_finance, w.dim_organization)


def finance_by_department_group(spark: SparkSession, base_dir: str) -> DataFrame:
    return finance.finance_by_department_group(_wh(spark, base_dir).fact_finance)


def finance_by_scenario(spark: SparkSession, base_dir: str) -> DataFrame:
    return finance.finance_by_scenario(_wh(spark, base_dir).fact_finance)


def finance_by_account(spark: SparkSession, base_dir: str) -> DataFrame:
    return finance.finance_by_account(_wh(spark, base_dir).fact_finance)


def finance_calendar_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return finance.finance_calendar_rollup(_wh(spark, base_dir).fact_finance)


def organization_finance_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    w = _wh(spark, base_dir)
    return finance.organization_finance_rollup(w.fact_finance, w.dim_organization)


def calls_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return calls.calls_totals(_wh(spark, base_dir).fact_call_center)


def calls_by_date_shift(spark: SparkSession, base_dir: str) -> DataFrame:
    return calls.calls_by_date_shift(_wh(spark, base_dir).fact_call_center)


def calls_by_month_day_type(spark: SparkSession, base_dir: str) -> DataFrame:
    return calls.calls_by_month_day_type(_wh(spark, base_dir).fact_call_center)


def survey_by_gender(spark: SparkSession, base_dir: str) -> DataFrame:
    w = _wh(spark, base_dir)
    return customers.survey_by_gender(w.fact_survey_response, w.dim_customer)


def customers_by_first_purchase(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.customers_by_first_purchase(_wh(spark, base_dir).dim_customer)


def customers_by_first_purchase_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.customers_by_first_purchase_approx(_wh(spark, base_dir).dim_customer)


def survey_categories_by_demographic(spark: SparkSession, base_dir: str) -> DataFrame:
    w = _wh(spark, base_dir)
    return customers.survey_categories_by_demographic(w.fact_survey_response, w.dim_customer)


def survey_categories_by_age(spark: SparkSession, base_dir: str,
                             as_of: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    w = _wh(spark, base_dir)
    return customers.survey_categories_by_age(w.fact_survey_response, w.dim_customer, as_of)


def survey_age_gender_approx(spark: SparkSession, base_dir: str,
                             as_of: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    w = _wh(spark, base_dir)
    return customers.survey_age_gender_approx(w.fact_survey_response, w.dim_customer, as_of)


def inventory_value_at_date(spark: SparkSession, base_dir: str, selected_date=None) -> DataFrame:
    w = _wh(spark, base_dir)
    return inventory.inventory_value_at_date(w.fact_product_inventory, w.dim_product, selected_date)


def inventory_value_by_date(spark: SparkSession, base_dir: str) -> DataFrame:
    w = _wh(spark, base_dir)
    return inventory.inventory_value_by_date(w.fact_product_inventory, w.dim_product)


def inventory_safety_stock(spark: SparkSession, base_dir: str, threshold_pct=80) -> DataFrame:
    w = _wh(spark, base_dir)
    return inventory.inventory_safety_stock(w.fact_product_inventory, w.dim_product, threshold_pct)


def inventory_top_finished_goods(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    w = _wh(spark, base_dir)
    return inventory.inventory_top_finished_goods(w.fact_product_inventory, w.dim_product, n)


def inventory_slowest_movers(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    w = _wh(spark, base_dir)
    return inventory.inventory_slowest_movers(w.fact_product_inventory, w.dim_product, n)


def sales_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales.sales_by_year(_wh(spark, base_dir).fact_internet_sales)


def sales_by_quarter(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales.sales_by_quarter(_wh(spark, base_dir).fact_internet_sales)


def sales_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales.sales_by_month(_wh(spark, base_dir).fact_internet_sales)


def sales_calendar_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales.sales_calendar_rollup(_wh(spark, base_dir).fact_internet_sales)


def sales_top_products(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    w = _wh(spark, base_dir)
    return sales.sales_top_products(w.fact_internet_sales, w.dim_product, n)


def sales_by_territory(spark: SparkSession, base_dir: str, territory_group: str | None = None) -> DataFrame:
    w = _wh(spark, base_dir)
    return sales.sales_by_territory(w.fact_internet_sales, w.dim_sales_territory, territory_group)


def sales_by_territory_year(spark: SparkSession, base_dir: str) -> DataFrame:
    w = _wh(spark, base_dir)
    return sales.sales_by_territory_year(w.fact_internet_sales, w.dim_sales_territory)


def sales_by_customer_cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    w = _wh(spark, base_dir)
    return sales.sales_by_customer_cohort(w.fact_internet_sales, w.dim_customer)


def inventory_stockout_days(spark: SparkSession, base_dir: str) -> DataFrame:
    w = _wh(spark, base_dir)
    return inventory.inventory_stockout_days(w.fact_product_inventory, w.dim_product)


def sales_net_amount(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales.sales_net_amount(_wh(spark, base_dir).fact_internet_sales)


def sales_days_to_ship(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales.sales_days_to_ship(_wh(spark, base_dir).fact_internet_sales)


def sales_days_to_ship_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    w = _wh(spark, base_dir)
    return sales.sales_days_to_ship_quantiles(w.fact_internet_sales, w.dim_sales_territory)


def quota_by_year(spark: SparkSession, base_dir: str, year: int | None = None,
                  quarter: int | None = None) -> DataFrame:
    return quotas.quota_by_year(_wh(spark, base_dir).fact_sales_quota, year, quarter)


def quota_by_quarter(spark: SparkSession, base_dir: str, year: int | None = 2024,
                     quarter: int | None = None) -> DataFrame:
    return quotas.quota_by_quarter(_wh(spark, base_dir).fact_sales_quota, year, quarter)


def quota_by_month(spark: SparkSession, base_dir: str, year: int | None = 2024,
                   quarter: int | None = 2) -> DataFrame:
    return quotas.quota_by_month(_wh(spark, base_dir).fact_sales_quota, year, quarter)


def quota_drilldown_all(spark: SparkSession, base_dir: str) -> DataFrame:
    return quotas.quota_drilldown_all(_wh(spark, base_dir).fact_sales_quota)


def quota_by_department(spark: SparkSession, base_dir: str) -> DataFrame:
    w = _wh(spark, base_dir)
    return quotas.quota_by_department(w.fact_sales_quota, w.dim_employee)


def quota_by_employee(spark: SparkSession, base_dir: str) -> DataFrame:
    w = _wh(spark, base_dir)
    return quotas.quota_by_employee(w.fact_sales_quota, w.dim_employee)


def quota_by_manager(spark: SparkSession, base_dir: str) -> DataFrame:
    w = _wh(spark, base_dir)
    return quotas.quota_by_manager(w.fact_sales_quota, w.dim_employee)


def employee_vacation_value(spark: SparkSession, base_dir: str) -> DataFrame:
    w = _wh(spark, base_dir)
    return quotas.employee_vacation_value(w.dim_employee, w.dim_sales_territory)


def quota_by_age(spark: SparkSession, base_dir: str, as_of: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    w = _wh(spark, base_dir)
    return quotas.quota_by_age(w.fact_sales_quota, w.dim_employee, as_of)


def employee_hierarchy_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    return quotas.employee_hierarchy_paths(_wh(spark, base_dir).dim_employee)


def quota_rollup_by_manager_tree(spark: SparkSession, base_dir: str) -> DataFrame:
    w = _wh(spark, base_dir)
    return quotas.quota_rollup_by_manager_tree(w.fact_sales_quota, w.dim_employee)


def calendar_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """The date dimension the facts under ``base_dir`` span, without writing it."""
    w = _wh(spark, base_dir)
    return calendar.calendar_build(w.fact_internet_sales, w.fact_finance, w.fact_call_center,
                                   w.fact_survey_response, w.fact_product_inventory, w.fact_sales_quota)


def warehouse_integrity_check(spark: SparkSession, base_dir: str) -> DataFrame:
    w = _wh(spark, base_dir)
    return integrity.warehouse_integrity_check({name: w[name] for name in WAREHOUSE_SCHEMAS})


def finance_scenario_variance(spark: SparkSession, base_dir: str, scenario_a: int = 1,
                              scenario_b: int = 2) -> DataFrame:
    return finance.finance_scenario_variance(_wh(spark, base_dir).fact_finance, scenario_a, scenario_b)


def sales_products_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    w = _wh(spark, base_dir)
    return sales.sales_products_bought_together(w.fact_internet_sales, w.dim_product)


def customer_sales_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    w = _wh(spark, base_dir)
    return customers.customer_sales_profile(w.dim_customer, w.fact_internet_sales, w.dim_product,
                                            w.fact_survey_response)


def quota_attainment_by_employee(spark: SparkSession, base_dir: str) -> DataFrame:
    w = _wh(spark, base_dir)
    return quotas.quota_attainment_by_employee(w.fact_sales_quota, w.fact_internet_sales, w.fact_order_credit,
                                               w.dim_employee)


def inventory_stock_as_of(spark: SparkSession, base_dir: str, dates=None) -> DataFrame:
    w = _wh(spark, base_dir)
    return inventory.inventory_stock_as_of(w.fact_product_inventory, w.dim_product, dates)


def sales_open_orders_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales.sales_open_orders_by_day(_wh(spark, base_dir).fact_internet_sales)


def survey_audience_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    w = _wh(spark, base_dir)
    return customers.survey_audience_overlap(w.fact_survey_response, w.dim_customer)


def survey_purchase_conversion(spark: SparkSession, base_dir: str, days: int = 90) -> DataFrame:
    w = _wh(spark, base_dir)
    return customers.survey_purchase_conversion(w.fact_survey_response, w.dim_customer, w.fact_internet_sales,
                                                w.dim_product, days)
