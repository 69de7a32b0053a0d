"""Every warehouse report against its DuckDB check SQL on the sf0.01 and odd extracts."""

from __future__ import annotations

import pytest

from helpers import assert_same_rows, data_dir
from starfeed.jobs import reports as R
from starfeed.plans import calendar, calls, customers, finance, inventory, quotas, sales

CASES = [
    (R.finance_by_ownership, finance.FINANCE_BY_OWNERSHIP_SQL),
    (R.finance_by_quarter, finance.FINANCE_BY_QUARTER_SQL),
    (R.finance_by_month, finance.FINANCE_BY_MONTH_SQL),
    (R.finance_by_week, finance.FINANCE_BY_WEEK_SQL),
    (R.finance_top_currencies, finance.FINANCE_TOP_CURRENCIES_SQL),
    (R.finance_by_organization, finance.FINANCE_BY_ORGANIZATION_SQL),
    (R.finance_by_department_group, finance.FINANCE_BY_DEPARTMENT_GROUP_SQL),
    (R.finance_by_scenario, finance.FINANCE_BY_SCENARIO_SQL),
    (R.finance_by_account, finance.FINANCE_BY_ACCOUNT_SQL),
    (R.finance_calendar_rollup, finance.FINANCE_CALENDAR_ROLLUP_SQL),
    (R.organization_finance_rollup, finance.ORGANIZATION_FINANCE_ROLLUP_SQL),
    (R.calls_totals, calls.CALLS_TOTALS_SQL),
    (R.calls_by_date_shift, calls.CALLS_BY_DATE_SHIFT_SQL),
    (R.calls_by_month_day_type, calls.CALLS_BY_MONTH_DAY_TYPE_SQL),
    (R.survey_by_gender, customers.SURVEY_BY_GENDER_SQL),
    (R.customers_by_first_purchase, customers.CUSTOMERS_BY_FIRST_PURCHASE_SQL),
    (R.survey_categories_by_demographic, customers.SURVEY_CATEGORIES_BY_DEMOGRAPHIC_SQL),
    (R.survey_categories_by_age, customers.SURVEY_CATEGORIES_BY_AGE_SQL),
    (R.inventory_value_at_date, inventory.INVENTORY_VALUE_AT_DATE_SQL),
    (R.inventory_value_by_date, inventory.INVENTORY_VALUE_BY_DATE_SQL),
    (R.inventory_safety_stock, inventory.INVENTORY_SAFETY_STOCK_SQL),
    (R.inventory_top_finished_goods, inventory.INVENTORY_TOP_FINISHED_GOODS_SQL),
    (R.inventory_slowest_movers, inventory.INVENTORY_SLOWEST_MOVERS_SQL),
    (R.sales_by_year, sales.SALES_BY_YEAR_SQL),
    (R.sales_by_quarter, sales.SALES_BY_QUARTER_SQL),
    (R.sales_by_month, sales.SALES_BY_MONTH_SQL),
    (R.sales_calendar_rollup, sales.SALES_CALENDAR_ROLLUP_SQL),
    (R.sales_top_products, sales.SALES_TOP_PRODUCTS_SQL),
    (R.sales_by_territory, sales.SALES_BY_TERRITORY_SQL),
    (R.sales_by_territory_year, sales.SALES_BY_TERRITORY_YEAR_SQL),
    (R.sales_net_amount, sales.SALES_NET_AMOUNT_SQL),
    (R.sales_days_to_ship, sales.SALES_DAYS_TO_SHIP_SQL),
    (R.quota_by_year, quotas.QUOTA_BY_YEAR_SQL),
    (R.quota_by_quarter, quotas.QUOTA_BY_QUARTER_SQL),
    (R.quota_by_month, quotas.QUOTA_BY_MONTH_SQL),
    (R.quota_drilldown_all, quotas.QUOTA_DRILLDOWN_ALL_SQL),
    (R.quota_by_department, quotas.QUOTA_BY_DEPARTMENT_SQL),
    (R.quota_by_employee, quotas.QUOTA_BY_EMPLOYEE_SQL),
    (R.quota_by_manager, quotas.QUOTA_BY_MANAGER_SQL),
    (R.employee_vacation_value, quotas.EMPLOYEE_VACATION_VALUE_SQL),
    (R.quota_by_age, quotas.QUOTA_BY_AGE_SQL),
    (R.quota_rollup_by_manager_tree, quotas.QUOTA_ROLLUP_BY_MANAGER_TREE_SQL),
    (R.employee_hierarchy_paths, quotas.EMPLOYEE_HIERARCHY_PATHS_SQL),
    (R.calendar_preview, calendar.CALENDAR_BUILD_SQL),
    (R.sales_by_customer_cohort, sales.SALES_BY_CUSTOMER_COHORT_SQL),
    (R.inventory_stockout_days, inventory.INVENTORY_STOCKOUT_DAYS_SQL),
    (R.finance_scenario_variance, finance.FINANCE_SCENARIO_VARIANCE_SQL),
    (R.sales_products_bought_together, sales.SALES_PRODUCTS_BOUGHT_TOGETHER_SQL),
    (R.customer_sales_profile, customers.CUSTOMER_SALES_PROFILE_SQL),
    (R.quota_attainment_by_employee, quotas.QUOTA_ATTAINMENT_BY_EMPLOYEE_SQL),
    (R.inventory_stock_as_of, inventory.INVENTORY_STOCK_AS_OF_SQL),
    (R.sales_open_orders_by_day, sales.SALES_OPEN_ORDERS_BY_DAY_SQL),
    (R.survey_purchase_conversion, customers.SURVEY_PURCHASE_CONVERSION_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_check_sql(spark, job, sql, folder):
    base = data_dir(folder)
    assert_same_rows(job(spark, base), base, sql)
