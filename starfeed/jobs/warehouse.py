"""Warehouse jobs that write tables: the calendar, the whole report suite, clean fact tables and column profiles."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starfeed.jobs import reports
from starfeed.plans import clean
from starfeed.plans.calendar import CALENDAR_COLUMNS
from starfeed.plans.profile import profile_columns
from starfeed.session import new_work_folder
from starfeed.sources.schemas import WAREHOUSE_SCHEMAS
from starfeed.sources.warehouse import Warehouse, read_table, table_path


def calendar_build(spark: SparkSession, base_dir: str, location: str | None = None) -> DataFrame:
    """Build the date dimension the facts span, write it as a table and return the written table.

    ``location`` must not exist yet; nothing already stored is ever replaced.
    """
    target = location or (new_work_folder(spark, "calendar") + "/dim_date")
    reports.calendar_preview(spark, base_dir).write.parquet(target)
    return spark.read.parquet(target).select(*CALENDAR_COLUMNS)


# Every report of the suite with the parameters it is run with.
SUITE = {
    "finance_by_ownership": reports.finance_by_ownership,
    "finance_by_quarter": reports.finance_by_quarter,
    "finance_by_month": reports.finance_by_month,
    "finance_by_week": reports.finance_by_week,
    "finance_top_currencies": reports.finance_top_currencies,
    "finance_by_organization": reports.finance_by_organization,
    "finance_by_department_group": reports.finance_by_department_group,
    "finance_by_scenario": reports.finance_by_scenario,
    "finance_by_account": reports.finance_by_account,
    "finance_calendar_rollup": reports.finance_calendar_rollup,
    "calls_totals": reports.calls_totals,
    "calls_by_date_shift": reports.calls_by_date_shift,
    "calls_by_month_day_type": reports.calls_by_month_day_type,
    "survey_by_gender": reports.survey_by_gender,
    "customers_by_first_purchase": reports.customers_by_first_purchase,
    "survey_categories_by_demographic": reports.survey_categories_by_demographic,
    "survey_categories_by_age": reports.survey_categories_by_age,
    "inventory_value_at_date": reports.inventory_value_at_date,
    "inventory_safety_stock": reports.inventory_safety_stock,
    "inventory_top_finished_goods": reports.inventory_top_finished_goods,
    "inventory_slowest_movers": reports.inventory_slowest_movers,
    "sales_by_year": reports.sales_by_year,
    "sales_by_quarter": reports.sales_by_quarter,
    "sales_by_month": reports.sales_by_month,
    "sales_top_products": reports.sales_top_products,
    "sales_by_territory": reports.sales_by_territory,
    "sales_net_amount": reports.sales_net_amount,
    "sales_days_to_ship": reports.sales_days_to_ship,
    "quota_by_year": reports.quota_by_year,
    "quota_by_quarter": reports.quota_by_quarter,
    "quota_by_month": reports.quota_by_month,
    "quota_by_department": reports.quota_by_department,
    "quota_by_employee": reports.quota_by_employee,
    "quota_by_manager": reports.quota_by_manager,
    "employee_vacation_value": reports.employee_vacation_value,
    "quota_by_age": reports.quota_by_age,
    "organization_finance_rollup": reports.organization_finance_rollup,
    "customers_by_first_purchase_approx": reports.customers_by_first_purchase_approx,
    "survey_age_gender_approx": reports.survey_age_gender_approx,
    "inventory_value_by_date": reports.inventory_value_by_date,
    "inventory_stockout_days": reports.inventory_stockout_days,
    "sales_calendar_rollup": reports.sales_calendar_rollup,
    "sales_by_territory_year": reports.sales_by_territory_year,
    "sales_days_to_ship_quantiles": reports.sales_days_to_ship_quantiles,
    "sales_by_customer_cohort": reports.sales_by_customer_cohort,
    "quota_drilldown_all": reports.quota_drilldown_all,
    "employee_hierarchy_paths": reports.employee_hierarchy_paths,
    "quota_rollup_by_manager_tree": reports.quota_rollup_by_manager_tree,
    "finance_scenario_variance": reports.finance_scenario_variance,
    "sales_products_bought_together": reports.sales_products_bought_together,
    "customer_sales_profile": reports.customer_sales_profile,
    "quota_attainment_by_employee": reports.quota_attainment_by_employee,
}


def warehouse_reports_run(spark: SparkSession, base_dir: str, location: str | None = None,
                          parallelism: int = 8) -> DataFrame:
    """Run every report over the warehouse and write each result as its own Parquet table.

    Returns one row per report: its name, where it was written and its row
    count (observed while writing, so no table is read back). Reports are
    independent plans; up to ``parallelism`` of them run as concurrent Spark
    jobs, and each write is a separate, restartable job. ``location`` must not
    hold these tables yet; nothing already stored is ever replaced.
    """
    root = location or new_work_folder(spark, "reports")

    def run(item):
        name, job = item
        path = f"{root}/{name}"
        seen = Observation(name)
        job(spark, base_dir).observe(seen, F.count(F.lit(1)).alias("rows")).write.parquet(path)
        return name, path, int(seen.get["rows"])

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        written = list(pool.map(run, SUITE.items()))
    return spark.createDataFrame(written, "report string, location string, rows bigint")


def warehouse_clean_load(spark: SparkSession, base_dir: str, location: str | None = None,
                         parallelism: int = 4) -> DataFrame:
    """Write clean copies of all fact tables, with faulty rows in quarantine, and account for every row.

    ``location`` gets ``<fact>.parquet`` with the columns of the extract and
    ``quarantine/<fact>.parquet`` with ``faults`` besides; it must not hold them
    yet. Returns one row per fact: table_name, rows_read, copies_removed,
    rows_quarantined, rows_loaded.
    """
    root = location or new_work_folder(spark, "clean")
    warehouse = Warehouse(spark, base_dir)
    # Stored, so that Spark knows how small the list is when it plans the joins.
    orphans = new_work_folder(spark, "unknown-references")
    clean.unknown_references({name: warehouse[name] for name in WAREHOUSE_SCHEMAS}).write.parquet(orphans)
    unknown = spark.read.schema("table_name string, column_name string, key bigint").parquet(orphans)

    def load(table: str) -> tuple:
        fact = warehouse[table]
        rows = clean.checked_rows(table, fact, unknown).persist(StorageLevel.DISK_ONLY)
        good = F.size("faults") == 0
        read, kept, loaded = rows.agg(F.coalesce(F.sum("_rows"), F.lit(0)), F.count(F.lit(1)), F.count_if(good)).first()
        rows.where(good).select(*fact.columns).write.parquet(table_path(root, table))
        rows.where(~good).drop("_rows").write.parquet(table_path(f"{root}/quarantine", table))
        rows.unpersist()
        return table, read, read - kept, kept - loaded, loaded

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        counts = list(pool.map(load, clean.CLEANED_FACTS))
    return spark.createDataFrame(counts, "table_name string, rows_read bigint, copies_removed bigint, "
                                         "rows_quarantined bigint, rows_loaded bigint")


def warehouse_profile(spark: SparkSession, base_dir: str, location: str | None = None) -> DataFrame:
    """Profile every column of the extracts and landed payloads; written to ``location``, which is returned."""
    target = location or (new_work_folder(spark, "profile") + "/columns")
    profiles = [profile_columns(read_table(spark, base_dir, name), name) for name in [*WAREHOUSE_SCHEMAS, "post_payloads"]]
    reduce(DataFrame.unionByName, profiles).write.parquet(target)
    return spark.read.parquet(target).orderBy("table_name", "column_name")
