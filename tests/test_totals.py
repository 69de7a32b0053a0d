"""Stored daily totals against DuckDB, also when lines arrive late and in parts."""

from __future__ import annotations

import pytest

from helpers import assert_same_rows, data_dir
from starfeed.jobs import reports as R
from starfeed.sources.warehouse import read_table
from starfeed.streaming.totals import DAILY_TOTALS_SQL, DailyTotals, daily_totals_refresh


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_totals_of_whole_tables(spark, folder):
    assert_same_rows(daily_totals_refresh(spark, data_dir(folder)), data_dir(folder), DAILY_TOTALS_SQL)


def test_late_lines_touch_only_their_dates(spark, tmp_path):
    base, totals = data_dir("sf0.01"), DailyTotals(spark, str(tmp_path / "totals"))
    for table in ("fact_internet_sales", "fact_finance"):
        key = "OrderDateKey" if table == "fact_internet_sales" else "DateKey"
        lines = read_table(spark, base, table)
        late = lines.where(f"{key} % 100 = 5")
        lines.exceptAll(late).write.parquet(str(tmp_path / "first" / f"{table}.parquet"))
        late.write.parquet(str(tmp_path / "late" / f"{table}.parquet"))
    growing = str(tmp_path / "first")
    totals.take_in(growing, max_files_per_trigger=1)
    batches = {r[0] for r in spark.read.parquet(f"{totals.root}/partial/table_name=fact_finance").select("batch").collect()}
    for table in ("fact_internet_sales", "fact_finance"):
        spark.read.parquet(str(tmp_path / "late" / f"{table}.parquet")).write.mode("append").parquet(f"{growing}/{table}.parquet")
    totals.take_in(growing).take_in(growing)
    partial = spark.read.parquet(f"{totals.root}/partial/table_name=fact_finance")
    added = partial.where(~partial["batch"].isin(batches)).select("TotalDate").distinct().collect()
    assert {r[0].day for r in added} == {5}
    assert_same_rows(totals.daily(), base, DAILY_TOTALS_SQL)
    months = {tuple(r)[:2]: r[-1] for r in R.sales_by_month(spark, base).collect()}
    assert {(r[0], r[2]): r[-1] for r in totals.by("month", "fact_internet_sales").collect()} == months
    years = totals.by("year", "fact_finance")
    assert years.columns == ["CalendarYear", "LineCount", "TotalAmount"] and years.count() == 5
