"""Jobs that write tables: what they write, and that they never replace existing data."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException

from helpers import assert_same_rows, data_dir
from starfeed.jobs import feed as FJ
from starfeed.jobs import reports as R
from starfeed.jobs import warehouse as W
from starfeed.plans import clean, feed
from starfeed.plans.posts import store_reconcile
from starfeed.sources.schemas import WAREHOUSE_SCHEMAS
from starfeed.sources.warehouse import table_path


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_calendar_build_writes_the_dimension_once(spark, tmp_path):
    base = data_dir("sf0.001")
    target = str(tmp_path / "dim_date")
    written = W.calendar_build(spark, base, location=target)
    assert rows(written) == rows(R.calendar_preview(spark, base))
    assert written.count() % 365 in (0, 1, 2, 3, 4, 5)
    with pytest.raises(AnalysisException):
        W.calendar_build(spark, base, location=target)


def test_report_suite_writes_every_report(spark, tmp_path):
    base = data_dir("sf0.001")
    summary = {r["report"]: (r["location"], r["rows"]) for r in
               W.warehouse_reports_run(spark, base, location=str(tmp_path / "reports")).collect()}
    assert set(summary) == set(W.SUITE)
    for name, (location, n) in summary.items():
        assert spark.read.parquet(location).count() == n == W.SUITE[name](spark, base).count(), name


def test_report_suite_goes_on_when_a_ratio_does_not_fit_its_column(spark, tmp_path, monkeypatch):
    base = str(tmp_path / "warehouse")
    rows_of = {"dim_product": dict(ProductKey=1, EnglishProductName="p", SafetyStockLevel=1),
               "fact_product_inventory": dict(ProductKey=1, UnitsBalance=2_000_000)}
    for name, row in rows_of.items():
        schema = WAREHOUSE_SCHEMAS[name]
        spark.createDataFrame([tuple(row.get(c) for c in schema.names)], schema).write.parquet(table_path(base, name))
    suite = {name: W.SUITE[name] for name in ("inventory_safety_stock", "inventory_slowest_movers")}
    monkeypatch.setattr(W, "SUITE", suite)
    summary = W.warehouse_reports_run(spark, base, location=str(tmp_path / "reports")).collect()
    assert {r["report"]: r["rows"] for r in summary} == dict.fromkeys(suite, 1)


def test_quarantine_holds_the_bad_elements(spark, tmp_path):
    base = data_dir("odd")
    target = str(tmp_path / "bad_records")
    stored = FJ.ingest_validate(spark, base, quarantine=target)
    assert rows(stored) == rows(feed.ingest_validate(FJ._payloads(spark, base)))
    assert stored.count() > 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_clean_load_accounts_for_every_row(spark, tmp_path, folder):
    base, target = data_dir(folder), str(tmp_path / "clean")
    assert_same_rows(W.warehouse_clean_load(spark, base, location=target), base, clean.WAREHOUSE_CLEAN_LOAD_SQL)
    faulty = spark.read.parquet(f"{target}/quarantine/fact_internet_sales.parquet")
    assert faulty.where("size(faults) = 0").isEmpty()


def test_stored_posts_and_run_log_agree(spark, tmp_path):
    base, location = data_dir("sf0.01"), str(tmp_path / "store")
    found = FJ.ingest_store_reconcile(spark, base, location).collect()
    assert found and all(r["consistent"] for r in found)
    assert sum(r["posts_ingested"] for r in found) == FJ.ingest_posts_run(spark, base, location).count()
    assert FJ.store_reconcile(spark, location).collect() == found


def test_a_lost_post_shows_up_in_the_reconciliation(spark):
    log = spark.sql("SELECT timestamp'2024-05-01 10:00:00' run_at, 2L records_inserted, 0L records_updated")
    posts = spark.sql("SELECT timestamp'2024-05-01 10:00:00' ingested_at, cast(null as timestamp) updated_at")
    assert [tuple(r)[1:] for r in store_reconcile(posts, log).collect()] == [(2, 1, 0, 0, False)]
