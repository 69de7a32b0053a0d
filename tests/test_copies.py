"""Counting copies of whole rows, on small rows made up for the tests."""

from __future__ import annotations

import pytest
from starfeed.plans import clean
from starfeed.sources.schemas import WAREHOUSE_SCHEMAS


@pytest.fixture
def tables(spark):
    """Every warehouse table with one row of nulls."""
    return {name: spark.createDataFrame([(None,) * len(schema)], schema) for name, schema in WAREHOUSE_SCHEMAS.items()}


def aggregated_before_shuffle(df) -> bool:
    """True if rows are aggregated between the scan and the first exchange."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return "HashAggregate" in plan[plan.rindex("Exchange "):]


def test_clean_load_deals_rows_before_it_looks_for_copies(spark, tables):
    unknown = spark.createDataFrame([], "table_name string, column_name string, key bigint")
    assert not aggregated_before_shuffle(clean.checked_rows("fact_call_center", tables["fact_call_center"], unknown))
