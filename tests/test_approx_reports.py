"""Approximate reports against exact answers computed by DuckDB, within their stated error bounds."""

from __future__ import annotations

from collections import defaultdict

import pytest

from helpers import data_dir, duckdb_rows
from starfeed.jobs import reports as R
from starfeed.plans import customers
from starfeed.sources.warehouse import Warehouse


def within(est, exact, rel):
    return abs(est - exact) <= (2 if exact < 100 else rel * exact)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cohort_estimates(spark, folder):
    base = data_dir(folder)
    _, exact = duckdb_rows(base, """
        SELECT year(DateFirstPurchase), month(DateFirstPurchase), monthname(DateFirstPurchase),
               COUNT(DISTINCT CustomerKey)
        FROM dim_customer WHERE DateFirstPurchase BETWEEN DATE '2021-01-01' AND DATE '2025-12-31'
        GROUP BY 1, 2, 3""")
    want = {(y, m): (name, n) for y, m, name, n in exact}
    got = {(r[0], r[1]): (r[2], r[3]) for r in R.customers_by_first_purchase_approx(spark, base).collect()}
    assert set(got) == set(want)
    for k, (name, est) in got.items():
        assert name == want[k][0] and within(est, want[k][1], 0.02)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_respondent_estimates(spark, folder):
    base = data_dir(folder)
    _, exact = duckdb_rows(base, """
        SELECT CASE WHEN 2026 - year(c.BirthDate) < 16 THEN '<16' WHEN 2026 - year(c.BirthDate) <= 25 THEN '16-25'
                    WHEN 2026 - year(c.BirthDate) <= 40 THEN '26-40' ELSE '>40' END, c.Gender,
               COUNT(DISTINCT f.CustomerKey)
        FROM fact_survey_response f JOIN dim_customer c ON f.CustomerKey = c.CustomerKey GROUP BY 1, 2""")
    want = {(a, g): n for a, g, n in exact}
    got = {(r[0], r[1]): r[2] for r in R.survey_age_gender_approx(spark, base).collect()}
    assert set(got) == set(want)
    assert all(within(est, want[k], 0.02) for k, est in got.items())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_days_to_ship_quantiles_have_ranks_near_the_exact_ones(spark, folder):
    base = data_dir(folder)
    _, rows = duckdb_rows(base, """
        SELECT t.SalesTerritoryGroup, date_diff('day', CAST(f.OrderDate AS DATE), CAST(f.ShipDate AS DATE))
        FROM fact_internet_sales f JOIN dim_sales_territory t ON f.SalesTerritoryKey = t.SalesTerritoryKey
        WHERE f.ShipDate IS NOT NULL""")
    values = defaultdict(list)
    for g, d in rows:
        values[g].append(d)
    got = R.sales_days_to_ship_quantiles(spark, base).collect()
    assert {r[0] for r in got} == set(values)
    for g, p50, p90, lines in got:
        v = sorted(values[g])
        n = len(v)
        assert lines == n
        for q, est in ((0.5, p50), (0.9, p90)):
            assert est in v
            first, last = v.index(est) + 1, n - v[::-1].index(est)
            target = q * n
            assert first - 0.01 * n <= target + 1 and last + 0.01 * n >= target


@pytest.mark.parametrize("folder,lg_k", [("sf0.01", 16), ("odd", 16), ("sf0.1", 12)])
def test_audience_overlaps(spark, folder, lg_k):
    """With 2^12 entries an estimate may be off by four standard errors of 1.6 % of either audience."""
    w = Warehouse(spark, data_dir(folder))
    _, exact = duckdb_rows(data_dir(folder), customers.AUDIENCE_OVERLAP_EXACT_SQL)
    want = {(a, b): (shared, either) for a, b, shared, either in exact}
    rows = customers.survey_audience_overlap(w.fact_survey_response, w.dim_customer, lg_k).collect()
    assert len(rows) == len(want) and {(r[0], r[1]) for r in rows} == set(want)
    for a, b, shared, either in rows:
        allowed = max(2, (0.02 if lg_k == 16 else 0.064) * want[a, b][1])
        assert shared >= 0 and abs(shared - want[a, b][0]) <= allowed and abs(either - want[a, b][1]) <= allowed
