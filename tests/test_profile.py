"""Column profiles against one DuckDB query per column."""

from __future__ import annotations

import os

import duckdb
import pytest

from helpers import TABLES, data_dir
from starfeed.jobs.warehouse import warehouse_profile
from starfeed.plans.profile import profile_columns


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_profile_counts_every_column_exactly(spark, folder):
    rows = {(r["table_name"], r["column_name"]): r for r in warehouse_profile(spark, data_dir(folder)).collect()}
    want = {}
    for table in TABLES:
        source = f"'{os.path.join(data_dir(folder), table)}.parquet'"
        for column, kind in [r[:2] for r in duckdb.sql(f"DESCRIBE SELECT * FROM {source}").fetchall()]:
            want[table, column] = kind, duckdb.sql(
                f'WITH v AS (SELECT "{column}" AS v, count(*) AS n FROM {source} GROUP BY 1) '
                "SELECT coalesce(sum(n), 0), coalesce(sum(n) FILTER (WHERE v IS NULL), 0), count(v), "
                "coalesce(max(n) FILTER (WHERE v IS NOT NULL), 0), min(v), max(v) FROM v").fetchall()[0]
    assert set(rows) == set(want)
    for key, (kind, expected) in want.items():
        assert tuple(rows[key])[2:6] == expected[:4], key
        if kind in ("VARCHAR", "BIGINT", "INTEGER", "DATE"):
            assert tuple(rows[key])[6:] == tuple(None if v is None else str(v) for v in expected[4:]), key


def test_empty_tables_and_odd_values(spark):
    df = spark.createDataFrame([("a" * 100, 0.0), ("a" * 99 + "b", -0.0), ("\u00e9", None), ("e\u0301", 1.5), ("", 1.5)], "`a.b` string, x double")
    profiles = {r["column_name"]: tuple(r)[2:6] for r in profile_columns(df, "t").collect()}
    assert profiles == {"a.b": (5, 0, 5, 1), "x": (5, 1, 2, 2)}
    assert [tuple(r) for r in profile_columns(df.limit(0), "t").collect()] == [("t", c, 0, 0, 0, 0, None, None) for c in ("a.b", "x")]
