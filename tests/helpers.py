"""Test-data folders, a DuckDB query runner and a comparison of its rows with Spark's."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

TABLES = ["fact_internet_sales", "fact_product_inventory", "fact_finance", "fact_call_center",
          "fact_survey_response", "fact_sales_quota", "fact_order_credit", "dim_product", "dim_customer", "dim_employee",
          "dim_sales_territory", "dim_organization", "post_payloads"]


def data_dir(name: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


def duckdb_rows(base_dir: str, sql: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def as_multiset(rows):
    from collections import Counter

    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_df, base_dir: str, sql: str):
    """The DataFrame and the DuckDB query return the same columns and the same multiset of rows."""
    cols, expected = duckdb_rows(base_dir, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = [tuple(r) for r in spark_df.collect()]
    a, b = as_multiset(got), as_multiset(expected)
    missing = list((b - a).items())[:5]
    extra = list((a - b).items())[:5]
    assert a == b, f"missing {missing} extra {extra}"
