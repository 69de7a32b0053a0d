"""Carried-forward rows and the order backlog on small tables with a hot key and odd dates."""

from __future__ import annotations

import datetime as dt
import random

from starfeed.operators.asof import carried_forward
from starfeed.plans.sales import sales_open_orders_by_day

START = dt.date(2024, 1, 1)


def test_last_known_rows_are_carried_forward(spark):
    rng = random.Random(4)
    rows = {(1 if rng.random() < 0.7 else rng.randrange(2, 9), START + dt.timedelta(rng.randrange(400))): rng.randrange(-5, 50)
            for _ in range(600)}
    dates = [START + dt.timedelta(rng.randrange(-20, 450)) for _ in range(40)] * 2
    df = spark.createDataFrame([(*k, v) for k, v in rows.items()] + [(3, None, 1)], "key int, at date, v int").repartition(7)
    want = set()
    for date in dates:
        for key in {k for k, _ in rows}:
            known = [at for k, at in rows if k == key and at <= date]
            if known:
                want.add((date, key, max(known), rows[key, max(known)]))
    found = [tuple(r) for r in carried_forward(df, "key", "at", ["v"], dates).collect()]
    assert len(found) == len(want) and set(found) == want
    assert carried_forward(df, "key", "at", ["v"], []).count() == 0


def test_backlog_counts_unshipped_and_wrongly_dated_lines(spark):
    def at(day, hour=0):
        return None if day is None else dt.datetime.combine(START + dt.timedelta(day), dt.time(hour))

    lines = [("a", at(0, 23), at(2, 1)), ("a", at(0, 1), at(3)), ("b", at(1), None), ("b", at(1), at(1)),
             ("c", at(2), at(0)), ("d", at(-40), at(1)), ("e", at(1), at(1, 5)), ("e", at(1), at(1, 5)), ("f", at(9), at(10))]
    df = spark.createDataFrame(lines, "SalesOrderNumber string, OrderDate timestamp_ntz, ShipDate timestamp_ntz")
    days = sales_open_orders_by_day(df, (START, START + dt.timedelta(4))).collect()
    assert [tuple(r)[1:] for r in days] == [(1, 0, 2), (2, 2, 2), (1, 1, 2), (0, 1, 1), (0, 0, 1)]
