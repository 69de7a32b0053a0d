"""Schema drift and outages of a feed against plain computations over each page's payloads in order."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest

from helpers import data_dir
from starfeed.jobs import feed as J
from starfeed.operators.intervals import overlapping
from starfeed.plans.feed import classify_payloads, feed_schema_drift
from starfeed.plans.posts import feed_outages, posts_live_during_outages, posts_soft_delete
from starfeed.sources.schemas import PAYLOAD_SCHEMA
from starfeed.sources.warehouse import read_table

TYPES = {bool: "boolean", int: "integer", float: "number", str: "string", list: "array", dict: "object", type(None): "null"}
SPEC = {"id": ["integer"], "userId": ["integer"], "title": ["string"], "body": ["string"]}


def parsed(payload):
    try:
        return json.loads(payload)
    except (TypeError, ValueError):
        return None


def expected_drift(payloads):
    out, before = set(), {}
    for r in sorted(set(payloads), key=lambda r: (r["source_url"], r["fetched_at"], r["payload_id"])):
        records = parsed(r["payload"]) if r["http_status"] == 200 else None
        objects = [o for o in records if isinstance(o, dict)] if isinstance(records, list) else []
        if not objects:
            continue
        now = {}
        for o in objects:
            for name, value in o.items():
                now.setdefault(name, set()).add(TYPES[type(value)])
        old = before.get(r["source_url"])
        for name in set(now) | set(old or ()) if old is not None else ():
            a, b = sorted(old.get(name, ())), sorted(now.get(name, ()))
            if a != b:
                change = "appeared" if not a else "vanished" if not b else "type_changed"
                out.add((r["source_url"], r["payload_id"], name, change, tuple(a), tuple(b), name in SPEC and b != SPEC[name]))
        before[r["source_url"]] = now
    return out


def as_set(rows):
    found = [tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in rows]
    assert len(found) == len(set(found))
    return set(found)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_drift_of_the_landed_feed(spark, folder):
    payloads = read_table(spark, data_dir(folder), "post_payloads").drop("content_type", "error").collect()
    assert as_set(J.feed_schema_drift(spark, data_dir(folder)).collect()) == expected_drift(payloads)


def made_up_payloads(rng, n):
    """Polls of four pages, made up for the test; page 0 gets most of them."""
    rows = []
    for i in range(n):
        page = f"page {max(0, rng.randrange(-6, 4))}"
        at = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=rng.randrange(8000))
        records = [{"id": k, "userId": 1, "title": "t", "body": "b"} for k in rng.sample(range(1, 30), rng.randint(0, 6))]
        for o in records:
            if rng.random() < 0.1:
                o[rng.choice(["extra", "a.b", "title"])] = rng.choice([1, 2.5, 7.0, None, True, [1], {"x": 1}, "s", 10**30, 1e300])
            if rng.random() < 0.05:
                del o["body"]
        broken = rng.random() < 0.3
        rows.append((i, page, at, 500 if broken else 200, None, None if broken else json.dumps(records + rng.choice([[], [5]])), None))
    return rows


@pytest.fixture(scope="module")
def payloads(spark):
    return spark.createDataFrame(made_up_payloads(random.Random(3), 250), PAYLOAD_SCHEMA).cache()


@pytest.mark.parametrize("max_rows", [2_000_000, 4])
def test_drift_with_hot_pages(payloads, max_rows):
    found = as_set(feed_schema_drift(payloads, max_rows_per_page=max_rows).collect())
    assert found == expected_drift(payloads.drop("content_type", "error").collect()) and found


@pytest.mark.parametrize("max_rows", [2_000_000, 4])
def test_posts_live_during_outages(payloads, max_rows):
    polls = sorted(classify_payloads(payloads).select("source_url", "fetched_at", "payload_id", "run_good", "payload").collect())
    outages = set()
    for page in {p[0] for p in polls}:
        own = [p for p in polls if p[0] == page]
        for i, p in enumerate(own):
            if not p["run_good"] and (i == 0 or own[i - 1]["run_good"]):
                outages.add((page, p["fetched_at"], next((q["fetched_at"] for q in own[i:] if q["run_good"]), None)))
    assert as_set(feed_outages(classify_payloads(payloads), max_rows).collect()) == outages
    live = {}
    for p in sorted((p for p in polls if p["run_good"]), key=lambda p: p["fetched_at"], reverse=True):
        live.update({o["id"]: p["fetched_at"] for o in json.loads(p["payload"])})
    far = dt.datetime(9999, 1, 1)
    want = {(page, start, end, post["id"], live[post["id"]]) for post in posts_soft_delete(payloads).collect()
            for page, start, end in outages if page == post["home_url"]
            and max(start, live[post["id"]]) < min(end or far, post["deleted_at"] or far)}
    assert as_set(posts_live_during_outages(payloads, max_rows).collect()) == want and want


def test_overlaps_with_one_very_long_interval_and_one_hot_key(spark):
    rng, zero = random.Random(7), dt.datetime(2025, 1, 1)

    def side(n):
        rows = [("hot", zero, None), ("hot", zero + dt.timedelta(days=5), zero + dt.timedelta(days=5))]
        for _ in range(n):
            start = zero + dt.timedelta(hours=rng.randrange(9000))
            rows.append((rng.choice(["hot", "hot", "a"]), start, rng.choice([None, start + dt.timedelta(hours=rng.randrange(900))])))
        return [(i, *r) for i, r in enumerate(rows)]

    left, right, far = side(60), side(60), dt.datetime(9999, 1, 1)
    want = {(a[0], b[0]) for a in left for b in right if a[1] == b[1] and max(a[2], b[2]) < min(a[3] or far, b[3] or far)}
    frames = [spark.createDataFrame(rows, f"{s} int, key string, {s}_start timestamp, {s}_end timestamp")
              for rows, s in ((left, "left"), (right, "right"))]
    found = [tuple(r) for r in overlapping(*frames, "key").select("left", "right").collect()]
    assert len(found) == len(want) and set(found) == want
