"""Feed checks and the stored ingest, against a sequential Python model and hand-built payloads."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow.parquet as pq
import pytest

import sequential_ingest as model
from helpers import data_dir
from starfeed.jobs import feed as FJ
from starfeed.plans import feed, posts
from starfeed.sources.schemas import PAYLOAD_SCHEMA

UTC = dt.timezone.utc


def payload_rows(folder):
    table = pq.read_table(os.path.join(data_dir(folder), "post_payloads.parquet"))
    rows = table.to_pylist()
    for r in rows:
        r["fetched_at"] = r["fetched_at"].astimezone(UTC).replace(tzinfo=None)
    return rows


def naive(ts):
    return None if ts is None else (ts.astimezone(UTC).replace(tzinfo=None) if ts.tzinfo else ts)


def make_payloads(spark, items):
    """Payload rows built by hand for the tests (made up, not real feed data)."""
    base = dt.datetime(2025, 3, 1, tzinfo=UTC)
    rows = []
    for i, item in enumerate(items, start=1):
        status, body = item if isinstance(item, tuple) else (200, item)
        text = body if isinstance(body, str) or body is None else json.dumps(body)
        rows.append((i, f"https://feed.test/p?page={1 + i % 2}", base + dt.timedelta(hours=i), status,
                     "application/json", text, None if status == 200 else f"{status} Error"))
    return spark.createDataFrame(rows, PAYLOAD_SCHEMA)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_replayed_plans_agree_with_the_stored_job(spark, folder):
    p = FJ._payloads(spark, data_dir(folder))
    want_posts, want_audit, _ = model.replay_changed(payload_rows(folder))
    assert posts.replayed_posts(p).count() == len(want_posts)
    log = posts.replayed_audit_log(p).collect()
    assert [(r["id"], r["records_inserted"], r["records_updated"], r["status"]) for r in log] == [
        (w["id"], w["records_inserted"], w["records_updated"], w["status"]) for w in want_audit]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_overwrite_run_matches_sequential_model(spark, folder, tmp_path):
    want = model.replay_overwrite(payload_rows(folder))
    got = FJ.ingest_posts_overwrite_run(spark, data_dir(folder), location=str(tmp_path / "ow")).collect()
    assert {r["id"]: (r["user_id"], r["title"], r["body"], r["fetched_at"]) for r in got} == want


@pytest.mark.parametrize("folder,limit", [("sf0.01", None), ("odd", None), ("odd", 3)])
def test_soft_delete_matches_model(spark, folder, limit):
    want = model.soft_delete(payload_rows(folder))
    p = FJ._payloads(spark, data_dir(folder))
    # A limit of 3 rows per page splits every page into ordered chunks.
    got = (posts.posts_soft_delete(p) if limit is None else posts.posts_soft_delete(p, limit)).collect()
    assert {r["id"]: (r["home_url"], r["is_deleted"], naive(r["deleted_at"])) for r in got} == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_element_checks_match_model(spark, folder):
    rows = model.distinct_runs(payload_rows(folder))
    p = FJ._payloads(spark, data_dir(folder))
    checks = {r["payload_id"]: (r["n_records"], r["error"]) for r in feed.ingest_payload_check(p).collect()}
    want_validate, want_project, exploded = {}, {}, {}
    for r in rows:
        err, doc = model.payload_error(r)
        assert checks[r["payload_id"]] == ((len(doc), None) if err is None else (None, err))
        if err:
            continue
        ids = [e["id"] for e in doc if isinstance(e, dict) and "id" in e and model.is_int(e["id"])]
        for pos, e in enumerate(doc):
            exploded[(r["payload_id"], pos)] = e
            errors = model.element_errors(e)
            if isinstance(e, dict) and model.is_int(e.get("id")) and ids.count(e["id"]) > 1:
                errors = sorted(errors + ["duplicate_id"])
            if errors:
                want_validate[(r["payload_id"], pos)] = errors
            else:
                want_project[(r["payload_id"], pos)] = (e["id"], e["userId"], e["title"], e["body"])
    got_validate = {(r["payload_id"], r["pos"]): list(r["errors"]) for r in feed.ingest_validate(p).collect()}
    assert got_validate == want_validate
    got_project = {(r["payload_id"], r["pos"]): (r["id"], r["user_id"], r["title"], r["body"])
                   for r in feed.ingest_project(p).collect()}
    assert got_project == want_project

    def typed(v):
        if isinstance(v, dict):
            return ("obj", tuple(sorted((k, typed(x)) for k, x in v.items())))
        if isinstance(v, list):
            return ("arr", tuple(typed(x) for x in v))
        return (type(v).__name__, v)

    got_records = {(r["payload_id"], r["pos"]): typed(json.loads(r["record"]))
                   for r in feed.ingest_explode(p).collect()}
    assert got_records == {k: typed(v) for k, v in exploded.items()}


def test_validation_rules_on_hand_built_records(spark):
    # Made-up records, one per rule.
    items = [[{"id": 1, "userId": 2, "title": "a", "body": "b", "extra": [1]},
              {"id": "7", "userId": 2, "title": "a", "body": "b"},
              {"id": 7.0, "userId": True, "title": None, "body": 5},
              {"id": 3000000000, "userId": 0, "title": "", "body": "  X "},
              {"userId": 2, "title": "a"},
              5, {"id": 9, "userId": 2, "title": "a", "body": "b"},
              {"id": 9, "userId": 3, "title": "c", "body": "d"},
              {"id": 99999999999999999999, "userId": 1, "title": "t", "body": "b"}]]
    p = make_payloads(spark, items)
    got = {r["pos"]: list(r["errors"]) for r in feed.ingest_validate(p).collect()}
    assert got == {
        1: ["type_id"],
        2: ["null_title", "type_body", "type_id", "type_userId"],
        3: ["range_id", "range_userId"],
        4: ["missing_body", "missing_id"],
        5: ["not_object"],
        6: ["duplicate_id"],
        7: ["duplicate_id"],
        8: ["range_id"],
    }
    projected = feed.ingest_project(p).collect()
    assert [(r["pos"], r["id"], r["user_id"], r["title"], r["body"]) for r in projected] == [(0, 1, 2, "a", "b")]
    constraints = {(r["rule"]): r["n_rows"] for r in feed.ingest_constraints(p).collect()}
    assert constraints == {"not_null_id": 2, "not_null_user_id": 1, "not_null_title": 2, "not_null_body": 2,
                           "primary_key_id": 2}


def test_payload_classification(spark):
    # Made-up payload bodies covering each verdict.
    items = [[], (500, None), (200, None), '{"id": 1}', '[{"id": 1}', '[{"a": 1, "a": 2}]', "null", "  [1, 2]\n",
             '"text"']
    p = make_payloads(spark, items)
    got = {r["payload_id"]: (r["n_records"], r["error"]) for r in feed.ingest_payload_check(p).collect()}
    assert got == {1: (0, None), 2: (None, "fetch_failed"), 3: (None, "fetch_failed"), 4: (None, "not_a_list"),
                   5: (None, "invalid_json"), 6: (None, "invalid_json"), 7: (None, "not_a_list"), 8: (2, None),
                   9: (None, "not_a_list")}


def post(i, user=1, title="t", body="b"):
    return {"userId": user, "id": i, "title": title, "body": body}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_poll_health_matches_model(spark, folder):
    want = model.poll_health(payload_rows(folder))
    got = feed.feed_poll_health(FJ._payloads(spark, data_dir(folder))).collect()
    assert {r[0]: (r[1], r[2], r[3], r[4], naive(r[5])) for r in got} == want
    assert all(r[1] == r[2] + r[3] + r[4] for r in got)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_distinct_estimates_within_bounds(spark, folder):
    rows = payload_rows(folder)
    exact = {}
    for r in model.distinct_runs(rows):
        err, doc = model.payload_error(r)
        if err:
            continue
        ids = [e["id"] for e in doc if isinstance(e, dict) and "id" in e and model.is_int(e["id"])]
        for e in doc:
            if not model.element_errors(e) and ids.count(e["id"]) == 1:
                day = r["fetched_at"].date()
                posts_, users = exact.setdefault(day, (set(), set()))
                posts_.add(e["id"])
                users.add(e["userId"])
    got = {r[0]: (r[1], r[2]) for r in feed.feed_daily_distinct_approx(FJ._payloads(spark, data_dir(folder))).collect()}
    assert set(got) == set(exact)
    for day, (p_est, u_est) in got.items():
        for est, true in ((p_est, len(exact[day][0])), (u_est, len(exact[day][1]))):
            assert abs(est - true) <= (2 if true < 100 else 0.05 * true)


@pytest.mark.parametrize("folder", ["odd"])
def test_edit_activity_matches_model(spark, folder):
    from collections import defaultdict

    _, _, changes = model.replay_changed(payload_rows(folder))
    want = defaultdict(lambda: [0, 0, set()])
    for _, ts, pid, action, user, _, _ in changes:
        cell = want[(user, dt.date(ts.year, ts.month, 1))]
        cell[0 if action == "insert" else 1] += 1
        cell[2].add(pid)
    got = posts.posts_edit_activity(FJ._payloads(spark, data_dir(folder))).collect()
    assert {(r[0], r[1]): (r[2], r[3], r[4]) for r in got} == {k: (v[0], v[1], len(v[2])) for k, v in want.items()}
