"""Feed ingest at its edges; all posts and payloads are made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from starfeed.functions import feedjson as J
from starfeed.jobs import feed as FJ
from starfeed.plans import feed
from starfeed.sources.fetch import fetch_payloads, land_payloads, landed_payloads
from starfeed.sources.schemas import PAYLOAD_SCHEMA


def payload(number, hour, body, post=1):
    text = body if body[:1] in "[{" else json.dumps([{"userId": 1, "id": post, "title": "t", "body": body}])
    at = dt.datetime(2025, 1, 1, hour, tzinfo=dt.timezone.utc)
    return number, "http://feed.example/1", at, 200, "application/json", text, None


def test_text_after_a_complete_value_is_broken_json(spark):
    bodies = {"[1]": None, "[1] x": "invalid_json", "[1]]": "invalid_json", "[1][2]": "invalid_json", "[1],2": "invalid_json",
              " [ ] \n": None, '{"a": 1}': "not_a_list", "[1": "invalid_json", '["]"]': None, "[null]": None}
    rows = [(i, *payload(i, 1, "[]")[1:5], body, None) for i, body in enumerate(bodies)]
    checked = feed.ingest_payload_check(spark.createDataFrame(rows, PAYLOAD_SCHEMA))
    assert [r["error"] for r in checked.orderBy("payload_id").collect()] == list(bodies.values())


def test_very_long_integers_are_out_of_range_and_can_repeat(spark):
    post = {"id": 10**40, "userId": 1, "title": "t", "body": "b"}
    rows = [payload(1, 1, json.dumps([post, post, post | {"id": 5, "userId": 10**45}]))]
    errors = [r["errors"] for r in feed.ingest_validate(spark.createDataFrame(rows, PAYLOAD_SCHEMA)).collect()]
    assert errors == [["duplicate_id", "range_id"]] * 2 + [["range_userId"]]


def test_polls_into_one_folder_get_their_own_ids(spark, tmp_path):
    spark.createDataFrame([payload(7, 1, "[]")], PAYLOAD_SCHEMA).write.parquet(f"{tmp_path}/post_payloads.parquet")
    target = f"{tmp_path}/landing"
    assert landed_payloads(spark, target).count() == 0
    fetched = fetch_payloads(spark.createDataFrame([(8, "u"), (9, "v")], "payload_id long, source_url string"),
                             getter=lambda url, timeout: (200, None, f"[{len(url)}]", None))
    land_payloads(fetched, target)
    FJ.ingest_fetch_land(spark, str(tmp_path), location=target, timeout=0.1)
    assert sorted(r[0] for r in landed_payloads(spark, target).select("payload_id").collect()) == [8, 9, 10]


def test_log_and_table_queries_read_a_stored_ingest(spark, tmp_path):
    spark.createDataFrame([payload(1, 1, "old"), payload(2, 2, "new", post=2)],
                          PAYLOAD_SCHEMA).write.parquet(f"{tmp_path}/post_payloads.parquet")
    base, location = str(tmp_path), f"{tmp_path}/store"
    FJ.ingest_posts_run(spark, base, location=location, dag_id="kept")
    assert [r["dag_id"] for r in FJ.ingest_recent_runs(spark, base, location=location).collect()] == ["kept"] * 2
    for query in (FJ.ingest_table_check, FJ.posts_by_user, FJ.ingest_run_summary):
        stored = query(spark, base, location=location).collect()
        assert stored and stored == query(spark, base).collect()


def test_very_long_text_is_no_broken_json(spark):
    row = spark.range(1).select(F.concat(F.lit('[{"id": 1, "title": "'), F.repeat(F.lit("x"), 21_000_000), F.lit('"}]'))
                                .alias("payload"))
    assert row.select(F.size(J.as_array(J.parse(F.col("payload"))))).first()[0] == 1


def test_long_numbers_and_deep_arrays_are_no_broken_json(spark):
    bodies = ['[{"id": 1, "n": ' + "9" * 1200 + "}]", '[{"id": 1, "n": 0.' + "3" * 5000 + "}]", "[" * 900 + "]" * 900]
    rows = [payload(i, 1, body) for i, body in enumerate(bodies)]
    assert [r["n_records"] for r in feed.ingest_payload_check(spark.createDataFrame(rows, PAYLOAD_SCHEMA)).collect()] == [1, 1, 1]
    # Deeper nesting than the parser can take is a broken payload, not a failed job.
    deep = spark.createDataFrame([payload(9, 1, "[" * 50_000 + "]" * 50_000)], PAYLOAD_SCHEMA)
    assert feed.ingest_payload_check(deep).first()["error"] == "invalid_json"


def test_only_plain_json_is_accepted(spark):
    rows = spark.createDataFrame([("['a']",), ("[NaN]",), ("{a: 1}",), ("[01]",)], "payload string")
    assert rows.where(J.parse(F.col("payload")).isNotNull()).isEmpty()
