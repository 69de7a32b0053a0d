"""The ingest of feeds that are described by their fields, on payloads made up for these tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from starfeed.functions.feedspec import FeedSpec, Field
from starfeed.jobs.feed import ingest_feed_run
from starfeed.sources.schemas import PAYLOAD_SCHEMA


def at(hour):
    return dt.datetime(2024, 5, 1, hour, tzinfo=dt.timezone.utc)


def landed(spark, folder, bodies):
    rows = [(n, "https://feed.test/1", at(n), 200, "application/json", b if isinstance(b, str) else json.dumps(b), None)
            for n, b in enumerate(bodies, 1)]
    df = spark.createDataFrame(rows, PAYLOAD_SCHEMA)
    df.write.parquet(f"{folder}/post_payloads.parquet")
    return str(folder)


def record(**changes):
    return {"id": 1, "userId": 5, "title": "a", "body": "left out", **changes}


@pytest.mark.parametrize("key,compared", [("other", ("label",)), ("label", ("label",)), ("product", ("other",))])
def test_wrong_descriptions_are_refused(key, compared):
    with pytest.raises(ValueError):
        FeedSpec((Field("sku", "product", "integer"), Field("label", "label", "string")), key, compared)
