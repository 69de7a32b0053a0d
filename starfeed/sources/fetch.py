"""Fetch feed pages over HTTP on the executors and land each response as a payload row.

Spark may run a task twice, so a fetch is a side effect that must happen
once: responses are landed (written) before anything reads them, and every
later step works on the landed rows.
"""

from __future__ import annotations

import datetime as dt
import sys
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starfeed.operators.sequence import number_rows
from starfeed.sources.folders import exists
from starfeed.sources.schemas import PAYLOAD_SCHEMA

DEFAULT_TIMEOUT_S = 30


def http_get(url: str, timeout: float) -> tuple[int | None, str | None, str | None, str | None]:
    """One GET: (status, content type, body, error). A 4xx or 5xx status is an error;
    status 0 means no HTTP response arrived (network failure or timeout)."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            body = resp.read().decode("utf-8", errors="replace")
            status = getattr(resp, "status", None) or 200
            return status, resp.headers.get("Content-Type"), body, None
    except urllib.error.HTTPError as exc:
        return exc.code, exc.headers.get("Content-Type") if exc.headers else None, None, \
            f"{exc.code} Error for url: {url}"
    except (urllib.error.URLError, OSError, ValueError) as exc:
        return 0, None, None, f"{type(exc).__name__}: {exc}"


def fetch_payloads(urls: DataFrame, timeout: float = DEFAULT_TIMEOUT_S,
                   getter: Callable[[str, float], tuple] | None = None, requests_at_once: int = 32) -> DataFrame:
    """One payload row per row of ``urls`` (columns ``payload_id``, ``source_url``), fetched in parallel.

    The URLs are spread over ``requests_at_once`` partitions. Each partition fetches its own URLs with ``getter`` (default: :func:`http_get`).
    """
    # Ship this module's code with the task, so executors need no install of the package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    get = getter or http_get

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for pid, url in zip(batch["payload_id"], batch["source_url"]):
                fetched_at = pd.Timestamp(dt.datetime.now(dt.timezone.utc))
                status, ctype, body, error = get(url, timeout)
                rows.append((pid, url, fetched_at, status, ctype, body, error))
            yield pd.DataFrame(rows, columns=PAYLOAD_SCHEMA.names)

    spread = urls.select("payload_id", "source_url").repartition(requests_at_once, "source_url")
    return spread.mapInPandas(fetch, PAYLOAD_SCHEMA)


def landed_payloads(spark: SparkSession, location: str) -> DataFrame:
    """The rows landed in ``location`` so far; none if the folder does not exist yet."""
    return spark.read.schema(PAYLOAD_SCHEMA).parquet(location) if exists(spark, location) else spark.createDataFrame([], PAYLOAD_SCHEMA)


def land_payloads(fetched: DataFrame, location: str) -> DataFrame:
    """Append fetched rows to the landing folder and return what was landed."""
    fetched.write.mode("append").parquet(location)
    return fetched.sparkSession.read.schema(PAYLOAD_SCHEMA).parquet(location)


def poll_urls(pages: DataFrame, poll_id_base: int = 0) -> DataFrame:
    """One URL row per distinct ``source_url`` of ``pages``, with new payload ids after ``poll_id_base``."""
    distinct = pages.select("source_url").distinct()
    return number_rows(distinct, [F.col("source_url")], poll_id_base, "payload_id").select(
        "payload_id", "source_url")
