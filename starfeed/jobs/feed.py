"""Feed jobs: payload checks, the stored ingest runs and the reports on their results.

The stored jobs keep their tables under ``location`` (default: a fresh folder
in the session's shared checkpoint folder) through :class:`PostsStore`.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starfeed.functions.feedspec import POSTS, TAGGED_TITLES, FeedSpec
from starfeed.operators import replay
from starfeed.plans import feed, posts
from starfeed.session import new_work_folder
from starfeed.sources.tables import PostsStore, bucket_of
from starfeed.sources.warehouse import read_table

log = logging.getLogger(__name__)


def _payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "post_payloads")


def apply_payloads(store: PostsStore, payloads: DataFrame, batch_id: int = 0, dag_id: str | None = None,
                   task_id: str | None = "ingest_posts", stamp=None) -> dict:
    """Apply every payload not yet in the store's audit log as one commit; returns the run totals.

    Payloads already applied (by ``payload_id``) are skipped, so re-applying a
    batch changes nothing. Bad runs are logged as failed and change nothing.
    """
    strict = store.mode == "changed"
    classified = (feed.classify_payloads(payloads, store.spec)
                  .join(store.applied_payloads(payloads), "payload_id", "left_anti")
                  .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        records = posts.good_records(classified, strict=strict, spec=store.spec)
        cached = None
        if strict:
            result = replay.change_detecting_upsert(store.table(records), records.drop("source_url", "pos"), cache=True,
                                                    runs_at_most=classified.count(), spec=store.spec)
            table, counts, cached = result.table, result.counts, result
            buckets = result.occurrences.groupBy(bucket_of(store.spec.key)).agg(F.max(F.col("action").isNotNull()))
        else:
            table, counts = replay.overwriting_upsert(store.table(records), records.drop("source_url"), stamp)
            counts = counts.persist(StorageLevel.MEMORY_AND_DISK)
            buckets = records.select(bucket_of("id"), F.lit(True)).distinct()
        runs = posts.run_rows(classified, counts, strict=strict).persist(StorageLevel.MEMORY_AND_DISK)
        totals = runs.agg(F.count(F.lit(1)).alias("runs"),
                          F.count_if(F.col("status") == "failed").alias("failed"),
                          F.count_if((F.col("status") == "success") & (F.col("records_fetched") > 0)).alias("seen"),
                          F.coalesce(F.sum("records_inserted"), F.lit(0)).alias("inserted"),
                          F.coalesce(F.sum("records_updated"), F.lit(0)).alias("updated")).first().asDict()
        if totals["runs"]:
            touched = {bucket: changed for bucket, changed in buckets.collect()} if totals["seen"] else {}
            store.commit(table, touched, runs, batch_id, dag_id, task_id)
        if totals["failed"]:
            log.warning("%d of %d ingest runs failed; see the audit log under %s",
                        totals["failed"], totals["runs"], store.root)
        runs.unpersist()
        if cached is not None:
            cached.release()
        else:
            counts.unpersist()
        return totals
    finally:
        classified.unpersist()


def _store(spark: SparkSession, location: str | None, mode: str) -> PostsStore:
    root = location or new_work_folder(spark, f"posts-{mode}")
    return PostsStore(spark, root, mode).create_if_missing()


def ingest_posts_run(spark: SparkSession, base_dir: str, location: str | None = None,
                     dag_id: str | None = None, task_id: str | None = "ingest_posts") -> DataFrame:
    """Replay every landed payload through the change-detecting ingest; returns the posts table."""
    store = _store(spark, location, "changed")
    apply_payloads(store, _payloads(spark, base_dir), dag_id=dag_id, task_id=task_id)
    return store.posts()


def ingest_audit_log(spark: SparkSession, base_dir: str, location: str | None = None,
                     dag_id: str | None = None, task_id: str | None = "ingest_posts") -> DataFrame:
    """Replay every landed payload through the change-detecting ingest; returns its audit log."""
    store = _store(spark, location, "changed")
    apply_payloads(store, _payloads(spark, base_dir), dag_id=dag_id, task_id=task_id)
    return store.audit_log().orderBy("id")


def ingest_posts_overwrite_run(spark: SparkSession, base_dir: str, location: str | None = None) -> DataFrame:
    """Replay every landed payload through the unconditional (overwriting) ingest; returns the table."""
    store = _store(spark, location, "overwrite")
    apply_payloads(store, _payloads(spark, base_dir), task_id="ingest_posts_overwrite")
    return store.posts()


def ingest_payload_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed.ingest_payload_check(_payloads(spark, base_dir))


def ingest_explode(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed.ingest_explode(_payloads(spark, base_dir))


def ingest_validate(spark: SparkSession, base_dir: str, quarantine: str | None = None) -> DataFrame:
    """Bad elements with every broken rule; also written to a quarantine table, which is returned."""
    target = quarantine or (new_work_folder(spark, "quarantine") + "/bad_records")
    feed.ingest_validate(_payloads(spark, base_dir)).write.parquet(target)
    return spark.read.parquet(target).orderBy("payload_id", "pos")


def ingest_project(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed.ingest_project(_payloads(spark, base_dir))


def ingest_constraints(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed.ingest_constraints(_payloads(spark, base_dir))


def feed_poll_health(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed.feed_poll_health(_payloads(spark, base_dir))


def feed_daily_distinct_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed.feed_daily_distinct_approx(_payloads(spark, base_dir))


def posts_change_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return posts.posts_change_feed(_payloads(spark, base_dir))


def posts_soft_delete(spark: SparkSession, base_dir: str) -> DataFrame:
    return posts.posts_soft_delete(_payloads(spark, base_dir))


def posts_live_during_outages(spark: SparkSession, base_dir: str) -> DataFrame:
    return posts.posts_live_during_outages(_payloads(spark, base_dir))


def feed_schema_drift(spark: SparkSession, base_dir: str, spec: FeedSpec = POSTS) -> DataFrame:
    return feed.feed_schema_drift(_payloads(spark, base_dir), spec)


def posts_edit_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return posts.posts_edit_activity(_payloads(spark, base_dir))


def _audit_log(spark: SparkSession, base_dir: str, location: str | None) -> DataFrame:
    """The audit log kept under ``location``, or else the one that a replay of every landed payload gives."""
    if location:
        return PostsStore(spark, location).audit_log()
    return posts.replayed_audit_log(_payloads(spark, base_dir))


def _posts_table(spark: SparkSession, base_dir: str, location: str | None) -> DataFrame:
    """The posts table kept under ``location``, or else the one that a replay of every landed payload gives."""
    if location:
        return PostsStore(spark, location).posts()
    return posts.replayed_posts(_payloads(spark, base_dir))


def ingest_recent_runs(spark: SparkSession, base_dir: str, n: int = 5, status: str | None = None,
                       since=None, location: str | None = None) -> DataFrame:
    return posts.ingest_recent_runs(_audit_log(spark, base_dir, location), n, status, since)


def ingest_table_check(spark: SparkSession, base_dir: str, n: int = 10, user_id: int | None = None,
                       since=None, location: str | None = None) -> DataFrame:
    return posts.ingest_table_check(_posts_table(spark, base_dir, location), n, user_id, since)


def posts_by_user(spark: SparkSession, base_dir: str, location: str | None = None) -> DataFrame:
    return posts.posts_by_user(_posts_table(spark, base_dir, location))


def ingest_run_summary(spark: SparkSession, base_dir: str, location: str | None = None) -> DataFrame:
    return posts.ingest_run_summary(_audit_log(spark, base_dir, location))


def ingest_fetch_land(spark: SparkSession, base_dir: str, location: str | None = None,
                      timeout: float = 30) -> DataFrame:
    """Poll every feed page known from the landed payloads once and land the responses.

    New payload ids continue after the largest one in ``base_dir`` and in
    ``location``. Returns the landed rows.
    """
    from starfeed.sources.fetch import fetch_payloads, land_payloads, landed_payloads, poll_urls

    landed = _payloads(spark, base_dir)
    target = location or (new_work_folder(spark, "landing") + "/post_payloads")
    ids = landed.select("payload_id").union(landed_payloads(spark, target).select("payload_id"))
    last_id = ids.agg(F.coalesce(F.max("payload_id"), F.lit(0)).alias("m")).first()["m"]
    return land_payloads(fetch_payloads(poll_urls(landed, int(last_id)), timeout), target)


def store_reconcile(spark: SparkSession, location: str) -> DataFrame:
    """Check day by day that the posts table and the run log kept under ``location`` agree."""
    store = PostsStore(spark, location)
    return posts.store_reconcile(store.posts(), store.audit_log())


def ingest_store_reconcile(spark: SparkSession, base_dir: str, location: str | None = None) -> DataFrame:
    """Apply every landed payload to the tables under ``location``, then check that these agree."""
    root = location or new_work_folder(spark, "posts-changed")
    ingest_posts_run(spark, base_dir, root)
    return store_reconcile(spark, root)


def ingest_feed_run(spark: SparkSession, base_dir: str, location: str | None = None,
                    spec: FeedSpec = TAGGED_TITLES) -> DataFrame:
    """Replay every landed payload of a feed described by ``spec``; returns its keyed table.

    The table and its audit log are kept under ``location``. A run with a
    record that breaks ``spec``, or with a key twice, is logged as failed and
    changes nothing.
    """
    store = PostsStore(spark, location or new_work_folder(spark, "feed"), spec=spec).create_if_missing()
    apply_payloads(store, _payloads(spark, base_dir), task_id="ingest_feed")
    return store.posts()
