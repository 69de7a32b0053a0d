"""The ingest of feed payloads into the keyed posts table, as set-based Spark plans.

Each distinct payload is one run, applied in ``(fetched_at, payload_id)`` order
with ``run_ts`` = its ``fetched_at``. A run is good when the fetch succeeded and
the payload is a JSON array of valid post records (for the change-detecting
ingest also without a repeated id); a bad run changes nothing and is logged
as failed. These functions compute the result of replaying a whole set of
runs without executing them one by one; :mod:`starfeed.jobs.feed` stores it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starfeed.functions.dates import utc_date
from starfeed.functions.feedspec import POSTS, FeedSpec
from starfeed.operators import replay
from starfeed.operators.hotkeys import DEFAULT_MAX_ROWS, next_chunk_head, previous_chunk_tail, with_chunks
from starfeed.operators.intervals import overlapping
from starfeed.operators.sequence import number_rows
from starfeed.plans.feed import classify_payloads


def good_records(classified: DataFrame, strict: bool = True, spec: FeedSpec = POSTS) -> DataFrame:
    """Typed records of good runs: ``run_payload_id, run_ts, source_url, pos`` and the columns of ``spec``."""
    verdict = "run_good" if strict else "run_good_overwrite"
    # Exploding null yields nothing, so bad runs drop here without a filter on the
    # verdict (a filter would be pushed below the projection and decode again).
    exploded = classified.select(F.col("payload_id").alias("run_payload_id"), F.col("fetched_at").alias("run_ts"),
                                 "source_url", F.posexplode(F.when(F.col(verdict), F.col("arr"))).alias("pos", "e"))
    return exploded.select("run_payload_id", "run_ts", "source_url", F.col("pos").cast("int").alias("pos"),
                           *spec.typed(F.col("e")))


def run_rows(classified: DataFrame, counts: DataFrame, strict: bool = True) -> DataFrame:
    """One audit row per run (without ids): counts for good runs, zeros and the reason for bad ones."""
    verdict = "run_good" if strict else "run_good_overwrite"
    joined = classified.join(counts.withColumnRenamed("run_payload_id", "payload_id"), "payload_id", "left")
    good = F.col(verdict)
    return joined.select(
        "payload_id", F.col("fetched_at").alias("run_at"),
        F.coalesce(F.col("n_records"), F.lit(0)).cast("bigint").alias("records_fetched"),
        F.when(good, F.coalesce("records_inserted", F.lit(0))).otherwise(0).cast("bigint").alias("records_inserted"),
        F.when(good, F.coalesce("records_updated", F.lit(0))).otherwise(0).cast("bigint").alias("records_updated"),
        F.when(good, F.lit("success")).otherwise(F.lit("failed")).alias("status"),
        F.when(~good, F.coalesce(F.col("run_error"), F.lit("failed"))).alias("error_message"))


def _empty_stored(spark, mode: str) -> DataFrame:
    from starfeed.sources.tables import STORED_SCHEMAS, empty_frame

    return empty_frame(spark, STORED_SCHEMAS[mode])


def _run_bound(payloads: DataFrame) -> int:
    """An upper bound on the number of runs: the landed row count (read from Parquet metadata)."""
    return payloads.count()


def replayed_posts(payloads: DataFrame) -> DataFrame:
    """The posts table after every payload has run through the change-detecting ingest."""
    records = good_records(classify_payloads(payloads))
    result = replay.change_detecting_upsert(_empty_stored(payloads.sparkSession, "changed"), records,
                                            runs_at_most=_run_bound(payloads))
    return result.table.select(*replay.POSTS_COLUMNS)


def replayed_audit_log(payloads: DataFrame, dag_id: str | None = None,
                       task_id: str | None = "ingest_posts") -> DataFrame:
    """The audit log the change-detecting ingest writes: one row per run, ids 1, 2, 3 ... in run order."""
    classified = classify_payloads(payloads)
    records = good_records(classified)
    result = replay.change_detecting_upsert(_empty_stored(payloads.sparkSession, "changed"), records,
                                            runs_at_most=_run_bound(payloads))
    runs = run_rows(classified, result.counts)
    labelled = runs.select("*", F.lit(dag_id).cast("string").alias("dag_id"),
                           F.lit(task_id).cast("string").alias("task_id"))
    numbered = number_rows(labelled, [F.col("run_at"), F.col("payload_id")], 0, "id")
    return numbered.select("id", "run_at", "records_fetched", "records_inserted", "records_updated", "status",
                           "error_message", "dag_id", "task_id").orderBy("id")


def posts_change_feed(payloads: DataFrame) -> DataFrame:
    """One row per post inserted or updated by a good run, with the values written."""
    records = good_records(classify_payloads(payloads))
    return replay.change_feed(records, _run_bound(payloads)).orderBy("run_ts", "run_payload_id", "id")


def ingest_recent_runs(audit_log: DataFrame, n: int = 5, status: str | None = None, since=None) -> DataFrame:
    """The ``n`` newest audit rows (ties by larger id), optionally one status or runs since a time."""
    kept = audit_log
    if status is not None:
        kept = kept.where(F.col("status") == F.lit(status))
    if since is not None:
        kept = kept.where(F.col("run_at") >= F.lit(since).cast("timestamp"))
    return kept.orderBy(F.col("run_at").desc(), F.col("id").desc()).limit(n)


def ingest_table_check(posts: DataFrame, n: int = 10, user_id: int | None = None, since=None) -> DataFrame:
    """The ``n`` lowest-id posts kept by the filters, each with the number of kept posts."""
    kept = posts
    if user_id is not None:
        kept = kept.where(F.col("user_id") == F.lit(user_id))
    if since is not None:
        kept = kept.where(F.col("ingested_at") >= F.lit(since).cast("timestamp"))
    total = kept.agg(F.count(F.lit(1))).scalar()
    return kept.orderBy("id").limit(n).withColumn("total_rows", total)


def posts_by_user(posts: DataFrame) -> DataFrame:
    """Per stored author: number of posts, first ingest time and last update time."""
    return (posts.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_posts"),
                                         F.min("ingested_at").alias("first_ingested_at"),
                                         F.max("updated_at").alias("last_updated_at"))
            .orderBy("user_id"))


def ingest_run_summary(audit_log: DataFrame) -> DataFrame:
    """Daily (UTC) totals of runs and record counts by status."""
    return (audit_log.groupBy(utc_date(F.col("run_at")).alias("run_date"), "status")
            .agg(F.count(F.lit(1)).alias("runs"), F.sum("records_fetched").alias("fetched"),
                 F.sum("records_inserted").alias("inserted"), F.sum("records_updated").alias("updated"))
            .orderBy("run_date", "status"))


def posts_soft_delete(payloads: DataFrame, max_runs_per_page: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """Which stored posts their feed page no longer returns, and since when.

    A post's home page is the page of the latest good run holding it. It is
    deleted when a later good run of that page does not hold it; the first such
    run dates the deletion. As the post's last run is itself a run of its home
    page, each run is given the next good run of its page, and posts look
    theirs up by run. Only runs are ordered, never posts. The runs of a page
    with very many of them are split into ordered chunks.
    """
    return (_post_lifetimes(classify_payloads(payloads), max_runs_per_page)
            .select("id", "home_url", F.col("deleted_at").isNotNull().alias("is_deleted"), "deleted_at")
            .orderBy("id"))


def _post_lifetimes(classified: DataFrame, max_runs_per_page: int) -> DataFrame:
    """Per post: id, home_url, live_from (the first good run holding it) and deleted_at."""
    at = F.struct("run_ts", "run_payload_id")
    last_seen = (good_records(classified).groupBy("id")
                 .agg(F.max(at).alias("seen"), F.max_by("source_url", at).alias("home_url"), F.min("run_ts").alias("live_from"))
                 .select("id", "home_url", "live_from", F.col("seen.run_payload_id").alias("run_payload_id")))
    # Bad runs keep a null position and sort last, so no good run is followed by one before the end.
    runs = classified.select(
        F.col("source_url").alias("page"),
        F.when(F.col("run_good"), F.struct(F.col("fetched_at").alias("run_ts"),
                                           F.col("payload_id").alias("run_payload_id"))).alias("at"))
    runs, split = with_chunks(runs, "page", F.unix_micros(F.col("at.run_ts")), max_runs_per_page)
    in_order = Window.partitionBy("page", "chunk").orderBy(F.col("at").asc_nulls_last())
    followed = runs.withColumn("next_run", F.lead("at").over(in_order))
    if split:
        heads = next_chunk_head(runs, "page", F.col("at"))
        followed = (followed.join(heads, ["page", "chunk"], "left")
                    .withColumn("next_run", F.coalesce("next_run", "next_head")))
    next_runs = followed.select(F.col("at.run_payload_id").alias("run_payload_id"),
                                F.col("next_run.run_ts").alias("deleted_at"))
    return last_seen.join(next_runs, "run_payload_id").select("id", "home_url", "live_from", "deleted_at")


def feed_outages(classified: DataFrame, max_runs_per_page: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """Per page, each time without good polls: source_url, outage_start, outage_end (null while it lasts).

    An outage starts at a bad poll that follows a good one or none, and ends at
    the next good poll. The polls of a page with very many are put in order chunk by chunk.
    """
    polls = classified.select("source_url", "fetched_at", "payload_id", F.col("run_good").alias("good"))
    polls, split = with_chunks(polls, "source_url", F.unix_micros("fetched_at"), max_runs_per_page)
    place, page = ["fetched_at", "payload_id"], Window.partitionBy("source_url", "chunk")
    good_at = F.when(F.col("good"), F.col("fetched_at"))
    later = page.orderBy(*[F.col(c).desc() for c in place]).rowsBetween(Window.unboundedPreceding, -1)
    followed = (polls.withColumn("before", F.lag("good").over(page.orderBy(*place)))
                .withColumn("next_good", F.min(good_at).over(later)))
    if split:
        tails = previous_chunk_tail(polls, "source_url", place, F.col("good"))
        heads = next_chunk_head(polls, "source_url", good_at)
        followed = (followed.join(tails, ["source_url", "chunk"]).join(heads, ["source_url", "chunk"])
                    .withColumn("before", F.coalesce("before", "prev_tail"))
                    .withColumn("next_good", F.coalesce("next_good", "next_head")))
    starts = ~F.col("good") & F.coalesce("before", F.lit(True))
    return followed.where(starts).select("source_url", F.col("fetched_at").alias("outage_start"),
                                         F.col("next_good").alias("outage_end"))


def posts_live_during_outages(payloads: DataFrame, max_runs_per_page: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """Posts that were live while their home page was down: one row per outage and post."""
    classified = classify_payloads(payloads)
    live = _post_lifetimes(classified, max_runs_per_page).select(
        F.col("home_url").alias("source_url"), "id", F.col("live_from").alias("left_start"),
        F.col("deleted_at").alias("left_end"))
    down = feed_outages(classified, max_runs_per_page).select(
        "source_url", F.col("outage_start").alias("right_start"), F.col("outage_end").alias("right_end"))
    return overlapping(live, down, "source_url").select(
        "source_url", F.col("right_start").alias("outage_start"), F.col("right_end").alias("outage_end"), "id",
        F.col("left_start").alias("live_from")).orderBy("source_url", "outage_start", "id")


def posts_edit_activity(payloads: DataFrame) -> DataFrame:
    """Per author (the user_id written) and UTC month of the run: posts inserted and edits applied.

    Built on the change feed of the change-detecting ingest, so unchanged
    re-deliveries and failed runs count nowhere.
    """
    changes = posts_change_feed(payloads)
    month = F.date_trunc("month", utc_date(F.col("run_ts"))).cast("date")
    return (changes.groupBy("user_id", month.alias("month"))
            .agg(F.count_if(F.col("action") == "insert").alias("inserted"),
                 F.count_if(F.col("action") == "update").alias("edited"),
                 F.countDistinct("id").alias("posts_touched"))
            .orderBy("user_id", "month"))


def store_reconcile(posts: DataFrame, audit_log: DataFrame) -> DataFrame:
    """Per UTC date, what the run log says was inserted and updated against what the posts table holds.

    A post keeps only its last update time, so a date may hold fewer updated
    posts than its runs report, never more.
    """
    names = ["records_inserted", "posts_ingested", "records_updated", "posts_last_updated"]

    def counted(df: DataFrame, at: str, **values) -> DataFrame:
        cells = [F.coalesce(values.get(n, F.lit(0)), F.lit(0)).cast("bigint").alias(n) for n in names]
        return df.where(F.col(at).isNotNull()).select(utc_date(F.col(at)).alias("run_date"), *cells)

    rows = (counted(audit_log, "run_at", records_inserted=F.col("records_inserted"),
                    records_updated=F.col("records_updated"))
            .unionByName(counted(posts, "ingested_at", posts_ingested=F.lit(1)))
            .unionByName(counted(posts, "updated_at", posts_last_updated=F.lit(1))))
    agrees = ((F.col("posts_ingested") == F.col("records_inserted"))
              & (F.col("posts_last_updated") <= F.col("records_updated")))
    return (rows.groupBy("run_date").agg(*[F.sum(n).alias(n) for n in names])
            .withColumn("consistent", agrees).orderBy("run_date"))
