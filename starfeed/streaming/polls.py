"""Poll every page of a feed as one restartable stream, and take each answer into the posts table once.

The stream source :class:`PollSchedule` gives one row for each poll that is due;
its offset, the number of polls so far, is kept in the stream's checkpoint. A
micro-batch then

1. asks every page, and asks those again that failed, after a wait for all of them;
2. publishes the answers together with what was asked, as one folder, with one rename;
3. applies the answers to the posts table, which skips payloads already in its log.

A stop before step 2 leaves nothing behind, so the poll starts again. After it,
the restarted batch finds its answers published and asks nothing. Other jobs can
follow the published answers as a stream (:func:`answer_stream`) and need not poll.
"""

from __future__ import annotations

import sys
import threading
import time
import uuid
from collections.abc import Callable, Iterator

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, SimpleDataSourceStreamReader
from pyspark.sql.streaming import StreamingQuery

from starfeed.jobs.feed import apply_payloads
from starfeed.sources.fetch import fetch_payloads, poll_urls
from starfeed.sources.folders import exists, publish
from starfeed.sources.schemas import PAYLOAD_SCHEMA
from starfeed.sources.tables import PostsStore

RETRIES = 3
WAIT_S = 60.0
DEFAULT_INTERVAL = "5 minutes"

#: What is known of a page after a poll. ``attempts`` is 0 if the feed did not answer it in that poll.
PAGE_COLUMNS = "source_url string, poll_no int, requests bigint, attempts int, payload_id bigint, fetched_at timestamp, http_status int"

#: Answers requests (source_url, request_no: 1, 2, 3 ... for each page) with payload rows; new ids are above the given one.
Fetch = Callable[[DataFrame, int], DataFrame]


class PollSchedule(DataSource):
    """A stream of polls that are due: one for each micro-batch."""

    @classmethod
    def name(cls) -> str:
        return "poll_schedule"

    def schema(self) -> str:
        return "poll bigint"

    def simpleStreamReader(self, schema) -> SimpleDataSourceStreamReader:
        return _Schedule()


class _Schedule(SimpleDataSourceStreamReader):
    def initialOffset(self) -> dict:
        return {"polls": 0}

    def read(self, start: dict) -> tuple[Iterator[tuple], dict]:
        end = {"polls": start["polls"] + 1}
        return self.readBetweenOffsets(start, end), end

    def readBetweenOffsets(self, start: dict, end: dict) -> Iterator[tuple]:
        return iter([(n,) for n in range(start["polls"], end["polls"])])


def http_answers(requests: DataFrame, last_id: int) -> DataFrame:
    """One GET for each request, in parallel on the executors."""
    return fetch_payloads(poll_urls(requests, last_id))


def failed() -> Column:
    return (F.col("http_status") != 200) | F.col("http_status").isNull() | F.col("payload").isNull()


class FeedPolls:
    """The polls of a feed and their answers, kept under ``location``, next to its posts table."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark, self.root = spark, location.rstrip("/")
        self.store = PostsStore(spark, f"{self.root}/store").create_if_missing()

    def _folder(self, poll: int) -> str:
        return f"{self.root}/polls/poll={poll}"

    def _read(self, schema, poll: int | str, part: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self._folder(poll)}/{part}")

    def answers(self, poll: int | str = "*") -> DataFrame:
        """The payload rows of one poll, or of all."""
        return self._read(PAYLOAD_SCHEMA, poll, "answers/attempt=*")

    def polls(self) -> DataFrame:
        """One row for each page and poll that was answered, with the last answer."""
        return self._read(PAGE_COLUMNS, "*", "pages").where("attempts > 0").drop("requests")

    def ask(self, poll: int, pages: DataFrame, fetch: Fetch, retries: int, wait_s: float) -> None:
        """Ask all ``pages`` (source_url), retry those that failed, and publish the answers; once for each poll."""
        if exists(self.spark, self._folder(poll)):
            return
        staged = f"{self.root}/_staging/{uuid.uuid4().hex}"
        last_id, before = 0, self.spark.createDataFrame([], PAGE_COLUMNS)
        if poll:
            before = self._read(PAGE_COLUMNS, poll - 1, "pages")
            last_id = self.answers().agg(F.max("payload_id")).first()[0] or 0
        known = before.select("source_url", F.col("poll_no").alias("_polls"), F.col("requests").alias("_requests"))
        due = (pages.select("source_url").distinct().join(known, "source_url", "full")
               .na.fill(0, ["_polls", "_requests"]))
        asked = due.select("source_url", (F.col("_requests") + 1).alias("request_no"))
        for attempt in range(1, retries + 2):
            folder = f"{staged}/answers/attempt={attempt}"
            fetch(asked, last_id).select(*PAYLOAD_SCHEMA.names).write.parquet(folder)
            answered = self.spark.read.schema(PAYLOAD_SCHEMA).parquet(folder)
            again = answered.where(failed()).select("source_url")
            top, n = answered.agg(F.max("payload_id"), F.count_if(failed())).first()
            if not n or attempt > retries:
                break
            time.sleep(wait_s)
            last_id = max(last_id, top)
            asked = again.join(due, "source_url").select("source_url", (F.col("_requests") + attempt + 1).alias("request_no"))
        every = self.spark.read.schema(T.StructType([*PAYLOAD_SCHEMA.fields, T.StructField("attempt", T.IntegerType())])) \
            .parquet(f"{staged}/answers")
        last = every.groupBy("source_url").agg(
            F.max("attempt").alias("attempts"),
            F.max_by(F.struct("payload_id", "fetched_at", "http_status"), "attempt").alias("last"))
        attempts = F.coalesce("attempts", F.lit(0))
        (due.join(last, "source_url", "left")
         .select("source_url", (F.col("_polls") + (attempts > 0).cast("int")).alias("poll_no"),
                 (F.col("_requests") + attempts).alias("requests"), attempts.alias("attempts"), "last.*")
         .write.parquet(f"{staged}/pages"))
        publish(self.spark, staged, self._folder(poll))

    def start(self, pages: Callable[[], DataFrame], fetch: Fetch = http_answers, retries: int = RETRIES,
              wait_s: float = WAIT_S, interval: str = DEFAULT_INTERVAL, polls_per_commit: int = 1,
              on_silence: Callable[[], None] | None = None) -> StreamingQuery:
        """Poll the pages that ``pages`` names, every ``interval``, until the query is stopped.

        A request that fails is repeated up to ``retries`` times, each after
        ``wait_s`` seconds. A restart with the same location goes on where the
        last query stopped. The posts table takes in the answers of ``polls_per_commit``
        polls at a time. ``on_silence`` is called after a poll without any answer.
        """
        # Ship this module's code with the source, so its Python process needs no install of the package.
        cloudpickle.register_pickle_by_value(sys.modules[__name__])
        self.spark.dataSource.register(PollSchedule)

        def run(_: DataFrame, batch_id: int) -> None:
            self.ask(batch_id, pages(), fetch, retries, wait_s)
            silent = self.answers(batch_id).isEmpty()
            first = batch_id - batch_id % polls_per_commit
            if silent or batch_id == first + polls_per_commit - 1:
                since = ",".join(map(str, range(first, batch_id + 1)))
                apply_payloads(self.store, self.answers(f"{{{since}}}"), batch_id=batch_id)
            if silent and on_silence:
                on_silence()

        return (self.spark.readStream.format(PollSchedule.name()).load().writeStream.foreachBatch(run)
                .option("checkpointLocation", f"{self.root}/_checkpoint").trigger(processingTime=interval).start())

    def run_until_silent(self, pages: Callable[[], DataFrame], fetch: Fetch, **options) -> "FeedPolls":
        """Poll without pause until a poll gets no answer from any page."""
        silent = threading.Event()
        query = self.start(pages, fetch, interval="0 seconds", on_silence=silent.set, **options)
        while query.isActive and not silent.wait(0.1):
            pass
        query.stop()
        if query.exception() is not None:
            raise query.exception()
        return self


def answer_stream(spark: SparkSession, location: str) -> DataFrame:
    """The answers that the polls under ``location`` publish, failed ones included, as a stream."""
    return (spark.readStream.schema(PAYLOAD_SCHEMA).option("recursiveFileLookup", "true")
            .parquet(f"{location.rstrip('/')}/polls/*/answers"))
