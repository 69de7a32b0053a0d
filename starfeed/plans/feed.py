"""Checks and transforms of landed feed payloads (``post_payloads``).

Every payload row is one HTTP poll; repeated rows of a ``payload_id`` are
copies and count once, which takes one shuffle. Payload-level decisions (fetch
failed, broken JSON, not an array, bad or repeated records) are made inside
each row from its own text; so is the search for ids repeated within a payload.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starfeed.functions import feedjson as J
from starfeed.functions.dates import utc_date
from starfeed.functions.feedspec import POSTS, FeedSpec
from starfeed.functions.numeric import approx_distinct
from starfeed.operators.hotkeys import DEFAULT_MAX_ROWS, previous_chunk_tail, with_chunks

PAYLOAD_COLUMNS = ["payload_id", "source_url", "fetched_at", "http_status", "content_type", "payload", "error"]


def distinct_payloads(payloads: DataFrame) -> DataFrame:
    """One row per ``payload_id`` (its copies are equal); partial aggregation drops copies map-side."""
    return payloads.dropDuplicates(["payload_id"])


def classify_payloads(payloads: DataFrame, spec: FeedSpec = POSTS) -> DataFrame:
    """Distinct payloads with their decoded array and run-level verdicts.

    Adds ``arr`` (``array<variant>`` or null), ``payload_error``, ``n_records``,
    ``records_ok`` (every element is a valid record of ``spec``), ``ids_unique`` and the
    verdicts ``run_good`` (valid and no id twice) and ``run_good_overwrite``
    (valid; a repeated id is allowed), plus ``run_error`` for failed runs.
    """
    return judge_payloads(distinct_payloads(payloads), spec)


def judge_payloads(base: DataFrame, spec: FeedSpec = POSTS) -> DataFrame:
    """:func:`classify_payloads` row by row: copies stay, and ``base`` may be a stream."""
    doc = J.parse(F.col("payload"))
    staged = base.select(*PAYLOAD_COLUMNS, doc.alias("doc")).select(
        *PAYLOAD_COLUMNS, J.as_array(F.col("doc")).alias("arr"),
        J.payload_error(F.col("http_status"), F.col("payload"), F.col("doc"), J.as_array(F.col("doc")))
        .alias("payload_error"))
    records_ok = F.forall("arr", spec.is_valid)
    keys = F.transform("arr", spec.key_text)
    ids_unique = F.size(F.array_distinct(keys)) == F.size("arr")
    checked = staged.select(
        "*", F.when(F.col("payload_error").isNull(), F.size("arr")).cast("int").alias("n_records"),
        F.when(F.col("payload_error").isNull(), records_ok).alias("records_ok"))
    checked = checked.withColumn(
        "ids_unique", F.when(F.col("records_ok"), ids_unique))
    good_overwrite = F.col("payload_error").isNull() & F.coalesce(F.col("records_ok"), F.lit(False))
    good = good_overwrite & F.coalesce(F.col("ids_unique"), F.lit(False))
    error = (F.when(F.col("payload_error").isNotNull(), F.concat_ws(
        ": ", F.col("payload_error"),
        F.coalesce(F.col("error"), F.concat(F.lit("HTTP "), F.col("http_status").cast("string")))))
        .when(~F.col("records_ok"), F.lit("invalid_record: an element breaks the record schema"))
        .when(~F.col("ids_unique"), F.lit("duplicate_id: an id occurs twice in the payload")))
    return checked.select("*", good.alias("run_good"), good_overwrite.alias("run_good_overwrite"),
                          error.alias("run_error"))


def ingest_payload_check(payloads: DataFrame) -> DataFrame:
    """Per distinct payload: its element count, or why it is unusable
    (``fetch_failed``, ``invalid_json``, ``not_a_list``)."""
    base = distinct_payloads(payloads)
    parsed = base.select("payload_id", "http_status", "payload", J.parse(F.col("payload")).alias("doc"))
    shaped = parsed.select("payload_id", "http_status", "payload", "doc", J.as_array(F.col("doc")).alias("arr"))
    err = J.payload_error(F.col("http_status"), F.col("payload"), F.col("doc"), F.col("arr"))
    return shaped.select("payload_id", F.when(err.isNull(), F.size("arr")).cast("int").alias("n_records"),
                        err.alias("error")).orderBy("payload_id")


def array_elements(payloads: DataFrame, with_duplicates: bool = False) -> DataFrame:
    """One row per top-level element of every usable array payload.

    Columns: ``payload_id``, ``source_url``, ``fetched_at``, ``pos`` (zero-based),
    ``e`` (the element as a Variant), ``raw`` (its original text) and, when
    asked for, ``duplicate`` (its integer id occurs again in the same payload). Each payload
    is decoded once: the outer explode keeps Spark from pushing a filter on the
    decoded array, which would decode it again, below it. Repeated ids
    are found inside each payload row (sort the ids, keep those equal to their
    neighbour), so no shuffle is needed and a huge payload stays linear.
    """
    base = distinct_payloads(payloads).where((F.col("http_status") == 200) & F.col("payload").isNotNull())
    parsed = base.select("payload_id", "source_url", "fetched_at", J.parse(F.col("payload")).alias("doc"),
                         J.raw_elements(F.col("payload")).alias("raw"))
    shaped = parsed.select("payload_id", "source_url", "fetched_at", J.as_array(F.col("doc")).alias("arr"), "raw")
    raw = F.coalesce(F.col("raw"), F.transform("arr", lambda x: F.lit(None).cast("string")))
    paired = shaped.select("payload_id", "source_url", "fetched_at",
                           F.arrays_zip(F.col("arr").alias("e"), raw.alias("raw")).alias("z"))
    if not with_duplicates:
        return (paired.select("payload_id", "source_url", "fetched_at", F.posexplode_outer("z").alias("pos", "x"))
                .where("pos IS NOT NULL")
                .select("payload_id", "source_url", "fetched_at", F.col("pos").cast("int").alias("pos"),
                        F.col("x.e").alias("e"), F.col("x.raw").alias("raw")))
    # (id text, position) pairs sorted by id: an element is repeated when a
    # neighbour in that order has the same id. Sorting the flags back by
    # position aligns them with the elements. No lambda refers to another
    # array, so each step stays linear in the payload size.
    pairs = paired.select("payload_id", "source_url", "fetched_at", "z", F.array_sort(F.transform(
        "z", lambda x, i: F.struct(J.integer_id_key(x["e"], x["raw"]).alias("k"), i.alias("i")))).alias("s"))
    n = F.size("s")
    blank = F.array(F.struct(F.lit(None).cast("string").alias("k"), F.lit(None).cast("int").alias("i")))
    before = F.slice(F.concat(blank, F.col("s")), 1, n)
    after = F.slice(F.concat(F.col("s"), blank), 2, n)
    flags = F.transform(F.arrays_zip(F.col("s").alias("c"), before.alias("b"), after.alias("a")), lambda t: F.struct(
        t["c"]["i"].alias("i"),
        (t["c"]["k"].isNotNull() & (F.coalesce(t["c"]["k"] == t["b"]["k"], F.lit(False))
                                    | F.coalesce(t["c"]["k"] == t["a"]["k"], F.lit(False)))).alias("d")))
    flagged = pairs.select(
        "payload_id", "source_url", "fetched_at",
        F.arrays_zip(F.col("z"), F.transform(F.array_sort(flags), lambda f: f["d"]).alias("d")).alias("zz"))
    return (flagged.select("payload_id", "source_url", "fetched_at", F.posexplode_outer("zz").alias("pos", "x"))
            .where("pos IS NOT NULL")
            .select("payload_id", "source_url", "fetched_at", F.col("pos").cast("int").alias("pos"),
                    F.col("x.z.e").alias("e"), F.col("x.z.raw").alias("raw"), F.col("x.d").alias("duplicate")))


def ingest_explode(payloads: DataFrame) -> DataFrame:
    """Every element of every array payload as JSON text, with its payload, position and fetch time."""
    return array_elements(payloads).select("payload_id", "pos", "fetched_at",
                                           J.record_text(F.col("e"), F.col("raw")).alias("record"))


def _checked_elements(payloads: DataFrame) -> DataFrame:
    elements = array_elements(payloads, with_duplicates=True)
    return elements.select("*", J.record_errors(F.col("e"), F.col("raw")).alias("rule_errors"))


def ingest_validate(payloads: DataFrame) -> DataFrame:
    """Elements breaking at least one rule, with every broken rule once, sorted."""
    checked = _checked_elements(payloads)
    errors = F.array_sort(F.when(F.col("duplicate"), F.array_union("rule_errors", F.array(F.lit("duplicate_id"))))
                          .otherwise(F.col("rule_errors")))
    return (checked.select("payload_id", "pos", errors.alias("errors"))
            .where(F.size("errors") > 0).orderBy("payload_id", "pos"))


def valid_records(payloads: DataFrame) -> DataFrame:
    """Valid elements as typed rows (userId renamed user_id, other keys dropped, text as decoded)."""
    checked = _checked_elements(payloads)
    return (checked.where((F.size("rule_errors") == 0) & ~F.col("duplicate"))
            .select("payload_id", "pos", "fetched_at", *POSTS.typed(F.col("e"))))


def ingest_project(payloads: DataFrame) -> DataFrame:
    """The valid records of all payloads, in their order."""
    return valid_records(payloads).orderBy("payload_id", "pos")


def ingest_constraints(payloads: DataFrame) -> DataFrame:
    """Per array payload and table rule, the elements that would break it (only rules with breaks).

    ``not_null_*`` counts absent or JSON-null fields (a non-object element has
    no fields); ``primary_key_id`` counts every element whose id equals another
    element's id in the same payload.
    """
    elements = array_elements(payloads)
    obj = J.is_object(F.col("e"))
    cols = [F.col("payload_id")]
    for name, rule in (("id", "not_null_id"), ("userId", "not_null_user_id"),
                       ("title", "not_null_title"), ("body", "not_null_body")):
        value = J.field(F.col("e"), name)
        cols.append((~obj | value.isNull() | (J.kind(value) == "VOID")).alias(rule))
    id_value = J.field(F.col("e"), "id")
    cols.append(F.when(obj & id_value.isNotNull() & (J.kind(id_value) != "VOID"), F.to_json(id_value))
                .alias("id_json"))
    flags = elements.select(*cols)
    per_payload = flags.groupBy("payload_id").agg(
        *[F.count_if(F.col(r)).alias(r) for r in
          ("not_null_id", "not_null_user_id", "not_null_title", "not_null_body")])
    nulls = per_payload.select("payload_id", F.explode(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.col(r).cast("bigint").alias("n_rows"))
        for r in ("not_null_id", "not_null_user_id", "not_null_title", "not_null_body")])).alias("x")
    ).select("payload_id", "x.rule", "x.n_rows")
    keys = (flags.where(F.col("id_json").isNotNull()).groupBy("payload_id", "id_json")
            .agg(F.count(F.lit(1)).alias("c")).where(F.col("c") > 1)
            .groupBy("payload_id").agg(F.sum("c").cast("bigint").alias("n_rows"))
            .select("payload_id", F.lit("primary_key_id").alias("rule"), "n_rows"))
    return nulls.unionByName(keys).where(F.col("n_rows") > 0).orderBy("payload_id", "rule")


def feed_poll_health(payloads: DataFrame) -> DataFrame:
    """Per feed page: polls, failed fetches, unusable payloads, good polls and the last good poll time."""
    c = classify_payloads(payloads)
    failed = F.coalesce(F.col("payload_error") == "fetch_failed", F.lit(False))
    return (c.groupBy("source_url").agg(
        F.count(F.lit(1)).alias("polls"),
        F.count_if(failed).alias("failed_fetches"),
        F.count_if(~failed & ~F.col("run_good")).alias("bad_payloads"),
        F.count_if(F.col("run_good")).alias("good_polls"),
        F.max(F.when(F.col("run_good"), F.col("fetched_at"))).alias("last_good_at"))
        .orderBy("source_url"))


def feed_daily_distinct_approx(payloads: DataFrame, lg_k: int = 15) -> DataFrame:
    """Approximate distinct posts and authors per UTC day among valid feed records.

    HyperLogLog sketches with 2^15 buckets (standard error about 0.6 %) merge
    map-side; estimates stay well within 5 %.
    """
    valid = valid_records(payloads)
    return (valid.groupBy(utc_date(F.col("fetched_at")).alias("fetch_date"))
            .agg(approx_distinct("id", lg_k).alias("approx_posts"),
                 approx_distinct("user_id", lg_k).alias("approx_authors"))
            .orderBy("fetch_date"))


def payload_fields(payloads: DataFrame) -> DataFrame:
    """Per payload that holds an object: source_url, fetched_at, payload_id and ``fields``, a map from each
    field of its objects to the sorted JSON types that its values have."""
    place = ["source_url", "fetched_at", "payload_id"]
    objects = array_elements(payloads).where(J.is_object(F.col("e"))).select(*place, J.field_types(F.col("raw")).alias("f"))
    kinds = (objects.select(*place, F.explode_outer("f").alias("f")).groupBy(*place, F.col("f.field").alias("field"))
             .agg(F.array_sort(F.collect_set("f.type")).alias("types")))
    entry = F.when(F.col("field").isNotNull(), F.struct("field", "types"))
    return kinds.groupBy(*place).agg(F.map_from_entries(F.collect_list(entry)).alias("fields"))


def feed_schema_drift(payloads: DataFrame, spec: FeedSpec = POSTS, max_rows_per_page: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """Fields that appear, vanish or change their JSON type from one payload of a page to the next.

    ``breaks_spec`` tells whether records with the new types would break the
    declared fields. The payloads of a page with very many are put in order chunk by chunk.
    """
    rows, split = with_chunks(payload_fields(payloads), "source_url", F.unix_micros("fetched_at"), max_rows_per_page)
    place = ["fetched_at", "payload_id"]
    before = F.lag("fields").over(Window.partitionBy("source_url", "chunk").orderBy(*place))
    followed = rows.withColumn("before", before)
    if split:
        tails = previous_chunk_tail(rows, "source_url", place, F.col("fields"))
        followed = (followed.join(tails, ["source_url", "chunk"]).withColumn("before", F.coalesce("before", "prev_tail")))
    none = F.array().cast("array<string>")
    every = followed.where(F.col("before").isNotNull()).select(
        "source_url", "payload_id", "before", "fields",
        F.explode(F.array_union(F.map_keys("before"), F.map_keys("fields"))).alias("field"))
    typed = every.select("source_url", "payload_id", "field",
                         F.coalesce(F.col("before")[F.col("field")], none).alias("types_before"),
                         F.coalesce(F.col("fields")[F.col("field")], none).alias("types_after"))
    change = (F.when(F.size("types_before") == 0, "appeared").when(F.size("types_after") == 0, "vanished")
              .otherwise("type_changed"))
    breaks = F.lit(False)
    for declared in spec.fields:
        breaks = breaks | ((F.col("field") == declared.name) & ~declared.allows(F.col("types_after")))
    return (typed.where(F.col("types_before") != F.col("types_after"))
            .select("source_url", "payload_id", "field", change.alias("change"), "types_before", "types_after",
                    breaks.alias("breaks_spec")).orderBy("source_url", "payload_id", "field"))
