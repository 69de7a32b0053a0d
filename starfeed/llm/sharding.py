"""Cut a corpus into contiguous shards of equal bytes.

Documents are ordered by a hash of their text, which also shuffles them. Running
totals of their sizes, made from per-partition totals, show where the equal
shares end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starfeed.llm.tables import read_corpus, running_totals, store

#: Equal texts stay in one shard if together they hold at most this part of a shard.
WHOLE_GROUP_SHARE = 0.02


def with_place(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_size`` (UTF-8 bytes plus 1) and its place in the order: ``_hash``, ``_tie``."""
    return (docs.withColumn("_size", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long"))
            .withColumn("_hash", F.xxhash64("text")).withColumn("_tie", F.xxhash64("doc_id")))


def ordered(placed: DataFrame) -> DataFrame:
    """``placed`` with the bytes and rows that come before each document."""
    return running_totals(placed.withColumn("_row", F.lit(1).cast("long")), ["_hash", "_tie"], ["_size", "_row"])


def first_rows(rows: DataFrame, shards: int) -> list[int]:
    """Number of rows before each shard: 0, then the row nearest to each equal cut.

    The driver gets a few numbers for each cut and no more.
    """
    total = rows.agg(F.sum("_size")).first()[0]
    if not total:
        return [0] * shards
    share = total / shards
    cut = F.floor((F.col("before__size") + F.col("_size")) / F.lit(share))
    at_cut = rows.where(cut > F.floor(F.col("before__size") / F.lit(share))).select("_hash").distinct()
    groups = rows.join(F.broadcast(at_cut), "_hash")
    whole = groups.groupBy("_hash").agg(F.min("before__size").alias("start"), F.sum("_size").alias("bytes"),
                                        F.min("before__row").alias("row"), F.count(F.lit(1)).alias("n"))
    small = [r for r in whole.collect() if r["bytes"] <= WHOLE_GROUP_SHARE * share or r["n"] == 1]
    starts = [0]
    cuts = [k * share for k in range(1, shards)]
    near = rows.select(*[F.min(F.struct(F.abs(F.col("before__size") - F.lit(c)), F.col("before__row")))
                         .getField("before__row").alias(f"c{k}") for k, c in enumerate(cuts)]).first() if cuts else []
    for c, row in zip(cuts, near):
        group = next((g for g in small if g["start"] < c < g["start"] + g["bytes"]), None)
        if group:
            row = group["row"] + (group["n"] if c - group["start"] > group["bytes"] / 2 else 0)
        starts.append(max(starts[-1], row))
    return starts


def shard_of(row: Column, starts: list[int]) -> Column:
    """The last shard that starts at or before ``row``."""
    firsts = F.array(*[F.lit(s).cast("long") for s in starts])
    return F.size(F.filter(firsts, lambda s: s <= row)) - 1


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """``docs`` with its ``shard``.

    Null texts count one byte. Equal rows take one place, so they share a shard.
    An input column named ``shard`` is kept as ``input_shard``, or with more
    ``input_`` before it if that name is taken.
    """
    rows = ordered(store(with_place(docs).select("_size", "_hash", "_tie"), "shard-places"))
    starts = first_rows(rows, shards)
    edges = [r for r in rows.where(F.col("before__row").isin(starts[1:]))
             .select("_hash", "_tie", "before__row").collect()]
    place = {r["before__row"]: (r["_hash"], r["_tie"]) for r in edges}
    shard = F.lit(0)
    for s in starts[1:]:
        if s in place:
            h, t = place[s]
            shard = shard + ((F.col("_hash") > h) | ((F.col("_hash") == h) & (F.col("_tie") >= t))).cast("int")
    taken, earlier = {c.lower() for c in docs.columns}, "input_shard"
    while earlier in taken:
        earlier = "input_" + earlier
    own = F.struct(*[F.col(f"`{c}`").alias(earlier if c.lower() == "shard" else c) for c in docs.columns]).alias("_row")
    return with_place(docs.select("doc_id", "text", own)).select("_row.*", shard.alias("shard"))


def byte_shards(spark: SparkSession, base_dir: str, shards: int = 16) -> DataFrame:
    """Shard and slot of every document, with shards of nearly equal bytes.

    Columns: doc_id, size, text_crc32, law, shard, slot, grown_shard.
    """
    docs = read_corpus(spark, base_dir, "documents").select("doc_id", "text")
    placed = with_place(docs).withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit("")).cast("binary"))).drop("text")
    rows = ordered(store(placed, "shard-places"))
    starts = first_rows(rows, shards)
    shard = shard_of(F.col("before__row"), starts)
    first = F.get(F.array(*[F.lit(s).cast("long") for s in starts]), F.col("shard"))
    return (rows.withColumn("shard", shard)
            .select("doc_id", F.col("_size").alias("size"), "text_crc32", F.lit("bytes").alias("law"), "shard",
                    (F.col("before__row") - first).alias("slot"), F.lit(None).cast("int").alias("grown_shard")))
