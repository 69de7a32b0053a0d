"""Find near-duplicate documents through an inverted join on MinHash signatures.

Two documents are linked if their sets of five-word shingles are alike enough.
A signature holds the smallest hash of a set under each of 64 hash functions;
the part of coordinates on which two signatures agree estimates the similarity.

1. Documents with equal sets are one node from here on.
2. Each node is posted under its (coordinate, value) pairs. Linked nodes agree on
   at least ``MIN_MATCHES`` coordinates, so they also share one of the rarest
   ``HASHES - MIN_MATCHES + 1`` pairs of each (the prefix); the others are skipped.
3. In each posting list, every node is compared with the list's most typical
   node. In a family of copies this finds nearly all links with one comparison
   for each member, where all pairs would grow with the square of the family.
4. Nodes of lists that still hold different groups are compared with each other
   where they share one of their rarest shingles. Form letters, which differ in
   little but are not linked, have enough shingles of their own to share none.

Every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starfeed.llm.tables import BlockedBloom, read_corpus, store

SHINGLE_WORDS = 5
#: Documents are linked if they share at least this many percent of their joint shingles.
MIN_SIMILARITY = 85
HASHES = 64
#: A pair at the least similarity agrees on fewer coordinates about once in 500,000 pairs.
MIN_MATCHES = 40

_RANDOM = np.random.default_rng(5)
_PLACES, _FLIPS, _FACTORS = (_RANDOM.integers(0, 1 << 63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
                             for n in (SHINGLE_WORDS, HASHES, HASHES))


def shingles(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles; A-Z count as lower case."""
    words = text.encode().lower().split() if text else []
    if len(words) < SHINGLE_WORDS:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))] if words else [], dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    n = len(words) - SHINGLE_WORDS + 1
    mixed = sum(hashes[i:i + n] * place for i, place in enumerate(_PLACES))
    mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed * _FACTORS[0])


def signature(hashes: np.ndarray) -> np.ndarray:
    """The smallest value of a set under each hash function, as 32-bit integers."""
    least = np.full(HASHES, np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(hashes), 2048):
        block = (hashes[start:start + 2048, None] ^ _FLIPS) * _FACTORS
        np.minimum(least, block.min(axis=0), out=least)
    return (least >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _lists(arrays: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(arrays or [[]]), type=kind))


def profile(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, set_key (equal for equal sets), signature."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, signatures = [], [], []
            for text in batch.column(1):
                own = shingles(text.as_py())
                sizes.append(len(own))
                keys.append(xxhash.xxh3_64_intdigest(own.tobytes()))
                signatures.append(signature(own))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), pa.array(sizes, pa.int64()),
                 pa.array(np.array(keys, dtype=np.uint64).view(np.int64)), _lists(signatures, pa.int32())],
                names=["doc_id", "n_shingles", "set_key", "signature"])

    return docs.select("doc_id", "text").mapInArrow(
        measure, "doc_id long, n_shingles long, set_key long, signature array<int>")


def shingle_sets(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The full sets (node, shingles) of the documents whose ids are in ``nodes``."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(text.as_py()).view(np.int64) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), _lists(sets, pa.int64())],
                                             names=["node", "shingles"])

    bloom = BlockedBloom(nodes.select(F.xxhash64("node")))
    wanted = docs.select("doc_id", "text").where(bloom.may_hold(F.xxhash64("doc_id")))
    exact = wanted.join(nodes.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
    return exact.mapInArrow(measure, "node long, shingles array<long>")


def posting_lists(nodes: DataFrame) -> DataFrame:
    """Postings (key, node, typical) under the prefix of each node that can have a link.

    ``typical`` grows with the number of nodes that share the node's coordinates.
    """
    postings = nodes.select("node", F.posexplode("signature").alias("at", "value")).select(
        "node", F.shiftleft(F.col("at").cast("long"), 32).bitwiseOR(
            F.col("value").cast("long").bitwiseAND(F.lit(0xFFFFFFFF))).alias("key"))
    shared = postings.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    own = postings.join(shared, "key").groupBy("node").agg(F.sort_array(F.collect_list(F.struct("n", "key"))).alias("keys"))
    agreeing = F.size("keys")
    prefix = F.slice("keys", F.lit(1), agreeing - MIN_MATCHES + 1)
    typical = F.aggregate("keys", F.lit(0.0), lambda total, k: total + F.log(k["n"].cast("double")))
    return (own.where(agreeing >= MIN_MATCHES)
            .select("node", typical.alias("typical"), F.explode(prefix).alias("posting"))
            .select("posting.key", "node", "typical"))


def links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) that agree on enough coordinates and whose full sets are alike enough."""
    left = sets.select(F.col("node").alias("a"), F.col("signature").alias("sa"), F.col("shingles").alias("xa"))
    right = sets.select(F.col("node").alias("b"), F.col("signature").alias("sb"), F.col("shingles").alias("xb"))
    matches = F.size(F.filter(F.zip_with("sa", "sb", lambda x, y: x == y), lambda same: same))
    both = F.size(F.array_intersect("xa", "xb"))
    joined = pairs.join(left, "a").where(F.size("xa") > 0).join(right, "b").where(matches >= MIN_MATCHES)
    return joined.where(both * 100 >= (F.size("xa") + F.size("xb") - both) * MIN_SIMILARITY).select("a", "b")


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges``: the smallest node that it is connected with.

    Each round a node takes the smallest label among its neighbours, and then
    the label of its label, so that long chains shrink by half.
    """
    edges = store(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "links")
    labels = store(edges.groupBy(F.col("a").alias("node"))
                   .agg(F.least(F.min("b"), F.col("node")).alias("component")), "labels")
    while True:
        near = (edges.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node"))
                .agg(F.min("component").alias("near")))
        lower = store(labels.join(near, "node").select("node", F.col("component").alias("old"),
                                                       F.least("component", "near").alias("component")), "labels")
        jump = lower.select(F.col("node").alias("component"), F.col("component").alias("next"))
        after = store(lower.join(jump, "component").select(
            "node", "old", F.least("component", "next").alias("component")), "labels")
        labels = after.select("node", "component")
        if after.where("old != component").isEmpty():
            return labels


def rarest_shingles(sets: DataFrame) -> DataFrame:
    """The shingles by which a node (node, component, shingles) can be found: shingle, node, component, n, at, few.

    ``n`` is the size of the node's set and ``at`` the number of its shingles that
    fewer nodes hold. Linked nodes share one of the rarest shingles of each: of the
    smaller set, the few marked ``few`` suffice. Shingles of one node only are counted, not listed.
    """
    each = sets.select("node", F.explode("shingles").alias("shingle"))
    shared = each.groupBy("shingle").agg(F.count(F.lit(1)).alias("held")).where("held > 1")
    own = each.join(shared, "shingle").groupBy("node").agg(F.sort_array(F.collect_list(F.struct("held", "shingle"))).alias("common"))
    differing = F.col("n") * (100 - MIN_SIMILARITY)
    ranked = (sets.select("node", "component", F.size("shingles").alias("n")).join(own, "node")
              .withColumn("single", F.col("n") - F.size("common")))
    listed = F.greatest(F.lit(0), F.floor(differing / 100).cast("int") + 1 - F.col("single"))
    return (ranked.select("node", "component", "n", "single", F.posexplode(F.slice("common", F.lit(1), listed)).alias("pos", "held"))
            .withColumn("at", F.col("single") + F.col("pos"))
            .select("held.shingle", "node", "component", "n", "at", (F.col("at") * (100 + MIN_SIMILARITY) <= differing).alias("few")))


def unlinked_pairs(lists: DataFrame, labels: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs of nodes in different groups that may still be linked.

    Only nodes of posting lists that hold several groups are compared, and only
    those that share one of their rarest shingles. Under each shingle, the members
    of its largest group meet the other nodes but not each other.
    """
    placed = lists.join(labels, "node", "left").select("key", "node", F.coalesce("component", "node").alias("component"))
    mixed = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    unlinked = placed.join(mixed.select("key"), "key").select("node", "component").distinct()
    rare = store(rarest_shingles(store(sets.select("node", "shingles").join(unlinked, "node"), "unlinked")), "rarest-shingles")
    groups = (rare.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("members")).groupBy("shingle")
              .agg(F.max(F.struct("members", "component")).alias("largest"), F.count(F.lit(1)).alias("groups")).where("groups > 1"))
    rows = store(rare.join(groups, "shingle").withColumn("main", F.col("component") == F.col("largest.component"))
                 .drop("largest", "groups"), "rarest-shingles")

    def meeting(smaller: DataFrame, larger: DataFrame) -> DataFrame:
        a, b = (df.select("shingle", *[F.col(c).alias(c + side) for c in ("node", "component", "n", "at")])
                for df, side in ((smaller.where("few"), "_a"), (larger, "_b")))
        most = F.least(F.col("n_a") - F.col("at_a"), F.col("n_b") - F.col("at_b"))
        possible = most * (100 + MIN_SIMILARITY) >= (F.col("n_a") + F.col("n_b")) * MIN_SIMILARITY
        in_order = (F.col("n_a") < F.col("n_b")) | ((F.col("n_a") == F.col("n_b")) & (F.col("node_a") < F.col("node_b")))
        return (a.join(b, "shingle").where((F.col("component_a") != F.col("component_b")) & in_order & possible)
                .select(F.col("node_a").alias("a"), F.col("node_b").alias("b")))

    others = rows.where("NOT main")
    return meeting(others, rows).union(meeting(rows.where("main"), others)).distinct()


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    ``component_id`` is the smallest doc_id that can be reached over links; the
    document that has it is kept. A document without words is linked with
    nothing. Rows that share a doc_id count as one document, and a row without
    doc_id is kept only if it is not linked with any other.
    """
    documents = store(profile(docs), "profiles")
    nodes = store(documents.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
                  .groupBy("set_key", "n_shingles")
                  .agg(F.min(F.struct("doc_id", "signature")).alias("first"))
                  .select("set_key", "n_shingles", F.col("first.doc_id").alias("node"), "first.signature"), "nodes")
    lists = store(posting_lists(nodes), "posting-lists")
    members = lists.select("node").distinct()
    sets = store(shingle_sets(docs, members).join(nodes.select("node", "signature"), "node"), "shingle-sets")
    centre = lists.groupBy("key").agg(F.max(F.struct("typical", -F.col("node"))).alias("top"))
    stars = (lists.join(centre.select("key", (-F.col("top.col2")).alias("b")), "key").where("node != b")
             .select(F.col("node").alias("a"), "b").distinct())
    found = store(links(stars, sets), "links")
    more = store(links(unlinked_pairs(lists, components(found), sets), sets), "links")
    labels = components(found.union(more))
    groups = nodes.join(labels, "node", "left").select("set_key", "n_shingles",
                                                       F.coalesce("component", "node").alias("component_id"))
    result = documents.drop("signature").join(groups, ["set_key", "n_shingles"], "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (result.select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near duplicates."""
    dropped = store(duplicate_groups(docs).where("NOT kept AND doc_id IS NOT NULL").select("doc_id"), "dropped")
    bloom = BlockedBloom(dropped.select(F.xxhash64("doc_id")))
    marked = docs.withColumn("_listed", bloom.may_hold(F.xxhash64("doc_id")))
    unsure = marked.where("_listed").join(dropped, "doc_id", "left_anti")
    return marked.where("NOT _listed").unionByName(unsure).drop("_listed")


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near duplicates of every document; see :func:`duplicate_groups`."""
    return duplicate_groups(read_corpus(spark, base_dir, "documents"))
