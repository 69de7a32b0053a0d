"""Prove with a Merkle tree which documents a dataset holds.

Each row is a leaf. Per tree (such as a language) two neighbours at a time become
one node until one is left, and the trees' last nodes become one root in the same
way. Everybody who knows the root can check a single document with its proof.

Nodes are worked on in the order of their labels (level, place), as time-forward
processing does: a queue ordered by label hands the digests of children to their
parent. Each task holds the queue of one block of neighbouring leaves; what goes
to a parent outside the block is stored and sorted by Spark for the next round. A
sweep over the labels in reverse hands each node's proof down to its children.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starfeed.llm.tables import read_corpus, running_totals, store

#: Levels of a tree that one task works on: blocks of 4,096 nodes.
BLOCK_LEVELS = 12
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of the values, each written as its length in bytes, ``:`` and itself, or ``-`` if null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def sweep_up(digests: list[str], levels: int) -> tuple[str, list[list[int]], list[str]]:
    """The digest that a block's nodes come to, the children of every new node, and all digests, in label order."""
    known, families = list(digests), []
    queue = [(1, node >> 1, node) for node in range(len(digests))] if levels else []
    heapify(queue)
    while queue:
        level, place, _ = queue[0]
        family = []
        while queue and queue[0][:2] == (level, place):
            family.append(heappop(queue)[2])
        known.append(sha256("".join([known[node] for node in family]).encode()).hexdigest())
        families.append(family)
        if level < levels:
            heappush(queue, (level + 1, place >> 1, len(known) - 1))
    return known[-1], families, known


def sweep_down(digests: list[str], levels: int, proof: str) -> list[str]:
    """The proof of each node of a block whose last digest has ``proof``.

    A proof has one step for each level, each followed by a comma: the digests to
    the left and right of a star, which stands for the digest reached so far.
    """
    _, families, known = sweep_up(digests, levels)
    proofs = [""] * len(known)
    proofs[-1] = proof
    for node in range(len(families) - 1, -1, -1):
        family, above = families[node], proofs[len(digests) + node]
        for at, child in enumerate(family):
            left, right = ("".join([known[c] for c in part]) for part in (family[:at], family[at + 1:]))
            proofs[child] = f"{left}*{right},{above}"
    return proofs[:len(digests)]


def _levels(nodes: int, most: int) -> int:
    """Levels that a block adds to a tree of which ``nodes`` nodes are left."""
    return min(most, (nodes - 1).bit_length())


def _block(levels: int) -> Column:
    return F.shiftright("_place", levels).alias("_block")


def fold_trees(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """The nodes that each round of ``levels`` levels starts from; the last table holds one node for each tree.

    ``nodes`` has ``_tree``, ``_place`` (0, 1, 2 ... in each tree), ``_nodes`` (their number) and ``_digest``.
    """
    def fold(block: pa.Table) -> pa.Table:
        block = block.sort_by("_place")
        count = block["_nodes"][0].as_py()
        top = sweep_up(block["_digest"].to_pylist(), _levels(count, levels))[0]
        return pa.table({"_tree": block["_tree"][:1], "_place": pa.array([block["_place"][0].as_py() >> levels]),
                         "_nodes": pa.array([(count - 1 >> levels) + 1]), "_digest": pa.array([top])})

    rounds = [nodes]
    while len(rounds) == 1 or not rounds[-1].where("_nodes > 1").isEmpty():
        blocks = rounds[-1].select("_tree", "_place", "_nodes", "_digest").groupBy("_tree", _block(levels))
        rounds.append(store(blocks.applyInArrow(fold, "_tree string, _place long, _nodes long, _digest string"), "merkle-nodes"))
    return rounds


def hand_down(rounds: list[DataFrame], proofs: DataFrame, levels: int) -> DataFrame:
    """The first round's rows with ``_proof``, from the proofs (``_tree``, ``_proof``) of the trees' last nodes."""
    def unfold(block: pa.Table, above: pa.Table) -> pa.Table:
        block = block.sort_by("_place")
        height = _levels(block["_nodes"][0].as_py(), levels)
        own = sweep_down(block["_digest"].to_pylist(), height, above["_proof"][0].as_py())
        return block.append_column("_proof", pa.array(own, pa.string()))

    proofs = proofs.withColumn("_place", F.lit(0).cast("long"))
    for nodes in reversed(rounds[:-1]):
        schema = StructType(nodes.schema.fields + [StructField("_proof", StringType())])
        above = proofs.select("_tree", "_place", "_proof").groupBy("_tree", "_place")
        proofs = nodes.groupBy("_tree", _block(levels)).cogroup(above).applyInArrow(unfold, schema)
    return proofs


def placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their place in their ``_tree`` and its size, for :func:`fold_trees`."""
    numbered = running_totals(rows.withColumn("_row", F.lit(1).cast("long")), ["_tree", *order], ["_row"])
    trees = numbered.groupBy(F.col("_tree").alias("_t")).agg(F.min("before__row").alias("_first"),
                                                             F.count(F.lit(1)).alias("_nodes"))
    return (numbered.join(trees, F.col("_tree").eqNullSafe(F.col("_t")))
            .withColumn("_place", F.col("before__row") - F.col("_first")).drop("_t", "_first", "_row", "before__row"))


def with_proofs(leaves: DataFrame, tree: str = "lang", order: str = "doc_id", digest: str = "leaf",
                levels: int = BLOCK_LEVELS) -> DataFrame:
    """``leaves`` with subroot (last digest of the row's tree), root and proof.

    Leaves stand in the order of the columns ``order`` and, on ties, ``digest``;
    trees in the order of their names, null first. A null tree is a tree of its
    own, a tree of one leaf ends in that leaf, and an empty table gives no rows.
    A task works on ``levels`` levels of neighbouring nodes at a time.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in leaves.columns])
    rows = leaves.select(F.col(tree).cast("string").alias("_tree"), F.col(order).alias("_order"),
                         F.col(digest).alias("_digest"), row.alias("_row_of"))
    rounds = fold_trees(placed(rows, ["_order", "_digest"]), levels)
    subroots = rounds[-1].select(F.lit("").alias("_tree"), F.col("_tree").alias("_name"), "_digest")
    upper = fold_trees(placed(subroots, ["_name"]), levels)
    tops = upper[-1].select("_tree", F.lit("").alias("_proof"))
    root = upper[-1].select("_tree", F.col("_digest").alias("root"))
    named = store(hand_down(upper, tops, levels).join(root, "_tree").select(
        F.col("_name").alias("_tree"), F.col("_digest").alias("subroot"), "root", "_proof"), "subroots")
    proven = hand_down(rounds, named, levels).select("_tree", "_row_of", F.col("_proof").alias("proof"))
    above = named.select(F.col("_tree").alias("_t"), "subroot", "root")
    return proven.join(above, F.col("_tree").eqNullSafe(F.col("_t"))).select("_row_of.*", "subroot", "root", "proof")


def siblings(proof: Column) -> Column:
    """The digests of a proof from leaf to root, joined."""
    return F.translate(proof, "*,", "")


def recomputed_root(digest: Column, proof: Column) -> Column:
    """The root that a leaf's digest leads to with a proof; the row is unchanged if it equals the known root."""
    steps = F.filter(F.split(proof, ","), lambda step: step != "")
    return F.aggregate(steps, digest, lambda node, step: F.sha2(F.replace(step, F.lit("*"), node), 256))


def dataset_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The proof of every document, by language. Columns: doc_id, lang, leaf, subroot, root, proof."""
    docs = read_corpus(spark, base_dir, "documents")
    return with_proofs(docs.select("doc_id", "lang", leaf_digest([F.col(c) for c in FIELDS]).alias("leaf")))
