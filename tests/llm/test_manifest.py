"""Merkle proofs equal those of a plain tree, and tell changed rows."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from starfeed.llm.manifest import dataset_manifest, recomputed_root, siblings, with_proofs


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """The last digest and each leaf's siblings from bottom to top."""
    groups, level, proofs = [[i] for i in range(len(leaves))], list(leaves), [""] * len(leaves)
    while len(level) > 1:
        for at, group in enumerate(groups):
            for leaf in group:
                proofs[leaf] += level[at ^ 1] if at ^ 1 < len(level) else ""
        level = [h(*level[i:i + 2]) for i in range(0, len(level), 2)]
        groups = [sum(groups[i:i + 2], []) for i in range(0, len(groups), 2)]
    return level[0], proofs


def expected(rows):
    """{leaf: (subroot, root, siblings)} for rows of (tree, order, leaf)."""
    trees = {}
    for tree, order, leaf in sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] is not None, r[1] or 0, r[2])):
        trees.setdefault(tree, []).append(leaf)
    built = {tree: plain_tree(leaves) for tree, leaves in trees.items()}
    root, upper = plain_tree([top for top, _ in built.values()])
    return {leaf: (top, root, proof + above) for (tree, (top, proofs)), above in zip(built.items(), upper)
            for leaf, proof in zip(trees[tree], proofs)}


@pytest.mark.parametrize("levels", [1, 3, 12])
def test_proofs_equal_a_plain_tree(spark, levels):
    sizes = {None: 3, "": 1, "a": 37, "b": 64, "é": 2, "z": 5}
    rows = [(tree, None if i == 1 else i * 7 % 11 * 100 + i, h(str(tree), str(i))) for tree, n in sizes.items() for i in range(n)]
    proven = with_proofs(spark.createDataFrame(rows, "lang string, doc_id long, leaf string").repartition(3), levels=levels)
    result = proven.select("*", siblings(F.col("proof")).alias("s"), recomputed_root(F.col("leaf"), F.col("proof")).alias("again")).collect()
    assert {r["leaf"]: (r["subroot"], r["root"], r["s"]) for r in result} == expected(rows)
    assert len(result) == len(rows) and all(r["again"] == r["root"] for r in result)


def test_documents_odd_rows_and_changes(spark, corpus, corpus_rows, with_clashing_columns, tmp_path):
    docs = corpus.withColumn("n_chars", F.char_length("text").cast("long")).withColumn("lang", F.when(F.col("doc_id") % 3 > 0, "en"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = dataset_manifest(spark, str(tmp_path)).collect()
    leaves = {}
    for doc_id, text, source, _ in corpus_rows:
        values = [doc_id, source, "en" if doc_id % 3 else None, None if text is None else len(text), text]
        leaves[doc_id] = h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])
    assert {r["doc_id"]: r["leaf"] for r in rows} == leaves
    wrong = spark.createDataFrame(rows).select("root", recomputed_root(F.sha2("leaf", 256), F.col("proof")).alias("again"))
    assert wrong.where("root = again").count() == 0
    leaf = with_clashing_columns(corpus).withColumn("leaf", F.sha2(F.coalesce("text", F.lit("")), 256))
    assert with_proofs(leaf).columns == [*leaf.columns, "subroot", "root", "proof"]
    assert with_proofs(leaf.union(leaf)).count() == 2 * corpus.count()
    assert with_proofs(leaf.limit(0)).count() == 0
    alone = with_proofs(leaf.limit(1)).first()
    assert alone["leaf"] == alone["subroot"] == alone["root"] and alone["proof"] == ""
