"""Exact top-k search by inner product with score bounds (MaxScore).

Vectors are treated as documents whose terms are the dimensions. Rows are dealt
into blocks of bounded size; each block of queries meets each block of
candidates in a group of its own, and the best scores of the blocks are merged.
Integers are multiplied as doubles wherever all sums are exact in them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starfeed.llm.tables import read_corpus, store

QUERY_BLOCK = CANDIDATE_BLOCK = 16_384
#: Candidates that are scored in full first, for a threshold.
SEEDS = 512


class Postings:
    """A block of candidates, by term, with the bounds of each term.

    The terms with the largest components come first, so that the essential
    terms of a query are one contiguous range of postings.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        highs, lows = vectors.max(axis=0), vectors.min(axis=0)
        self.ids, self.terms = ids, np.argsort(-np.maximum(highs, -lows), kind="stable")
        self.highs, self.lows = highs[self.terms], lows[self.terms]
        self.values = np.ascontiguousarray(vectors[:, self.terms].T)

    def max_score(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids and scores of the ``k`` candidates with the largest inner product; ties go to smaller ids.

        Terms are essential until the bounds of all later ones together stay
        below the threshold; their postings are traversed whole. The others are
        probed only for candidates that can still reach the threshold.
        """
        query = query[self.terms]
        seeds = (query @ self.values[:, :SEEDS])[self.ids[:SEEDS] != query_id]
        threshold = np.partition(seeds, -k)[-k] if len(seeds) >= k else -np.inf
        bounds = np.maximum(query * self.highs, query * self.lows)
        rest = np.append(np.cumsum(bounds[::-1])[::-1], 0)
        below = np.flatnonzero(rest < threshold)
        split = below[0] if len(below) else len(query)
        scores = query[:split] @ self.values[:split]
        competitive = np.flatnonzero((scores + rest[split] >= threshold) & (self.ids != query_id))
        scores = scores[competitive] + query[split:] @ self.values[split:, competitive]
        if len(scores) > k:
            top = scores >= np.partition(scores, -k)[-k]
            competitive, scores = competitive[top], scores[top]
        best = np.lexsort((self.ids[competitive], -scores))[:k]
        return self.ids[competitive][best], scores[best].astype(np.int64)


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """One row for each vector; shorter ones are filled with zeros."""
    out = np.zeros((len(vectors), width), dtype=np.int64)
    for row, vector in zip(out, vectors):
        row[:len(vector)] = vector
    return out


def top_k(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """The ``k`` candidates with the largest inner product for each query.

    Both inputs have id (long) and vector (array of longs), with unique ids. A
    candidate with the query's own id is left out. Missing components count as
    zero. Columns: query_id, rank (from 1), id, score.
    """
    n_queries = max(1, -(-queries.count() // QUERY_BLOCK))
    n_candidates = max(1, -(-candidates.count() // CANDIDATE_BLOCK))

    def dealt(df: DataFrame, own: str, blocks: int, other: str, copies: int) -> DataFrame:
        return (df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(blocks)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(copies - 1).cast("long")))))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(left) and len(right):
            width = max(left["vector"].map(len).max(), right["vector"].map(len).max())
            wanted, vectors = _matrix(left["vector"], width), _matrix(right["vector"], width)
            if width * float(np.abs(wanted).max(initial=1)) * float(np.abs(vectors).max(initial=1)) < 2 ** 53:
                wanted, vectors = wanted.astype(float), vectors.astype(float)
            postings = Postings(right["id"].to_numpy(), vectors)
            for query_id, query in zip(left["id"], wanted):
                best, scores = postings.max_score(query_id, query, k)
                found.append(pd.DataFrame({"query_id": query_id, "id": best, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "id": [], "score": []}, dtype="int64")

    left = dealt(queries, "q", n_queries, "c", n_candidates).groupBy("q", "c")
    right = dealt(candidates, "c", n_candidates, "q", n_queries).groupBy("q", "c")
    found = left.cogroup(right).applyInPandas(search, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))


def nearest_embeddings(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most similar vectors for every 50th embedding, by integer inner product.

    Components are scaled by 256 and rounded down. Vectors that are null, or hold
    null or non-finite components, take no part; of rows that share an id, the
    smallest vector counts. Columns: query_id, rank, vec_id, score.
    """
    table = read_corpus(spark, base_dir, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    rows = store(table.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(finite)
                 .groupBy(F.col("vec_id").alias("id")).agg(F.min(scaled).alias("vector")), "vectors")
    return top_k(rows.where("id % 50 = 0"), rows, k).withColumnRenamed("id", "vec_id")
