"""Draw the documents that are most like a target corpus, by importance resampling.

A feature is a run of consecutive words, hashed into a fixed number of buckets.
Comparing how often the target and the corpus fall into a bucket gives its gain;
the gains of a document add up to its weight. Random noise on the weights (the
Gumbel top-k trick) turns the highest scores into a sample without replacement.

Texts are read in batches: they are joined with a separator, one regex pass finds
the words of all of them, and the offsets of the documents tell which runs cross
from one document into the next and do not count.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starfeed.llm.tables import read_corpus, running_totals, store

BUCKETS = 10_000
LONGEST_RUN = 1
SEED = 2024
MIN_WORDS = 20
PERCENT = 10

#: ASCII letters and digits and all bytes of other characters, once A-Z are in lower case.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_IN_WORD = np.array([_WORD.fullmatch(bytes([b])) is not None for b in range(256)])
#: Texts joined at a time; a longer text is read alone.
_JOINED_BYTES = 1 << 20


def _joined(texts: pa.Array) -> Iterator[pa.Array]:
    """Consecutive slices of ``texts`` that are short enough to be joined."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + _JOINED_BYTES, "right")))
        yield texts.slice(start, stop - start)
        start = stop


def features(texts: pa.Array, longest: int = LONGEST_RUN, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The document (position in ``texts``) and bucket of every feature, and the words of each document."""
    raw = [t.encode() if t else b"" for t in texts.to_pylist()]
    text = b"\n".join(raw).lower()
    words = _WORD.findall(text)
    inside = _IN_WORD[np.frombuffer(b"\n" + text, dtype=np.uint8)]
    begins = np.cumsum([0] + [len(r) + 1 for r in raw])
    owner = np.searchsorted(begins, np.flatnonzero(inside[1:] & ~inside[:-1]), "right") - 1
    codes = np.fromiter(map(zlib.crc32, words), dtype=np.int64, count=len(words))
    found = [(owner, codes)]
    following = [b" " + w for w in words] if longest > 1 else []
    for more in range(1, min(longest, len(words))):
        codes = np.fromiter(map(zlib.crc32, following[more:], codes.tolist()), dtype=np.int64, count=len(words) - more)
        within = owner[more:] == owner[:-more]
        found.append((owner[more:][within], codes[within]))
    return (np.concatenate([o for o, _ in found]), np.concatenate([c for _, c in found]) % buckets,
            np.bincount(owner, minlength=len(raw)))


def bucket_counts(docs: DataFrame, longest: int = LONGEST_RUN, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket. Each task sends one number for each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for texts in _joined(batch.column(0)):
                total += np.bincount(features(texts, longest, buckets)[1], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    rows = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(buckets, dtype=np.int64)
    counts[rows["bucket"].to_numpy(dtype=np.int64)] = rows["n"].to_numpy(dtype=np.int64)
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a feature adds to a weight, by bucket: the log ratio of its smoothed shares, in thousandths."""
    size = len(corpus)
    ratio = ((target + 1.0) * (corpus.sum() + float(size))) / ((corpus + 1.0) * (target.sum() + float(size)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def importance(text: Column, gain: np.ndarray, longest: int = LONGEST_RUN) -> Column:
    """(n_words, n_features, weight) of each text; all 0 without words."""
    @F.arrow_udf("struct<n_words:long,n_features:long,weight:long>")
    def weigh(texts: pa.Array) -> pa.Array:
        parts = [[], [], []]
        for own in _joined(texts):
            owner, bucket, words = features(own, longest, len(gain))
            parts[0].append(words)
            parts[1].append(np.bincount(owner, minlength=len(own)))
            parts[2].append(np.bincount(owner, weights=gain[bucket], minlength=len(own)))
        columns = [pa.array(np.concatenate(p or [[]]).astype(np.int64)) for p in parts]
        return pa.StructArray.from_arrays(columns, names=["n_words", "n_features", "weight"])

    return weigh.asNondeterministic()(text)


def noise(doc_id: Column, seed: int = SEED) -> Column:
    """Gumbel noise in thousandths, fixed by seed and id; a null id counts as an empty one."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double") + 0.5) / F.lit(4294967296.0)
    return F.floor(F.lit(-1000.0) * F.log(-F.log(uniform))).cast("long")


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS,
             longest: int = LONGEST_RUN, buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """One row per document: doc_id, n_words, n_features, weight, score, rank.

    ``rank`` is 1, 2, 3 ... for the ``percent`` % of the documents with at least
    ``min_words`` words that are drawn, ordered by falling score and then by
    doc_id, and null for all others. A null text has no words. Join the drawn
    ids with the documents to get their texts.
    """
    gain = gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    weighed = docs.select("doc_id", importance(F.col("text"), gain, longest).alias("_i")).select("doc_id", "_i.*")
    scored = store(weighed.withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed)), "scores")
    able = scored.where(F.col("n_words") >= min_words)
    drawn = able.count() * percent // 100
    placed = running_totals(able.withColumn("_falling", -F.col("score")).withColumn("_row", F.lit(1).cast("long")),
                            ["_falling", "doc_id"], ["_row"])
    rank = F.col("before__row") + 1
    ranked = placed.select(*scored.columns, F.when(rank <= drawn, rank).alias("rank"))
    others = scored.where(F.col("n_words") < min_words).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(others)


def documents_like_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """The tenth of the documents drawn for their likeness to the benchmark texts.

    Columns: doc_id, n_features, weight, score, rank (null if not drawn).
    """
    docs, target = (read_corpus(spark, base_dir, name) for name in ("documents", "benchmark"))
    return resample(docs, target).select("doc_id", "n_features", "weight", "score", "rank")
