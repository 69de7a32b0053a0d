"""Fingerprint documents by winnowing.

Every run of ``GRAM`` characters is hashed, and of each ``WINDOW`` consecutive
hashes the smallest is kept, the rightmost one on ties, together with its
position. Texts that share a run of at least ``GRAM + WINDOW - 1`` characters
therefore share a kept hash, and no kept hash stems from a shorter run than ``GRAM``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starfeed.llm.tables import read_corpus

GRAM = 20
WINDOW = 41

_SPREAD, _BASE, _FINISH = (np.uint64(n) for n in (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xC2B2AE3D27D4EB4F))


def gram_hashes(text: str, gram: int = GRAM) -> np.ndarray:
    """A 32-bit hash of every run of ``gram`` characters; of the whole text if it is shorter.

    Runs are put together from runs of half their length: the hash of a run is
    a polynomial in its characters, so that of two neighbours follows from theirs.
    """
    run = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64) * _SPREAD
    run ^= run >> np.uint64(32)
    gram = min(gram, len(run))
    whole, size, length, base = None, 0, 1, np.array([_BASE])
    while gram:
        if gram & length:
            whole = run if whole is None else whole[:len(whole) - length] * base + run[size:]
            size, gram = size + length, gram - length
        if gram:
            run = run[:-length] * base + run[length:]
            base, length = base * base, length * 2
    return np.empty(0, np.uint64) if whole is None else (whole ^ whole >> np.uint64(29)) * _FINISH >> np.uint64(32)


def winnow(text: str | None, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Positions (in characters) and hashes that are kept; none for a null or empty text."""
    hashes = gram_hashes(text or "", gram)
    if not len(hashes):
        return np.empty(0, np.int32), np.empty(0, np.int32)
    last = np.uint64(0xFFFFFFFF)
    least = hashes << np.uint64(32) | last - np.arange(len(hashes), dtype=np.uint64)
    window, size = min(window, len(least)), 1
    while size < window:
        step = min(size, window - size)
        least, size = np.minimum(least[:-step], least[step:]), size + step
    kept = least[np.append(True, least[1:] != least[:-1])]
    return (last - (kept & last)).astype(np.int32), (kept >> np.uint64(32)).astype(np.uint32).view(np.int32)


def fingerprint(text: Column, gram: int = GRAM, window: int = WINDOW) -> Column:
    """(positions, hashes) kept of each text, in the order of the text."""
    @F.arrow_udf("struct<positions:array<int>,hashes:array<int>>")
    def measure(texts: pa.Array) -> pa.Array:
        kept = [winnow(t.as_py(), gram, window) for t in texts]
        offsets = pa.array(np.cumsum([0] + [len(p) for p, _ in kept]), pa.int32())
        lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([k[i] for k in kept] or [[]]), pa.int32()))
                 for i in (0, 1)]
        return pa.StructArray.from_arrays(lists, names=["positions", "hashes"])

    return measure.asNondeterministic()(text)


def as_text(prints: Column) -> Column:
    """The distinct hashes in the order of the text, eight hex digits each; empty for an empty text."""
    return F.array_join(F.transform(F.array_distinct(prints["hashes"]), lambda h: F.right(F.concat(F.lit("0000000"), F.hex(h)), F.lit(8))), "")


def likeness(one: Column, other: Column) -> Column:
    """Share of the distinct hashes of both fingerprints that they have in common: 0 to 1; 1 if both are empty."""
    either = F.size(F.array_union(one["hashes"], other["hashes"]))
    return F.when(either == 0, 1.0).otherwise(F.size(F.array_intersect(one["hashes"], other["hashes"])) / either)


def shared_positions(one: Column, other: Column) -> Column:
    """Positions in the first text at which a run of characters begins that the second one has too."""
    both = F.array_intersect(one["hashes"], other["hashes"])
    pairs = F.filter(F.arrays_zip(one["positions"].alias("at"), one["hashes"].alias("hash")),
                     lambda p: F.array_contains(both, p["hash"]))
    return F.transform(pairs, lambda p: p["at"])


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fingerprint of every document. Columns: doc_id, positions, hashes."""
    docs = read_corpus(spark, base_dir, "documents")
    return docs.select("doc_id", fingerprint(F.col("text")).alias("_f")).select("doc_id", "_f.*")
