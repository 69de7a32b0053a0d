"""Find secrets in text: three fixed patterns, and strings that look random.

Random-looking strings are found with two character Markov models, one of random
strings and one of ordinary identifiers, compared by log-likelihood ratio. Both
are counted over the whole corpus: matches of the fixed patterns are the
labelled random strings, other long tokens without digits the ordinary ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starfeed.llm.tables import read_corpus

ASSIGN = re.compile(r"""(?ai:(?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
DIGIT = re.compile("[0-9]")
KINDS = ("assign", "access", "hex", "random")
SYMBOLS = 66
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_="
CODES = np.full(128, SYMBOLS - 1, dtype=np.int64)
CODES[[ord(c) for c in ALPHABET]] = np.arange(SYMBOLS)
#: Weight of a character's own frequency against the counts of its pairs.
BACKING = 10
#: A token is reported if it is this much likelier random than ordinary, in nats per character.
MIN_RATIO = 0.5


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the fixed patterns, by start and then kind."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 8]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def long_tokens(text: str, spans: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, bool]]:
    """(start, end, labelled): tokens of 20 characters or more; labelled if in a span of a fixed pattern."""
    at = reach = 0
    for m in TOKEN.finditer(text):
        while at < len(spans) and spans[at][0] < m.end():
            reach = max(reach, spans[at][2])
            at += 1
        yield m.start(), m.end(), m.start() < reach


def transitions(token: str) -> np.ndarray:
    codes = CODES[np.frombuffer(token.encode("ascii"), dtype=np.uint8)]
    return codes[:-1] * SYMBOLS + codes[1:]


def count_transitions(docs: DataFrame) -> np.ndarray:
    """Character pairs of ordinary (row 0) and random (row 1) tokens over all documents.

    The driver gets one row for each pair of characters that occurs.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, SYMBOLS * SYMBOLS), dtype=np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                if text:
                    for start, end, labelled in long_tokens(text, pattern_spans(text)):
                        if labelled or not DIGIT.search(text, start, end):
                            np.add.at(totals[int(labelled)], transitions(text[start:end]), 1)
        label, pair = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(label), pa.array(pair), pa.array(totals[label, pair])],
                                         names=["label", "pair", "n"])

    counted = (docs.select("text").mapInArrow(count, "label long, pair long, n long")
               .groupBy("label", "pair").agg(F.sum("n").alias("n")).collect())
    totals = np.zeros((2, SYMBOLS * SYMBOLS))
    for row in counted:
        totals[row["label"], row["pair"]] = row["n"]
    return totals


def log_ratios(totals: np.ndarray) -> np.ndarray:
    """For each character pair, log P(next | random) - log P(next | ordinary).

    Rare pairs lean on how common the second character is. The labelled random
    strings are mostly hexadecimal, so an even choice among all characters has
    an equal part in the model of random strings.
    """
    pairs = totals.reshape(2, SYMBOLS, SYMBOLS)
    single = pairs.sum(axis=1, keepdims=True) + 1
    single = single / single.sum(axis=2, keepdims=True)
    ordinary, random = (pairs + BACKING * single) / (pairs.sum(axis=2, keepdims=True) + BACKING)
    return (np.log((random + 1 / SYMBOLS) / 2) - np.log(ordinary)).ravel()


def find_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with ``secrets``: an array of (kind, start, end), by start, in characters, end exclusive.

    Kinds are assign, access, hex and random. A null text has none, and a line of
    one repeated character is not random.
    """
    ratios = docs.sparkSession.sparkContext.broadcast(log_ratios(count_transitions(docs)))

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def find(texts: pd.Series) -> pd.Series:
        rows = []
        for text in texts:
            spans = pattern_spans(text) if text else []
            more = [(start, 3, end) for start, end, labelled in long_tokens(text or "", spans)
                    if not labelled and len(set(text[start:end])) > 1 and ratios.value[transitions(text[start:end])].mean() > MIN_RATIO]
            rows.append([{"kind": KINDS[k], "start": s, "end": e} for s, k, e in sorted(spans + more)])
        return pd.Series(rows)

    return docs.withColumn("secrets", find.asNondeterministic()("text"))


def secret_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document.

    Columns: doc_id, n_assign, n_access, n_hex, base_sha256 (of the fixed patterns' spans), spans.
    """
    found = find_secrets(read_corpus(spark, base_dir, "documents").select("doc_id", "text")).drop("text")
    fixed = F.filter("secrets", lambda s: s["kind"] != "random")

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *[number(k) for k in KINDS[:3]], F.sha2(joined(fixed), 256).alias("base_sha256"),
                        joined(F.col("secrets")).alias("spans"), number("random"))
