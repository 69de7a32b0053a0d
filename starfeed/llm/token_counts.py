"""Count tokens exactly and answer questions about every context limit from one histogram."""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starfeed.llm.tables import read_corpus, running_totals, store

#: Splits text into the pieces that the byte-pair ranks are applied to.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
#: Longer runs of white space exhaust the stack of the splitting pattern, so they are split off first.
LONG_BLANK = re.compile(r"[^\S\x1c-\x1f]{10000,}")


@lru_cache(maxsize=1)
def encoders(ranks: bytes) -> tuple[tiktoken.Encoding, tiktoken.Encoding]:
    """The tokenizer whose rank file has the content ``ranks``, and one that takes each text as a single piece."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    known = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tuple(tiktoken.Encoding("corpus", pat_str=pattern, special_tokens={}, mergeable_ranks=known)
                 for pattern in (PIECES, r"(?s:.+)"))


def count_tokens(text: str, whole: tiktoken.Encoding, single: tiktoken.Encoding) -> int:
    """Number of tokens of ``text``, also with white space of any length.

    The last character of white space before a word may belong to the word; all
    before it is one piece.
    """
    total, done = 0, 0
    for run in LONG_BLANK.finditer(text):
        end = run.end() - (run.end() < len(text))
        total += len(whole.encode_ordinary(text[done:run.start()])) + len(single.encode_ordinary(text[run.start():end]))
        done = end
    return total + len(whole.encode_ordinary(text[done:]))


def token_count(spark: SparkSession, text: Column, vocabulary: str) -> Column:
    """Number of tokens of ``text``; 0 for null. Only the driver reads the file ``vocabulary``."""
    with open(vocabulary, "rb") as file:
        ranks = spark.sparkContext.broadcast(file.read())

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        encodings = encoders(ranks.value)
        return pd.Series([count_tokens(t, *encodings) if t else 0 for t in texts], dtype="int64")

    return count(text)


def length_histogram(lengths: DataFrame) -> DataFrame:
    """For each length that occurs, taken as a context limit: what fits and what is cut.

    ``lengths`` has a column ``length``. Columns: length, documents (of that
    length), longer_documents, share_that_fits, total_tokens (of the corpus),
    truncated_tokens (if every document is cut to this length).
    """
    counted = (lengths.groupBy("length").agg(F.count(F.lit(1)).alias("documents"))
               .withColumn("tokens", F.col("length") * F.col("documents")).withColumn("shortness", -F.col("length")))
    histogram = store(counted, "lengths")
    totals = histogram.agg(F.sum("documents"), F.sum("tokens")).first()
    sums = running_totals(histogram, ["shortness"], ["documents", "tokens"])
    longer = F.col("before_documents")
    return sums.select(
        "length", "documents", longer.alias("longer_documents"),
        (1 - longer / F.lit(totals[0] or 1)).alias("share_that_fits"),
        F.lit(totals[1] or 0).cast("long").alias("total_tokens"),
        (F.lit(totals[1] or 0) - F.col("before_tokens") + longer * F.col("length")).alias("truncated_tokens"))


def token_length_histogram(spark: SparkSession, base_dir: str, vocabulary: str | None = None) -> DataFrame:
    """The length histogram of all documents; see :func:`length_histogram`.

    ``vocabulary`` is a rank file; by default the 50k byte-level one in the folder TOKENIZER_DIR.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    docs = read_corpus(spark, base_dir, "documents")
    return length_histogram(docs.select(token_count(spark, F.col("text"), path).alias("length")))
