"""Prepare a training corpus: filter, remove duplicates and benchmark text, mix the sources and cut shards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starfeed.llm.decontaminate import without_contaminated
from starfeed.llm.mixing import mix_sources
from starfeed.llm.near_duplicates import without_near_duplicates
from starfeed.llm.sharding import shard_documents
from starfeed.llm.tables import read_corpus, store
from starfeed.llm.toxicity import without_toxic


def with_new_length(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars``, if there is such a column, no larger than the text."""
    length = F.char_length("text").cast("long")
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.when(F.col("n_chars") > length, length).otherwise(F.col("n_chars")))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not likely toxic."""
    return without_toxic(docs, read_corpus(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark text; ``n_chars`` follows where passages were cut out."""
    return with_new_length(without_contaminated(docs, read_corpus(spark, sf_dir, "benchmark")))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources uses them; one of each source may be cut."""
    return with_new_length(mix_sources(docs))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with the number of their shard."""
    return shard_documents(docs)


STAGES = [("toxicity", drop_toxic), ("near_duplicates", drop_near_duplicates), ("decontamination", drop_contaminated),
          ("mixing", mix), ("sharding", shard)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each stage reads what the last one wrote."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), f"stage-{name}")
    return docs
