"""Score documents for toxicity with gradient-boosted trees and isotonic calibration.

The trees see a few dense features of a text: how dense insults are, how close
they stand to words that address the reader, and the rates of capitals,
punctuation and disguised spellings.
"""

from __future__ import annotations

import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starfeed.llm.tables import read_corpus, store
from starfeed.llm.tone import INSULTS, SECOND_PERSON, by_length, text_features


def features(text: Column, learned: list[str]) -> Column:
    insults, readers = (frozenset(w.encode() for w in words) for words in (INSULTS, SECOND_PERSON))
    stems = by_length(learned)

    @F.pandas_udf("array<double>")
    def measure(texts: pd.Series) -> pd.Series:
        return pd.Series([text_features(t, insults, stems, readers) for t in texts])

    return array_to_vector(measure.asNondeterministic()(text))


def learn_lexicon(labelled: DataFrame, least_ratio: float = 4, least_deviation: float = 5, size: int = 200) -> list[str]:
    """Beginnings of words (five letters) that are far more common in toxic documents than chance allows.

    Beginnings also catch inflected and compound insults of languages the fixed list covers badly.
    """
    words = F.filter(F.split(F.lower("text"), "[^\\p{L}]+"), lambda w: F.char_length(w) >= 5)
    stems = F.array_distinct(F.transform(words, lambda w: F.substring(w, 1, 5)))
    share = labelled.agg(F.avg("label")).first()[0] or 0.0
    counted = (labelled.select("label", F.explode(stems).alias("stem")).groupBy("stem")
               .agg(F.sum("label").alias("toxic"), F.count("label").alias("n")))
    expected = F.col("n") * F.lit(share)
    deviation = (F.col("toxic") - expected) / F.sqrt(expected + 1)
    found = counted.where((deviation >= least_deviation) & (F.col("toxic") >= least_ratio * expected))
    return [r["stem"] for r in found.orderBy(deviation.desc(), "stem").limit(size).collect()]


def held_out(doc_id: Column) -> Column:
    """One document in five, whose label no model sees."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def with_toxicity(docs: DataFrame, labelled_docs: DataFrame, labels: DataFrame, max_labels: int = 20_000) -> DataFrame:
    """``docs`` with ``toxicity``, the calibrated probability of label 1.

    At most ``max_labels`` labels that are not held out are used, chosen by a
    hash of their id; a quarter of each kind calibrates the word list and trees
    learned from the rest. Every text gets a score, null and empty ones too.
    With fewer than two labels of either kind, all documents get the share of
    toxic labels.
    """
    chosen = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.max("toxic").cast("double").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labels))
    in_kind = F.row_number().over(Window.partitionBy("label").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id"))
    sample = store(labelled_docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "labelled")
    parts = sample.select("doc_id", "label").distinct().select("doc_id", (in_kind % 4 == 2).alias("calibrates"))
    sample = sample.join(F.broadcast(parts), "doc_id")
    kinds = sample.select("label", "calibrates").distinct().count()
    if kinds < 4:
        share = sample.agg(F.avg("label")).first()[0] or 0.0
        return docs.withColumn("toxicity", F.lit(float(share)))
    learned = learn_lexicon(sample.where("NOT calibrates"))
    rows = store(sample.select("label", "calibrates", features(F.col("text"), learned).alias("features")), "features")
    trees = GBTClassifier(maxIter=20, maxDepth=4, stepSize=0.2, minInstancesPerNode=5, seed=3).fit(rows.where("NOT calibrates"))
    margin = vector_to_array("rawPrediction")[1].alias("margin")
    steps = (trees.transform(rows.where("calibrates")).select("label", margin).groupBy("margin")
             .agg(F.avg("label").alias("label"), F.count("label").cast("double").alias("labels")))
    scale = IsotonicRegression(featuresCol="margin", weightCol="labels", predictionCol="toxicity").fit(steps)
    whole = docs.select("text", F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "toxicity"]).alias("_row"))
    scored = trees.transform(whole.select("_row", features(F.col("text"), learned).alias("features")))
    return scale.transform(scored.select("_row", margin)).select("_row.*", "toxicity")


def without_toxic(docs: DataFrame, labels: DataFrame, limit: float = 0.5) -> DataFrame:
    """``docs`` without the documents that are more likely toxic than not; a column ``toxicity`` of theirs is kept."""
    own = docs.withColumnRenamed("toxicity", "_own_toxicity")
    clean = with_toxicity(own, own, labels).where(F.col("toxicity") < limit)
    return clean.drop("toxicity").withColumnRenamed("_own_toxicity", "toxicity").select(*[F.col(f"`{c}`") for c in docs.columns])


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document. Columns: doc_id, held_out, score, predicted."""
    docs = read_corpus(spark, base_dir, "documents").select("doc_id", "text")
    scored = with_toxicity(docs, docs, read_corpus(spark, base_dir, "labels"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
