"""Mix sources to target weights by weighted sampling without replacement.

Each source gets a budget of words. Whole passes over the source come first;
the rest of the budget is filled with documents in the order of exponential
keys scaled by a quality weight (Efraimidis and Spirakis), up to the point where
the running total of words meets the budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starfeed.llm.tables import read_corpus, running_totals, store

WORD = "[^\\x20\\x09-\\x0D]+"
SOURCE_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def prose_weight(n_bytes: Column, n_words: Column) -> Column:
    """Between 0.1 and 1: how close the bytes per word are to those of ordinary prose (about 6)."""
    away = F.abs(n_bytes / F.greatest(n_words, F.lit(1)) - 6) / 6
    return F.greatest(F.lit(0.1), F.exp(-away))


def with_keys(docs: DataFrame, seed: int) -> DataFrame:
    """``docs`` with ``_size`` in words and ``_key``, the sampling key (smaller keys are taken first)."""
    sized = docs.withColumn("_size", word_count(F.col("text")))
    low = F.xxhash64(F.lit(seed), "doc_id", "text").bitwiseAND(F.lit((1 << 53) - 1))
    uniform = (low + F.lit(0.5)) / F.lit(float(1 << 53))
    weight = prose_weight(F.coalesce(F.octet_length("text"), F.lit(0)), F.col("_size"))
    return sized.withColumn("_key", -F.log(uniform) / weight)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS,
                   max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Words to take from each source: columns source, source_size, target.

    ``sizes`` has one row per source. The targets share the total size by
    weight; none exceeds ``max_epochs`` times its source, and what is over goes
    to the others by weight. The common level (words per unit of weight) that
    satisfies this is the largest one found when sources are capped one by one
    in the order in which they reach their caps.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    pattern = F.array(*[F.lit(float(w)) for w in weights])
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weighed = (sizes.withColumn("_weight", F.get(pattern, turn))
               .withColumn("_cap", (F.col("source_size") * max_epochs).cast("double")))
    by_cap = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last())
    capped, left = by_cap.rowsBetween(Window.unboundedPreceding, -1), by_cap.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("_cap").over(capped), F.lit(0.0)))
             / F.sum("_weight").over(left))
    return (weighed.withColumn("_level", level).withColumn("_level", F.max("_level").over(everything))
            .select("source", "source_size",
                    F.least("_cap", F.col("_weight") * F.col("_level")).alias("target")))


def mixing_plan(keyed: DataFrame) -> DataFrame:
    """One row per source: its target, whole passes, and where the partial pass ends.

    ``keyed`` has source, _size and _key. The partial pass takes documents up to
    ``last_key`` whole, and from the next one, at ``cut_key``, the ``missing`` words.
    """
    targets = store(source_targets(keyed.groupBy("source").agg(F.sum("_size").alias("source_size"))), "targets")
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = (targets.withColumn("passes", passes.cast("int"))
               .withColumn("rest", F.round(F.col("target") - F.col("passes") * F.col("source_size")).cast("long")))
    rows = running_totals(keyed.select("source", "_key", "_size"), ["source", "_key"], ["_size"])
    starts = rows.groupBy(F.col("source").alias("_s")).agg(F.min("before__size").alias("_start"))
    budgets = store(targets.join(starts, targets["source"].eqNullSafe(starts["_s"])).drop("_s")
                    .withColumnRenamed("source", "_source"), "budgets")
    end = F.col("before__size") - F.col("_start") + F.col("_size")
    fits = end <= F.col("rest")
    placed = rows.where("_size > 0").join(budgets, rows["source"].eqNullSafe(budgets["_source"]))
    cuts = placed.groupBy(F.col("source").alias("_c")).agg(
        F.max(F.when(fits, F.col("_key"))).alias("last_key"), F.min(F.when(~fits, F.col("_key"))).alias("cut_key"),
        (F.first("rest") - F.coalesce(F.max(F.when(fits, end)), F.lit(0))).alias("missing"))
    return store(budgets.join(cuts, budgets["_source"].eqNullSafe(cuts["_c"]), "left").select(
        "_source", "source_size", "target", "passes", "last_key", "cut_key", "missing"), "mixing-plan")


def apply_mix(keyed: DataFrame, plan: DataFrame) -> DataFrame:
    """``keyed`` with source_size, target, ``copies`` (whole uses of the document) and ``part`` (words of one more)."""
    whole = F.coalesce(F.col("_key") <= F.col("last_key"), F.lit(False))
    cut = ~whole & F.coalesce(F.col("_key") == F.col("cut_key"), F.lit(False))
    return (keyed.join(plan, keyed["source"].eqNullSafe(plan["_source"]))
            .withColumn("copies", F.col("passes") + whole.cast("int"))
            .withColumn("part", F.when(cut, F.col("missing")).otherwise(0))
            .drop("_source", "passes", "last_key", "cut_key", "missing"))


def first_words(text: Column, n: Column) -> Column:
    """``text`` up to its ``n``-th word."""
    pieces = F.split(text, "(?<=[^\\x20\\x09-\\x0D])(?=[\\x20\\x09-\\x0D])")
    return F.array_join(F.slice(pieces, F.lit(1), n.cast("int")), "")


def mix_sources(docs: DataFrame, seed: int = 17) -> DataFrame:
    """The mixed corpus: each document as often as the mix uses it, with the columns of ``docs``.

    In each source one document may be cut, so that the budget is met. A null
    source is a source of its own. Equal rows are taken together.
    """
    narrow = store(with_keys(docs, seed).select("source", "_size", "_key"), "mixing-keys")
    rows = docs.select("doc_id", "text", "source", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"))
    mixed = apply_mix(with_keys(rows, seed), mixing_plan(narrow))
    full = F.array_repeat(F.lit(None).cast("long"), F.col("copies"))
    uses = F.concat(full, F.when(F.col("part") > 0, F.array("part")).otherwise(F.array().cast("array<long>")))
    used = mixed.select("_row", F.explode(uses).alias("_words"))
    text = F.when(F.col("_words").isNull(), F.col("_row.text")).otherwise(first_words(F.col("_row.text"), F.col("_words")))
    return used.select(*[text.alias(c) if c == "text" else F.col(f"_row.`{c}`") for c in docs.columns])


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words taken from each document when the corpus is mixed to the source weights.

    Columns: doc_id, size, source_size, target, taken, source, copies.
    """
    docs = read_corpus(spark, base_dir, "documents").select("doc_id", "text", "source")
    keyed = store(with_keys(docs, 17).drop("text"), "mixing-keys")
    mixed = apply_mix(keyed, mixing_plan(keyed))
    return mixed.select("doc_id", F.col("_size").alias("size"), "source_size", "target",
                        (F.col("_size") * F.col("copies") + F.col("part")).alias("taken"), "source", "copies")
