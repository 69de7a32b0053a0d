"""Profile the columns of a table: nulls, distinct values, range and the weight of the commonest value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Longer texts are told apart by their SHA-256, so that they need not be shuffled.
LONG_TEXT = 64


def _as_text(name: str, kind: str) -> Column:
    """A text that differs for different values; 0.0 and -0.0 are one value."""
    column = F.col(f"`{name}`")
    if kind in ("double", "float"):
        column = column + F.lit(0.0)
    text = column.cast("string")
    return F.when(F.octet_length(text) > LONG_TEXT, F.sha2(text, 256)).otherwise(text) if kind == "string" else text


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column of ``df``, also if it is empty; all counts are exact.

    The values of all columns are counted in one pass, with partial sums on the
    map side, so a value that fills most of a column costs one row for each task.
    """
    texts = df.select(*[_as_text(name, kind).alias(name) for name, kind in df.dtypes])
    counted = (texts.unpivot([], [F.col(f"`{c}`") for c in df.columns], "column_name", "value").groupBy("column_name", "value")
               .agg(F.count(F.lit(1)).alias("n")))
    known = F.col("value").isNotNull()
    counts = counted.groupBy("column_name").agg(
        F.sum("n").alias("row_count"), F.sum(F.when(~known, F.col("n"))).alias("null_count"),
        F.count("value").alias("distinct_count"), F.max(F.when(known, F.col("n"))).alias("top_count"))
    ends = df.agg(*[F.struct(F.lit(name).alias("column_name"), F.min(f"`{name}`").cast("string").alias("min_value"),
                             F.max(f"`{name}`").cast("string").alias("max_value")).alias(f"c{i}")
                    for i, name in enumerate(df.columns)])
    ranges = ends.select(F.explode(F.array(*ends.columns)).alias("r")).select("r.*")
    numbers = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("row_count", "null_count", "distinct_count", "top_count")]
    return ranges.join(counts, "column_name", "left").select(F.lit(table_name).alias("table_name"), "column_name", *numbers,
                                                             "min_value", "max_value")
