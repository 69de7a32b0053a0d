"""Split keys that hold too many rows into contiguous chunks of their order.

Ordered per-key logic (comparing each row with the one before it) is written
as a window partitioned by key, which puts every row of a key in one task. A
key may hold a large share of all rows. Here the rows of each key are counted
first (partial aggregation, so even a huge key costs one row per map task);
keys above ``max_rows`` get split points at approximate quantiles of their
order value, and every row gets the number of its chunk. Windows partitioned
by (key, chunk) then spread a hot key over many tasks while each chunk stays
a contiguous, ordered stretch of that key. Keys below the limit keep chunk 0,
so ordinary data is processed exactly as with a plain window by key.

The quantile table holds at most ``SPLITS`` points for each hot key, and
there are at most (rows / max_rows) hot keys, so its size is bounded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Split points per hot key; a key holding a third of all rows becomes this many chunks.
SPLITS = 128

# Rows a key may hold before it is split.
DEFAULT_MAX_ROWS = 2_000_000


def with_chunks(df: DataFrame, key: str, order_value: Column, max_rows: int = DEFAULT_MAX_ROWS
                ) -> tuple[DataFrame, bool]:
    """``df`` plus an int column ``chunk``; and whether any key was split.

    ``order_value`` is a numeric column; rows of one key with equal values share
    a chunk, and chunk numbers grow with it.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    hot = counts.where(F.col("_rows") > max_rows).select(key)
    if hot.isEmpty():
        return df.withColumn("chunk", F.lit(0)), False
    fractions = [i / SPLITS for i in range(1, SPLITS)]
    points = (df.join(hot, key, "left_semi")
              .groupBy(key).agg(F.percentile_approx(order_value, fractions, 10000).alias("_points")))
    value = order_value.cast("double")
    chunk = F.coalesce(F.size(F.filter("_points", lambda p: p.cast("double") < value)), F.lit(0))
    out = (df.join(points, key, "left")
           .withColumn("chunk", F.when(F.col("_points").isNull(), F.lit(0)).otherwise(chunk).cast("int"))
           .drop("_points"))
    return out, True


def previous_chunk_tail(df: DataFrame, key: str, order: list[str], value: Column) -> DataFrame:
    """Per (key, chunk): ``value`` of the last row of the nearest earlier chunk of the same key.

    One row per chunk goes through the window, so a split key costs at most
    ``SPLITS`` rows there.
    """
    ordering = F.struct(*[F.col(c) for c in order])
    tails = df.groupBy(key, "chunk").agg(F.max_by(value, ordering).alias("_tail"))
    earlier = Window.partitionBy(key).orderBy("chunk")
    return tails.select(key, "chunk", F.lag("_tail").over(earlier).alias("prev_tail"))


def next_chunk_head(df: DataFrame, key: str, value: Column) -> DataFrame:
    """Per (key, chunk): the smallest non-null ``value`` among all later chunks of the same key."""
    heads = df.groupBy(key, "chunk").agg(F.min(value).alias("_head"))
    later = Window.partitionBy(key).orderBy(F.col("chunk").desc()).rowsBetween(Window.unboundedPreceding, -1)
    return heads.select(key, "chunk", F.min("_head").over(later).alias("next_head"))
