"""Join rows whose time intervals overlap."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKET = dt.timedelta(days=30)


def overlapping(left: DataFrame, right: DataFrame, key: str, bucket: dt.timedelta = BUCKET) -> DataFrame:
    """Pairs of rows with equal ``key`` whose intervals share more than an instant.

    ``left`` has the timestamps left_start and left_end, ``right`` right_start and
    right_end; an interval without an end never ends. Both sides are joined on
    key and time bucket, which spreads the rows of a hot key over its buckets. A
    pair that meets in several buckets is kept in the first. Intervals without an end
    reach to the last bucket in which any interval starts, as pairs meet no later.
    """
    width = bucket // dt.timedelta(microseconds=1)

    def start_bucket(side: str):
        return F.floor(F.unix_micros(f"{side}_start") / F.lit(width))

    last = left.select(start_bucket("left").alias("b")).union(right.select(start_bucket("right").alias("b"))).agg(F.max("b")).scalar()

    def placed(rows: DataFrame, side: str) -> DataFrame:
        end = F.floor(F.unix_micros(f"{side}_end") / F.lit(width))
        until = F.greatest(start_bucket(side), F.least(F.coalesce(end, last), last))
        return rows.withColumn("_bucket", F.explode(F.sequence(start_bucket(side), until)))

    pairs = placed(left, "left").join(placed(right, "right"), [key, "_bucket"])
    first = F.col("_bucket") == F.greatest(start_bucket("left"), start_bucket("right"))
    starts, ends = F.greatest("left_start", "right_start"), F.least("left_end", "right_end")
    return pairs.where(first & (ends.isNull() | (starts < ends))).drop("_bucket")
