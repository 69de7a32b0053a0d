"""Carry the last known row of each key forward to given dates."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def carried_forward(rows: DataFrame, key: str, at: str, values: list[str], dates: Iterable[dt.date],
                    name: str = "AsOfDate") -> DataFrame:
    """For each key and each of ``dates``: the row with the latest ``at`` on or before that date.

    Columns: ``name``, ``key``, ``at`` and ``values``. A key has no row for dates
    before its first one. Of the rows between two neighbouring dates only the
    latest can count. An aggregation, partial on the map side, picks it first, so
    even a key that holds most rows comes down to one row for each date before
    rows are put in order.
    """
    days = sorted(set(dates))
    asked = F.lit(days) if days else F.array().cast("array<date>")
    turn = F.size(F.filter(asked, lambda day: day < F.col(at)))
    newest = (rows.where(F.col(at).isNotNull()).withColumn("_turn", turn).where(F.col("_turn") < len(days))
              .groupBy(key, "_turn").agg(F.max_by(F.struct(at, *values), at).alias("_last")))
    following = F.lead("_turn", 1, len(days)).over(Window.partitionBy(key).orderBy("_turn"))
    until = newest.withColumn("_until", following)
    return until.select(F.explode(F.slice(asked, F.col("_turn") + 1, F.col("_until") - F.col("_turn"))).alias(name),
                        key, "_last.*")
