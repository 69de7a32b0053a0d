"""Aggregate a fact by its foreign key before joining the dimension.

Reports group a fact by a dimension attribute (product name, department,
currency). Joining first would shuffle every fact row by the foreign key and
put a hot key (one product holds a tenth of all sales lines) in one task.
Aggregating by the key first lets partial aggregation collapse each key inside
every map task, so the join sees one row per key and the hot key costs nothing.
Sums of sums are exact for integers and decimals and keep SQL's null rules
(null only when every input is null).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sum_by_key(fact: DataFrame, keys: list[str], measures: dict[str, Column]) -> DataFrame:
    """``fact`` grouped by ``keys`` with one aggregate column per measure name."""
    return fact.groupBy(*keys).agg(*[expr.alias(name) for name, expr in measures.items()])


def money_total(col: str) -> Column:
    """Re-sum partial money sums and keep the type a single sum of ``decimal(19,4)`` has."""
    return F.sum(col).cast("decimal(29,4)")
