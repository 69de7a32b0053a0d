"""Top-k with a full tie-break.

``orderBy(...).limit(n)`` plans as ``TakeOrderedAndProject``: every task keeps
its own n best rows and only those reach the final merge, so no full sort or
wide shuffle happens however large the input is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def top_n(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows of ``df`` under ``order``; ``order`` must break every tie."""
    if n < 0:
        raise ValueError("n must not be negative")
    return df.orderBy(*order).limit(n)
