"""Exact integer and decimal arithmetic for report measures."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncated_quotient(numerator: Column, denominator: Column) -> Column:
    """``numerator div denominator`` truncated toward zero; null when the denominator is 0 or null.

    Used for the mean of an integer column, which the reports define as the
    sum of non-null values divided by their number, truncated (1 and 2 give 1).
    """
    num = numerator.cast("decimal(38,0)")
    den = denominator.cast("decimal(38,0)")
    safe = F.when(den != 0, den)
    rem = num % safe
    return ((num - rem) / safe).cast("bigint")


def ratio_half_up(numerator: Column, denominator: Column, precision: int, scale: int) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``scale`` decimals, exactly.

    Decimal division in Spark rounds its quotient to a bounded scale before a
    later cast rounds again, which can move a value that lies just below a tie.
    Here the quotient is formed from an exact integer remainder instead, so the
    single rounding step is applied to the true ratio. The numerator must not
    carry more than ``scale`` decimals. The result is ``decimal(precision, scale)``;
    null when the denominator is 0 or null, or when the ratio is too large for that type.
    """
    factor = F.lit(Decimal(10) ** scale)
    num = numerator.cast("decimal(38,4)") * factor
    den = F.when(denominator != 0, denominator).cast("decimal(38,0)")
    rem = num % den
    quotient = ((num - rem) / den).cast("decimal(38,0)")
    away = F.signum(num) * F.signum(den)
    bump = F.when(F.abs(rem) * 2 >= F.abs(den), away.cast("decimal(38,0)")).otherwise(F.lit(Decimal(0)))
    units = (quotient + bump).try_cast(f"decimal({precision},0)")
    return (units * F.lit(Decimal(1).scaleb(-scale))).cast(f"decimal({precision},{scale})")


def percent_half_up(part: Column, whole: Column) -> Column:
    """``part * 100 / whole`` of two money amounts, as ``decimal(20,2)`` rounded half away from zero.

    Null when either amount is null, ``whole`` is 0 or the percentage does not fit.
    """
    return ratio_half_up(part.cast("decimal(32,4)") * 1_000_000, whole.cast("decimal(32,4)") * 10_000, 20, 2)


def decimal_lit(value) -> Column:
    """A decimal literal with exactly the digits of ``value`` (never a double)."""
    return F.lit(Decimal(str(value)))


def approx_distinct(col: str, lg_k: int = 17) -> Column:
    """Estimated number of distinct values of ``col`` from a mergeable HyperLogLog sketch.

    ``lg_k`` sets 2^lg_k buckets (standard error about 1.04 / sqrt(2^lg_k):
    0.3 % at 17, 0.6 % at 15). The sketch is one binary value per group and
    task, merged map-side; small groups are counted exactly.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("bigint")
