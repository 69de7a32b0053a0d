"""Age in calendar years and the age bands of the survey and quota reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_AS_OF = dt.date(2026, 1, 1)

# Respondent bands of the survey reports: (label, highest age in the band); the
# last band takes everything older and null birth dates.
SURVEY_AGE_BANDS = [("<16", 15), ("16-25", 25), ("26-40", 40), (">40", None)]

# Employee bands of the quota report, read the same way.
EMPLOYEE_AGE_BANDS = [("<=30", 30), ("31-40", 40), ("41-50", 50), (">50", None)]


def age_in_years(birth_date: Column, as_of: dt.date = DEFAULT_AS_OF) -> Column:
    """Calendar years between birth and ``as_of``, ignoring the birthday
    (born 2000-12-31 is 26 on 2026-01-01)."""
    return F.lit(as_of.year) - F.year(birth_date)


def age_band(birth_date: Column, bands, as_of: dt.date = DEFAULT_AS_OF) -> Column:
    """Label of the band holding the age; a null birth date lands in the last band."""
    age = age_in_years(birth_date, as_of)
    expr = None
    for label, upper in bands:
        if upper is None:
            expr = expr.otherwise(F.lit(label)) if expr is not None else F.lit(label)
            break
        cond = age <= upper
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def band_order(column: str, bands) -> Column:
    """Position of a band label in ``bands`` (youngest first), for sorting."""
    expr = None
    for i, (label, _) in enumerate(bands):
        cond = F.col(column) == label
        expr = F.when(cond, i) if expr is None else expr.when(cond, i)
    return expr
