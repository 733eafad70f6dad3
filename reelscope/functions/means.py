"""Exact decimal means.

Scores are ``decimal(10,2)``.  A mean is the exact quotient of the decimal sum
of the non-null scores by their count, rounded half-up (away from zero on a
tie) to six places, as ``decimal(14,6)``.  Spark's ``avg`` is not used: the sum
and count are kept as separate aggregates so they can be merged map-side,
weighted by label occurrences, or carried through streaming state, and the
division happens once at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

RATING_TYPE = DecimalType(10, 2)
MEAN_TYPE = DecimalType(14, 6)


def exact_mean(total: Column | str, count: Column | str) -> Column:
    """``total / count`` rounded half-up to six places; NULL when ``count`` is 0.

    ``try_divide`` keeps a zero count from failing under ANSI mode; the cast
    from the wide quotient to ``decimal(14,6)`` rounds half-up.
    """
    total = F.col(total) if isinstance(total, str) else total
    count = F.col(count) if isinstance(count, str) else count
    return F.try_divide(total, count).cast(MEAN_TYPE)
