"""Grouped rating statistics, thresholds and ordered top-k.

Every statistic is built from three mergeable aggregates per group - the
number of rows, the number of non-null scores and the decimal sum of the
scores - so Spark computes them with a partial aggregate before the shuffle
(map-side combine).  A hot key (one film holding a tenth of all rows) then
costs one partial row per task, not a tenth of the table in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscope.functions.means import exact_mean
from reelscope.workspace import written

ROWS = "ratings"
SCORES = "scores"
SCORE_SUM = "score_sum"


def rating_stats(ratings: DataFrame, *keys: str, score: str = "rating") -> DataFrame:
    """Per-group row count, non-null score count and score sum.

    NULL keys form one group, as in SQL ``GROUP BY``.
    """
    return ratings.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(ROWS),
        F.count(score).alias(SCORES),
        F.sum(score).alias(SCORE_SUM),
    )


def with_mean(stats: DataFrame, name: str = "mean") -> DataFrame:
    """Add the exact half-up mean of the scores of each group."""
    return stats.withColumn(name, exact_mean(SCORE_SUM, SCORES))


def count_by_key(ratings: DataFrame, key: str, name: str = "count") -> DataFrame:
    """Rows per key, NULL scores and repeated rows included."""
    return ratings.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def having_at_least(stats: DataFrame, column: str, minimum: int) -> DataFrame:
    """Keep groups whose ``column`` count reaches ``minimum`` (inclusive)."""
    return stats.where(F.col(column) >= F.lit(minimum))


def active_users(ratings: DataFrame, min_rows: int) -> DataFrame:
    """Non-null userIds with at least ``min_rows`` rating rows.

    Rows count before any join: NULL scores, unknown films and repeats count.
    The result has one row per user, so it can serve as the right side of a
    semi join; Spark broadcasts it only when its measured size allows.
    """
    counts = count_by_key(ratings.where(F.col("userId").isNotNull()), "userId", ROWS)
    return having_at_least(counts, ROWS, min_rows).select("userId")


def ratings_of_active_users(ratings: DataFrame, min_rows: int) -> DataFrame:
    """All rating rows of active users, unchanged (a left semi join).

    The users are written first: with a shuffle of its own on either side, the join
    can split the rows of the busiest account over several tasks.
    """
    return ratings.join(written(active_users(ratings, min_rows), "active-users"), "userId", "left_semi")


def top_k(df: DataFrame, order: Sequence[Column], k: int | None) -> DataFrame:
    """The first ``k`` rows in ``order``; the whole ordered result when ``k`` is None.

    ``orderBy`` directly followed by ``limit`` plans as a per-partition top-k
    and a merge (``TakeOrderedAndProject``), never a full sort of the input.
    """
    df = df.orderBy(*order)
    return df if k is None else df.limit(k)
