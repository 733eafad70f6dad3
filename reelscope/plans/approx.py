"""Estimates in bounded memory: distinct raters, heavy hitters, genre medians.

* Distinct raters per film use Spark's HyperLogLog++ (``approx_count_distinct``).
* The most active users and most rated films use Spark's frequent-items sketch
  (``approx_top_k``): one pass, a fixed number of counters, no shuffle of raw rows.
* Genre medians are exact: each film's scores are first reduced to a
  (score value -> rows) histogram, weighted by label occurrences and summed per
  genre, so state per genre is one row per distinct score value, and the
  median is read off the cumulative histogram.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelscope.operators.genres import OCCURRENCES, label_occurrences
from reelscope.operators.stats import top_k

SKETCH_BUCKETS = 64
MOST_TRACKED = 1_000_000


def approx_film_raters(ratings: DataFrame, rsd: float = 0.05) -> DataFrame:
    """Estimated distinct non-null raters per movieId (NULL id one group).

    ``rsd`` is the relative standard deviation of the HyperLogLog++ sketch; a
    group with no non-null userId estimates 0.
    """
    return ratings.groupBy("movieId").agg(
        F.approx_count_distinct("userId", rsd).alias("raters")
    )


def frequent_items(df: DataFrame, key: str, k: int, eps: float, name: str = "count") -> DataFrame:
    """Estimated counts of the ``k`` most frequent values of ``key``, and of some others.

    Counts are off by at most ``eps`` times the number of rows; NULL counts as a
    value.  Keys are divided into buckets with a sketch each, so no task merges the
    sketches of the whole table and no value is in two of them.
    """
    tracked = min(max(k, math.ceil(4 / eps)), MOST_TRACKED)
    bucket = F.pmod(F.xxhash64(key), F.lit(SKETCH_BUCKETS)).alias("bucket")
    top = F.expr(f"approx_top_k(`{key}`, {k}, {tracked})").alias("top")
    found = df.groupBy(bucket).agg(top).select(F.inline("top"))
    return found.select(F.col("item").alias(key), F.col("count").alias(name))


def _approx_top(ratings: DataFrame, key: str, name: str, k: int, eps: float) -> DataFrame:
    counts = frequent_items(ratings, key, k, eps, name)
    return top_k(counts, [F.desc(name), F.asc_nulls_first(key)], k)


def approx_most_active_users(
    ratings: DataFrame, k: int = 10, eps: float = 0.0001
) -> DataFrame:
    """The (at most) ``k`` users with the most rating rows, counts within ``eps * N``."""
    return _approx_top(ratings, "userId", "ratings", k, eps)


def approx_most_rated_films(
    ratings: DataFrame, k: int = 10, eps: float = 0.0001
) -> DataFrame:
    """The (at most) ``k`` most rated films, counts within ``eps * N``; no titles."""
    return _approx_top(ratings, "movieId", "times_rated", k, eps)


def genre_score_histogram(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Non-null scores per (label, score value), each rating once per label occurrence."""
    per_film = (
        ratings.where(F.col("rating").isNotNull() & F.col("movieId").isNotNull())
        .groupBy("movieId", "rating")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return (
        per_film.join(label_occurrences(movies), "movieId")
        .groupBy("genre", "rating")
        .agg(F.sum(F.col("rows") * F.col(OCCURRENCES)).alias("rows"))
    )


def approx_genre_median_scores(
    ratings: DataFrame, movies: DataFrame, eps: float = 0.001
) -> DataFrame:
    """Median score per label: the score of rank ceil(n/2) among its n non-null scores.

    The result is exact, which is within any rank tolerance ``eps``; memory per
    label is its number of distinct score values.
    """
    hist = genre_score_histogram(ratings, movies)
    by_genre = Window.partitionBy("genre")
    running = by_genre.orderBy("rating").rowsBetween(Window.unboundedPreceding, 0)
    return (
        hist.withColumn("_below", F.sum("rows").over(running))
        .withColumn("_total", F.sum("rows").over(by_genre))
        .where(F.col("_below") >= F.ceil(F.col("_total") / 2))
        .groupBy("genre")
        .agg(F.min("rating").alias("median_score"))
    )
