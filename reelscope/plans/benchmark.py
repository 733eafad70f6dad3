"""A benchmark for recommenders: well-linked users and films, split by time.

Users and films with few ratings say little about a recommender.  Removing them leaves
others with too few, so removal repeats until everyone left has enough.  The split
follows time, so that nothing a model is trained on happened after what it predicts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelscope.functions.time import utc_day
from reelscope.workspace import written

SPLITS = ("train", "validation", "test")


def dense_core(ratings: DataFrame, min_links: int) -> DataFrame:
    """The largest set of rows in which every user and every film has ``min_links`` rows.

    ``ratings`` is a written table that holds a user and film once; it isn't copied.  Only
    keys with too few rows are joined, from written tables, so the rows of a very popular
    film can be split over tasks.
    """
    while True:
        found = False
        left = ratings
        for key in ("userId", "movieId"):
            few = written(ratings.groupBy(key).count().where(F.col("count") < min_links).select(key), "few-ratings")
            if not few.isEmpty():
                left, found = left.join(few, key, "left_anti"), True
        if not found:
            return ratings
        ratings = written(left, "core-ratings")


def time_with_share(ratings: DataFrame, percent: int) -> int | None:
    """The smallest timestamp that at least ``percent`` % of the rows have or precede.

    Finds the day first and then the second in it, so no task ranks more than the days
    of the calendar or the seconds of a day.
    """
    day = utc_day("timestamp")
    goal, before, rows = ratings.count() * percent, 0, ratings
    for unit in (day, F.col("timestamp")):
        counts = rows.groupBy(unit.alias("time")).agg(F.count("*").alias("rows"))
        running = counts.withColumn("running", F.sum("rows").over(Window.orderBy("time")) + before)
        first = running.where(F.col("running") * 100 >= goal).orderBy("time").first()
        if first is None:
            return None
        before, rows = first.running - first.rows, ratings.where(day == first.time)
    return first.time


def rating_benchmark(ratings: DataFrame, path: str, min_links: int = 20) -> DataFrame:
    """Write the tables train, validation and test under ``path``; return all rows with their split.

    ``ratings`` are current ratings (one row per user and film); those without a timestamp
    are left out.  About 80 % of the rows are for training and 10 % for validation; rows of
    the same second stay together.  Empty tables if no user or film has enough rows.
    """
    core = dense_core(ratings.where("timestamp IS NOT NULL"), min_links)
    last = [time_with_share(core, percent) for percent in (80, 90)]
    at = F.col("timestamp")
    split = F.when(at <= F.lit(last[0]), SPLITS[0]).when(at <= F.lit(last[1]), SPLITS[1]).otherwise(SPLITS[2])
    parts = []
    for name in SPLITS:
        core.where(split == name).write.parquet(f"{path}/{name}")
        part = core.sparkSession.read.schema(core.schema).parquet(f"{path}/{name}")
        parts.append(part.withColumn("split", F.lit(name)))
    return parts[0].union(parts[1]).union(parts[2])
