"""Alarms for films that suddenly draw far more ratings than usual.

Each batch of ratings adds one number for every film and day in it to a table of counts.
The days that these numbers can change, their own and the 28 after, are then compared with
their usual number again, so a late row corrects the alarms of past days without any rating
being read again.  Numbers only grow: a day below the least number of ratings was never an
alarm and isn't written.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelscope.functions.means import exact_mean
from reelscope.functions.time import utc_day
from reelscope.streaming.changelog import BATCH, compact_totals, current, logged_rows, start_changelog, write_batch

USUAL_DAYS = 28
KEYS = ["movieId", "day"]
SURGE_SCHEMA = "movieId long, day long, ratings long, usual decimal(14,6), alarm boolean"


def changed_surges(days: DataFrame, min_ratings: int = 10, factor: int = 5) -> DataFrame:
    """movieId, day, ratings, usual and alarm of the days that changes in ``days`` can affect.

    ``days`` has one row per film and day: movieId, day, ratings and whether it ``changed``.
    Only days with ``min_ratings`` rows are returned.  ``usual`` is the mean daily number of
    rows in the 28 days before.  ``alarm`` tells whether the day has at least ``factor``
    times that number.  A film's days, not its ratings, meet in one task.
    """
    in_time = Window.partitionBy("movieId").orderBy("day")
    before = F.coalesce(F.sum("ratings").over(in_time.rangeBetween(-USUAL_DAYS, -1)), F.lit(0))
    affected = F.max("changed").over(in_time.rangeBetween(-USUAL_DAYS, 0))
    days = days.withColumns({"before": before, "affected": affected}).where(F.col("affected") & (F.col("ratings") >= min_ratings))
    usual = exact_mean(F.col("before").cast("decimal(20,0)"), F.lit(USUAL_DAYS))
    alarm = F.col("ratings") * USUAL_DAYS >= F.col("before") * factor
    return days.select(*KEYS, "ratings", usual.alias("usual"), alarm.alias("alarm"))


def write_surges(
    batch: DataFrame, batch_id: int, path: str, keys: Sequence[str], compact_every: int | None, min_ratings: int, factor: int
) -> None:
    """Count one batch of (movieId, day) rows and write the alarms that it raises or withdraws.

    A batch that is replayed after a stop finds its counts written and adds nothing.
    """
    spark, counts = batch.sparkSession, f"{path}/counts"
    write_batch(batch.groupBy(*keys).agg(F.count("*").alias("ratings")), batch_id, counts)
    days = logged_rows(spark, counts).groupBy(*keys).agg(
        F.sum("ratings").alias("ratings"), (F.max(BATCH) == batch_id).alias("changed")
    )
    write_batch(changed_surges(days, min_ratings, factor), batch_id, path, keys, compact_every)
    if compact_every and (batch_id + 1) % compact_every == 0:
        compact_totals(spark, counts, keys, "ratings")


def start_surge_alarms(
    ratings: DataFrame, path: str, checkpoint: str, min_ratings: int = 10, factor: int = 5, **options
) -> StreamingQuery:
    """Write raised and withdrawn alarms to the changelog at ``path`` as ratings arrive.

    Rows without a film or a time are ignored.
    """
    known = ratings.where("movieId IS NOT NULL AND timestamp IS NOT NULL").select("movieId", utc_day("timestamp").alias("day"))
    write = partial(write_surges, min_ratings=min_ratings, factor=factor)
    return start_changelog(known, KEYS, path, checkpoint, write=write, **options)


def current_surges(spark: SparkSession, path: str) -> DataFrame:
    """The alarms that hold as of the last committed batch: movieId, day, ratings, usual."""
    return current(spark, path, KEYS, SURGE_SCHEMA).where("alarm").drop("alarm")
