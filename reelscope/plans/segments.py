"""Audiences: users with similar taste in genres.

A user's taste for a genre tells how much better than their own mean they rate its films,
drawn towards 0 where they rated few.  Tastes are divided by k-means from several starts;
the closest division is kept.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelscope.functions.labels import split_labels
from reelscope.workspace import written

NO_GENRE = "(no genres listed)"
SHRINKAGE = 5
STARTS = 8


def film_genres(movies: DataFrame) -> DataFrame:
    """The distinct genres of every film id, trimmed and in lower case."""
    labels = movies.select("movieId", F.explode(split_labels("genres")).alias("genre"))
    labels = labels.select("movieId", F.lower(F.trim("genre")).alias("genre"))
    return labels.where(~F.col("genre").isin("", NO_GENRE)).distinct()


def user_tastes(ratings: DataFrame, movies: DataFrame) -> tuple[DataFrame, list[str]]:
    """userId and ``taste`` (one number per genre) of every user, and the genres in order."""
    genres = written(film_genres(movies), "film-genres")
    names = [row.genre for row in genres.select("genre").distinct().orderBy("genre").collect()]
    score = F.col("rating").cast("double")
    means = written(ratings.groupBy("userId").agg(F.avg(score).alias("mean")), "user-means")
    sums = ratings.join(genres, "movieId").groupBy("userId", "genre").agg(F.sum(score).alias("total"), F.count("*").alias("rows"))
    taste = (F.col("total") - F.col("rows") * F.col("mean")) / (F.col("rows") + SHRINKAGE)
    known = sums.join(means, "userId").groupBy("userId").agg(
        F.map_from_entries(F.collect_list(F.struct("genre", taste.alias("taste")))).alias("known")
    )
    tastes = [F.coalesce(F.col("known")[name], F.lit(0.0)) for name in names] or [F.lit(0.0)]
    return means.join(known, "userId", "left").select("userId", F.array(*tastes).alias("taste")), names


def nearest_groups(users: DataFrame, count: int) -> DataFrame:
    """``users`` with the ``group`` of their taste and its ``distance`` from the group's centre."""
    distinct = users.select("taste").distinct().limit(count + 1).collect()
    if len(distinct) <= count:
        group = F.array_position(F.array(*(F.array(*map(F.lit, row.taste)) for row in distinct)), F.col("taste"))
        return users.select("userId", "taste", group.cast("int").alias("group"), F.lit(0.0).alias("distance"))
    points = users.withColumn("features", array_to_vector("taste"))
    models = [KMeans(k=count, seed=seed, maxIter=60, tol=1e-5, predictionCol="group").fit(points) for seed in range(STARTS)]
    best = min(models, key=lambda model: model.summary.trainingCost)
    centres = F.array(*(F.array(*(F.lit(float(x)) for x in centre)) for centre in best.clusterCenters()))
    apart = F.zip_with("taste", F.get(centres, F.col("group")), lambda a, b: (a - b) * (a - b))
    distance = F.aggregate(apart, F.lit(0.0), lambda a, b: a + b)
    return best.transform(points).select("userId", "taste", "group", distance.alias("distance"))


def audience_segments(ratings: DataFrame, movies: DataFrame, path: str, count: int = 8) -> DataFrame:
    """userId and segment (from 1, the largest first) of every user with a rating.

    ``ratings`` are current ratings.  A table at ``path`` describes every segment: its
    users and mean taste by genre.  If users have fewer than ``count`` different tastes,
    some with the same taste form segments of their own, so that none is empty.
    """
    tastes, genres = user_tastes(ratings, movies)
    tastes = written(tastes, "user-tastes")
    if tastes.isEmpty():
        users = tastes.withColumn("segment", F.lit(1))
    else:
        users = written(nearest_groups(tastes, count), "user-groups")
        groups = users.groupBy("group").agg(F.min("userId").alias("first"))
        missing = count - groups.count()
        if missing:
            # Users other than a group's first can leave it without emptying it.
            spare = users.join(groups, "group").where("userId <> first").orderBy(F.desc("distance"), "userId").limit(missing)
            own = written(spare.select("userId", F.format_string("user %d", "userId").alias("own")), "own-groups")
            users = users.join(own, "userId", "left").withColumn("group", F.coalesce("own", F.col("group").cast("string")))
        sizes = users.groupBy("group").agg(F.count("*").alias("users"), F.min("userId").alias("first"))
        order = Window.orderBy(F.desc("users"), "first")
        users = users.join(sizes.select("group", F.row_number().over(order).alias("segment")), "group")
    users = written(users.select("userId", "taste", "segment"), "user-segments")
    means = [F.struct(F.lit(name).alias("genre"), F.avg(F.col("taste")[i]).alias("taste")) for i, name in enumerate(genres)]
    described = users.groupBy("segment").agg(F.count("*").alias("users"), F.array(*means).alias("means"))
    if genres:
        described = described.select("segment", "users", F.inline("means"))
    described.write.parquet(path)
    return users.select("userId", "segment")
