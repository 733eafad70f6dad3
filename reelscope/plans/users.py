"""Per-user queries: statistics, the lowest raters, the most active users and
the user-by-genre mean matrix.

Users are a grouping key of the rating table only; the catalogue is consulted
only where genres are needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelscope.functions.means import exact_mean
from reelscope.operators.genres import OCCURRENCES, label_occurrences
from reelscope.operators.stats import (
    ROWS,
    SCORE_SUM,
    SCORES,
    having_at_least,
    active_users,
    rating_stats,
    ratings_of_active_users,
    top_k,
)
from reelscope.workspace import written

# Accounts with more rows are added up before their rows meet in one task.
BUSY_ACCOUNT = 1_000_000


def user_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per userId (NULL one group): rows, non-null scores and mean score."""
    return rating_stats(ratings, "userId").select(
        "userId", ROWS, SCORES, exact_mean(SCORE_SUM, SCORES).alias("mean")
    )


def qualified_user_means(ratings: DataFrame, min_scores: int = 250) -> DataFrame:
    """Users with at least ``min_scores`` non-null scores: userId, movies_rated, average_rating.

    ``movies_rated`` counts non-null scores, not distinct films.  Ordered by
    mean ascending, then userId with NULL first.
    """
    kept = having_at_least(rating_stats(ratings, "userId"), SCORES, min_scores)
    return kept.select(
        "userId",
        F.col(SCORES).alias("movies_rated"),
        exact_mean(SCORE_SUM, SCORES).alias("average_rating"),
    ).orderBy(F.asc_nulls_first("average_rating"), F.asc_nulls_first("userId"))


def user_stats(ratings: DataFrame) -> DataFrame:
    """Per userId: rows, non-null scores and score sum (mergeable aggregates)."""
    return rating_stats(ratings, "userId")


def lowest_rating_users(
    ratings: DataFrame, min_scores: int = 250, k: int | None = 10
) -> DataFrame:
    """The ``k`` users with the lowest mean among those with enough scores."""
    return lowest_rating_users_from_stats(user_stats(ratings), min_scores, k)


def lowest_rating_users_from_stats(
    stats: DataFrame, min_scores: int = 250, k: int | None = 10
) -> DataFrame:
    """:func:`lowest_rating_users` over per-user statistics (see :func:`user_stats`)."""
    kept = having_at_least(stats, SCORES, min_scores)
    means = kept.select(
        "userId",
        F.col(SCORES).alias("movies_rated"),
        exact_mean(SCORE_SUM, SCORES).alias("average_rating"),
    )
    return top_k(
        means, [F.asc_nulls_first("average_rating"), F.asc_nulls_first("userId")], k
    )


def most_active_users(ratings: DataFrame, k: int | None = 10) -> DataFrame:
    """The ``k`` users with the most rating rows: userId, ratings, scores."""
    stats = rating_stats(ratings, "userId").select("userId", ROWS, SCORES)
    return top_k(stats, [F.desc(ROWS), F.asc_nulls_first("userId")], k)


def active_user_ratings(ratings: DataFrame, min_rows: int = 250) -> DataFrame:
    """Every rating row of users with at least ``min_rows`` rows, unchanged."""
    return ratings_of_active_users(ratings, min_rows)


def active_from_stats(stats: DataFrame, min_rows: int = 250) -> DataFrame:
    """Non-null userIds with at least ``min_rows`` rows, from per-user statistics."""
    kept = having_at_least(stats.where(F.col("userId").isNotNull()), ROWS, min_rows)
    return kept.select("userId")


def weighted_genre_stats(rows: DataFrame, occurrences: DataFrame, *keys: str) -> DataFrame:
    """Rows, scores and score sum per (keys, label), each rating weighted by
    its film's label occurrences (``occurrences``: movieId, genre,
    occurrences, see :func:`reelscope.operators.genres.label_occurrences`).
    Works on a batch or a streaming ``rows``."""
    weight = F.col(OCCURRENCES)
    scored = F.col("rating").isNotNull()
    return (
        rows.join(occurrences, "movieId")
        .groupBy(*keys, "genre")
        .agg(
            F.sum(weight).alias(ROWS),
            F.sum(F.when(scored, weight).otherwise(F.lit(0))).alias(SCORES),
            F.sum(F.col("rating") * weight).alias(SCORE_SUM),
        )
    )


def _means(stats: DataFrame) -> DataFrame:
    return stats.select("userId", exact_mean(SCORE_SUM, SCORES).alias("average_score"), "genre")


def user_genre_means_of(movies: DataFrame, ratings: DataFrame, active: DataFrame) -> DataFrame:
    """User-by-genre means of the users in ``active`` (one userId per row).

    The users' rows are kept with a semi join, then each joins its film's
    collapsed label list and is weighted by label occurrences.  When the
    semi join shuffles by userId, the grouping by (userId, genre) reuses that
    partitioning.
    """
    rows = ratings.join(active, "userId", "left_semi")
    return _means(weighted_genre_stats(rows, label_occurrences(movies), "userId"))


def user_genre_means(
    movies: DataFrame, ratings: DataFrame, min_rows: int = 250
) -> DataFrame:
    """The whole user-by-genre mean matrix of active users: userId, average_score, genre.

    Active users have at least ``min_rows`` rating rows, counted before any
    join (NULL scores, unknown films and repeats count).
    """
    active = written(active_users(ratings, min_rows), "active-users")
    return user_genre_means_of(movies, ratings, active)


def user_genre_means_from_stats(
    user_genre: DataFrame, users: DataFrame, min_rows: int = 250
) -> DataFrame:
    """User-by-genre means from (userId, genre) statistics of all users and
    per-user statistics; only users with ``min_rows`` rows are kept."""
    active = active_from_stats(users, min_rows)
    return _means(user_genre.join(active, "userId", "left_semi"))


def leading_user_genre_rows(
    movies: DataFrame, ratings: DataFrame, leading: DataFrame, k: int
) -> DataFrame:
    """The first ``k`` user-by-genre means, which all belong to the ``leading`` users.

    The leading users are written first: with a shuffle of its own on either side,
    the semi join can split the rows of the busiest account over several tasks.
    Their largest id is a scalar subquery that Spark evaluates at run time and
    pushes into the scan, so Parquet skips row groups of later users.
    """
    leading = written(leading, "leading-users")
    bound = leading.agg(F.max("userId")).scalar()
    means = user_genre_means_of(movies, ratings.where(F.col("userId") <= bound), leading)
    return top_k(means, [F.col("userId"), F.col("genre")], k)


def labelled_films(movies: DataFrame) -> DataFrame:
    """movieId of every film with a label, written as the right side of a join."""
    return written(label_occurrences(movies).select("movieId").distinct(), "labelled-films")


def first_user_genre_rows(
    movies: DataFrame, ratings: DataFrame, active: DataFrame, k: int = 20
) -> DataFrame:
    """The first ``k`` user-by-genre means of the users in ``active``, by userId then genre.

    Rows sort by user first and every user with a labelled rating has at
    least one row, so they come from the ``k`` smallest such users.
    """
    rated = ratings.select("userId", "movieId").join(labelled_films(movies), "movieId", "left_semi")
    leading = rated.select("userId").distinct().join(active, "userId", "left_semi")
    return leading_user_genre_rows(movies, ratings, top_k(leading, [F.col("userId")], k), k)


def user_genre_ratings(
    movies: DataFrame, ratings: DataFrame, min_rows: int = 250, k: int | None = 20
) -> DataFrame:
    """The first ``k`` rows of the user-by-genre means, by userId then genre.

    The limit counts rows, so it may cut through one user's genres.  One pass over
    the ratings counts each user's rows and sees whether any film of theirs has a
    label; only the ``k`` smallest users who qualify are aggregated.
    """
    if k is None:
        return top_k(user_genre_means(movies, ratings, min_rows), [F.col("userId"), F.col("genre")], None)
    labelled = labelled_films(movies).withColumn("labelled", F.lit(True))
    rated = ratings.where("userId IS NOT NULL").select("userId", "movieId").join(labelled, "movieId", "left")
    users = rated.groupBy("userId").agg(F.count("*").alias(ROWS), F.max("labelled").alias("labelled"))
    leading = having_at_least(users.where("labelled"), ROWS, min_rows).select("userId")
    return leading_user_genre_rows(movies, ratings, top_k(leading, [F.col("userId")], k), k)


def user_rating_sessions(ratings: DataFrame, gap_seconds: int = 3600) -> DataFrame:
    """Bursts of one user's ratings: userId, session, session_start, session_end, ratings, scores, mean.

    A session is a maximal run of a user's rating times (seconds) in which
    consecutive times lie at most ``gap_seconds`` apart; more than
    ``gap_seconds`` of inactivity starts the next one.  ``session`` numbers a
    user's sessions from 1 in time order; start and end are the first and last
    time in it.  Repeated rows and equal times count once per row.  A NULL
    userId is one user; rows without a time cannot be placed, so each user's
    untimed rows form one extra row with NULL session, start and end.

    All rows of a user meet in one task.  No two times within one bucket of
    ``gap_seconds`` can be separated by a break, so accounts with more than
    ``BUSY_ACCOUNT`` rows are first added up per bucket, of which a user has at most
    its time span divided by the gap however many ratings it gives; a hot account
    never brings its rows into one task.
    """
    if gap_seconds < 1:
        raise ValueError("gap_seconds must be at least 1")
    gap = F.lit(gap_seconds)
    t = F.col("timestamp")
    # Sums in hundredths are small whole numbers, which shuffle in few bytes.
    rows = ratings.select(
        "userId", (t - F.pmod(t, gap)).alias("bucket"), t.alias("first_time"), t.alias("last_time"), F.lit(1).cast("long").alias(ROWS),
        F.col("rating").isNotNull().cast("long").alias(SCORES), (F.col("rating") * 100).cast("long").alias(SCORE_SUM),
    )

    def by_bucket(rows: DataFrame) -> DataFrame:
        totals = [F.sum(c).alias(c) for c in (ROWS, SCORES, SCORE_SUM)]
        return rows.groupBy("userId", "bucket").agg(F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time"), *totals)

    busy = ratings.groupBy("userId").count().where(F.col("count") > BUSY_ACCOUNT).select(F.col("userId").alias("busy"))
    busy = written(busy, "busy-accounts")
    is_busy = F.col("userId").eqNullSafe(F.col("busy"))
    rows = rows.join(busy, is_busy, "left_anti").union(by_bucket(rows.join(busy, is_busy, "left_semi")))
    buckets = by_bucket(rows.repartition("userId"))
    in_time = Window.partitionBy("userId").orderBy(F.asc_nulls_last("bucket"))
    previous_end = F.col("previous_end")
    starts = F.when(previous_end.isNull() | (F.col("first_time") - previous_end > gap), 1).otherwise(0)
    so_far = in_time.rowsBetween(Window.unboundedPreceding, 0)
    session = F.when(F.col("bucket").isNotNull(), F.sum(starts).over(so_far))
    sessions = buckets.withColumn("previous_end", F.lag("last_time").over(in_time)).withColumn(
        "session", session
    )
    return sessions.groupBy("userId", "session").agg(
        F.min("first_time").alias("session_start"),
        F.max("last_time").alias("session_end"),
        F.sum(ROWS).alias(ROWS),
        F.sum(SCORES).alias(SCORES),
        exact_mean((F.sum(F.col(SCORE_SUM).cast("decimal(20,0)")) / 100).cast("decimal(20,2)"), F.sum(SCORES)).alias("mean"),
    )
