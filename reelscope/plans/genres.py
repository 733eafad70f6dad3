"""Genre queries: the bridge, counts, means and co-occurrence.

All of them split each catalogue row's labels exactly as written (see
:mod:`reelscope.functions.labels`).  'drama' and 'Drama' differ; the
placeholder '(no genres listed)' and the empty label are labels like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.functions.means import exact_mean
from reelscope.functions.time import rating_year
from reelscope.operators import genres as bridge
from reelscope.operators.stats import ROWS, SCORE_SUM, SCORES, rating_stats


def movie_genres(movies: DataFrame) -> DataFrame:
    """One row per label occurrence of every catalogue row: movieId, genre."""
    return bridge.movie_genres(movies)


def genre_film_counts(movies: DataFrame) -> DataFrame:
    """Label occurrences per label over all catalogue rows, rated or not."""
    return bridge.movie_genres(movies).groupBy("genre").agg(F.count(F.lit(1)).alias("films"))


def genre_pair_counts(movies: DataFrame) -> DataFrame:
    """The ordered genre co-occurrence matrix: genre, partner, pairs."""
    return bridge.genre_pair_counts(movies)


def genre_combinations(movies: DataFrame, ratings: DataFrame | None = None) -> DataFrame:
    """For each genre, the partner it most often shares a film with.

    Ratings are not used, so unrated films count.  Ties go to the smallest
    partner in binary order; a label that only stands alone has no row.
    Ordered by genre.
    """
    return genre_combinations_from_occurrences(bridge.label_occurrences(movies))


def genre_combinations_from_occurrences(occurrences: DataFrame) -> DataFrame:
    """:func:`genre_combinations` from (movieId, genre, occurrences) rows."""
    best = bridge.strongest_partner(bridge.pair_counts_from_occurrences(occurrences))
    return best.select("times_related", "genre", "most_related_genre").orderBy("genre")


def genre_rating_counts(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rating rows and non-null scores reaching each label through the catalogue."""
    return bridge.genre_rating_stats(ratings, movies).select("genre", ROWS, SCORES)


def genre_ratings(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Mean score of every label over individual ratings, best first.

    A mean of ratings, not of film means: each rating counts once per label
    occurrence of its film.  Labels nobody rated are absent.  Ordered by mean
    descending with NULL last, then genre.
    """
    return genre_ratings_from_stats(bridge.genre_rating_stats(ratings, movies))


def genre_ratings_from_stats(stats: DataFrame) -> DataFrame:
    """:func:`genre_ratings` from per-label statistics (genre, ratings, scores, score_sum)."""
    return stats.select(
        exact_mean(SCORE_SUM, SCORES).alias("average_rating"), "genre"
    ).orderBy(F.desc_nulls_last("average_rating"), "genre")


def genre_user_counts(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Distinct non-null users who rated at least one film of each label.

    Every label reached by a rating row has a row, with 0 when only ratings
    without a user reach it.

    Distinct (movieId, label) pairs meet the ratings, so repeated labels and
    catalogue rows add nothing; the distinct count groups by (genre, userId)
    across the cluster before counting per label, so a label holding a third
    of all rows is still spread over many tasks.
    """
    labels = bridge.movie_genres(movies.where(F.col("movieId").isNotNull())).distinct()
    raters = ratings.select("userId", "movieId")  # a label reached only by NULL users counts 0
    return (
        raters.join(labels, "movieId")
        .groupBy("genre")
        .agg(F.countDistinct("userId").alias("users"))
    )


def rating_genre_rows(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """One row per (rating row, catalogue row of its film, label occurrence).

    The fact table behind the genre metrics, materialised row by row: repeated
    ratings, catalogue rows and labels each multiply the output.
    """
    return ratings.join(bridge.movie_genres(movies), "movieId").select(
        "userId", "movieId", "rating", "genre"
    )


def genre_ratings_by_year(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Mean score of every label per calendar year (UTC) of the rating time.

    genre, year, ratings (rows), scores (non-null scores), average_rating;
    each rating counts once per label occurrence of its film, as in
    :func:`genre_ratings`; a NULL time is one year group.  Ratings are first
    reduced per (film, year), so the catalogue join sees one row per film
    and year, never the rating rows.  Ordered by genre, then year.
    """
    per_film_year = rating_stats(
        ratings.where(F.col("movieId").isNotNull()).withColumn("year", rating_year("timestamp")),
        "movieId",
        "year",
    )
    stats = bridge.genre_stats_from_film_stats(per_film_year, movies, "year")
    return stats.select(
        "genre",
        "year",
        ROWS,
        SCORES,
        exact_mean(SCORE_SUM, SCORES).alias("average_rating"),
    ).orderBy("genre", F.asc_nulls_first("year"))
