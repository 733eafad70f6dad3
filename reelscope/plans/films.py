"""Per-film queries: statistics, rankings, score histograms, unknown films.

Films are grouped by ``movieId`` straight from the rating table (partial
aggregation first, so the hot films cost nothing extra) and only the grouped
rows meet the catalogue.  A movieId listed twice in the catalogue gives two
output rows; equal titles of different ids stay apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelscope.functions.labels import split_labels
from reelscope.functions.means import exact_mean
from reelscope.functions.time import rating_year
from reelscope.operators.stats import (
    ROWS,
    SCORE_SUM,
    SCORES,
    count_by_key,
    having_at_least,
    rating_stats,
    top_k,
)


def movie_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per movieId (NULL one group, catalogue not consulted): rows, scores, mean."""
    return rating_stats(ratings, "movieId").select(
        "movieId", ROWS, SCORES, exact_mean(SCORE_SUM, SCORES).alias("mean")
    )


def film_stats(ratings: DataFrame) -> DataFrame:
    """Per movieId: rows, non-null scores and score sum (mergeable aggregates)."""
    return rating_stats(ratings, "movieId")


def qualified_film_means(
    movies: DataFrame, ratings: DataFrame, min_scores: int = 5000
) -> DataFrame:
    """Films with at least ``min_scores`` non-null scores, with title, count, mean.

    Ordered by mean descending, then movieId, then title: the whole ranking
    behind :func:`best_films`.
    """
    return qualified_film_means_from_stats(movies, film_stats(ratings), min_scores)


def qualified_film_means_from_stats(
    movies: DataFrame, stats: DataFrame, min_scores: int = 5000
) -> DataFrame:
    """:func:`qualified_film_means` over per-film statistics (see :func:`film_stats`)."""
    kept = having_at_least(stats, SCORES, min_scores)
    return (
        kept.join(movies.select("movieId", "title"), "movieId")
        .select(
            "movieId",
            "title",
            SCORES,
            exact_mean(SCORE_SUM, SCORES).alias("average_score"),
        )
        .orderBy(F.desc_nulls_last("average_score"), "movieId", "title")
    )


def ranked_films_from_stats(
    movies: DataFrame, stats: DataFrame, min_scores: int, k: int | None, descending: bool
) -> DataFrame:
    """Best (``descending``) or worst ``k`` qualifying films from per-film statistics."""
    means = qualified_film_means_from_stats(movies, stats, min_scores)
    mean = F.col("average_score")
    first = mean.desc_nulls_last() if descending else mean.asc_nulls_first()
    return top_k(means, [first, F.col("movieId"), F.col("title")], k).select(
        "average_score", "title"
    )


def best_films(
    movies: DataFrame, ratings: DataFrame, min_scores: int = 5000, k: int | None = 10
) -> DataFrame:
    """The ``k`` films with the highest mean among those with enough scores.

    The threshold counts non-null scores.  The catalogue join comes before the
    limit, so an id missing from the catalogue takes no place.
    """
    return ranked_films_from_stats(movies, film_stats(ratings), min_scores, k, descending=True)


def worst_films(
    movies: DataFrame, ratings: DataFrame, min_scores: int = 5000, k: int | None = 10
) -> DataFrame:
    """The ``k`` films with the lowest mean among those with enough scores."""
    return ranked_films_from_stats(movies, film_stats(ratings), min_scores, k, descending=False)


def most_rated_films(
    movies: DataFrame, ratings: DataFrame, k: int | None = 10
) -> DataFrame:
    """Films with the most rating rows: the ``k`` largest counts, then titles.

    Rows are counted per movieId (NULL scores and repeats included, a NULL id
    is one group); the ``k`` largest are taken, ties by movieId with NULL
    first, and only then joined to the catalogue.  A taken id without a
    catalogue row therefore returns no row, so fewer than ``k`` rows may come
    back; an id listed twice returns two.
    """
    counts = count_by_key(ratings, "movieId", "times_rated")
    return most_rated_films_from_counts(movies, counts, k)


def most_rated_films_from_counts(
    movies: DataFrame, counts: DataFrame, k: int | None = 10
) -> DataFrame:
    """:func:`most_rated_films` over per-film row counts (movieId, times_rated)."""
    taken = top_k(counts, [F.desc("times_rated"), F.asc_nulls_first("movieId")], k)
    return (
        taken.join(movies.select("movieId", "title"), "movieId")
        .orderBy(F.desc("times_rated"), "movieId", "title")
        .select("times_rated", "title")
    )


def film_reception_by_year(ratings: DataFrame) -> DataFrame:
    """Per movieId and UTC calendar year of the rating time: rows, scores, mean.

    How a film's reception changes over time.  The catalogue is not
    consulted, so unknown films count; a NULL id or time is one group.
    """
    yearly = ratings.withColumn("year", rating_year("timestamp"))
    return rating_stats(yearly, "movieId", "year").select(
        "movieId", "year", ROWS, SCORES, exact_mean(SCORE_SUM, SCORES).alias("mean")
    )


def film_score_histogram(ratings: DataFrame) -> DataFrame:
    """How often each film received each score value (rating as given)."""
    return ratings.groupBy("movieId", "rating").agg(F.count(F.lit(1)).alias("rows"))


def unknown_movie_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rows and scores per movieId that is NULL or in no catalogue row.

    Ratings are grouped first; the anti join then compares one row per film
    with the catalogue ids.  A NULL id matches nothing, so it stays.
    """
    stats = rating_stats(ratings, "movieId").select("movieId", ROWS, SCORES)
    return stats.join(movies.select("movieId"), "movieId", "left_anti")


def ratings_with_movies(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rating rows with the title and genres of every catalogue row of their film.

    A plain equi-join; Spark picks the algorithm.  The catalogue side is
    broadcast only when its measured size is under the broadcast threshold,
    and adaptive execution splits the hot film's partition otherwise.
    """
    return ratings.join(movies, "movieId").select(
        "userId", "movieId", "rating", "timestamp", "title", "genres"
    )


def best_films_by_genre(
    movies: DataFrame, ratings: DataFrame, min_scores: int = 5000, k: int = 3
) -> DataFrame:
    """For every label, its ``k`` best qualifying films: genre, rank, movieId, title, average_score.

    Qualifying films and means are those of :func:`qualified_film_means`.  A
    film listed twice under one label appears once.  The per-label ranking is
    a ``row_number`` window filtered to ``k``, which Spark plans with a
    partial group limit before the shuffle, so a label with many films sends
    at most ``k`` rows per task to the final ranking.
    """
    kept = having_at_least(rating_stats(ratings, "movieId"), SCORES, min_scores).select(
        "movieId", exact_mean(SCORE_SUM, SCORES).alias("average_score")
    )
    labelled = (
        kept.join(movies.select("movieId", "title", "genres"), "movieId")
        .select(
            F.explode(split_labels("genres")).alias("genre"),
            "movieId",
            "title",
            "average_score",
        )
        .dropDuplicates(["genre", "movieId", "title"])
    )
    order = Window.partitionBy("genre").orderBy(
        F.desc_nulls_last("average_score"), "movieId", "title"
    )
    return (
        labelled.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("genre", "rank", "movieId", "title", "average_score")
    )
