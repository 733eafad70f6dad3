"""One entry point per query over a folder of Parquet tables.

Every function here takes ``(spark, tables_dir)``, loads the tables it reads
from ``tables_dir`` (``movies.parquet``, ``ratings.parquet``,
``movie_lines.parquet``, ``rating_lines.parquet``) and returns the query's
lazy DataFrame with default parameters.  Jobs that must write tables (the
metric run) write under a fresh folder inside ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelscope.plans import (
    approx, benchmark, catalogue, current, films, genres, history, quality, recommend, rings, segments, taste, users,
)
from reelscope.plans.metrics import Metric, run_metrics
from reelscope.sources.tables import load_lines, load_movies, load_ratings
from reelscope.workspace import run_folder


def _tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return load_movies(spark, tables_dir), load_ratings(spark, tables_dir)


# --- films -------------------------------------------------------------------


def best_films(spark: SparkSession, tables_dir: str) -> DataFrame:
    movies, ratings = _tables(spark, tables_dir)
    return films.best_films(movies, ratings)


def worst_films(spark: SparkSession, tables_dir: str) -> DataFrame:
    movies, ratings = _tables(spark, tables_dir)
    return films.worst_films(movies, ratings)


def most_rated_films(spark: SparkSession, tables_dir: str) -> DataFrame:
    movies, ratings = _tables(spark, tables_dir)
    return films.most_rated_films(movies, ratings)


def qualified_film_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    movies, ratings = _tables(spark, tables_dir)
    return films.qualified_film_means(movies, ratings)


def movie_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return films.movie_rating_stats(load_ratings(spark, tables_dir))


def film_reception_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return films.film_reception_by_year(load_ratings(spark, tables_dir))


def film_score_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return films.film_score_histogram(load_ratings(spark, tables_dir))


def unknown_movie_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    movies, ratings = _tables(spark, tables_dir)
    return films.unknown_movie_ratings(ratings, movies)


def ratings_with_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    movies, ratings = _tables(spark, tables_dir)
    return films.ratings_with_movies(ratings, movies)


def best_films_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    movies, ratings = _tables(spark, tables_dir)
    return films.best_films_by_genre(movies, ratings)


def rater_adjusted_film_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return taste.rater_adjusted_film_scores(load_ratings(spark, tables_dir))


def similar_films(spark: SparkSession, tables_dir: str) -> DataFrame:
    return taste.similar_films(load_ratings(spark, tables_dir))


def current_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    movies, ratings = _tables(spark, tables_dir)
    paths = run_folder(spark, "current-ratings"), run_folder(spark, "rejected-ratings")
    return current.current_ratings(ratings, movies, *paths)


def rating_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    return benchmark.rating_benchmark(current_ratings(spark, tables_dir), run_folder(spark, "rating-benchmark"))


def audience_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    ratings, movies = current_ratings(spark, tables_dir), load_movies(spark, tables_dir)
    return segments.audience_segments(ratings, movies, run_folder(spark, "audience-segments"))


def merged_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalogue.merged_catalogue(load_movies(spark, tables_dir), run_folder(spark, "merged-catalogue"))


def reception_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    movies, ratings = _tables(spark, tables_dir)
    return history.reception_shifts(ratings, movies)


# --- users -------------------------------------------------------------------


def user_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return users.user_rating_stats(load_ratings(spark, tables_dir))


def qualified_user_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    return users.qualified_user_means(load_ratings(spark, tables_dir))


def lowest_rating_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return users.lowest_rating_users(load_ratings(spark, tables_dir))


def most_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return users.most_active_users(load_ratings(spark, tables_dir))


def active_user_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return users.active_user_ratings(load_ratings(spark, tables_dir))


def user_rating_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return users.user_rating_sessions(load_ratings(spark, tables_dir))


def recommend_films(spark: SparkSession, tables_dir: str) -> DataFrame:
    movies, ratings = _tables(spark, tables_dir)
    return recommend.recommend_films(ratings, movies)


def rating_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    movies, ratings = _tables(spark, tables_dir)
    return history.rating_features(ratings, movies)


def rating_ring(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rings.rating_ring(load_ratings(spark, tables_dir))


def user_genre_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    movies, ratings = _tables(spark, tables_dir)
    return users.user_genre_means(movies, ratings)


def user_genre_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    movies, ratings = _tables(spark, tables_dir)
    return users.user_genre_ratings(movies, ratings)


# --- genres ------------------------------------------------------------------


def movie_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    return genres.movie_genres(load_movies(spark, tables_dir))


def genre_film_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return genres.genre_film_counts(load_movies(spark, tables_dir))


def genre_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return genres.genre_pair_counts(load_movies(spark, tables_dir))


def genre_combinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return genres.genre_combinations(load_movies(spark, tables_dir))


def genre_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    movies, ratings = _tables(spark, tables_dir)
    return genres.genre_ratings(movies, ratings)


def genre_ratings_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    movies, ratings = _tables(spark, tables_dir)
    return genres.genre_ratings_by_year(movies, ratings)


def genre_rating_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    movies, ratings = _tables(spark, tables_dir)
    return genres.genre_rating_counts(ratings, movies)


def genre_user_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    movies, ratings = _tables(spark, tables_dir)
    return genres.genre_user_counts(ratings, movies)


def rating_genre_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    movies, ratings = _tables(spark, tables_dir)
    return genres.rating_genre_rows(ratings, movies)


# --- the metric run ----------------------------------------------------------


def run_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All six metrics over the Parquet tables, in order, as report lines."""
    movies, ratings = _tables(spark, tables_dir)
    return run_metrics(movies, ratings, run_folder(spark, "run_metrics"))


def most_active_users_metric(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """A user-defined metric: the ten users with the most rating rows."""
    return users.most_active_users(ratings)


def custom_metric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A user's own metric run through the same run and report path.

    The request mixes a built-in metric with the user's function, registered
    under its own id and heading.
    """
    movies, ratings = _tables(spark, tables_dir)
    extra = {"most_active_users": Metric("Most active users", most_active_users_metric)}
    return run_metrics(
        movies,
        ratings,
        run_folder(spark, "custom_metric"),
        ids=["most_active_users", "2"],
        extra=extra,
    )


# --- approximate -------------------------------------------------------------


def approx_film_raters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_film_raters(load_ratings(spark, tables_dir))


def approx_genre_median_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    movies, ratings = _tables(spark, tables_dir)
    return approx.approx_genre_median_scores(ratings, movies)


def approx_most_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_most_active_users(load_ratings(spark, tables_dir))


def approx_most_rated_films(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_most_rated_films(load_ratings(spark, tables_dir))


# --- CSV line checks ---------------------------------------------------------


def movie_line_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.movie_line_issues(load_lines(spark, tables_dir, "movie_lines"))


def rating_line_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.rating_line_issues(load_lines(spark, tables_dir, "rating_lines"))
