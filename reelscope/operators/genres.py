"""The film-to-genre bridge and genre co-occurrence.

Labels are split from each catalogue row's ``genres`` value exactly as
written (see :mod:`reelscope.functions.labels`).  Most genre metrics need only
how often a label occurs in a film, so the bridge is collapsed to
``(movieId, genre, occurrences)`` before it meets the rating table: a rating
then joins at most one row per distinct label, and repeated labels or repeated
catalogue rows become a multiplier instead of extra rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.functions.labels import split_labels
from reelscope.operators.stats import ROWS, SCORE_SUM, SCORES, rating_stats

OCCURRENCES = "occurrences"


def movie_genres(movies: DataFrame) -> DataFrame:
    """One row per label occurrence of every catalogue row: movieId, genre.

    Repeated catalogue rows and repeated labels give repeated output rows; a
    NULL ``genres`` value gives no row (``explode``, not ``explode_outer``).
    """
    return movies.select("movieId", F.explode(split_labels("genres")).alias("genre"))


def label_occurrences(movies: DataFrame) -> DataFrame:
    """How often each label occurs for each non-null movieId.

    Occurrences add up over repeated catalogue rows of one id, so joining a
    rating to this table and weighting by ``occurrences`` counts the rating
    once per label occurrence of every catalogue row with its movieId.  A NULL
    id matches no rating, so it is dropped here.
    """
    return (
        movie_genres(movies.where(F.col("movieId").isNotNull()))
        .groupBy("movieId", "genre")
        .agg(F.count(F.lit(1)).alias(OCCURRENCES))
    )


def genre_pair_counts(movies: DataFrame) -> DataFrame:
    """The ordered co-occurrence matrix: genre, partner, pairs.

    A pair is two label occurrences with the same movieId and different text,
    also across two catalogue rows of one id.  For labels a and b of one film
    occurring n_a and n_b times, the film forms n_a * n_b pairs (a, b).  The
    self join runs on the collapsed bridge, so a film joins only its distinct
    labels with each other - never all pairs of its raw label occurrences, no
    matter how often an id or a label repeats.
    """
    return pair_counts_from_occurrences(label_occurrences(movies))


def pair_counts_from_occurrences(occurrences: DataFrame) -> DataFrame:
    """Pair counts from (movieId, genre, occurrences) rows with non-null ids."""
    left = occurrences
    right = left.select(
        "movieId",
        F.col("genre").alias("partner"),
        F.col(OCCURRENCES).alias("partner_occurrences"),
    )
    return (
        left.join(right, "movieId")
        .where(F.col("genre") != F.col("partner"))
        .groupBy("genre", "partner")
        .agg(F.sum(F.col(OCCURRENCES) * F.col("partner_occurrences")).alias("pairs"))
    )


def strongest_partner(pairs: DataFrame) -> DataFrame:
    """For each genre, its largest pair count and the partner holding it.

    Ties go to the smallest partner in binary order: ``min_by`` over the key
    ``(-pairs, partner)`` is an arg-max that needs no sort of the pair table.
    """
    return pairs.groupBy("genre").agg(
        F.max("pairs").alias("times_related"),
        F.min_by("partner", F.struct(-F.col("pairs"), F.col("partner"))).alias(
            "most_related_genre"
        ),
    )


def genre_rating_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per label: rating rows, non-null scores and score sum reaching it.

    Ratings are first reduced to one statistics row per film (partial
    aggregation absorbs the hot films), then joined to the collapsed bridge and
    weighted by label occurrences.  The result equals joining every rating row
    to every label occurrence, without materialising that fan-out.
    """
    per_film = rating_stats(ratings.where(F.col("movieId").isNotNull()), "movieId")
    return genre_stats_from_film_stats(per_film, movies)


def genre_stats_from_film_stats(per_film: DataFrame, movies: DataFrame, *keys: str) -> DataFrame:
    """Per-label statistics from per-film statistics (movieId, [keys], ratings,
    scores, score_sum), grouped by label and any extra ``keys``."""
    weight = F.col(OCCURRENCES)
    return (
        per_film.join(label_occurrences(movies), "movieId")
        .groupBy("genre", *keys)
        .agg(
            F.sum(F.col(ROWS) * weight).alias(ROWS),
            F.sum(F.col(SCORES) * weight).alias(SCORES),
            F.sum(F.col(SCORE_SUM) * weight).alias(SCORE_SUM),
        )
    )
