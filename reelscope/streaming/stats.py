"""Streaming statistics and the results kept current from them.

Sources are folders that receive Parquet (or CSV, see
:mod:`reelscope.streaming.ingest`) files over time; ``max_files_per_trigger``
makes each micro-batch take the oldest unprocessed files first, so rows are
consumed in delivery order.  Each ``start_*`` function starts one streaming
query and returns it; each ``current_*`` function reads the result as of the
last committed micro-batch.

State holds one row per key (film, user, label, (user, label) or
(film, label)); on a cluster use the RocksDB state store provider for large
key spaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType

from reelscope.functions.labels import split_labels
from reelscope.functions.means import exact_mean
from reelscope.operators.genres import (
    OCCURRENCES,
    genre_stats_from_film_stats,
    label_occurrences,
)
from reelscope.operators.stats import ROWS, SCORE_SUM, SCORES, rating_stats
from reelscope.plans.films import most_rated_films_from_counts, ranked_films_from_stats
from reelscope.plans.genres import genre_combinations_from_occurrences, genre_ratings_from_stats
from reelscope.plans.users import (
    lowest_rating_users_from_stats,
    user_genre_means_from_stats,
    weighted_genre_stats,
)
from reelscope.streaming.changelog import current, start_changelog
from reelscope.streaming.ingest import FILES_PER_BATCH, KEEP_ALL_FILES

RATING_TABLE_SCHEMA = StructType(
    [
        StructField("userId", LongType()),
        StructField("movieId", LongType()),
        StructField("rating", DecimalType(10, 2)),
        StructField("timestamp", LongType()),
    ]
)
MOVIE_TABLE_SCHEMA = StructType(
    [
        StructField("movieId", LongType()),
        StructField("title", StringType()),
        StructField("genres", StringType()),
    ]
)


def stream_session(spark: SparkSession, state_partitions: int) -> SparkSession:
    """A session on the same cluster whose streams keep state in ``state_partitions`` parts.

    A stream's state is split into ``spark.sql.shuffle.partitions`` parts when
    it first starts and keeps that split for good; sizing it for the key
    space, apart from the batch jobs' setting, keeps small states cheap and
    large ones spread out.  The caller's session is left unchanged.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    return session


def parquet_stream(
    spark: SparkSession, folder: str, schema: StructType, max_files_per_trigger: int = FILES_PER_BATCH
) -> DataFrame:
    """Rows of the Parquet files arriving in ``folder``, oldest files first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("latestFirst", "false")
        .option("maxFileAge", KEEP_ALL_FILES)
        .parquet(folder)
    )


def _stats_schema(key_fields: list[StructField]) -> StructType:
    return StructType(
        key_fields
        + [
            StructField(ROWS, LongType()),
            StructField(SCORES, LongType()),
            StructField(SCORE_SUM, DecimalType(20, 2)),
        ]
    )


# --- per-key rating statistics -------------------------------------------


def start_rating_stats(
    ratings: DataFrame, key: str, path: str, checkpoint: str, **options
) -> StreamingQuery:
    """Keep rows, scores and score sum per ``key`` (NULL one group) current."""
    return start_changelog(rating_stats(ratings, key), [key], path, checkpoint, **options)


def current_rating_stats(spark: SparkSession, path: str, key: str) -> DataFrame:
    schema = _stats_schema([StructField(key, LongType())])
    return current(spark, path, [key], schema)


def current_stats_with_mean(spark: SparkSession, path: str, key: str) -> DataFrame:
    """key, ratings, scores, mean as of the last committed batch."""
    stats = current_rating_stats(spark, path, key)
    return stats.select(key, ROWS, SCORES, exact_mean(SCORE_SUM, SCORES).alias("mean"))


def current_best_films(
    spark: SparkSession, path: str, movies: DataFrame, min_scores: int = 5000, k: int = 10
) -> DataFrame:
    """The ``k`` best films from the per-film statistics at ``path``."""
    stats = current_rating_stats(spark, path, "movieId")
    return ranked_films_from_stats(movies, stats, min_scores, k, descending=True)


def current_most_rated_films(
    spark: SparkSession, path: str, movies: DataFrame, k: int = 10
) -> DataFrame:
    """The ``k`` most rated films, with titles, from per-film statistics."""
    counts = current_rating_stats(spark, path, "movieId").select(
        "movieId", F.col(ROWS).alias("times_rated")
    )
    return most_rated_films_from_counts(movies, counts, k)


def current_lowest_rating_users(
    spark: SparkSession, path: str, min_scores: int = 250, k: int = 10
) -> DataFrame:
    """The ``k`` lowest-rating users from the per-user statistics at ``path``."""
    return lowest_rating_users_from_stats(
        current_rating_stats(spark, path, "userId"), min_scores, k
    )


# --- genre statistics ----------------------------------------------------


def current_genre_ratings(spark: SparkSession, film_stats_path: str, movies: DataFrame) -> DataFrame:
    """Mean score of every label, from the per-film statistics at ``film_stats_path``.

    The per-film state (see :func:`start_rating_stats` with key movieId) is
    joined to the catalogue's labels when the result is read, so the stream
    itself never joins the catalogue.
    """
    stats = current_rating_stats(spark, film_stats_path, "movieId")
    return genre_ratings_from_stats(genre_stats_from_film_stats(stats, movies))


def write_label_occurrences(movies: DataFrame, path: str) -> DataFrame:
    """Write the catalogue's (movieId, genre, occurrences) table once and return it.

    A stream joining ratings to labels reads this table in every micro-batch
    instead of re-deriving it from the whole catalogue.
    """
    label_occurrences(movies).write.parquet(path)
    return movies.sparkSession.read.parquet(path)


def start_user_genre_stats(
    ratings: DataFrame, occurrences: DataFrame, path: str, checkpoint: str, **options
) -> StreamingQuery:
    """Keep (userId, label) statistics of every user current.

    Each arriving rating joins its film's labels in ``occurrences`` (see
    :func:`write_label_occurrences`).  Activity is decided when the result is
    read, so a user who reaches the threshold later is shown with all
    earlier rows.
    """
    rows = ratings.where(F.col("userId").isNotNull())
    return start_changelog(
        weighted_genre_stats(rows, occurrences, "userId"), ["userId", "genre"], path, checkpoint,
        **options,
    )


def current_user_genre_means(
    spark: SparkSession, user_genre_path: str, user_path: str, min_rows: int = 250
) -> DataFrame:
    """User-by-genre means of active users from the two changelogs."""
    schema = _stats_schema(
        [StructField("userId", LongType()), StructField("genre", StringType())]
    )
    user_genre = current(spark, user_genre_path, ["userId", "genre"], schema)
    users = current_rating_stats(spark, user_path, "userId")
    return user_genre_means_from_stats(user_genre, users, min_rows)


# --- label occurrences of an arriving catalogue --------------------------


def start_label_occurrences(
    movies: DataFrame, path: str, checkpoint: str, **options
) -> StreamingQuery:
    """Keep how often each label occurs per movieId current as catalogue rows arrive."""
    occurrences = (
        movies.where(F.col("movieId").isNotNull())
        .select("movieId", F.explode(split_labels("genres")).alias("genre"))
        .groupBy("movieId", "genre")
        .agg(F.count(F.lit(1)).alias(OCCURRENCES))
    )
    return start_changelog(occurrences, ["movieId", "genre"], path, checkpoint, **options)


def current_genre_combinations(spark: SparkSession, path: str) -> DataFrame:
    schema = StructType(
        [
            StructField("movieId", LongType()),
            StructField("genre", StringType()),
            StructField(OCCURRENCES, LongType()),
        ]
    )
    return genre_combinations_from_occurrences(current(spark, path, ["movieId", "genre"], schema))
