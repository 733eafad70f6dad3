"""Loading the catalogue and rating tables from a folder of Parquet tables.

A folder holds one table per name (``movies.parquet``, ``ratings.parquet``,
``movie_lines.parquet``, ``rating_lines.parquet``).  Only the columns the
queries use are selected, so Parquet column pruning and filter pushdown apply.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

MOVIE_COLUMNS = ["movieId", "title", "genres"]
RATING_COLUMNS = ["userId", "movieId", "rating", "timestamp"]
LINE_COLUMNS = ["line_id", "file", "line_no", "line"]


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def load_movies(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "movies").select(*MOVIE_COLUMNS)


def load_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "ratings").select(*RATING_COLUMNS)


def load_lines(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return load_table(spark, folder, name).select(*LINE_COLUMNS)
