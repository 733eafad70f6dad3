"""Typed, permissive CSV scans of movie and rating files.

Each file's first line is a header and is skipped; empty lines are skipped;
fields split at commas with RFC 4180 double quotes (a doubled quote inside a
quoted field is one quote); fields bind by position, extra fields are dropped
and missing ones are NULL; an empty or invalid field is NULL; scores are
rounded half-up to two places.  The scan is Spark's own CSV source, so files
are split across tasks and columns are pruned at the reader.

Pass ``escape='\\\\'`` to get Spark's default backslash escaping back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructField, StructType

from reelscope.functions.csvfields import is_score
from reelscope.sources.schemas import MOVIE_SCHEMA, RATING_SCHEMA

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "mode": "PERMISSIVE",
    "enforceSchema": "true",
}


def as_read(schema: StructType) -> StructType:
    """``schema`` with decimal fields as text, which :func:`typed` converts."""
    return StructType(
        [StructField(f.name, StringType()) if isinstance(f.dataType, DecimalType) else f for f in schema]
    )


def typed(rows: DataFrame, schema: StructType) -> DataFrame:
    """Text read for decimal fields as scores: plain decimal numbers, else NULL.

    Spark's own CSV conversion also takes "4,5" for 45 and "1e1" for 10.
    """
    score = lambda f: F.when(is_score(F.col(f.name)), F.col(f.name).try_cast(f.dataType)).alias(f.name)
    return rows.select(*(score(f) if isinstance(f.dataType, DecimalType) else f.name for f in schema))


def scan_csv(spark: SparkSession, path: str, schema: StructType, **options: str) -> DataFrame:
    """Read headed CSV files under ``path`` (a file, folder or glob) with ``schema``."""
    rows = spark.read.schema(as_read(schema)).options(**{**CSV_OPTIONS, **options}).csv(path)
    return typed(rows, schema)


def scan_movies(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """The typed catalogue: movieId int, title string, genres string."""
    return scan_csv(spark, path, MOVIE_SCHEMA, **options)


def scan_ratings(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """The typed rating table: userId int, movieId int, rating decimal(10,2), timestamp bigint."""
    return scan_csv(spark, path, RATING_SCHEMA, **options)


def convert_csv(
    spark: SparkSession, path: str, schema: StructType, output: str, **options: str
) -> DataFrame:
    """Scan CSV files and write them as one typed Parquet table at ``output``.

    Returns the written table, read back, so later steps start from columnar
    files instead of re-parsing text.
    """
    scan_csv(spark, path, schema, **options).write.parquet(output)
    return spark.read.parquet(output)
