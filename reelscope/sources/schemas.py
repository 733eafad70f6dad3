"""The fixed schemas of the movie and rating CSV files.

Columns bind by position; header names are ignored.  Ids are 32-bit integers,
scores ``decimal(10,2)`` and timestamps 64-bit seconds.  Spark's file readers
make every field nullable, and invalid values become NULL.
"""

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

MOVIE_SCHEMA = StructType(
    [
        StructField("movieId", IntegerType()),
        StructField("title", StringType()),
        StructField("genres", StringType()),
    ]
)

RATING_SCHEMA = StructType(
    [
        StructField("userId", IntegerType()),
        StructField("movieId", IntegerType()),
        StructField("rating", DecimalType(10, 2)),
        StructField("timestamp", LongType()),
    ]
)
