"""Loading CSV files as they arrive in a folder into one typed Parquet table.

The file stream source remembers which files it has read in its checkpoint,
and the Parquet file sink commits each micro-batch in its own metadata log,
so every file is loaded exactly once across stops and restarts.  Readers of
the output see only committed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from reelscope.sources.csv import CSV_OPTIONS, as_read, typed
from reelscope.sources.schemas import MOVIE_SCHEMA, RATING_SCHEMA
from reelscope.streaming.changelog import path_exists

FILES_PER_BATCH = 1000
# Spark ignores files a week older than the newest one seen unless told otherwise.
# The source remembers every file instead; set cleanSource=archive on folders that
# live long, so that its list stays short.
KEEP_ALL_FILES = "36500d"


def csv_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    max_files_per_trigger: int = FILES_PER_BATCH,
    **options: str,
) -> DataFrame:
    """Typed rows of the CSV files arriving in ``folder``, oldest files first."""
    rows = (
        spark.readStream.schema(as_read(schema))
        .options(**{**CSV_OPTIONS, **options})
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("latestFirst", "false")
        .option("maxFileAge", KEEP_ALL_FILES)
        .csv(folder)
    )
    return typed(rows, schema)


def start_ingest(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    output: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Append the typed rows of every arriving CSV file to the table at ``output``."""
    writer = (
        csv_stream(spark, folder, schema, max_files_per_trigger)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start(output)


def start_movie_ingest(spark, folder, output, checkpoint, **options) -> StreamingQuery:
    """Load catalogue CSV files (movieId, title, genres) as they arrive."""
    return start_ingest(spark, folder, MOVIE_SCHEMA, output, checkpoint, **options)


def start_rating_ingest(spark, folder, output, checkpoint, **options) -> StreamingQuery:
    """Load score CSV files (userId, movieId, rating, timestamp) as they arrive."""
    return start_ingest(spark, folder, RATING_SCHEMA, output, checkpoint, **options)


def ingested(spark: SparkSession, output: str, schema: StructType) -> DataFrame:
    """The table loaded so far (committed files only); empty before the first batch."""
    if not path_exists(spark, output):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(output)
