"""A keyed changelog table written by streaming aggregations.

Each micro-batch of an ``update``-mode aggregation carries the new value of
every key it changed.  The sink writes it to a new folder
``<path>/batch=<id>/attempt=<uuid>``.  A batch replayed after a restart
finds its committed attempt (``_SUCCESS``) and writes nothing; an attempt
that died before committing is simply never read.  Nothing is overwritten or
deleted, and together with the streaming checkpoint every row counts once.

The current table takes, for every key, its row from the highest batch id,
reading one committed attempt per batch.  Every ``compact_every`` batches
the sink also writes a snapshot of the current table to
``<path>/snapshot=<last batch id>/attempt=<uuid>``; readers then start from
the newest committed snapshot and only the batches after it, so reading
costs the size of the state plus recent changes, not the whole history.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

BATCH = "batch"
SNAPSHOT = "snapshot"
ATTEMPT = "attempt"
_COMMITTED = re.compile(rf"/(?:{BATCH}|{SNAPSHOT})=(\d+)/{ATTEMPT}=([0-9a-f]+)/_SUCCESS$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (possibly remote) file system."""
    hadoop_path, fs = _fs(spark, path)
    return bool(fs.exists(hadoop_path))


def committed_attempts(
    spark: SparkSession, path: str, batch_id: str = "*", kind: str = BATCH
) -> dict[int, str]:
    """Batch (or snapshot) id -> folder of one committed attempt (the smallest attempt id)."""
    pattern, fs = _fs(spark, f"{path}/{kind}={batch_id}/{ATTEMPT}=*/_SUCCESS")
    found: dict[int, str] = {}
    for status in fs.globStatus(pattern) or []:
        marker = str(status.getPath().toString())
        match = _COMMITTED.search(marker)
        if match:
            batch, folder = int(match.group(1)), marker.rsplit("/", 1)[0]
            if batch not in found or folder < found[batch]:
                found[batch] = folder
    return found


def newest_snapshot(spark: SparkSession, path: str) -> tuple[int, str | None]:
    """Last batch id and folder of the newest snapshot; -1 and None without one."""
    return max(committed_attempts(spark, path, kind=SNAPSHOT).items(), default=(-1, None))


def batches_after(spark: SparkSession, path: str, snapshot: int) -> dict[int, str]:
    """Committed batches after a snapshot (-1: all).

    Batch ids follow each other without gaps, so folders of batches up to the snapshot are
    never listed, however long the stream has run.
    """
    if snapshot < 0:
        return committed_attempts(spark, path)
    found: dict[int, str] = {}
    while new := committed_attempts(spark, path, str(snapshot + len(found) + 1)):
        found |= new
    return found


def write_batch(
    batch: DataFrame,
    batch_id: int,
    path: str,
    keys: Sequence[str] = (),
    compact_every: int | None = None,
) -> None:
    """Write one micro-batch's changed rows, unless that batch is already committed.

    With ``compact_every``, every that many batches a snapshot of the current
    table is written as well.
    """
    if not committed_attempts(batch.sparkSession, path, str(batch_id)):
        batch.write.parquet(f"{path}/{BATCH}={batch_id}/{ATTEMPT}={uuid.uuid4().hex}")
    if compact_every and (batch_id + 1) % compact_every == 0:
        compact(batch.sparkSession, path, keys)


def compact(spark: SparkSession, path: str, keys: Sequence[str]) -> None:
    """Write the current table as a snapshot up to the last committed batch."""
    batches = batches_after(spark, path, newest_snapshot(spark, path)[0])
    if not batches:
        return
    last = max(batches)
    table = current(spark, path, keys)
    table.write.parquet(f"{path}/{SNAPSHOT}={last}/{ATTEMPT}={uuid.uuid4().hex}")


def compact_totals(spark: SparkSession, path: str, keys: Sequence[str], value: str) -> None:
    """Write a snapshot of a changelog whose batches hold numbers to add up per key."""
    batches = batches_after(spark, path, newest_snapshot(spark, path)[0])
    if batches:
        totals = logged_rows(spark, path).groupBy(*keys).agg(F.sum(value).alias(value))
        totals.write.parquet(f"{path}/{SNAPSHOT}={max(batches)}/{ATTEMPT}={uuid.uuid4().hex}")


def start_changelog(
    aggregate: DataFrame,
    keys: Sequence[str],
    path: str,
    checkpoint: str,
    query_name: str | None = None,
    trigger: dict | None = None,
    compact_every: int | None = 50,
    write: Callable[..., None] = write_batch,
) -> StreamingQuery:
    """Run a streaming aggregation grouped by ``keys``, writing changed keys
    per batch under ``path`` and a snapshot every ``compact_every`` batches.

    ``write`` may derive the changed keys from the rows of a batch; it takes the
    arguments of ``write_batch``."""
    if not isinstance(path, str) or not isinstance(checkpoint, str):
        raise TypeError("path and checkpoint must be folder paths")
    keys = list(keys)
    writer = (
        aggregate.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(
            lambda batch, batch_id: write(batch, batch_id, path, keys, compact_every)
        )
    )
    if query_name:
        writer = writer.queryName(query_name)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def logged_rows(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest snapshot and all later batches, with their ``batch`` id; None without any."""
    base_id, snapshot = newest_snapshot(spark, path)
    folders = [folder for _, folder in sorted(batches_after(spark, path, base_id).items())]
    parts = []
    if folders:
        log = spark.read.option("basePath", path).parquet(*folders).drop(ATTEMPT)
        parts.append(log.withColumn(BATCH, F.col(BATCH).cast("bigint")))
    if snapshot:
        base = spark.read.parquet(snapshot)
        parts.append(base.withColumn(BATCH, F.lit(base_id).cast("bigint")))
    if not parts:
        return None
    log = parts[0]
    for part in parts[1:]:
        log = log.unionByName(part)
    return log


def current(
    spark: SparkSession, path: str, keys: Sequence[str], schema: StructType | None = None
) -> DataFrame:
    """The latest row of every key in the changelog at ``path``.

    Before the first batch is committed, an empty table with ``schema``.
    """
    log = logged_rows(spark, path)
    if log is None:
        if schema is None:
            raise FileNotFoundError(f"no committed changelog batch at {path}")
        return spark.createDataFrame([], schema)
    values = [c for c in log.columns if c not in keys and c != BATCH]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), BATCH).alias("_latest"))
    return latest.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in values])
