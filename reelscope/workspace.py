"""Where jobs put the tables they write.

Jobs that write intermediate or result tables put them under the folder the
cluster names in ``spark.checkpoint.dir`` (a shared, fault-tolerant folder),
each run in a fresh sub-folder.  The setting is read from the session; the
library never falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
TASK_SETTINGS = ("spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes")


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raises if none is configured."""
    root = spark.conf.get(CHECKPOINT_SETTING, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError(
            f"{CHECKPOINT_SETTING} is not set: configure a shared folder for job outputs"
        )
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder path for one run of job ``name``."""
    return os.path.join(checkpoint_root(spark), "reelscope", f"{name}-{uuid.uuid4().hex}")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` after one round through a new Parquet table in the shared folder.

    A written table cuts the lineage, so a lost executor costs one step and not
    the whole job, and a table used twice is computed once.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def batches_of(spark: SparkSession, rows: int) -> Iterator[None]:
    """Jobs that run inside hand at most ``rows`` rows at a time to Python; the session's setting returns."""
    usual = spark.conf.get(BATCH_SETTING)
    if not 0 < int(usual) < rows:
        spark.conf.set(BATCH_SETTING, rows)
    try:
        yield
    finally:
        spark.conf.set(BATCH_SETTING, usual)


@contextmanager
def small_tasks(spark: SparkSession, size: str = "8m") -> Iterator[None]:
    """Jobs that run inside read and fetch about ``size`` a task; the session's settings return.

    A hash table of nearly distinct rows takes over ten times their size in a compressed
    file, so with Spark's usual 128 MB one task's table would take gigabytes.
    """
    usual = {setting: spark.conf.get(setting) for setting in TASK_SETTINGS}
    for setting in usual:
        spark.conf.set(setting, size)
    try:
        yield
    finally:
        for setting, value in usual.items():
            spark.conf.set(setting, value)
