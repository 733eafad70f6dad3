"""Whiten embeddings: uncorrelated components of unit variance.

Spark sums the covariance of the distinct vectors, one small matrix per task; its
eigenvectors come from spectral divide and conquer.  Every vector is then projected on
the leading ones.  What leaves a task or reaches the driver has the size of the
vectors' width, or its square, however many vectors there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.llm.spectral import EPS, leading_components
from reelscope.sources.tables import load_table
from reelscope.workspace import written

STEPS = 256
COMPONENTS = 4
LARGEST_LONG = 2.0**63


def rows_of(column: pa.Array, width: int) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(len(column), width)


@dataclass
class Whitening:
    """What whitening needs to know: the mean as ``sums`` / ``count``, and the components.

    ``components`` has one unit eigenvector per column, with falling ``variances``;
    ``total`` is the variance of all dimensions together.
    """

    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total: float

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.sums / self.count) @ self.components / np.sqrt(self.variances)


def grid_vectors(embeddings: DataFrame, steps: int = STEPS) -> DataFrame:
    """vec_id and ``x``, the embedding in whole steps of 1/``steps``, rounded down.

    Vectors that are null or hold null or non-finite numbers are dropped, as are those
    without the table's most frequent width.
    """
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = embeddings.where(finite).select(
        "vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * steps).cast("long")).alias("x")
    )
    width = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    return rows.where(F.size("x") == (width.width if width else 0))


def summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """The sum of the matrices that ``part`` makes of all vectors, batch by batch."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(rows_of(batch.column(0), width)) for batch in batches)
        if not np.isscalar(total):
            yield table(np.arange(len(total)), total)

    def merge(rows: pa.Table) -> pa.Table:
        total = rows_of(rows["sums"].combine_chunks(), len(rows["sums"][0])).sum(axis=0)
        return pa.Table.from_batches([table(rows["line"][:1], total[None])])

    def table(lines, total: np.ndarray) -> pa.RecordBatch:
        ends = np.arange(len(total) + 1, dtype=np.int32) * total.shape[1]
        held = pa.ListArray.from_arrays(pa.array(ends), pa.array(total.ravel()))
        lines = lines.combine_chunks() if isinstance(lines, pa.ChunkedArray) else pa.array(lines)
        return pa.RecordBatch.from_arrays([lines, held], names=["line", "sums"])

    number = "long" if part(np.zeros((1, width), np.int64)).dtype.kind == "i" else "double"
    schema = f"line long, sums array<{number}>"
    lines = vectors.select("x").mapInArrow(add, schema).groupBy("line").applyInArrow(merge, schema)
    return np.array([row.sums for row in lines.orderBy("line").collect()])


def covariance(vectors: DataFrame, count: int, width: int, values: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The covariance of centred ``values`` of the vectors, with divisor ``count``."""

    def products(rows: np.ndarray) -> np.ndarray:
        held = values(rows)
        return held.T @ held

    return summed(vectors, products, width) / count


def learn_whitening(vectors: DataFrame, components: int = COMPONENTS) -> tuple[Whitening | None, float]:
    """Fit on the distinct vectors ``x`` (whole numbers, equally long), each counted once.

    Also returns how far the whitened vectors' covariance is from the identity: the
    largest difference of an entry, measured on all distinct vectors.  Components
    without variance are left out; without any, or without vectors, there is no fit.
    """
    fit = written(vectors.select("x").distinct(), "distinct-vectors")
    first = fit.first()
    if first is None or not first.x:
        return None, 0.0
    width = len(first.x)
    count, *sums = summed(fit, lambda x: np.concatenate([[len(x)], x.sum(axis=0)])[None], width)[0].tolist()
    sums = np.array(sums, np.int64)
    spread = covariance(fit, count, width, lambda x: x - sums / count)
    variances, vectors = leading_components(spread, min(components, width))
    real = variances > width * EPS * np.trace(spread)
    if not real.any():
        return None, 0.0
    found = Whitening(count, sums, vectors[:, real], variances[real], float(np.trace(spread)))
    centre = summed(fit, lambda x: found.apply(x).sum(axis=0)[None], width)[0] / count
    whitened = covariance(fit, count, width, lambda x: found.apply(x) - centre)
    return found, float(np.abs(whitened - np.eye(len(whitened))).max())


def whiten(vectors: DataFrame, fit: Whitening) -> DataFrame:
    """vec_id, ``whitened`` (one number per component) and ``deviation``.

    ``deviation`` is the squared distance of count * x from the sums, exact; null if it
    does not fit 63 bits.
    """

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = rows_of(batch.column("x"), len(fit.sums))
            values = fit.apply(x)
            apart = fit.count * x - fit.sums
            rough = ((float(fit.count) * x - fit.sums) ** 2).sum(axis=1)
            ends = np.arange(len(x) + 1, dtype=np.int32) * values.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel())),
                 pa.array((apart**2).sum(axis=1), mask=rough >= LARGEST_LONG * (1 - 1e-9))],
                names=["vec_id", "whitened", "deviation"],
            )

    key = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.select("vec_id", "x").mapInArrow(project, f"vec_id {key}, whitened array<double>, deviation long")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's leading whitened components, one row each, and how good the fit is."""
    vectors = grid_vectors(load_table(spark, folder, "embeddings"))
    fit, error = learn_whitening(vectors)
    if fit is None:
        empty = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
        return spark.createDataFrame([], empty)
    rows = whiten(vectors, fit).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    explained = F.array(*(F.lit(float(v / fit.total)) for v in fit.variances))
    return rows.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(fit.count).cast("long").alias("n"), "deviation",
        "whitened", explained[F.col("place")].alias("explained"), F.lit(error).alias("identity_error"),
    )
