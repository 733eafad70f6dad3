"""Consecutive row numbers that follow an existing order, without one task.

A global ``row_number()`` window moves the whole input into a single task.
Instead, a column of ``monotonically_increasing_id()`` taken right after a
sort records (partition index, position in partition) for every row; the
per-partition row counts (one small row per partition) give each partition
its offset, and a row's number is its partition's offset plus its position.
This is a DataFrame form of ``zipWithIndex``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ORDER = "_order"
_PARTITION_SHIFT = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def tag_order(df: DataFrame, name: str = ORDER) -> DataFrame:
    """Record each row's place in ``df``'s current partition order.

    Call it directly on a sorted DataFrame (``orderBy`` or ``orderBy().limit()``)
    and persist the result (write it) before numbering, since the id is
    nondeterministic across recomputation.
    """
    return df.withColumn(name, F.monotonically_increasing_id())


def number_rows(
    df: DataFrame,
    name: str,
    start: int = 1,
    order: str = ORDER,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``name`` = start, start+1, ... following the ``order`` tag.

    With ``within``, numbering restarts for every value of those columns
    (each group must carry its own order tags, e.g. one tagged table each).
    """
    within = list(within)
    part = F.shiftright(F.col(order), _PARTITION_SHIFT)
    offsets = (
        df.groupBy(*within, part.alias("_part"))
        .agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_rows").over(
                    Window.partitionBy(*within)
                    .orderBy("_part")
                    .rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .drop("_rows")
    )
    # one row per (group, input partition): bounded by the partition count, not the data
    position = F.col(order) - F.shiftleft(F.col("_part"), _PARTITION_SHIFT)
    return (
        df.withColumn("_part", part)
        .join(F.broadcast(offsets), [*within, "_part"])
        .withColumn(name, (F.col("_offset") + position + F.lit(start)).cast("int"))
        .drop("_part", "_offset")
    )
