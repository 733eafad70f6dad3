"""Rendering result rows as report lines.

A report line joins the values of one row with a five-character separator
(TAB, space, '-', space, TAB).  Integers are written in digits, decimals with
their scale (six places for means), text as is, and NULL as ``null``.  The
header line is the column names with each ``_`` written as a space.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIELD_SEPARATOR = "\t - \t"
NULL_TEXT = "null"


def header_line(columns: list[str]) -> str:
    """The heading line for a result with these columns."""
    return FIELD_SEPARATOR.join(c.replace("_", " ") for c in columns)


def row_line(df: DataFrame, columns: list[str] | None = None) -> Column:
    """One text line per row: values cast to text, NULL written as ``null``.

    ``concat_ws`` would skip NULL values and shift the fields, so every value
    is coalesced to ``null`` first.
    """
    columns = columns or df.columns
    return F.concat_ws(
        FIELD_SEPARATOR,
        *[F.coalesce(df[c].cast("string"), F.lit(NULL_TEXT)) for c in columns],
    )
