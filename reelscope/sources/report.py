"""The report sink: report lines written as one text line each.

Lines are sorted by (position, line_no) and written with Spark's text writer,
so the output files, read in name order, give the report in order.  The
target folder must not exist yet: nothing is ever overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_report_text(lines: DataFrame, path: str) -> None:
    """Write ``lines`` (position, line_no, line) as text at ``path``."""
    (
        lines.orderBy("position", "line_no")
        .select("line")
        .write.text(path)
    )
