"""Queries over the catalogue and the rating table.

Each function takes DataFrames (``movies``: movieId, title, genres;
``ratings``: userId, movieId, rating, timestamp) and keyword parameters and
returns a lazy DataFrame.  Reference SQL for a query, where one states its
result, sits beside the code as ``<query>.sql`` (DuckDB dialect, over views
named after the tables).
"""

from pathlib import Path

SQL_DIR = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The reference SQL text for query ``name``."""
    return (SQL_DIR / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of the queries that carry reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
