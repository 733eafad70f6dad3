"""Shared fixtures: a local Spark session, the test tables, a golden fixture.

``TEST_DATA_DIR`` names the folder holding the scale-factor table folders
(``sf0.001``, ``sf0.01``, ``sf0.1``) and ``odd`` (a small copy with nulls,
repeated rows and repeated keys).
"""

from __future__ import annotations

import decimal
import os
import sys

import duckdb
import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from reelscope.session import local_session
from reelscope.sources.schemas import MOVIE_SCHEMA, RATING_SCHEMA

TABLES = ["movies", "ratings", "movie_lines", "rating_lines"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = local_session(
        cores="*",
        shuffle_partitions=8,
        app_name="reelscope-tests",
        checkpoint_dir=str(tmp_path_factory.mktemp("checkpoints")),
    )
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def table_dirs(data_dir: str, names=("sf0.001", "odd")) -> list[str]:
    return [os.path.join(data_dir, n) for n in names if os.path.isdir(os.path.join(data_dir, n))]


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the tables of ``folder`` as views."""
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value):
    if isinstance(value, decimal.Decimal):
        return format(value, "f")
    return value


def rows(df_or_rows) -> list[tuple]:
    """Rows as tuples of plain values, decimals as fixed-point text."""
    data = df_or_rows.collect() if hasattr(df_or_rows, "collect") else df_or_rows
    return [tuple(norm(v) for v in r) for r in data]


def multiset(data) -> list[tuple]:
    return sorted(rows(data), key=lambda r: tuple((v is None, str(v)) for v in r))


# The golden fixture: seven films and sixteen scores, made up for the tests.
# Film 2's title holds a comma, 3 is non-ASCII, 4 carries the placeholder
# label, 5 is unrated, 1 and 6 share a title, 7 has NULL genres; film 99 is
# not in the catalogue and user 3 has a NULL score.
GOLDEN_MOVIES = [
    (1, "Alpha (1995)", "Action|Comedy"),
    (2, "Harbor, The (1999)", "Action|Comedy|Drama"),
    (3, "Été (2003)", "Drama"),
    (4, "Delta (2010)", "(no genres listed)"),
    (5, "Echo (2012)", "Action|Horror"),
    (6, "Alpha (1995)", "Comedy"),
    (7, "Golf (2015)", None),
]
GOLDEN_RATINGS = [
    (1, 1, "5.0", 1000), (1, 2, "4.0", 1001), (1, 3, "3.0", 1002), (1, 99, "5.0", 1003),
    (2, 1, "4.0", 1004), (2, 2, "5.0", 1005), (2, 4, "1.0", 1006), (2, 99, "5.0", 1007),
    (3, 3, "2.0", 1008), (3, 4, None, 1009), (3, 99, "5.0", 1010),
    (4, 6, "0.5", 1011), (4, 7, "1.5", 1012), (4, 99, "5.0", 1013),
    (5, 3, "2.0", 1014), (5, 6, "5.0", 1015),
]


def make_movies(spark, data):
    return spark.createDataFrame(data, MOVIE_SCHEMA)


def make_ratings(spark, data):
    converted = [
        (u, m, None if r is None else decimal.Decimal(r), t) for (u, m, r, t) in data
    ]
    return spark.createDataFrame(converted, RATING_SCHEMA)


@pytest.fixture(scope="session")
def golden(spark):
    return make_movies(spark, GOLDEN_MOVIES), make_ratings(spark, GOLDEN_RATINGS)
