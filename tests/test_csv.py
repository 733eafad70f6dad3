"""Typed CSV scans and line checks against the brute-force rules."""

import os
from decimal import Decimal

import pytest
from reelscope.sources.csv import scan_movies, scan_ratings
from reelscope.sources.tables import load_lines
from tests import brute
from tests.conftest import multiset, table_dirs

# Made-up score lines covering the permissive rules.
RATING_LINES = [
    "user,movie,score,time",
    "1,2,abc,101",
    "1,3,3.456,102",
    "1,4",
    "1,5,2.0,103,web",
    "x6,6,1.0,104",
    "",
    "3000000000,8,1.0,106",
    "1,9,-7,107",
    "1,10,,108",
    "1,11,4.5,1548885360000",
    "1,12,4,5,109",
    "1,2,abc,101",
]
# Made-up catalogue lines: quotes, commas, blanks, missing and extra fields.
MOVIE_LINES = [
    "id,name,labels",
    '5,"Bridge, The (1986)",Drama',
    "m7,X (2001),Drama",
    "8,Y (1999)",
    '3,"Say ""Hi"", Again (2002)",A|B',
    '9," Padded ",A||B',
    "10,Z (2000),Comedy,extra",
    "11,,",
]


def write_file(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


def as_rows(name, lines):
    return [(name, i, line) for i, line in enumerate(lines, start=1)]


def test_scan_ratings_follows_the_permissive_rules(spark, tmp_path):
    write_file(tmp_path / "r", "ratings_1.csv", RATING_LINES)
    got = multiset(scan_ratings(spark, str(tmp_path / "r")))
    assert multiset(
        [
            (1, 2, None, 101), (1, 3, "3.46", 102), (1, 4, None, None), (1, 5, "2.00", 103),
            (None, 6, "1.00", 104), (None, 8, "1.00", 106), (1, 9, "-7.00", 107),
            (1, 10, None, 108), (1, 11, "4.50", 1548885360000), (1, 12, "4.00", 5),
            (1, 2, None, 101),
        ]
    ) == got
    brute_rows = [tuple(str(v) if isinstance(v, Decimal) else v for v in r)
                  for r in brute.parse_ratings(as_rows("ratings_1.csv", RATING_LINES))]
    assert got == multiset(brute_rows)


def test_scan_movies_unquotes_and_binds_by_position(spark, tmp_path):
    write_file(tmp_path / "m", "movies_1.csv", MOVIE_LINES)
    got = multiset(scan_movies(spark, str(tmp_path / "m")))
    assert got == multiset(
        [
            (5, "Bridge, The (1986)", "Drama"), (None, "X (2001)", "Drama"), (8, "Y (1999)", None),
            (3, 'Say "Hi", Again (2002)', "A|B"), (9, " Padded ", "A||B"),
            (10, "Z (2000)", "Comedy"), (11, None, None),
        ]
    )
    assert got == multiset(brute.parse_movies(as_rows("movies_1.csv", MOVIE_LINES)))


def test_every_file_skips_its_own_header(spark, tmp_path):
    write_file(tmp_path / "two", "a.csv", ["movieId,title,genres", "1,A,X"])
    write_file(tmp_path / "two", "b.csv", ["id,name,labels", "2,B,Y"])
    assert multiset(scan_movies(spark, str(tmp_path / "two"))) == multiset(
        [(1, "A", "X"), (2, "B", "Y")]
    )


@pytest.mark.parametrize("table,scan,parse", [
    ("movie_lines", scan_movies, brute.parse_movies),
    ("rating_lines", scan_ratings, brute.parse_ratings),
])
def test_scans_of_the_line_tables_match_brute_force(spark, data_dir, tmp_path, table, scan, parse):
    for folder in table_dirs(data_dir):
        lines = [tuple(r) for r in load_lines(spark, folder, table).select("file", "line_no", "line").collect()]
        out = tmp_path / os.path.basename(folder) / table
        for name in sorted({f for f, _, _ in lines}):
            own = sorted((n, line) for f, n, line in lines if f == name)
            write_file(out, name, [line for _, line in own])
        expected = [tuple(str(v) if isinstance(v, Decimal) else v for v in r) for r in parse(lines)]
        assert multiset(scan(spark, str(out))) == multiset(expected)
