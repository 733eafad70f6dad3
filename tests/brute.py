"""Straightforward Python versions of the CSV rules, for comparison.

They parse one line at a time with the standard ``csv`` module (RFC 4180
quoting) and apply the typed-field rules literally.
"""

from __future__ import annotations

import csv
import re
from decimal import ROUND_HALF_UP, Decimal

INT = re.compile(r"^[+-]?[0-9]+$")
PLAIN = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$")


def fields(line: str) -> list[str]:
    return next(csv.reader([line]))


def int_value(text, bits):
    if text is None or not INT.match(text):
        return None
    v = int(text)
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


def score_value(text):
    if text is None or not PLAIN.match(text):
        return None
    v = Decimal(text).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return v if abs(v) < Decimal(10) ** 8 else None


def data_lines(lines):
    """(file, line_no, line) rows without headers and blank lines, in file order."""
    return [r for r in sorted(lines) if r[1] != 1 and any(c > " " for c in r[2])]


def padded(line, n):
    values = fields(line)[:n]
    values = [v if v != "" else None for v in values]
    return values + [None] * (n - len(values))


def parse_movies(lines):
    out = []
    for _, _, line in data_lines(lines):
        movie_id, title, genres = padded(line, 3)
        out.append((int_value(movie_id, 32), title, genres))
    return out


def parse_ratings(lines):
    out = []
    for _, _, line in data_lines(lines):
        user, movie, score, ts = padded(line, 4)
        out.append((int_value(user, 32), int_value(movie, 32), score_value(score), int_value(ts, 64)))
    return out


def issues(lines, names, checks):
    out = []
    for file, no, line in data_lines(lines):
        raw = fields(line)
        values = padded(line, len(names))
        if len(raw) != len(names):
            out.append((file, no, "field_count", line))
        for name, value in zip(names, values):
            if value is None:
                out.append((file, no, f"empty:{name}", line))
                continue
            for issue, flagged in checks.get(name, []):
                if flagged(value):
                    out.append((file, no, f"{issue}:{name}", line))
    return out


def movie_issues(lines):
    return issues(lines, ["movieId", "title", "genres"],
                  {"movieId": [("invalid", lambda v: int_value(v, 32) is None)]})


def rating_issues(lines):
    def rounded(v):
        s = score_value(v)
        return s is not None and Decimal(v) != s
    checks = {
        "userId": [("invalid", lambda v: int_value(v, 32) is None)],
        "movieId": [("invalid", lambda v: int_value(v, 32) is None)],
        "rating": [("invalid", lambda v: score_value(v) is None), ("rounded", rounded)],
        "timestamp": [("invalid", lambda v: int_value(v, 64) is None)],
    }
    return issues(lines, ["userId", "movieId", "rating", "timestamp"], checks)
