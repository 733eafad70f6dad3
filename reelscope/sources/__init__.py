"""Readers and writers: typed CSV scans, Parquet tables and the report sink."""

from reelscope.sources.schemas import MOVIE_SCHEMA, RATING_SCHEMA
from reelscope.sources.csv import scan_csv, scan_movies, scan_ratings
from reelscope.sources.tables import load_movies, load_ratings, load_table

__all__ = [
    "MOVIE_SCHEMA",
    "RATING_SCHEMA",
    "load_movies",
    "load_ratings",
    "load_table",
    "scan_csv",
    "scan_movies",
    "scan_ratings",
]
