"""One clean catalogue: films listed under several ids or spellings become one film.

Titles are compared without case, accents, punctuation and the place of an article.
Longer names may differ by one letter.  Two such names are equal once each drops a
letter at the same place, or one of them drops any letter, so equal keys find them all
and no pairs of titles are ever compared.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.functions.labels import split_labels
from reelscope.operators.components import connected_components
from reelscope.workspace import written

LEAST_LETTERS = 10
NO_GENRES = "(no genres listed)"
_YEAR = re.compile(r"(.*)\(([0-9]{4})\)", re.DOTALL)


def compared_name(title: str) -> tuple[str, str]:
    """A title's name as it is compared, and its year; empty strings where there is none.

    >>> compared_name("Café, The (1999)")
    ('thecafe', '1999')
    """
    found = _YEAR.fullmatch(title.strip())
    name, year = found.groups() if found else (title, "")
    first, comma, last = name.rpartition(",")
    plain = unicodedata.normalize("NFD", (last + first if comma else name).casefold())
    return "".join(c for c in plain if c.isalpha() or c.isdecimal()), year


def name_keys(name: str, year: str) -> Iterator[tuple[str, bool]]:
    """Keys that join equal names, and whether a key stands for the whole name.

    The whole name and the name without one letter meet in the same key; a name with
    one letter replaced meets others of its kind in a key that also holds the place.
    """
    if not name:
        return
    digest = lambda text: blake2b(f"{year}:{text}".encode(), digest_size=16).hexdigest()
    yield digest(name), True
    for place, letter in enumerate(name if len(name) >= LEAST_LETTERS else ""):
        if letter.isalpha():
            rest = name[:place] + name[place + 1 :]
            yield f"{place}:{digest(rest)}", True
            if len(rest) >= LEAST_LETTERS:
                yield digest(rest), False


def same_films(movies: DataFrame) -> DataFrame:
    """movieId and film_id, the smallest id of the same film.

    Rows of a key are linked to the key's smallest id, so a title that very many ids
    share costs one link each.  Names that lack a letter only count if another row has
    the rest as its whole name.
    """

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (movie, key, whole)
                for movie, title in zip(*(c.to_pylist() for c in batch.columns))
                for key, whole in name_keys(*compared_name(title or ""))
            ]
            arrays = [pa.array(c, t) for c, t in zip(zip(*rows) if rows else ([], [], []), (pa.int64(), pa.string(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays(arrays, names=["movieId", "key", "whole"])

    ids = movies.where("movieId IS NOT NULL")
    held = written(ids.select("movieId", "title").distinct().mapInArrow(keys, "movieId long, key string, whole boolean"), "title-keys")
    least = written(held.where("whole").groupBy("key").agg(F.min("movieId").alias("least")), "first-titles")
    links = held.join(least, "key").select(F.col("movieId").alias("a"), F.col("least").alias("b"))
    films = connected_components(links).withColumnsRenamed({"node": "movieId", "component": "film_id"})
    films = ids.select("movieId").distinct().join(films, "movieId", "left")
    return films.select("movieId", F.coalesce("film_id", "movieId").alias("film_id"))


def most_frequent(rows: DataFrame, value: str, *keys: str) -> DataFrame:
    """The most frequent ``value`` per ``keys``, the smallest one on ties."""
    counts = rows.groupBy(*keys, value).count()
    return counts.groupBy(*keys).agg(F.min_by(value, F.struct(-F.col("count"), F.col(value))).alias(value))


def merged_catalogue(movies: DataFrame, path: str) -> DataFrame:
    """Write the clean catalogue, one row per film, to ``path``; return one row per movieId.

    A film keeps its most frequent title, unchanged, and the labels of all its rows,
    trimmed and without repeats, each in the spelling most frequent in ``movies``; its
    genres are NULL if it has none.
    """
    films = written(same_films(movies), "film-ids")
    rows = movies.join(films, "movieId")
    labels = rows.select("film_id", F.explode(split_labels("genres")).alias("label")).select("film_id", F.trim("label").alias("label"))
    labels = labels.withColumn("genre", F.lower("label")).where(~F.col("genre").isin("", NO_GENRES))
    spelled = labels.select("film_id", "genre").distinct().join(written(most_frequent(labels, "label", "genre"), "spellings"), "genre")
    genres = spelled.groupBy("film_id").agg(F.array_join(F.sort_array(F.collect_list("label")), "|").alias("genres"))
    clean = most_frequent(rows, "title", "film_id").join(genres, "film_id", "left")
    clean.select("film_id", "title", "genres").write.parquet(path)
    return films.join(movies.sparkSession.read.parquet(path), "film_id").select("movieId", "film_id", "title", "genres")
