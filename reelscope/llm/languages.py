"""Language identification by rank-order profiles of character n-grams.

A profile lists the most frequent n-grams (one to three letters, with word
boundaries) of a language in order.  A document's own list is compared with each
profile: every n-gram costs the distance between its two places, or the most a
place can cost if the profile lacks it.  The nearest profile wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelscope.sources.tables import load_table
from reelscope.workspace import written

PROFILE_SIZE = 400
SAMPLE_PER_LANGUAGE = 3000
UNKNOWN = "und"
FOLDS = 5
TEXTS_AT_ONCE = 100
# n-grams pack three letter codes of 16 bits; 0 marks a word boundary.
_BITS = 16
_LETTERS: np.ndarray | None = None


def letter_codes() -> np.ndarray:
    """Per code point of the first plane: its lower-case letter, or 0."""
    global _LETTERS
    if _LETTERS is None:
        codes = np.zeros(1 << _BITS, np.uint16)
        for i in range(1 << _BITS):
            if chr(i).isalpha():
                low = chr(i).lower()
                codes[i] = ord(low) if len(low) == 1 and ord(low) < 1 << _BITS else i
        _LETTERS = codes
    return _LETTERS


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of a whole text and their counts; none without letters.

    Letters beyond the first Unicode plane count as one and the same letter.
    """
    points = np.frombuffer((text or "").encode("utf-32-le", "replace"), "<u4")
    far = points >= 1 << _BITS
    codes = letter_codes()[np.where(far, 0, points)].astype(np.uint64)
    if far.any():
        codes[far] = [0xFFFF if chr(c).isalpha() else 0 for c in points[far]]
    edge = np.concatenate([[0], codes, [0]]).astype(np.uint64)
    edge = edge[np.concatenate([[True], (edge[1:] != 0) | (edge[:-1] != 0)])]
    if len(edge) < 3:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    one, shift = edge[1:-1], np.uint64(_BITS)
    two = edge[:-1] << shift | edge[1:]
    three = edge[:-2] << shift + shift | edge[1:-1] << shift | edge[2:]
    grams = np.concatenate([one[one > 0], two, three[one > 0]])
    grams.sort()
    starts = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
    return grams[starts], np.diff(np.append(starts, len(grams)))


def top_ngrams(grams: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The most frequent n-grams in order, the smaller code first on ties."""
    return grams[np.lexsort((grams, -counts))[:size]]


def held_out(doc_id: str = "doc_id", folds: int = FOLDS) -> Column:
    """Whether a document belongs to the fold that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == 0, F.lit(False))


def learn_profiles(
    docs: DataFrame, size: int = PROFILE_SIZE, sample: int = SAMPLE_PER_LANGUAGE
) -> dict[str, np.ndarray]:
    """The profile of every language in ``lang``, from its documents' whole texts.

    About ``sample`` documents per language are read, or all if there are fewer, the
    same ones in every run.  Rows without text, id or language are left out.
    """
    known = docs.where("lang IS NOT NULL AND text IS NOT NULL AND doc_id IS NOT NULL")
    known = known.select("doc_id", "lang", "text")
    # A threshold on the hash of the ids chooses them, so no language is ever sorted.
    held = known.groupBy("lang").agg(F.count("*").alias("held"))
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30) * F.col("held") < sample

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in (batch.slice(i, TEXTS_AT_ONCE) for batch in batches for i in range(0, len(batch), TEXTS_AT_ONCE)):
            found = [ngram_counts(t.as_py()) for t in some.column(1)]
            lengths = [len(g) for g, _ in found]
            if sum(lengths):
                yield pa.RecordBatch.from_arrays(
                    [some.column(0).take(pa.array(np.repeat(np.arange(len(found)), lengths))),
                     pa.array(np.concatenate([g for g, _ in found]).view(np.int64)),
                     pa.array(np.concatenate([c for _, c in found]))],
                    names=["lang", "gram", "held"],
                )

    texts = known.join(written(held, "language-sizes"), "lang").where(chosen)
    grams = texts.select("lang", "text").mapInArrow(count, "lang string, gram long, held long")
    grams = grams.groupBy("lang", "gram").agg(F.sum("held").alias("held"))
    best = Window.partitionBy("lang").orderBy(F.desc("held"), "gram")
    top = grams.withColumn("place", F.row_number().over(best)).where(F.col("place") <= size)
    profiles: dict[str, list] = {}
    for row in top.orderBy("lang", "place").collect():  # size rows per language
        profiles.setdefault(row.lang, []).append(row.gram)
    return {lang: np.array(grams, np.int64).view(np.uint64) for lang, grams in profiles.items()}


def with_fields(docs: DataFrame, struct: Column, *names: str) -> DataFrame:
    """``docs`` with the fields of ``struct``; columns of the same ``names`` are replaced."""
    kept = [c for c in docs.columns if c not in names]
    found = "_".join(["found", *docs.columns])
    return docs.withColumn(found, struct).select(*(F.col(f"`{c}`") for c in kept), *(F.col(f"`{found}`")[n].alias(n) for n in names))


def add_languages(docs: DataFrame, profiles: dict[str, np.ndarray], size: int = PROFILE_SIZE) -> DataFrame:
    """``docs`` with lang_pred and score, from the whole text alone.

    ``score`` is 1 minus the mean distance per n-gram, as a share of the largest:
    1 for a text ordered like the profile, 0 for one that shares nothing with it.
    Texts that are null or have no letter get "und" and 0, as all do if there are
    no profiles.  Equal distances go to the first language by name.  Columns of
    ``docs`` named lang_pred or score are replaced.
    """
    names = sorted(profiles)
    grams = np.unique(np.concatenate([profiles[n] for n in names])) if names else np.empty(0, np.uint64)
    places = np.full((len(names), len(grams) + 1), -1)
    for row, name in zip(places, names):
        row[np.searchsorted(grams, profiles[name])] = np.arange(len(profiles[name]))

    def nearest(text: str | None) -> tuple[str, float]:
        own = top_ngrams(*ngram_counts(text), size)
        if not len(own) or not names:
            return UNKNOWN, 0.0
        at = np.minimum(np.searchsorted(grams, own), len(grams) - 1)
        at[grams[at] != own] = len(grams)
        there = places[:, at]
        cost = np.where(there < 0, size, np.abs(there - np.arange(len(own)))).mean(axis=1)
        best = int(cost.argmin())
        return names[best], float(1 - min(cost[best] / size, 1))

    @F.arrow_udf(StructType().add("lang_pred", "string").add("score", "double"))
    def language(texts: pa.Array) -> pa.Array:
        found = [nearest(t.as_py()) for t in texts]
        columns = [pa.array([lang for lang, _ in found], pa.string()), pa.array([score for _, score in found], pa.float64())]
        return pa.StructArray.from_arrays(columns, names=["lang_pred", "score"])

    # A deterministic function would run again for every filter on its result, in a second
    # Python worker with its own memory.
    return with_fields(docs, language.asNondeterministic()("text"), "lang_pred", "score")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from four of five folds."""
    docs = load_table(spark, folder, "documents")
    profiles = learn_profiles(docs.where(~held_out()))
    found = add_languages(docs.select("doc_id", "text"), profiles)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
