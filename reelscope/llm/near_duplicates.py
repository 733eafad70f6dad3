"""Near-duplicate documents by bottom-k sketches of one hash function.

A document's sketch is the ``SKETCH`` smallest hashes of its word shingles.  The
smallest hashes of two documents' union fall into both with the probability of
their Jaccard similarity J, so documents with J >= 0.8 share at least ``OVERLAP``
sketch values but for one pair in 30 million.  Two sketches with that many
common values also share one of their ``SKETCH - OVERLAP + 1`` rarest, so only
those enter the inverted lists, and common passages hardly ever do.

Equal shingle sets are one class from the start.  Then every inverted list is
compared with one of its members, and only documents that are still in different
components are compared with each other: pair by pair in short lists, block by
block as matrix products in long ones, which return one link per document and not
one per pair.  Every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.llm.shingles import shared, shingle_set
from reelscope.llm.vector_graph import connected_roots
from reelscope.operators.components import connected_components
from reelscope.sources.tables import load_table
from reelscope.workspace import written

SKETCH = 32
OVERLAP = 12
WORDS = 5
PERCENT = 80
LONG_LIST = 64
BLOCK_ROWS = 1000
BLOCK_SHINGLES = 500_000
HELD_SHINGLES = 4_000_000
SKETCH_SCHEMA = "doc_id long, n_shingles long, content binary, sketch array<long>"


def sketches(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """Per row: size and digest of its shingle set, and its smallest hashes."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, lows = [], [], []
            for text in batch.column(1):
                found = shingle_set(text.as_py(), words)
                sizes.append(len(found))
                digests.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
                lows.append(found[:SKETCH].view(np.int64).copy())
            bounds = np.cumsum([0] + [len(x) for x in lows])
            values = pa.array(np.concatenate(lows) if lows else np.empty(0, np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)],
                names=["doc_id", "n_shingles", "content", "sketch"],
            )

    return docs.select("doc_id", "text").mapInArrow(sketch, SKETCH_SCHEMA)


def inverted_lists(classes: DataFrame) -> DataFrame:
    """(value, a): the rare sketch values of every class that another class has too."""
    values = classes.select("a", F.explode("sketch").alias("value"))
    common = values.groupBy("value").agg(F.count("*").alias("held")).where("held > 1")
    ranked = values.join(common, "value").groupBy("a").agg(
        F.sort_array(F.collect_list(F.struct("held", "value"))).alias("shared")
    )
    # The values no other class has are the rarest, so they use up places first.
    size = F.size("sketch")
    needed = F.least(F.lit(OVERLAP), F.ceil(size * PERCENT / 100).cast("int"))
    places = size - needed + 1 - (size - F.size("shared"))
    ranked = ranked.join(classes.select("a", "sketch"), "a").where(places > 0)
    rare = F.explode(F.slice("shared", F.lit(1), places)).alias("rare")
    lists = written(ranked.select("a", rare).select("a", "rare.value"), "inverted-lists")
    return lists.join(lists.groupBy("value").agg(F.count("*").alias("held")).where("held > 1").select("value"), "value")


def close_enough(a: str, b: str) -> Column:
    """Whether sizes and sketches of two classes leave a similarity of 0.8 possible."""
    sizes = F.least(f"{a}.n", f"{b}.n") * 100 >= F.greatest(f"{a}.n", f"{b}.n") * PERCENT
    smaller = F.least(F.size(f"{a}.sketch"), F.size(f"{b}.sketch"))
    needed = F.least(F.lit(OVERLAP), F.ceil(smaller * PERCENT / 100))
    return sizes & (F.size(F.array_intersect(f"{a}.sketch", f"{b}.sketch")) >= needed)


def confirmed(pairs: DataFrame, texts: DataFrame, words: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets have a similarity of 0.8 or more."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, held = {}, 0
        for batch in batches:
            a, b, text_a, text_b = batch.columns
            keep = []
            for ends in zip(zip(a.to_pylist(), text_a), zip(b.to_pylist(), text_b)):
                for key, text in ends:
                    if key not in sets:
                        sets[key] = shingle_set(text.as_py(), words)
                        held += len(sets[key])
                keep.append(similar(sets[ends[0][0]], sets[ends[1][0]]))
                if held > HELD_SHINGLES:
                    sets, held = {}, 0
            yield pa.RecordBatch.from_arrays([a, b], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    one = texts.select(F.col("a"), F.col("text").alias("text_a"))
    two = texts.select(F.col("a").alias("b"), F.col("text").alias("text_b"))
    both = pairs.join(two, "b").join(one, "a").select("a", "b", "text_a", "text_b")
    return written(both.mapInArrow(compare, "a long, b long"), "confirmed-links")


def similar(one: np.ndarray, two: np.ndarray) -> bool:
    common = shared(one, two)
    return 100 * common >= PERCENT * (len(one) + len(two) - common)


def common_counts(sets: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """Intersection sizes of all pairs of sets, by products of 0/1 matrices."""
    values, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(values)
    values, owners = values[order], owners[order]
    codes = np.cumsum(np.concatenate([[0], values[1:] != values[:-1]]))
    met = np.bincount(codes)[codes] > 1
    owners, codes = owners[met], np.unique(codes[met], return_inverse=True)[1]
    counts = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(codes.max()) + 1 if len(codes) else 0, columns):
        a, b = np.searchsorted(codes, [first, first + columns])
        part = np.zeros((len(sets), columns), np.float32)
        part[owners[a:b], codes[a:b] - first] = 1
        counts += part @ part.T
    return counts


def block_links(members: DataFrame, texts: DataFrame, words: int) -> DataFrame:
    """Links within long inverted lists, compared in pairs of bounded blocks.

    ``members`` has value, a and n (shingles).  Every two blocks of a list meet in
    a group of their own; each group returns links that connect what its similar
    pairs connect, at most one per document.
    """
    sizes = members.groupBy("value").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_ROWS, F.sum("n") / BLOCK_SHINGLES)).cast("int").alias("blocks")
    )
    block = F.pmod(F.xxhash64("a"), F.col("blocks")).cast("int")
    cells = members.join(sizes, "value").withColumn("block", block)
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    cells = cells.select("value", "a", "block", other)
    cells = cells.select("value", "a", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))

    def link(table: pa.Table) -> pa.Table:
        ids = table["a"].to_numpy()
        sets = [shingle_set(t.as_py(), words) for t in table["text"]]
        counts, sizes = common_counts(sets), np.array([len(s) for s in sets])
        close = np.empty(counts.shape, bool)
        for row, held in enumerate(counts):
            close[row] = (100 + PERCENT) * held.astype(float) >= PERCENT * (sizes[row] + sizes)
        del counts, sets
        return pa.table({"a": ids, "b": ids[connected_roots(close)]})

    cells = cells.join(texts, "a").groupBy("value", "low", "high")
    return written(cells.applyInArrow(link, "a long, b long"), "block-links")


def near_duplicates(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of ``docs``.

    Documents with a Jaccard similarity of 0.8 or more over their shingles of
    ``words`` words are linked; ``component_id`` is the smallest document reachable
    and ``kept`` marks it.  Null and blank texts link with nothing.  Rows that
    share an id are one document.  A row without an id has no component and is
    kept.  Other columns are ignored; an empty table gives no rows.
    """
    rows = written(sketches(docs, words), "sketches")
    known = rows.where("content IS NOT NULL AND doc_id IS NOT NULL")
    classes = known.groupBy("content").agg(
        F.min("doc_id").alias("a"), F.first("n_shingles").alias("n"), F.first("sketch").alias("sketch")
    )
    classes = written(classes, "text-classes")
    lists = written(inverted_lists(classes), "shared-values")
    texts = docs.select(F.col("doc_id").alias("a"), "text").join(lists.select("a").distinct(), "a", "left_semi")
    texts = written(texts, "candidate-texts")

    # One member of each list, another one in every list of a group, meets all others.
    heads = lists.groupBy("value").agg(F.min_by("a", F.xxhash64("value", "a")).alias("head"))
    stars = lists.join(heads, "value").select(F.least("a", "head").alias("a"), F.greatest("a", "head").alias("b"))
    stars = stars.where("a <> b").distinct()
    one, two = classes.drop("content").alias("x"), classes.drop("content").alias("y")
    stars = stars.alias("p").join(two, F.expr("p.b = y.a")).join(one, F.expr("p.a = x.a"))
    stars = stars.where(close_enough("x", "y")).select("p.a", "p.b").distinct()
    links = confirmed(stars, texts, words)
    groups = written(connected_components(links), "first-groups")

    # Members of a list in different components have not met yet.
    members = lists.join(groups, lists.a == groups.node, "left")
    members = members.select("value", "a", F.coalesce("component", "a").alias("group"))
    apart = members.groupBy("value").agg(F.count("*").alias("held"), (F.min("group") < F.max("group")).alias("open"))
    members = members.join(apart.where("open"), "value").join(classes.drop("content"), "a")
    members = written(members, "open-lists")
    short = members.where(F.col("held") <= LONG_LIST)
    apart = F.expr("x.value = y.value AND x.a < y.a AND x.group <> y.group") & close_enough("x", "y")
    pairs = short.alias("x").join(short.alias("y"), apart).select("x.a", F.col("y.a").alias("b")).distinct()
    links = links.union(confirmed(pairs, texts, words))
    links = links.union(block_links(members.where(F.col("held") > LONG_LIST), texts, words))

    groups = connected_components(links)
    members = classes.select("content", "a").join(groups, F.col("a") == F.col("node"), "left")
    members = members.select("content", F.coalesce("component", "a").alias("group"))
    found = rows.join(members, "content", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("group", "doc_id"))
    found = found.select("doc_id", "n_shingles", component.alias("component_id"))
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents over shingles of four words."""
    return near_duplicates(load_table(spark, folder, "documents"), words=4)
