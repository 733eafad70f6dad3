"""Near-duplicate vectors by range search on a graph built from overlapping shards.

Equal vectors are one node.  The nodes of a label go to the shard of their nearest
centre, and those close to the border of the next shard to that one too.  Linked nodes
may still have no shard in common, so the label is divided again by other centres until
a sample, compared with the whole label, meets nearly all of its links in some shard; a
label that more divisions do not help stays whole.  Every shard builds a pruned
neighbour graph, the lists a node got in different shards are united, and each shard
then searches the united graph for every node, from its medoid.  A shard that grew too
large, as around a very common vector, is divided into blocks, and every two blocks meet
in a task of their own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from reelscope.llm.vector_graph import VectorGraph, connected_roots, range_links
from reelscope.operators.components import connected_components
from reelscope.sources.tables import load_table
from reelscope.workspace import written

LEAST_COSINE = 0.93
SHARD_ROWS = 2000
SHARED_ROWS = 0.5
MOST_CENTRES = 20_000
MOST_DIVISIONS = 6
LEAST_SHARED = 0.97
SAMPLED = 200
STAND_INS = 10
CELL = ["label", "width", "shard", "low", "high"]


def unit_rows(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Equally long lists of numbers as unit vectors in double precision."""
    rows = np.array(column.to_pylist(), float)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def distinct_vectors(vectors: DataFrame) -> DataFrame:
    """One row per label and vector: the smallest id ``a`` and the number of copies."""
    finite = "forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
    usable = vectors.where("vec_id IS NOT NULL AND label IS NOT NULL").where(finite)
    usable = usable.where("exists(embedding, x -> x <> 0)")
    found = usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("a"), F.count("*").alias("copies"))
    return written(found.withColumn("width", F.size("embedding")), "distinct-vectors")


def label_kinds(nodes: DataFrame) -> DataFrame:
    """Labels with several shards: their vectors ``held`` and their ``shards``."""
    kinds = nodes.groupBy("label", "width").agg(F.count("*").alias("held"), F.ceil(F.count("*") / SHARD_ROWS).alias("shards"))
    share = F.col("shards") / F.sum("shards").over(Window.partitionBy())
    kinds = kinds.withColumn("shards", F.least("shards", F.ceil(share * MOST_CENTRES / 2)))
    return written(kinds.where("shards > 1"), "vector-kinds")


def random_vectors(nodes: DataFrame, kinds: DataFrame, wanted: str = "shards") -> dict[tuple, np.ndarray]:
    """``wanted`` random unit vectors of every label in ``kinds``, by (label, width).

    Vectors whose hash is below a threshold come to the driver, a few more than
    needed, so that no label is ever sorted.
    """
    mixed = F.pmod(F.xxhash64(F.lit(0), "a"), F.lit(1 << 30))
    rows = nodes.join(kinds.withColumn("wanted", F.expr(wanted)), ["label", "width"]).withColumn("mixed", mixed)
    rows = rows.where(F.col("mixed") * F.col("held") < (F.col("wanted") + 3 * F.sqrt("wanted")) * F.lit(1 << 30))
    table = rows.select("mixed", "a", "label", "width", "wanted", "embedding").toArrow()
    table = table.take(pa.compute.sort_indices(table.select(["mixed", "a"]), [("mixed", "ascending"), ("a", "ascending")]))
    found: dict[tuple, list] = {}
    for row, (label, width, most) in enumerate(zip(*(table[c].to_pylist() for c in ("label", "width", "wanted")))):
        own = found.setdefault((label, width), [])
        if len(own) < most:
            own.append(row)
    return {kind: unit_rows(table["embedding"].take(pa.array(own))) for kind, own in found.items()}


def border_width(least: float, width: int) -> float:
    """How close to the next shard a vector must be to go there too.

    A link of cosine ``least`` in a random direction seldom crosses a strip twice as wide.
    """
    return 1.25 * np.sqrt(max(2 - 2 * least, 0) / width)


def homes(divisions: list[np.ndarray], vectors: np.ndarray, least: float) -> np.ndarray:
    """The shards of every unit vector: vectors x divisions x 2.

    A vector in one shard of a division has it twice.
    """
    found, rows = [], np.arange(len(vectors))
    for number, centres in enumerate(divisions):
        near = vectors @ centres.T
        one, two = np.argsort(-near, axis=1)[:, :2].T
        strip = border_width(least, vectors.shape[1]) * np.linalg.norm(centres[one] - centres[two], axis=1)
        two = np.where(near[rows, one] - near[rows, two] <= strip, two, one)
        found.append(np.sort(np.stack([one, two], axis=1), axis=1) + 2 * MOST_CENTRES * number)
    return np.stack(found, axis=1)


def first_shared(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The first division in which rows of ``homes`` share a shard, or their number."""
    met = (one[..., :, None] == other[..., None, :]).any(axis=(-2, -1))
    return np.where(met.any(axis=-1), met.argmax(axis=-1), met.shape[-1])


def stand_in_shares(divisions: list[np.ndarray], sample: np.ndarray, least: float) -> np.ndarray:
    """Share of made-up links that meet within 1, 2, ... divisions.

    Sampled vectors are turned towards others until their cosine is ``least``.  This
    tells how hard links are to keep where the sample has few or none of its own.
    """
    rng = np.random.default_rng(0)
    one = np.repeat(sample, STAND_INS, axis=0)
    aside = sample[rng.integers(0, len(sample), len(one))] + 1e-3 * rng.standard_normal(one.shape)
    aside -= np.einsum("nd,nd->n", aside, one)[:, None] * one
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    turned = least * one + np.sqrt(max(1 - least**2, 0)) * aside
    first = first_shared(homes(divisions, one, least), homes(divisions, turned, least))
    return np.bincount(first, minlength=len(divisions) + 1).cumsum()[:-1] / len(one)


def link_shares(
    nodes: DataFrame, divisions: dict[tuple, list], samples: dict[tuple, np.ndarray], least: float
) -> dict[tuple, np.ndarray]:
    """Share of the samples' links that meet within 1, 2, ... divisions, by label.

    Every sampled vector is compared with all of its label.  The shares are means over
    sampled vectors, so a large group of near copies does not hide the others.
    """
    kinds = list(samples)

    def compare(batches):
        for batch in batches:
            rows: dict[tuple, list] = {}
            for row, kind in enumerate(zip(batch["label"].to_pylist(), batch["width"].to_pylist())):
                rows.setdefault(kind, []).append(row)
            found = []
            for number, kind in enumerate(kinds):
                if kind not in rows:
                    continue
                vectors, own = unit_rows(batch["embedding"].take(pa.array(rows[kind]))), homes(divisions[kind], samples[kind], least)
                near = vectors @ samples[kind].T
                linked = (near >= least) & (near < 1 - 1e-12)
                some = linked.any(axis=1)
                placed, linked = homes(divisions[kind], vectors[some], least), linked[some]
                for i in np.flatnonzero(linked.any(axis=0)):
                    counts = np.bincount(first_shared(placed[linked[:, i]], own[i]))
                    found += [(number, i, first, count) for first, count in enumerate(counts) if count]
            columns = np.array(found, np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["kind", "probe", "first", "links"])

    found = nodes.select("label", "width", "embedding").mapInArrow(compare, "kind long, probe long, first long, links long")
    counts = {kind: np.zeros((len(sample), len(divisions[kind]) + 1)) for kind, sample in samples.items()}
    for row in found.groupBy("kind", "probe", "first").agg(F.sum("links").alias("links")).collect():
        counts[kinds[row.kind]][row.probe, row.first] = row.links
    shares = {}
    for kind, links in counts.items():
        links = links[links.any(axis=1)]
        met = links.cumsum(axis=1)[:, :-1] / links.sum(axis=1, keepdims=True)
        shares[kind] = met.mean(axis=0) if len(links) else np.ones(len(divisions[kind]))
    return shares


def label_divisions(nodes: DataFrame, least: float) -> dict[tuple, list[np.ndarray]]:
    """The centres of as many divisions of every label as its links need.

    Labels that stay whole are left out.  The vectors that reach the driver are at most
    about ``MOST_CENTRES`` for each division and as many again for the samples.
    """
    # Vectors near borders are in two shards, so there are more shards of the same size.
    kinds = label_kinds(nodes).withColumn("shards", F.ceil(F.col("shards") * (1 + SHARED_ROWS)))
    sampled = f"least({SAMPLED}, {MOST_DIVISIONS} * shards)"
    held = random_vectors(nodes, kinds, f"{MOST_DIVISIONS} * shards + {sampled}")
    shards = {(row.label, row.width): row.shards for row in kinds.collect()}
    divisions, samples = {}, {}
    for kind, vectors in held.items():
        count = shards[kind]
        most = min(MOST_DIVISIONS, (len(vectors) - 1) // count)
        if most:
            divisions[kind] = [vectors[i * count : (i + 1) * count] for i in range(most)]
            samples[kind] = vectors[most * count :]
    for kind, shares in (link_shares(nodes, divisions, samples, least) if samples else {}).items():
        shares = np.minimum(shares, stand_in_shares(divisions[kind], samples[kind], least))
        enough = np.flatnonzero(shares >= LEAST_SHARED)
        divisions[kind] = divisions[kind][: enough[0] + 1] if len(enough) else []
    return {kind: found for kind, found in divisions.items() if found}


def sharded(nodes: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """``nodes`` in their cells, one or more for every shard they are in."""
    divisions = label_divisions(nodes, least)

    @F.arrow_udf(ArrayType(IntegerType()))
    def nearest(labels: pa.Array, embeddings: pa.Array) -> pa.Array:
        rows: dict[tuple, list] = {}
        for row, kind in enumerate(zip(labels.to_pylist(), pyarrow.compute.list_value_length(embeddings).to_pylist())):
            rows.setdefault(kind, []).append(row)
        found = [[0]] * len(labels)
        for kind, own in rows.items():
            if kind in divisions:
                vectors = unit_rows(embeddings.take(pa.array(own)))
                for row, shards in zip(own, homes(divisions[kind], vectors, least).reshape(len(own), -1).tolist()):
                    found[row] = sorted(set(shards))
        return pa.array(found, pa.list_(pa.int32()))

    placed = nodes.withColumn("shards", nearest("label", "embedding"))
    placed = written(placed.withColumn("shard", F.explode("shards")), "sharded-vectors")
    sizes = placed.groupBy("label", "width", "shard").agg(F.ceil(F.count("*") / (2 * SHARD_ROWS)).cast("int").alias("blocks"))
    placed = placed.join(sizes, ["label", "width", "shard"])
    placed = placed.withColumn("block", F.pmod(F.xxhash64("a"), F.col("blocks")).cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return placed.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("blocks", "other")


def shard_neighbours(cell: pa.Table) -> pa.Table:
    """The neighbour list every node of a cell gets there."""
    graph = VectorGraph(unit_rows(cell["embedding"])).build()
    ids = cell["a"].to_numpy()
    near = pa.array([ids[near].tolist() for near in graph.lists()], pa.list_(pa.int64()))
    return pa.table({"a": ids, "near": near})


def shard_links(least: float):
    """Search a cell's united graph; returns counts per node and connecting links."""

    def search(cell: pa.Table) -> pa.Table:
        ids, shard, low, high = cell["a"].to_numpy(), *(cell[c][0].as_py() for c in ("shard", "low", "high"))
        graph = VectorGraph(unit_rows(cell["embedding"]))
        order = np.argsort(ids)
        lists = []
        for near in cell["near"].to_pylist():
            at = np.minimum(np.searchsorted(ids, near, sorter=order), len(ids) - 1)
            lists.append(order[at][ids[order[at]] == near])
        graph.neighbours = np.full((graph.size + 1, max(map(len, lists), default=0) or 1), graph.size)
        for row, near in zip(graph.neighbours, lists):
            row[: len(near)] = near
        links = range_links(graph, least)

        # A pair that meets in several cells counts in the first of them alone.
        block = cell["block"].to_numpy()
        counted = links & (block[:, None] != block[None, :]) if low != high else links.copy()
        earlier: dict[int, list] = {}
        for row, held in enumerate(cell["shards"].to_pylist()):
            for other in held:
                if other < shard:
                    earlier.setdefault(other, []).append(row)
        for both in earlier.values():
            counted[np.ix_(both, both)] = False
        return pa.table({"a": ids, "b": ids[connected_roots(links)], "links": counted @ cell["copies"].to_numpy()})

    return search


def near_vectors(vectors: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of ``vectors``.

    Vectors of the same label are linked if their cosine is at least ``least``.
    Null, zero and non-finite vectors, and those without a label, link with
    nothing; vectors of different lengths do not link.  Rows that share an id are
    one component.  A row without an id has no component and is kept.  Other
    columns are ignored; an empty table gives no rows.
    """
    vectors = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
    nodes = distinct_vectors(vectors)
    cells = written(sharded(nodes, least), "vector-cells")
    near = cells.groupBy(*CELL).applyInArrow(shard_neighbours, "a long, near array<long>")
    near = near.groupBy("a").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))
    united = cells.join(written(near, "united-neighbours"), "a").groupBy(*CELL)
    found = written(united.applyInArrow(shard_links(least), "a long, b long, links long"), "vector-links")
    counts = found.groupBy("a").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("a", "b"))
    known = nodes.join(counts, "a").join(groups, F.col("a") == F.col("node"), "left")
    known = known.select("label", "embedding", (F.col("links") + F.col("copies") - 1).alias("links"), F.coalesce("component", "a").alias("group"))
    rows = vectors.join(written(known, "known-vectors"), ["label", "embedding"], "left")
    component = F.when(F.col("vec_id").isNotNull(), F.coalesce("group", "vec_id"))
    rows = rows.select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"))
    return rows.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return near_vectors(load_table(spark, folder, "embeddings"))
