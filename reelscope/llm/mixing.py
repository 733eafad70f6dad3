"""Mix sources to target weights by Pareto order sampling.

A source's target divided by its size is the number of copies expected of each
of its documents.  The whole part of that number is taken for certain.  For the
rest, every document draws a random number u and is ranked by the odds of u
divided by the odds of its inclusion probability; documents are taken in that
order until the next one would exceed the words still missing.  That one is left
out.  The last gap is filled with the first-ranked documents of falling size classes
while they fit; where these are too few, the cut is repeated among the later documents
that fit.  So a source lands close to its target even if a document was very long.

Everything a document needs to know is one row per source, so the texts are
never shuffled.  A source with a third of all rows is cut by a histogram of its
ranks; only the documents of one histogram bar are ever sorted together.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelscope.sources.tables import load_table
from reelscope.workspace import written

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
RANK_BARS = 4096
FILLERS = 16
RANK = "struct<ratio: double, doc_id: bigint>"


def word_count(text: str = "text") -> Column:
    """Words of a text, separated by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def draw(seed: int = 0) -> Column:
    """A random number between 0 and 1, the same for a document in every run."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id")), 12)
    return (bits + F.lit(0.5)) / F.lit(float(1 << 52))


def source_targets(
    sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES
) -> DataFrame:
    """One row per source: its words and the words the mix should take from it.

    The sources, by code point with null last, take the weights in turn and share
    the words of all sources.  No target exceeds ``max_copies`` times its source;
    what is above goes to the others by weight.  A level L exists with targets
    ``min(max_copies * size, L * weight)``; sources are put in the order in which
    a rising level fills them, and L is the largest level any of them allows.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    filled = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    earlier, later = filled.rowsBetween(Window.unboundedPreceding, -1), filled.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn("weight", weight.cast("double")).withColumn("most", F.lit(float(max_copies)) * F.col("source_size"))
    sources = sources.withColumn("full_at", F.col("most") / F.col("weight"))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))
    sources = sources.withColumn("level", left / F.sum("weight").over(later))
    target = F.least("most", F.max("level").over(everything) * F.col("weight"))
    return sources.select("source", "source_size", target.alias("target"))


def mixing_plan(
    sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES, seed: int = 0
) -> DataFrame:
    """One row per source that tells how often each of its documents is taken.

    ``sizes`` has doc_id, source and size.  ``certain`` copies go to every
    document.  One more goes to the ids in ``fit`` and to those documents that rank
    before the ``end`` of a step, and after the step before it, unless they are larger
    than the step's ``most``.
    """
    u = draw(seed)
    targets = source_targets(sizes, weights, max_copies)
    expected = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    certain = F.least(F.floor(expected + 1e-9), F.lit(max_copies)).cast("int")
    targets = targets.withColumn("certain", certain)
    targets = targets.withColumn("missing", F.greatest(F.col("target") - F.col("certain") * F.col("source_size"), F.lit(0.0)))
    chance = F.coalesce(F.try_divide("missing", "source_size"), F.lit(0.0))
    targets = written(targets.withColumn("odds", chance / (1 - chance)), "mix-targets")

    ranked = sizes.where("size > 0").withColumn("u", u)
    open_ = targets.where("missing > 0").select("source", "odds", F.col("missing").alias("gap"))
    open_ = open_.withColumns({"end": F.lit(None).cast(RANK), "most": F.lit(None).cast("double")})
    steps, fits = [], []
    while not steps or not open_.isEmpty():
        cut = written(next_cut(ranked, open_), "mix-cuts")
        # In the first step a source without an end has nothing to choose from.
        steps.append((cut if steps else cut.where("end IS NOT NULL")).withColumn("step", F.lit(len(steps))))
        open_ = cut.where("end IS NOT NULL").withColumn("most", F.col("gap"))
        filled = written(fillers(ranked, open_), "mix-fillers")
        fits.append(filled.where("NOT short").select("source", "fit"))
        short = filled.where("short").select("source").alias("f")
        open_ = open_.alias("o").join(short, F.expr("o.source <=> f.source"), "left_semi")
    cuts = reduce(DataFrame.union, steps).groupBy("source").agg(F.sort_array(F.collect_list(F.struct("step", "end", "most"))).alias("steps"))
    plan = targets.alias("t").join(cuts.alias("c"), F.expr("t.source <=> c.source"), "left")
    plan = plan.join(reduce(DataFrame.union, fits).alias("f"), F.expr("t.source <=> f.source"), "left")
    return written(plan.select("t.source", "source_size", "target", "certain", "odds", "steps", "fit"), "mix-plan")


def rank_of(u: Column, odds: str, doc_id: str) -> Column:
    return F.struct((u / (1 - u) / F.col(odds)).alias("ratio"), F.col(doc_id).alias("doc_id"))


def fitting(ranked: DataFrame, cuts: DataFrame) -> DataFrame:
    """The documents after the ``end`` of their source's cut, if not above its ``most``."""
    rows = ranked.alias("r").join(cuts.alias("c"), F.expr("r.source <=> c.source AND (most IS NULL OR size <= most)"))
    rows = rows.select("c.source", "size", "u", "gap", "end", rank_of(F.col("u"), "odds", "doc_id").alias("rank"))
    return rows.where("end IS NULL OR rank > end").drop("end")


def next_cut(ranked: DataFrame, cuts: DataFrame) -> DataFrame:
    """``cuts`` moved on to the first fitting document that exceeds the gap.

    ``gap`` is what is missing then; ``end`` is null if all fitting documents are taken.
    """
    # Ranks spread over all bars whatever the odds: the bar is the share of u.
    rows = fitting(ranked, cuts).withColumn("bar", F.floor(F.col("u") * RANK_BARS))
    bars = rows.groupBy("source", "bar").agg(F.sum("size").alias("held"), F.first("gap").alias("gap"))
    bars = bars.withColumn("upto", F.sum("held").over(Window.partitionBy("source").orderBy("bar")))
    crossed = bars.where("upto > gap").groupBy("source").agg(F.min("bar").alias("bar"), F.min_by(F.col("upto") - F.col("held"), "bar").alias("before"))
    edge = rows.alias("r").join(crossed.alias("x"), F.expr("r.source <=> x.source AND r.bar = x.bar"))
    edge = edge.select("x.source", "rank", "size", "before", "gap")
    edge = edge.withColumn("upto", F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("rank")))
    inside = F.col("upto") <= F.col("gap")
    last = edge.groupBy("source").agg(
        F.min(F.when(~inside, F.col("rank"))).alias("end"),
        (F.first("gap") - F.coalesce(F.max(F.when(inside, F.col("upto"))), F.first("before"))).alias("gap"),
    )
    moved = cuts.alias("c").join(last.alias("l"), F.expr("c.source <=> l.source"), "left")
    return moved.select("c.source", "odds", "l.gap", "l.end", "most")


def fillers(ranked: DataFrame, cuts: DataFrame) -> DataFrame:
    """The ids that ``fit`` into each gap, from ``FILLERS`` documents of each size class.

    A source is ``short`` if documents beyond those may still fit.
    """
    rest = fitting(ranked, cuts).withColumn("class", F.floor(F.log2("size")))
    in_class = Window.partitionBy("source", "class").orderBy("rank")
    fits = rest.withColumn("place", F.row_number().over(in_class)).where(F.col("place") <= FILLERS).groupBy("source").agg(
        F.sort_array(F.collect_list(F.struct("class", -F.col("place"), "size", "rank.doc_id")), asc=False).alias("best"),
        F.first("gap").alias("gap"),
    )
    fits = fits.withColumn("held", F.expr("""
        aggregate(best, struct(CAST(gap AS DOUBLE) AS gap, CAST(array() AS ARRAY<BIGINT>) AS ids),
            (held, x) -> IF(x.size <= held.gap,
                struct(held.gap - x.size AS gap, array_append(held.ids, x.doc_id) AS ids), held))"""))
    classes = rest.groupBy("source", "class").agg(F.count("*").alias("count"), F.min("size").alias("least"))
    more = classes.where(F.col("count") > FILLERS).groupBy("source").agg(F.min("least").alias("least"))
    both = fits.alias("f").join(more.alias("m"), F.expr("f.source <=> m.source"), "left")
    return both.select("f.source", F.col("held.ids").alias("fit"), F.coalesce(F.col("least") <= F.col("held.gap"), F.lit(False)).alias("short"))


def with_copies(docs: DataFrame, plan: DataFrame, seed: int = 0, size: Column | None = None) -> DataFrame:
    """``docs`` as the column ``doc``, with source_size, target and copies of the plan.

    ``size`` is the size of a document, by default the column of that name; it is
    computed only where the plan depends on it.  The plan has one row per source and is
    joined by Spark's measured size.
    """
    rows = docs.alias("d").join(plan.alias("p"), F.expr("d.source <=> p.source"))
    rank = rank_of(draw(seed), "p.odds", "d.doc_id")
    later = F.filter("p.steps", lambda s: (s["step"] > 0) & (s["end"].isNull() | (rank < s["end"])))
    most = F.get(later, F.lit(0))["most"]
    # Without steps every document fits below the target, or nothing is missing.
    chosen = F.when(F.col("p.steps").isNull(), F.lit(False)).when(rank < F.col("p.steps")[0]["end"], F.lit(True))
    chosen = chosen.when(F.array_contains("p.fit", F.col("d.doc_id")), F.lit(True)).when(most.isNull(), F.lit(False))
    chosen = chosen.otherwise((F.col("d.size") if size is None else size) <= most)
    rows = rows.withColumn("chosen", chosen.cast("int"))
    doc = F.struct(*(F.col(f"d.`{c}`") for c in docs.columns)).alias("doc")
    return rows.select(doc, "p.source_size", "p.target", (F.col("p.certain") + F.col("chosen")).alias("copies"))


def mix_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, seed: int = 0) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each as often as the mix takes it."""
    plan = mixing_plan(document_sizes(docs), weights, seed=seed)
    taken = with_copies(docs, plan, seed, word_count("d.text")).where("copies > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")


def document_sizes(docs: DataFrame) -> DataFrame:
    """doc_id, source and size in words of every document, written once."""
    return written(docs.select("doc_id", "source", word_count().alias("size")), "mix-sizes")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix takes, beside its source's target."""
    sizes = document_sizes(load_table(spark, folder, "documents"))
    mixed = with_copies(sizes, mixing_plan(sizes))
    taken = (F.col("copies") * F.col("doc.size")).alias("taken")
    return mixed.select("doc.doc_id", "doc.source", "doc.size", "source_size", "target", "copies", taken)
