"""Score text quality with a sparse ensemble of readable rules.

Statistics of every text feed a small random forest.  Each path from a root to a
node becomes a rule such as "few distinct words and many symbols".  A logistic
model with an L1 penalty keeps the rules that matter, and the result is compiled
into one Spark column expression.
"""

from __future__ import annotations

import re
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelscope.llm.languages import held_out, with_fields
from reelscope.sources.tables import load_table
from reelscope.workspace import written

STATISTICS = (
    "log_length", "upper_share", "digit_share", "symbol_share", "bar_share", "mark_share", "line_share",
    "word_length", "distinct_words", "distinct_lines", "repeated_next", "end_share",
)
THRESHOLD = 0.3
TREES, DEPTH, PENALTY = 20, 3, 0.001
_NODE = re.compile(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)")

_CLASSES = np.zeros(256, np.int64)
for _class, _characters in enumerate(
    ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "#$%&*@^~<>{}[]\\=+_", "|", "!?", "\n", ".,;:"), start=1
):
    _CLASSES[list(_characters.encode())] = _class

Rule = tuple[tuple[int, str, float], ...]


def text_statistics(text: str | None) -> tuple[float, ...]:
    """The ``STATISTICS`` of a whole text; all 0 for a null or empty one."""
    if not text:
        return (0.0,) * len(STATISTICS)
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    upper, digit, symbol, bar, mark, line, end = np.bincount(_CLASSES[raw], minlength=8)[1:] / len(raw)
    words, lines = text.split(), text.split("\n")
    count = max(len(words), 1)
    repeated = sum(map(str.__eq__, words, words[1:])) / count
    return (
        float(np.log1p(len(text))), upper, digit, symbol, bar, mark, line, len(text) / count,
        len(set(words)) / count, len(set(lines)) / len(lines), repeated, end,
    )


def with_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with one column per statistic; columns of those names are replaced."""

    schema = reduce(lambda schema, name: schema.add(name, "double"), STATISTICS, StructType())

    @F.arrow_udf(schema)
    def statistics(texts: pa.Array) -> pa.Array:
        found = np.array([text_statistics(t.as_py()) for t in texts]).reshape(-1, len(STATISTICS))
        return pa.StructArray.from_arrays([pa.array(c) for c in found.T.copy()], names=list(STATISTICS))

    return with_fields(docs, statistics("text"), *STATISTICS)


def tree_rules(tree: str) -> list[Rule]:
    """Every path of a printed decision tree as (feature, comparison, threshold)s."""
    rules, path = [], []
    for indent, feature, comparison, threshold in _NODE.findall(tree):
        path = [step for step in path if step[0] < len(indent)]
        path.append((len(indent), (int(feature), comparison, float(threshold))))
        rules.append(tuple(sorted(condition for _, condition in path)))
    return rules


def rule_column(rule: Rule) -> Column:
    """1.0 where every condition of the rule holds, else 0.0."""
    held = F.lit(True)
    for feature, comparison, threshold in rule:
        value = F.col(STATISTICS[feature])
        held &= value <= threshold if comparison == "<=" else value > threshold
    return held.cast("double")


def learn_rules(labelled: DataFrame) -> tuple[float, dict[Rule, float]]:
    """Intercept and rule weights from rows with statistics and a 0/1 ``label``.

    All labelled rows are used, by distributed training.  Without both classes
    there is no rule, and the intercept alone gives the share of label 1 (with one
    row of either class added).
    """
    ones, rows = labelled.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count("*")).first()
    if not 0 < ones < rows:
        return float(np.log((ones + 1) / (rows - ones + 1))), {}
    data = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(labelled)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, subsamplingRate=0.5, seed=7).fit(data)
    rules = sorted({rule for tree in forest.trees for rule in tree_rules(tree.toDebugString)})
    if not rules:
        return float(np.log(ones / (rows - ones))), {}
    held = labelled.select("label", array_to_vector(F.array(*map(rule_column, rules))).alias("features"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, maxIter=60).fit(held)
    weights = dict(zip(rules, lasso.coefficients.toArray().tolist()))
    return float(lasso.intercept), {rule: w for rule, w in weights.items() if w}


def quality_score(intercept: float, weights: dict[Rule, float]) -> Column:
    """The probability of label 1 as an expression over the statistics."""
    total = F.lit(intercept)
    for rule, weight in weights.items():
        total += rule_column(rule) * weight
    return 1 / (1 + F.exp(-total))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learned from four of five folds.

    Null and empty texts are scored by their statistics, which are all 0.
    """
    docs = load_table(spark, folder, "documents").select("doc_id", "text")
    found = written(with_statistics(docs).drop("text"), "text-statistics")
    labels = load_table(spark, folder, "labels").select("doc_id", F.col("quality").cast("double").alias("label"))
    labels = labels.where("label IS NOT NULL").where(~held_out())
    score = quality_score(*learn_rules(written(found.join(labels, "doc_id"), "labelled-statistics")))
    scored = found.select("doc_id", held_out().alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
