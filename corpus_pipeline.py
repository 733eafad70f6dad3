"""From raw documents to packed training sequences, one stage after the other.

``STAGES`` names the stages in order.  Each takes the session, the documents its
predecessor kept and the folder of the tables, and returns documents with the
same columns; the last returns the packed pieces.  ``run`` writes every stage's
result to the shared checkpoint folder, so a failure repeats one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.llm.languages import UNKNOWN, add_languages, learn_profiles
from reelscope.llm.mixing import mix_documents
from reelscope.llm.near_duplicates import near_duplicates
from reelscope.llm.packing import pack_documents
from reelscope.llm.secrets import redact_secrets
from reelscope.llm.tokens import tokenizer_path
from reelscope.operators.ordering import tag_order
from reelscope.sources.tables import load_table
from reelscope.workspace import written

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
LEAST_LANGUAGE_SCORE = 0.2
BATCH_ROWS = 1000


def in_small_batches(stage: Callable) -> Callable:
    """Let a stage hand whole texts to Python ``BATCH_ROWS`` at a time.

    Spark's usual 10,000 rows take some 100 MB more in each Python worker, which keeps
    them for the next stage.  The setting stays with the session, as stages are lazy.
    """

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, tables: str, **options) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
        return stage(spark, docs, tables, **options)

    return run_stage


@in_small_batches
def identify_languages(
    spark: SparkSession, docs: DataFrame, tables: str, least_score: float = LEAST_LANGUAGE_SCORE
) -> DataFrame:
    """Keep documents in a known language and set ``lang`` to it.

    Texts that score below ``least_score`` are too far from every language's profile.
    """
    found = add_languages(docs.select(*COLUMNS), learn_profiles(docs))
    found = found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least_score))
    return found.withColumn("lang", F.col("lang_pred")).select(*COLUMNS)


@in_small_batches
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the first document of each near-duplicate group, also where ids repeat.

    Documents are told apart by their place in a written copy, not by their id.
    """
    rows = written(tag_order(docs.select(*COLUMNS), "place"), "placed-documents")
    groups = near_duplicates(rows.select(F.col("place").alias("doc_id"), "text"))
    dropped = groups.where("NOT kept").select(F.col("doc_id").alias("place"))
    return rows.join(dropped, "place", "left_anti").select(*COLUMNS)


@in_small_batches
def remove_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    clean = redact_secrets(docs.select(*COLUMNS))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


@in_small_batches
def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights."""
    return mix_documents(docs.select(*COLUMNS))


@in_small_batches
def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Encode the documents and pack them into sequences."""
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("language identification", identify_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("secret removal", remove_secrets),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = load_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
