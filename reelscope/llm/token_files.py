"""Token ids in ORC files that are cheap to look up and to read in parallel.

Documents are range-partitioned and sorted by id, so every file, stripe and
row group covers a narrow id range: the footers' minima and maxima and the
Bloom filters on ``doc_id`` let a lookup skip almost everything, and separate
tasks can read separate stripes.  Ids are plain integers, which ORC stores
run-length encoded.  Every row also holds its position in its file, so the
position in the whole corpus follows from one sum per file.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelscope.llm.tokens import ID_BYTES, slices, text_encoder, tokenizer_path
from reelscope.sources.tables import load_table
from reelscope.workspace import run_folder, written

END_ID = 2
ORC_OPTIONS = {
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.stripe.size": str(32 << 20),
    "orc.compress": "LZ4",
}
FILE_SCHEMA = "doc_id long, part int, position long, tokens array<int>"


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Write the ids of every text of ``docs`` (doc_id, text) to ORC files at ``path``.

    Each document ends with ``end_id``; null and empty texts hold only that id.
    Null document ids come first; repeated ids are kept as separate rows next to
    each other.  Other columns are ignored.  An empty table gives an empty folder
    of files.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, position = text_encoder(tokenizer), TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1).to_pylist()
            for some in slices(texts):
                raw = [r + end for r in encoder.encode(texts[some])]
                bounds = np.cumsum([0] + [len(r) // ID_BYTES for r in raw])
                tokens = pa.ListArray.from_arrays(
                    pa.array(bounds, pa.int32()),
                    pa.array(np.frombuffer(b"".join(raw), "<i4"), pa.int32()),
                )
                n = len(raw)
                yield pa.RecordBatch.from_arrays(
                    [ids[some], pa.array(np.full(n, part, "i4")), pa.array(position + bounds[:-1]), tokens],
                    names=["doc_id", "part", "position", "tokens"],
                )
                position += int(bounds[-1])
        encoder.forget()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id", "text")
    encoded = ordered.sortWithinPartitions("doc_id", "text").mapInArrow(encode, FILE_SCHEMA)
    encoded.write.options(**ORC_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The written rows; filters on ``doc_id`` skip files, stripes and row groups."""
    return spark.read.schema(FILE_SCHEMA).orc(path)


def token_index(files: DataFrame) -> DataFrame:
    """Per document, from its stored ids: start in the corpus, length, checksum.

    ``start`` counts the ids of all documents before it, ``ids_crc32`` is the
    unsigned CRC-32 of its ids as little-endian unsigned 32-bit integers.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = batch.column("tokens")
            raw = np.asarray(tokens.values).astype("<u4", copy=False)
            bounds = np.asarray(tokens.offsets)
            sums = [zlib.crc32(raw[a:b].tobytes()) for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(np.diff(bounds).astype("i8")), pa.array(sums, pa.int64())],
                names=["doc_id", "part", "position", "n_tokens", "ids_crc32"],
            )

    schema = "doc_id long, part int, position long, n_tokens long, ids_crc32 long"
    rows = written(files.mapInArrow(describe, schema), "token-index")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("held"))
    parts = parts.select("part", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("offset"))
    start = (F.col("offset") + F.col("position")).alias("start")
    return rows.join(parts, "part").select("doc_id", start, "n_tokens", "ids_crc32")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ids of all documents to ORC files and index what the files hold."""
    path = run_folder(spark, "tokens")
    write_token_files(load_table(spark, folder, "documents"), path, tokenizer_path())
    return token_index(read_token_files(spark, path))
