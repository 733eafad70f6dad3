"""Pack documents into fixed-length sequences along a space-filling curve.

Each document's ids are hashed into a small vector of counts, projected to a few
dimensions and placed on a Hilbert curve.  Range partitions of the curve hold
neighbouring, similar documents; each is laid out as one stream of ids and cut
every ``length`` ids, so sequences hold related text and no padding.  What is
left at a partition's end is cut into sequences whose lengths are powers of two.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from reelscope.llm.tokens import ID_BYTES, slices, text_encoder, tokenizer_path
from reelscope.sources.tables import load_table
from reelscope.workspace import written

END_ID = 1
LENGTH = 2048
HASH_SIZE = 256
DIMENSIONS = 4
BITS = 12
ENCODED_SCHEMA = "doc_id long, curve long, tokens binary"
PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long, ids binary"
)


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions on the Hilbert curve of integer grid cells (rows, dimensions).

    Gray-code construction: from the highest bit down, each dimension either
    flips or swaps the lower bits of the first one; the interleaved bits are then
    decoded from Gray code.
    """
    x = cells.astype(np.int64).T.copy()
    n = len(x)
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for i in range(n):
            high = (x[i] >> bit & 1).astype(bool)
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swap)
            x[i] ^= swap
    key = np.zeros(x.shape[1], np.int64)
    parity = np.zeros_like(key)
    for bit in range(bits - 1, -1, -1):
        for i in range(n):
            parity ^= x[i] >> bit & 1
            key = key << 1 | parity
    return key


def curve_positions(tokens: list[bytes]) -> np.ndarray:
    """The curve position of each document, from its hashed id counts alone."""
    buckets = ((np.arange(1 << 16, dtype=np.uint64) * np.uint64(0x9E3779B1)) >> np.uint64(13)) % np.uint64(HASH_SIZE)
    buckets = buckets.astype(np.int64)
    counts = np.zeros((len(tokens), HASH_SIZE))
    for row, raw in zip(counts, tokens):
        row += np.bincount(buckets[np.frombuffer(raw, "<u4") & 0xFFFF], minlength=HASH_SIZE)
    roots = np.sqrt(counts)
    roots /= np.maximum(np.linalg.norm(roots, axis=1, keepdims=True), 1e-9)
    directions = np.random.default_rng(0).standard_normal((HASH_SIZE, DIMENSIONS))
    directions -= directions.mean(axis=0)
    spread = 1 / (1 + np.exp(-3 * (roots @ directions)))
    return hilbert_keys(np.minimum(spread * (1 << BITS), (1 << BITS) - 1), BITS)


def pack_stream(docs: Iterable[tuple[int | None, bytes]], length: int = LENGTH) -> Iterator[tuple]:
    """Cut a stream of (doc_id, ids) into sequences of ``length`` ids.

    Yields (doc_id, start, ids, doc_tokens, sequence, offset).  The rest of the
    stream fills sequences whose lengths are falling powers of two.
    """
    sequence, held, open_pieces = 0, 0, []
    for doc_id, raw in docs:
        total, start = len(raw) // ID_BYTES, 0
        while start < total:
            size = min(total - start, length - held)
            piece = raw[start * ID_BYTES : (start + size) * ID_BYTES]
            open_pieces.append((doc_id, start, piece, total, sequence, held))
            start, held = start + size, held + size
            if held == length:
                yield from open_pieces
                sequence, held, open_pieces = sequence + 1, 0, []
    room, offset = 1 << held.bit_length() >> 1, 0
    for doc_id, start, raw, total, _, _ in open_pieces:
        while raw:
            piece, raw = raw[: (room - offset) * ID_BYTES], raw[(room - offset) * ID_BYTES :]
            yield doc_id, start, piece, total, sequence, offset
            size = len(piece) // ID_BYTES
            start, offset = start + size, offset + size
            if offset == room:
                held -= room
                sequence, offset, room = sequence + 1, 0, 1 << held.bit_length() >> 1


def encode_documents(docs: DataFrame, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """doc_id, curve position and ids (unsigned 32-bit, with ``end_id``) of every text."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = text_encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1).to_pylist()
            for some in slices(texts):
                raw = [r + end for r in encoder.encode(texts[some])]
                yield pa.RecordBatch.from_arrays(
                    [ids[some], pa.array(curve_positions(raw)), pa.array(raw, pa.binary())],
                    names=["doc_id", "curve", "tokens"],
                )
        encoder.forget()

    return docs.select("doc_id", "text").mapInArrow(encode, ENCODED_SCHEMA)


def pack_documents(docs: DataFrame, tokenizer: str, length: int = LENGTH, end_id: int = END_ID) -> DataFrame:
    """Pack all ``docs`` (doc_id, text); one row per piece of a document.

    Null and empty texts are documents of ``end_id`` alone.  Repeated document ids
    are separate documents with the same id.  An empty table gives no rows.
    ``sequence_id`` numbers the sequences of one partition in a row; ``ids`` holds
    the piece's ids as little-endian unsigned 32-bit integers.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 40
        rows = (row for b in batches for row in zip(b.column(0).to_pylist(), b.column(1).to_pylist()))
        held, size = [], 0
        for doc_id, start, raw, total, sequence, offset in pack_stream(rows, length):
            held.append((doc_id, start, len(raw) // ID_BYTES, zlib.crc32(raw), total, first + sequence, offset, raw))
            size += len(raw)
            if size > 8_000_000:
                yield piece_batch(held)
                held, size = [], 0
        if held:
            yield piece_batch(held)

    encoded = written(encode_documents(docs, tokenizer, end_id), "packing-ids")
    along = encoded.repartitionByRange("curve", "doc_id").sortWithinPartitions("curve", "doc_id")
    return along.select("doc_id", "tokens").mapInArrow(pack, PIECE_SCHEMA)


def piece_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows))
    arrays = [pa.array(c, pa.int64()) for c in columns[:-1]] + [pa.array(columns[-1], pa.binary())]
    names = [f.split()[0] for f in PIECE_SCHEMA.split(", ")]
    return pa.RecordBatch.from_arrays(arrays, names=names)


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies among the packed sequences."""
    pieces = pack_documents(load_table(spark, folder, "documents"), tokenizer_path())
    return pieces.drop("ids")
