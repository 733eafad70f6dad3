"""Byte-level BPE in SQL: DuckDB encodes and decodes inside every Spark task.

A split pattern cuts a text into words.  A recursive query holds the token ids of
every new word, joins neighbouring tokens with the table of merges and contracts the
leftmost pair of lowest rank, until no word has a pair left.  An ordered aggregation
of the tokens' bytes turns ids back into text.  Ids are the ranks of a rank file in
which every token can be built from its bytes by merges, as training makes them.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.llm.tokens import tokenizer_path
from reelscope.sources.tables import load_table

RANKS_FILE = "byte_bpe_50k.tiktoken"
# The split pattern published with these ranks.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_WORD = 48
BLOCK_BYTES = 1_000_000
BLOCK_TOKENS = 1_000_000
BLOCK_WORDS = 20_000

# Rows of new_words are (word number, ids).  Every step adds the next state of the words
# that change; the last and shortest is the result.  best is a rank and a place in one.
ENCODE = """
WITH RECURSIVE words(word, ids) AS (
    SELECT word, ids FROM new_words
    UNION ALL
    SELECT word, ids[:best % 65536] || [(best // 65536)::INT] || ids[best % 65536 + 3:]
    FROM words
    JOIN (
        SELECT word, min(merged::BIGINT * 65536 + place) AS best
        FROM (
            SELECT word, unnest(ids[:-2]) AS one, unnest(ids[2:]) AS other, unnest(range(len(ids) - 1)) AS place
            FROM words
        )
        JOIN merges USING (one, other)
        GROUP BY word
    ) USING (word)
)
SELECT arg_min(ids, len(ids)) AS ids FROM words GROUP BY word ORDER BY word
"""

# The same for long words, which keep their last state only.  All pairs of the lowest rank
# are contracted in one step, from left to right, if their token is in no token of lower
# rank: then nothing comes between.
ENCODE_LONG = """
WITH RECURSIVE words(word, ids) USING KEY (word) AS (
    SELECT word, ids FROM new_words
    UNION
    SELECT word, list(CASE WHEN contracted THEN lowest ELSE one END ORDER BY place)
    FROM (
        SELECT *, lag(contracted, 1, false) OVER (PARTITION BY word ORDER BY place) AS taken
        FROM (
            SELECT *, hit AND row_number() OVER (PARTITION BY word, hit, run ORDER BY place) % 2 = 1
                AND (repeats OR place = min(place) FILTER (hit) OVER (PARTITION BY word)) AS contracted
            FROM (
                SELECT *, place - row_number() OVER (PARTITION BY word, hit ORDER BY place) AS run
                FROM (
                    SELECT *, coalesce(merged = lowest, false) AS hit
                    FROM (
                        SELECT word, one, place, merged, repeats, min(merged) OVER (PARTITION BY word) AS lowest
                        FROM (
                            SELECT word, unnest(ids) AS one, unnest(list_append(ids[2:], NULL)) AS other,
                                unnest(range(len(ids))) AS place
                            FROM words
                        )
                        LEFT JOIN merges USING (one, other)
                    )
                    WHERE lowest IS NOT NULL
                )
            )
        )
    )
    WHERE NOT taken
    GROUP BY word
)
SELECT ids FROM words ORDER BY word
"""

DECODE = "SELECT string_agg(bytes, '' ORDER BY place) FROM tokens JOIN vocabulary USING (id)"


class BytePairs:
    """Encodes and decodes with the ranks of one file.

    ``most_words`` bounds the cache of encoded words; a full cache is emptied.
    """

    def __init__(self, path: str, pattern: str = PATTERN, most_words: int = 400_000):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        splits = ((t[:i], t[i:], rank) for t, rank in ranks.items() for i in range(1, len(t)))
        merges = [(ranks[a], ranks[b], rank) for a, b, rank in splits if a in ranks and b in ranks]
        in_lower = {part for *parts, rank in merges for part in parts if part > rank}
        self.pattern, self.most_words = regex.compile(pattern), most_words
        self.byte_ids = np.array([ranks.get(bytes([b]), -1) for b in range(256)], np.int32)
        self.lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        self.lengths[list(ranks.values())] = [len(t) for t in ranks]
        self.neighbours = np.zeros((256, 256), bool)
        for token in ranks:
            held = np.frombuffer(token, np.uint8)
            self.neighbours[held[:-1], held[1:]] = True
        self.known: dict[str, bytes] = {"": b""}
        self.sql = duckdb.connect(config={"threads": 1, "memory_limit": "512MB", "temp_directory": ""})
        table = pa.table([*map(pa.array, zip(*merges)), [m not in in_lower for *_, m in merges]], ["one", "other", "merged", "repeats"])
        self.sql.register("given", table)
        self.sql.execute("CREATE TABLE merges AS SELECT one::INT AS one, other::INT AS other, merged::INT AS merged, repeats FROM given")
        self.sql.register("given", pa.table({"id": pa.array(ranks.values(), pa.int32()), "bytes": [t.hex() for t in ranks]}))
        self.sql.execute("CREATE TABLE vocabulary AS FROM given")

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of every whole text as little-endian 32-bit integers; none for null."""
        chunks = [self._chunks(text or "") for text in texts]
        if len(self.known) > self.most_words:
            self.known = {"": b""}
        new = set().union(*chunks).difference(self.known)
        plain = {chunk for chunk in new if chunk.removeprefix(" ").isalpha()}
        cut = {chunk: self.pattern.findall(chunk) for chunk in new - plain}
        words = list(plain.union(*cut.values()).difference(self.known))
        for start in range(0, len(words), BLOCK_WORDS):
            some = words[start : start + BLOCK_WORDS]
            self.known.update(zip(some, self._merged([w.encode() for w in some])))
        known = self.known.__getitem__
        self.known.update((chunk, b"".join(map(known, words))) for chunk, words in cut.items())
        return [b"".join(map(known, held)) for held in chunks]

    def _chunks(self, text: str) -> list[str]:
        """The text cut before every space, where the pattern cuts it too.

        It doesn't cut before a space in the middle or at the end of white space.
        """
        if "\0" in text or regex.search(r"\s (?!\S)", text):
            return self.pattern.findall(text)
        return text.replace(" ", "\0 ").split("\0")

    def _merged(self, words: list[bytes]) -> list[bytes]:
        """The ids of every word.  No merge joins two bytes that no token holds side by side,
        so long words are cut between such bytes first."""
        short = [w for w in words if len(w) <= LONG_WORD]
        found = dict(zip(short, self._query(ENCODE, short)))
        parts = {}
        for word in words:
            if len(word) > LONG_WORD:
                held = np.frombuffer(word, np.uint8)
                cuts = [0, *(np.flatnonzero(~self.neighbours[held[:-1], held[1:]]) + 1).tolist(), len(word)]
                parts[word] = [word[a:b] for a, b in zip(cuts, cuts[1:])]
        new = list(set().union(*parts.values()).difference(found))
        found.update(zip(new, self._query(ENCODE_LONG, new)))
        return [b"".join(map(found.__getitem__, parts.get(w, (w,)))) for w in words]

    def _query(self, query: str, words: list[bytes]) -> list[bytes]:
        if not words:
            return []
        ends = np.cumsum([0, *map(len, words)])
        ids = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        self.sql.register("new_words", pa.table({"word": np.arange(len(words)), "ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids)}))
        held = self.sql.sql(query).to_arrow_table()["ids"].combine_chunks()
        raw, ends = np.asarray(held.flatten()).astype("<i4").tobytes(), np.cumsum([0, *held.value_lengths().to_pylist()]) * 4
        return [raw[a:b] for a, b in zip(ends.tolist(), ends[1:].tolist())]

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """The bytes that the ids between every two ``ends`` stand for, joined in bounded blocks."""
        found = []
        for start in range(0, len(ids), BLOCK_TOKENS):
            block = ids[start : start + BLOCK_TOKENS]
            self.sql.register("tokens", pa.table({"place": np.arange(len(block), dtype=np.int32), "id": block}))
            found.append(bytes.fromhex(self.sql.sql(DECODE).fetchall()[0][0]))
        whole, places = b"".join(found), np.concatenate([[0], np.cumsum(self.lengths[ids])])[ends].tolist()
        return [whole[a:b] for a, b in zip(places, places[1:])]


@lru_cache(maxsize=2)
def byte_pairs(path: str) -> BytePairs:
    """The encoder of this Python worker, kept from task to task."""
    return BytePairs(path)


def blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in slices with about ``BLOCK_BYTES`` of text each, one document at least."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False))
    cuts = [0, *(np.flatnonzero(np.diff(ends // BLOCK_BYTES)) + 1).tolist(), len(batch)]
    return (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]))


def replaced(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    kept = [n for n in batch.schema.names if n not in (name, "text")]
    return pa.RecordBatch.from_arrays([*(batch.column(n) for n in kept), values], names=[*kept, name])


def encode_texts(docs: DataFrame, path: str) -> DataFrame:
    """``docs`` with its column ``text`` replaced by ``ids``, an array of token ids.

    Null and empty texts have no ids.  A column named ``ids`` is replaced.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in (block for batch in batches for block in blocks(batch)):
            raw = byte_pairs(path).encode(some.column("text").to_pylist())
            ends = pa.array(np.cumsum([0, *(len(r) // 4 for r in raw)]), pa.int32())
            yield replaced(some, "ids", pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(raw), "<i4")))

    kept = docs.drop("ids")
    return kept.mapInArrow(encode, kept.drop("text").withColumn("ids", F.lit(None).cast("array<int>")).schema)


def decode_ids(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` with its column ``ids`` replaced by ``text``; a null array gives an empty text.

    Bytes that are no valid UTF-8, as ids of a text cut anywhere may give, become U+FFFD.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = batch.column("ids")
            ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(held), 0).to_pylist()])
            texts = [raw.decode(errors="replace") for raw in byte_pairs(path).decode(np.asarray(held.flatten()), ends)]
            yield replaced(batch.drop_columns("ids"), "text", pa.array(texts, pa.string()))

    kept = rows.drop("text")
    return kept.mapInArrow(decode, kept.drop("ids").withColumn("text", F.lit(None).cast("string")).schema)


def digest_round_trips(docs: DataFrame, path: str) -> DataFrame:
    """Per document: how many ids its text has, and digests of the ids and of what they decode to.

    ``ids_sha256`` is over the ids as little-endian unsigned 32-bit integers.  Encoding
    and decoding share a task, so the ids, larger than the texts, are never moved.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in (block for batch in batches for block in blocks(batch)):
            raw = byte_pairs(path).encode(some.column("text").to_pylist())
            ends = np.cumsum([0, *(len(r) // 4 for r in raw)])
            texts = byte_pairs(path).decode(np.frombuffer(b"".join(raw), "<i4"), ends)
            yield pa.RecordBatch.from_arrays(
                [some.column("doc_id"), pa.array(np.diff(ends)),
                 pa.array([sha256(r).hexdigest() for r in raw], pa.string()),
                 pa.array([sha256(t).hexdigest() for t in texts], pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    key = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {key}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select("doc_id", "text").mapInArrow(digest, schema)


def document_byte_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode its ids again and digest both."""
    return digest_round_trips(load_table(spark, folder, "documents"), tokenizer_path(name=RANKS_FILE))
