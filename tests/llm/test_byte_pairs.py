"""Byte pairs merged in SQL against a public encoder, and texts through their ids and back."""

import base64
import hashlib
import random

import numpy as np
import pytest
import tiktoken

from reelscope.llm import byte_pairs
from reelscope.llm.tokens import tokenizer_path

ODD = [
    None, "", " ", "  ", "   ", " \n \n", "a   b  c \n  d\t e  ", "it's we'll I'D", "\0 nul  \0", "x    y \x1c \x85 z",
    "naïve Ünïcode 我们 生活 🙂🙂 ४२", "=" * 700, "a" * 5001, " " * 3000 + "x", "ab" * 900 + "!?" * 400, "0123456789" * 300,
    "我们的生活很好" * 300, "<|endoftext|>",
]


@pytest.fixture(scope="module")
def path():
    return tokenizer_path(name=byte_pairs.RANKS_FILE)


@pytest.fixture(scope="module")
def public(path):
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    return tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_those_of_a_public_encoder(path, public):
    rng = random.Random(4)
    texts = ODD + ["".join(rng.choices("aeinrst'.,1 \n\t éß语🙂", k=rng.randrange(60))) for _ in range(3000)]
    texts += ["".join(rng.choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJ0123456789+/", k=20000))]
    encoder = byte_pairs.BytePairs(path, most_words=500)
    for some in (texts[:1000], texts[1000:], texts):
        found = [np.frombuffer(raw, "<i4") for raw in encoder.encode(some)]
        assert [ids.tolist() for ids in found] == [public.encode_ordinary(text or "") for text in some]
        back = encoder.decode(np.concatenate(found), np.cumsum([0, *map(len, found)]))
        assert back == [(text or "").encode() for text in some]


def test_documents_come_back_whole(spark, path, public, monkeypatch):
    monkeypatch.setattr(byte_pairs, "BLOCK_BYTES", 2000)
    rows = [(i, text, "x", "y") for i, text in enumerate(ODD * 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, lang string")
    encoded = byte_pairs.encode_texts(docs, path)
    assert encoded.columns == ["doc_id", "lang", "ids"]
    for row in encoded.collect():
        assert row.ids == public.encode_ordinary(rows[row.doc_id][1] or "")
    for row in byte_pairs.decode_ids(encoded, path).collect():
        assert row.text == (rows[row.doc_id][1] or "")
    assert byte_pairs.decode_ids(byte_pairs.encode_texts(docs.limit(0), path), path).count() == 0


def test_digests_of_the_documents_table(spark, path, public, tmp_path):
    docs = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    for row in byte_pairs.document_byte_pairs(spark, str(tmp_path)).collect():
        text = ODD[row.doc_id] or ""
        ids = np.array(public.encode_ordinary(text), "<u4")
        assert row.n_tokens == len(ids) and row.ids_sha256 == hashlib.sha256(ids.tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
