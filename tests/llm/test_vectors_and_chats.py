"""Vector links against brute force, and chats through their format and back."""

import json

import numpy as np
from pyspark.sql import functions as F

from reelscope.llm import chats, near_vectors


def test_vector_groups_equal_brute_force(spark):
    rng = np.random.default_rng(0)
    centres = rng.standard_normal((6, 16))
    rows = [(i, (centres[i % 6] + 0.1 * rng.standard_normal(16)).tolist(), i % 2 if i % 7 else 0) for i in range(300)]
    rows += [(300 + i, rows[0][1], rows[0][2]) for i in range(20)]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16, []]
    rows += [(400 + i, v, 0) for i, v in enumerate(odd)] + [(500, rows[0][1], None), (501, [1.0, 2.0], 0)]
    table = spark.createDataFrame([(*r, "x", "y") for r in rows], "vec_id long, embedding array<float>, label int, a string, links string")
    got = {r.vec_id: tuple(r)[1:] for r in near_vectors.near_vectors(table).collect()}
    whole = [r for r in rows[:320]]
    unit = np.array([r[1] for r in whole], np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    labels = np.array([r[2] for r in whole])
    links = (unit @ unit.T >= 0.93) & (labels[:, None] == labels[None, :])
    root = np.arange(320)
    for _ in range(320):
        root = np.where(links, root[None, :], 999).min(axis=1)
    for i in range(320):
        assert got[i] == (links[i].sum() - 1, root[i], root[i] == i)
    assert all(got[r[0]] == (0, r[0], True) for r in rows[320:])
    assert near_vectors.near_vectors(table.limit(0)).count() == 0


def test_centres_are_chosen_without_sorting_a_label(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "SHARD_ROWS", 10)
    monkeypatch.setattr(near_vectors.Window, "orderBy", None)
    rng = np.random.default_rng(1)
    rows = [(i, rng.standard_normal(4).tolist(), int(i < 100)) for i in range(400)]
    nodes = near_vectors.distinct_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    centres = near_vectors.random_vectors(nodes, near_vectors.label_kinds(nodes))
    assert {kind: len(held) for kind, held in centres.items()} == {(1, 4): 10, (0, 4): 30}


def test_links_are_kept_when_a_label_has_many_shards(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "SHARD_ROWS", 20)
    rng = np.random.default_rng(2)
    one, aside = rng.standard_normal((2, 1500, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    aside -= (aside * one).sum(axis=1, keepdims=True) * one
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    other = 0.935 * one + np.sqrt(1 - 0.935**2) * aside
    rows = [(i, v.tolist(), 0) for i, v in enumerate(np.vstack([one, other]))]
    found = near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    links = [r.n_links for r in found]
    assert max(links) == 1 and sum(links) >= 0.96 * len(rows)
    assert sum(not r.kept for r in found) >= 0.96 * len(one)


def test_every_layout_survives_the_format(spark):
    # Made-up chats; the texts spell out the format's own marks.
    tricky = "a </s>[INST] b [/INST] [\\INST] <\\\\s> \\ $1 \n\n"
    layouts = [
        {"messages": [{"role": "user", "content": tricky}, {"role": "tool/é\n", "content": None}, {"role": "assistant", "content": tricky}]},
        {"conversations": [{"from": "human", "value": "hi"}, {"from": "gpt", "value": tricky}]},
        {"prompt": tricky, "response": ""},
        {"instruction": "be kind", "input": tricky, "output": "ok"},
        {"unknown": 1},
    ]
    rows = [(i, json.dumps(x)) for i, x in enumerate(layouts)] + [(9, "{broken"), (10, None)]
    turns = chats.canonical_turns(spark.createDataFrame(rows, "conv_id long, record string"))
    read = turns.withColumn("formatted", chats.format_turns()).withColumn("back", chats.read_turns("formatted"))
    got = {r.conv_id: r for r in read.collect()}
    assert all(got[i].turns == got[i].back for i in range(4))
    assert [tuple(t) for t in got[0].back] == [("user", tricky), ("tool/é\n", ""), ("assistant", tricky)]
    assert [t.role for t in got[3].back] == ["system", "user", "assistant"]
    assert all(got[i].turns is None for i in (4, 9, 10))


def test_a_chat_longer_than_json_allows_comes_back_whole(spark):
    # A made-up chat of 25 million characters, given as a variant.
    text = F.repeat(F.lit("word "), F.lit(5_000_000))
    record = F.to_variant_object(F.struct(text.alias("prompt"), F.lit("ok").alias("response")))
    turns = chats.canonical_turns(spark.range(1).select(F.col("id").alias("conv_id"), record.alias("record")))
    found = chats.describe_chats(turns.select("conv_id", chats.format_turns().alias("formatted"))).first()
    assert found.n_turns == 2 and found.formatted_chars == 25_000_000 + len("[INST]user\n[/INST]<s>ok</s>")


def test_unmapped_records_have_no_text(spark):
    rows = [(1, "{broken"), (2, '{"unknown": 1}'), (3, None)]
    turns = chats.canonical_turns(spark.createDataFrame(rows, "conv_id long, record string"))
    assert [r[0] for r in turns.select(chats.format_turns()).collect()] == [None] * 3
