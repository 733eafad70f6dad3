"""The stages on small documents: repeated ids, clashing columns, and what each must keep."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from reelscope.llm import languages, mixing, quality

WORDS = {
    "en": "the and house river with green some bread over light morning people where small winter",
    "de": "der und haus fluss mit einem brot auch licht morgen leute nicht klein winter schnee",
}


def made_up(lang, seed, size=60):
    return " ".join(random.Random(seed).choices(WORDS[lang].split(), k=size))


def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")


def test_every_stage_keeps_clean_documents(spark, tmp_path):
    rows = [(i, made_up("en" if i % 2 else "de", i), "en" if i % 2 else "de", f"s{i % 3}", 1) for i in range(40)]
    secret = "password = hunter2hunter2"  # made up
    rows += [(5, rows[7][1], "en", "s0", 1), (5, made_up("en", 99) + f" {secret}", "en", "s1", 1), (50, None, "en", "s1", 1), (51, "", None, None, 1)]
    docs, stages = documents(spark, rows), dict(corpus_pipeline.STAGES)
    assert len(stages) == 5
    known = stages["language identification"](spark, docs, "")
    assert known.columns == docs.columns and known.count() == 42
    unique = stages["near-duplicate removal"](spark, known, "")
    texts = [r.text for r in unique.collect()]
    assert len(texts) == len(set(texts)) == 41 and any(secret in t for t in texts)
    clean = stages["secret removal"](spark, unique, "").collect()
    assert len(clean) == 41 and not any("hunter2" in r.text for r in clean)
    (tmp_path / "t").mkdir()
    docs.write.parquet(str(tmp_path / "t" / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path / "t"))
    assert packed.agg(F.sum("length")).first()[0] > 1000


def test_columns_with_the_names_of_results_survive(spark):
    rows = [(i, made_up("en", i), "en", f"s{i % 2}", 1) for i in range(30)]
    docs = documents(spark, rows)
    names = ["found", "copy", "copies", "target", "source_size", "most"]
    docs = docs.withColumns({n: F.concat(F.lit(n), F.col("doc_id")) for n in names})
    for result in (languages.add_languages(docs, languages.learn_profiles(docs)), quality.with_statistics(docs), mixing.mix_documents(docs)):
        held = result.select("doc_id", *names).collect()
        assert held and all(r[n] == f"{n}{r.doc_id}" for r in held for n in names)


def test_held_out_labels_change_no_score(spark, tmp_path):
    rows = [(i, made_up("en" if i % 2 else "de", i), "en" if i % 2 else "de", "s", 1) for i in range(120)]
    held_out = {r.doc_id for r in documents(spark, rows).where(languages.held_out()).collect()}
    assert 10 < len(held_out) < 40
    found = []
    for place, flip in enumerate((False, True)):
        own = [(i, t, {"en": "de", "de": "en"}[lang] if flip and i in held_out else lang, s, n) for i, t, lang, s, n in rows]
        folder = str(tmp_path / str(place))
        documents(spark, own).write.parquet(f"{folder}/documents.parquet")
        labels = [(i, (i % 2) ^ (flip and i in held_out), 0) for i, *_ in rows]
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
        scores = [languages.document_languages(spark, folder), quality.document_quality(spark, folder)]
        found.append([sorted(map(tuple, s.collect())) for s in scores])
    assert found[0] == found[1]
    assert all(lang == ("en" if i % 2 else "de") for i, _, lang, _ in found[0][0])


def test_a_language_is_found_once_however_its_result_is_filtered(spark):
    rows = [(i, made_up("en" if i % 2 else "de", i), "en" if i % 2 else "de", "s", 1) for i in range(20)]
    found = corpus_pipeline.identify_languages(spark, documents(spark, rows), "")
    assert found.count() == 20
    assert found._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
