"""Stages of the corpus pipeline on small documents made up for the tests."""

import corpus_pipeline
from cabflow.llm import queries

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept long"
TEXTS = {name: " ".join(f"{name}{i * i % 97}" for i in range(60)) for name in ("river", "stone", "cloud")}


def documents(spark, rows):
    return spark.createDataFrame([(i, t, None, None, None, 7) for i, t in rows], SCHEMA)


def test_one_document_of_each_group_stays(spark):
    rows = [(4, TEXTS["river"]), (2, TEXTS["river"]), (9, TEXTS["stone"]), (3, None), (5, "")]
    kept = corpus_pipeline.keep_one_of_each_group(spark, documents(spark, rows), "")
    assert kept.columns == documents(spark, rows).columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 9]


def test_repeated_and_missing_ids_lose_no_text(spark):
    rows = [(1, TEXTS["river"]), (1, TEXTS["river"]), (None, TEXTS["stone"]), (None, TEXTS["cloud"]), (6, TEXTS["river"])]
    kept = corpus_pipeline.keep_one_of_each_group(spark, documents(spark, rows), "").collect()
    assert sorted(r.text for r in kept) == sorted(TEXTS.values())
    assert all(r.kept == 7 for r in kept)


def test_different_texts_of_one_id_all_stay(spark):
    rows = [(1, TEXTS["river"]), (1, TEXTS["stone"]), (1, TEXTS["stone"]), (2, TEXTS["cloud"])]
    kept = corpus_pipeline.keep_one_of_each_group(spark, documents(spark, rows), "").collect()
    assert sorted(r.text for r in kept) == sorted(TEXTS.values())


def test_documents_without_an_id_are_mixed_one_by_one(spark, tmp_path):
    texts = [" ".join(f"w{i}x{j}" for j in range(100 + i)) for i in range(30)]
    docs = documents(spark, [(i if i % 3 else None, t) for i, t in enumerate(texts)] + [(None, texts[0])])
    mixed = corpus_pipeline.mix_to_weights(spark, docs, "")
    assert mixed.columns == docs.columns
    words = {w for r in mixed.collect() for w in r.text.split()}
    assert words == {w for t in texts for w in t.split()}
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.source_mix(spark, str(tmp_path)).collect()
    sizes = [len(t.split()) for t in [*texts, texts[0]]]
    assert sorted(r.size for r in found) == sorted(sizes)
    assert {r.source_size for r in found} == {sum(sizes)} and all(r.taken >= r.size for r in found)
    assert sum(r.doc_id is None for r in found) == 11


def test_no_documents_give_no_documents(spark):
    assert corpus_pipeline.keep_one_of_each_group(spark, documents(spark, []), "").count() == 0
