"""The pipeline over a small made-up corpus: each stage's decisions take effect."""

import random

import corpus_pipeline
from corpus_pipeline import STAGES, run

_WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "tu", "ne", "ri") for b in ("ra", "so", "ve", "ni", "pa", "du")]


def _text(seed, n=40):
    return " ".join(random.Random(seed).choices(_WORDS, k=40)[:n])


def _write(spark, folder, rows):
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    # "vomputz" is made up and stands for an insult
    labels = [(r[0], 1, int("vomputz" in (r[1] or ""))) for r in rows if r[0] is not None and r[0] < 300]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_unwanted_documents_go_and_others_are_packed(spark, tmp_path):
    clean = [(i, _text(i), "aa", "s", 1) for i in range(100)]
    toxic = [(i, _text(i) + " vomputz", "aa", "s", 1) for i in range(200, 320)]
    odd = [(400, None, None, None, None), (401, "123 !", "aa", "s", 1), (402, _text(3).upper(), "aa", "s", 1), (403, _text(4, 39) + " changed", "aa", "s", 1)]
    _write(spark, tmp_path, clean + toxic + odd)
    kept = {r.doc_id for r in run(spark, str(tmp_path)).select("doc_id").distinct().collect()}
    assert not kept & {r[0] for r in toxic} and not kept & {400, 401, 403}
    assert len(kept & {3, 402}) == 1
    assert len(kept) >= 98


def test_stages_keep_the_columns_and_take_empty_tables(spark, tmp_path):
    _write(spark, tmp_path, [])
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns
    assert run(spark, str(tmp_path)).count() == 0
    assert [name for name, _ in corpus_pipeline.STAGES][-1] == "packing"


def test_a_corpus_without_language_labels_keeps_its_texts(spark, tmp_path):
    # made up: null, letterless, repeated and very long texts, and columns that stages use too
    rows = [(i, _text(i), None, None, None) for i in range(30)] + [(30, None, None, None, None), (31, "½ 7 !", None, None, None)]
    rows += [(7, _text(7), None, None, None), (32, "kara lo " * 200_000, None, None, None)]
    _write(spark, tmp_path, rows)
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet").selectExpr("*", "1 as id", "'x' as language", "2 as rank")
    docs.write.parquet(f"{tmp_path}/more/documents.parquet")
    spark.read.parquet(f"{tmp_path}/labels.parquet").write.parquet(f"{tmp_path}/more/labels.parquet")
    for folder in (tmp_path, tmp_path / "more"):
        pieces = run(spark, str(folder))
        assert {r.doc_id for r in pieces.select("doc_id").distinct().collect()} == {*range(30), 32}
        assert pieces.where("size(ids) <> length").count() == 0
