"""The corpus pipeline: every stage keeps clean documents and whole rows."""

import numpy as np
import pytest

import corpus_pipeline

from bookdiff.llm import bpe

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = "Which of these seven rivers reaches the northern sea before the first snow of the year falls?"


def test_stages_drop_what_they_should_and_nothing_else(spark, tmp_path):
    clean = {i: " ".join(f"{w}{i}" for w in ("garden", "window", "letter", "summer", "bridge", "market") for _ in range(5)) for i in range(1, 9)}
    # Made up for the test: a copy, texts without letters, a leaked benchmark item and an address.
    rows = [(i, t, "en", "a", len(t)) for i, t in clean.items()]
    rows += [
        (20, clean[3], "en", "b", 1), (21, "123 !!", "en", None, None), (22, None, None, None, None),
        (23, f"So {PASSAGE} Yes", "en", "a", 1), (24, "mail ann@mail.example today please", "en", "a", 1),
        (None, "a text without an id", "en", "a", 1), (8, clean[8], "en", "a", 1),
    ]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = sorted(r["doc_id"] for r in found if r["doc_id"] is not None)
    assert ids == [*clean, 24] and len(found) == len(ids) + 1
    decoder = bpe.load(bpe.rank_file())
    texts = {r["doc_id"]: decoder.decode(np.array(r["token_ids"])).decode() for r in found}
    assert texts[24] == "mail <email> today please" and texts[3] == clean[3]


def test_rows_that_share_an_id_are_judged_by_their_texts(spark, tmp_path):
    texts = [" ".join(f"{w}{i}" for i in range(40)) for w in ("garden", "window", "letter")]
    rows = [(7, texts[0], "x"), (7, texts[1], "x"), (7, texts[1], "x"), (3, texts[0], "x"), (9, texts[2], "x"), (9, texts[1], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, str(tmp_path))
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == sorted([(3, texts[0]), (7, texts[1]), (9, texts[2])])
    assert {r.fingerprint for r in kept.collect()} == {"x"}


def test_missing_languages_are_filled_or_reported(spark, tmp_path):
    english, german = "the cat and the dog sat on the mat", "der Hund und die Katze sitzen auf der Matte"
    rows = [(i, *(((english, "en"), (german, "de"))[i % 2]), "a", 1) for i in range(40)]
    rows += [(50, english, None, "a", 1), (51, german, None, "a", 1), (52, german, "en", "a", 1)]
    docs = spark.createDataFrame(rows, COLUMNS).withColumnRenamed("source", "found")
    kept = {r["doc_id"]: r["lang"] for r in corpus_pipeline.keep_identified(spark, docs, str(tmp_path)).collect()}
    assert len(kept) == len(rows) and (kept[50], kept[51], kept[52]) == ("en", "de", "en")
    with pytest.raises(ValueError, match="no language"):
        corpus_pipeline.keep_identified(spark, docs.where("lang is null"), str(tmp_path))


def test_stages_return_the_columns_of_their_input(spark, tmp_path):
    docs = spark.createDataFrame([], COLUMNS)
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, str(tmp_path))
        assert out.dtypes == docs.dtypes and out.count() == 0
    assert corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).count() == 0
