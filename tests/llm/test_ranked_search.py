"""Ranked search against scoring every document."""

import math
import random
import re

import pytest

from bookdiff.llm.ranked_search import search, words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_words(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]


def brute_force(docs, items, k):
    held = [(i, plain_words(t)) for i, t in docs]
    number, length = sum(bool(w) for _, w in held), sum(len(w) for _, w in held)
    found = []
    for item, text in items:
        scores = []
        for doc, own in held:
            score = 0
            for term in set(plain_words(text)):
                if times := own.count(term):
                    df = sum(term in w for _, w in held)
                    weight = math.floor(1000 * math.log((2 * number + 2) / (2 * df + 1)))
                    norm = 50 + 50 * len(own) * number // length
                    score += weight * (1_000_000_000 * times // (1000 * times + 20 * norm))
            if score > 0:
                scores.append((-score, doc))
        found += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


def test_words_end_at_ascii_signs_only():
    text = "Don't STOP, Ünïcode-ÀB 3.5 km 日本語 x\x00y_z"
    assert [w.decode() for w in words(text.encode())] == plain_words(text)
    assert words(None) == words(b" .,") == []


@pytest.mark.parametrize("shard_docs, query_chars", [(50_000, 10**6), (7, 60)])
def test_best_documents_as_if_all_were_scored(spark, shard_docs, query_chars):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(60)]
    common = [1 / (i + 1) for i in range(60)]  # a few words are in nearly every text
    docs = [(i, " ".join(rng.choices(vocabulary, common, k=rng.randint(0, 60)))) for i in range(400)]
    docs += [(i + 1000, "w3 w9 w50") for i in range(40)] + [(2000, None), (2001, ""), (2002, "W50 " * 3000)]  # ties, empty, long
    items = [(i, " ".join(rng.choices(vocabulary, k=12))) for i in range(12)] + [(50, None), (51, "nowhere"), (52, "w9 W50, w50")]
    table = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, rank int").repartition(5)
    found = search(table, spark.createDataFrame(items, "item_id long, text string"), 10, query_chars, shard_docs)
    assert sorted(tuple(r) for r in found.collect()) == brute_force(docs, items, 10)


def test_missing_ids_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b"), (4, "a b"), (4, "a b"), (5, "c"), (6, "d"), (7, "e")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b")], "item_id long, text string")
    found = search(docs, items).orderBy("rank").collect()
    assert [(r.rank, r.doc_id) for r in found] == [(1, 4), (2, 4), (3, None)]
    assert search(docs.limit(0), items).count() == search(docs, items.limit(0)).count() == 0
