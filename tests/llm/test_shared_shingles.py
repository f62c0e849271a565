"""Documents linked by shared shingles, against comparing all pairs."""

import random

import numpy as np
import pytest

from bookdiff.llm import shared_shingles
from bookdiff.llm.shared_shingles import overlapping_documents, shingles, sketch


def plain_shingles(text, size):
    words = (text or "").lower().split()
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


def brute_force(docs, size, percent):
    sets = [(i, plain_shingles(t, size)) for i, t in docs]
    label = {i: i for i, _ in docs}
    links = [(a, b) for a, x in sets for b, y in sets if a < b and x and y and 100 * len(x & y) >= percent * len(x | y)]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return sorted((i, len(s), label[i]) for i, s in sets)


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return words


@pytest.mark.parametrize("size, percent, first_compared", [(5, 80, 3), (3, 60, 1)])
def test_groups_are_those_of_all_pairs(spark, monkeypatch, size, percent, first_compared):
    monkeypatch.setattr(shared_shingles, "FIRST_COMPARED", first_compared)
    rng = random.Random(size)
    vocabulary = [f"w{i}" for i in range(3000)]
    passage = rng.choices(vocabulary, k=60)  # stands in many documents that are otherwise different
    docs = []
    for length in (12, 40, 55, 90, 300):
        base = rng.choices(vocabulary, k=length)
        docs += [edited(rng, base, rng.randint(0, 4)) for _ in range(30)]
        docs += [base[: length - cut] for cut in range(0, length // 3, 3)]
    docs += [passage + rng.choices(vocabulary, k=rng.randint(5, 40)) for _ in range(40)]
    docs = [" ".join(d) for d in docs]
    docs += ["one two", "One  two", "one", None, None, "", " \t", docs[0], docs[0].upper(), "a b c d e " * 2000, "a b c d e " * 1900]
    rng.shuffle(docs)
    docs = list(enumerate(docs, 5))
    table = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, size int").repartition(4)
    found = overlapping_documents(table, size, percent)
    assert sorted(tuple(r) for r in found.collect()) == brute_force(docs, size, percent)


def test_missing_and_repeated_ids_and_no_rows(spark):
    long = " ".join(f"w{i}" for i in range(100))
    other = " ".join(f"v{i}" for i in range(100))
    rows = [(None, long), (None, "only here"), (3, long + " end"), (4, long), (5, other), (5, long), (6, other + " end"), (6, other + " end")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in overlapping_documents(table).collect())
    assert found == [(0, 1, None), (0, 96, 3), (3, 97, 3), (4, 96, 3), (5, 96, 3), (5, 96, 3), (6, 97, 3), (6, 97, 3)]
    assert overlapping_documents(table.limit(0)).count() == 0


def test_sketches_never_overstate_the_difference():
    rng = np.random.default_rng(0)
    for _ in range(200):
        pool = rng.integers(0, 1 << 63, rng.integers(1, 3000)).astype(np.uint64)
        a, b = (np.unique(rng.choice(pool, rng.integers(1, len(pool) + 1))) for _ in range(2))
        differing = np.bitwise_count(sketch(a).view(np.uint64) ^ sketch(b).view(np.uint64)).sum()
        assert differing <= len(np.setxor1d(a, b))


def test_shingles_of_short_texts():
    assert len(shingles(None, 5)) == len(shingles(b" \n", 5)) == 0
    assert shingles(b"One two", 5).tolist() == shingles(b"one  TWO", 5).tolist()
    assert len(shingles(b"a b c d e f", 5)) == 2
