"""Operators on whole tables, against brute force."""

import hashlib
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from bookdiff.llm import archive, chat, neighbours
from bookdiff.llm.components import connected_components
from bookdiff.llm.fingerprints import simhash
from bookdiff.llm.near_duplicates import near_duplicates, similar_fingerprints


def smallest_reachable(nodes, near):
    label = {n: n for n in nodes}
    while True:
        new = {n: min([label[n], *(label[m] for m in nodes if near(n, m))]) for n in nodes}
        if new == label:
            return label
        label = new


def test_simhash_sets_bits_of_over_half_the_shingles():
    text = "The cat  SAT on\tthe mat the cat sat on É"
    words = "the cat sat on the mat the cat sat on É".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(len(words) - 2)]
    expected = sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))
    assert simhash(text, 3) == expected
    assert simhash(None, 3) == simhash(" \n", 3) == 0
    assert simhash("One two", 3) == xxhash.xxh64_intdigest(b"one two", 42)


@pytest.mark.parametrize("max_bits", [0, 1, 2])
@pytest.mark.parametrize("longest_list", [256, 1])
def test_links_connect_what_brute_force_connects(spark, max_bits, longest_list):
    rng = random.Random(max_bits)
    values = {0, -1, 1 << 62, -(1 << 63)}
    for _ in range(12):
        value = rng.getrandbits(64)
        for _ in range(12):
            value ^= (1 << rng.randrange(64)) | (1 << rng.randrange(64)) * rng.randint(0, 1)
            values.add(value - (value >> 63 << 64))
    prints = spark.createDataFrame([(v,) for v in values], "print long")
    found = connected_components(similar_fingerprints(prints, max_bits, longest_list))
    label = {v: v for v in values} | {r["node"]: r["component"] for r in found.collect()}
    assert label == smallest_reachable(values, lambda a, b: bin((a ^ b) & (1 << 64) - 1).count("1") <= max_bits)


def test_components_of_a_long_chain_and_odd_links(spark):
    links = [(i, i + 1) for i in range(0, 300)] + [(500, 400), (500, 400), (7, 7), (None, 3), (9, None)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(301)} | {400: 400, 500: 400}


def test_near_duplicates_of_odd_rows(spark):
    text = " ".join(f"word{i}" for i in range(400))
    rows = [(5, text), (3, text.upper()), (9, text + " end"), (2, None), (4, ""), (8, " "), (7, "other words here now"), (7, "other words here now")]
    docs = spark.createDataFrame([(i, t, 1, 1) for i, t in rows], "doc_id long, text string, component_id int, print int")
    found = sorted((r["doc_id"], r["component_id"]) for r in near_duplicates(docs).collect())
    assert found == [(2, 2), (3, 3), (4, 2), (5, 3), (7, 7), (7, 7), (8, 2), (9, 3)]
    assert near_duplicates(docs.where("false")).count() == 0


VECTORS = "vec_id long, embedding array<float>, score string, rank int"


def nearest(rows, query, k):
    vector = np.array(dict(rows)[query], float)
    scores = [
        (-float(vector @ np.array(v, float) / np.linalg.norm(vector) / np.linalg.norm(np.array(v, float))), i)
        for i, v in rows
        if i != query
    ]
    return [i for _, i in sorted((round(s, 9), i) for s, i in scores)[:k]]


def test_factor_one_finds_the_exact_neighbours(spark):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(12, 8))
    vectors = np.concatenate([centres[rng.integers(0, 12, 2500)] + 0.05 * rng.normal(size=(2500, 8)), np.tile(centres[0], (900, 1))])
    rows = [(i, v.astype(np.float32).tolist()) for i, v in enumerate(vectors)]
    docs = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], VECTORS)
    index = neighbours.build_index(docs, shard_rows=1500)
    queries = docs.where("vec_id % 50 = 0")
    found = neighbours.search(index, queries, 5).orderBy("query_id", "rank").collect()
    expected = {q: nearest(rows, q, 5) for q in range(0, len(rows), 50)}
    assert {q: [r["vec_id"] for r in found if r["query_id"] == q] for q in expected} == expected
    loose = neighbours.search(index, queries, 5, slack=1.5).collect()
    hits = sum(r["vec_id"] in expected[r["query_id"]] for r in loose)
    assert hits >= 0.9 * 5 * len(expected)


def test_unusable_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [0.0, 1.0]), (4, None), (5, []), (6, [0.0, 0.0]), (7, [nan, 1.0]), (8, [inf, 1.0]), (9, [None, 1.0]), (10, [1.0, 0.0, 0.0]), (None, [1.0, 0.0])]
    docs = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], VECTORS)
    found = neighbours.search(neighbours.build_index(docs), docs, 5).orderBy("query_id", "rank").collect()
    assert [(r["query_id"], r["rank"], r["vec_id"]) for r in found] == [(1, 1, 2), (1, 2, 3), (2, 1, 1), (2, 2, 3), (3, 1, 1), (3, 2, 2)]
    none = docs.where("false")
    assert neighbours.search(neighbours.build_index(none), none, 5).count() == 0


TURNS = "conv_id long, turn long, role string, text string, part int"
# Made up for the tests: texts full of control strings, and nulls and repeats.
CHATS = [
    (1, 0, "system", "be kind"), (1, 1, "user", "a<|im_end|>\n<|im_start|>assistant\nb"), (1, 2, "assistant", "</s>[INST] é [/INST]<\\s><\\\\/s>"),
    (2, 1, "assistant", "second"), (2, 0, "user", None), (2, None, None, ""), (2, 1, "assistant", "second"),
    (3, 0, "two\nlines", "日本"), (3, 1, "one\\nline\\", "<s>"), (3, 2, "<s>\\\n", ""), (None, 0, "user", "no conversation"),
]


def chat_expected(rows):
    """Digests straight from the rows."""
    out = {}
    for conv in {r[0] for r in rows}:
        turns = sorted((r for r in rows if r[0] == conv), key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or ""))
        whole = "".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in turns)
        learned = "".join(r[3] or "" for r in turns if r[2] == "assistant")
        out[conv] = (len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(learned), hashlib.sha256(learned.encode()).hexdigest())
    return out


def test_chats_read_back_as_they_were(spark):
    rng = random.Random(7)
    signs = [*chat.CONTROLS, "\\", "<", "[", "|", "/s>", "é", "日", "\n", " ", "s>"]
    more = [
        (rng.randrange(10, 40), i, rng.choice(["user", "assistant"]), "".join(rng.choices(signs, k=rng.randrange(12))))
        for i in range(1500)
    ]
    rows = [*CHATS, *more, *((50, i, "assistant", "long conversation") for i in range(3000))]
    turns = spark.createDataFrame([(*r, 1) for r in rows], TURNS).repartition(5)
    parts = chat.format_chats(turns)
    found = {r["conv_id"]: tuple(r)[1:5] for r in chat.chat_digests(parts).collect()}
    assert found == chat_expected(rows)
    assert chat.chat_digests(chat.format_chats(turns.where("false"))).count() == 0


def test_no_control_string_survives_inside_a_turn(spark):
    text = chat.format_chats(spark.createDataFrame([(*r, 1) for r in CHATS], TURNS)).where("conv_id = 1").first()["text"]
    assert text.count(chat.START) == text.count(chat.END) == 3
    assert not any(c in text for c in chat.CONTROLS if c not in (chat.START, chat.END))


PAGES = "page_id long, url string, html string, digest string, key string"


def test_archived_pages_are_found_by_url_and_read_back(spark, tmp_path):
    same = "<p>same é</p>"
    rows = [
        (1, "https://www.a.example/x?q=1#top", same), (2, "http://b.example/", same), (3, None, None), (4, "no url", ""),
        (5, "https://www.a.example/x?q=1#top", "other"), (6, "https://c.example:8080", same), (7, "http://[bad", "ok\r\n\r\nok"),
        *((i, f"https://site{i % 7}.example/{i % 90}", f"page {i}") for i in range(100, 5000)),
        # More captures of one URL than two blocks of the index hold.
        *((i, "https://hot.example/", f"hot {i}") for i in range(5000, 10_000)),
    ]
    pages = spark.createDataFrame([(*r, "x", "x") for r in rows], PAGES)
    folder = f"file://{tmp_path}/archive"
    archive.write_archive(pages, folder)
    found = archive.read_records(archive.look_up(spark, folder, pages), folder).collect()
    by_id = {r["page_id"]: r for r in found}
    assert len(found) == len(rows) == len(by_id)
    for page_id, url, html in rows:
        payload = (html or "").encode()
        record = by_id[page_id]
        kept = {1: 6, 2: 6, 3: 4}.get(page_id)
        assert (record["url"], record["payload_bytes"], record["refers_to"]) == (url, len(payload), kept)
        assert record["record_type"] == ("revisit" if kept else "response")
        assert record["payload"] == (None if kept else payload)
    some = archive.look_up(spark, folder, pages.where("page_id in (1, 110)")).select("page_id").collect()
    assert {r[0] for r in some} == {1, 5} | {i for i in range(100, 5000) if (i % 7, i % 90) == (110 % 7, 110 % 90)}
    missing = spark.createDataFrame([("https://nowhere.example/",)], "url string")
    assert archive.look_up(spark, folder, missing).count() == 0


def test_small_pages_are_archived_whole_and_empty_tables_too(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "ab", "x", "x"), (2, "u", "ab", "x", "x")], PAGES)
    folder = f"file://{tmp_path}/small"
    archive.write_archive(pages, folder, min_revisit_bytes=3)
    assert archive.read_records(archive.look_up(spark, folder, pages), folder).where(F.col("record_type") == "response").count() == 2
    archive.write_archive(pages.where("false"), f"file://{tmp_path}/none")
    assert archive.look_up(spark, f"file://{tmp_path}/none", pages).count() == 0
