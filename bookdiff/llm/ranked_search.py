"""Ranked search: the documents that best match each query text, by the best position algorithm.

Every task turns the documents it reads into lists, one per word, of the documents
that hold it, by falling impact. A query reads the lists of its words side by side
from the top. Each document met is looked up directly in the other lists too, which
gives its full score and marks its places there as seen. The best position of a list
is where its unbroken run of seen places ends. No document unseen so far can score
more than the impacts there add up to, so a query stops once that is strictly below
its k-th best score.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookdiff.llm.common import cut

# Characters of query texts searched for at once; more take several passes.
QUERY_CHARS = 16_000_000
# Documents, and entries of their lists, held in memory at once.
SHARD_DOCS = 50_000
SHARD_ENTRIES = 5_000_000
# Stands for a missing document id.
NO_ID = (1 << 63) - 1
POSTINGS = "doc_id long, words long, terms array<int>, times array<int>"
FOUND = "item_id long, doc_id long, score long"
# All ASCII characters but letters and digits part words; only A-Z have a lower case here.
PLAIN = bytes(ord(" ") if c < 128 and not chr(c).isalnum() else c for c in range(256)).lower()


def words(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text: runs of letters, digits and all characters beyond ASCII."""
    return (text or b"").translate(PLAIN).split()


def search(
    docs: DataFrame,
    items: DataFrame,
    k: int = 50,
    query_chars: int = QUERY_CHARS,
    shard_docs: int = SHARD_DOCS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """The ``k`` best documents for each item: ``item_id``, ``rank`` from 1, the document's id and ``score``.

    ``items`` has ``item_id`` and ``text``; rows that share an id make one query. A
    word counts once per query, and more the fewer documents hold it and the larger
    its share of the document. Scores are integers and the same at any partitioning;
    equal ones go by ascending id, a missing id last. Documents without a word of the item are not
    returned, so null and empty texts have no rows on either side. Repeated document
    rows count and are returned as often as they occur.
    """
    doc_id = F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID))
    texts = docs.select(doc_id.alias("doc_id"), F.col(text_column).cast("binary").alias("text"))
    found = None
    for queries in _query_blocks(items, query_chars):
        rows = _search_block(texts, queries, k, shard_docs)
        found = rows if found is None else found.union(cut(rows))
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias(id_column), "score")


def _query_blocks(items: DataFrame, query_chars: int) -> Iterator[dict[int | None, set[bytes]]]:
    """The words of each item, in blocks of about ``query_chars`` characters; at least one block."""
    items = items.select(F.col("item_id").cast("long"), F.col("text").cast("binary").alias("text")).distinct()
    size = items.agg(F.sum(F.length("text").cast("long"))).first()[0] or 0
    blocks = max(1, math.ceil(size / query_chars))
    for block in range(blocks):
        queries: dict[int | None, set[bytes]] = {}
        for item_id, text in items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect():
            queries.setdefault(item_id, set()).update(words(text))
        yield queries


def _search_block(texts: DataFrame, queries: dict[int | None, set[bytes]], k: int, shard_docs: int) -> DataFrame:
    terms = {term: n for n, term in enumerate(sorted(set().union(*queries.values())))}
    postings = cut(texts.mapInArrow(lambda batches: _postings(batches, terms), POSTINGS))
    number, length = postings.where("words > 0").agg(F.count("*"), F.sum("words")).first()
    holders = postings.select(F.explode("terms").alias("term")).groupBy("term").count()
    weights = np.zeros(len(terms), np.int64)
    for term, count in holders.collect():
        weights[term] = math.floor(1000 * math.log((2 * number + 2) / (2 * count + 1)))
    wanted = [(item, np.array(sorted(terms[t] for t in query), np.int64)) for item, query in queries.items()]
    return postings.where(F.size("terms") > 0).mapInArrow(
        lambda batches: _best_of_shards(batches, wanted, weights, number, length, k, shard_docs), FOUND
    )


def _postings(batches: Iterator[pa.RecordBatch], terms: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """Per document its number of words, and how often it holds each of the given terms."""
    for batch in batches:
        length, found, times = [], [], []
        for text in batch["text"]:
            held = words(text.as_py())
            counts = Counter(filter(terms.__contains__, held))
            length.append(len(held))
            found.append([terms[t] for t in counts])
            times.append(list(counts.values()))
        columns = [batch["doc_id"], pa.array(length, pa.int64()), pa.array(found, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int32()))]
        yield pa.record_batch(columns, ["doc_id", "words", "terms", "times"])


def _best_of_shards(
    batches: Iterator[pa.RecordBatch],
    queries: list[tuple[int | None, np.ndarray]],
    weights: np.ndarray,
    number: int,
    length: int,
    k: int,
    shard_docs: int,
) -> Iterator[pa.RecordBatch]:
    """The ``k`` best of all documents of this task for each query."""
    best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in queries]

    def look(shard: list[pa.RecordBatch]) -> None:
        lists = ImpactLists(pa.Table.from_batches(shard), number, length)
        for n, (_, terms) in enumerate(queries):
            best[n] = lists.best(terms, weights[terms], k, *best[n])

    shard: list[pa.RecordBatch] = []
    docs = entries = 0
    for batch in batches:
        shard.append(batch)
        docs, entries = docs + len(batch), entries + len(batch["terms"].flatten())
        if docs >= shard_docs or entries >= SHARD_ENTRIES:
            look(shard)
            shard, docs, entries = [], 0, 0
    if shard:
        look(shard)
    for (item, _), (scores, ids) in zip(queries, best):
        if len(ids):
            yield pa.record_batch([pa.array([item] * len(ids), pa.int64()), ids, scores], ["item_id", "doc_id", "score"])


class ImpactLists:
    """For each word the documents that hold it, by falling impact, and again by document for direct access."""

    def __init__(self, postings: pa.Table, number: int, length: int):
        terms, times = (postings[c].combine_chunks() for c in ("terms", "times"))
        self.ids = postings["doc_id"].to_numpy()
        held = np.diff(terms.offsets.to_numpy())
        doc = np.repeat(np.arange(len(held)), held)
        term, times = terms.flatten().to_numpy().astype(np.int64), times.flatten().to_numpy().astype(np.int64)
        # Words of long documents count less.
        norm = 50 + 50 * postings["words"].to_numpy() * number // length
        impact = 1_000_000_000 * times // (1000 * times + 20 * norm[doc])
        ranked = np.lexsort((doc, -impact, term))
        self.doc, self.impact = doc[ranked], impact[ranked]
        term = term[ranked]
        self.first = np.searchsorted(term, np.arange(term.max() + 2 if len(term) else 1))
        by_doc = np.lexsort((self.doc, term))
        self.place, self.by_doc = by_doc, self.doc[by_doc]

    def best(
        self, terms: np.ndarray, weights: np.ndarray, k: int, scores: np.ndarray, ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the ``k`` best, those given (of earlier documents) included."""
        here = (terms < len(self.first) - 1) & (weights > 0)
        spans = [(self.first[t], self.first[t + 1], w) for t, w in zip(terms[here], weights[here])]
        spans = [(a, b, w) for a, b, w in spans if a < b]
        met = np.zeros(len(self.ids), bool)
        seen = [np.zeros(b - a + 1, bool) for a, b, _ in spans]
        position = [0] * len(spans)
        depth, step = 0, k
        while spans:
            fresh = np.unique(np.concatenate([self.doc[a + depth : min(b, a + depth + step)] for a, b, _ in spans]))
            fresh = fresh[~met[fresh]]
            met[fresh] = True
            total = np.zeros(len(fresh), np.int64)
            unseen = 0
            for n, (a, b, weight) in enumerate(spans):
                at = np.minimum(a + np.searchsorted(self.by_doc[a:b], fresh), b - 1)
                holds = self.by_doc[at] == fresh
                place = self.place[at[holds]]
                total[holds] += weight * self.impact[place]
                seen[n][place - a] = True
                # The entry past the end is never seen, so the run always ends.
                position[n] += int(np.argmin(seen[n][position[n] :]))
                if a + position[n] < b:
                    unseen += int(weight * self.impact[a + position[n]])
            scores, ids = np.append(scores, total), np.append(ids, self.ids[fresh])
            kept = np.lexsort((ids, -scores))[:k]
            scores, ids = scores[kept], ids[kept]
            if unseen == 0 or (len(ids) == k and unseen < scores[-1]):
                break
            depth, step = depth + step, 2 * step
        return scores[scores > 0], ids[scores > 0]
