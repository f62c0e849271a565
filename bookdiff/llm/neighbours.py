"""Nearest neighbours by cosine, with a vantage-point tree per shard.

Vectors are scaled to length one, where the largest cosine is the smallest
distance. Each node of a tree keeps one vector, the vantage point, and the range of
distances from it to each half of the others. By the triangle inequality a half
whose range lies further from the query's own distance than its best finds so far
holds nothing nearer. The slack factor widens that gap: one gives exact results,
more skips halves that hold little, at some loss of recall.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookdiff.llm.common import cut

SHARD_ROWS = 8192
LEAF_ROWS = 256
QUERY_BLOCK = 2048
FOUND = "query_id long, vec_id long, score double"
# Rounding of distances between vectors of length one.
ROUNDING = 1e-6


def build_index(vectors: DataFrame, shard_rows: int = SHARD_ROWS, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """One row per shard: ``size`` (the vectors' length), ``shard`` and the ``tree`` as bytes.

    Every usable vector is in one shard. Null, empty and zero vectors and those with
    null or non-finite components are left out, and so are rows without an id.
    """
    rows = _usable(vectors, id_column, vector_column)
    shards = max(1, math.ceil(rows.count() / shard_rows))
    placed = rows.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))
    return cut(placed.groupBy("size", "shard").applyInArrow(_build, "size int, shard int, tree binary"))


def search(
    index: DataFrame, queries: DataFrame, k: int = 5, slack: float = 1.0, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """The ``k`` nearest found for each query: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    The score is the cosine of the original vectors in double precision; ties go to
    the smaller id. A query's own id is no candidate, nor are vectors of another
    length. Queries that no index would take have no row; repeated ones count once.
    """
    rows = _usable(queries, id_column, vector_column).dropDuplicates(["id"])
    blocks = max(1, math.ceil(rows.count() / QUERY_BLOCK))
    grouped = (
        rows.groupBy("size", F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"))
        .agg(F.collect_list(F.struct("id", "vector")).alias("queries"))
        .join(index.groupBy("size").agg(F.collect_set("shard").alias("shards")), "size")
        .select("size", F.explode("shards").alias("shard"), "queries")
    )
    found = grouped.join(index, ["size", "shard"]).select("tree", "queries").mapInArrow(lambda b: _search(b, k, slack), FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    vector: Column = F.col(vector_column).cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        vectors.select(F.col(id_column).cast("long").alias("id"), vector.alias("vector"))
        .where(F.col("id").isNotNull() & F.col("vector").isNotNull())
        .where(finite & F.exists("vector", lambda x: x != 0))
        .withColumn("size", F.size("vector"))
    )


def _build(group: pa.Table) -> pa.Table:
    size, shard = group["size"][0].as_py(), group["shard"][0].as_py()
    ids = group["id"].to_numpy()
    vectors = group["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(ids), size)
    return pa.table(
        {"size": pa.array([size], pa.int32()), "shard": pa.array([shard], pa.int32()), "tree": [Tree.build(ids, vectors).to_bytes()]}
    )


def _search(batches: Iterator[pa.RecordBatch], k: int, slack: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for tree, queries in zip(batch["tree"], batch["queries"]):
            rows = queries.values
            ids = rows.field("id").to_numpy()
            vectors = rows.field("vector").flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)
            at, near, score = Tree.from_bytes(tree.as_py()).search(ids, vectors, k, slack)
            yield pa.record_batch({"query_id": ids[at], "vec_id": near, "score": score})


class Tree:
    """A vantage-point tree over the distinct vectors of a shard.

    Equal vectors share an entry, whose ids are sorted, so that a vector repeated very
    often neither deepens the tree nor lengthens a search. Entries lie in tree order:
    a node's own entry, then its near half, then its far half.
    """

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, first: np.ndarray, ranges: np.ndarray):
        self.vectors, self.ids, self.first, self.ranges = vectors, ids, first, ranges
        self.unit = _unit(vectors)
        # The smallest id of each entry; the last is for places not filled yet, whose entry is -1.
        self.smallest = np.append(ids[first[:-1]], np.iinfo(np.int64).max)

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray) -> Tree:
        order = np.argsort(ids, kind="stable")
        ids, vectors = ids[order], np.ascontiguousarray(vectors[order]) + 0.0  # -0.0 becomes 0.0
        rows = vectors.view(np.dtype((np.void, vectors.itemsize * vectors.shape[1]))).ravel()
        _, start, entry = np.unique(rows, return_index=True, return_inverse=True)
        unit, ranges = _unit(vectors[start]), np.zeros((len(start), 4))
        place = np.arange(len(start))
        todo = [(0, len(start))]
        while todo:
            a, b = todo.pop()
            if b - a <= LEAF_ROWS:
                continue
            # The entry furthest from an arbitrary one sees the others at the most different distances.
            far = a + int(np.argmin(unit[place[a:b]] @ unit[place[a]]))
            place[[a, far]] = place[[far, a]]
            distances = _distance(unit[place[a + 1 : b]] @ unit[place[a]])
            order = np.argsort(distances, kind="stable")
            place[a + 1 : b], distances = place[a + 1 : b][order], distances[order]
            half = _half(a, b)
            near, rest = distances[: half - a - 1], distances[half - a - 1 :]
            ranges[a] = near[0], near[-1], rest[0], rest[-1]
            todo += [(a + 1, half), (half, b)]
        moved = np.empty_like(place)
        moved[place] = np.arange(len(place))
        entry = moved[entry]
        by_entry = np.argsort(entry, kind="stable")
        first = np.searchsorted(entry[by_entry], np.arange(len(start) + 1))
        return cls(vectors[start[place]], ids[by_entry], first, ranges)

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, vectors=self.vectors, ids=self.ids, first=self.first, ranges=self.ranges)
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> Tree:
        with np.load(io.BytesIO(data), allow_pickle=False) as parts:
            return cls(**{name: parts[name] for name in parts.files})

    def search(self, ids: np.ndarray, vectors: np.ndarray, k: int, slack: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query number, vector id and score of the ``k`` nearest to each query, in no order.

        All queries go down the tree together, each as far as it has to.
        """
        self.queries, self.slack = _unit(vectors), slack
        # One more than asked for, as the query's own entry may be among them.
        self.best = np.full((len(ids), k + 1), np.inf)
        self.entry = np.full((len(ids), k + 1), -1)
        everyone = np.arange(len(ids))
        seen = np.full(len(ids), -1)
        self._descend(everyone, 0, len(self.unit), seen)
        self._visit(everyone, 0, len(self.unit), seen)
        at, slot = np.nonzero(self.entry >= 0)
        entry = self.entry[at, slot]
        number = np.minimum(self.first[entry + 1] - self.first[entry], k + 1)
        score = _cosine(vectors[at], self.vectors[entry])
        place = np.repeat(self.first[entry] - np.cumsum(number) + number, number) + np.arange(number.sum())
        at, near, score = np.repeat(at, number), self.ids[place], np.repeat(score, number)
        other = near != ids[at]
        at, near, score = at[other], near[other], score[other]
        order = np.lexsort((near, -score, at))
        at, near, score = at[order], near[order], score[order]
        rank = np.arange(len(at)) - np.searchsorted(at, at)
        return at[rank < k], near[rank < k], score[rank < k]

    def _descend(self, who: np.ndarray, a: int, b: int, seen: np.ndarray) -> None:
        """Take each query to the leaf it belongs to, for a first bound on its distances."""
        if not len(who):
            return
        if b - a <= LEAF_ROWS:
            seen[who] = a
            self._compare(who, a, b)
            return
        near = _distance(self.queries[who] @ self.unit[a]) <= (self.ranges[a, 1] + self.ranges[a, 2]) / 2
        half = _half(a, b)
        self._descend(who[near], a + 1, half, seen)
        self._descend(who[~near], half, b, seen)

    def _visit(self, who: np.ndarray, a: int, b: int, seen: np.ndarray) -> None:
        if not len(who):
            return
        if b - a <= LEAF_ROWS:
            self._compare(who[seen[who] != a], a, b)
            return
        self._compare(who, a, a + 1)
        distance = _distance(self.queries[who] @ self.unit[a])
        half = _half(a, b)
        for (low, high), start, end in ((self.ranges[a, :2], a + 1, half), (self.ranges[a, 2:], half, b)):
            gap = np.maximum(low - distance, distance - high) - ROUNDING
            self._visit(who[gap * self.slack <= self.best[who, -1]], start, end, seen)

    def _compare(self, who: np.ndarray, a: int, b: int) -> None:
        """Put the entries from ``a`` to ``b`` among the best of each query; ties go to the smaller first id."""
        distances = _distance(self.queries[who] @ self.unit[a:b].T)
        better = (distances <= self.best[who, -1:]).any(1)
        who, distances = who[better], distances[better]
        if not len(who):
            return
        both = np.hstack([self.best[who], distances])
        entry = np.hstack([self.entry[who], np.broadcast_to(np.arange(a, b), distances.shape)])
        order = np.lexsort((self.smallest[entry], both), axis=-1)[:, : self.best.shape[1]]
        self.best[who] = np.take_along_axis(both, order, 1)
        self.entry[who] = np.take_along_axis(entry, order, 1)


def _half(a: int, b: int) -> int:
    return (a + 1 + b) // 2


def _unit(vectors: np.ndarray) -> np.ndarray:
    # Dividing by the largest component first keeps very large and small ones in range.
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(1, keepdims=True))


def _distance(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def _cosine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row by row, summed in the same order wherever a row stands."""
    return (a * b).sum(1) / np.sqrt((a * a).sum(1)) / np.sqrt((b * b).sum(1))
