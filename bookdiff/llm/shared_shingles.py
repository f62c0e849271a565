"""Groups of documents that share most of their word shingles, by an exact set join.

Each document is the set of its distinct shingles, in one order for all: rare ones
first. Two sets similar enough share one of their first shingles, so an inverted
index on those finds every pair. Two relations between sets save most of the work:

- Positions. Before their first common shingle two sets differ, so a late position
  leaves too little to share. The lists of the index are cut into blocks by position,
  and blocks that are too late for each other never meet.
- Answers. What is asked for are groups, and a set that is linked to another takes
  over its group. So every set is first compared with a few others of its lists
  only. After that most lists hold one group, and just the entries outside it are
  compared with the rest of the list.

A pair is first judged by a sketch that never overstates how much two sets differ,
then by the texts themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookdiff.llm.common import stored
from bookdiff.llm.components import connected_components

# Counters of how frequent shingles are; several shingles may share one.
COUNTERS = 1 << 20
SLICE = 1 << 12
# Others in each list that every set is compared with first.
FIRST_COMPARED = 3
# An odd number with well-spread bits: 2**64 divided by the golden ratio.
MIXER = np.uint64(0x9E3779B97F4A7C15)
# 64-bit words of a set's sketch.
SKETCH_WORDS = 16
MEASURED = "id long, size int, digest binary, sketch array<long>, slice int, counts binary"


def overlapping_documents(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per document: its id, ``n_shingles`` (distinct ones) and ``component_id``.

    Two documents are linked if they share at least ``min_percent`` of all distinct
    shingles of both. The component is the smallest id that a document reaches over
    links, its own included. Words are runs without ASCII white space, A-Z in lower
    case; a text of fewer words than a shingle is one shingle. Null texts and those
    without words are linked with nothing. Rows that share an id are one document: its
    links are those of all its texts. Rows without an id belong to the documents with
    the same shingles, if any, but link no others. Other columns are ignored.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("binary").alias("text"))
    measured = stored(texts.mapInArrow(lambda batches: _measure(batches, shingle_words), MEASURED))
    sets = measured.where("slice is null").select("id", "size", "digest", "sketch")
    # Copies count once: the smallest id stands for all documents of the same set.
    classes = sets.where("size > 0").groupBy("digest").agg(F.min("id").alias("first"))
    classed = sets.join(classes, "digest", "left").select("id", "size", "first")
    copies = stored(classed.groupBy("id").agg(F.bool_or(F.col("first") == F.col("id")).alias("own")).where("not own").select("id"))
    single = texts.where("id is not null").join(copies, "id", "left_anti")

    lists = _lists(single, _frequencies(measured), shingle_words, min_percent)
    pairs = None
    for turn in range(FIRST_COMPARED):
        some = _pairs_with_one(lists, turn, min_percent)
        pairs = some if pairs is None else pairs.union(some)
    several = classed.groupBy("id").agg(F.min("first").alias("a"), F.max("first").alias("b")).where("a != b")
    links = stored(several.select("a", "b").union(several.select("id", "a")).union(several.select("id", "b")))
    # Once with the nearest of those first compared; what they leave apart is found in the lists.
    some = _nearest(_alike(pairs, sets, min_percent).select("*", F.col("a").alias("a_group"), F.col("b").alias("b_group")), 2)
    links = stored(links.union(_linked(some, single, shingle_words, min_percent)))
    groups = connected_components(links)
    across = _pairs_across(lists, sets, groups, min_percent)
    groups = _join_groups(across, links, groups, single, shingle_words, min_percent)
    return classed.join(groups, F.col("first") == F.col("node"), "left").select(
        F.col("id").alias(id_column),
        F.col("size").cast("long").alias("n_shingles"),
        F.coalesce("component", "first", "id").alias("component_id"),
    )


def shingles(text: bytes | None, shingle_words: int) -> np.ndarray:
    """The distinct shingles of a UTF-8 text as sorted 64-bit values."""
    # On bytes, lower() and split() change and cut at ASCII only.
    words = (text or b"").lower().split()
    if 0 < len(words) < shingle_words:
        words, shingle_words = [b" ".join(words)], 1
    count = max(0, len(words) - shingle_words + 1)
    # Each word is hashed once; a shingle's value mixes those of its words in their order.
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    values = hashed[:count].copy()
    for i in range(1, shingle_words):
        values = (values ^ (values >> np.uint64(32))) * MIXER + hashed[i : i + count]
    values.sort()
    return values[np.append(True, values[1:] != values[:-1])] if count else values


def _counter(values: np.ndarray) -> np.ndarray:
    return (values >> np.uint64(44)).astype(np.int64)


def _measure(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    """A row per document with its set's size, digest and sketch; last, how often the task met which shingles."""
    counts = np.zeros(COUNTERS, np.int32)
    schema = pa.schema([("id", pa.int64()), ("size", pa.int32()), ("digest", pa.binary()), ("sketch", pa.list_(pa.int64())), ("slice", pa.int32()), ("counts", pa.binary())])
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["id"].to_pylist(), batch["text"]):
            values = shingles(text.as_py(), shingle_words)
            np.add.at(counts, _counter(values), 1)
            digest = xxhash.xxh3_128_digest(values.tobytes()) if len(values) else None
            rows.append((doc_id, len(values), digest, sketch(values), None, None))
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)] if rows else [[]] * 6, schema=schema)
    for first in range(0, COUNTERS, SLICE):
        part = counts[first : first + SLICE]
        if part.any():
            yield pa.record_batch([[None], [None], [None], [None], [first // SLICE], [part.tobytes()]], schema=schema)


def _frequencies(measured: DataFrame) -> np.ndarray:
    """About how often each shingle occurs in all documents, by its counter."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch["slice"].to_pylist(), batch["counts"]):
                total[part] = total.get(part, 0) + np.frombuffer(counts.as_py(), np.int32).astype(np.int64)
        if total:
            yield pa.record_batch({"slice": pa.array(list(total), pa.int32()), "counts": [c.tobytes() for c in total.values()]})

    slices = measured.where("slice is not null").select("slice", "counts").repartition("slice")
    frequency = np.zeros(COUNTERS, np.int64)
    for part, counts in slices.mapInArrow(add_up, "slice int, counts binary").collect():
        frequency[part * SLICE : (part + 1) * SLICE] = np.frombuffer(counts, np.int64)
    return frequency


def _lists(texts: DataFrame, frequency: np.ndarray, shingle_words: int, min_percent: int) -> DataFrame:
    """The index: shingle ``token``, document ``id``, its ``size`` and the token's place ``at`` in it.

    Holds the first shingles of each set, as many as any similar set must share one of.
    Shingles that only one set has are left out.
    """

    @F.arrow_udf("struct<size: int, tokens: array<long>>")
    def first_shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            sizes, tokens = [], []
            for text in column:
                values = shingles(text.as_py(), shingle_words)
                kept = len(values) - -(-min_percent * len(values) // 100) + 1 if len(values) else 0
                order = np.lexsort((values, frequency[_counter(values)]))[:kept]
                sizes.append(len(values))
                tokens.append(values[order].view(np.int64))
            yield pa.StructArray.from_arrays([pa.array(sizes, pa.int32()), pa.array(tokens, pa.list_(pa.int64()))], ["size", "tokens"])

    # Read twice below, so the texts are gone through once.
    found = stored(texts.select("id", first_shingles("text").alias("set")))
    entries = found.select("id", "set.size", F.posexplode("set.tokens").alias("at", "token"))
    shared = stored(entries.groupBy("token").count().where("count > 1").select("token"))
    return stored(entries.join(shared, "token"))


def _can_match(a: str, b: str, min_percent: int) -> Column:
    """Whether two entries of a list leave enough to share, if theirs is the first common shingle."""
    sizes = F.col(f"{a}.size") + F.col(f"{b}.size")
    left = F.least(F.col(f"{a}.size") - F.col(f"{a}.at"), F.col(f"{b}.size") - F.col(f"{b}.at"))
    return (F.col(f"{a}.id") != F.col(f"{b}.id")) & (left * (100 + min_percent) >= sizes * min_percent)


def _pair(a: str, b: str) -> list[Column]:
    ids = F.col(f"{a}.id"), F.col(f"{b}.id")
    return [F.least(*ids).alias("a"), F.greatest(*ids).alias("b")]


def _pairs_with_one(lists: DataFrame, turn: int, min_percent: int) -> DataFrame:
    """Every entry with one other of its list, the same for all; another one each turn."""
    early = F.col("at") * (100 + min_percent) <= F.col("size") * (100 - min_percent)
    one = F.min(F.struct(F.xxhash64("id", F.lit(turn)), "id", "size", "at")).alias("y")
    chosen = lists.where(early).groupBy("token").agg(one)
    return lists.alias("x").join(chosen, "token").where(_can_match("x", "y", min_percent)).select(*_pair("x", "y"))


def _pairs_across(lists: DataFrame, sets: DataFrame, groups: DataFrame, min_percent: int) -> DataFrame:
    """Pairs from the same list but different groups that sketches don't rule out, with their ``distance``.

    One group of each list is left to be found by the others, so a list that
    is all one group, or nearly so, costs no more than its length.
    """
    # Positions as shares of the size; on average those of a pair are at most ``late``.
    late = (100 - min_percent) / (100 + min_percent)
    share = F.col("at") / F.col("size")
    grouped = lists.join(groups, lists.id == groups.node, "left").select(
        "token", "id", "size", "at", F.coalesce("component", "id").alias("group"), F.floor(2 * share / late).alias("block")
    )
    main = grouped.groupBy("token").agg(
        F.min(F.struct(F.xxhash64("id"), "group")).getField("group").alias("main"), F.min("group").alias("low"), F.max("group").alias("high")
    )
    mixed = grouped.join(main.where("low != high").select("token", "main"), "token")
    mixed = stored(mixed.join(sets.select("id", "sketch").dropDuplicates(["id"]), "id"))
    # How late the partner's share may be, its size being within min_percent of this one's.
    ratio = F.when(share < late, 100 / min_percent).otherwise(min_percent / 100)
    latest = F.floor(2 * (late + (late - share) * ratio) / late + 1e-9)
    others = mixed.where("`group` != main").drop("block").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), latest)))
    met = others.alias("x").join(
        mixed.alias("y"),
        (F.col("x.token") == F.col("y.token"))
        & (F.col("x.block") == F.col("y.block"))
        & (F.col("x.group") != F.col("y.group"))
        & _can_match("x", "y", min_percent)
        & _may_share("x", "y", min_percent),
    )
    return stored(met.select(*_pair("x", "y"), _distance("x", "y").alias("distance")).distinct())


def sketch(values: np.ndarray) -> np.ndarray:
    """For each of 1,024 bits, whether an odd number of shingles fall on it.

    The bits in which two sketches differ are at most the shingles in which the sets do.
    """
    bits = 64 * SKETCH_WORDS
    counts = np.bincount((values & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits(counts & 1, bitorder="little").view(np.int64)


def _distance(a: str, b: str) -> Column:
    """In how many bits the sketches of two aliased rows differ."""
    words = (F.bit_count(F.col(f"{a}.sketch")[i].bitwiseXOR(F.col(f"{b}.sketch")[i])) for i in range(SKETCH_WORDS))
    return reduce(add, words)


def _may_share(a: str, b: str, min_percent: int) -> Column:
    """Whether the sketches of two aliased rows leave enough shingles to share."""
    sizes = F.col(f"{a}.size") + F.col(f"{b}.size")
    return (sizes - _distance(a, b)) * (100 + min_percent) >= 2 * min_percent * sizes


def _alike(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """The distinct pairs ``(a, b)`` whose sketches don't rule them out, with the sketches' ``distance``."""
    sets = sets.select("id", "size", "sketch")
    met = pairs.distinct().join(sets.alias("x"), F.col("a") == F.col("x.id")).join(sets.alias("y"), F.col("b") == F.col("y.id"))
    return stored(met.where(_may_share("x", "y", min_percent)).select("a", "b", _distance("x", "y").alias("distance")))


def _join_groups(
    candidates: DataFrame, links: DataFrame, groups: DataFrame, texts: DataFrame, shingle_words: int, min_percent: int
) -> DataFrame:
    """The ``groups`` of ``links``, joined by all true links among ``candidates``.

    Each round compares the texts of every group's nearest candidates beyond the group,
    then more and more of them, until all candidates lie inside a group or turned out
    too different.
    """
    texts = stored(texts.join(candidates.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "id"))
    nearest = 8
    while True:
        for end in ("a", "b"):
            group = groups.select(F.col("node").alias(end), F.col("component").alias(f"{end}_group"))
            candidates = candidates.join(group, end, "left").withColumn(f"{end}_group", F.coalesce(f"{end}_group", end))
        candidates = stored(candidates.where("a_group != b_group").select("a", "b", "distance", "a_group", "b_group"))
        if candidates.isEmpty():
            return groups
        tried = stored(_nearest(candidates, nearest))
        found = stored(_linked(tried, texts, shingle_words, min_percent))
        if not found.isEmpty():
            links = links.union(found)
            groups = connected_components(links)
        candidates = candidates.join(tried, ["a", "b"], "left_anti").select("a", "b", "distance")
        nearest *= 8


def _nearest(candidates: DataFrame, number: int) -> DataFrame:
    """The pairs that are among the ``number`` nearest of either end's group."""
    by_group = Window.partitionBy("group").orderBy("distance", "a", "b")
    ranked = candidates.withColumn("group", F.explode(F.array("a_group", "b_group"))).withColumn("rank", F.row_number().over(by_group))
    return ranked.where(F.col("rank") <= number).select("a", "b").distinct()


def _linked(pairs: DataFrame, texts: DataFrame, shingle_words: int, min_percent: int) -> DataFrame:
    """The pairs whose texts share enough shingles."""

    @F.arrow_udf("boolean")
    def share_enough(a: pa.Array, b: pa.Array) -> pa.Array:
        found = []
        for x, y in zip(a, b):
            x, y = shingles(x.as_py(), shingle_words), shingles(y.as_py(), shingle_words)
            common = len(np.intersect1d(x, y, assume_unique=True))
            found.append(100 * common >= min_percent * (len(x) + len(y) - common))
        return pa.array(found)

    first, second = (texts.select(F.col("id").alias(end), F.col("text").alias(f"{end}_text")) for end in ("a", "b"))
    return pairs.join(first, "a").join(second, "b").where(share_enough("a_text", "b_text")).select("a", "b")
