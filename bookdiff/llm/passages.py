"""Passages of benchmark items inside documents, up to a share of edits.

Candidates come from the q-gram lemma: an item of m characters that occurs with k
edits shares at least ``m - q + 1 - k * q`` of its q-grams with the place, all
near one diagonal (place in the text minus place in the item). Shared q-grams are
counted in bands of diagonals that overlap, so that some band holds them all.
Bands that reach the bound are verified by an alignment inside the band. Short items
have shorter q-grams, so that the bound is at least one for items of any length.
"""

from __future__ import annotations

import math
from bisect import bisect
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookdiff.llm.common import cut

# Characters of a q-gram: the most that the length of the item and its edits allow.
GRAM_CHARS = (8, 4, 2, 1)
MAX_EDITS = 0.1
# A q-gram at more places of the benchmark than this is counted only for items that need it.
COMMON = 16
# Characters of benchmark items searched for at once; larger benchmarks take several passes.
ITEM_CHARS = 4_000_000
# Texts are searched in runs of about this many characters.
RUN = 1 << 20
FACTOR = 0x9E3779B1
STEP = 1 << 32  # one edit, above the bits that hold where an alignment starts
MATCHES = "array<struct<item_id: long, start: int, end: int, edits: int>>"


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    max_edits: float = MAX_EDITS,
    item_chars: int = ITEM_CHARS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per passage found: the document's id, ``item_id``, ``start``, ``end`` and ``edits``.

    ``benchmark`` has ``item_id`` and ``text``. An item occurs where at most
    ``max_edits`` of its characters are inserted, deleted or replaced; upper and
    lower case and kinds of white space are alike. That holds for items of any length,
    so leave out those too short to tell anything; null and empty ones occur nowhere.
    Documents without a passage, null and empty texts have no row; repeated documents
    and items have rows each.
    """
    found = None
    blocks = _blocks(benchmark, item_chars)
    for items in blocks:
        rows = docs.select(F.col(id_column), F.explode(matches(text_column, items, max_edits)).alias("match"))
        rows = rows.select(id_column, "match.*")
        if blocks.count > 1:
            rows = cut(rows)
        found = rows if found is None else found.union(rows)
    return found


def without_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    max_edits: float = MAX_EDITS,
    item_chars: int = ITEM_CHARS,
    text_column: str = "text",
) -> DataFrame:
    """The documents, with all their columns, in which no benchmark item occurs."""
    blocks = _blocks(benchmark, item_chars)
    for items in blocks:
        docs = docs.where(F.size(matches(text_column, items, max_edits)) == 0)
        if blocks.count > 1:
            docs = cut(docs)
    return docs


class _blocks:
    """The benchmark's items in lists of a bounded size, fetched one at a time."""

    def __init__(self, benchmark: DataFrame, item_chars: int):
        self.items = benchmark.where(F.length("text") > 0).select(F.col("item_id").cast("long"), "text")
        chars = self.items.agg(F.sum(F.length("text").cast("long"))).first()[0] or 0
        self.count = max(1, math.ceil(chars / item_chars))

    def __iter__(self) -> Iterator[list[tuple[int, str]]]:
        block = F.pmod(F.xxhash64("item_id", "text"), F.lit(self.count))
        for i in range(self.count):
            yield [tuple(row) for row in self.items.where(block == i).collect()]


def matches(text: Column | str, items: list[tuple[int, str]], max_edits: float = MAX_EDITS) -> Column:
    """Where ``items`` occur in each whole text, by place; code points, end exclusive."""

    @F.arrow_udf(MATCHES)
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = PassageIndex(items, max_edits)
        fields = [("item_id", pa.int64()), ("start", pa.int32()), ("end", pa.int32()), ("edits", pa.int32())]
        for texts in batches:
            found: list[list[tuple[int, int, int, int]]] = []
            run, chars = [], 0
            for text in texts:
                run.append(text.as_py() or "")
                chars += len(run[-1])
                if chars >= RUN:
                    found += index.search(run)
                    run, chars = [], 0
            found += index.search(run)
            yield pa.array(
                [[dict(zip(("item_id", "start", "end", "edits"), m)) for m in rows] for rows in found],
                pa.list_(pa.struct(fields)),
            )

    return of(text)


class PassageIndex:
    """All items, by the length of their q-grams."""

    def __init__(self, items: list[tuple[int, str]], max_edits: float = MAX_EDITS):
        parts = defaultdict(list)
        for item in items:
            size, edits = len(item[1]), int(max_edits * len(item[1]))
            q = next((q for q in GRAM_CHARS if size - q + 1 - q * edits >= 1), None)
            if q:
                parts[q].append(item)
        self.parts = [_GramIndex(part, max_edits, q) for q, part in parts.items()]

    def search(self, texts: list[str]) -> list[list[tuple[int, int, int, int]]]:
        """``(item id, start, end, edits)`` of every occurrence, for each text."""
        found: list[list[tuple[int, int, int, int]]] = [[] for _ in texts]
        folded = [fold(t) for t in texts]
        codes = _codes("\0".join(folded))
        starts = np.cumsum([0, *(len(t) + 1 for t in folded)])
        for part in self.parts:
            for text, match in part.search(folded, codes, starts):
                found[text].append(match)
        return [_distinct(rows) for rows in found]


class _GramIndex:
    """The q-grams of items, by value."""

    def __init__(self, items: list[tuple[int, str]], max_edits: float, q: int):
        self.q = q
        self.ids = [i for i, _ in items]
        self.texts = [fold(t) for _, t in items]
        sizes = np.array([len(t) for t in self.texts], np.int64)
        self.edits = (max_edits * sizes).astype(np.int64)
        grams = [_grams(_codes(t), q) for t in self.texts]
        values = np.concatenate([*grams, np.empty(0, np.uint32)])
        item = np.repeat(np.arange(len(items)), [len(g) for g in grams])
        offset = np.concatenate([*(np.arange(len(g)) for g in grams), np.empty(0, np.int64)])
        _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
        # Each edit spoils at most q q-grams, so leaving out common ones keeps the bound if enough are left.
        rare = counts[inverse] <= COMMON
        left = np.bincount(item[rare], minlength=len(items)) - q * self.edits
        enough = left >= 2
        self.least = np.where(enough, left, sizes - q + 1 - q * self.edits)
        kept = rare | ~enough[item]
        order = np.flatnonzero(kept)[np.argsort(values[kept], kind="stable")]
        self.item, self.offset = item[order], offset[order]
        self.values, self.first, self.number = np.unique(values[order], return_index=True, return_counts=True)
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.values >> 12] = True

    def search(self, texts: list[str], codes: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, tuple[int, int, int, int]]]:
        """The number of a text and an occurrence in it; ``codes`` are those of all texts, which begin at ``starts``."""
        for text, item, low in self._bands(codes, starts):
            if match := self._verify(texts[text], item, low - int(starts[text])):
                yield text, match

    def _bands(self, codes: np.ndarray, starts: np.ndarray) -> list[tuple[int, int, int]]:
        """``(text, item, first diagonal)`` of the bands that share enough q-grams."""
        grams = _grams(codes, self.q)
        places = np.flatnonzero(self.maybe[grams >> 12])
        if not len(self.values) or not len(places):
            return []
        row = np.minimum(np.searchsorted(self.values, grams[places]), len(self.values) - 1)
        same = self.values[row] == grams[places]
        places, row = places[same], row[same]
        number = self.number[row]
        at = np.repeat(self.first[row] - np.cumsum(number) + number, number) + np.arange(number.sum())
        item, places = self.item[at], np.repeat(places, number)
        text = np.searchsorted(starts, places, "right") - 1
        step = self.edits[item] + 1
        # Diagonals of items that begin before the text are negative; the shift keeps bands apart.
        shift = int(self.offset.max()) + 1
        band = (places - self.offset[at] + shift) // step
        wide = (len(codes) + shift) + 2
        key = (text * len(self.ids) + item) * wide + band
        keys, counts = np.unique(np.concatenate([key, key - 1]), return_counts=True)
        pair, band = np.divmod(keys, wide)
        text, item = np.divmod(pair, len(self.ids))
        enough = counts >= self.least[item]
        low = band * (self.edits[item] + 1) - shift
        return list(zip(text[enough].tolist(), item[enough].tolist(), low[enough].tolist()))

    def _verify(self, text: str, item: int, low: int) -> tuple[int, int, int, int] | None:
        """The best alignment of the whole item that starts and stays within the band from diagonal ``low``."""
        wanted, edits = self.texts[item], int(self.edits[item])
        width = 2 * (edits + 1)
        start = text.find(wanted, max(0, low), max(0, low + width + len(wanted)))
        if start >= 0:
            return self.ids[item], start, start + len(wanted), 0
        if not edits:
            return None
        # Column c stands for diagonal low + c. Beyond the text's ends nothing matches.
        codes = np.zeros(len(wanted) + width, np.uint32)
        a, b = max(0, low), min(len(text), low + len(codes))
        if a >= b:
            return None
        codes[a - low : b - low] = _codes(text[a:b])
        inserted = np.arange(width) * STEP
        best = np.arange(width, dtype=np.int64)  # edits so far, and where the alignment starts
        for i, code in enumerate(_codes(wanted)):
            deleted = np.append(best[1:], len(wanted) * STEP) + STEP
            best = np.minimum(best + (codes[i : i + width] != code) * STEP, deleted)
            best = np.minimum.accumulate(best - inserted) + inserted
            if best.min() >= (edits + 1) * STEP:
                return None
        column = int(np.argmin(best))
        used, first = divmod(int(best[column]), STEP)
        return self.ids[item], max(0, low + first), min(len(text), low + column + len(wanted)), used


def fold(text: str) -> str:
    """Lower case and plain spaces, at unchanged length."""
    lower = text.lower()
    if len(lower) != len(text):
        lower = "".join(c if len(c.lower()) != 1 else c.lower() for c in text)
    return lower.replace("\n", " ").replace("\t", " ").replace("\r", " ").replace("\xa0", " ").replace("\0", " ")


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _grams(codes: np.ndarray, q: int) -> np.ndarray:
    """A 32-bit value for the ``q`` characters from each place on, by doublings."""
    values, size = codes, 1
    while size < q:
        if len(values) <= size:
            return np.empty(0, np.uint32)
        values = values[:-size] * np.uint32(pow(FACTOR, size, 1 << 32)) + values[size:]
        size *= 2
    return values


def _distinct(rows: list[tuple[int, int, int, int]]) -> list[tuple[int, int, int, int]]:
    """Of overlapping occurrences of one item, the one with the fewest edits."""
    kept: dict[int, list[tuple[int, int, int, int]]] = defaultdict(list)
    for row in sorted(set(rows), key=lambda r: (r[3], r[1])):
        own = kept[row[0]]
        at = bisect(own, row[1], key=lambda r: r[1])
        if (not at or own[at - 1][2] <= row[1]) and (at == len(own) or row[2] <= own[at][1]):
            own.insert(at, row)
    return sorted((r for own in kept.values() for r in own), key=lambda r: (r[1], r[2], r[0]))
