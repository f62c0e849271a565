"""Toxicity by multiple-instance learning: sentence scores learned from document labels.

Labels say only whether a document is toxic, not where. A sentence's probability
is a logistic function of the telling pieces in it (words and beginnings of words,
as insults are inflected and compounded), and a document is toxic unless
all of its sentences are not: ``1 - (1 - p1)(1 - p2)...`` (noisy-or). Training
fits this to the document labels; the sentence probabilities that come out locate
the offending sentences.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookdiff.llm.common import bounded_fraction, sampled

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"[^\W\d_]+")
# Lengths of the beginnings of words that count as pieces.
BEGINNINGS = range(3, 8)
# Distinct words or pieces that a task remembers before it starts afresh.
REMEMBERED = 300_000


@dataclass(frozen=True)
class SentenceModel:
    """``weights[i]`` is what ``pieces[i]`` adds to a sentence's log odds, which start at ``bias``."""

    pieces: tuple[str, ...]
    weights: np.ndarray
    bias: float


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 20_000,
    max_chance: float = 1e-6,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> SentenceModel:
    """Learn from the documents that ``labels`` marks 0 or 1.

    Learns from about ``max_documents`` labelled documents, and from every piece that
    occurs in toxic ones more often than chance would have it with a probability of
    ``max_chance``. A document labelled several times counts once for each label.
    Without a toxic document every sentence scores low.
    """
    marks = labels.where(F.col(label_column).isin(0, 1)).select(
        F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("toxic")
    )
    chosen = marks.where(sampled("id", bounded_fraction(marks.count(), max_documents)))
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(chosen, "id")
    pieces = _telling_pieces(rows, max_chance)
    found = (
        rows.mapInArrow(lambda batches: _sentence_pieces(batches, pieces), "toxic int, empty long, sentences array<array<int>>")
        .toArrow()
        .to_pylist()
    )
    return _fit(pieces, found)


def _telling_pieces(rows: DataFrame, max_chance: float) -> list[str]:
    """The pieces whose share of toxic documents exceeds that of all documents by more than chance."""
    totals = rows.agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).first()
    if not totals["toxic"]:
        return []
    share = totals["toxic"] / totals["n"]
    counts = (
        rows.mapInArrow(_count_pieces, "piece string, in_toxic long, n long")
        .groupBy("piece")
        .agg(F.sum("in_toxic").alias("in_toxic"), F.sum("n").alias("n"))
    )
    toxic, clean = F.col("in_toxic"), F.col("n") - F.col("in_toxic")
    # Chernoff's bound on the log of the chance to find as many toxic ones among n documents.
    surprise = toxic * F.log(toxic / F.col("n") / share) + F.when(clean > 0, clean * F.log(clean / F.col("n") / (1 - share))).otherwise(0)
    telling = counts.where((toxic > share * F.col("n")) & (surprise >= -math.log(max_chance)))
    return sorted(row["piece"] for row in telling.select("piece").collect())


def _count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents, and in how many toxic ones, each piece occurs; summed by task."""
    counts: tuple[Counter[str], Counter[str]] = Counter(), Counter()

    def flush() -> pa.RecordBatch:
        every = counts[0].keys() | counts[1].keys()
        rows = [(piece, counts[1][piece], counts[0][piece] + counts[1][piece]) for piece in every]
        names, in_toxic, n = zip(*rows) if rows else ((), (), ())
        done = pa.record_batch(
            {"piece": pa.array(names, pa.string()), "in_toxic": pa.array(in_toxic, pa.int64()), "n": pa.array(n, pa.int64())}
        )
        counts[0].clear(), counts[1].clear()
        return done

    for batch in batches:
        for toxic, text in zip(batch["toxic"], batch["text"]):
            words = set(WORD.findall((text.as_py() or "").lower()))
            counts[toxic.as_py()].update({piece for word in words for piece in _pieces(word)})
            if len(counts[0]) + len(counts[1]) > REMEMBERED:
                yield flush()
    yield flush()


def _pieces(word: str) -> list[str]:
    """The word itself and its beginnings, which end in a hyphen."""
    return [word, *(f"{word[:n]}-" for n in BEGINNINGS if n <= len(word))]


class _Telling(dict):
    """The numbers of the telling pieces of each word asked for."""

    def __init__(self, pieces: Iterable[str]):
        self.number = {piece: i for i, piece in enumerate(pieces)}

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = found = tuple(self.number[p] for p in _pieces(word) if p in self.number)
        return found

    def of(self, text: str) -> list[int]:
        """Those of all words of a text, each once, in order."""
        found = set(map(self.__getitem__, WORD.findall(text.lower())))
        return sorted({i for numbers in found for i in numbers})


def _sentence_pieces(batches: Iterator[pa.RecordBatch], pieces: list[str]) -> Iterator[pa.RecordBatch]:
    """Per document: its label, its sentences without a telling piece, and the telling pieces of the others."""
    kind = pa.schema([("toxic", pa.int32()), ("empty", pa.int64()), ("sentences", pa.list_(pa.list_(pa.int32())))])
    telling = _Telling(pieces)
    for batch in batches:
        rows = []
        for toxic, text in zip(batch["toxic"], batch["text"]):
            text = text.as_py() or ""
            sentences = [telling.of(text[a:b]) for a, b in _sentences(text)]
            found = [s for s in sentences if s]
            rows.append({"toxic": toxic.as_py(), "empty": len(sentences) - len(found), "sentences": found})
        yield pa.RecordBatch.from_pylist(rows, kind)


def _sentences(text: str) -> list[tuple[int, int]]:
    return [m.span() for m in SENTENCE.finditer(text)]


def _fit(pieces: list[str], found: list[dict], steps: int = 400, rate: float = 0.1, shrink: float = 1e-4) -> SentenceModel:
    """Minimise the log loss of the document labels by gradient steps with momentum (Adam)."""
    toxic = np.array([f["toxic"] for f in found], np.float64)
    empty = np.array([f["empty"] for f in found], np.float64)
    sentences = [(doc, s) for doc, f in enumerate(found) for s in f["sentences"]]
    doc = np.array([d for d, _ in sentences], np.int64)
    at = np.repeat(np.arange(len(sentences)), [len(s) for _, s in sentences])
    piece = np.array([i for _, s in sentences for i in s], np.int64)
    values = np.concatenate([np.full(len(pieces), 1.0), [-6.0]])  # the weights, then the bias
    mean, square = np.zeros_like(values), np.zeros_like(values)
    n = max(len(found), 1)
    for step in range(1, steps + 1):
        odds = values[-1] + np.bincount(at, values[piece], len(sentences))
        p, none = 1 / (1 + np.exp(-odds)), 1 / (1 + np.exp(-values[-1]))
        # log(1 - p) is minus log(1 + exp(odds)); a document's are summed.
        clean = -np.bincount(doc, np.logaddexp(0, odds), len(found)) - empty * np.logaddexp(0, values[-1])
        pull = np.where(toxic == 1, -np.exp(clean) / np.maximum(-np.expm1(clean), 1e-12), 1.0)
        slope = pull[doc] * p
        change = np.append(
            np.bincount(piece, slope[at], len(pieces)) / n + shrink * values[:-1], (slope.sum() + (pull * empty * none).sum()) / n
        )
        mean = 0.9 * mean + 0.1 * change
        square = 0.999 * square + 0.001 * change**2
        values = values - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return SentenceModel(tuple(pieces), values[:-1], float(values[-1]))


def score(text: Column | str, model: SentenceModel) -> Column:
    """A struct of the document's ``score`` and its ``offending`` sentences.

    The latter lists ``start``, ``end`` (code points) and ``score`` of every
    sentence that is more likely toxic than not, in order. Null and empty texts
    have no sentence and score 0.
    """

    @F.arrow_udf("score double, offending array<struct<start: int, end: int, score: double>>")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        telling = _Telling(model.pieces)
        kind = pa.struct(
            [
                ("score", pa.float64()),
                ("offending", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))),
            ]
        )
        for texts in batches:
            yield pa.array([_score(t.as_py() or "", telling, model) for t in texts], kind)

    return of(text)


def _score(text: str, telling: _Telling, model: SentenceModel) -> dict:
    plain = float(np.logaddexp(0, model.bias))
    if not telling.of(text):
        return {"score": float(-np.expm1(-plain * len(_sentences(text)))), "offending": []}
    clean, offending = 0.0, []
    for start, end in _sentences(text):
        found = telling.of(text[start:end])
        odds = model.bias + float(model.weights[found].sum())
        clean -= float(np.logaddexp(0, odds)) if found else plain
        if odds > 0:
            offending.append({"start": start, "end": end, "score": float(1 / (1 + np.exp(-odds)))})
    return {"score": float(-np.expm1(clean)), "offending": offending}
