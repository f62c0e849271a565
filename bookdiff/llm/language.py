"""Language identification by unigram piece models that sum over all segmentations.

The pieces are a fixed public vocabulary. Each language has a probability for every
piece. A word's probability is the sum over all ways to cut it into pieces, which
a forward pass over its letters adds up without listing them. A text's is the
product over its words, and its language the one under which it is likeliest.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookdiff.llm.common import bounded_fraction, sampled

UNKNOWN = "und"
PIECE_FILE = "piece_bpe_32k.model"
WORD_START = "▁"
WORD = re.compile(r"[^\W\d_]+")
# The part of every piece's probability that all languages have in common.
SHARED = 0.01
# Letters in no piece: probability per letter, the same in every language.
STRANGE = 1e-7
# Texts are scored in runs of about this many letters, which bounds the memory.
RUN = 1 << 20
# Distinct words whose scores a task remembers before it starts afresh.
REMEMBERED = 200_000


def piece_file(folder: str | None = None) -> str:
    """The path of the default vocabulary, in ``folder`` or the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_FILE)


@dataclass(frozen=True)
class PieceModel:
    """``chances[i, j]`` is the probability of ``pieces[i]`` in ``languages[j]``."""

    languages: tuple[str, ...]
    pieces: tuple[str, ...]
    chances: np.ndarray


def train(
    docs: DataFrame,
    path: str | None = None,
    max_documents: int = 20_000,
    max_languages: int = 1_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    lang_column: str = "lang",
) -> PieceModel:
    """Learn piece probabilities from documents with a language.

    Learns from about ``max_documents`` documents, split evenly among the languages
    (all documents of a rare one). Rows with a null text or language are left out.
    Raises ValueError if there are over ``max_languages`` languages.
    """
    path = path or piece_file()
    known = docs.where(F.col(lang_column).isNotNull() & F.col(text_column).isNotNull())
    sizes = known.groupBy(F.col(lang_column).alias("lang")).count().limit(max_languages + 1).collect()
    if len(sizes) > max_languages:
        raise ValueError(f"more than {max_languages} languages")
    if not sizes:
        return PieceModel((), (), np.zeros((0, 0)))
    share = max_documents / len(sizes)
    chosen = F.lit(False)
    for row in sizes:
        chosen = chosen | ((F.col(lang_column) == row["lang"]) & sampled(id_column, bounded_fraction(row["count"], share)))
    counts = (
        known.where(chosen)
        .select(F.col(lang_column).alias("lang"), F.col(text_column).alias("text"))
        .mapInArrow(lambda batches: _count_pieces(batches, path), "lang string, piece string, n long")
        .groupBy("lang", "piece")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    table = counts.pivot(index="piece", columns="lang", values="n").fillna(0.0)
    shares = table.to_numpy(np.float64) / table.to_numpy().sum(0)
    # A piece that a language lacks has a small part of its mean share over all languages.
    return PieceModel(
        tuple(table.columns), tuple(table.index), (1 - SHARED) * shares + SHARED * shares.mean(1, keepdims=True)
    )


def _count_pieces(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    """How often each piece occurs per language, by the vocabulary's own segmentation."""
    pieces = sentencepiece.SentencePieceProcessor(model_file=path)
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            counts = totals.setdefault(lang.as_py(), np.zeros(pieces.get_piece_size(), np.int64))
            words = " ".join(WORD.findall(text.as_py().lower()))
            counts += np.bincount(np.array(pieces.encode(words), np.int64), minlength=len(counts))
    rows = [
        (lang, pieces.id_to_piece(int(i)), int(counts[i]))
        for lang, counts in totals.items()
        for i in np.flatnonzero(counts)
        if not pieces.is_byte(int(i)) and not pieces.is_unknown(int(i))
    ]
    yield pa.RecordBatch.from_pylist(
        [dict(zip(("lang", "piece", "n"), row)) for row in rows],
        pa.schema([("lang", pa.string()), ("piece", pa.string()), ("n", pa.int64())]),
    )


def identify(text: Column | str, model: PieceModel) -> Column:
    """A struct of ``lang`` and ``score``, its probability among the model's languages.

    ``und`` with score 0 for null texts, texts without a letter and models that
    learned no language. Ties go to the language first in the alphabet.
    """

    @F.arrow_udf("lang string, score double")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = Scorer(model)
        for texts in batches:
            found: list[tuple[str, float]] = []
            run, letters = [], 0
            for text in texts:
                run.append(text.as_py() or "")
                letters += len(run[-1])
                if letters >= RUN:
                    found += scorer.identify(run)
                    run, letters = [], 0
            found += scorer.identify(run)
            yield pa.StructArray.from_arrays(
                [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                ["lang", "score"],
            )

    return of(text)


class Scorer:
    """Scores texts under every language of a model at once."""

    def __init__(self, model: PieceModel):
        self.languages = model.languages
        keys = np.array([_key(piece) for piece in model.pieces], np.uint64)
        # Open addressing: a slot holds a piece's key and number; ties move to the next free one.
        self.bits = max(4, (len(keys) * 8).bit_length())
        self.keys = np.zeros(1 << self.bits, np.uint64)
        self.rows = np.full(1 << self.bits, len(keys), np.int64)
        for row, key in enumerate(keys):
            slot = int(self._slot(key))
            while self.keys[slot]:
                slot = (slot + 1) % len(self.keys)
            self.keys[slot], self.rows[slot] = key, row
        self.chances = model.chances if len(keys) else None
        self.longest = max(map(len, model.pieces), default=1)
        self.numbers, self.logs = _Numbers(), np.empty((0, len(self.languages)))

    def identify(self, texts: list[str]) -> list[tuple[str, float]]:
        if self.chances is None:
            return [(UNKNOWN, 0.0)] * len(texts)
        if len(self.numbers) > REMEMBERED:
            self.numbers, self.logs = _Numbers(), np.empty((0, len(self.languages)))
        number = self.numbers.__getitem__
        words = [np.array(list(map(number, WORD.findall(t.lower()))), np.int64) for t in texts]
        if new := list(self.numbers)[len(self.logs) :]:
            self.logs = np.concatenate([self.logs, self.log_chances(new)])
        return [self._best(self.logs[w].sum(0)) for w in words]

    def _best(self, logs: np.ndarray) -> tuple[str, float]:
        if not logs.any():
            return UNKNOWN, 0.0
        best = int(np.argmax(logs))
        return self.languages[best], float(1 / np.exp(logs - logs[best]).sum())

    def log_chances(self, words: list[str]) -> np.ndarray:
        """The log probability of each word in each language, over all its segmentations.

        Zero for words of other signs than letters (such as raised digits), which say nothing.
        """
        logs = np.empty((len(words), len(self.languages)))
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        for length in np.unique(lengths):
            same = np.flatnonzero(lengths == length)
            # Very long words are taken a few at a time, as each holds a number per letter.
            for part in np.array_split(same, 1 + len(same) * int(length) // RUN):
                letters = np.frombuffer("".join(WORD_START + words[i] for i in part).encode("utf-32-le"), "<u4")
                logs[part] = self._forward(letters.reshape(len(part), length + 1))
        logs[[i for i, w in enumerate(words) if not w.isalpha() and not any(map(str.isalpha, w))]] = 0
        return logs

    def _forward(self, letters: np.ndarray) -> np.ndarray:
        """Sum over segmentations, one letter at a time for all words; scaled so as not to vanish."""
        n, length = letters.shape
        ahead = [np.ones((n, len(self.languages)))]  # of the last places that a piece can start at
        scale = np.zeros((n, 1))
        for end in range(1, length + 1):
            total = ahead[-1] * STRANGE
            key = np.zeros(n, np.uint64)
            for start in range(end - 1, max(-1, end - 1 - self.longest), -1):
                key = _extend(key, letters[:, start])
                hit, rows = self._find(key)
                total[hit] += ahead[start - end][hit] * self.chances[rows]
            peak = total.max(1, keepdims=True)
            scale += np.log(peak)
            ahead = [a / peak for a in [*ahead, total][-self.longest :]]
        return np.log(ahead[-1]) + scale

    def _slot(self, key):
        return (key ^ (key >> np.uint64(31))) & np.uint64((1 << self.bits) - 1)

    def _find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which keys are pieces, and the numbers of those pieces."""
        slots = self._slot(keys).astype(np.int64)
        there = self.keys[slots]
        hits = [np.flatnonzero(there == keys)]
        rows = [self.rows[slots[hits[0]]]]
        left = np.flatnonzero((there != keys) & (there != 0))
        while len(left):
            slots[left] = (slots[left] + 1) % len(self.keys)
            there = self.keys[slots[left]]
            hits.append(left[there == keys[left]])
            rows.append(self.rows[slots[hits[-1]]])
            left = left[(there != keys[left]) & (there != 0)]
        return np.concatenate(hits), np.concatenate(rows)


class _Numbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


def _extend(key, letter):
    """The key of a piece with one more letter in front."""
    return (key + letter + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)


def _key(piece: str) -> np.uint64:
    key = np.zeros(1, np.uint64)
    for letter in reversed(piece):
        key = _extend(key, np.array([ord(letter)], np.uint64))
    return key[0]
