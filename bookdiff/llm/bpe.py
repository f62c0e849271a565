"""Byte-level BPE encoding and decoding as a reduction over a balanced tree.

A text is halved until its parts are short; parts are encoded on their own and
joined in pairs up the tree. Only tokens near a joint can differ from those of
the whole text. Before a space or line break that follows a non-space, and before a
full stop or the like that follows a letter or digit, every reading of the split
pattern ends a match, whatever stands further left or right, so tokens beyond such a
place are final. A joint therefore re-encodes the window between the nearest such
places; where there are none, the window grows to the ends of both parts.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

# How texts are split before merging: contractions, then runs of letters, digits,
# other signs and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
FINAL = re.compile(r"(?<=\S)[ \n]|(?<=[0-9A-Za-z\u3041-\u3094\u30a1-\u30fa\u4e00-\u9fa5\uac00-\ud7a3])[,.:;!?()\u3001\u3002\uff0c\uff01\uff1a\uff1b\uff1f]")
RANK_FILE = "byte_bpe_50k.tiktoken"


def rank_file(folder: str | None = None) -> str:
    """The path of the default vocabulary, in ``folder`` or the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


class ByteBpe:
    """Encodes and decodes by a file of ``base64(token) rank`` lines. No special tokens."""

    def __init__(self, path: str, leaf: int = 1 << 10):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.leaf = leaf
        self._encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self._tokens[rank] = token
        self._lengths = np.fromiter(map(len, self._tokens), np.int64, len(self._tokens))

    def encode(self, text: str) -> np.ndarray:
        if len(text) <= self.leaf:
            return self._encode_part(text)
        middle = len(text) // 2
        left, right = text[:middle], text[middle:]
        return self._join(left, self.encode(left), right, self.encode(right))

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of ``ids``, concatenated up the same kind of tree."""
        if len(ids) <= self.leaf:
            return b"".join(map(self._tokens.__getitem__, ids.tolist()))
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])

    def _encode_part(self, text: str) -> np.ndarray:
        return np.array(self._encoding.encode_ordinary(text), np.int32)

    def _join(self, left: str, left_ids: np.ndarray, right: str, right_ids: np.ndarray) -> np.ndarray:
        start = _last_final(left)
        found = FINAL.search(right)
        end = found.start() if found else len(right)
        keep = len(left_ids) - self._tokens_in(left_ids[::-1], left[start:])
        skip = self._tokens_in(right_ids, right[:end])
        return np.concatenate([left_ids[:keep], self._encode_part(left[start:] + right[:end]), right_ids[skip:]])

    def _tokens_in(self, ids: np.ndarray, text: str) -> int:
        """How many of the first ``ids`` make up ``text``."""
        size = len(text.encode())
        return int(np.searchsorted(np.cumsum(self._lengths[ids[:size]]), size) + 1) if size else 0


def _last_final(text: str) -> int:
    """The last place of ``text`` before which its tokens are final; 0 if there is none."""
    window = 64
    while True:
        start = max(0, len(text) - window)
        places = [m.start() for m in FINAL.finditer(text[start:])]
        if places or not start:
            return start + places[-1] if places else 0
        window *= 4


@lru_cache(maxsize=4)
def load(path: str) -> ByteBpe:
    return ByteBpe(path)


def encode(text: Column | str, path: str | None = None) -> Column:
    """The token ids of each whole text as ``array<int>``; empty for null and empty texts."""
    path = path or rank_file()

    @F.arrow_udf("array<int>")
    def ids_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = load(path)
        for texts in batches:
            yield _lists([bpe.encode(t.as_py() or "") for t in texts])

    return ids_of(text)


def decode(ids: Column | str, path: str | None = None) -> Column:
    """The bytes that token ids stand for; empty for null."""
    path = path or rank_file()

    @F.arrow_udf("binary")
    def bytes_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = load(path)
        for lists in batches:
            values, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
            yield pa.array([bpe.decode(values[a:b]) for a, b in zip(ends, ends[1:])], pa.binary())

    return bytes_of(ids)


def _lists(parts: list[np.ndarray]) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum([len(p) for p in parts], dtype=np.int64)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*parts, np.empty(0, np.int32)])))
