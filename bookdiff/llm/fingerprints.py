"""SimHash fingerprints of texts: 64 bits that differ little where texts differ little."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42
# Shingles whose bits are counted at once; bounds the memory a very long text takes.
CHUNK = 1 << 15


def simhash(text: str | None, shingle_words: int) -> int:
    """The fingerprint as an unsigned integer; zero for a text without words.

    Words are runs without ASCII white space, A-Z in lower case. A bit is set if
    more than half of the shingles' XXH64 values have it. A text of fewer words
    than a shingle is one shingle.
    """
    # On bytes, lower() and split() change and cut at ASCII only.
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = iter([b" ".join(words)])
        n = 1
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
        n = len(words) - shingle_words + 1
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for start in range(0, n, CHUNK):
        size = min(CHUNK, n - start)
        hashes = np.fromiter((digest(next(shingles), SEED) for _ in range(size)), "<u8", size)
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprint(text: Column | str, shingle_words: int) -> Column:
    """The fingerprint as a signed 64-bit column."""

    @F.arrow_udf("long")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            values = np.fromiter((simhash(t.as_py(), shingle_words) for t in texts), np.uint64, len(texts))
            yield pa.array(values.view(np.int64))

    return of(text)
