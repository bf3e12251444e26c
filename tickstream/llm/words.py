"""Word splitting and hashing shared by the text operators, run inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash

_UPPER = bytes(range(65, 91))
# A-Z to a-z; every other byte, and so every non-ASCII character, stays.
LOWER = bytes.maketrans(_UPPER, _UPPER.lower())
# The same, with ASCII other than letters and digits turned into spaces.
PLAIN = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in LOWER)

REMEMBERED = 300_000
_MIX = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)


def split_words(text: str | None, table: bytes | None = LOWER) -> list[bytes]:
    """Words between ASCII white space, as UTF-8, after mapping bytes by ``table``."""
    return (text or "").encode().translate(table).split()


class WordHashes(dict):
    """64-bit hash of each word, remembered for a bounded number of words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """One 64-bit hash for each run of ``size`` consecutive words, in text order.

    A text of fewer words gives one hash for all of them, an empty text none.
    """
    size = min(size, len(hashes))
    if not size:
        return hashes
    count = len(hashes) - size + 1
    rolled = hashes[:count].copy()
    for step in range(1, size):
        rolled *= _STEP
        rolled += hashes[step:step + count]
    rolled ^= rolled >> np.uint64(31)
    rolled *= _MIX
    return rolled ^ (rolled >> np.uint64(29))


def rows(batches: Iterable[pa.RecordBatch], size: int = 1000) -> Iterator[list[tuple]]:
    """The batches' rows as tuples, at most ``size`` at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, size):
            part = batch.slice(start, size)
            yield list(zip(*(column.to_pylist() for column in part.columns)))
