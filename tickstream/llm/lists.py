"""Numbering of distinct values and gathering of lists by number, run inside tasks."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

import numpy as np


class Numbered(dict):
    """Numbers keys from 0 in the order in which they are first asked for."""

    def __missing__(self, key) -> int:
        number = self[key] = len(self)
        return number

    def of(self, keys: Sequence) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, keys), np.int64, len(keys))


class Lists:
    """Lists of the given sizes laid end to end in ``values``, taken by number."""

    def __init__(self, values: np.ndarray, sizes: np.ndarray):
        self.values, self.sizes = values, sizes
        self.starts = np.cumsum(sizes) - sizes

    @classmethod
    def of(cls, lists: Sequence[Sequence[int]]) -> Lists:
        sizes = np.fromiter(map(len, lists), np.int64, len(lists))
        return cls(np.fromiter(chain.from_iterable(lists), np.int32, int(sizes.sum())), sizes)

    def take(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The values of the numbered lists in that order, and where each list ends."""
        sizes = self.sizes[numbers]
        ends = np.cumsum(sizes)
        shift = np.repeat(self.starts[numbers] - (ends - sizes), sizes)
        return self.values[shift + np.arange(len(shift))], ends


def offsets(sizes: Sequence[int]) -> np.ndarray:
    """Where each run of the given sizes starts, and where the last one ends."""
    return np.cumsum([0, *sizes], dtype=np.int64)
