"""Numbered words and hashed character n-grams in numpy, for the text classifiers."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa

#: Texts that are worked on at once; keeps a task's memory well below that of an Arrow batch's words.
TEXTS = 2_000


def text_lists(batches: Iterator[pa.Array]) -> Iterator[list[str]]:
    """The texts of all batches in short lists; null counts as empty."""
    for batch in batches:
        for at in range(0, len(batch), TEXTS):
            yield [t or "" for t in batch.slice(at, TEXTS).to_pylist()]


def ngram_buckets(codes: np.ndarray, n: int, buckets: int) -> np.ndarray:
    """A bucket for each run of ``n`` code points, by the place where it starts; ``buckets`` is a power of two."""
    size = max(0, len(codes) - n + 1)
    hashed = np.full(size, n, np.uint32)
    for k in range(n):
        hashed = (hashed ^ codes[k : k + size]) * np.uint32(0x9E3779B1)
        hashed ^= hashed >> np.uint32(15)
    return hashed & np.uint32(buckets - 1)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


class Numbering:
    """Numbers strings in the order in which they first appear, and hands out the new ones."""

    def __init__(self) -> None:
        self._numbers: defaultdict[str, int] = defaultdict()
        self._numbers.default_factory = self._numbers.__len__

    def __len__(self) -> int:
        return len(self._numbers)

    def of(self, strings: list[str]) -> np.ndarray:
        return np.fromiter(map(self._numbers.__getitem__, strings), np.int32, len(strings))

    def since(self, start: int) -> Iterable[str]:
        return islice(self._numbers, start, None)


def rows_at(starts: np.ndarray, counts: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Places of the values of ``rows``, one row after the other, where rows lie end to end."""
    sizes = counts[rows]
    ends = np.cumsum(sizes)
    return np.repeat(starts[rows] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)
