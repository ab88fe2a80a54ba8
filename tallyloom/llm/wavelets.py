"""Token ids in one compressed file that can be searched: a wavelet matrix.

A wavelet matrix keeps one plane of bits for each bit of an id, highest first.
Below every plane the ids are dealt to two sides by that bit, in order.  Counts of
ones then lead from a position in one plane to its position in the next, so a few
blocks of bits answer which id stands at a position, how often an id occurs in a
range, and where its n-th occurrence is.

A file holds the planes in compressed blocks, the documents' keys and lengths,
and at its end the tables that find a block and the ones before it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache
from typing import BinaryIO

import numpy as np
import pyarrow as pa

MAGIC = b"IDPLANES"
#: Bits in a block, the unit that is compressed and read.
BLOCK = 1 << 16
#: Compression of the planes; a fast one, as their lower half is close to random.
CODEC = "zstd"


def _pack(values: np.ndarray) -> bytes:
    return zlib.compress(np.ascontiguousarray(values, "<i8").tobytes(), 1)


def write_matrix(file: BinaryIO, ids: np.ndarray, keys: np.ndarray, lengths: np.ndarray) -> None:
    """Write ids, and the key and number of ids of each document, in the order given."""
    planes = max(1, int(ids.max(initial=0)).bit_length())
    ids = ids.astype(np.uint16 if planes <= 16 else np.uint32)
    blocks = -(-len(ids) // BLOCK)
    sizes, ones = np.zeros((planes, blocks), np.int64), np.zeros((planes, blocks), np.int64)
    for plane in range(planes):
        bits = (ids >> (planes - 1 - plane) & 1).astype(bool)
        for block in range(blocks):
            part = bits[block * BLOCK : (block + 1) * BLOCK]
            ones[plane, block] = np.count_nonzero(part)
            sizes[plane, block] = file.write(pa.compress(np.packbits(part).tobytes(), CODEC, asbytes=True))
        ids = np.concatenate([np.compress(~bits, ids), np.compress(bits, ids)])
    documents = _pack(np.concatenate([keys, lengths]))
    file.write(documents)
    tables = _pack(np.concatenate([[len(ids), len(keys), planes, len(documents)], sizes.ravel(), ones.ravel()]))
    file.write(tables)
    file.write(np.array([len(tables)], "<i8").tobytes() + MAGIC)


class TokenFile:
    """Reads a file of token ids, a block at a time where one is enough."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        end = file.seek(0, 2)
        file.seek(end - 16)
        tail = file.read(16)
        if tail[8:] != MAGIC:
            raise ValueError("not a file of token ids")
        size = int(np.frombuffer(tail[:8], "<i8")[0])
        tables = self._numbers(end - 16 - size, size)
        self.size, self._documents, self.planes, self._documents_size = map(int, tables[:4])
        sizes, ones = tables[4:].reshape(2, self.planes, -1)
        self._starts = (np.cumsum(sizes) - sizes.ravel()).reshape(sizes.shape)
        self._sizes, self._documents_at = sizes, int(sizes.sum())
        self._ones = np.concatenate([np.zeros((self.planes, 1), np.int64), np.cumsum(ones, axis=1)], axis=1)
        self._zeros = self.size - self._ones[:, -1]
        self._bits = lru_cache(256)(self._read_bits)

    def _numbers(self, start: int, size: int) -> np.ndarray:
        self._file.seek(start)
        return np.frombuffer(zlib.decompress(self._file.read(size)), "<i8")

    def _read_bits(self, plane: int, block: int) -> np.ndarray:
        self._file.seek(int(self._starts[plane, block]))
        bits = min(BLOCK, self.size - block * BLOCK)
        data = pa.decompress(self._file.read(int(self._sizes[plane, block])), -(-bits // 8), CODEC, asbytes=True)
        return np.unpackbits(np.frombuffer(data, np.uint8), count=bits).view(bool)

    def documents(self) -> tuple[np.ndarray, np.ndarray]:
        """Key and number of ids of every document."""
        keys, lengths = self._numbers(self._documents_at, self._documents_size).reshape(2, -1)
        return keys, lengths

    def ids(self) -> np.ndarray:
        """All ids.  From the last plane up, each one merges its two sides back."""
        found = np.zeros(self.size, np.uint32)
        for plane in reversed(range(self.planes)):
            bits = np.concatenate([self._read_bits(plane, b) for b in range(self._sizes.shape[1])] or [np.zeros(0, bool)])
            merged, zeros = np.empty_like(found), int(self._zeros[plane])
            merged[np.flatnonzero(~bits)] = found[:zeros]
            merged[np.flatnonzero(bits)] = found[zeros:] | np.uint32(1 << (self.planes - 1 - plane))
            found = merged
        return found

    def _ones_before(self, plane: int, position: int) -> int:
        block, rest = divmod(position, BLOCK)
        return int(self._ones[plane, block]) + (int(np.count_nonzero(self._bits(plane, block)[:rest])) if rest else 0)

    def _below(self, plane: int, position: int, bit: int) -> int:
        """Where the first id with this bit at or after the position stands in the next plane."""
        ones = self._ones_before(plane, position)
        return int(self._zeros[plane]) + ones if bit else position - ones

    def __getitem__(self, position: int) -> int:
        """The id at a position."""
        if not 0 <= position < self.size:
            raise IndexError(position)
        found = 0
        for plane in range(self.planes):
            bit = int(self._bits(plane, position // BLOCK)[position % BLOCK])
            found, position = found << 1 | bit, self._below(plane, position, bit)
        return found

    def _path(self, token: int) -> Iterator[tuple[int, int]]:
        return ((plane, token >> (self.planes - 1 - plane) & 1) for plane in range(self.planes))

    def count(self, token: int, start: int = 0, stop: int | None = None) -> int:
        """How often an id occurs from ``start`` up to ``stop``, which isn't included."""
        stop = self.size if stop is None else min(stop, self.size)
        if token < 0 or token >> self.planes or start >= stop:
            return 0
        for plane, bit in self._path(token):
            start, stop = self._below(plane, start, bit), self._below(plane, stop, bit)
        return stop - start

    def _place_of(self, plane: int, bit: int, number: int) -> int:
        """The position of the ``number``-th one or zero of a plane, from 0."""
        before = self._ones[plane] if bit else np.minimum(np.arange(self._ones.shape[1]) * BLOCK, self.size) - self._ones[plane]
        block = int(np.searchsorted(before, number, side="right")) - 1
        bits = self._bits(plane, block)
        return block * BLOCK + int(np.flatnonzero(bits if bit else ~bits)[number - int(before[block])])

    def find(self, token: int, number: int = 0) -> int:
        """The position of an id's occurrence number ``number``, from 0; -1 if there are fewer."""
        if number < 0 or number >= self.count(token):
            return -1
        at = 0
        for plane, bit in self._path(token):
            at = self._below(plane, at, bit)
        at += number
        for plane, bit in reversed(list(self._path(token))):
            at = self._place_of(plane, bit, at - (int(self._zeros[plane]) if bit else 0))
        return at
