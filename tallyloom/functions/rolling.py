"""Numbers of every run of successive values, for use inside Arrow functions.

Spark's array functions would build each run anew, which takes some fifty times as long.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa


def run_hashes(values: np.ndarray, length: int, factor: int) -> np.ndarray:
    """Each run of ``length`` values as the digits of a number to the base ``factor``, modulo 2**64."""
    if len(values) < length:
        return np.zeros(0, np.uint64)
    powers = np.power(np.uint64(factor), np.arange(length - 1, -1, -1, dtype=np.uint64))
    return np.lib.stride_tricks.sliding_window_view(values.astype(np.uint64), length) @ powers


def run_minima(values: np.ndarray, length: int) -> np.ndarray:
    """The smallest value of each run of ``length``."""
    if len(values) < length:
        return values[:0]
    return np.lib.stride_tricks.sliding_window_view(values, length).min(axis=1)


def rows_of(lists: pa.Array) -> list[np.ndarray]:
    """The lists of an array of whole numbers; null counts as empty."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    ends = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).cumsum()[:-1]
    return np.split(lists.flatten().to_numpy(zero_copy_only=False), ends)


def as_lists(rows: Sequence[np.ndarray], *names: str) -> pa.Array:
    """Lists of whole numbers or, given ``names``, of structs whose fields are the columns of each row."""
    bounds = np.concatenate(([0], np.cumsum([len(row) for row in rows])))
    values = np.concatenate(rows).astype(np.int64) if rows else np.zeros((0, len(names)), np.int64)
    items = pa.StructArray.from_arrays([pa.array(values[:, i]) for i in range(len(names))], names) if names else pa.array(values.ravel())
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), items)
