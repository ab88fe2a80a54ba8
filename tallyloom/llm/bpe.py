"""Byte-level BPE: encode texts to token ids by a ranks file, and decode them.

A segment tree over the byte positions of a piece keeps the leftmost pair of
minimum rank at its root.  A merge changes three pairs, so it updates three
leaves and the nodes above them.  The trees of many pieces are held side by side
in arrays and merge in step.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.columns import text_of
from tallyloom.llm.ngrams import Numbering, rows_at, text_lists

#: The pieces that are encoded separately.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Distinct words that a task remembers before it starts afresh.
REMEMBERED = 100_000
#: Tree leaves that merge side by side at most, unless one piece has more.
LEAVES = 1 << 17
NONE = np.iinfo(np.int64).max

#: A space between other white space, or at the end after white space, doesn't start a piece.
_LOOSE = re.compile(r"\s (?!\S)")
_CUTS = re.compile(r"(?<=\S)(?= )|(?= \S)")


def words(text: str) -> list[str]:
    """Cut a text before spaces, where the pattern starts a new piece anyway."""
    if "\0" in text or _LOOSE.search(text):
        return _CUTS.split(text)
    return text.replace(" ", "\0 ").split("\0")


class BytePairs:
    """Ranks of tokens, and of the pairs of tokens that make them."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN) -> None:
        self.ranks, self.pattern = ranks, regex.compile(pattern)
        self.tokens = [t for t, _ in sorted(ranks.items(), key=lambda item: item[1])]
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)])
        pairs = {(ranks[t[:i]] << 20) | ranks[t[i:]]: rank for t, rank in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks}
        self.pairs = np.array(sorted(pairs), np.int64)
        self.pair_ranks = np.array([pairs[p] for p in self.pairs.tolist()], np.int64)

    def _leaf(self, left: np.ndarray, right: np.ndarray, place: np.ndarray, width: int) -> np.ndarray:
        """Rank and place of a pair in one number; NONE if the pair doesn't merge."""
        pair = (left << 20) | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pair) & (left >= 0) & (right >= 0), self.pair_ranks[at] * width + place, NONE)

    def merge(self, pieces: list[bytes]) -> list[np.ndarray]:
        """Token ids of pieces whose lengths share the next power of two."""
        width = 1 << max(1, (max(map(len, pieces)) - 1).bit_length())
        rows, lengths = np.arange(len(pieces)), np.fromiter(map(len, pieces), np.int64, len(pieces))
        tokens = np.full((len(pieces), width + 1), -1)  # the last column stands for the end
        inside = np.arange(width + 1) < lengths[:, None]
        tokens[inside] = self.bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        after = np.minimum(np.arange(1, width + 2), lengths[:, None])
        after[after == lengths[:, None]] = width
        before = np.tile(np.arange(-1, width), (len(pieces), 1))
        tree = np.full((len(pieces), 2 * width), NONE)
        tree[:, width:] = self._leaf(tokens[:, :-1], tokens[:, 1:], np.arange(width), width)
        for level in (1 << k for k in range(width.bit_length() - 2, -1, -1)):
            tree[:, level : 2 * level] = np.minimum(tree[:, 2 * level : 4 * level : 2], tree[:, 2 * level + 1 : 4 * level : 2])
        while len(rows := rows[tree[rows, 1] != NONE]):
            rank, here = np.divmod(tree[rows, 1], width)
            gone = after[rows, here]
            following, previous = after[rows, gone], before[rows, here]
            tokens[rows, here], tokens[rows, gone] = rank, -1
            after[rows, here], before[rows, following] = following, here
            # The pair at the merged place, the one before it, and the one that is gone.
            first = previous < 0
            changed = np.stack([here, np.where(first, here, previous), gone])
            leaf = self._leaf(rank, tokens[rows, following], here, width)
            leaf_before = self._leaf(tokens[rows, previous], rank, previous, width)
            tree[rows, width + changed] = np.stack([leaf, np.where(first, leaf, leaf_before), np.full(len(rows), NONE)])
            node = (width + changed) >> 1
            while node[0, 0]:
                tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
                node >>= 1
        alive = tokens >= 0
        return np.split(tokens[alive], np.cumsum(alive.sum(axis=1))[:-1])

    def encode_pieces(self, pieces: list[bytes]) -> list[np.ndarray]:
        """Token ids of each piece; a piece that is a token is not merged."""
        found: list[np.ndarray] = [np.zeros(0, np.int64)] * len(pieces)
        by_width: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            if (rank := self.ranks.get(piece)) is not None:
                found[i] = np.array([rank])
            elif piece:
                by_width.setdefault((len(piece) - 1).bit_length(), []).append(i)
        for bits, places in by_width.items():
            step = max(1, LEAVES >> bits)
            for at in range(0, len(places), step):
                block = places[at : at + step]
                for i, ids in zip(block, self.merge([pieces[i] for i in block]), strict=True):
                    found[i] = ids
        return found

    def encode_words(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words, one word after the other, and how many each has."""
        split = [self.pattern.findall(t) for t in texts]
        ids = self.encode_pieces([p.encode() for pieces in split for p in pieces])
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        pieces = np.fromiter(map(len, split), np.int64, len(split))
        total = np.cumsum(np.r_[0, sizes])[np.cumsum(np.r_[0, pieces])]
        return np.concatenate([*ids, np.zeros(0, np.int64)]).astype(np.int32), np.diff(total)


def read_ranks(path: str) -> dict[bytes, int]:
    """A ranks file: a token in base64 and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def _encoded(ranks: dict[bytes, int], batches: Iterator[pa.Array]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids of the next texts, and the number of ids of each."""
    pairs = BytePairs(ranks)
    numbering, ids, counts = Numbering(), np.zeros(0, np.int32), np.zeros(0, np.int64)
    for texts in text_lists(batches):
        docs = [numbering.of(words(t)) for t in texts]
        more = pairs.encode_words(list(numbering.since(len(counts))))
        ids, counts = np.concatenate([ids, more[0]]), np.concatenate([counts, more[1]])
        starts = np.cumsum(counts) - counts
        found = [ids[rows_at(starts, counts, d)] for d in docs]
        yield np.concatenate([*found, np.zeros(0, np.int32)]), np.fromiter(map(len, found), np.int64, len(found))
        if len(numbering) > REMEMBERED:
            numbering, ids, counts = Numbering(), ids[:0], counts[:0]


def encode(text: Column, ranks: dict[bytes, int]) -> Column:
    """Token ids of every whole text; null counts as empty."""

    def of_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids, sizes in _encoded(ranks, batches):
            yield pa.ListArray.from_arrays(pa.array(np.cumsum(np.r_[0, sizes]), pa.int32()), pa.array(ids, pa.int32()))

    return F.arrow_udf(of_batches, "array<int>")(text)


def token_count(text: Column, ranks: dict[bytes, int]) -> Column:
    """The number of token ids of every whole text."""

    def of_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for _, sizes in _encoded(ranks, batches):
            yield pa.array(sizes, pa.int64())

    return F.arrow_udf(of_batches, "bigint")(text)


class TokenBytes:
    """The bytes of all tokens end to end, by id."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.all = np.frombuffer(b"".join(sorted(ranks, key=ranks.__getitem__)), np.uint8)
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.sizes[list(ranks.values())] = [len(token) for token in ranks]
        self.starts = np.cumsum(self.sizes) - self.sizes

    def decode(self, ids: np.ndarray) -> bytes:
        return self.all[rows_at(self.starts, self.sizes, ids)].tobytes()


def decode(ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that token ids stand for."""

    def of_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = TokenBytes(ranks)
        for batch in batches:
            yield pa.array((tokens.decode(row.values.to_numpy()) for row in batch), pa.binary(), size=len(batch))

    return F.arrow_udf(of_batches, "binary")(ids)


def encode_and_decode(text: Column, ranks: dict[bytes, int]) -> Column:
    """A struct of a text's token ids and the bytes that these decode to, made by one worker."""

    def of_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = TokenBytes(ranks)
        for ids, sizes in _encoded(ranks, batches):
            ends = np.cumsum(np.r_[0, sizes])
            decoded = pa.array((tokens.decode(ids[a:b]) for a, b in pairwise(ends)), pa.binary(), size=len(sizes))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))
            yield pa.StructArray.from_arrays([lists, decoded], ["ids", "decoded"])

    return F.arrow_udf(of_batches, "ids array<int>, decoded binary")(text)


def round_trips(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Encode every text and decode the ids: their number, and digests of ids and bytes.

    Null and empty texts have no tokens.  Repeated rows get equal results; other
    columns are ignored; an empty table gives no rows.
    """
    ranks = read_ranks(ranks_path or default_ranks())
    found = docs.select("doc_id", encode_and_decode(text_of("text"), ranks).alias("found"))
    return found.select(
        "doc_id",
        F.size("found.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("found.ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("found.decoded", 256).alias("decoded_sha256"),
    )
