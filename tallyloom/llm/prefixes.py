"""Prefix trie of conversations: which of them start with the same turns.

Each conversation becomes a key, one digest for each turn.  In the order of the
keys, the conversations that share a prefix are neighbours, and the number of
turns that two neighbours share tells where every prefix begins and ends.  A
sparse table of minima over these numbers lets each candidate prefix search for
its left and its right end on its own, by halving steps.

The order is cut into slices of bounded size, one for a task.  Prefixes that
reach over the edge of a slice give one partial row for each slice, and these
are summed up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.llm.columns import checkpointed, stored, text_of

#: Bytes of a turn's digest.
DIGEST = 16
#: Turns in a slice, about.
SLICE_TURNS = 1_000_000
NO_ID = np.iinfo(np.int64).max
EMPTY = hashlib.sha256(b"").hexdigest()

NODE = "depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
PART = f"slice int, owner int, parent_owner int, ends string, {NODE}"


def conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation, conv_id and turns, from one row per turn.

    Turns are in the order of ``turn``, null first, and of role and text where
    that is equal.  Null roles and texts count as empty.  A conversation has to
    fit into one row.
    """
    rows = turns.select("conv_id", F.struct("turn", text_of("role").alias("role"), text_of("text").alias("text")).alias("t"))
    gathered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    return gathered.select("conv_id", F.transform("t", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def _keys(chats: DataFrame) -> DataFrame:
    """Each conversation's id, its key and the bytes of each turn's text."""

    def digest(turn: Column) -> Column:
        return F.md5(F.concat(F.octet_length(turn["role"]).cast("string"), F.lit(":"), turn["role"], turn["text"]).cast("binary"))

    key = F.unhex(F.array_join(F.transform("turns", digest), ""))
    sizes = F.transform("turns", lambda t: F.octet_length(t["text"]).cast("long"))
    return chats.select(F.col("conv_id").cast("long").alias("conv_id"), key.alias("key"), sizes.alias("sizes"))


def _shared(one: Column, two: Column) -> Column:
    """The number of turns at the start of both keys."""
    n = (F.least(F.length(one), F.length(two)) / DIGEST).cast("int")
    places = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))

    def differs(i: Column) -> Column:
        return one.substr(i * DIGEST + 1, F.lit(DIGEST)) != two.substr(i * DIGEST + 1, F.lit(DIGEST))

    return F.coalesce(F.array_min(F.filter(places, differs)), n)


def _edges(slices: DataFrame) -> np.ndarray:
    """One row (slice, edge, through) for each slice that has rows.

    ``edge`` is how many turns its first key shares with the key before it, -1
    for the first slice; ``through`` is how many of them all its keys have.
    """
    ends = slices.groupBy("slice").agg(F.min("key").alias("first"), F.max("key").alias("last"))
    ends = ends.withColumn("before", F.lag("last").over(Window.orderBy("slice")))
    shared = F.when(F.col("before").isNull(), -1).otherwise(_shared(F.col("first"), F.col("before")))
    through = F.least(shared, _shared(F.col("first"), F.col("last")))
    return np.array(sorted(ends.select("slice", shared, through).collect()), np.int64).reshape(-1, 3)


class RangeMinima:
    """Minima of all runs whose length is a power of two; any run's minimum is that of two of them."""

    def __init__(self, values: np.ndarray) -> None:
        self.levels = [values]
        while len(values) > (half := 1 << (len(self.levels) - 1)):
            values = np.minimum(values[:-half], values[half:])
            self.levels.append(values)

    def of(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Minimum from ``first`` to ``last``, both included."""
        level = np.frexp((last - first + 1).astype(np.float64))[1] - 1
        found = np.empty(len(first), self.levels[0].dtype)
        for k in np.unique(level):
            at = level == k
            found[at] = np.minimum(self.levels[k][first[at]], self.levels[k][last[at] - (1 << k) + 1])
        return found

    def left_end(self, rows: np.ndarray, at_least: np.ndarray) -> np.ndarray:
        """For each row, the smallest l such that no value after l, up to the row, is below the bound."""
        left = rows.copy()
        for k in reversed(range(len(self.levels))):
            start = left - (1 << k) + 1
            left = np.where((start >= 1) & (self.levels[k][np.maximum(start, 0)] >= at_least), start - 1, left)
        return left

    def right_end(self, rows: np.ndarray, at_least: np.ndarray) -> np.ndarray:
        """For each row, the largest r such that no value after the row, up to r, is below the bound."""
        right = rows.copy()
        for k in reversed(range(len(self.levels))):
            table = self.levels[k]
            fits = right + 1 < len(table)
            right = np.where(fits & (table[np.minimum(right + 1, len(table) - 1)] >= at_least), right + (1 << k), right)
        return right


def _shared_with_row_before(digests: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Turns that each key shares with the one before it; -1 for the first."""
    row = np.repeat(np.arange(len(lengths)), lengths)
    place = np.arange(len(digests)) - starts[row]
    before = np.maximum(row - 1, 0)
    comparable = (row > 0) & (place < lengths[before])
    same = comparable & (digests == digests[np.where(comparable, starts[before] + place, 0)]).all(axis=1)
    shared = lengths.copy()
    np.minimum.at(shared, row[~same], place[~same])
    shared[0] = -1
    return shared


def slice_nodes(number: int, ids: np.ndarray, digests: np.ndarray, lengths: np.ndarray, sizes: np.ndarray, edges: np.ndarray) -> dict:
    """The nodes of one slice of sorted keys, as columns.

    Complete nodes have no owner.  The others get as owner the slice where they
    begin, and hold what this slice adds to them.
    """
    numbers, edge, through = edges.T
    me, n = int(np.searchsorted(numbers, number)), len(ids)
    before, after = int(edge[me]), int(edge[me + 1]) if me + 1 < len(edge) else -1
    starts = np.cumsum(lengths) - lengths
    shared = _shared_with_row_before(digests, starts, lengths)
    minima, lowest = RangeMinima(shared), RangeMinima(ids)

    # Candidates: the prefixes that a row doesn't share with the row before, and the longest that it does.
    shortest = np.maximum(shared, 0)
    many = lengths - shortest + 1
    offset = np.cumsum(many) - many
    row = np.repeat(np.arange(n), many)
    depth = np.arange(len(row)) - offset[row] + shortest[row]
    left, right = minima.left_end(row, depth), minima.right_end(row, depth)
    node = offset[left] + depth - shortest[left]  # the candidate at the row where the prefix begins
    mine = np.flatnonzero(node == np.arange(len(row)))
    left, right, depth, row = left[mine], right[mine], depth[mine], row[mine]
    parent = np.where(depth > 0, node[np.maximum(mine - 1, 0)], -1)

    from_before, to_next = (left == 0) & (depth <= before), (right == n - 1) & (depth <= after)
    crossing = from_before | to_next
    children = np.bincount(parent[(depth > 0) & ~from_before], minlength=len(node))[mine]
    last_of_leaf = np.r_[shared[1:], after] < lengths
    leaves = np.cumsum(np.r_[0, last_of_leaf])
    # What a row saves is the text of all turns that it shares with the row before.
    text = np.cumsum(np.r_[0, sizes])
    saves = np.cumsum(np.r_[0, text[starts + np.r_[max(before, 0), shared[1:]]] - text[starts]])
    first_saving = left + ~from_before
    above = text[starts[row] + np.maximum(depth - 1, 0)] - text[starts[row]]
    saved = saves[right + 1] - saves[first_saving] - (right + 1 - first_saving) * above

    # Conversations that end at a node are equal, and are the first of its rows.
    place = np.full(len(node), -1)
    place[mine] = np.arange(len(mine))
    firsts = np.flatnonzero(np.r_[True, shared[1:] < lengths[1:]])
    names = ["" if i == NO_ID else str(i) for i in ids.tolist()]
    ends = [""] * len(mine)
    for at, first, stop in zip(place[offset[firsts] + many[firsts] - 1].tolist(), firsts.tolist(), [*firsts[1:].tolist(), n], strict=True):
        ends[at] = ",".join(names[first:stop])

    # A prefix from before begins in the last slice that it doesn't run through.
    owner_at = {d: int(numbers[np.flatnonzero(through[:me] < d)[-1]]) for d in range(before + 1)}
    owners = [(owner_at[d] if old else number) if cross else None for d, old, cross in zip(depth.tolist(), from_before.tolist(), crossing.tolist(), strict=True)]
    low = lowest.of(left, right)
    above_me = np.where(parent >= 0, place[parent], -1).tolist()
    parent_owners = [None if p < 0 else owners[p] for p in above_me]
    low_ids = [None if i == NO_ID else i for i in low.tolist()]
    return {
        "slice": [number] * len(mine),
        "owner": owners,
        "parent_owner": parent_owners,
        "ends": [e if o is not None else None for e, o in zip(ends, owners, strict=True)],
        "depth": depth,
        "conv_id": low_ids,
        "parent_conv_id": [None if p < 0 or o is not None else low_ids[p] for p, o in zip(above_me, parent_owners, strict=True)],
        "n_convs": right - left + 1,
        "n_children": children,
        "n_leaves": leaves[right + 1] - leaves[left],
        "saved_tokens": saved,
        "ends_sha256": [None if o is not None else hashlib.sha256(e.encode()).hexdigest() if e else EMPTY for e, o in zip(ends, owners, strict=True)],
    }


def _nodes_of_slices(slices: DataFrame, edges: np.ndarray) -> DataFrame:
    kinds = {"slice": pa.int32(), "owner": pa.int32(), "parent_owner": pa.int32(), "ends": pa.string(), "ends_sha256": pa.string()}

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [b for b in batches if b.num_rows]
        if not parts:
            return
        table = pa.Table.from_batches(parts).combine_chunks()
        keys = b"".join(table["key"].to_pylist())
        sizes = np.asarray(pa.compute.list_flatten(table["sizes"]).combine_chunks(), np.int64)
        lengths = np.asarray(pa.compute.list_value_length(table["sizes"]), np.int64)
        ids = np.asarray(table["conv_id"].fill_null(NO_ID), np.int64)
        digests = np.frombuffer(keys, np.uint64).reshape(-1, 2)
        found = slice_nodes(table["slice"][0].as_py(), ids, digests, lengths, sizes, edges)
        arrays = {name: pa.array(values, kinds.get(name, pa.int64())) for name, values in found.items()}
        yield from pa.table(arrays).to_batches(max_chunksize=20_000)

    return slices.mapInArrow(of_batches, PART)


def _digests_of_ends(parts: DataFrame) -> DataFrame:
    """One digest for each crossing node, read piece by piece in the order of the slices."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, hashlib.sha256()

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{"owner": node[0], "depth": node[1], "ends_sha256": digest.hexdigest()}], schema)

        schema = pa.schema({"owner": pa.int32(), "depth": pa.int64(), "ends_sha256": pa.string()})
        for batch in batches:
            for owner, depth, ends in zip(*(batch.column(c) for c in ("owner", "depth", "ends")), strict=True):
                if (owner.as_py(), depth.as_py()) == node:
                    digest.update(b",")
                else:
                    if node:
                        yield row()
                    node, digest = (owner.as_py(), depth.as_py()), hashlib.sha256()
                digest.update(ends.as_py().encode())
        if node:
            yield row()

    pieces = parts.where("ends != ''").select("owner", "depth", "slice", "ends").repartition("owner", "depth")
    return pieces.sortWithinPartitions("owner", "depth", "slice").mapInArrow(of_batches, "owner int, depth long, ends_sha256 string")


def prefix_trie(chats: DataFrame) -> DataFrame:
    """Every distinct start of the conversations in ``chats`` (conv_id and turns, an array of role and text).

    A node stands for the first ``depth`` turns of its members; the root has
    depth 0, and all conversations, empty ones too, are its members.  Columns:
    conv_id (smallest member), depth, parent_conv_id (that of the parent; null
    for the root), n_convs (members), n_children, n_leaves (nodes without
    children in the subtree, the node included), saved_tokens (bytes of text that
    members repeat in the subtree: what a cache of prefixes saves) and ends_sha256
    (digest of the sorted, comma-joined ids of the members that end here).

    A conversation without an id counts as a member, has an empty name in that
    list, and is no smallest member unless it is alone.  Ids that occur several
    times are members as often.  Other columns are ignored.  No conversations
    have no nodes.
    """
    keys = checkpointed(_keys(chats))
    turns = keys.agg(F.sum(F.size("sizes") + 1)).first()[0] or 0
    count = max(keys.sparkSession.sparkContext.defaultParallelism, turns // SLICE_TURNS + 1)
    ordered = keys.repartitionByRange(count, "key", "conv_id").sortWithinPartitions("key", "conv_id")
    slices = checkpointed(ordered.withColumn("slice", F.spark_partition_id()))
    parts = stored(_nodes_of_slices(slices, _edges(slices)))

    crossing = parts.where("owner IS NOT NULL")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    whole = crossing.groupBy("owner", "depth", "parent_owner").agg(F.min("conv_id").alias("conv_id"), *sums)
    whole = whole.join(_digests_of_ends(crossing), ["owner", "depth"], "left").fillna(EMPTY, "ends_sha256")
    whole = stored(whole.withColumn("parent_conv_id", F.lit(None).cast("long")))

    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    nodes = parts.where("owner IS NULL").select("parent_owner", *columns).unionByName(whole.select("parent_owner", *columns))
    parents = whole.select(F.col("owner").alias("parent_owner"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("crossing"))
    below = nodes.where("parent_owner IS NOT NULL").join(parents, ["parent_owner", "depth"]).withColumn("parent_conv_id", F.col("crossing"))
    return nodes.where("parent_owner IS NULL").select(columns).union(below.select(columns))
