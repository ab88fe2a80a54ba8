"""Dataset manifest: a Merkle tree over the rows of every source, kept as a postorder log.

Up to FANOUT neighbouring nodes are hashed into one, until one is left for each
source, and those of the sources likewise.  The tree is cut every few levels into
aligned blocks.  A builder takes one block and appends each node when it is
complete: after its last child.  A node's place in such a log follows from
its level, its number and the sizes of the subtrees before it, so a proof reads
the siblings that it needs without any links between nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.llm.columns import checkpointed, stored

FANOUT = 16
#: Levels of nodes over the leaves of one block, which so has up to FANOUT ** LEVELS leaves.
LEVELS = 3
#: Leaves that are proved before they are sent on.
BATCH = 1024


def digest(text: str) -> bytes:
    return hashlib.sha256(text.encode()).digest()


def row_digest(*values: Column) -> Column:
    """Hexadecimal digest of one row's values, each with its length before it; null is a dash."""

    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, values)), 256)


def height(leaves: int) -> int:
    """Levels of nodes over the leaves until one is left."""
    levels = 0
    while FANOUT**levels < leaves:
        levels += 1
    return levels


def place(level: int, number: int, leaves: int, levels: int) -> int:
    """Where a node stands in the log.

    Its last leaf stands behind all leaves before it and all subtrees that are
    complete by then; the nodes up to this one follow at once.
    """
    last = min((number + 1) * FANOUT**level, leaves) - 1
    return last + sum(last // FANOUT**k for k in range(1, levels + 1)) + level


def build_log(leaves: list[bytes], levels: int) -> list[bytes]:
    """The nodes of one block in the order in which they are complete."""
    log: list[bytes] = []
    for leaf, own in enumerate(leaves):
        log.append(own)
        for level in range(1, levels + 1):
            if (leaf + 1) % FANOUT**level and leaf + 1 < len(leaves):
                break
            last = leaf // FANOUT ** (level - 1)
            children = range(last // FANOUT * FANOUT, last + 1)
            log.append(digest(b"".join(log[place(level - 1, c, len(leaves), levels)] for c in children).hex()))
    return log


def runs(log: bytes, leaves: int, levels: int) -> list[list[str]]:
    """For each level, the joined digests of every run of nodes that have one parent."""
    found = []
    for level in range(levels):
        places = (32 * place(level, n, leaves, levels) for n in range(-(-leaves // FANOUT**level)))
        text = b"".join(log[a : a + 32] for a in places).hex()
        found.append([text[a : a + 64 * FANOUT] for a in range(0, len(text), 64 * FANOUT)])
    return found


def siblings(found: list[list[str]], leaf: int) -> list[str]:
    """For each level, the digests before and after the leaf's own node in its run."""
    path = []
    for of_level in found:
        run, own = of_level[leaf // FANOUT], 64 * (leaf % FANOUT)
        path += [run[:own], run[own + 64 :]]
        leaf //= FANOUT
    return path


def fold(leaf: str, path: list[str]) -> str:
    """The root that a leaf and its siblings lead to."""
    for before, after in zip(path[::2], path[1::2], strict=True):
        leaf = digest(before + leaf + after).hex()
    return leaf


def _numbered(leaves: DataFrame) -> DataFrame:
    """Add each row's ``number`` in its tree, by key, and the ``size`` of the tree.  No tree has to fit into one task."""
    parts = int(leaves.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = leaves.repartitionByRange(parts, "tree", "key", "leaf").sortWithinPartitions("tree", "key", "leaf")
    # The id counts up within a part of the order and leaves a gap between parts.
    placed = checkpointed(ordered.withColumns({"at": F.monotonically_increasing_id(), "part": F.spark_partition_id()}))
    found = placed.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    found = found.select(F.col("tree").alias("of"), F.col("part").alias("within"), (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    same = F.col("tree").eqNullSafe(F.col("of")) & (F.col("part") == F.col("within"))
    return placed.join(found, same).withColumn("number", F.col("at") + F.col("shift")).drop("of", "within", "shift", "at", "part")


def _build_blocks(leaves: DataFrame) -> DataFrame:
    """One row per block of a tree: its log, its root, and the keys and claims of its leaves."""
    block = F.floor(F.col("number") / FANOUT**LEVELS).alias("block")
    member = F.struct("number", F.unhex("leaf").alias("leaf"), "key", F.unhex("claim").alias("claim"))
    blocks = leaves.groupBy("tree", block).agg(F.sort_array(F.collect_list(member)).alias("m"), F.max("size").alias("size"))

    def logs(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for found, sizes in batches:
            rows = zip(found, sizes.to_pylist(), strict=True)
            yield pa.array([b"".join(build_log(own.as_py(), min(LEVELS, height(size)))) for own, size in rows], pa.binary())

    built = blocks.select("tree", "block", "size", "m.leaf", "m.key", "m.claim").withColumn("log", F.arrow_udf(logs, "binary")("leaf", "size"))
    root = F.lower(F.hex(F.substring("log", -32, 32)))
    return stored(built.drop("leaf").withColumn("root", root))


def _build_trees(leaves: DataFrame) -> list[DataFrame]:
    """Blocks of all rounds, lowest first; the block roots of one round are the leaves of the next."""
    rounds = [_build_blocks(leaves)]
    while rounds[-1].where("block > 0").head(1):
        above = rounds[-1].select("tree", F.col("block").alias("number"), F.col("root").alias("leaf"), F.ceil(F.col("size") / FANOUT**LEVELS).alias("size"))
        rounds.append(_build_blocks(above.withColumns({"key": F.col("number"), "claim": F.lit(None).cast("string")})))
    return rounds


def _proved(blocks: DataFrame, above: DataFrame, with_paths: bool) -> DataFrame:
    """Every leaf of the blocks with its siblings in the block and then those of the block itself.

    ``above`` has these for each tree and block, and the two roots, which are
    handed on.  Without paths, only what follows from them is kept.
    """
    same = F.col("tree").eqNullSafe(F.col("of")) & (F.col("block") == F.col("within"))
    joined = blocks.drop("root").join(above.withColumnsRenamed({"tree": "of", "block": "within"}), same).drop("of", "within")
    kinds = {"tree": pa.string(), "number": pa.int64(), "key": pa.int64(), "leaf": pa.string(), "subroot": pa.string(), "root": pa.string()}
    kinds |= {"path": pa.list_(pa.string())} if with_paths else {"proof_sha256": pa.string(), "folded_root": pa.string()}

    def leaves_of(row: dict) -> Iterator[dict]:
        levels, n = min(LEVELS, height(row["size"])), len(row["key"])
        found = runs(row["log"], n, levels)
        for i, (key, claim) in enumerate(zip(row["key"], row["claim"], strict=True)):
            path = siblings(found, i) + row["path"]
            at = 32 * place(0, i, n, levels)
            leaf = row["log"][at : at + 32].hex()
            proof = {"path": path} if with_paths else {"proof_sha256": digest("".join(path)).hex(), "folded_root": fold(claim.hex() if claim else leaf, path)}
            yield {"tree": row["tree"], "number": row["block"] * FANOUT**LEVELS + i, "key": key, "leaf": leaf, "subroot": row["subroot"], "root": row["root"], **proof}

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema, held = pa.schema(kinds), []
        for batch in batches:
            for i in range(batch.num_rows):
                for leaf in leaves_of(batch.slice(i, 1).to_pylist()[0]):
                    held.append(leaf)
                    if len(held) == BATCH:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held = []
        yield pa.RecordBatch.from_pylist(held, schema)

    types = {pa.int64(): "long", pa.string(): "string"}
    return joined.mapInArrow(of_batches, ", ".join(f"{name} {types.get(kind, 'array<string>')}" for name, kind in kinds.items()))


def _down(rounds: list[DataFrame], above: DataFrame, with_paths: bool) -> DataFrame:
    """The leaves of the lowest round; ``above`` has tree, path, subroot and root of every tree."""
    above = above.withColumn("block", F.lit(0).cast("long"))
    for blocks in reversed(rounds[1:]):
        above = stored(_proved(blocks, above, True).select("tree", F.col("number").alias("block"), "path", "subroot", "root"))
    return _proved(rounds[0], above, with_paths)


def prove_rows(rows: DataFrame) -> DataFrame:
    """Build the trees over ``rows`` and check every row against the root.

    ``rows`` has source, doc_id, leaf (the digest on record) and claim (the digest
    of the row as it is now; null where that is the same).  In every source,
    leaves are ordered by doc_id, and sources by name; nulls come first.  Equal
    ids are ordered by leaf, and all of them count.  Other columns are ignored.

    Columns: doc_id, source, leaf, subroot (of the source), root, proof_sha256
    (digest of all siblings from the leaf to the root), folded_root (what the claim
    and the siblings lead to) and verified (whether that is the root).  No rows
    give no rows.
    """
    leaves = stored(rows.select(F.col("source").alias("tree"), F.col("doc_id").cast("long").alias("key"), "leaf", "claim"))
    rounds = _build_trees(_numbered(leaves))
    sources = rounds[-1].select(F.lit("").alias("tree"), F.col("tree").alias("key"), F.col("root").alias("leaf"), F.lit(None).cast("string").alias("claim"))
    sources = stored(_numbered(sources))
    top = _build_trees(sources.withColumn("key", F.col("number")))
    root = top[-1].select("tree", F.array().cast("array<string>").alias("path"), F.col("root").alias("subroot"), "root")
    found = _down(top, root, True).select("number", "path", F.col("leaf").alias("subroot"), "root")
    above = stored(sources.select(F.col("key").alias("tree"), "number").join(found, "number").drop("number"))
    checked = _down(rounds, above, False).withColumn("verified", F.col("folded_root") == F.col("root"))
    return checked.select(F.col("key").alias("doc_id"), F.col("tree").alias("source"), "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified")
