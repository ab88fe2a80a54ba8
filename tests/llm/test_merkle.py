"""Merkle proofs against trees that are built level by level in lists."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tallyloom.llm import merkle

ROWS = "doc_id bigint, source string, leaf string, claim string, root int"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and for each leaf the digests before and after its node on every level."""
    nodes, paths, own = leaves, [[] for _ in leaves], list(range(len(leaves)))
    while len(nodes) > 1:
        for i, at in enumerate(own):
            first = at // merkle.FANOUT * merkle.FANOUT
            paths[i] += ["".join(nodes[first:at]), "".join(nodes[at + 1 : first + merkle.FANOUT])]
            own[i] = at // merkle.FANOUT
        nodes = [sha("".join(nodes[a : a + merkle.FANOUT])) for a in range(0, len(nodes), merkle.FANOUT)]
    return nodes[0], paths


@pytest.mark.parametrize("leaves", [1, 2, 16, 17, 256, 257, 1000, 4096])
def test_places_in_the_log_match_the_order_of_completion(leaves):
    names = [hashlib.sha256(str(i).encode()).digest() for i in range(leaves)]
    for levels in {merkle.height(leaves), merkle.LEVELS}:
        log = merkle.build_log(names, levels)
        places = [merkle.place(level, n, leaves, levels) for level in range(levels + 1) for n in range(-(-leaves // merkle.FANOUT**level))]
        assert sorted(places) == list(range(len(log)))
        found = merkle.runs(b"".join(log), leaves, levels)
        for i in {0, leaves // 2, leaves - 1}:
            assert merkle.fold(names[i].hex(), merkle.siblings(found, i)) == log[-1].hex()


@pytest.mark.parametrize("levels", [1, 3])
def test_proofs_match_trees_in_lists(spark, monkeypatch, levels):
    """Small blocks need several rounds; a third of the rows and more lie in one source."""
    monkeypatch.setattr(merkle, "LEVELS", levels)
    r = random.Random(levels)
    sizes = {"big": 700, None: 3, "": 1, "é": 17, "z": 16, **{f"s{i}": 2 for i in range(30)}}
    rows = [(i, s, sha(f"{i}{s}"), sha("other") if i % 5 == 0 else None, 0) for s, n in sizes.items() for i in r.sample(range(-50, 5000), n)]
    rows += [(None, "big", sha("x"), None, 0), rows[3], rows[3]]
    trees = {s: sorted((x for x in rows if x[1] == s), key=lambda x: (x[0] is not None, x[0] or 0, x[2])) for s in sizes}
    order = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    built = {s: plain_tree([x[2] for x in trees[s]]) for s in order}
    root, above = plain_tree([built[s][0] for s in order])
    expected = []
    for s, up in zip(order, above, strict=True):
        for (doc_id, _, leaf, claim, _), own in zip(trees[s], built[s][1], strict=True):
            path, folded = own + up, claim or leaf
            for before, after in zip(path[::2], path[1::2], strict=True):
                folded = sha(before + folded + after)
            expected.append((doc_id, s, leaf, built[s][0], root, sha("".join(path)), folded, folded == root))
            assert (folded == root) == (claim is None)
    found = merkle.prove_rows(spark.createDataFrame(rows, ROWS)).collect()
    assert sorted(map(str, (tuple(row) for row in found))) == sorted(map(str, expected))


def test_row_digests_tell_nulls_and_lengths_apart(spark):
    df = spark.createDataFrame([(1, None, "é"), (1, "", "é"), (None, "-", "")], "a int, b string, c string")
    found = [row[0] for row in df.select(merkle.row_digest(F.col("a"), F.col("b"), F.col("c"))).collect()]
    assert found == [sha("1:1-2:é"), sha("1:10:2:é"), sha("-1:-0:")]


def test_no_rows_have_no_proofs(spark):
    assert merkle.prove_rows(spark.createDataFrame([], ROWS)).count() == 0
