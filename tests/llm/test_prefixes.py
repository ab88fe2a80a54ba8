"""The prefix trie against a plain dictionary of prefixes."""

from __future__ import annotations

import hashlib
import random

import pytest

from tallyloom.llm import prefixes

TURNS = "conv_id bigint, turns array<struct<role:string,text:string>>, depth int"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_trie(chats: list[tuple]) -> list[tuple]:
    members: dict[tuple, list] = {}
    for conv_id, turns in chats:
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append((conv_id, len(turns)))
    children: dict[tuple, list] = {p: [] for p in members}
    for prefix in members:
        if prefix:
            children[prefix[:-1]].append(prefix)

    def smallest(prefix: tuple):
        return min((i for i, _ in members[prefix] if i is not None), default=None)

    totals: dict[tuple, tuple[int, int]] = {}
    for prefix in sorted(members, key=len, reverse=True):
        own = (len(members[prefix]) - 1) * len(prefix[-1][1].encode()) if prefix else 0
        below = [totals[c] for c in children[prefix]]
        totals[prefix] = (sum(leaves for leaves, _ in below) or 1, own + sum(saved for _, saved in below))
    rows = []
    for prefix, found in members.items():
        ends = sorted((i is not None, i) for i, length in found if length == len(prefix))
        digest = hashlib.sha256(",".join("" if i is None else str(i) for _, i in ends).encode()).hexdigest()
        parent = smallest(prefix[:-1]) if prefix else None
        rows.append((smallest(prefix), len(prefix), parent, len(found), len(children[prefix]), *totals[prefix], digest))
    return rows


def random_chats(r: random.Random, n: int) -> list[tuple]:
    """Conversations that share first turns; a third are alike, and some are empty."""
    turns = [(role, text) for role in ("user", "", "bot") for text in ("", "é", "ab", "long " * 9)]
    common = r.choices(turns, k=6)
    chats = []
    for i in range(n):
        kind = r.randrange(6)
        own = [] if kind == 0 else common if kind < 3 else common[: r.randrange(7)] + r.choices(turns[:4], k=r.randrange(5))
        chats.append((i, [tuple(t) for t in own]))
    return chats


@pytest.mark.parametrize("seed", range(4))
def test_nodes_match_a_dictionary_of_prefixes(spark, seed):
    r = random.Random(seed)
    chats = random_chats(r, [1, 7, 150, 400][seed])
    if seed > 1:
        chats += [(None, chats[3][1]), (3, chats[5][1]), (9, [("user", "x")] * 300)]
    df = spark.createDataFrame([(i, t, 1) for i, t in chats], TURNS)
    found = prefixes.prefix_trie(df)
    assert found.columns == COLUMNS
    assert sorted(map(str, (tuple(row) for row in found.collect()))) == sorted(map(str, plain_trie(chats)))


def test_equal_conversations_over_many_slices(spark):
    """One text fills several slices, so nodes and their lists of ids reach over more than one edge."""
    chats = [(i, [("user", "same"), ("bot", "reply")]) for i in range(300)] + [(1000, []), (1001, [("user", "same")])]
    found = prefixes.prefix_trie(spark.createDataFrame([(i, t, 1) for i, t in chats], TURNS))
    assert sorted(map(str, (tuple(row) for row in found.collect()))) == sorted(map(str, plain_trie(chats)))


def test_turns_are_ordered_with_nulls_first(spark):
    rows = [(1, 2, "b", "z"), (1, None, "a", None), (1, 1, None, "y"), (1, 1, None, "x"), (None, 0, "a", "b")]
    df = prefixes.conversations(spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string"))
    found = {row.conv_id: [tuple(t) for t in row.turns] for row in df.collect()}
    assert found == {1: [("a", ""), ("", "x"), ("", "y"), ("b", "z")], None: [("a", "b")]}


def test_no_conversations_have_no_nodes(spark):
    assert prefixes.prefix_trie(spark.createDataFrame([], TURNS)).count() == 0
