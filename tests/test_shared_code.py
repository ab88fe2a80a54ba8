"""Search, copied passages, collocations and recurring words against plain Python versions."""

from __future__ import annotations

import datetime as dt
import math
import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from tallyloom.operators import kmers, passages, search
from tallyloom.operators.tokens import collocations

FILES = "file_id long, repo string, path string, committed_at timestamp, content string"


def plain_ranks(files: dict, searches: list, k: int) -> list[tuple]:
    """Every file scored for every search."""
    counts = {i: Counter((text or "").split()) for i, text in files.items()}
    mean = sum(c.total() for c in counts.values()) / len(files)
    holders = Counter(t for c in counts.values() for t in c)
    found = []
    for search_id, text in searches:
        scores = {}
        for i, c in counts.items():
            for t in set((text or "").split()) & set(c):
                rarity = math.log(1 + (len(files) - holders[t] + 0.5) / (holders[t] + 0.5))
                scores[i] = scores.get(i, 0) + rarity * 2.2 * c[t] / (c[t] + 1.2 * (0.25 + 0.75 * c.total() / mean))
        best = sorted((-round(s, 6), i) for i, s in scores.items())[:k]
        found += [(search_id, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    return found


@pytest.mark.parametrize("k", [1, 3, 10])
def test_search_matches_scores_of_all_files(spark, k):
    r = random.Random(k)
    words = ["the"] * 30 + ["int"] * 12 + ["a", "b", "c", "d", "e", "f", "g", "É"]
    files = {i: " ".join(r.choices(words, k=r.choice([0, 3, 8, 8, 40]))) for i in range(1, 150)}
    files |= {200: None, 201: "", 202: "a b", 203: "a b"}
    searches = [(i, " ".join(r.choices(words + ["unseen"], k=r.randint(0, 6)))) for i in range(60)]
    searches += [(100, None), (101, "the"), (102, "the the"), (103, "a b"), (104, "b a a")]
    found = search.rank_files(spark.createDataFrame(list(files.items()), "file_id long, content string"), spark.createDataFrame(searches, "search_id long, text string"), k)
    expected = plain_ranks(files, searches, k)
    assert {tuple(x)[:3]: x.score for x in found.collect()} == pytest.approx({x[:3]: x[3] for x in expected}, abs=1.1e-6)


def test_search_pairs_every_block_of_files_and_searches(spark, monkeypatch):
    monkeypatch.setattr(search, "FILE_BLOCKS", 1)
    monkeypatch.setattr(search, "BLOCK_FILES", 9)
    monkeypatch.setattr(search, "BLOCK_SEARCHES", 3)
    r = random.Random(4)
    files = {i: " ".join(r.choices("aabcdef", k=r.randint(0, 9))) for i in range(40)}
    searches = [(i, " ".join(r.choices("abcdefg", k=r.randint(1, 4)))) for i in range(20)]
    found = search.rank_files(spark.createDataFrame(list(files.items()), "file_id long, content string"), spark.createDataFrame(searches, "search_id long, text string"), 4)
    assert {tuple(x)[:3]: x.score for x in found.collect()} == pytest.approx({x[:3]: x[3] for x in plain_ranks(files, searches, 4)}, abs=1.1e-6)


def test_a_frequent_token_leaves_a_task_with_the_best_files_only():
    n = 5_000
    postings = pa.table({"file_id": range(n, 0, -1), "token": ["the"] * n, "weight": [1.0, 2.0] * (n // 2)})
    searches = pa.table({"group": [7, 8, 9], "terms": [["the"], ["rare"], ["rare", "the"]]})
    best = search._best_of_block(3)(postings, searches).to_pylist()
    assert sorted(tuple(x.values()) for x in best) == [(g, i, 2.0) for g in (7, 9) for i in (1, 3, 5)]


def test_search_without_files_or_searches(spark):
    files = spark.createDataFrame([(1, "a")], "file_id long, content string")
    searches = spark.createDataFrame([(1, "a")], "search_id long, text string")
    assert search.rank_files(files.limit(0), searches).count() == 0
    assert search.rank_files(files, searches.limit(0)).count() == 0


def test_copied_passages_match_all_passages_compared(spark):
    r = random.Random(5)
    letters = "abcdefgh"
    blocks = [[r.choice(letters) * r.randint(1, 3) for _ in range(r.choice([30, 55, 90]))] for _ in range(12)]
    rows = [(i, r.choice("rs"), r.choice("pq"), dt.datetime(2025, 1, r.randint(1, 9)), [t for b in r.choices(blocks, k=r.randint(0, 4)) for t in b]) for i in range(60)]
    rows.append((60, "t", "p", dt.datetime(2025, 1, 1), ["x"] * 120))  # one passage, many times
    rows.append((61, "t", "q", dt.datetime(2025, 1, 1), ["x"] * 50))
    origins: dict[tuple, tuple] = {}
    held = {row[0]: {tuple(row[4][i : i + 50]) for i in range(len(row[4]) - 49)} for row in rows}
    for row in rows:
        for passage in held[row[0]]:
            origins[passage] = min(origins.get(passage, (row[3], row[0])), (row[3], row[0]))
    place = {row[0]: row[1:3] for row in rows}
    expected = Counter((i, origins[p][1]) for i, found in held.items() for p in found if place[i] != place[origins[p][1]])
    joined = [(*row[:4], "".join(t + r.choice([" ", "\n", "_1;"]) for t in row[4])) for row in rows] + [(99, "r", "gone", rows[0][3], None)]
    found = passages.copied_passages(spark.createDataFrame(joined, FILES)).collect()
    assert {(x.file_id, x.origin_id): x.n_passages for x in found} == expected
    assert len(found) == len(expected) > 20 and expected[61, 60] == 1


def test_collocations_match_the_four_cells(spark):
    r = random.Random(6)
    lines = [" ".join(r.choice(["new york", "a", "b", "a b c", "if x", "é"]) for _ in range(r.randint(0, 5))) for _ in range(400)] + [None, "", "one"]
    pairs = Counter(p for line in lines for p in zip((line or "").split(), (line or "").split()[1:]))
    total, expected = pairs.total(), {}
    for (one, two), n in pairs.items():
        a, b = sum(c for p, c in pairs.items() if p[0] == one), sum(c for p, c in pairs.items() if p[1] == two)
        cells = [(n, a * b), (a - n, a * (total - b)), (b - n, (total - a) * b), (total - a - b + n, (total - a) * (total - b))]
        score = 2 * sum(o * math.log(o * total / e) for o, e in cells if o)
        if n > a * b / total and score >= 10.83:
            expected[one, two, n] = score
    found = collocations(spark.createDataFrame([(x,) for x in lines], "line string"), "line").collect()
    assert {tuple(x)[:3]: x.score for x in found} == pytest.approx(expected)
    assert ("new", "york") in {k[:2] for k in expected}


def test_reads_are_worked_on_in_groups_of_bounded_size(monkeypatch):
    r = random.Random(8)
    texts = pa.array(["".join(r.choices("ACGT", k=r.randint(21, 80))) for _ in range(60)])
    whole = kmers.stretches.func(texts), kmers.word_numbers.func(texts)
    monkeypatch.setattr(kmers, "AT_ONCE", 100)
    assert (kmers.stretches.func(texts), kmers.word_numbers.func(texts)) == whole
    assert len(kmers.stretches.func(texts[:0])) == 0


def test_packed_reads_are_small_and_keep_every_word():
    r = random.Random(9)
    texts = pa.array(["".join(r.choices("ACGT", k=r.randint(21, 150))) for _ in range(3_000)] + ["A" * 100] * 500)
    files = pa.array(["a long name of a file"] * 1_500 + [None] * 2_000, pa.string())
    reads = pa.RecordBatch.from_arrays([files, texts, kmers.stretches.func(texts)], ["bam_file", "bases", "at"])
    (packed,) = kmers._packed(iter([reads]))
    numbers, counts = kmers._cut(*(packed[name].flatten().to_numpy().view(kind) for name, kind in (("bases", "u8"), ("words", "i1"), ("times", "i8"))))
    found: Counter = Counter()
    for number, n in zip(numbers.tolist(), counts.tolist(), strict=True):
        found[number] += n
    assert found == Counter(number for words in kmers.word_numbers.func(texts).to_pylist() for number in words)
    assert packed.nbytes < 5 * len(numbers)  # as text, a word took over 10 bytes
    assert [len(x) for x in kmers._packed(iter([reads[:0]]))] == [0]


@pytest.mark.parametrize("at_once", [1 << 20, 3_000, 100])  # all files are small, one is large, most are
def test_recurring_words_match_every_word_cut(spark, monkeypatch, at_once):
    monkeypatch.setattr(kmers, "AT_ONCE", at_once)
    r = random.Random(7)
    swap = str.maketrans("ACGT", "TGCA")
    genome = "".join(r.choices("ACGT", k=300)) + "A" * 60 + "ACGT" * 12
    rows = []
    for _ in range(250):
        at = r.randrange(len(genome) - 20)
        bases = genome[at : at + r.choice([20, 21, 22, 60, 100])]
        bases = "".join(r.choice("ACGTN") if r.random() < 0.01 else x for x in bases)
        bases = bases.translate(swap)[::-1] if r.random() < 0.5 else bases
        rows.append((r.choice(["f", "f", "f", "g", None]), r.choice([0, 4, 16, 0x200, 0x400, 0x100, 0x800]), r.choice([bases, bases.lower()])))
    rows += [("f", 0, None), ("f", 0, ""), ("h", 0, "N" * 40)]
    words = Counter()
    for file, flag, bases in rows:
        for i in range(len(bases or "") - 20):
            word = bases[i : i + 21].upper()
            if not flag & 0x900 and set(word) <= set("ACGT"):
                words[file, min(word, word.translate(swap)[::-1])] += 1
    found = kmers.recurring_words(spark.createDataFrame(rows, "bam_file string, flag int, seq string")).collect()
    expected = {key: n for key, n in words.items() if n > 1}
    assert {(x.bam_file, x.kmer): x.n for x in found} == expected
    assert len(found) == len(expected) > 100


def test_reads_of_small_files_are_shuffled_whole(spark):
    reads = spark.createDataFrame([("f", 0, "ACGT" * 9)], "bam_file string, flag int, seq string")
    plan = kmers.recurring_words(reads)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"Exchange hashpartitioning\(bam_file#\d+, \d+\)", plan)
