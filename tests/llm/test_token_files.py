"""Files of token ids: searches against plain arrays, and documents read back against the tokenizer library."""

from __future__ import annotations

import io
import json
import random
import sys
from collections import Counter
from itertools import product

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyloom.llm import tokenfiles, wavelets

DOCUMENTS = "doc_id bigint, text string, ids string"


@pytest.mark.parametrize(("size", "highest"), [(0, 9), (1, 0), (500, 3), (70_000, 49_407), (200_000, 1 << 20)])
def test_searches_match_plain_arrays(size, highest):
    random = np.random.default_rng(size)
    ids = random.integers(0, highest, size, np.uint32, endpoint=True)
    ids[random.random(size) < 0.3] = highest // 2
    buffer = io.BytesIO()
    wavelets.write_matrix(buffer, ids, np.array([7]), np.array([size]))
    file = wavelets.TokenFile(buffer)
    assert np.array_equal(file.ids(), ids) and [a.tolist() for a in file.documents()] == [[7], [size]]
    for at in random.integers(0, size, 20) if size else []:
        assert file[int(at)] == ids[at]
    for token in {0, highest // 2, highest, highest + 1, *ids[:5].tolist()}:
        places = np.flatnonzero(ids == token)
        start, stop = sorted(random.integers(0, size, 2, endpoint=True).tolist())
        assert file.count(token, start, stop) == ((places >= start) & (places < stop)).sum()
        for number in {0, len(places) // 2, len(places) - 1, len(places)}:
            assert file.find(token, number) == (places[number] if 0 <= number < len(places) else -1)


def _texts() -> list[str | None]:
    r = random.Random(9)
    bits = ["Tree", "tree ", " ", "\n", "\t", "é", "é", "ΟΔΟΣ", "日本", "12", "'s", "?!", "\x1c", "\xa0", "<|endoftext|>", "x" * 50, "\r\n"]
    return [None, "", " \n", "long word " * 20_000, *("".join(r.choices(bits, k=r.randint(1, 25))) for _ in range(300))]


def test_documents_read_back_as_the_library_encodes_them(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tokenfiles, "FILE_IDS", 1000)
    monkeypatch.setattr(tokenfiles, "SHARE", 500)
    library = Tokenizer.from_file(tokenfiles.default_tokenizer())
    rows = [(i * 7 % 1009, t, "x") for i, t in enumerate(_texts())]
    rows += [(None, "no id", "x"), (5000, "twice", "x"), (5000, "twice", "x"), (5000, "other text", "x")]
    files = tokenfiles.write_token_files(spark.createDataFrame(rows, DOCUMENTS), str(tmp_path))
    assert files.count() > 4
    found = sorted(tokenfiles.read_token_files(files).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted((r[0] for r in rows), key=lambda i: -1 if i is None else i)
    start, expected = 0, {}
    for doc_id, text, _ in rows:
        expected.setdefault(doc_id, []).append([*library.encode(text or "", add_special_tokens=False).ids, 2])
    for row in found:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert row.start == start
        expected[row.doc_id].remove(ids)
        start += len(ids)
    every = np.concatenate([np.frombuffer(r.ids, "<u4") for r in found])
    word = library.encode("tree").ids[0]
    counted = tokenfiles.find_tokens(files, [word, 2]).groupBy("token").sum("n").collect()
    assert {r[0]: r[1] for r in counted} == {word: (every == word).sum(), 2: (every == 2).sum()}


def test_words_in_all_scripts_match_the_library():
    with open(tokenfiles.default_tokenizer(), encoding="utf-8") as file:
        definition = file.read()
    library, own, r = Tokenizer.from_str(definition), tokenfiles.WordTokenizer(definition), random.Random(2)
    characters = [*map(chr, range(0x250)), *"ΣσςẞK\u0301\u0307\u200b日ा", "'s", "'LL", "don't", "<|startoftext|>", "<|STARTOFTEXT|>"]
    texts = [*characters, *("".join(r.choices(characters, k=r.randint(2, 12))) for _ in range(20_000))]
    ids, sizes = own.encode(texts)
    expected = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert sizes.tolist() == list(map(len, expected)) and ids.tolist() == [i for e in expected for i in e]


@pytest.mark.parametrize("pattern", [r"\p{Han}+|\p{L}+|[\p{N}]|[^\s\p{L}\p{N}]+", r"[\p{Han}]|[\p{L}]+|[^\s\p{L}]", r"\w+|[^\s\w]+", r"[^\s\P{L}]+|[^\s\p{L}]", r"[\p{L}\p{P}]+"])
def test_other_patterns_of_pieces_match_the_library(pattern):
    with open(tokenfiles.default_tokenizer(), encoding="utf-8") as file:
        definition = json.load(file)
    definition["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"] = pattern
    library, own = Tokenizer.from_str(json.dumps(definition)), tokenfiles.WordTokenizer(json.dumps(definition))
    texts = ["Tree-house [x]|y 12² ½", "İstanbul ȺȾ_a^b]", "日本語 tree日本", "", *map(chr, range(0x21, 0x7F))]
    ids, sizes = own.encode(texts)
    expected = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert sizes.tolist() == list(map(len, expected)) and ids.tolist() == [i for e in expected for i in e]


def test_new_words_of_known_pieces_need_no_calls_of_their_own():
    with open(tokenfiles.default_tokenizer(), encoding="utf-8") as file:
        own = tokenfiles.WordTokenizer(file.read())
    parts = ["".join(p) for p in product("abcd", repeat=3)]
    own.encode([" ".join(parts), "-"])
    words, calls = ["-".join(p) for p in product(parts, repeat=2)], Counter()
    sys.setprofile(lambda _frame, event, _arg: calls.update([event]))
    try:
        own.encode([" ".join(words)])
    finally:
        sys.setprofile(None)
    assert calls.total() < len(words) / 2


def test_no_documents_give_no_files(spark, tmp_path):
    files = tokenfiles.write_token_files(spark.createDataFrame([], DOCUMENTS), str(tmp_path))
    assert files.count() == 0 and tokenfiles.read_token_files(files).count() == 0
