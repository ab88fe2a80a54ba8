"""Filters and classifiers of the corpus on odd rows, against plain Python versions."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from tallyloom.llm import bpe, credentials, language, lengths, quality, simhash, toxicity

SYLLABLES = "ka lo mi ten sur vel ora bin dax fe".split()
#: Made up for the tests: an invented insult.
INSULT = "snotfungle"


def sentence(r: random.Random, n: int) -> str:
    return " ".join("".join(r.choices(SYLLABLES, k=r.randint(1, 3))) for _ in range(n))


@pytest.mark.parametrize("known", [[], [(i, 1) for i in range(9)], [(i, 0) for i in range(9)], [(1, None), (None, 1)]])
def test_nothing_is_dropped_without_labels_of_both_kinds(spark, known):
    r = random.Random(1)
    docs = spark.createDataFrame([*((i, sentence(r, 20)) for i in range(20)), (20, None), (None, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame(known, "doc_id bigint, toxic int")
    assert toxicity.drop_toxic(docs, labels).count() == 22


def test_the_last_words_of_a_text_are_learnt():
    passages = toxicity._passages(np.arange(11))
    assert passages.tolist() == [[0, 1, 2, 3], [4, 5, 6, 7], [7, 8, 9, 10]]
    assert [toxicity._passages(np.arange(n)).tolist() for n in (0, 2, 4)] == [[], [[0, 1, 0, 1]], [[0, 1, 2, 3]]]
    r = random.Random(2)
    texts = [sentence(r, 6) + (f" {INSULT}" if i % 2 else " " + sentence(r, 1)) for i in range(400)]
    model = toxicity.fit_toxicity(texts, np.arange(400) % 2 == 1)
    sums, counts = model.word_logits([INSULT, "kalomi"])
    assert sums[0] / counts[0] > 1 > sums[1] / counts[1]


def test_one_row_of_each_near_duplicate_group_stays(spark):
    r = random.Random(3)
    one, two, three = (sentence(r, 50) for _ in range(3))
    rows = [
        (1, one, "a", None),
        (2, one, "b", None),
        (2, two, "a", None),  # shares its id with a near duplicate that goes
        (3, three, "a", None),
        (3, three, "a", None),  # a repeated row
        (None, three, "a", None),
        (None, sentence(r, 50), None, "a"),
        (None, None, "a", None),
        (9, " ", None, None),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, `some.name` string, print string")
    found = simhash.drop_near_duplicates(docs)
    assert found.columns == docs.columns
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, [rows[0], rows[2], rows[3], rows[6], rows[8]]))


def test_documents_pass_through_all_stages(spark, tmp_path):
    r = random.Random(4)
    clean = {i: sentence(r, 60) for i in range(200)}
    toxic = {i: f"{sentence(r, 30)} {INSULT} {sentence(r, 30)}" for i in range(200, 300)}
    copies = {300 + i: f" {clean[i]} " for i in range(20)}  # longer, so these stay instead of the first ones
    near = {400 + i: clean[50] for i in range(5)}
    docs = [(i, t, None if i % 9 == 0 else "xx", "only", len(t)) for i, t in (clean | toxic | copies | near).items()]
    docs += [docs[60], (None, None, None, "only", None), (None, "", None, None, None)]
    spark.createDataFrame(docs, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, int(i in toxic)) for i in [*clean, *toxic]]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    expected = {i + 300 if i < 20 else i for i in clean}
    found = [row for row in found if row.n_tokens]
    assert {row.doc_id for row in found} == expected
    ranks = bpe.read_ranks(bpe.default_ranks())
    library = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    assert all(list(row.ids) == library.encode_ordinary((clean | copies)[row.doc_id]) for row in found)


def test_lines_are_shared_whatever_their_white_space(spark):
    r = random.Random(5)
    template = [sentence(r, 8) for _ in range(12)]
    ends = ["\n", "\r\n", " \n\t"]
    pages = [(i, ends[i % 3].join([*template, sentence(r, 6)]), "host") for i in range(30)]
    articles = [(100 + i, sentence(r, 30) + (f"\r\n{template[0].upper()}  \nend" if i < 20 else ""), "host") for i in range(60)]
    rows = spark.createDataFrame(pages + articles, "doc_id bigint, text string, source string")
    assert {x.doc_id for x in quality.quality_verdicts(rows).where("NOT kept").collect()} == set(range(30))
    cleaned = {x.doc_id: x.text for x in quality.clean_documents(rows).collect()}
    assert cleaned == {i: text if i >= 120 else text.split("\n")[0] + "\nend" for i, text, _ in articles}


def _kept(rows: list[tuple]) -> set[int]:
    """Documents that pass, counted line by line."""

    def line_words(text: str) -> dict[str, int]:
        plain = (" ".join(re.sub(r"\d", "0", line.lower()).split()) for line in (text or "").split("\n"))
        return {line: len(line.split()) for line in plain if line}

    lines = {i: line_words(text) for i, text, _ in rows}
    kinds: dict[str, set] = {}
    for i, _, host in rows:
        kinds.setdefault(host or "", set()).add(frozenset(lines[i]))
    kept = set()
    for i, text, host in rows:
        words = (text or "").split()
        windows = [tuple(words[a : a + 5]) for a in range(len(words) - 4)]
        seen = Counter(windows)
        repeated = {a + k for a, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
        own = kinds[host or ""]
        left = sum(n for line, n in lines[i].items() if not (held := sum(line in kind for kind in own)) > max(20, len(own) / 100) or not held)
        if len(words) >= 10 and len(repeated) * 100 <= 20 * len(words) and left >= 0.2 * sum(lines[i].values()):
            kept.add(i)
    return kept


def test_verdicts_match_plain_counts(spark):
    r = random.Random(6)
    common = [sentence(r, r.randint(3, 30)) for _ in range(6)]

    def text() -> str | None:
        own = [sentence(r, r.randint(1, 12)) for _ in range(r.randint(0, 3))]
        lines = r.sample(common, r.randint(0, 4)) + own + own[: r.randint(0, 1)]
        return r.choice(["\n", "\r\n", "\n\n "]).join(lines) if r.random() > 0.02 else None

    rows = [(i, text(), r.choice(["a", "a", "b", None])) for i in range(400)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    kept = _kept(rows)
    assert 50 < len(kept) < 350
    assert {x.doc_id for x in quality.quality_verdicts(df).where("kept").collect()} == kept
    assert {x.doc_id for x in quality.clean_documents(df).collect()} == kept


def _linked(text: str) -> set:
    """Weak candidates beside a part that completes a secret, by comparing all pairs."""
    certain = credentials.certain_spans(text)
    weak = [(*m.span(), kind) for kind, pattern in credentials.WEAK.items() for m in pattern.finditer(text)]
    weak = [w for w in weak if not any(a <= w[0] and w[1] <= b for a, b, _ in certain)]
    found = set()
    for one in weak:
        for two in weak + certain:
            parts = {credentials.PART[one[2]], credentials.PART[two[2]]}
            first, second = sorted([one, two])
            between = text[first[1] : second[0]]
            if len(parts) == 2 and "secret" in parts and second[0] - first[1] <= credentials.SCOPE and "\n\n" not in between:
                found.add(one)
    return found


def test_weak_candidates_match_all_pairs():
    # Made up for the test; none of these parts is a real credential.
    parts = ["user_name: alice_b", "https://example.com/help", "aB3" * 12, "AKIA" + "Q7" * 8, "0f" * 13, "password=longer1", "\n\n", "text " * 20, "text " * 61]
    assert credentials.linked_spans("user_name: alice_b see https://example.com/help", []) == []
    r = random.Random(7)
    for _ in range(2000):
        text = " ".join(r.choices(parts, k=r.randint(1, 8)))
        assert set(credentials.linked_spans(text, credentials.certain_spans(text))) == _linked(text)


def test_limits_that_no_document_has_are_answered(spark):
    r = random.Random(8)
    texts = [sentence(r, r.randint(0, 90)) for _ in range(60)] + [None, "", sentence(r, 3000)]
    ranks = bpe.read_ranks(bpe.default_ranks())
    library = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    sizes = [len(library.encode_ordinary(t or "")) for t in texts]
    limits = [1, 100, 4096, 10**9]
    found = {row.context_limit: row for row in lengths.token_lengths(spark.createDataFrame([(t,) for t in texts], "text string"), limits=limits).collect()}
    assert found.keys() == {*limits, *sizes}
    for limit, row in found.items():
        fitting = sum(n <= limit for n in sizes)
        assert (row.documents, row.fitting, row.quantile) == (sizes.count(limit), fitting, fitting / len(sizes))
        assert (row.tokens, row.truncated_tokens) == (sum(sizes), sum(min(n, limit) for n in sizes))
    assert lengths.context_limits(spark.createDataFrame([], "length bigint"), [5]).count() == 0


def test_language_scores_match_sums_text_by_text(spark, monkeypatch):
    monkeypatch.setattr(language, "BLOCK", 50)  # texts are cut into pieces
    r = random.Random(9)
    words = {"aa": "bal dol gim", "bb": "rux tix vox", "rare": "éà üö ßß"}
    rows = [(" ".join(r.choices(words[lang].split(), k=r.randint(1, 40))), lang) for lang in ["aa"] * 60 + ["bb"] * 60 + ["rare"] * 2]
    rows += [("bal bal", "aa")] * 100 + [(None, "aa"), ("x", None)]
    model = language.fit_languages(spark.createDataFrame(rows, "text string, lang string"))
    assert model.languages == ["aa", "bb", "rare"]
    texts = [text for text, _ in rows if text] + ["", "12", "üö bal", "r"]
    counts = {lang: Counter() for lang in words}
    for text, lang in {row for row in rows if row[0] and row[1]}:
        counts[lang].update(_buckets(text))
    share = Counter(lang for text, lang in rows if text and lang)
    for text, (lang, score) in zip(texts, model.predict(texts), strict=True):
        if not any(map(str.isalpha, text)):
            assert (lang, score) == ("und", 0.0)
            continue
        logs = {}
        for name, own in counts.items():
            total = sum(own.values()) + 0.1 * language.BUCKETS
            logs[name] = math.log(share[name] / share.total()) + sum(math.log((own[b] + 0.1) / total) for b in _buckets(text))
        best = max(logs, key=logs.get)
        assert lang == best and score == pytest.approx(1 / sum(math.exp(v - logs[best]) for v in logs.values()), rel=1e-3)


def _buckets(text: str) -> list[int]:
    codes = np.array([ord(c) for c in text.lower()], np.uint32)
    return [int(b) for n in language.SIZES for i in range(len(codes) - n + 1) for b in language.ngram_buckets(codes[i : i + n], n, language.BUCKETS)]


def test_empty_tables_stay_empty(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string, source string, row string")
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    made = [quality.clean_documents(docs), simhash.drop_near_duplicates(docs), toxicity.drop_toxic(docs, labels)]
    assert [(df.columns, df.count()) for df in made] == [(docs.columns, 0)] * 3
    assert docs.select(F.count("*")).first()[0] == 0
