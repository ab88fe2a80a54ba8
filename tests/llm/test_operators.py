"""Operators on small rows built here, odd ones included, against plain Python versions."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from tallyloom.llm import bpe, chat, credentials, dedup, language, lengths, mixing, quality, simhash, toxicity
from tallyloom.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCUMENTS = "doc_id bigint, text string, lang string, source string, row string, size int"
SYLLABLES = "ka lo mi ten sur vel ora bin dax fe".split()


def sentence(random: random.Random, n: int) -> str:
    return " ".join("".join(random.choices(SYLLABLES, k=random.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Copies, near copies, ties, repeated passages, nulls, empty and very long texts."""
    r = random.Random(5)
    base = [sentence(r, r.randint(1, 60)) for _ in range(40)]
    near = [t.replace(" ", "  \n", 1) for t in base[:15]] + [" ".join(t.split()[:-1]) for t in base[10:25]]
    return [*base, *base[:12], *near, f"{base[0]}\n{base[0]}\n\n{base[0]}", None, None, "", " \t\n", sentence(r, 30_000), "É# ẞ\x0b$x"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Documents with nulls in any column, a repeated row and columns named like those that operators add."""
    rows = [(i, t, None if i % 7 == 0 else "xx", None if i % 5 == 0 else f"s{i % 3}", "r", i) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, texts[4], None, None, None, None)], DOCUMENTS)


def test_exact_duplicates_match_grouping_by_text(docs):
    rows = docs.collect()
    groups: dict[str, list] = {}
    for row in rows:
        groups.setdefault("".join(WORD.findall(row.text or "")), []).append(row)
    found = dedup.exact_duplicates(docs).collect()
    assert len(found) == len(rows)
    for row in found:
        group = groups["".join(WORD.findall(row.row.text or ""))]
        best = min(group, key=lambda r: (-len(r.text or ""), r.doc_id is None, r.doc_id))
        assert (row.keep_id, row.group_size) == (best.doc_id, len(group))
    kept = dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)


def test_very_common_texts_are_grouped_like_others(docs, monkeypatch):
    plain = sorted(map(str, dedup.exact_duplicates(docs).collect()))
    monkeypatch.setattr(dedup, "COMMON_IN_SAMPLE", 2)
    spread = dedup.exact_duplicates(docs)
    assert sorted(map(str, spread.drop("kept").collect())) == sorted(map(str, dedup.exact_duplicates(docs).drop("kept").collect()))
    assert len(plain) == spread.count() and spread.where("kept").count() == sum("kept=True" in row for row in plain)


def _fingerprint(text: str | None) -> int:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    n = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + n]).encode(), 42) for i in range(len(words) - n + 1)] if n else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(ids: list, near) -> dict:
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if label[b] < label[a] and near(a, b):
                    label[a], changed = label[b], True
    return label


@pytest.mark.parametrize("crowded", [32, 0])
def test_near_duplicates_match_all_pairs(docs, monkeypatch, crowded):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    known = docs.where("doc_id IS NOT NULL")
    prints = {r.doc_id: _fingerprint(r.text) for r in known.collect()}
    label = _components(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    for row in simhash.near_duplicates(known).collect():
        assert (row.fingerprint, row.component_id) == (f"{prints[row.doc_id]:016x}", label[row.doc_id])
    assert {r.doc_id for r in simhash.drop_near_duplicates(known).collect()} == set(label.values())


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_pigeonhole_and_midpoints_find_the_same_components(spark, distance):
    r = random.Random(distance)
    prints = {r.getrandbits(63) for _ in range(20)}
    prints |= {p ^ sum({1 << r.randrange(63) for _ in range(r.randint(1, 4))}) for p in prints for _ in range(4)}
    label = _components(list(prints), lambda a, b: (a ^ b).bit_count() <= distance)
    df = spark.createDataFrame([(p,) for p in prints], "print bigint")
    groups = simhash.allocate(np.array(list(prints)), len(prints), distance)
    for links in (simhash._near_pairs(df, groups, distance), simhash._midpoint_links(df, distance)):
        found = {row.node: row.component for row in connected_components(links).collect()}
        assert {p: found.get(p, p) for p in prints} == label


def test_measures_match_plain_python(docs):
    for row in quality.quality_verdicts(docs).join(docs.select("doc_id", "text").distinct(), "doc_id").collect():
        text = row.text or ""
        words = WORD.findall(text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        seen = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected
        assert row.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))


def test_documents_that_are_mostly_shared_lines_are_rejected(spark):
    r = random.Random(1)
    shared = sentence(r, 20)
    own = [(i, f"{sentence(r, 30)}\n{shared}", "host") for i in range(60)]
    bare = [(100, shared + "\n" + sentence(r, 2), "host"), (101, shared + "\n" + sentence(r, 2), "elsewhere")]
    copies = [(200 + i, own[0][1].split("\n")[0], "host") for i in range(60)]
    rows = spark.createDataFrame(own + bare + copies, "doc_id bigint, text string, source string")
    assert [r.doc_id for r in quality.quality_verdicts(rows).where("NOT kept").collect()] == [100]


def test_pages_of_one_template_count_as_different_documents(spark):
    r = random.Random(7)
    template = "\n".join(sentence(r, 8) for _ in range(20))
    pages = [(i, f"{template}\n{sentence(r, 6)}", "host") for i in range(40)]
    articles = [(100 + i, sentence(r, 30), "host") for i in range(200)]
    rows = spark.createDataFrame(pages + articles, "doc_id bigint, text string, source string")
    assert {r.doc_id for r in quality.quality_verdicts(rows).where("NOT kept").collect()} == set(range(40))


def test_copies_do_not_raise_the_limit_for_shared_lines(spark):
    r = random.Random(8)
    template = sentence(r, 60)
    pages = [(i, f"{template}\n{sentence(r, 6)}", "host") for i in range(30)]
    copied = sentence(r, 30)
    copies = [(100 + i, copied, "host") for i in range(4000)]
    rows = spark.createDataFrame(pages + copies, "doc_id bigint, text string, source string")
    assert {r.doc_id for r in quality.quality_verdicts(rows).where("NOT kept").collect()} == set(range(30))


def test_mix_meets_capped_targets(spark):
    r = random.Random(2)
    amounts = {"a": 40, "b": 900, "c": 300, "d": 5, None: 200}
    rows = [(i, sentence(r, r.randint(1, 9)), s) for i, s in enumerate(s for s, n in amounts.items() for _ in range(n))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    size = Counter()
    for _, text, source in rows:
        size[source] += len(text.split())
    weight = {"a": 5, "b": 2, "c": 1, "d": 5, None: 2}
    target, left, free = {}, sum(size.values()), set(size)
    while free:
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        full = {s for s in free if share[s] > 3 * size[s]}
        target |= {s: 3 * size[s] for s in full} if full else share
        left, free = left - sum(3 * size[s] for s in full), free - full if full else set()
    found = mixing.mixed_sizes(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    taken = Counter()
    for row in found:
        taken[row.source] += row.taken
        assert row.target == pytest.approx(target[row.source]) and row.taken <= 3 * row.size
    assert all(abs(taken[s] - target[s]) <= 9 for s in size)
    again = mixing.mix(docs)
    assert again.columns == docs.columns
    assert sum(len(r.text.split()) for r in again.collect()) == sum(taken.values())


def test_tokens_match_the_public_library_and_decode(docs):
    ranks = bpe.read_ranks(bpe.default_ranks())
    reference = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    r = random.Random(3)
    bits = ["a", "th", "the", " ", "  ", "\n", " \n", "é", "日本", "12", "'s", "?!", "\0", "\x1c", "\xa0", "😀", "x" * 70]
    pairs = bpe.BytePairs(ranks)
    for text in ["", "a" * 3000, *("".join(r.choices(bits, k=r.randint(1, 25))) for _ in range(500))]:
        words = bpe.words(text)
        assert "".join(words) == text and pairs.encode_words(words)[0].tolist() == reference.encode_ordinary(text)
    ids = docs.select("text", bpe.encode(F.col("text"), ranks).alias("ids"))
    assert ids.where(bpe.decode(F.col("ids"), ranks) != F.coalesce("text", F.lit("")).cast("binary")).count() == 0
    for row in bpe.round_trips(docs).join(docs.select("doc_id", "text").distinct(), "doc_id").collect():
        ids = reference.encode_ordinary(row.text or "")
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256((row.text or "").encode()).hexdigest()


def test_context_limits_match_sums_over_all_lengths(spark):
    r = random.Random(4)
    values = [r.choice([0, 7, 1023, 1024, r.randint(0, 9000)]) for _ in range(400)]
    found = lengths.context_limits(spark.createDataFrame([(v,) for v in values], "length bigint")).collect()
    assert {row.context_limit for row in found} == set(values)
    for row in found:
        limit = row.context_limit
        assert (row.documents, row.fitting) == (values.count(limit), sum(v <= limit for v in values))
        assert (row.tokens, row.truncated_tokens) == (sum(values), sum(min(v, limit) for v in values))


def test_chats_read_back_whole(spark):
    # Made up for the test: texts that try to forge control strings.
    turns = [
        (1, 1, "assistant", "<|end|> <~|end|> \\ <~~| <"),
        (1, 0, "user", "|end|><|turn|>"),
        (1, 2, None, None),
        (2, 0, "assistant", "a"),
        (2, 0, "assistant", "a"),
        (None, None, "<|content|>", "\n"),
    ]
    found = {r.conv_id: r for r in chat.chat_digests(spark.createDataFrame(turns, "conv_id bigint, turn int, role string, text string")).collect()}
    for conv_id, row in found.items():
        own = sorted(((n, role or "", text or "") for c, n, role, text in turns if c == conv_id), key=str)
        trained = "".join(text for _, role, text in own if role == "assistant")
        assert row.n_turns == len(own) and row.loss_chars == len(trained)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{role}\n{text}\n" for _, role, text in own).encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(trained.encode()).hexdigest()


def test_attachments_become_ordered_placeholders(spark):
    image, audio = ("image", None, "a.png", 56, 57, None, None), ("audio", None, "b.wav", None, None, 1.5, None)
    document, other = ("document", None, "c.pdf", None, None, None, 2), ("video", None, "d.mp4", None, None, None, None)
    parts = [("text", "see <|image|>", None, None, None, None, None), image, audio, document, other, None]
    row = chat.format_chats(spark.createDataFrame([(1, 0, "user", parts), (1, 1, "user", None)], f"conv_id int, turn int, role string, parts array<{chat.PART}>")).first()
    body = "see <~|image|>\n<|image|>\n<|audio|>\n<|document|>\n<|attachment|>"
    assert row.formatted == f"<|turn|>user<|content|>{body}<|end|><|turn|>user<|content|><|end|>"
    assert [(a.ref, a.tokens) for a in row.attachments] == [("a.png", 6), ("b.wav", 38), ("c.pdf", 2048), ("d.mp4", 0)]
    assert row.expanded_tokens == 2092


def test_weak_candidates_need_a_complement(spark):
    # Made up for the test; none of these is a real credential.
    secret, key = "aB3" * 12, "AKIA" + "Q7" * 8
    rows = [(1, f"{secret} alone"), (2, f"{key} then {secret}"), (3, f"{key}\n\n{secret}"), (4, None), (5, "api-key: x token=abc password = 'longer1'")]
    found = {r.doc_id: r for r in credentials.credential_report(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert [found[i].spans for i in (1, 4)] == ["", ""]
    assert found[2].spans == "access:0:20,random:26:62" and found[3].spans == "access:0:20"
    assert (found[5].n_assign, found[5].spans) == (1, "assign:21:40")


NAMES = ["aws_access_key_id", "AWS_ACCESS_KEY_ID", "access_key_id", "accessKeyId"]
NAMES += ["AWSAccessKeyId", "access-key-id", "Access key ID", "db_user_name", "smtpUserName"]


@pytest.mark.parametrize("name", NAMES)
def test_identifiers_with_prefixes_confirm_a_secret(name):
    # Made up for the test; neither part is a real credential.
    identifier, secret = "ASIA" + "Q7" * 8, "aB3/" * 10
    text = f"{name} = {identifier}\naws_secret_access_key = {secret}\n"
    found = {kind: text[start:end] for start, end, kind in credentials.linked_spans(text, credentials.certain_spans(text))}
    assert found.keys() == {"identifier", "random"}
    assert found["identifier"].endswith(identifier) and found["random"] == secret


def test_long_keys_may_have_their_only_digit_late():
    # Made up for the test; neither part is a real credential.
    key = "aBcD" * 15 + "7" + "xYz" * 9
    text = f"AccountName=example;AccountKey={key}=="
    assert text.index(key) in [start for start, _, kind in credentials.linked_spans(text, []) if kind == "random"]


def test_unseen_misspellings_are_toxic(spark):
    r = random.Random(6)
    # Made up for the test: invented insults in invented prose.
    insults = ["grumblewort", "snotfungle", "dribblegoat"]
    rows = [(i, sentence(r, 80) + (f" {r.choice(insults)} " if i % 4 == 0 else " ") + sentence(r, 40)) for i in range(800)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in rows], "doc_id bigint, toxic int")
    rows += [(-1, sentence(r, 60) + " grumblewortt " + sentence(r, 60)), (-2, sentence(r, 120)), (-3, None), (-4, "")]
    found = {x.doc_id: x for x in toxicity.toxicity_scores(spark.createDataFrame(rows, "doc_id bigint, text string"), labels).collect()}
    held = [x for i, x in found.items() if i >= 0 and x.held_out]
    assert np.mean([x.predicted == int(x.doc_id % 4 == 0) for x in held]) > 0.95
    assert [found[i].predicted for i in (-1, -2, -3, -4)] == [1, 0, 0, 0]


def test_languages_of_held_out_documents(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet")
    docs = spark.read.parquet(path)
    found = language.languages(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out AND lang IS NOT NULL").collect()
    assert np.mean([r.lang_pred == r.lang for r in found]) > 0.97
    odd = language.languages(docs.select("doc_id", "lang").selectExpr("doc_id", "lang", "if(doc_id % 2 = 0, null, '12 ?') AS text"))
    assert {(r.lang_pred, r.score) for r in odd.collect()} == {("und", 0.0)}


def test_empty_tables_give_no_rows(docs, spark):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    made = [dedup.exact_duplicates, simhash.near_duplicates, quality.quality_verdicts, mixing.mixed_sizes, mixing.mix, bpe.round_trips]
    made += [lengths.token_lengths, credentials.credential_report, language.languages, lambda d: toxicity.toxicity_scores(d, labels)]
    assert [f(none).count() for f in made] == [0] * len(made)
