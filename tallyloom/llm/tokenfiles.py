"""Tokenized documents in searchable files, written and read by Spark tasks.

Documents are sorted by id over all tasks.  Each task encodes its share and cuts
it into files of bounded size, whatever the size of the share.  A table lists the
files in order; what a lost task wrote isn't in it.
"""

from __future__ import annotations

import json
import os
import re
import uuid
from codecs import charmap_decode
from collections.abc import Callable, Iterator
from itertools import chain, count, pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyloom.llm.columns import stored, text_of
from tallyloom.llm.ngrams import Numbering, rows_at
from tallyloom.llm.wavelets import TokenFile, write_matrix
from tallyloom.sources.splits import file_system, open_file

#: Ids in a file, about; a document isn't cut.
FILE_IDS = 4_000_000
#: Bytes of text that are encoded at once, about: many repeat a word, and their words fit into memory.
SHARE = 16 << 20
#: Distinct pieces of words that a task remembers before it starts afresh.
REMEMBERED = 400_000
#: A Unicode property in a pattern.
PROPERTY = r"\\p\{\w+\}"
#: Words in visible Latin characters only: they have one form, and no white space.
PLAIN = "^[!-~\u00a1-\u00ac\u00ae-\u024f]*$"
#: Bytes of ids in one batch of documents read back, about.
BATCH = 8 << 20
FILES = "task int, number int, file string, documents long, ids long"


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _byte_characters() -> str:
    """The character that stands for each byte in the vocabulary: itself if visible in Latin-1, else the next one from U+0100."""
    hidden = count(256)
    return "".join(chr(b if chr(b).isprintable() and b not in (0x20, 0xA0, 0xAD) else next(hidden)) for b in range(256))


def _spelled_out(pattern: str) -> str:
    """The pattern with characters in place of each Unicode property, for plain words in lower case; ``re`` has no properties, but is fast."""
    characters = sorted(set("".join(map(chr, range(0x250))).lower()))
    bracketed = regex.sub(rf"(?<!\[[^\]]*){PROPERTY}", r"[\g<0>]", pattern)
    return regex.sub(PROPERTY, lambda found: re.escape("".join(c for c in characters if regex.match(found[0], c)) or "\0"), bracketed)


def _piece_pattern(definition: dict) -> re.Pattern | None:
    """The pattern that cuts plain words in lower case, each before a line feed, into pieces for the model, where the tokenizer does just that."""
    steps = [step["type"] for step in (definition.get("normalizer") or {}).get("normalizers", [])]
    cuts = (definition.get("pre_tokenizer") or {}).get("pretokenizers", [])
    if steps != ["NFC", "Replace", "Lowercase"] or [cut["type"] for cut in cuts] != ["Split", "ByteLevel"]:
        return None
    split, to_bytes = cuts
    kept = split["behavior"] == "Removed" and split["invert"] and not to_bytes["use_regex"] and not to_bytes["add_prefix_space"]
    if not kept or "Regex" not in split["pattern"]:
        return None
    pattern = _spelled_out(split["pattern"]["Regex"])
    if regex.search(r"\\[^\W\d_nrst]", pattern):  # other classes of characters differ between ``re`` and the library
        return None
    try:
        return re.compile(f"{pattern}|\n")
    except re.error:  # the library knows more kinds of patterns
        return None


class RememberedIds:
    """Numbers strings and keeps the ids of each one, so that it is encoded once."""

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]) -> None:
        self._encode, self._strings = encode, Numbering()
        self._ids, self._counts, self._starts = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def __len__(self) -> int:
        return len(self._strings)

    def numbers(self, strings: list[str]) -> np.ndarray:
        return self._strings.of(strings)

    def of(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all these strings, one after the other, and how many each one has."""
        if new := list(self._strings.since(len(self._counts))):
            ids, counts = self._encode(new)
            self._starts = np.concatenate([self._starts, len(self._ids) + np.cumsum(counts) - counts])
            self._counts = np.concatenate([self._counts, counts])
            self._ids = np.concatenate([self._ids, ids])
        return self._ids[rows_at(self._starts, self._counts, numbers)], self._counts[numbers]


def _joined(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    counts = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter(chain.from_iterable(lists), np.uint32, int(counts.sum())), counts


class WordTokenizer:
    """Encodes texts with a tokenizer that never joins what a space or a line feed parts.

    So each distinct word between these is encoded by the library once for a list
    of texts.  Most of the library's time goes into preparing the text.  Plain
    words, all in visible Latin characters below U+0250, are composed already and
    need little of that; they are cut here, where the tokenizer's definition allows it.
    """

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self._tokenizer = Tokenizer.from_str(definition)
        self._model = self._tokenizer.model
        self._pattern = _piece_pattern(known := json.loads(definition))
        self._special = [token["content"] for token in known.get("added_tokens", [])]
        self._characters = _byte_characters()
        self._pieces = RememberedIds(self._encode_pieces)

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, ends = [], []
        for piece in pieces:
            if piece != "\n":
                shown = piece if piece.isascii() else charmap_decode(piece.encode(), "strict", self._characters)[0]
                ids += [token.id for token in self._model.tokenize(shown)]
            ends.append(len(ids))
        return np.array(ids, np.uint32), np.diff(np.array(ends, np.int64), prepend=0)

    def _encode_plain(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Cut all words at once; a line feed stands behind each one."""
        lines = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), pa.scalar("\n", words.type))[0].as_py() + "\n"
        pieces = self._pattern.findall(lines.lower())
        numbers, end = self._pieces.numbers(pieces), self._pieces.numbers(["\n"])
        ids, counts = self._pieces.of(numbers)
        ends = np.cumsum(counts)[numbers == end]
        return ids, np.diff(ends, prepend=0)

    def _are_plain(self, words: pa.Array) -> np.ndarray:
        if not self._pattern:
            return np.zeros(len(words), bool)
        plain = pc.match_substring_regex(words, PLAIN)
        for token in self._special:
            plain = pc.and_not(plain, pc.match_substring(words, token))
        return plain.to_numpy(zero_copy_only=False)

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        plain = self._are_plain(words)
        ids, counts = self._encode_plain(words.filter(pa.array(plain))) if plain.any() else _joined([])
        others = self._tokenizer.encode_batch(words.filter(pa.array(~plain)).to_pylist(), add_special_tokens=False)
        other_ids, other_counts = _joined([e.ids for e in others])
        ids, counts = np.concatenate([ids, other_ids]), np.concatenate([counts, other_counts])
        order = np.argsort(np.argsort(~plain, kind="stable"))  # where each word's ids went
        return ids[rows_at(np.cumsum(counts) - counts, counts, order)], counts[order]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and how many each one has."""
        if len(self._pieces) > REMEMBERED:
            self._pieces = RememberedIds(self._encode_pieces)
        words = pc.split_pattern(pc.replace_substring(pa.array(texts, pa.large_string()), "\n", " "), " ")
        numbered = words.flatten().dictionary_encode()
        ids, counts = self._encode_words(numbered.dictionary)
        found = pa.LargeListArray.from_arrays(np.r_[0, np.cumsum(counts)], ids).take(numbered.indices)
        ends = np.cumsum(pc.list_value_length(words).to_numpy())
        stops = np.r_[0, np.cumsum(pc.list_value_length(found).to_numpy())]
        return found.flatten().to_numpy(), np.diff(stops[ends], prepend=0)


def _shares(ends: np.ndarray, size: int) -> Iterator[slice]:
    """Runs of rows of about ``size`` bytes each, where the rows end at these bytes; a row isn't cut."""
    cuts = np.flatnonzero(np.diff(ends // size, prepend=-1)).tolist()
    return starmap(slice, pairwise([*cuts, len(ends)]))


def write_token_files(docs: DataFrame, folder: str, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Encode every whole text and write the ids to new files in ``folder``, in the order of ``doc_id``.

    ``end_id`` follows each document.  Null texts count as empty; documents
    without an id come first and keep that; equal ids are ordered by a hash of the text.
    Returns the table of files: task, number, file, documents and ids.  An empty
    table gives none.
    """
    with open(tokenizer or default_tokenizer(), encoding="utf-8") as file:
        definition = file.read()
    place = f"{folder.rstrip('/')}/ids-{uuid.uuid4().hex}"

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, task, number = WordTokenizer(definition), TaskContext.get().partitionId(), 0
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def written() -> pa.RecordBatch:
            ids, keys, lengths = map(np.concatenate, zip(*held, strict=True))
            path = f"{place}/{task:06}-{number:06}-{uuid.uuid4().hex}.ids"
            system, inner = file_system(path)
            system.create_dir(inner.rsplit("/", 1)[0], recursive=True)
            with system.open_output_stream(inner) as out:
                write_matrix(out, ids, keys, lengths)
            row = {"task": task, "number": number, "file": path, "documents": len(keys), "ids": len(ids)}
            return pa.RecordBatch.from_pylist([row], pa.schema({"task": pa.int32(), "number": pa.int32(), "file": pa.string(), "documents": pa.int64(), "ids": pa.int64()}))

        for batch in batches:
            keys, texts = np.asarray(batch.column("key").fill_null(NO_KEY), np.int64), batch.column("text")
            for own in _shares(np.cumsum(pc.binary_length(texts)), SHARE):
                ids, sizes = words.encode(texts[own].to_pylist())
                held.append((np.insert(ids, np.cumsum(sizes), end_id), keys[own], sizes + 1))
                if sum(len(h[0]) for h in held) >= FILE_IDS:
                    yield written()
                    held, number = [], number + 1
        if held:
            yield written()

    rows = docs.select(F.col("doc_id").cast("long").alias("key"), text_of("text").alias("text"), F.xxhash64("text").alias("tie"))
    # A stated number, as Spark joins small parts into few tasks otherwise, and encoding is slow.
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(parts, "key", "tie").sortWithinPartitions("key", "tie").select("key", "text")
    return stored(ordered.mapInArrow(of_batches, FILES))


#: Stands for a missing document id in the files.
NO_KEY = np.iinfo(np.int64).min


def read_token_files(files: DataFrame) -> DataFrame:
    """The documents in ``files``: doc_id, start and ids.

    ``start`` is the number of ids in all documents before it; ``ids`` are the
    document's own, each in four bytes, lowest first.
    """

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with open_file(row["file"]) as opened:
                    file = TokenFile(opened)
                    keys, lengths = file.documents()
                    data = file.ids().astype("<u4").tobytes()
                ends = np.cumsum(lengths)
                for own in _shares(4 * ends, BATCH):
                    starts = ends[own] - lengths[own]
                    ids = [data[4 * a : 4 * b] for a, b in zip(starts.tolist(), ends[own].tolist(), strict=True)]
                    columns = [pa.array(keys[own], mask=keys[own] == NO_KEY), pa.array(starts + row["start"]), pa.array(ids, pa.binary())]
                    yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "ids"])

    before = F.sum("ids").over(Window.orderBy("task", "number").rowsBetween(Window.unboundedPreceding, -1))
    placed = files.select("file", F.coalesce(before, F.lit(0)).alias("start"))
    return _one_task_each(placed).mapInArrow(of_batches, "doc_id long, start long, ids binary")


def find_tokens(files: DataFrame, tokens: list[int], most: int = 10) -> DataFrame:
    """How often each id occurs in each file, and its first ``most`` positions there, without reading whole files."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with open_file(row["file"]) as opened:
                    file = TokenFile(opened)
                    counts = [file.count(t) for t in tokens]
                    places = [[file.find(t, i) for i in range(min(most, n))] for t, n in zip(tokens, counts, strict=True)]
                columns = [pa.array([row["file"]] * len(tokens)), pa.array(tokens, pa.int64()), pa.array(counts, pa.int64()), pa.array(places, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, names=["file", "token", "n", "positions"])

    return _one_task_each(files.select("file")).mapInArrow(of_batches, "file string, token long, n long, positions array<long>")


def _one_task_each(files: DataFrame) -> DataFrame:
    """The rows, dealt out in turn from one partition."""
    return files.coalesce(1).repartition(max(1, files.count()))
