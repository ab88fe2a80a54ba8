"""Short words of bases that recur in the reads."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyloom.functions import flags as fl
from tallyloom.functions.rolling import as_lists, run_hashes, run_minima

#: Bases of a word, and of the part that decides which words are counted together.
WORD, PART = 21, 11
#: Words of a packed stretch, whose bases fill 64 bits at most, and groups of parts in each file.
MOST_WORDS, PARTS = 32 - WORD + 1, 256


#: Spreads the parts, so that the smallest one is rarely a run of A.
SPREAD = np.uint64(0x9E3779B97F4A7C15)


#: Bases worked on at once, whatever the length of the reads.
AT_ONCE = 1 << 20
#: Sums that tell small files from large ones.
SIZES = 1 << 16


def _joined(texts: list[str]) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """Texts joined up to about AT_ONCE bases, with the place of every word in them and the words per text."""
    sizes = np.array([len(text) for text in texts], np.int64)
    group = np.cumsum(sizes) // AT_ONCE
    for first, last in pairwise(sorted({0, *(np.flatnonzero(np.diff(group)) + 1), len(texts)})):
        words = np.maximum(sizes[first:last] - WORD + 1, 0)
        skipped = np.cumsum(sizes[first:last] - words) - (sizes[first:last] - words)
        yield "".join(texts[first:last]), np.arange(words.sum()) + np.repeat(skipped, words), words


def either_strand(text: str, length: int) -> np.ndarray:
    """Each run of ``length`` bases as a number of base 4, from the strand where it is smaller."""
    digits = np.searchsorted(np.frombuffer(b"ACGT", np.uint8), np.frombuffer(text.encode(), np.uint8))
    return np.minimum(run_hashes(digits, length, 4), run_hashes(3 - digits[::-1], length, 4)[::-1])


@F.arrow_udf(T.ArrayType(T.StructType([T.StructField(name, T.LongType()) for name in ("part", "start", "size")])))
def stretches(bases: pa.Array) -> pa.Array:
    """Where the smallest part of the words changes along each text of A, C, G and T."""
    found = []
    for text, places, words in _joined(bases.to_pylist()):
        smallest = run_minima(either_strand(text, PART) * SPREAD, WORD - PART + 1)[places].view(np.int64)
        nth = np.arange(len(places)) - np.repeat(np.cumsum(words) - words, words)
        changes = np.flatnonzero((nth == 0) | (smallest != np.roll(smallest, 1)))
        columns = np.column_stack((smallest[changes], nth[changes] + 1, np.diff(changes, append=len(places)) + WORD - 1))
        found += np.split(columns, np.searchsorted(changes, np.cumsum(words)[:-1]))
    return as_lists(found, "part", "start", "size")


@F.arrow_udf(T.ArrayType(T.LongType()))
def word_numbers(bases: pa.Array) -> pa.Array:
    """The words of each text, as numbers."""
    found = []
    for text, places, words in _joined(bases.to_pylist()):
        found += np.split(either_strand(text, WORD)[places], np.cumsum(words)[:-1])
    return as_lists(found)


WORDS = "bam_file string, number bigint, n bigint"
PACKED = "bam_file string, part int, bases array<bigint>, words array<tinyint>, times array<bigint>"


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The stretches of reads, 32 bases at most to a number, in one row for each file and group of parts."""
    for batch in batches:
        files, at = batch["bam_file"].dictionary_encode("encode"), batch["at"]
        part, start, size = (at.flatten().field(i).to_numpy() for i in range(3))
        lengths = pc.binary_length(batch["bases"]).to_numpy().astype(np.int64)
        read = np.repeat(np.arange(len(at)), at.value_lengths().to_numpy())
        group = files.indices.to_numpy().astype(np.int64)[read] * PARTS + (part >> 24) % PARTS

        # Long stretches are cut into several.
        pieces = -(-(size - WORD + 1) // MOST_WORDS)
        nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        words = np.minimum(np.repeat(size - WORD + 1, pieces) - MOST_WORDS * nth, MOST_WORDS)
        first = np.repeat((np.cumsum(lengths) - lengths)[read] + start - 1, pieces) + MOST_WORDS * nth
        text = "".join(batch["bases"].to_pylist()) + "A" * 32
        digits = np.searchsorted(np.frombuffer(b"ACGT", np.uint8), np.frombuffer(text.encode(), np.uint8)).astype(np.uint8)
        bases = np.zeros(len(first), np.uint64)
        for i in range(32):
            bases = bases << np.uint64(2) | digits[first + i]
        bases >>= (2 * (MOST_WORDS - words)).astype(np.uint64)

        columns = np.repeat(group, pieces), words, bases.view(np.int64)
        columns = [column[np.lexsort(columns[::-1])] for column in columns]
        new = np.flatnonzero(np.any([np.diff(column, prepend=column[:1] - 1) != 0 for column in columns], axis=0))
        times = np.diff(new, append=len(first))
        group, words, bases = (column[new] for column in columns)
        rows = np.flatnonzero(np.diff(group, prepend=group[:1] - 1))
        ends = pa.array(np.append(rows, len(group)), pa.int32())
        lists = [pa.ListArray.from_arrays(ends, pa.array(values, kind)) for values, kind in ((bases, pa.int64()), (words, pa.int8()), (times, pa.int64()))]
        names = files.dictionary.take(pa.array(group[rows] // PARTS))
        yield pa.RecordBatch.from_arrays([names, pa.array(group[rows] % PARTS, pa.int32()), *lists], ["bam_file", "part", "bases", "words", "times"])


def _cut(bases: np.ndarray, words: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of packed stretches, from the strand where they are smaller, and how often each occurs."""
    other = ~bases
    for bits, mask in ((np.uint64(2), np.uint64(0x3333333333333333)), (np.uint64(4), np.uint64(0x0F0F0F0F0F0F0F0F))):
        other = other >> bits & mask | (other & mask) << bits
    other, whole, found = other.byteswap(), np.uint64(4**WORD - 1), []
    for i in range(MOST_WORDS):
        held = words > i
        here, there = bases[held] >> np.uint64(2 * i), other[held] >> np.uint64(2 * (MOST_WORDS - 1 - i))
        found.append((np.minimum(here & whole, there & whole), times[held]))
    numbers, counts = zip(*found, strict=True)
    return np.concatenate(numbers), np.concatenate(counts)


def _summed(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """One count for each word."""
    numbers, counts = (np.concatenate(column) for column in zip(*found, strict=True))
    order = np.argsort(numbers)
    numbers = numbers[order]
    new = np.flatnonzero(np.append(True, numbers[1:] != numbers[:-1]))
    return numbers[new], np.add.reduceat(counts[order], new)


def _recurring(file: pa.Scalar, words: Iterator[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """Words of one file that occur twice or more; holds each different word once."""
    found, waiting = [], 0
    for numbers, counts in words:
        found.append((numbers, counts))
        waiting += len(numbers)
        if waiting > max(AT_ONCE, len(found[0][0])):
            found, waiting = [_summed(found)], 0
    numbers, counts = _summed(found)
    numbers, counts = numbers[counts > 1].view(np.int64), counts[counts > 1]
    return pa.RecordBatch.from_arrays([pa.array([file.as_py()] * len(numbers), pa.string()), pa.array(numbers), pa.array(counts)], ["bam_file", "number", "n"])


def _in_stretches(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Recurring words of one file and group of parts."""

    def words() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            columns = [batch[name].flatten().to_numpy() for name in ("bases", "words", "times")]
            for i in range(0, len(columns[0]), AT_ONCE):
                yield _cut(*(column[i : i + AT_ONCE] for column in (columns[0].view(np.uint64), *columns[1:])))

    yield _recurring(key[0], words())


def _in_reads(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Recurring words of one file, from all its reads."""

    def words() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            for text, places, _ in _joined(batch["bases"].to_pylist()):
                yield either_strand(text, WORD)[places], np.ones(len(places), np.int64)

    yield _recurring(key[0], words())


def recurring_words(reads: DataFrame) -> DataFrame:
    """Words found twice or more in a BAM file: ``bam_file, kmer, n``.

    Secondary and supplementary records don't count.  Both strands of a word are
    one word; words with other letters than A, C, G and T are left out.

    The reads of a file of up to AT_ONCE bases meet in one group, as they are.
    Larger files are counted in many groups.  Neighbouring words overlap in all
    bases but one, so they travel together, as the stretch of a read over which
    the smallest part stays the same, with two bits for a base.  A word always
    has the same smallest part, so all its occurrences in a file meet in one
    group, whichever strand was read.

    Sizes are summed up by a hash of the file's name, so the table of large ones
    has at most SIZES rows; a small file that shares a hash counts as large.
    """
    size_id = F.pmod(F.xxhash64("bam_file"), F.lit(SIZES)).alias("size_id")
    counted = reads.where(~fl.any_bit(F.col("flag"), fl.SECONDARY | fl.SUPPLEMENTARY)).select("bam_file", "seq", size_id)
    large = F.broadcast(counted.groupBy("size_id").agg(F.sum(F.length("seq")).alias("size")).where(F.col("size") > AT_ONCE))

    clean = "bam_file", F.explode(F.regexp_extract_all(F.upper("seq"), F.lit(f"[ACGT]{{{WORD},}}"), 0)).alias("bases")
    whole = counted.join(large, "size_id", "left_anti").select(*clean)
    packed = counted.join(large, "size_id", "left_semi").select(*clean).select("bam_file", "bases", stretches("bases").alias("at")).mapInArrow(_packed, PACKED)
    words = whole.groupBy("bam_file").applyInArrow(_in_reads, WORDS).union(packed.groupBy("bam_file", "part").applyInArrow(_in_stretches, WORDS))
    digits = F.lpad(F.conv(F.col("number").cast("string"), 10, 4), WORD, "0")
    return words.select("bam_file", F.translate(digits, "0123", "ACGT").alias("kmer"), "n")
