"""Raw text sources: lines of text files, with or without byte offsets.

``read_lines`` is Spark's line reader: lines end at LF, CRLF or a lone CR,
blank lines and an unterminated last line are kept, ``.gz`` files are
decompressed and files named ``_*`` or ``.*`` are skipped; large files are
split across tasks.

``read_file_lines`` also gives each line's file and byte position.  A large file
is read in byte ranges by several tasks; a line belongs to the range in which it
starts.  Offsets count terminators and a leading byte-order mark.  A ``.gz``
file can't be entered in the middle, so one task reads it.
"""

from __future__ import annotations

import gzip
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.sources.splits import SPLIT_BYTES, byte_ranges, open_file

BOM = b"\xef\xbb\xbf"
#: Bytes that a task looks at together, and those it reads at a time to end the last line of its range.
BLOCK, TAIL = 4 << 20, 1 << 14


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text file, folder or glob ``path``: ``line``."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def lines_in_range(raw, start: int, stop: int, block: int = BLOCK) -> Iterator[tuple[int, list[bytes]]]:
    """The lines that start in a range, terminators included, in lists with the offset of their first byte.

    Reading begins one byte early: what ends the line there tells where the
    next one starts.
    """
    at, rest, skipping = max(0, start - 1), b"", start > 0
    raw.seek(at)
    while at < stop:
        ahead = min(block, max(stop - at - len(rest), TAIL))
        more = raw.read(max(ahead, len(rest)))  # grows with a long line, which is then scanned few times
        data = rest + more
        # A CR at the end of the bytes may still become a CRLF.
        end = max(data.rfind(b"\n"), data.rfind(b"\r", 0, max(0, len(data) - 1))) + 1
        lines, rest = data[:end].splitlines(keepends=True), data[end:]
        if not more and rest:
            lines, rest = [*lines, rest], b""
        if skipping and lines:
            at += len(lines.pop(0))
            skipping = False
        if lines and at < stop:
            yield at, lines
        at += sum(map(len, lines))
        if not more or (skipping and at + len(rest) >= stop):
            return


def _read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in (row for batch in batches for row in batch.to_pylist()):
        start, stop = part["start"], part["stop"]
        with open_file(part["file"], TAIL) as raw:
            if part["file"].endswith(".gz"):
                if start:
                    continue
                raw, stop = gzip.open(raw), sys.maxsize
            for at, lines in lines_in_range(raw, start, stop):
                sizes = np.fromiter(map(len, lines), np.int64, len(lines))
                offsets = at + np.cumsum(sizes) - sizes
                texts = [line.rstrip(b"\r\n") for line in lines[: int(np.searchsorted(offsets, stop))]]
                if at == 0:
                    texts[0] = texts[0].removeprefix(BOM)
                columns = [pa.array([part["file"]] * len(texts)), pa.array(offsets[: len(texts)]), pa.array(texts, pa.binary()).view(pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["file", "byte_offset", "line"])


def read_file_lines(spark: SparkSession, path: str, split_bytes: int | None = SPLIT_BYTES) -> DataFrame:
    """One row per line, the same for every ``split_bytes``: ``file, byte_offset, line``."""
    return byte_ranges(spark, path, split_bytes).mapInArrow(_read_ranges, "file string, byte_offset bigint, line string")


def read_lines_with_offsets(spark: SparkSession, path: str) -> DataFrame:
    """One row per line with its byte offset in its own file: ``line, byte_offset``."""
    return read_file_lines(spark, path).select("line", "byte_offset")
