"""BAM alignment files as Spark tables.

``read_bam(spark, path)`` loads every ``.bam`` file under ``path`` into the
alignment table; ``read_bam_header(spark, path)`` loads the contig dictionary
and read groups of each file header.  Large files are read in byte ranges, each
by its own task, and decoded there; rows leave the Python workers as Arrow
batches.

Format (Li et al., "The Sequence Alignment/Map format and SAMtools",
Bioinformatics 25(16), 2009), all little-endian:

* BGZF: a series of gzip members of at most 64 KiB; the extra subfield
  ``BC`` holds the member size minus one; an empty member ends the file.
* Header: ``BAM\\1``, text length and text, the number of references, then
  per reference its NUL-ended name and length.
* Record: a 32-bit size, then refID, 0-based pos, name length, mapq, bin,
  CIGAR op count, flag, sequence length, mate refID, mate pos, template
  length, the NUL-ended name, CIGAR ops (``length << 4 | op``), 4-bit bases,
  qualities (``0xFF`` when absent) and tags.

A record belongs to the range in which its first BGZF block starts.  A range
that starts inside a file looks for the first place from which several whole
records follow each other.  A truncated or corrupt file raises an error;
nothing is silently skipped.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyloom.sources.splits import SPLIT_BYTES, byte_ranges, open_file

# CIGAR operation codes 0-8, in order.
CIGAR_OPS = "MIDNSHP=X"
# 4-bit base codes 0-15, in order.
SEQ_CODES = "=ACMGRSVTWYHKDBN"

BAM_MAGIC = b"BAM\x01"
BGZF_MAGIC = b"\x1f\x8b\x08\x04"
# Fixed parts as struct formats (plain strings, so they travel with the task).
BGZF_HEADER = "<4BI2BH"
BGZF_HEADER_SIZE = struct.calcsize(BGZF_HEADER)
RECORD_FIXED = "<iiBBHHHiiii"
RECORD_FIXED_SIZE = struct.calcsize(RECORD_FIXED)
BATCH_ROWS = 8192
#: Whole records that have to follow each other where a range starts to read.
CHAIN = 5

HEX_TO_BASE = str.maketrans("0123456789abcdef", SEQ_CODES)
PLUS_33 = bytes((i + 33) & 255 for i in range(256))

READS = {
    "record_id": "bigint", "bam_file": "string", "read_name": "string", "flag": "int",
    "ref_name": "string", "ref_length": "int", "pos": "int", "mapq": "int", "cigar": "string",
    "mate_ref_name": "string", "mate_ref_length": "int", "mate_pos": "int", "tlen": "int",
    "seq": "string", "qual": "string", "rg": "string", "read_group_known": "boolean",
}
ARROW_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "boolean": pa.bool_()}
HEADER_SCHEMA = (
    "bam_file STRING, section STRING, ref_index INT, ref_name STRING, ref_length INT, "
    "rg_id STRING, sample STRING, library STRING, platform STRING"
)


class BamFormatError(ValueError):
    """The bytes are not a well-formed BGZF-compressed BAM file."""


def read_block(raw) -> bytes | None:
    """The decompressed bytes of the block at the file's position; None at the end."""
    head = raw.read(BGZF_HEADER_SIZE)
    if not head:
        return None
    if len(head) < BGZF_HEADER_SIZE:
        raise BamFormatError("truncated BGZF block header")
    id1, id2, cm, flg, _mtime, _xfl, _os, xlen = struct.unpack(BGZF_HEADER, head)
    if (id1, id2, cm) != (31, 139, 8) or not flg & 4:
        raise BamFormatError("not a BGZF block")
    extra = raw.read(xlen)
    size, i = None, 0
    while i + 6 <= len(extra):
        if extra[i : i + 4] == b"BC\x02\x00":
            size = struct.unpack_from("<H", extra, i + 4)[0] + 1
        i += 4 + struct.unpack_from("<H", extra, i + 2)[0]
    if size is None:
        raise BamFormatError("BGZF block without a BC subfield")
    body = raw.read(max(0, size - BGZF_HEADER_SIZE - xlen))
    if len(body) < max(8, size - BGZF_HEADER_SIZE - xlen):
        raise BamFormatError("truncated BGZF block")
    try:
        data = zlib.decompress(body[:-8], wbits=-15)
    except zlib.error as error:
        raise BamFormatError("corrupt BGZF block") from error
    if struct.unpack("<II", body[-8:]) != (zlib.crc32(data), len(data)):
        raise BamFormatError("corrupt BGZF block")
    return data


def first_block(raw, start: int, stop: int) -> int | None:
    """Where the first block of a range starts, if one does."""
    while start < stop:
        raw.seek(start)
        chunk = raw.read(1 << 16)
        found = chunk.find(BGZF_MAGIC)
        if found < 0:
            if len(chunk) < 1 << 16:
                return None
            start += len(chunk) - len(BGZF_MAGIC) + 1
            continue
        start += found
        raw.seek(start)
        try:
            read_block(raw)
        except BamFormatError:  # the four bytes stood inside a block
            start += 1
        else:
            return start if start < stop else None
    return None


class BgzfReader:
    """The decompressed bytes of a BGZF file, from one of its blocks onwards."""

    def __init__(self, raw, start: int = 0):
        raw.seek(start)
        self.raw = raw
        self.buffer = bytearray()
        self.pos = 0
        # Where each block in the buffer starts: in the buffer, and in the file.
        self.blocks: list[tuple[int, int]] = []

    def _next_block(self) -> bool:
        offset = self.raw.tell()
        data = read_block(self.raw)
        if data is None:
            return False
        if self.pos:
            del self.buffer[: self.pos]
            self.blocks = [(at - self.pos, block) for at, block in self.blocks]
            self.pos = 0
        self.blocks.append((len(self.buffer), offset))
        self.buffer += data
        return True

    def place(self) -> int | None:
        """Virtual offset of the next byte: its block's offset times 65,536 plus its place in the block."""
        while self.pos == len(self.buffer):
            if not self._next_block():
                return None
        while len(self.blocks) > 1 and self.blocks[1][0] <= self.pos:
            self.blocks.pop(0)
        at, offset = self.blocks[0]
        return offset << 16 | self.pos - at

    def peek(self, skip: int, n: int) -> bytes:
        """The ``n`` bytes after the next ``skip``, or what is left of them."""
        while len(self.buffer) - self.pos < skip + n and self._next_block():
            pass
        return bytes(self.buffer[self.pos + skip : self.pos + skip + n])

    def read(self, n: int) -> bytes:
        out = self.peek(0, n)
        if len(out) < n:
            raise BamFormatError("unexpected end of BAM data")
        self.pos += n
        return out


def read_header(stream: BgzfReader) -> tuple[str, list[tuple[str, int]]]:
    """Header text and the (name, length) reference dictionary."""
    if stream.read(4) != BAM_MAGIC:
        raise BamFormatError("missing BAM magic")
    (l_text,) = struct.unpack("<i", stream.read(4))
    text = stream.read(l_text).split(b"\x00", 1)[0].decode("utf-8", "replace")
    (n_ref,) = struct.unpack("<i", stream.read(4))
    refs = []
    for _ in range(n_ref):
        (l_name,) = struct.unpack("<i", stream.read(4))
        name = stream.read(l_name)[:-1].decode("utf-8", "replace")
        (l_ref,) = struct.unpack("<i", stream.read(4))
        refs.append((name, l_ref))
    return text, refs


def header_read_groups(text: str) -> list[dict[str, str]]:
    """The fields of each read group line of a header text."""
    lines = (line.split("\t")[1:] for line in text.splitlines() if line.startswith("@RG"))
    return [dict(f.split(":", 1) for f in fields if ":" in f) for fields in lines]


def _read_group(tags: bytes) -> str | None:
    """The ``RG:Z`` tag value; the typed tags have to fill the bytes exactly."""
    i, n, found = 0, len(tags), None
    sizes = {"A": 1, "c": 1, "C": 1, "s": 2, "S": 2, "i": 4, "I": 4, "f": 4}
    while i + 3 <= n:
        key, kind = tags[i : i + 2], chr(tags[i + 2])
        i += 3
        if kind in ("Z", "H"):
            end = tags.index(b"\x00", i)
            if key == b"RG" and kind == "Z" and found is None:
                found = tags[i:end].decode("utf-8", "replace")
            i = end + 1
        elif kind == "B" and i + 5 <= n and chr(tags[i]) in sizes:
            (count,) = struct.unpack_from("<I", tags, i + 1)
            i += 5 + sizes[chr(tags[i])] * count
        elif kind in sizes:
            i += sizes[kind]
        else:
            raise BamFormatError(f"unknown tag type {kind!r}")
    if i != n:
        raise BamFormatError("tags don't fill their record")
    return found


def decode_record(data: bytes, refs: list[tuple[str, int]], groups: set[str]) -> tuple:
    """One record body (after its size) as table fields from read_name on, positions 1-based."""
    (ref_id, pos, l_name, mapq, _bin, n_cigar, flag, l_seq, mate_id, mate_pos, tlen) = (
        struct.unpack_from(RECORD_FIXED, data, 0)
    )
    i = RECORD_FIXED_SIZE + l_name
    name = data[RECORD_FIXED_SIZE:i]
    if name.find(b"\x00") != l_name - 1 or l_seq < 0 or not -1 <= ref_id < len(refs) or not -1 <= mate_id < len(refs):
        raise BamFormatError("malformed record")
    ops = struct.unpack_from(f"<{n_cigar}I", data, i)
    i += 4 * n_cigar
    packed = data[i : i + (l_seq + 1) // 2]
    i += (l_seq + 1) // 2
    quals = data[i : i + l_seq]
    if len(quals) < l_seq:
        raise BamFormatError("record shorter than its fields")
    rg = _read_group(data[i + l_seq :])
    ref, mate = (refs[k] if k >= 0 else (None, None) for k in (ref_id, mate_id))
    return (
        name[:-1].decode("utf-8", "replace"),
        flag,
        *ref,
        pos + 1,
        mapq,
        "".join([f"{op >> 4}{CIGAR_OPS[op & 15]}" for op in ops]) or None,
        *mate,
        mate_pos + 1,
        tlen,
        packed.hex().translate(HEX_TO_BASE)[:l_seq] or None,
        quals.translate(PLUS_33).decode("latin-1") if l_seq and quals[0] != 0xFF else None,
        rg,
        None if rg is None else rg in groups,
    )


def _records_follow(stream: BgzfReader, refs: list[tuple[str, int]]) -> bool:
    """Whether well-formed records, CHAIN of them or all up to the end, follow each other from here."""
    at = 0
    for _ in range(CHAIN):
        head = stream.peek(at, 4 + RECORD_FIXED_SIZE)
        if not head:
            return True
        if len(head) < 4 + RECORD_FIXED_SIZE:
            return False
        size, ref_id, pos, l_name, _mapq, _bin, n_cigar, _flag, l_seq, mate_id, mate_pos, _tlen = struct.unpack("<i" + RECORD_FIXED[1:], head)
        inside = RECORD_FIXED_SIZE + l_name + 4 * n_cigar
        if min(ref_id, pos, mate_id, mate_pos) < -1 or max(ref_id, mate_id) >= len(refs) or l_seq < 0 or size < inside + l_seq:
            return False
        # The name first: a wrong size could ask for gigabytes.
        if stream.peek(at + 4 + RECORD_FIXED_SIZE, l_name).find(b"\x00") != l_name - 1:
            return False
        body = stream.peek(at + 4, size)
        try:
            decode_record(body, refs, set())
        except (ValueError, IndexError, struct.error):
            return False
        if len(body) < size:
            return False
        at += 4 + size
    return True


def iter_records(raw, start: int, stop: int) -> Iterator[tuple]:
    """The records of a byte range: virtual offset, then the fields from read_name on."""
    stream = BgzfReader(raw)
    text, refs = read_header(stream)
    groups = {fields.get("ID") for fields in header_read_groups(text)}
    first = stream.place()
    if first is not None and first >> 16 < start:
        block = first_block(raw, start, stop)
        if block is None:
            return
        stream = BgzfReader(raw, block)
        while (place := stream.place()) is not None and place >> 16 < stop and not _records_follow(stream, refs):
            stream.pos += 1
    while (place := stream.place()) is not None and place >> 16 < stop:
        (size,) = struct.unpack("<i", stream.read(4))
        if size < RECORD_FIXED_SIZE:
            raise BamFormatError("record shorter than its fixed part")
        yield place, *decode_record(stream.read(size), refs, groups)


def _read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = [ARROW_TYPES[kind] for kind in READS.values()]
    for part in (row for batch in batches for row in batch.to_pylist()):
        with open_file(part["file"]) as raw:
            records = iter_records(raw, part["start"], part["stop"])
            while rows := list(islice(records, BATCH_ROWS)):
                ids, *fields = zip(*rows, strict=True)
                columns = [ids, [part["file"]] * len(rows), *fields]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], list(READS))


def _read_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [column.split()[0] for column in HEADER_SCHEMA.split(", ")]
    types = [ARROW_TYPES[column.split()[1].lower()] for column in HEADER_SCHEMA.split(", ")]
    for part in (row for batch in batches for row in batch.to_pylist()):
        with open_file(part["file"]) as raw:
            text, refs = read_header(BgzfReader(raw))
        rows = [(part["file"], "SQ", i, name, length, None, None, None, None) for i, (name, length) in enumerate(refs)]
        for fields in header_read_groups(text):
            rows.append((part["file"], "RG", None, None, None, *map(fields.get, ("ID", "SM", "LB", "PL"))))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)


def read_bam(spark: SparkSession, path: str, split_bytes: int | None = SPLIT_BYTES) -> DataFrame:
    """The alignment table of every BAM file under ``path``, the same for every ``split_bytes``.

    ``record_id`` is the record's virtual offset; it is unique within its file
    and increases in file order.  ``ref_length`` and ``mate_ref_length`` are
    the header's contig lengths; ``read_group_known`` tells whether the header
    declares the record's read group.
    """
    schema = ", ".join(f"{name} {kind}" for name, kind in READS.items())
    return byte_ranges(spark, path, split_bytes, "*.bam").mapInArrow(_read_ranges, schema)


def read_bam_header(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """``(bam_refs, bam_read_groups)`` tables from the headers of the files under ``path``."""
    header = byte_ranges(spark, path, None, "*.bam").mapInArrow(_read_headers, HEADER_SCHEMA)
    refs = header.where("section = 'SQ'").select("bam_file", "ref_index", "ref_name", "ref_length")
    groups = header.where("section = 'RG'").select(
        "bam_file", "rg_id", "sample", "library", "platform"
    )
    return refs, groups
