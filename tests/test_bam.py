"""The BAM source on a hand-assembled file, and truncation errors."""

from __future__ import annotations

import os
import struct
import tempfile
import zlib

import pytest

from tallyloom.sources.bam import read_bam, read_bam_header

EOF_BLOCK = bytes.fromhex("1f8b08040000000000ff0600424302001b0003000000000000000000")


def _block(data: bytes) -> bytes:
    comp = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = comp.compress(data) + comp.flush()
    head = struct.pack("<4BI2BH2BHH", 31, 139, 8, 4, 0, 0, 255, 6, 66, 67, 2, len(body) + 25)
    return head + body + struct.pack("<II", zlib.crc32(data), len(data))


def _hand_assembled() -> bytes:
    text = b"@HD\tVN:1.6\n@SQ\tSN:chr1\tLN:1000\n@RG\tID:g1\tSM:s1\tPL:ILLUMINA\n"
    header = b"BAM\x01" + struct.pack("<i", len(text)) + text + struct.pack("<i", 1)
    header += struct.pack("<i", 5) + b"chr1\x00" + struct.pack("<i", 1000)
    # One made-up read "r.1": chr1:100, mapq 60, 3M1I1M, flag 99, mate at 200, odd length 5.
    name = b"r.1\x00"
    cigar = struct.pack("<3I", 3 << 4 | 0, 1 << 4 | 1, 1 << 4 | 0)
    seq = bytes([0x12, 0x48, 0xF0])  # A C G T N (4-bit codes, high nibble first)
    qual = bytes([30, 31, 32, 33, 34])
    tags = b"NMi" + struct.pack("<i", 1) + b"RGZg1\x00"
    fixed = struct.pack("<iiBBHHHiiii", 0, 99, len(name), 60, 4680, 3, 99, 5, 0, 199, 150)
    body = fixed + name + cigar + seq + qual + tags
    unmapped = struct.pack("<iiBBHHHiiii", -1, -1, 4, 0, 4680, 0, 4, 0, -1, -1, 0) + b"u.2\x00"
    records = struct.pack("<i", len(body)) + body + struct.pack("<i", len(unmapped)) + unmapped
    data = header + records
    # Split across two blocks inside the first record, as real files do.
    cut = len(header) + 20
    return _block(data[:cut]) + _block(data[cut:]) + EOF_BLOCK


def test_hand_assembled_file(spark):
    folder = tempfile.mkdtemp(prefix="tallyloom-bam-")
    with open(os.path.join(folder, "one.bam"), "wb") as fh:
        fh.write(_hand_assembled())
    rows = read_bam(spark, folder).orderBy("record_id").collect()
    assert [tuple(r)[2:] for r in rows] == [
        ("r.1", 99, "chr1", 1000, 100, 60, "3M1I1M", "chr1", 1000, 200, 150, "ACGTN", "?@ABC", "g1", True),
        ("u.2", 4, None, None, 0, 0, None, None, None, 0, 0, None, None, None, None),
    ]
    refs, groups = read_bam_header(spark, folder)
    assert [tuple(r)[1:] for r in refs.collect()] == [(0, "chr1", 1000)]
    assert [tuple(r)[1:] for r in groups.collect()] == [("g1", "s1", None, "ILLUMINA")]


def test_truncated_file_raises(spark):
    folder = tempfile.mkdtemp(prefix="tallyloom-bam-")
    whole = _hand_assembled()
    with open(os.path.join(folder, "cut.bam"), "wb") as fh:
        fh.write(whole[: len(whole) - 40])
    with pytest.raises(Exception):
        read_bam(spark, folder).collect()


@pytest.mark.parametrize("block", [100, 3_000])
def test_every_split_size_gives_the_same_rows(spark, block):
    """Made-up reads of very different lengths, so that many cross blocks and ranges."""
    data = b"BAM\x01" + struct.pack("<2i", 0, 1) + struct.pack("<i", 2) + b"c\x00" + struct.pack("<i", 9_000)
    for i in range(400):
        name, size = f"r{i}".encode() + b"\x00", (i * i) % 700
        fixed = struct.pack("<iiBBHHHiiii", 0, i, len(name), 9, 0, 1, 0, size, -1, -1, 0)
        body = fixed + name + struct.pack("<I", size << 4) + bytes([0x12] * ((size + 1) // 2)) + bytes([i % 60] * size)
        data += struct.pack("<i", len(body)) + body
    path = os.path.join(tempfile.mkdtemp(prefix="tallyloom-bam-"), "many.bam")
    with open(path, "wb") as fh:
        fh.write(b"".join(_block(data[i : i + block]) for i in range(0, len(data), block)) + EOF_BLOCK)
    whole = read_bam(spark, path, None).orderBy("record_id").collect()
    assert [r.read_name for r in whole] == [f"r{i}" for i in range(400)]
    for split in (os.path.getsize(path) // 40, os.path.getsize(path) // 7):
        parts = read_bam(spark, f"file:{path}", split)
        assert parts.rdd.getNumPartitions() > 6
        assert parts.orderBy("record_id").collect() == whole
