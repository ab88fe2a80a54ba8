"""Pileup: the bases that reads place on every position of a contig, and where they differ from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions import flags as fl
from tallyloom.functions.lines import line_starts
from tallyloom.operators.coverage import ADVANCING, ALIGNED, CIGAR_PATTERN, duplicates, length_under, operations

#: Operations that advance in the read.
READING = "M=XIS"
BASES = "ACGT"


#: Least quality of a base that counts for a variant.
GOOD_QUALITY = 20


def _placed(counted: DataFrame, refs: DataFrame, *texts: str) -> DataFrame:
    """The part of each CIGAR operation that lies on a contig: ``bam_file, ref_name, op, first, size, texts...``.

    ``texts`` are columns with a character per base of the read, cut to the same
    part.  Records whose CIGAR is malformed or doesn't fit ``seq`` are left out.
    """
    ops, lengths = operations(F.col("cigar"))
    counted = counted.where(F.col("cigar").rlike(CIGAR_PATTERN)).select("bam_file", "ref_name", "pos", *texts, ops.alias("op"), lengths.alias("length"))

    def under(codes: str) -> Column:
        return F.zip_with("op", "length", lambda op, n: length_under(codes, op, n))

    whole = F.aggregate(under(READING), F.lit(0).cast("bigint"), lambda total, n: total + n)
    counted = counted.where(whole == F.length("seq")).join(refs.select("ref_name", F.length("bases").alias("end")), "ref_name")
    counted = counted.withColumns({"skip": line_starts(under(ADVANCING)), "read": line_starts(under(READING))})
    blocks = counted.select("bam_file", "ref_name", "pos", *texts, "end", F.inline(F.arrays_zip("op", "length", "skip", "read")))
    blocks = blocks.where(F.col("op").isin(*ALIGNED, "D")).withColumn("start", F.col("pos") + F.col("skip"))
    blocks = blocks.withColumns({"first": F.greatest("start", F.lit(1)), "last": F.least(F.col("start") + F.col("length") - 1, "end")}).where("first <= last")

    size = (F.col("last") - F.col("first") + 1).cast("int")
    read_from = (F.col("read") + F.col("first") - F.col("start") + 1).cast("int")
    return blocks.select("bam_file", "ref_name", "op", "first", size.alias("size"), *(F.substr(text, read_from, size).alias(text) for text in texts))


def _position() -> Column:
    return (F.col("first") + F.col("place")).cast("int").alias("pos")


def base_pileup(reads: DataFrame, refs: DataFrame) -> DataFrame:
    """Base counts, consensus and mismatches per BAM file, contig and position.

    ``refs`` has the ``bases`` of every contig.  Unmapped, secondary, failed and
    duplicate records don't count, nor do those whose CIGAR is malformed or
    doesn't fit the number of bases.  The consensus is the most frequent of A,
    C, G and T, the first of these if several are.  Counts are summed up in each
    task before the shuffle, so deep positions do no harm.
    """
    blocks = _placed(reads.where(~fl.any_bit(F.col("flag"), 0x704)), refs, "seq")
    bases = F.when(F.col("op") == "D", F.array_repeat(F.lit(None).cast("string"), F.col("size"))).otherwise(F.split(F.upper("seq"), ""))
    placed = blocks.select("bam_file", "ref_name", "first", F.posexplode(bases).alias("place", "base"))
    counts = placed.groupBy("bam_file", "ref_name", _position()).agg(
        *(F.count_if(F.col("base") == base).alias(f"n_{base.lower()}") for base in BASES),
        F.count_if(~F.col("base").isin(*BASES)).alias("n_other"),
        F.count_if(F.col("base").isNull()).alias("n_deleted"),
    )
    numbers = [F.col(f"n_{base.lower()}") for base in BASES]
    most = F.greatest(*numbers)
    consensus = F.coalesce(*(F.when((n == most) & (most > 0), base) for n, base in zip(numbers, BASES, strict=True)))
    return counts.withColumns({"consensus": consensus, "n_mismatch": sum(numbers[1:], numbers[0]) - most})


def variants(reads: DataFrame, refs: DataFrame, least_reads: int = 3, least_share: float = 0.2) -> DataFrame:
    """Bases unlike the reference that enough reads agree on.

    Returns ``bam_file, ref_name, pos, ref_base, alt_base, depth, n_alt, alt_share``.
    Duplicates are found by position, so the reads need no duplicate flags.
    Unmapped, secondary, supplementary and failed records don't count, nor do
    bases below GOOD_QUALITY and positions where the reference has no base.
    """
    counted = reads.where(~fl.any_bit(F.col("flag"), 0xB04) & (F.length("seq") == F.length("qual")))
    counted = counted.join(duplicates(reads), "record_id", "left_anti")
    blocks = _placed(counted, refs, "seq", "qual").where("op != 'D'")
    bases = F.arrays_zip(F.split(F.upper("seq"), "").alias("base"), F.split("qual", "").alias("code"))
    good = blocks.select("bam_file", "ref_name", "first", F.posexplode(bases).alias("place", "at")).where(F.ascii("at.code") - 33 >= GOOD_QUALITY)
    counts = good.groupBy("bam_file", "ref_name", _position()).agg(*(F.count_if(F.col("at.base") == base).alias(base) for base in BASES))

    depth = sum((F.col(base) for base in BASES[1:]), F.col(BASES[0]))
    found = F.inline(F.array(*(F.struct(F.lit(base).alias("alt_base"), F.col(base).alias("n_alt")) for base in BASES)))
    found = counts.withColumn("depth", depth).select("bam_file", "ref_name", "pos", "depth", found)
    found = found.where(F.col("n_alt") >= least_reads).withColumn("alt_share", F.col("n_alt") / F.col("depth")).where(F.col("alt_share") >= least_share)
    known = refs.select("ref_name", F.posexplode(F.split(F.upper("bases"), "")).alias("place", "ref_base")).where(F.col("ref_base").isin(*BASES))
    known = known.select("ref_name", (F.col("place") + 1).alias("pos"), "ref_base")
    return found.join(known, ["ref_name", "pos"]).where("alt_base != ref_base").select(
        "bam_file", "ref_name", "pos", "ref_base", "alt_base", "depth", "n_alt", "alt_share"
    )
