"""What the reads themselves show: coverage of contigs, base quality by cycle, and duplicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions import flags as fl
from tallyloom.functions.lines import line_starts

CIGAR_PATTERN = r"\A(?:[0-9]++[MIDNSHP=X])++\z"
#: Operations that lie on a base of the contig, and those that advance along it.
ALIGNED, ADVANCING = "M=X", "MDN=X"
#: Contig positions whose coverage one group works out.
WINDOW = 1 << 16
#: Above the length of any contig, and low enough to add up.
LONGEST = 1 << 40


def operations(cigar: Column) -> tuple[Column, Column]:
    """Codes and lengths of the operations, as two arrays."""
    return F.regexp_extract_all(cigar, F.lit("[0-9]+(.)"), 1), _lengths(F.regexp_extract_all(cigar, F.lit("([0-9]+)"), 1))


def _lengths(numbers: Column) -> Column:
    """Lengths as numbers.  One that is longer than any contig counts as LONGEST."""
    return F.transform(numbers, lambda n: F.least(F.coalesce(n.try_cast("bigint"), F.lit(LONGEST)), F.lit(LONGEST)))


def length_under(codes: str, op: Column, length: Column) -> Column:
    return F.when(op.isin(*codes), length).otherwise(0)


def contig_coverage(reads: DataFrame, refs: DataFrame) -> DataFrame:
    """Records, covered positions and mean depth of every contig of every BAM file.

    Unmapped, secondary, failed and duplicate records don't count, nor do those
    with a malformed CIGAR.  Aligned blocks are first summed up by the position
    where they begin; the longest of them covers what the others do.  Then each
    stretch of WINDOW positions is walked along, and every block adds what lies
    beyond the ends of those before it.  A crowded contig is many small groups.
    """
    contigs = refs.select("bam_file", "ref_index", "ref_name", "ref_length").distinct()
    counted = reads.where(~fl.any_bit(F.col("flag"), 0x704) & F.col("cigar").rlike(CIGAR_PATTERN))
    records = counted.groupBy("bam_file", "ref_name").agg(F.count("*").alias("n_records"))

    ops, lengths = operations(F.col("cigar"))
    blocks = counted.select("bam_file", "ref_name", "pos", ops.alias("op"), lengths.alias("length"))
    advance = F.zip_with("op", "length", lambda op, n: length_under(ADVANCING, op, n))
    blocks = blocks.withColumn("skip", line_starts(advance)).select("bam_file", "ref_name", "pos", F.inline(F.arrays_zip("op", "length", "skip")))
    blocks = blocks.where(F.col("op").isin(*ALIGNED)).select("bam_file", "ref_name", (F.col("pos") + F.col("skip")).alias("first"), "length")
    blocks = blocks.join(contigs, ["bam_file", "ref_name"])
    inside = blocks.withColumn("last", F.least(F.col("first") + F.col("length") - 1, "ref_length")).withColumn("first", F.greatest("first", F.lit(1)))
    inside = inside.where("first <= last").withColumn("stretch", F.explode(F.sequence(F.expr(f"first div {WINDOW}"), F.expr(f"last div {WINDOW}"))))

    begin = F.greatest("first", F.col("stretch") * WINDOW)
    size = F.least("last", (F.col("stretch") + 1) * WINDOW - 1) - begin + 1
    begins = inside.groupBy("bam_file", "ref_index", begin.alias("begin")).agg(F.max(size).alias("longest"), F.sum(size).alias("depth"))
    before = Window.partitionBy("bam_file", "ref_index", F.expr(f"begin div {WINDOW}")).orderBy("begin").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("begin") + F.col("longest")
    added = F.greatest(end - F.greatest(F.max(end).over(before), "begin"), F.lit(0))
    covered = begins.withColumn("added", added).groupBy("bam_file", "ref_index").agg(F.sum("added").alias("covered_bases"), F.sum("depth").alias("depth"))
    length, none = F.col("ref_length"), F.lit(0).cast("bigint")
    return contigs.join(records, ["bam_file", "ref_name"], "left").join(covered, ["bam_file", "ref_index"], "left").select(
        "bam_file",
        "ref_index",
        "ref_name",
        F.coalesce("n_records", none).alias("n_records"),
        F.coalesce("covered_bases", none).alias("covered_bases"),
        F.when(length > 0, F.coalesce("covered_bases", none) / length).alias("covered_share"),
        F.when(length > 0, F.coalesce("depth", none) / length).alias("mean_depth"),
    )


def base_quality_by_cycle(reads: DataFrame) -> DataFrame:
    """Bases, unread bases (N) and mean quality per BAM file, mate and sequencing cycle.

    Primary records count if they have as many qualities as bases.  Reads on the
    reverse strand are stored backwards, so their cycles run from the right.
    """
    flag = F.col("flag")
    counted = reads.where(~fl.any_bit(flag, fl.SECONDARY | fl.SUPPLEMENTARY) & (F.length("seq") == F.length("qual")) & (F.length("seq") > 0))
    bases = F.arrays_zip(F.split("seq", "").alias("base"), F.split("qual", "").alias("code"))
    bases = F.when(fl.any_bit(flag, 0x10), F.reverse(bases)).otherwise(bases)
    mate = F.when(flag.bitwiseAND(0x81) == 0x81, 2).otherwise(1)
    cycles = counted.select("bam_file", mate.alias("mate"), F.posexplode(bases).alias("place", "at"))
    return cycles.groupBy("bam_file", "mate", (F.col("place") + 1).alias("cycle")).agg(
        F.count("*").alias("n_bases"),
        F.count_if(F.upper("at.base") == "N").alias("n_unread"),
        (F.sum(F.ascii("at.code") - 33) / F.count("*")).alias("mean_quality"),
    )


def _sequenced_end(cigar: Column, pos: Column, reverse: Column) -> Column:
    """Where the read's first sequenced base would lie on the contig if nothing were clipped."""

    def total(lengths: Column) -> Column:
        return F.aggregate(_lengths(lengths), F.lit(0).cast("bigint"), lambda sum_, n: sum_ + n)

    def clipped(pattern: str) -> Column:
        return total(F.regexp_extract_all(F.regexp_extract(cigar, pattern, 0), F.lit("([0-9]+)"), 1))

    advance = total(F.regexp_extract_all(cigar, F.lit(f"([0-9]+)[{ADVANCING}]"), 1))
    return F.when(reverse, pos - 1 + advance + clipped(r"([0-9]+[SH])+$")).otherwise(pos - clipped("^([0-9]+[SH])+"))


def duplicates(reads: DataFrame) -> DataFrame:
    """``record_id`` of every duplicate, from positions instead of the flag.

    Mapped primary reads start at an end: contig, strand and unclipped position.
    Pairs with the same two ends are copies, and so are single reads with the
    same end; the one with the best qualities stays, then the one with the
    smallest id.  A single read at an end of a pair is always a duplicate.
    Groups are only ever summed up, so crowded positions and names do no harm.
    """
    flag, reverse = F.col("flag"), fl.any_bit(F.col("flag"), 0x10)
    usable = ~fl.any_bit(flag, fl.UNMAPPED | fl.SECONDARY | fl.SUPPLEMENTARY) & F.col("ref_name").isNotNull() & F.col("cigar").rlike(CIGAR_PATTERN)
    codes = F.transform(F.split(F.coalesce("qual", F.lit("")), ""), lambda c: F.ascii(c) - 33)
    score = F.aggregate(F.filter(codes, lambda q: q >= 15), F.lit(0).cast("bigint"), lambda sum_, q: sum_ + q)
    found = reads.where(usable).select(
        "record_id",
        "bam_file",
        F.when(fl.any_bit(flag, fl.PAIRED), F.col("read_name")).alias("name"),
        F.struct("ref_name", reverse.alias("reverse"), _sequenced_end(F.col("cigar"), F.col("pos"), reverse).alias("at")).alias("end"),
        score.alias("score"),
    )
    best = F.min(F.struct(-F.col("score"), F.col("record_id").alias("id")))["id"].alias("best_id")

    pairs = found.where("name IS NOT NULL").groupBy("bam_file", "name").agg(
        F.count("*").alias("n"), F.min("end").alias("one"), F.max("end").alias("two"), F.sum("score").alias("score"), F.min("record_id").alias("record_id")
    )
    pairs = pairs.where("n = 2")
    kept_pairs = pairs.groupBy("bam_file", "one", "two").agg(best)
    worse = pairs.join(kept_pairs, ["bam_file", "one", "two"]).where("record_id != best_id").select("bam_file", "name")

    single = found.join(pairs.select("bam_file", "name"), ["bam_file", "name"], "left_anti")
    taken = pairs.select("bam_file", F.explode(F.array("one", "two")).alias("end")).distinct().withColumn("taken", F.lit(True))
    kept_single = single.groupBy("bam_file", "end").agg(best).join(taken, ["bam_file", "end"], "left")
    copies = single.join(kept_single, ["bam_file", "end"]).where("taken OR record_id != best_id")

    return found.join(worse, ["bam_file", "name"], "left_semi").select("record_id").union(copies.select("record_id"))


def mark_duplicates(reads: DataFrame) -> DataFrame:
    """``record_id, duplicate`` for every record; see ``duplicates``."""
    marked = duplicates(reads).withColumn("marked", F.lit(True))
    return reads.select("record_id").join(marked, "record_id", "left").select("record_id", F.col("marked").isNotNull().alias("duplicate"))
