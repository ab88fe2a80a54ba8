"""Alignment operators: classify, validate and count BAM records.

The alignment table is the large one; the header tables (``bam_refs``,
``bam_read_groups``) are per-file metadata.  Record validation needs the
contig lengths and read groups of each record's own file, so the header is
attached with equi-joins on (bam_file, name).  The header side is
deduplicated first and broadcast when a row count proves it small
(``HEADER_BROADCAST_ROWS``); above that bound the joins fall back to
shuffled joins, where adaptive execution splits skewed keys.

Every summary is a group-by with partial aggregation in the scan tasks, so
a run or file holding a third of all records sends one row per task to the
shuffle.  Zero counters are removed after aggregating with ``unpivot``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions import flags as fl

def with_read_prefix(reads: DataFrame, name: str = "read_name") -> DataFrame:
    """Adds ``prefix``: the run the read belongs to (see ``flags.read_prefix``)."""
    return reads.withColumn("prefix", fl.read_prefix(F.col(name)))


def classify_reads(reads: DataFrame) -> DataFrame:
    """Adds ``properlypaired``, ``read1``, ``read2`` and ``duplicates`` (never NULL)."""
    flag = F.col("flag")
    return reads.withColumns(
        {
            "properlypaired": fl.properly_paired(flag),
            "read1": fl.first_of_pair(flag),
            "read2": fl.second_of_pair(flag),
            "duplicates": fl.duplicate(flag),
        }
    )


def contig_lengths(refs: DataFrame) -> DataFrame:
    """One length per (bam_file, ref_name); copies of header rows collapse."""
    return refs.groupBy("bam_file", "ref_name").agg(F.max("ref_length").alias("ref_length"))


def declared_read_groups(read_groups: DataFrame) -> DataFrame:
    """One row per declared (bam_file, rg_id) with its sample."""
    return read_groups.groupBy("bam_file", "rg_id").agg(F.max("sample").alias("sample"))


def with_lengths(reads: DataFrame) -> DataFrame:
    """Bases, qualities and CIGAR replaced by what the rules ask of them, to keep them out of joins."""
    facts = {
        "seq_length": F.char_length("seq"),
        "qual_length": F.char_length("qual"),
        "has_cigar": F.col("cigar").isNotNull(),
    }
    return reads.withColumns(facts).drop("seq", "qual", "cigar")


def attach_header(reads: DataFrame, refs: DataFrame, read_groups: DataFrame) -> DataFrame:
    """Adds ``ref_length``, ``mate_ref_length`` and ``read_group_known`` from the headers.

    Lengths are NULL for a contig missing from the record's own header.
    ``read_group_known`` is NULL for a record without a read-group tag.
    """
    lengths = contig_lengths(refs)
    groups = declared_read_groups(read_groups).select(
        "bam_file", F.col("rg_id").alias("rg"), F.lit(True).alias("_rg_declared")
    )
    mate_lengths = lengths.select(
        "bam_file",
        F.col("ref_name").alias("mate_ref_name"),
        F.col("ref_length").alias("mate_ref_length"),
    )
    joined = (
        with_lengths(reads).join(lengths, ["bam_file", "ref_name"], "left")
        .join(mate_lengths, ["bam_file", "mate_ref_name"], "left")
        .join(groups, ["bam_file", "rg"], "left")
    )
    known = F.when(F.col("rg").isNotNull(), F.col("_rg_declared").isNotNull())
    return joined.withColumn("read_group_known", known).drop("_rg_declared")


def _position_breaks(ref: Column, pos: Column, length: Column) -> Column:
    # No reference but a position, or a position outside 1..length of the
    # reference.  With an unknown length the upper test is NULL and doesn't fire.
    return F.when(ref.isNull(), pos != 0).otherwise((pos < 1) | (pos > length))


def validation_rules() -> list[tuple[str, Column]]:
    """The consistency rules as (name, condition) pairs, in report order.

    Conditions use SQL three-valued logic; a NULL condition does not fire.
    They need the header columns added by ``attach_header``.
    """
    flag = F.col("flag")
    paired = fl.any_bit(flag, fl.PAIRED)
    unmapped = fl.any_bit(flag, fl.UNMAPPED)
    seq_len = F.coalesce("seq_length", F.lit(0))
    return [
        (
            "unpaired_has_mate_data",
            ~paired & (fl.any_bit(flag, 0xEA) | F.col("mate_ref_name").isNotNull()),
        ),
        (
            "pair_order_missing",
            paired & ~fl.any_bit(flag, fl.FIRST) & ~fl.any_bit(flag, fl.SECOND),
        ),
        (
            "mate_reference_missing",
            paired & ~fl.any_bit(flag, fl.MATE_UNMAPPED) & F.col("mate_ref_name").isNull(),
        ),
        (
            "unmapped_not_primary",
            unmapped & (fl.any_bit(flag, fl.SECONDARY) | fl.any_bit(flag, fl.SUPPLEMENTARY)),
        ),
        (
            "mapq",
            (unmapped & (F.col("mapq") != 0)) | (F.col("mapq") < 0) | (F.col("mapq") > 255),
        ),
        (
            "mapped_incomplete",
            ~unmapped & (F.col("ref_name").isNull() | ~F.col("has_cigar")),
        ),
        ("position", _position_breaks(F.col("ref_name"), F.col("pos"), F.col("ref_length"))),
        (
            "mate_position",
            paired
            & _position_breaks(
                F.col("mate_ref_name"), F.col("mate_pos"), F.col("mate_ref_length")
            ),
        ),
        ("template_length", F.abs(F.col("tlen").cast("long")) > F.lit(1 << 29)),
        (
            "quality_length",
            F.col("qual_length") != seq_len,
        ),
        ("empty_read", F.col("seq_length").isNull() & ~fl.any_bit(flag, fl.SECONDARY)),
        ("unknown_read_group", ~F.col("read_group_known")),
    ]


def validate_reads(reads_with_header: DataFrame) -> DataFrame:
    """Adds ``errors`` (names of the broken rules, in rule order) and ``invalid``."""
    errors = F.array_compact(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in validation_rules()])
    )
    return reads_with_header.withColumn("errors", errors).withColumn(
        "invalid", F.size("errors") > 0
    )


def validated_reads(reads: DataFrame, refs: DataFrame, read_groups: DataFrame) -> DataFrame:
    """Reads with header columns, ``errors`` and ``invalid``."""
    return validate_reads(attach_header(reads, refs, read_groups))


def _nonzero_counters(agg: DataFrame, ids: Sequence[str], names: Sequence[str], var: str) -> DataFrame:
    long_form = agg.unpivot(list(ids), list(names), var, "n")
    return long_form.where(F.col("n") > 0)


def flag_summary(validated: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Six counters per (``by``..., prefix): ``by..., prefix, metric, n`` with n > 0."""
    flag = F.col("flag")
    counters = {
        "properlypaired": F.count_if(fl.properly_paired(flag)),
        "read1": F.count_if(fl.first_of_pair(flag)),
        "read2": F.count_if(fl.second_of_pair(flag)),
        "duplicates": F.count_if(fl.duplicate(flag)),
        "invalid": F.count_if(F.col("invalid")),
        "total": F.count(F.lit(1)),
    }
    keyed = validated.withColumn("prefix", fl.read_prefix(F.col("read_name")))
    agg = keyed.groupBy(*by, "prefix").agg(*[c.alias(m) for m, c in counters.items()])
    return _nonzero_counters(agg, [*by, "prefix"], fl.METRICS, "metric")


def flag_report(summary: DataFrame) -> DataFrame:
    """The counter report ``label, n`` with ``label = prefix-metric``, ordered by label bytes."""
    return summary.select(
        F.concat_ws("-", "prefix", "metric").alias("label"), "n"
    ).orderBy("label")


def invalid_by_rule(validated: DataFrame) -> DataFrame:
    """Records breaking each rule per file: ``bam_file, rule, n`` with n > 0.

    Counted with one conditional count per rule, so no record is exploded.
    """
    rules = validation_rules()
    agg = validated.groupBy("bam_file").agg(
        *[F.count_if(cond).alias(name) for name, cond in rules]
    )
    return _nonzero_counters(agg, ["bam_file"], [name for name, _ in rules], "rule")


def duplicate_rate(reads: DataFrame) -> DataFrame:
    """Per run prefix: records, duplicate-marked records and their share."""
    keyed = with_read_prefix(reads)
    return (
        keyed.groupBy("prefix")
        .agg(
            F.count(F.lit(1)).alias("n_total"),
            F.count_if(fl.duplicate(F.col("flag"))).alias("n_duplicates"),
        )
        .withColumn("duplicate_rate", F.col("n_duplicates") / F.col("n_total"))
    )


def orphan_mates(reads: DataFrame) -> DataFrame:
    """Primary paired records whose other mate is missing from the same file.

    The present (file, name, mate) triples are deduplicated before the anti
    join, so a name shared by many records (an empty or all-dot name) costs
    at most two rows per file on the right side; the left side's skew is
    split by adaptive execution.
    """
    flag = F.col("flag")
    primary_paired = (
        ~fl.any_bit(flag, fl.SECONDARY | fl.SUPPLEMENTARY) & fl.any_bit(flag, fl.PAIRED)
    )
    first = fl.any_bit(flag, fl.FIRST)
    second = fl.any_bit(flag, fl.SECOND)
    mate = F.when(first & ~second, F.lit(1)).when(second & ~first, F.lit(2))
    candidates = (
        reads.where(primary_paired)
        .select("record_id", "bam_file", "read_name", mate.alias("mate"))
        .where(F.col("mate").isNotNull())
    )
    present = candidates.select(
        "bam_file", "read_name", (3 - F.col("mate")).alias("mate")
    ).distinct()
    return candidates.join(present, ["bam_file", "read_name", "mate"], "left_anti").select(
        "record_id", "bam_file", "read_name", F.col("mate").cast("int").alias("mate")
    )


def flag_bit_counts(reads: DataFrame) -> DataFrame:
    """Records carrying each of the twelve flag bits per file, zeros included."""
    flag = F.col("flag")
    agg = reads.groupBy("bam_file").agg(
        *[F.count_if(fl.any_bit(flag, bit)).alias(str(bit)) for bit in fl.FLAG_BITS]
    )
    long_form = agg.unpivot(["bam_file"], [str(b) for b in fl.FLAG_BITS], "bit", "n")
    return long_form.select("bam_file", F.col("bit").cast("int").alias("bit"), "n")


def read_group_summary(reads: DataFrame, read_groups: DataFrame) -> DataFrame:
    """Records per biological sample, resolving read groups through each file's header."""
    groups = declared_read_groups(read_groups).withColumnRenamed("rg_id", "rg")
    flag = F.col("flag")
    return (
        reads.join(groups, ["bam_file", "rg"], "left")
        .groupBy("sample")
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.count_if(fl.duplicate(flag)).alias("n_duplicates"),
            F.count_if(fl.properly_paired(flag)).alias("n_properlypaired"),
            F.count_distinct("bam_file").alias("n_files"),
        )
    )


def unknown_reference_reads(reads: DataFrame, refs: DataFrame) -> DataFrame:
    """Records naming a contig (own or mate) missing from their own file header."""
    names = refs.select("bam_file", "ref_name").distinct().withColumn("_known", F.lit(True))
    mates = names.select(
        "bam_file", F.col("ref_name").alias("mate_ref_name"), F.col("_known").alias("_mate_known")
    )
    checked = (
        reads.select("record_id", "bam_file", "ref_name", "mate_ref_name")
        .where(F.col("ref_name").isNotNull() | F.col("mate_ref_name").isNotNull())
        .join(names, ["bam_file", "ref_name"], "left")
        .join(mates, ["bam_file", "mate_ref_name"], "left")
    )
    ref_unknown = F.col("ref_name").isNotNull() & F.col("_known").isNull()
    mate_unknown = F.col("mate_ref_name").isNotNull() & F.col("_mate_known").isNull()
    return checked.select(
        "record_id", "bam_file", ref_unknown.alias("ref_unknown"), mate_unknown.alias("mate_unknown")
    ).where(F.col("ref_unknown") | F.col("mate_unknown"))


def approx_distinct_names(reads: DataFrame, size: int = 14) -> DataFrame:
    """Per run prefix: exact record count and estimated distinct read names.

    The sketch is small for short runs and has 2 ** ``size`` buckets at most.  It
    skips empty strings, so names get a letter in front.
    """
    keyed = with_read_prefix(reads)
    return keyed.groupBy("prefix").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("n"), "read_name"), size)).cast("double").alias("n_names_est"),
    )
