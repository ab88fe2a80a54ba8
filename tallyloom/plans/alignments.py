"""Alignment queries over a folder of tables (``alignments``, ``bam_refs``,
``bam_read_groups``).

Each function takes ``(spark, tables_dir)`` and returns a DataFrame; the SQL
constants state the same results for DuckDB over views named after the
tables, and the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators import alignments as al
from tallyloom.operators import coverage, kmers, pileup
from tallyloom.sources.tables import read_table


def _reads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "alignments")


def _validated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return al.validated_reads(
        _reads(spark, tables_dir),
        read_table(spark, tables_dir, "bam_refs"),
        read_table(spark, tables_dir, "bam_read_groups"),
    )


def read_classification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's run prefix and its pairing, mate-number and duplicate labels."""
    reads = al.classify_reads(al.with_read_prefix(_reads(spark, tables_dir)))
    return reads.select("record_id", "prefix", "properlypaired", "read1", "read2", "duplicates")


def alignment_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per record: the consistency rules it breaks and whether it is invalid."""
    return _validated(spark, tables_dir).select("record_id", "errors", "invalid")


def flag_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six counters per run prefix: ``prefix, metric, n`` (zero counters omitted)."""
    return al.flag_summary(_validated(spark, tables_dir))


def flag_summary_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six counters per BAM file and run prefix."""
    return al.flag_summary(_validated(spark, tables_dir), by=["bam_file"])


def flag_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ordered ``prefix-metric`` counter report: ``label, n``."""
    return al.flag_report(flag_summary(spark, tables_dir))


def invalid_reads_by_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records breaking each rule, per BAM file."""
    return al.invalid_by_rule(_validated(spark, tables_dir))


def duplicate_rate_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of duplicate-marked records per run prefix."""
    return al.duplicate_rate(_reads(spark, tables_dir))


def base_pileup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bases, deletions, consensus and mismatches at every position of the panel's contigs."""
    return pileup.base_pileup(read_table(spark, tables_dir, "panel_reads"), read_table(spark, tables_dir, "panel_refs"))


def read_kmer_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of 21 bases that recur in the reads of a BAM file, panel files included."""
    needed = ["bam_file", "flag", "seq"]
    reads = _reads(spark, tables_dir).select(needed).union(read_table(spark, tables_dir, "panel_reads").select(needed))
    return kmers.recurring_words(reads)


def orphan_mates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Primary paired records whose other mate is missing from their file."""
    return al.orphan_mates(_reads(spark, tables_dir))


def flag_bit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records carrying each of the twelve flag bits, per BAM file."""
    return al.flag_bit_counts(_reads(spark, tables_dir))


def read_group_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per biological sample through each file's read groups."""
    groups = read_table(spark, tables_dir, "bam_read_groups")
    return al.read_group_summary(_reads(spark, tables_dir), groups)


def unknown_reference_reads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records naming a contig missing from their own file header."""
    refs = read_table(spark, tables_dir, "bam_refs")
    return al.unknown_reference_reads(_reads(spark, tables_dir), refs)


def approx_distinct_reads_per_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct read names (templates) per run prefix."""
    return al.approx_distinct_names(_reads(spark, tables_dir))


def contig_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each contig the reads of a file cover, and how deeply."""
    return coverage.contig_coverage(_reads(spark, tables_dir), read_table(spark, tables_dir, "bam_refs"))


def base_quality_by_cycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base quality along the sequencing cycles of each file."""
    return coverage.base_quality_by_cycle(_reads(spark, tables_dir))


def duplicate_marking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which records are duplicates, found from their positions."""
    return coverage.mark_duplicates(_reads(spark, tables_dir))


_PREFIX = r"""CASE WHEN read_name IS NULL OR regexp_matches(read_name, '^\.+$') THEN 'unnamed'
     ELSE split_part(read_name, '.', 1) END"""

READ_CLASSIFICATION_SQL = f"""
SELECT record_id, {_PREFIX} AS prefix,
       (flag & 3) = 3 AS properlypaired, (flag & 129) = 1 AS read1,
       (flag & 129) = 129 AS read2, (flag & 1024) <> 0 AS duplicates
FROM alignments
"""

_VALIDATED_CTE = r"""
WITH refs AS (
  SELECT bam_file, ref_name, max(ref_length) AS ref_length FROM bam_refs GROUP BY ALL
),
rgs AS (SELECT DISTINCT bam_file, rg_id FROM bam_read_groups),
h AS (
  SELECT a.*, r.ref_length, m.ref_length AS mate_ref_length,
         CASE WHEN a.rg IS NULL THEN NULL ELSE g.rg_id IS NOT NULL END AS rg_known
  FROM alignments a
  LEFT JOIN refs r ON r.bam_file = a.bam_file AND r.ref_name = a.ref_name
  LEFT JOIN refs m ON m.bam_file = a.bam_file AND m.ref_name = a.mate_ref_name
  LEFT JOIN rgs g ON g.bam_file = a.bam_file AND g.rg_id = a.rg
),
rules AS (
  SELECT *,
    (flag & 1 = 0 AND ((flag & 234) <> 0 OR mate_ref_name IS NOT NULL)) AS r1,
    (flag & 1 <> 0 AND flag & 64 = 0 AND flag & 128 = 0) AS r2,
    (flag & 1 <> 0 AND flag & 8 = 0 AND mate_ref_name IS NULL) AS r3,
    (flag & 4 <> 0 AND (flag & 256 <> 0 OR flag & 2048 <> 0)) AS r4,
    ((flag & 4 <> 0 AND mapq <> 0) OR mapq < 0 OR mapq > 255) AS r5,
    (flag & 4 = 0 AND (ref_name IS NULL OR cigar IS NULL)) AS r6,
    ((ref_name IS NULL AND pos <> 0)
     OR (ref_name IS NOT NULL AND (pos < 1 OR pos > ref_length))) AS r7,
    (flag & 1 <> 0 AND ((mate_ref_name IS NULL AND mate_pos <> 0) OR (mate_ref_name IS NOT NULL
                        AND (mate_pos < 1 OR mate_pos > mate_ref_length)))) AS r8,
    (abs(tlen::BIGINT) > 536870912) AS r9,
    (qual IS NOT NULL AND length(qual) <> coalesce(length(seq), 0)) AS r10,
    (seq IS NULL AND flag & 256 = 0) AS r11,
    (NOT rg_known) AS r12
  FROM h
),
v AS (
  SELECT *, list_filter([
      CASE WHEN r1 THEN 'unpaired_has_mate_data' END, CASE WHEN r2 THEN 'pair_order_missing' END,
      CASE WHEN r3 THEN 'mate_reference_missing' END, CASE WHEN r4 THEN 'unmapped_not_primary' END,
      CASE WHEN r5 THEN 'mapq' END, CASE WHEN r6 THEN 'mapped_incomplete' END,
      CASE WHEN r7 THEN 'position' END, CASE WHEN r8 THEN 'mate_position' END,
      CASE WHEN r9 THEN 'template_length' END, CASE WHEN r10 THEN 'quality_length' END,
      CASE WHEN r11 THEN 'empty_read' END, CASE WHEN r12 THEN 'unknown_read_group' END],
    lambda x: x IS NOT NULL) AS errors
  FROM rules
)
"""

ALIGNMENT_VALIDATION_SQL = _VALIDATED_CTE + """
SELECT record_id, errors, len(errors) > 0 AS invalid FROM v
"""

_COUNTERS = f"""
, c AS (
  SELECT {{by}} {_PREFIX} AS prefix,
    count(*) FILTER (WHERE (flag & 3) = 3)::BIGINT AS properlypaired,
    count(*) FILTER (WHERE (flag & 129) = 1)::BIGINT AS read1,
    count(*) FILTER (WHERE (flag & 129) = 129)::BIGINT AS read2,
    count(*) FILTER (WHERE (flag & 1024) <> 0)::BIGINT AS duplicates,
    count(*) FILTER (WHERE len(errors) > 0)::BIGINT AS invalid,
    count(*)::BIGINT AS total
  FROM v GROUP BY ALL
)
"""

FLAG_SUMMARY_SQL = _VALIDATED_CTE + _COUNTERS.format(by="") + """
SELECT prefix, metric, n FROM (UNPIVOT c ON properlypaired, read1, read2, duplicates, invalid, total
  INTO NAME metric VALUE n) WHERE n > 0
"""

FLAG_SUMMARY_BY_FILE_SQL = _VALIDATED_CTE + _COUNTERS.format(by="bam_file,") + """
SELECT bam_file, prefix, metric, n FROM (UNPIVOT c
  ON properlypaired, read1, read2, duplicates, invalid, total INTO NAME metric VALUE n) WHERE n > 0
"""

FLAG_REPORT_SQL = _VALIDATED_CTE + _COUNTERS.format(by="") + """
SELECT prefix || '-' || metric AS label, n FROM (UNPIVOT c
  ON properlypaired, read1, read2, duplicates, invalid, total INTO NAME metric VALUE n) WHERE n > 0
"""

INVALID_READS_BY_RULE_SQL = _VALIDATED_CTE + """
SELECT bam_file, rule, count(*)::BIGINT AS n FROM (SELECT bam_file, unnest(errors) AS rule FROM v)
GROUP BY ALL
"""

DUPLICATE_RATE_BY_RUN_SQL = f"""
SELECT {_PREFIX} AS prefix, count(*)::BIGINT AS n_total,
       count(*) FILTER (WHERE flag & 1024 <> 0)::BIGINT AS n_duplicates,
       count(*) FILTER (WHERE flag & 1024 <> 0) / count(*) AS duplicate_rate
FROM alignments GROUP BY ALL
"""

ORPHAN_MATES_SQL = """
WITH c AS (
  SELECT record_id, bam_file, read_name,
         CASE WHEN flag & 64 <> 0 AND flag & 128 = 0 THEN 1
              WHEN flag & 128 <> 0 AND flag & 64 = 0 THEN 2 END AS mate
  FROM alignments WHERE flag & 2304 = 0 AND flag & 1 <> 0
)
SELECT record_id, bam_file, read_name, mate::INTEGER AS mate FROM c
WHERE mate IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM c o WHERE o.bam_file = c.bam_file AND o.read_name = c.read_name
                      AND o.mate = 3 - c.mate)
"""

FLAG_BIT_COUNTS_SQL = """
SELECT f.bam_file, b.bit::INTEGER AS bit,
       count(*) FILTER (WHERE f.flag & b.bit <> 0)::BIGINT AS n
FROM alignments f, (SELECT unnest([1,2,4,8,16,32,64,128,256,512,1024,2048]) AS bit) b
GROUP BY ALL
"""

READ_GROUP_SUMMARY_SQL = """
WITH g AS (SELECT bam_file, rg_id, max(sample) AS sample FROM bam_read_groups GROUP BY ALL)
SELECT g.sample, count(*)::BIGINT AS n_records,
       count(*) FILTER (WHERE a.flag & 1024 <> 0)::BIGINT AS n_duplicates,
       count(*) FILTER (WHERE a.flag & 3 = 3)::BIGINT AS n_properlypaired,
       count(DISTINCT a.bam_file)::BIGINT AS n_files
FROM alignments a LEFT JOIN g ON g.bam_file = a.bam_file AND g.rg_id = a.rg
GROUP BY g.sample
"""

UNKNOWN_REFERENCE_READS_SQL = """
WITH k AS (SELECT DISTINCT bam_file, ref_name FROM bam_refs),
t AS (
  SELECT record_id, a.bam_file,
         a.ref_name IS NOT NULL AND r.ref_name IS NULL AS ref_unknown,
         a.mate_ref_name IS NOT NULL AND m.ref_name IS NULL AS mate_unknown
  FROM alignments a
  LEFT JOIN k r ON r.bam_file = a.bam_file AND r.ref_name = a.ref_name
  LEFT JOIN k m ON m.bam_file = a.bam_file AND m.ref_name = a.mate_ref_name
)
SELECT * FROM t WHERE ref_unknown OR mate_unknown
"""
