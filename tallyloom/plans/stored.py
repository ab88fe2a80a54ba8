"""Query results written as Parquet tables for others to read.

Every function takes ``(spark, tables_dir, path)`` and writes a new folder;
where rows can be rejected, these go to ``<path>_rejected``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from tallyloom.plans import alignments, licenses, lines, tokens
from tallyloom.sinks.stored import write_table
from tallyloom.sources.tables import read_table


def write_license_samples(spark: SparkSession, tables_dir: str, path: str) -> None:
    """Typed license samples; malformed license lines are set aside."""
    write_table(licenses.license_samples(spark, tables_dir), path, licenses.license_malformed_lines(spark, tables_dir))


def write_malformed_lines(spark: SparkSession, tables_dir: str, path: str) -> None:
    """License lines with invalid seat counts."""
    write_table(licenses.license_malformed_lines(spark, tables_dir), path)


def write_deduplicated_log(spark: SparkSession, tables_dir: str, path: str) -> None:
    """Scheduler log with every line once."""
    write_table(licenses.sched_log_dedup(spark, tables_dir), path)


def write_source_lines(spark: SparkSession, tables_dir: str, path: str) -> None:
    """Lines of all source files."""
    write_table(lines.source_lines(spark, tables_dir), path)


def write_token_index(spark: SparkSession, tables_dir: str, path: str) -> None:
    """Inverted index in blocks, stored in token order so that a lookup reads few row groups."""
    write_table(tokens.token_posting_blocks(spark, tables_dir).orderBy("token", "block"), path)


def write_alignment_validation(spark: SparkSession, tables_dir: str, path: str) -> None:
    """Broken rules of every alignment record; the whole invalid records are set aside."""
    errors = alignments.alignment_validation(spark, tables_dir)
    invalid = errors.where("invalid").select("record_id", "errors")
    write_table(errors, path, read_table(spark, tables_dir, "alignments").join(invalid, "record_id"))
