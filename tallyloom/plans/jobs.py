"""The four batch jobs, from input location to written report.

Each ``run_*`` function reads its input, builds the plan from operators and
writes sorted delimited text with ``tallyloom.sinks``.  The output folder
must not exist; it is published only when the whole job succeeds.  The
matching ``(spark, tables_dir)`` functions return the report rows as a
DataFrame, in output order, without writing.

Inputs are either stored tables (Parquet with the project's schemas) or raw
text, chosen with ``input_format``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators import alignments as al
from tallyloom.operators import licenses as lic
from tallyloom.operators import lines as ln
from tallyloom.operators import tokens as tok
from tallyloom.operators.pileup import variants
from tallyloom.session import spread
from tallyloom.sinks.delimited import write_delimited, write_delimited_by
from tallyloom.sinks.stored import require_new, staged
from tallyloom.sources import tables
from tallyloom.sources.bam import read_bam
from tallyloom.sources.text import read_lines, read_lines_with_offsets


def _texts(spark: SparkSession, input_path: str, input_format: str, column: str, partitions: int | None = None) -> DataFrame:
    """A one-column DataFrame ``text`` from a table column or from raw text lines."""
    if input_format == "text":
        return read_lines(spark, input_path).select(F.col("line").alias("text"))
    df = spark.read.parquet(input_path).select(F.col(column).alias("text"))
    return spread(df.where(F.col("text").isNotNull()), partitions)


# -- token count ------------------------------------------------------------


def token_report(texts: DataFrame) -> DataFrame:
    """``token, n`` over the ``text`` column, ordered by token bytes."""
    return tok.token_counts(texts, "text").orderBy("token")


def run_token_count_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    input_format: str = "parquet",
    column: str = "content",
    partitions: int | None = None,
) -> None:
    """Count every token of the input and write ``token<TAB>n`` lines sorted by token."""
    counts = tok.token_counts(_texts(spark, input_path, input_format, column, partitions), "text")
    write_delimited(counts, output_path, ["token", "n"], sep="\t", order_by=["token"])


def token_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The token report over all ``code_files`` contents, in output order."""
    path = tables.table_path(tables_dir, "code_files")
    return token_report(_texts(spark, path, "parquet", "content"))


# -- license usage ----------------------------------------------------------


def _log_lines(spark: SparkSession, input_path: str, input_format: str) -> DataFrame:
    if input_format == "text":
        return read_lines(spark, input_path)
    return spark.read.schema(tables.SCHED_LOG).parquet(input_path)


def license_report(log: DataFrame) -> DataFrame:
    """Report columns ``day, package, avg_available, avg_total`` plus ``order_key``."""
    return lic.usage_report(lic.license_samples(log, "line"))


def run_license_usage_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    quarantine_path: str | None = None,
    input_format: str = "parquet",
    on_malformed: str = "drop",
) -> None:
    """Write ``day,package,avg_available,avg_total`` lines ordered by ``package-day``.

    License lines with malformed seat counts are excluded and written to
    ``quarantine_path`` (by default beside the output) as Parquet.  Both appear
    only when both are complete; a job that fails leaves neither behind.
    ``on_malformed="fail"`` stops the job on the first one instead.
    """
    quarantine_path = quarantine_path or f"{output_path.rstrip('/')}_quarantine"
    require_new(spark, output_path, quarantine_path)
    log = _log_lines(spark, input_path, input_format)
    samples = lic.license_samples(log, "line", on_malformed=on_malformed)
    report = lic.usage_report(samples)
    keep = [c for c in ("line_id", "host", "shipped_at") if c in log.columns]
    with staged(spark, quarantine_path) as folder:
        lic.malformed_license_lines(log, "line", keep=keep).write.parquet(folder)
        write_delimited(
            report,
            output_path,
            ["day", "package", "avg_available", "avg_total"],
            sep=",",
            order_by=["order_key"],
        )


def license_usage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily license usage report over ``sched_log``, in output order."""
    log = tables.read_table(spark, tables_dir, "sched_log")
    report = license_report(log)
    return report.orderBy("order_key").select("day", "package", "avg_available", "avg_total")


# -- alignment summary ------------------------------------------------------


def alignment_report(reads: DataFrame, refs: DataFrame, read_groups: DataFrame) -> DataFrame:
    """``label, n`` counter report, ordered by label bytes."""
    summary = al.flag_summary(al.validated_reads(reads, refs, read_groups))
    return al.flag_report(summary)


def run_alignment_summary_job(
    spark: SparkSession,
    alignments_path: str,
    output_path: str,
    refs_path: str | None = None,
    read_groups_path: str | None = None,
    input_format: str = "parquet",
) -> None:
    """Write ``prefix-metric<TAB>n`` lines sorted by label.

    With ``input_format="bam"`` everything comes from the BAM files at
    ``alignments_path``; otherwise the three stored tables are read.
    """
    if input_format == "bam":
        validated = al.validate_reads(al.with_lengths(read_bam(spark, alignments_path)))
    else:
        reads = spark.read.schema(tables.ALIGNMENTS).parquet(alignments_path)
        refs = spark.read.schema(tables.BAM_REFS).parquet(refs_path)
        groups = spark.read.schema(tables.BAM_READ_GROUPS).parquet(read_groups_path)
        validated = al.validated_reads(reads, refs, groups)
    summary = al.flag_summary(validated)
    report = summary.select(F.concat_ws("-", "prefix", "metric").alias("label"), "n")
    write_delimited(report, output_path, ["label", "n"], sep="\t", order_by=["label"])


def alignment_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flag counter report over the alignment tables, in output order."""
    return alignment_report(
        tables.read_table(spark, tables_dir, "alignments"),
        tables.read_table(spark, tables_dir, "bam_refs"),
        tables.read_table(spark, tables_dir, "bam_read_groups"),
    )


# -- panel variants ---------------------------------------------------------


def run_panel_variant_job(spark: SparkSession, reads_path: str, refs_path: str, output_path: str) -> None:
    """Write the variants of every BAM file as a Parquet table, from reads without duplicate flags.

    An output folder that exists is an error; it appears only when the job succeeds.
    """
    require_new(spark, output_path)
    reads = spark.read.schema(tables.PANEL_READS).parquet(reads_path)
    refs = spark.read.schema(tables.PANEL_REFS).parquet(refs_path)
    with staged(spark, output_path) as folder:
        variants(reads, refs).write.parquet(folder)


def panel_variant_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The variants of every BAM file of the panel."""
    return variants(tables.read_table(spark, tables_dir, "panel_reads"), tables.read_table(spark, tables_dir, "panel_refs"))


# -- file combine -----------------------------------------------------------


def combined_lines(spark: SparkSession, *input_paths: str) -> DataFrame:
    """Lines with byte offsets of the text files at all paths, in no order; large files are read in byte ranges."""
    return ln.merge_lines(*(read_lines_with_offsets(spark, path) for path in input_paths))


def _positioned(spark: SparkSession, input_path: str, keep=(), partitions: int | None = None) -> DataFrame:
    files = spread(
        spark.read.schema(tables.CODE_FILES)
        .parquet(input_path)
        .where(F.col("content").isNotNull()),
        partitions,
    )
    return ln.split_lines(files.select(*keep, "content"), "content", keep=keep)


def run_file_combine_job(
    spark: SparkSession,
    input_path: str | Sequence[str],
    output_path: str,
    single_file: bool = False,
    input_format: str = "parquet",
    partitions: int | None = None,
) -> None:
    """Write every line of every file as ``line<TAB>byte_offset``, sorted by line then offset.

    Text input may come from several paths.  Files from a table are also ordered
    by id, so that equal lines at equal offsets can go to several tasks.
    """
    if input_format == "text":
        last, lines = [], combined_lines(spark, *([input_path] if isinstance(input_path, str) else input_path))
    else:
        last = ["file_id"]
        lines = _positioned(spark, input_path, last, partitions)
    write_delimited(
        lines,
        output_path,
        ["line", "byte_offset"],
        sep="\t",
        order_by=["line", "byte_offset", *last],
        single_file=single_file,
    )


def file_combine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All lines of all ``code_files`` rows with offsets, in output order."""
    path = tables.table_path(tables_dir, "code_files")
    lines = _positioned(spark, path, ["file_id"])
    return lines.orderBy("line", "byte_offset", "file_id").select("line", "byte_offset")


def run_file_combine_by_repo(spark: SparkSession, input_path: str, output_path: str) -> None:
    """One folder per repository of ``line<TAB>byte_offset`` lines, each sorted."""
    lines = _positioned(spark, input_path, keep=["repo", "file_id"])
    write_delimited_by(
        lines, output_path, "repo", ["line", "byte_offset"], order_by=["line", "byte_offset", "file_id"]
    )
