"""Typed readers for the stored tables the jobs consume.

Each table is read with an explicit schema, so no job runs to infer one.  A
retyped column fails when it is read; a column that the files lack reads as
NULL.  Catalyst prunes the columns a query does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CODE_FILES = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("repo", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("content", T.StringType()),
    ]
)

SCHED_LOG = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("host", T.StringType()),
        T.StructField("shipped_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

ALIGNMENTS = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("bam_file", T.StringType()),
        T.StructField("read_name", T.StringType()),
        T.StructField("flag", T.IntegerType()),
        T.StructField("ref_name", T.StringType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("mapq", T.IntegerType()),
        T.StructField("cigar", T.StringType()),
        T.StructField("mate_ref_name", T.StringType()),
        T.StructField("mate_pos", T.IntegerType()),
        T.StructField("tlen", T.IntegerType()),
        T.StructField("seq", T.StringType()),
        T.StructField("qual", T.StringType()),
        T.StructField("rg", T.StringType()),
    ]
)

BAM_REFS = T.StructType(
    [
        T.StructField("bam_file", T.StringType()),
        T.StructField("ref_index", T.IntegerType()),
        T.StructField("ref_name", T.StringType()),
        T.StructField("ref_length", T.IntegerType()),
    ]
)

BAM_READ_GROUPS = T.StructType(
    [
        T.StructField("bam_file", T.StringType()),
        T.StructField("rg_id", T.StringType()),
        T.StructField("sample", T.StringType()),
        T.StructField("library", T.StringType()),
        T.StructField("platform", T.StringType()),
    ]
)

LICENSE_POOL = T.StructType(
    [
        T.StructField("package", T.StringType()),
        T.StructField("vendor", T.StringType()),
        T.StructField("contract_seats", T.IntegerType()),
        T.StructField("site", T.StringType()),
        T.StructField("renewed_on", T.DateType()),
    ]
)

#: Targeted sequencing: alignment records without read groups, and the whole contigs.
PANEL_READS = T.StructType([field for field in ALIGNMENTS.fields if field.name != "rg"])
PANEL_REFS = T.StructType([T.StructField("ref_name", T.StringType()), T.StructField("bases", T.StringType())])

LICENSE_HISTORY = T.StructType(
    [
        T.StructField("poll_id", T.LongType()),
        T.StructField("package", T.StringType()),
        T.StructField("polled_at", T.TimestampType()),
        T.StructField("available", T.IntegerType()),
        T.StructField("total", T.IntegerType()),
    ]
)

CODE_SEARCHES = T.StructType([T.StructField("search_id", T.LongType()), T.StructField("text", T.StringType())])

SCHEMAS: dict[str, T.StructType] = {
    "code_files": CODE_FILES,
    "sched_log": SCHED_LOG,
    "alignments": ALIGNMENTS,
    "bam_refs": BAM_REFS,
    "bam_read_groups": BAM_READ_GROUPS,
    "license_pool": LICENSE_POOL,
    "panel_reads": PANEL_READS,
    "panel_refs": PANEL_REFS,
    "license_history": LICENSE_HISTORY,
    "code_searches": CODE_SEARCHES,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
