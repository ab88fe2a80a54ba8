"""Line queries over ``code_files``: line tables, merged sorted lines, repeats.

Each code_files row is one file.  Lines, numbers and byte offsets are
computed from the row itself (see ``tallyloom.functions.lines``), so every
query here shuffles only where its result needs grouping or ordering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.lines import line_pieces, line_texts
from tallyloom.functions.tokens import tokens
from tallyloom.operators import lines as ln
from tallyloom.operators import blame, passages, search, snapshots
from tallyloom.operators.tokens import collocations
from tallyloom.sources.tables import read_table


def _files(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    files = read_table(spark, tables_dir, "code_files").select(*cols, "content")
    return files.where(F.col("content").isNotNull())


def source_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of every file version: ``file_id, line_no, line, byte_offset``."""
    return ln.split_lines(_files(spark, tables_dir, "file_id"), "content", keep=["file_id"])


def file_combine_by_repo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines with offsets per repository: ``repo, line, byte_offset``.

    The written form (one folder per repo, each sorted) is produced by
    ``tallyloom.plans.jobs.run_file_combine_by_repo``.
    """
    lines = ln.split_lines(_files(spark, tables_dir, "repo"), "content", keep=["repo"])
    return lines.select("repo", "line", "byte_offset")


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line texts occurring at least twice, with occurrence and file counts."""
    lines = _files(spark, tables_dir, "file_id").select("file_id", F.explode(line_texts("content")).alias("line"))
    return ln.repeated_lines(lines, "file_id")


def token_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token occurrence: ``file_id, line_no, token_no, token``."""
    lines = _files(spark, tables_dir, "file_id").select("file_id", F.posexplode(line_texts("content")).alias("line_no", "line"))
    found = lines.select("file_id", "line_no", F.posexplode(tokens("line")).alias("token_no", "token"))
    return found.withColumns({"line_no": F.col("line_no") + 1, "token_no": F.col("token_no") + 1})


def repo_language_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of lines per language in each repository's current snapshot."""
    return ln.language_mix(snapshots.latest_snapshot_content(read_table(spark, tables_dir, "code_files")))


def code_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that the commits of each repository added and removed per month."""
    return snapshots.code_churn(read_table(spark, tables_dir, "code_files"))


def line_blame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The file version that introduced each line of the current snapshot."""
    return blame.line_blame(read_table(spark, tables_dir, "code_files"))


def copied_code_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 tokens that files share with older files at other paths."""
    return passages.copied_passages(read_table(spark, tables_dir, "code_files"))


def code_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best files of the current snapshot for every search text."""
    files = snapshots.latest_snapshot_content(read_table(spark, tables_dir, "code_files"))
    return search.rank_files(files, read_table(spark, tables_dir, "code_searches"))


def token_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of neighbouring tokens that occur more often than chance explains."""
    lines = _files(spark, tables_dir).select(F.explode(line_pieces("content")).alias("line"))
    return collocations(lines, "line")


_LINES_CTE = r"""
WITH pieces AS (
  SELECT file_id, repo, p.piece, p.i
  FROM code_files,
       LATERAL (SELECT unnest(regexp_extract_all(content, '[^\r\n]*(?:\r\n|[\r\n])|[^\r\n]+'))
                       AS piece,
                       generate_subscripts(
                         regexp_extract_all(content, '[^\r\n]*(?:\r\n|[\r\n])|[^\r\n]+'), 1) AS i) p
  WHERE content IS NOT NULL
),
lines AS (
  SELECT file_id, repo, i::INTEGER AS line_no,
         CASE WHEN i = 1 AND starts_with(replace(replace(piece, chr(13), ''), chr(10), ''), chr(65279))
              THEN substr(replace(replace(piece, chr(13), ''), chr(10), ''), 2)
              ELSE replace(replace(piece, chr(13), ''), chr(10), '') END AS line,
         coalesce(sum(strlen(piece)) OVER (PARTITION BY file_id ORDER BY i
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::BIGINT AS byte_offset
  FROM pieces
)
"""

SOURCE_LINES_SQL = _LINES_CTE + "SELECT file_id, line_no, line, byte_offset FROM lines"

FILE_COMBINE_SQL = _LINES_CTE + "SELECT line, byte_offset FROM lines"

FILE_COMBINE_BY_REPO_SQL = _LINES_CTE + "SELECT repo, line, byte_offset FROM lines"

REPEATED_LINES_SQL = _LINES_CTE + """
SELECT line, count(*)::BIGINT AS n, count(DISTINCT file_id)::BIGINT AS n_files
FROM lines GROUP BY line HAVING count(*) > 1
"""

TOKEN_OCCURRENCES_SQL = _LINES_CTE + r"""
SELECT file_id, line_no, t.j::INTEGER AS token_no, t.token
FROM lines,
     LATERAL (SELECT unnest(regexp_extract_all(line, '[^\P{L}\x{10000}-\x{10FFFF}]+')) AS token,
                     generate_subscripts(
                       regexp_extract_all(line, '[^\P{L}\x{10000}-\x{10FFFF}]+'), 1) AS j) t
"""
