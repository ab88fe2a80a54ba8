"""Token queries over a folder of tables (``code_files``).

Each function takes ``(spark, tables_dir)`` and returns a DataFrame.  The SQL
constants beside them state the same results in DuckDB's dialect over views
named after the tables; the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators import sketches, snapshots
from tallyloom.operators import tokens as tok
from tallyloom.sources.tables import read_table


def _contents(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    files = read_table(spark, tables_dir, "code_files").select(*cols, "content")
    return files.where(F.col("content").isNotNull())


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every token over all file contents: ``token, n``."""
    return tok.token_counts(_contents(spark, tables_dir), "content")


def token_counts_by_lang(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token occurrences per language (NULL language is its own group)."""
    return tok.token_counts(_contents(spark, tables_dir, "lang"), "content", by=["lang"])


def token_counts_by_repo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token occurrences per repository."""
    return tok.token_counts(_contents(spark, tables_dir, "repo"), "content", by=["repo"])


def top_tokens_per_lang(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most frequent tokens of each language."""
    return tok.top_tokens(token_counts_by_lang(spark, tables_dir), ["lang"], 20)


def token_file_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per token, the number of file versions containing it and its occurrences."""
    return tok.token_file_frequency(_contents(spark, tables_dir, "file_id"), "content", "file_id")


def token_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inverted index from token to the sorted ids of file versions containing it."""
    return tok.token_postings(_contents(spark, tables_dir, "file_id"), "content", "file_id")


def token_posting_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The inverted index with every token's list in blocks of bounded size."""
    return tok.token_posting_blocks(_contents(spark, tables_dir, "file_id"), "content", "file_id")


def file_token_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, tokens and distinct tokens of every file version with content."""
    files = _contents(spark, tables_dir, "file_id")
    return tok.document_token_stats(files, "content", "file_id")


def token_count_latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token occurrences over the current snapshot only (latest live version per path)."""
    files = read_table(spark, tables_dir, "code_files")
    current = snapshots.latest_snapshot_content(files).select("content")
    return tok.token_counts(current, "content")


def code_files_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest non-deleted version of every repository path."""
    return snapshots.code_files_latest(read_table(spark, tables_dir, "code_files"))


def approx_distinct_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct tokens (HyperLogLog++, about 0.4% standard error)."""
    occurrences = tok.tokenize(_contents(spark, tables_dir), "content")
    return sketches.approx_distinct(occurrences, "token", "n_distinct_est")


def approx_top_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated hundred most frequent tokens, from mergeable frequent-item summaries."""
    occurrences = tok.tokenize(_contents(spark, tables_dir), "content")
    return sketches.heavy_hitters(occurrences, "token", k=100, error=0.0005)


_TOKENS_CTE = r"""
WITH occ AS (
  SELECT file_id, repo, lang,
         unnest(regexp_extract_all(content, '[^\P{L}\x{10000}-\x{10FFFF}]+')) AS token
  FROM code_files WHERE content IS NOT NULL
)
"""

TOKEN_COUNTS_SQL = _TOKENS_CTE + "SELECT token, count(*)::BIGINT AS n FROM occ GROUP BY token"

TOKEN_COUNTS_BY_LANG_SQL = (
    _TOKENS_CTE + "SELECT lang, token, count(*)::BIGINT AS n FROM occ GROUP BY lang, token"
)

TOKEN_COUNTS_BY_REPO_SQL = (
    _TOKENS_CTE + "SELECT repo, token, count(*)::BIGINT AS n FROM occ GROUP BY repo, token"
)

TOP_TOKENS_PER_LANG_SQL = _TOKENS_CTE + """
, c AS (SELECT lang, token, count(*)::BIGINT AS n FROM occ GROUP BY lang, token)
SELECT lang, rank::INTEGER AS rank, token, n FROM (
  SELECT lang, token, n,
         row_number() OVER (PARTITION BY lang ORDER BY n DESC, encode(token) ASC) AS rank
  FROM c) WHERE rank <= 20
"""

TOKEN_FILE_FREQUENCY_SQL = _TOKENS_CTE + """
SELECT token, count(DISTINCT file_id)::BIGINT AS n_files, count(*)::BIGINT AS n
FROM occ GROUP BY token
"""

TOKEN_POSTINGS_SQL = _TOKENS_CTE + """
SELECT token, list_sort(list(DISTINCT file_id)) AS file_ids FROM occ GROUP BY token
"""

TOKEN_POSTING_BLOCKS_SQL = _TOKENS_CTE + """
SELECT token, floor(file_id / 65536)::BIGINT AS block, list_sort(list(DISTINCT file_id)) AS file_ids
FROM occ GROUP BY ALL
"""

FILE_TOKEN_STATS_SQL = r"""
SELECT file_id,
       len(regexp_extract_all(content, '[^\r\n]*(?:\r\n|[\r\n])|[^\r\n]+'))::BIGINT AS n_lines,
       len(regexp_extract_all(content, '[^\P{L}\x{10000}-\x{10FFFF}]+'))::BIGINT AS n_tokens,
       len(list_distinct(regexp_extract_all(content, '[^\P{L}\x{10000}-\x{10FFFF}]+')))::BIGINT
         AS n_distinct_tokens
FROM code_files WHERE content IS NOT NULL
"""

CODE_FILES_LATEST_SQL = """
SELECT repo, path, file_id, lang, committed_at, size_bytes FROM (
  SELECT *, row_number() OVER (PARTITION BY repo, path
                               ORDER BY committed_at DESC, file_id DESC) AS rn
  FROM code_files) WHERE rn = 1 AND content IS NOT NULL
"""

TOKEN_COUNT_LATEST_SNAPSHOT_SQL = r"""
WITH cur AS (
  SELECT content FROM (
    SELECT *, row_number() OVER (PARTITION BY repo, path
                                 ORDER BY committed_at DESC, file_id DESC) AS rn
    FROM code_files) WHERE rn = 1 AND content IS NOT NULL
)
SELECT token, count(*)::BIGINT AS n FROM (
  SELECT unnest(regexp_extract_all(content, '[^\P{L}\x{10000}-\x{10FFFF}]+')) AS token FROM cur)
GROUP BY token
"""
