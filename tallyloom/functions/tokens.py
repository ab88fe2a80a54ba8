"""Token expressions.

A token is a maximal run of letters (Unicode general category L) whose code
point is at most U+FFFF.  Everything else separates tokens: digits,
underscores, white space, punctuation, combining marks, the byte-order mark
and letters outside the Basic Multilingual Plane.  Case and Unicode form are
kept as written.  The pattern runs inside the JVM's regex engine, so the whole
tokenizer stays in generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex: letters, intersected with the Basic Multilingual Plane.
TOKEN_PATTERN = r"[\p{L}&&[\x{0}-\x{FFFF}]]+"

# The same token class in RE2 syntax (DuckDB), used by the SQL checks:
# a negated class of non-letters and supplementary code points.
TOKEN_PATTERN_RE2 = r"[^\P{L}\x{10000}-\x{10FFFF}]+"


def tokens(text: Column | str) -> Column:
    """Array of the tokens of ``text`` in order; empty for text without letters.

    NULL text gives NULL, which ``explode`` turns into no rows.
    """
    col = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(col, F.lit(TOKEN_PATTERN), 0)
