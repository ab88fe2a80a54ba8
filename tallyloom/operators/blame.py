"""Line blame: the file version that introduced each line of the current snapshot.

Every version is aligned with the one before it, each pair on its own.  That
leaves one pointer per line, to the same line one version back.  Pointers are
then followed in steps of doubling length, so a file with a thousand versions
takes ten joins, and no task has to hold a file's whole history.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyloom.functions.lines import line_texts
from tallyloom.operators.snapshots import CODE_KEYS, CODE_ORDER, code_files_latest

#: Rows of the table of common lengths that are worked out again at a time.
ROWS = 512


def _common_lengths(old: np.ndarray, new: np.ndarray, below: np.ndarray) -> Iterator[np.ndarray]:
    """For each line of ``old``, from the last one up: the longest common subsequence of what remains, by the place in ``new``."""
    for line in old[::-1]:
        found = np.append(np.where(new == line, below[1:] + 1, below[:-1]), np.int32(0))
        below = np.maximum.accumulate(found[::-1])[::-1]
        yield below


def kept_lines(old: np.ndarray, new: np.ndarray) -> np.ndarray:
    """For each line of ``new`` the place of the same line in ``old``, or -1.

    The lines kept are a longest common subsequence.  Of several, it is the one
    found from the top by skipping a line of ``old`` wherever that loses nothing.
    """
    found = np.full(len(new), -1, np.int32)
    shorter = min(len(old), len(new))
    unlike = np.flatnonzero(old[:shorter] != new[:shorter])
    start = int(unlike[0]) if len(unlike) else shorter
    found[:start] = np.arange(start)
    # Old lines that the new version lacks are skipped in any case.
    places = start + np.flatnonzero(np.isin(old[start:], new[start:]))
    old, new = old[places], new[start:]

    # Only the first row of every ROWS is held, and the rows between are worked out when they are needed.
    held, below = {len(old): np.zeros(len(new) + 1, np.int32)}, np.zeros(len(new) + 1, np.int32)
    for row, below in zip(range(len(old) - 1, -1, -1), _common_lengths(old, new, below), strict=True):
        if row % ROWS == 0:
            held[row] = below
    at = 0
    for first in range(0, len(old), ROWS):
        stop = min(first + ROWS, len(old))
        spare, after = [], held[stop]  # at which places in the new version each old line can go
        for here in _common_lengths(old[first:stop], new, after):
            spare.append(here[:-1] == after[:-1])
            after = here
        for row in range(first, stop):
            # New lines are skipped up to one that is kept, or until the old line can go.
            stops = (new[at:] == old[row]) | spare[stop - 1 - row][at:]
            at += int(stops.argmax()) if stops.any() else len(stops)
            if at == len(new):
                return found
            if new[at] == old[row]:
                found[start + at] = places[row]
                at += 1
    return found


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def _kept(old: pa.Array, new: pa.Array) -> pa.Array:
    rows = []
    for one, two in zip(old, new, strict=True):
        numbers: dict[str, int] = {}
        sides = [np.array([numbers.setdefault(line, len(numbers)) for line in side.as_py() or []], np.int64) for side in (one, two)]
        rows.append(kept_lines(*sides))
    return pa.array(rows, pa.list_(pa.int32()))


def _first_pointers(code_files: DataFrame) -> DataFrame:
    """Each version with a pointer per line: to the version before it, or to itself where the line is new."""
    history = Window.partitionBy(*CODE_KEYS).orderBy(*CODE_ORDER)
    before = code_files.select("file_id", F.lag("file_id").over(history).alias("old_id"))
    texts = code_files.where("content IS NOT NULL").select("file_id", line_texts("content").alias("lines"))
    pairs = texts.join(before, "file_id")
    old = texts.select(F.col("file_id").alias("old_id"), F.col("lines").alias("old_lines"))

    def own(i: Column) -> Column:
        return F.struct(F.col("file_id").alias("id"), i.cast("int").alias("place"), F.lit(True).alias("found"))

    def pointer(place: Column, i: Column) -> Column:
        return F.when(place < 0, own(i)).otherwise(F.struct(F.col("old_id").alias("id"), place.alias("place"), F.lit(False).alias("found")))

    aligned = pairs.join(old, "old_id").select("file_id", "old_id", _kept("old_lines", "lines").alias("kept"))
    aligned = aligned.select("file_id", "old_id", F.transform("kept", pointer).alias("lines"))
    alone = pairs.join(old.select("old_id"), "old_id", "left_anti")
    return aligned.union(alone.select("file_id", F.lit(None).cast("long"), F.transform("lines", lambda line, i: own(i))))


def line_blame(code_files: DataFrame) -> DataFrame:
    """``file_id, line_no, introduced_by, introduced_at`` for every line of the current snapshot.

    Versions of a file share repository and path.  A version without content is
    a deletion, and all lines of the version after it are new.
    """
    versions = _first_pointers(code_files).checkpoint()
    while versions.where(F.exists("lines", lambda line: ~line["found"])).head(1):
        # All open pointers of a version lead to the same older one, whose pointers lead on.
        older = versions.select(F.col("file_id").alias("old_id"), F.col("old_id").alias("next_id"), F.col("lines").alias("older"))
        onward = F.transform("lines", lambda line: F.when(line["found"], line).otherwise(F.get("older", line["place"])))
        joined = versions.join(older, "old_id", "left")
        versions = joined.select("file_id", F.col("next_id").alias("old_id"), onward.alias("lines")).checkpoint()
    current = versions.join(code_files_latest(code_files).select("file_id"), "file_id", "left_semi")
    lines = current.select("file_id", F.posexplode("lines").alias("place", "line"))
    commits = code_files.select(F.col("file_id").alias("introduced_by"), F.col("committed_at").alias("introduced_at"))
    lines = lines.select("file_id", (F.col("place") + 1).alias("line_no"), F.col("line.id").alias("introduced_by"))
    return lines.join(commits, "introduced_by").select("file_id", "line_no", "introduced_by", "introduced_at")
