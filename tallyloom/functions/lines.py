"""Line expressions: split whole file contents into lines with byte offsets.

Lines end at LF, CRLF or a lone CR.  A terminator at the very end starts no
extra line, blank lines are kept and empty content has no lines.  A leading
byte-order mark (U+FEFF) is removed from the first line's text, but its three
UTF-8 bytes still count toward the offsets of later lines.  The byte offset of
a line is the number of UTF-8 bytes of content before it, terminators
included.

Splitting and measuring run in the JVM.  The one step Spark has no built-in
for is a running sum inside an array (the offset of each line is the sum of
the byte lengths of the lines before it); it is done by a vectorised Arrow
function over the whole batch of length arrays, so no shuffle or window is
needed to number the lines of a file.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A terminated line (possessive, so no backtracking) or the unterminated
# remainder at the end of the text.
LINE_PATTERN = r"[^\r\n]*+(?:\r\n|[\r\n])|[^\r\n]++"

BOM = "﻿"

LINE_STRUCT = T.StructType(
    [
        T.StructField("line_no", T.IntegerType(), False),
        T.StructField("line", T.StringType(), False),
        T.StructField("byte_offset", T.LongType(), False),
    ]
)


def _exclusive_prefix_sums(lengths: pa.Array) -> pa.Array:
    """Per list, the running total of the elements before each position."""
    if isinstance(lengths, pa.ChunkedArray):
        lengths = lengths.combine_chunks()
    offsets = lengths.offsets
    values = lengths.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    bounds = offsets.to_numpy(zero_copy_only=False)
    starts = bounds[:-1] - bounds[0]
    sizes = np.diff(bounds)
    inclusive = np.cumsum(values)
    exclusive = inclusive - values
    if len(values):
        first = exclusive[np.minimum(starts, len(values) - 1)]
        result = exclusive - np.repeat(first, sizes)
    else:
        result = exclusive
    rebased = pa.array(bounds - bounds[0], pa.int32())
    return pa.ListArray.from_arrays(
        rebased, pa.array(result, pa.int64()), mask=lengths.is_null()
    )


@F.arrow_udf(T.ArrayType(T.LongType()))
def line_starts(lengths: pa.Array) -> pa.Array:
    """Offset of each piece in its whole, from the lengths of the pieces."""
    return _exclusive_prefix_sums(lengths)


def line_pieces(content: Column | str) -> Column:
    """Raw lines of ``content``, each still carrying its terminator."""
    col = F.col(content) if isinstance(content, str) else content
    return F.regexp_extract_all(col, F.lit(LINE_PATTERN), 0)


def line_text(piece: Column, is_first: Column) -> Column:
    """The text of a raw piece: terminator dropped, and a leading BOM on line 1.

    A piece contains no CR or LF except its terminator, so deleting those
    characters removes exactly the terminator.
    """
    text = F.translate(piece, "\r\n", "")
    return F.when(is_first & text.startswith(BOM), F.substring(text, 2, 1 << 30)).otherwise(text)


def lines_of(content: Column | str) -> Column:
    """Array of ``struct(line_no, line, byte_offset)`` for every line of ``content``."""
    pieces = line_pieces(content)
    starts = line_starts(F.transform(pieces, lambda p: F.octet_length(p)))
    return F.transform(
        F.arrays_zip(pieces.alias("piece"), starts.alias("start")),
        lambda z, i: F.struct(
            (i + 1).cast("int").alias("line_no"),
            line_text(z["piece"], i == 0).alias("line"),
            z["start"].alias("byte_offset"),
        ),
    )


def line_texts(content: Column | str) -> Column:
    """The text of every line of ``content``, in order, computed in the JVM."""
    return F.transform(line_pieces(content), lambda piece, i: line_text(piece, i == 0))


def line_count(content: Column | str) -> Column:
    """Number of lines of ``content`` (0 for empty text), computed in the JVM."""
    return F.size(line_pieces(content))
