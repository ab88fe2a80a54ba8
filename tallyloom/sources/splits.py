"""Byte ranges of large files, so that several tasks can read one file.

Spark lists the files, so paths, globs and the default file system mean what
they mean to its own readers.  Tasks open their ranges through ``pyarrow.fs``.
"""

from __future__ import annotations

import io
import re

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPLIT_BYTES = 128 << 20
#: Tasks for each core before small ranges share one.
TASKS_PER_CORE = 4


def byte_ranges(spark: SparkSession, path: str, split_bytes: int | None = SPLIT_BYTES, names: str = "*") -> DataFrame:
    """Ranges ``file, start, stop`` of all files below ``path``, dealt out to tasks.

    A file is cut every ``split_bytes``; None keeps it whole.  Small ranges share
    a task once there are several for each core, so that starting tasks doesn't
    outweigh reading.  Only the files' names and lengths are read here.
    """
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", names)
    files = listing.load(path).select(F.col("path").alias("file"), "length")
    step = F.lit(split_bytes) if split_bytes else F.col("length") + 1
    starts = F.sequence(F.lit(0).cast("long"), F.greatest(F.col("length") - 1, F.lit(0)), step.cast("long"))
    ranges = files.select("file", F.explode(starts).alias("start"), step.cast("long").alias("step"))
    ranges = ranges.select("file", "start", (F.col("start") + F.col("step")).alias("stop"))
    count, size = files.agg(F.sum(F.ceil(F.greatest("length", F.lit(1)) / step)), F.sum("length")).first()
    tasks = max(TASKS_PER_CORE * spark.sparkContext.defaultParallelism, (size or 0) // SPLIT_BYTES)
    # Dealt out from one partition, in turn, the ranges of a file go to different tasks.
    return ranges.coalesce(1).repartition(max(1, min(count or 0, tasks)))


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path as Spark writes it, and the path there."""
    if re.match(r"file:|/", path):
        return fs.LocalFileSystem(), re.sub(r"^file:/+", "/", path)
    return fs.FileSystem.from_uri(path)


def open_file(path: str, buffer: int = 1 << 20) -> io.BufferedReader:
    system, inner = file_system(path)
    return io.BufferedReader(system.open_input_file(inner), buffer)
