"""Approximate aggregates with bounded memory.

* ``approx_distinct`` - Spark's HyperLogLog++ (``approx_count_distinct``),
  merged across tasks by partial aggregation.
* ``approx_quantiles`` - Spark's Greenwald-Khanna sketch
  (``percentile_approx``), also partially aggregated.
* ``heavy_hitters`` - a Misra-Gries frequent-items summary per task.  Each
  task keeps at most ``capacity`` counters whatever its input size; the
  summaries are merged by summing counters per item.  Every estimate is an
  undercount by at most ``N / (capacity + 1)`` where ``N`` is the number of
  occurrences (Agarwal et al., "Mergeable Summaries", PODS 2012).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, col: str, alias: str, rsd: float = 0.005) -> DataFrame:
    """One row with the estimated number of distinct non-NULL ``col`` values."""
    return df.agg(F.approx_count_distinct(col, rsd).cast("double").alias(alias))


def approx_quantiles(
    df: DataFrame, by: list[str], col: str, quantiles: dict[str, float], accuracy: int = 10000
) -> DataFrame:
    """Per group: exact ``n_samples`` and approximate quantiles of ``col``.

    Rank error is at most ``1 / accuracy`` of the group size.
    """
    probs = list(quantiles.values())
    est = F.percentile_approx(col, probs, accuracy)
    return (
        df.groupBy(*by)
        .agg(F.count(F.lit(1)).alias("n_samples"), est.alias("_q"))
        .select(
            *by,
            "n_samples",
            *[F.col("_q")[i].alias(name) for i, name in enumerate(quantiles)],
        )
    )


def _misra_gries(batches: Iterator[pa.RecordBatch], col: str, capacity: int) -> Iterator[pa.RecordBatch]:
    counters = pd.Series(dtype="int64")
    for batch in batches:
        values = batch.column(col)
        if values.null_count:
            values = pc.drop_null(values)
        if len(values) == 0:
            continue
        vc = pc.value_counts(values)
        fresh = pd.Series(
            vc.field("counts").to_numpy(zero_copy_only=False).astype("int64"),
            index=vc.field("values").to_pylist(),
        )
        counters = counters.add(fresh, fill_value=0).astype("int64")
        if len(counters) > capacity:
            # The largest counters stay even at zero, so flat data keeps its items.
            largest = counters.nlargest(capacity + 1)
            counters = largest.iloc[:-1] - largest.iloc[-1]
    if len(counters):
        yield pa.RecordBatch.from_arrays(
            [pa.array(counters.index.tolist(), pa.string()), pa.array(counters.to_numpy(), pa.int64())],
            names=[col, "count"],
        )


def heavy_hitters(df: DataFrame, col: str, k: int, error: float) -> DataFrame:
    """The ``k`` items with the largest estimated counts: ``col, n_est``.

    ``error`` bounds the undercount as a share of all occurrences.  Only
    items that occur are ever returned.
    """
    capacity = max(k, math.ceil(1.0 / error) - 1)
    summaries = df.select(col).mapInArrow(
        lambda it: _misra_gries(it, col, capacity), f"{col} string, count long"
    )
    merged = summaries.groupBy(col).agg(F.sum("count").cast("double").alias("n_est"))
    return merged.orderBy(F.col("n_est").desc(), F.col(col).asc()).limit(k)
