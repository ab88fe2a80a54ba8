"""Near duplicates by SimHash fingerprints and a generalised pigeonhole search.

Bits that go together are put into the same group.  If each group i has a
threshold t_i, and the thresholds sum to distance - groups + 1, then any two
fingerprints within the distance agree in some group up to its threshold.  The
thresholds, -1 (group not used) upwards, are those with the least estimated work.

Fingerprints that agree are compared in full, unless a value is so crowded that
pairs would multiply.  Fingerprints with crowded values are linked through
midpoints instead: two fingerprints within the distance have one half-way, and
everything around a midpoint is linked to a single fingerprint there.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.columns import checkpointed
from tallyloom.llm.components import connected_components

BITS = 64
#: Fingerprints sampled to group bits and to estimate work.
SAMPLE = 20_000
#: A value with more fingerprints than this is crowded.
CROWDED = 32


def fingerprint(text: str, shingle: int, seed: int = 42) -> int:
    """Majority bits of the hashes of all word shingles, as a signed number; 0 without words."""
    words = text.encode().lower().split()  # on bytes, both treat ASCII only
    size = min(shingle, len(words))
    if not size:
        return 0
    hashed = (xxhash.xxh64_intdigest(b" ".join(s), seed) for s in zip(*(words[i:] for i in range(size))))
    hashes = np.fromiter(hashed, np.uint64, len(words) - size + 1)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        block = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(text: Column, shingle: int) -> Column:
    """The fingerprint of every text; null counts as empty."""

    def of_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array((fingerprint(t.as_py() or "", shingle) for t in batch), pa.int64(), size=len(batch))

    return F.arrow_udf(of_batches, "bigint")(text)


def _mask(bits: Sequence[int]) -> int:
    mask = sum(1 << b for b in bits)
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _masks(bits: Sequence[int], flips: int) -> list[int]:
    """Every way to flip up to so many of the bits, as signed numbers."""
    return [_mask(chosen) for n in range(flips + 1) for chosen in combinations(bits, n)]


def group_bits(sample: np.ndarray, groups: int) -> list[list[int]]:
    """Deal bits into groups of equal size, each time adding the bit that goes most with a group's own."""
    bits = (sample[:, None] >> np.arange(BITS)) & 1
    together = np.abs(np.nan_to_num(np.corrcoef(bits.T + 1e-9 * np.arange(BITS)[:, None]))) if len(sample) > 1 else np.eye(BITS)
    free, found = list(range(BITS)), []
    for left in range(groups, 0, -1):
        own = [free.pop(0)]
        while len(own) < (len(free) + len(own)) // left:
            own.append(free.pop(int(np.argmax(together[own][:, free].sum(axis=0)))))
        found.append(sorted(own))
    return found


def _work(sample: np.ndarray, bits: list[int], flips: int, total: int) -> float:
    """Estimated rows to look up and candidates to compare for one group and threshold."""
    if flips < 0:
        return 0.0
    masks = _masks(bits, flips)
    values, counts = np.unique(sample & np.int64(_mask(bits)), return_counts=True)
    pairs = -float(len(sample))
    for mask in masks:
        at = np.minimum(np.searchsorted(values, other := values ^ np.int64(mask)), len(values) - 1)
        pairs += float((counts * counts[at])[values[at] == other].sum())
    chance = total**2 * len(masks) / 2.0 ** len(bits)
    return total * len(masks) + max(pairs * (total / max(1, len(sample))) ** 2, chance) / 2


def allocate(sample: np.ndarray, total: int, distance: int) -> list[tuple[list[int], int]]:
    """Groups of bits with their thresholds; dynamic programming finds the cheapest thresholds for each number of groups."""
    plans = []
    for groups in range(1, distance + 2):
        best: dict[int, tuple[float, list[tuple[list[int], int]]]] = {0: (0.0, [])}
        for bits in group_bits(sample, groups):
            options: dict[int, tuple[float, list[tuple[list[int], int]]]] = {}
            for flips in range(-1, distance - groups + 1 + groups):
                if len(bits) ** max(flips, 0) > 5000:
                    continue
                work = _work(sample, bits, flips, total)
                for spent, (so_far, chosen) in best.items():
                    if (now := spent + flips) not in options or so_far + work < options[now][0]:
                        options[now] = (so_far + work, [*chosen, (bits, flips)])
            best = options
        if distance - groups + 1 in best:
            plans.append(best[distance - groups + 1])
    return [(bits, flips) for bits, flips in min(plans, key=lambda plan: plan[0])[1] if flips >= 0]


def _near_pairs(prints: DataFrame, groups: list[tuple[list[int], int]], distance: int) -> DataFrame:
    """Links (one, two) between the distinct fingerprints ``print``."""

    def looked_up(flips_allowed: bool) -> Column:
        rows = []
        for group, (bits, flips) in enumerate(groups):
            own = F.col("print").bitwiseAND(F.lit(_mask(bits)))
            masks = _masks(bits, flips if flips_allowed else 0)
            rows += [F.struct(F.lit(group).alias("group"), own.bitwiseXOR(F.lit(m)).alias("value")) for m in masks]
        return F.inline(F.array(*rows))

    held = prints.select(F.col("print").alias("two"), looked_up(False))
    sought = prints.select(F.col("print").alias("one"), looked_up(True))
    crowds = held.groupBy("group", "value").count().where(F.col("count") > CROWDED).select("group", "value")
    crowds = checkpointed(crowds)
    quiet = held.join(crowds, ["group", "value"], "left_anti")
    pairs = sought.join(quiet, ["group", "value"]).where((F.col("one") < F.col("two")) & (F.bit_count(F.col("one").bitwiseXOR(F.col("two"))) <= distance))

    crowded = sought.join(crowds, ["group", "value"], "left_semi").select(F.col("one").alias("print")).distinct()
    return pairs.select("one", "two").union(_midpoint_links(crowded, distance))


def _midpoint_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links that connect all fingerprints within the distance, without listing every pair.

    A midpoint has at most distance / 2 bits to one fingerprint, rounded down,
    and to the other, rounded up.  So all that meet at a midpoint are within the
    distance of any that is near it in the first sense; the lowest serves as hub.
    As many can meet there as there are ways to flip the bits.
    """
    inner, masks = len(_masks(range(BITS), distance // 2)), _masks(range(BITS), (distance + 1) // 2)
    around = prints.select("print", F.posexplode(F.array(*map(F.lit, masks))).alias("place", "mask"))
    around = around.select("print", F.col("print").bitwiseXOR(F.col("mask")).alias("middle"), (F.col("place") < inner).alias("near"))
    met = around.groupBy("middle").agg(F.min(F.when(F.col("near"), F.col("print"))).alias("two"), F.collect_list("print").alias("all"))
    return met.where(F.size("all") > 1).select(F.explode("all").alias("one"), "two").where("one != two").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprint and component of every document.

    ``component_id`` is the smallest id among the documents that can be reached
    over fingerprints at most ``distance`` bits apart.  Null and empty texts have
    fingerprint 0, which links like any other.  Repeated rows share a component.
    A component whose documents all lack an id has none.  Other columns are
    ignored, and an empty table gives no rows.
    """
    marked = checkpointed(docs.select(F.col(id_column).alias("doc_id"), fingerprints(F.col(text_column), shingle).alias("print")))
    found = marked.join(_components(marked, distance), "print")
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def _components(marked: DataFrame, distance: int) -> DataFrame:
    """For each ``print`` of ``marked`` its component, named by a fingerprint, and that component's smallest doc_id."""
    prints = checkpointed(marked.groupBy("print").agg(F.min("doc_id").alias("first_id")))
    total = max(1, prints.count())
    taken = prints.select("print").where(F.pmod(F.xxhash64("print"), F.lit(1 << 30)) <= (1 << 30) * min(1.0, SAMPLE / total))
    sample = np.array([row[0] for row in taken.collect()], np.int64)
    pairs = _near_pairs(prints.select("print"), allocate(sample, total, distance), distance)

    found = prints.join(connected_components(pairs), F.col("print") == F.col("node"), "left").withColumn("component", F.coalesce("component", "print"))
    lowest = found.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return found.join(lowest, "component").select("print", "component", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """One row of ``docs`` for each component of near duplicates.

    The row with the smallest doc_id stays, null last; a digest of the whole row
    decides between rows with the same id, and of rows that are equal throughout
    one stays.  Null and empty texts are near duplicates of each other.  Columns
    stay as they are, whatever their names.  An empty table gives no rows.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), "text")
    # Two hashes, as one of 64 bits would confuse some rows of a large corpus.
    whole = F.to_json("row", {"ignoreNullFields": "false"})
    rows = rows.withColumns({"one": F.xxhash64(whole), "two": F.xxhash64(F.lit(1), whole)})
    marked = checkpointed(rows.select("id", "one", "two", fingerprints(F.col("text"), shingle).alias("print")).withColumnRenamed("id", "doc_id"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "one", "two")).alias("first")
    stay = marked.join(_components(marked, distance), "print").groupBy("component").agg(first).select("first.one", "first.two")
    # Equal rows are joined into one before the shuffle, so that a common one doesn't fill a task.
    return rows.select("row", "one", "two").dropDuplicates(["one", "two"]).join(stay, ["one", "two"], "left_semi").select("row.*")
