"""SAM flag and read-name expressions.

Flag bits (SAM specification): 0x1 paired, 0x2 proper pair, 0x4 unmapped,
0x8 mate unmapped, 0x10 reverse, 0x20 mate reverse, 0x40 first in pair,
0x80 second in pair, 0x100 secondary, 0x200 failed QC, 0x400 duplicate,
0x800 supplementary.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PAIRED = 0x1
PROPER_PAIR = 0x2
UNMAPPED = 0x4
MATE_UNMAPPED = 0x8
FIRST = 0x40
SECOND = 0x80
SECONDARY = 0x100
DUPLICATE = 0x400
SUPPLEMENTARY = 0x800

# The twelve defined flag bits, lowest first.
FLAG_BITS = [1 << i for i in range(12)]

# The six counters of the flag summary, in report order.
METRICS = ["properlypaired", "read1", "read2", "duplicates", "invalid", "total"]

UNNAMED = "unnamed"


def flag_col(name: str = "flag") -> Column:
    return F.col(name)


def any_bit(flag: Column, mask: int) -> Column:
    return flag.bitwiseAND(F.lit(mask)) != 0


def bits_equal(flag: Column, mask: int, value: int) -> Column:
    return flag.bitwiseAND(F.lit(mask)) == value


def read_prefix(name: Column) -> Column:
    """Run prefix of a read name: the text before the first ``.``.

    A name made only of dots (or a NULL name) is ``unnamed``; an empty name
    or one starting with a dot has the empty prefix; a name without a dot is
    its own prefix.  Case, colons and other characters are kept.
    """
    only_dots = name.rlike(r"\A\.+\z")
    return F.when(name.isNull() | only_dots, F.lit(UNNAMED)).otherwise(
        F.substring_index(name, ".", 1)
    )


def properly_paired(flag: Column) -> Column:
    """Paired and mapped in a proper pair: ``flag & 0x3 = 0x3``."""
    return bits_equal(flag, PAIRED | PROPER_PAIR, PAIRED | PROPER_PAIR)


def first_of_pair(flag: Column) -> Column:
    """Paired and not second (bit 0x40 is not consulted): ``flag & 0x81 = 0x1``."""
    return bits_equal(flag, PAIRED | SECOND, PAIRED)


def second_of_pair(flag: Column) -> Column:
    """Paired and second: ``flag & 0x81 = 0x81``."""
    return bits_equal(flag, PAIRED | SECOND, PAIRED | SECOND)


def duplicate(flag: Column) -> Column:
    return any_bit(flag, DUPLICATE)
