"""Column expressions for scheduler license-poll lines.

A license poll line looks like (one line)::

    08/23 07:14:52  INFO:     License wavesim_pro   4 of  16 available  (Idle: 25.0%  Active: 75.00%)

It contains ``License`` (case-sensitive, anywhere) and splits on runs of the
space character into exactly 13 fields; tabs do not split.  Zero-based field
0 is the yearless day ``MM/dd``, 1 the time, 4 the package, 5 the free seats
and 7 the seat total.  All other fields are ignored.

Every expression here is a built-in Spark expression, so parsing runs in
generated JVM code in the scan stage.  Fields are read with ``get``, which
gives NULL instead of failing when an index is out of range.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LICENSE_MARKER = "License"
FIELD_COUNT = 13
DAY, TIME, PACKAGE, AVAILABLE, TOTAL = 0, 1, 4, 5, 7

# A seat count: optional sign, then ASCII digits only, and nothing else.
SEAT_PATTERN = r"\A[+-]?[0-9]+\z"
# A time of day field: HH:mm:ss with two ASCII digits each.
TIME_PATTERN = r"\A[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# A yearless day field: MM/dd with two ASCII digits each.
DAY_PATTERN = r"\A[0-9]{2}/[0-9]{2}\z"


def fields_of(line: Column) -> Column:
    """The non-empty pieces of ``line`` split on single spaces (so runs collapse)."""
    return F.array_remove(F.split(line, " "), "")


def is_license_line(line: Column, fields: Column) -> Column:
    """A license poll line: contains the marker and has exactly 13 fields."""
    return line.contains(LICENSE_MARKER) & (F.size(fields) == FIELD_COUNT)


def field(fields: Column, index: int) -> Column:
    return F.get(fields, index)


def seat_valid(text: Column) -> Column:
    """True when ``text`` is a sign and ASCII digits that fit a 32-bit signed integer."""
    return text.rlike(SEAT_PATTERN) & text.try_cast("int").isNotNull()


def seat_value(text: Column) -> Column:
    """The seat count as INT, NULL when not valid (``+5`` is 5, ``007`` is 7)."""
    return F.when(seat_valid(text), text.try_cast("int"))


def yearless_day(fields: Column) -> Column:
    """Field 0 with every ``/`` replaced by ``-``; equal MM-dd of different years merge."""
    return F.replace(field(fields, DAY), F.lit("/"), F.lit("-"))


def hour_of(time_field: Column) -> Column:
    """Hour 0-23 from an ``HH:mm:ss`` field; NULL for any other form or hour."""
    hour = F.substring(time_field, 1, 2).try_cast("int")
    return F.when(time_field.rlike(TIME_PATTERN) & hour.between(0, 23), hour)


def utc_clock(time: Column) -> Column:
    """The UTC clock reading of a timestamp, whatever the session's time zone."""
    seconds = (F.unix_micros(time) / F.lit(1_000_000)).cast("decimal(18,6)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def year_for_yearless(key: Column, key_format: str, shipped_at: Column) -> Column:
    """Year of a yearless log time, taken from when the line was shipped.

    ``key`` is the yearless time rendered in ``key_format`` (a zero-padded,
    month-first pattern such as ``MM/dd`` or ``MM/dd HH:mm:ss``, which orders
    like the time itself).  The time belongs to the shipping year unless that
    would put it more than one day after shipping, in which case it belongs
    to the year before.  Comparing the rendered keys also handles a 29
    February that does not exist in the shipping year.
    """
    shipped = utc_clock(shipped_at)
    limit = shipped + F.expr("INTERVAL 1 DAY")
    year = F.year(shipped)
    # "yyyy-MM-dd HH:mm:ss" without the year, as far as the key goes.
    limit_key = F.substring(F.replace(limit.cast("string"), F.lit("-"), F.lit("/")), 6, len(key_format))
    later = (F.year(limit) == year) & (key > limit_key)
    return F.when(later, year - 1).otherwise(year)
