"""Lenient conversions of raw text: anything that does not parse becomes NULL.

These work the same whether or not the session runs in ANSI mode, because every cast is a
``try_cast`` guarded by a pattern.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SIGNED_INT = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_long(c: str | Column) -> Column:
    """Text to bigint: surrounding spaces ignored; a signed integer that fits 64 bits, else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(_SIGNED_INT), t.try_cast("bigint"))


def lenient_int(c: str | Column) -> Column:
    """Text to int: an optionally signed decimal number, truncated toward zero; else NULL.

    ``7.9`` gives 7, ``07`` gives 7, ``-0.5`` gives 0; a value outside the int range gives NULL.
    """
    t = _col(c)
    whole = F.regexp_extract(t, r"^([+-]?)([0-9]*)", 2)
    sign = F.regexp_extract(t, r"^([+-]?)", 1)
    digits = F.when(whole == "", F.lit("0")).otherwise(whole)
    return F.when(t.rlike(_DECIMAL), F.concat(sign, digits).try_cast("int"))


def strict_date(c: str | Column) -> Column:
    """Text to date: exactly ``yyyy-MM-dd`` naming a real calendar date, else NULL."""
    t = _col(c)
    return F.when(t.rlike(_ISO_DATE), F.try_to_date(t, "yyyy-MM-dd"))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_timestamp(text: str) -> Column:
    """A timestamp literal read as UTC, e.g. ``utc_timestamp('2025-01-01 00:00:00')``."""
    return F.to_timestamp(F.lit(text + "+00:00"), "yyyy-MM-dd HH:mm:ssXXX")


def season_of(d: str | Column) -> Column:
    """Season of a match date: the year when the month is July or later, else the year before."""
    d = _col(d)
    return F.when(F.month(d) >= 7, F.year(d)).otherwise(F.year(d) - 1).cast("int")
