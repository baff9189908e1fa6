"""Date expressions for stored and raw creation dates.

All are NULL-safe built-in expressions.  ANSI mode is on by default in Spark
4, so casts that may fail use ``try_cast`` rather than ``cast``/``make_date``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_ISO_DATE_ANYWHERE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"

# An ISO-8601 date-time whose first ten characters are the date:
# date, then optionally 'T' or ' ' and a time of HH[:MM[:SS[.fff]]] (colons
# optional), then optionally 'Z' or a numeric offset.  Groups: 1 date,
# 2 hour, 3 minute, 4 second, 5 offset hours, 6 offset minutes.
_ISO_DATETIME = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"(?:[T ]([0-9]{2})(?::?([0-9]{2})(?::?([0-9]{2})(?:[.,][0-9]+)?)?)?"
    r"(?:Z|[+-]([0-9]{2})(?::?([0-9]{2})(?::?[0-9]{2}(?:\.[0-9]+)?)?)?)?)?$"
)


def parse_iso_date(text: Column) -> Column:
    """``yyyy-MM-dd`` text (ASCII digits, a real calendar date) as a DATE.

    Anything else, including '' and impossible days such as 2021-02-30,
    gives NULL.  Year 0000 is not a calendar date.
    """
    shaped = text.rlike(_ISO_DATE) & (F.substring(text, 1, 4) != F.lit("0000"))
    return F.when(shaped, text.try_cast("date"))


def is_impossible_date(text: Column) -> Column:
    """Non-empty text that is not a real ``yyyy-MM-dd`` date."""
    return (text != F.lit("")) & parse_iso_date(text).isNull()


def date_from_text(text: Column) -> Column:
    """First ``dddd-dd-dd`` substring, unchecked; '' when there is none."""
    return F.coalesce(F.regexp_extract(text, _ISO_DATE_ANYWHERE, 0), F.lit(""))


def date_from_parts(parts: Column) -> Column:
    """``yyyy-MM-dd`` from the first ``[y, m, d]`` of ``date-parts``.

    '' when the first element has fewer than three parts, a NULL part, a
    year outside 1-9999 or an impossible day.
    """
    first = F.get(parts, 0)
    y, m, d = F.get(first, 0), F.get(first, 1), F.get(first, 2)
    in_range = (
        (F.size(first) >= 3)
        & y.between(1, 9999)
        & m.between(1, 12)
        & d.between(1, 31)
    )
    text = F.format_string("%04d-%02d-%02d", y, m, d)
    real = text.try_cast("date").isNotNull()
    return F.coalesce(F.when(in_range & real, text), F.lit(""))


def date_from_iso(text: Column) -> Column:
    """The date of a valid ISO-8601 date-time, as written (no shift to UTC).

    The first ten characters must be a real ``yyyy-MM-dd`` date followed by
    the end, 'T' or a space, and the rest a valid time (hour 0-23, minute
    and second 0-59) with an optional 'Z' or offset under 24 hours.  Compact
    forms and anything else give ''.
    """

    def group(i: int) -> Column:
        return F.regexp_extract(text, _ISO_DATETIME, i)

    def at_most(i: int, top: int) -> Column:
        g = group(i)
        return (g == F.lit("")) | (g.try_cast("int") <= top)

    date_text = group(1)
    valid = (
        text.rlike(_ISO_DATETIME)
        & parse_iso_date(date_text).isNotNull()
        & at_most(2, 23)
        & at_most(3, 59)
        & at_most(4, 59)
        & at_most(5, 23)
        & at_most(6, 59)
    )
    return F.coalesce(F.when(valid, date_text), F.lit(""))


def period_label(day: Column, grain: str | Column) -> Column:
    """``yyyy-MM-dd``, ``yyyy-MM`` or ``yyyy`` label of a DATE by grain."""
    iso = day.cast("string")
    if isinstance(grain, str):
        return F.substring(iso, 1, GRAIN_LENGTH[grain])
    length = (
        F.when(grain == "day", 10).when(grain == "month", 7).when(grain == "year", 4)
    )
    return iso.substr(F.lit(1), length)


GRAIN_LENGTH = {"day": 10, "month": 7, "year": 4}
GRAINS = tuple(GRAIN_LENGTH)
