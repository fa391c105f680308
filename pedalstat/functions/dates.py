"""Lenient day-first date-time parsing and zone-free rendering.

Journey dates are wall-clock text in ``dd/MM/yyyy HH:mm`` form, parsed the way a
lenient calendar does it:

- each of day, month, year, hour and minute is digits with an optional minus
  sign, after optional blanks (spaces or tabs); parts need no padding;
- text after the minutes (seconds, anything) is ignored;
- out-of-range parts roll over: ``31/02/2025 10:00`` is 3 March 2025 and
  ``01/13/2017 24:60`` is 2 January 2018 01:00;
- a short year is literal: year ``17`` is 17 AD.

Results are ``TIMESTAMP_NTZ`` on the proleptic Gregorian calendar, independent
of the session time zone. A part too large for 32 bits, or a result outside the
timestamp range, gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day/month/year hour:minute at the start of the text; groups 1-5 are the parts.
LENIENT_DATE_PATTERN = (
    r"\A[ \t]*(-?[0-9]+)/[ \t]*(-?[0-9]+)/[ \t]*(-?[0-9]+) [ \t]*(-?[0-9]+):[ \t]*(-?[0-9]+)"
)

# Zero-padded output layout, with a year of at least four digits.
TIMESTAMP_TEXT_FORMAT = "%02d/%02d/%04d %02d:%02d"


def lenient_date_parts(text: Column) -> Column:
    """``ARRAY<STRING>`` of day, month, year, hour and minute, or ``['']`` when the text does not match.

    The pattern runs once to cut out the matching prefix; the parts are then
    separated with plain string operations (separators and tabs become
    spaces, and the prefix splits on runs of spaces). Each part is digits
    with an optional minus sign.
    """
    prefix = F.regexp_extract(text, LENIENT_DATE_PATTERN, 0)
    return F.split(F.trim(F.translate(prefix, "/:\t", "   ")), " +")


def timestamp_from_parts(parts: Column) -> Column:
    """TIMESTAMP_NTZ from :func:`lenient_date_parts`, rolling over out-of-range parts.

    Start from 1 January of the year and add month - 1 months, day - 1 days,
    the hours and the minutes. Any overflow gives null.
    """
    day, month, year, hour, minute = (F.get(parts, i).try_cast("int") for i in range(5))
    new_year = F.try_make_timestamp_ntz(year, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    offset = F.try_make_interval(
        F.lit(0),
        F.try_subtract(month, F.lit(1)),
        F.lit(0),
        F.try_subtract(day, F.lit(1)),
        hour,
        minute,
        F.lit(0),
    )
    return F.try_add(new_year, offset)


def lenient_timestamp(text: Column) -> Column:
    """TIMESTAMP_NTZ from lenient ``D/M/Y H:M`` text; null when it does not parse.

    For use on many rows, compute :func:`lenient_date_parts` in one projection
    and :func:`timestamp_from_parts` in the next, so the pattern runs once per
    value (the parts are referenced five times).
    """
    return timestamp_from_parts(lenient_date_parts(text))


def timestamp_text(ts: Column) -> Column:
    """``dd/MM/yyyy HH:mm`` text of a TIMESTAMP_NTZ, built from its zone-free parts."""
    return F.format_string(
        TIMESTAMP_TEXT_FORMAT,
        F.dayofmonth(ts),
        F.month(ts),
        F.year(ts),
        F.hour(ts),
        F.minute(ts),
    )


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from one wall-clock time to another, as BIGINT.

    Interval arithmetic keeps it free of the session time zone, whose skipped and
    repeated hours ``timestamp_diff`` would count.
    """
    seconds = (end - start).cast("interval second").cast("decimal(24,6)")
    return (seconds * 1_000_000).cast("bigint")


def minutes_between(start: Column, end: Column) -> Column:
    """Whole minutes from one wall-clock time to another, signed, as BIGINT."""
    return F.call_function("div", micros_between(start, end), F.lit(60_000_000))
