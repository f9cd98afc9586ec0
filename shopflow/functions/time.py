"""Calendar and clock expressions on zone-free timestamps.

All event and business times are ``timestamp_ntz`` holding UTC wall time, so
none of these helpers depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A reference instant far before any business data.  Differences from it are
# always positive, so truncating division equals floor division.
_ORIGIN = "0001-01-01 00:00:00"

# Accepted text form of a timestamp: date, time, optional fraction of up to
# six digits, optional UTC offset (+09, +0900, +09:00, Z).  Group 1 is the
# local date-time, group 2 the offset.
_TIMESTAMP_TEXT = r"^(\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)(Z|[+-]\d{2}(?::?\d{2})?)?$"


def _origin() -> Column:
    return F.to_timestamp_ntz(F.lit(_ORIGIN))


def date_key(ts: Column) -> Column:
    """``yyyymmdd`` as an int; NULL in gives NULL out."""
    return (F.year(ts) * 10000 + F.month(ts) * 100 + F.dayofmonth(ts)).cast("int")


def year_month(ts: Column) -> Column:
    """Calendar month label ``yyyy-MM``; NULL stays NULL."""
    return F.when(ts.isNotNull(), F.format_string("%04d-%02d", F.year(ts), F.month(ts)))


def year_month_day(ts: Column) -> Column:
    """Calendar day label ``yyyy-MM-dd``; NULL stays NULL."""
    return F.when(ts.isNotNull(), F.format_string("%04d-%02d-%02d", F.year(ts), F.month(ts), F.dayofmonth(ts)))


def iso_week_label(ts: Column) -> Column:
    """ISO-8601 week label ``YYYY-Www`` using the ISO week-numbering year; NULL stays NULL."""
    return F.when(
        ts.isNotNull(),
        F.format_string("%04d-W%02d", F.extract(F.lit("YEAROFWEEK"), ts), F.weekofyear(ts)),
    )


def day_diff(start: Column, end: Column) -> Column:
    """Calendar days crossed from ``start`` to ``end`` (23:59 to 00:01 is 1)."""
    return F.datediff(F.to_date(end), F.to_date(start))


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since a fixed origin, truncating the fraction."""
    return F.timestamp_diff("SECOND", _origin(), ts)


def second_diff(start: Column, end: Column) -> Column:
    """Second boundaries crossed: both ends are truncated to the second first."""
    return epoch_seconds(end) - epoch_seconds(start)


def parse_utc_timestamp(text: Column, what: str = "timestamp") -> Column:
    """Parse timestamp text into UTC ``timestamp_ntz``; invalid text fails the job.

    A trailing offset (``+09`` for the shop's local-time rows) marks local
    time; the offset is subtracted to get UTC.  Text without an offset is
    already UTC.  Microseconds are kept.  NULL stays NULL.

    Plain UTC text (nearly every row) is cast directly after a cheap shape
    check; only text with an offset goes through the regular expression.
    """
    tail = F.substring(text, 20, 20)  # optional fraction and offset
    has_offset = (F.instr(tail, "+") > 0) | (F.instr(tail, "-") > 0) | (F.instr(tail, "Z") > 0)
    shaped = (F.length(text) >= 19) & (F.length(text) <= 26) & F.substring(text, 11, 1).isin(" ", "T")
    plain = text.try_cast("timestamp_ntz")

    body = F.regexp_extract(text, _TIMESTAMP_TEXT, 1)
    zone = F.substring(text, F.length(body) + 1, F.lit(6))
    local = body.try_cast("timestamp_ntz")
    digits = F.regexp_replace(zone, ":", "")
    sign = F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    hours = F.substring(digits, 2, 2).cast("int")
    minutes = F.when(F.length(digits) == 5, F.substring(digits, 4, 2).cast("int")).otherwise(F.lit(0))
    shifted = F.when(zone == "Z", local).otherwise(F.timestamp_add("MINUTE", -sign * (hours * 60 + minutes), local))
    offset_ok = (body != "") & local.isNotNull()

    failure = F.raise_error(F.concat(F.lit(f"invalid {what}: "), text)).cast("timestamp_ntz")
    return (
        F.when(text.isNull(), F.lit(None).cast("timestamp_ntz"))
        .when(~has_offset, F.when(shaped & plain.isNotNull(), plain).otherwise(failure))
        .when(offset_ok, shifted)
        .otherwise(failure)
    )
