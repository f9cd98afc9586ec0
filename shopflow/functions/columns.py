"""Typing and value-selection helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.functions.time import parse_utc_timestamp

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def strict_cast(col: Column, source: T.DataType, target: T.DataType, name: str) -> Column:
    """Cast ``col`` from ``source`` to ``target``; a value that does not fit fails the job.

    Text ids such as ``'7.0'`` become 7; ``'7.5'`` or ``'x'`` raise.  Text
    timestamps go through :func:`parse_utc_timestamp`.  Casts between equal
    types are no-ops, so typed Parquet input costs nothing here.
    """
    if source == target:
        return col
    if isinstance(source, T.StringType):
        if isinstance(target, T.StringType):
            return col
        if isinstance(target, _INTEGRAL):
            dec = col.try_cast("decimal(38,9)")
            ok = dec.isNotNull() & (dec == F.floor(dec))
            return (
                F.when(col.isNull(), F.lit(None).cast(target))
                .when(ok, dec.cast(target))
                .otherwise(F.raise_error(F.concat(F.lit(f"bad {name}: "), col)).cast(target))
            )
        if isinstance(target, (T.TimestampNTZType, T.TimestampType)):
            return parse_utc_timestamp(col, name).cast(target)
        parsed = col.try_cast(target)
        return (
            F.when(col.isNull(), F.lit(None).cast(target))
            .when(parsed.isNotNull(), parsed)
            .otherwise(F.raise_error(F.concat(F.lit(f"bad {name}: "), col)).cast(target))
        )
    if isinstance(source, T.TimestampType) and isinstance(target, T.TimestampNTZType):
        # Zoned instants become UTC wall time regardless of the session zone.
        unix_origin = F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00"))
        return F.timestamp_add("MICROSECOND", F.unix_micros(col), unix_origin)
    return col.cast(target)


def _ordered(value: Column, ts: Column, *tiebreak: Column) -> Column:
    return F.when(value.isNotNull() & ts.isNotNull(), F.struct(ts, *tiebreak, value.alias("v")))


def earliest_entry(value: Column, ts: Column, *tiebreak: Column) -> Column:
    """Aggregate: ``struct(ts, *tiebreak, v)`` of the earliest row where ``value`` is not NULL.

    Ties on ``ts`` go to the smallest ``tiebreak`` columns.  Built on ``min``
    of a struct, so it aggregates partially on the map side, and two partial
    results merge with another ``min`` (as streaming state does).
    """
    return F.min(_ordered(value, ts, *tiebreak))


def latest_entry(value: Column, ts: Column, *tiebreak: Column) -> Column:
    """Aggregate: like :func:`earliest_entry` for the latest row (ties to the largest)."""
    return F.max(_ordered(value, ts, *tiebreak))


def earliest_value(value: Column, ts: Column, *tiebreak: Column) -> Column:
    """Aggregate: ``value`` of the earliest row where it is not NULL."""
    return earliest_entry(value, ts, *tiebreak).getField("v")


def latest_value(value: Column, ts: Column, *tiebreak: Column) -> Column:
    """Aggregate: ``value`` of the latest row where it is not NULL."""
    return latest_entry(value, ts, *tiebreak).getField("v")
