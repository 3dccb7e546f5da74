"""General Column helpers: wall-clock parsing, rounding, flags, banding."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text date formats accepted in landed admission records.
TEXT_DATE_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd")


def parse_wallclock(col: Column, formats: Sequence[str] = TEXT_DATE_FORMATS) -> Column:
    """Text to TIMESTAMP_NTZ using the first format that matches the whole text.

    Anything else (``n/a``, blanks, impossible dates) gives null.  The
    ``try_to_timestamp`` test guards the strict NTZ parse, so ANSI mode never
    raises on a bad value.
    """
    parsed = [F.when(F.try_to_timestamp(col, F.lit(fmt)).isNotNull(),
                     F.to_timestamp_ntz(col, F.lit(fmt)))
              for fmt in formats]
    return F.coalesce(*parsed)


def flag_to_bool(col: Column) -> Column:
    """0 -> false, any other number -> true, null -> null."""
    return F.when(col.isNull(), F.lit(None).cast("boolean")).otherwise(col != 0)


def nonzero_share(col: Column) -> Column:
    """Share of non-zero values among the non-null values of a flag (aggregate)."""
    return F.avg(F.when(col.isNotNull(), (col != 0).cast("double")))


def round_half_up(col: Column, digits: int) -> Column:
    """Round half away from zero (Spark's ``round`` is HALF_UP on the decimal
    representation of a double)."""
    return F.round(col, digits)


def clip(col: Column, lo: float, hi: float) -> Column:
    """least(greatest(x, lo), hi) keeping null as null."""
    return F.when(col.isNull(), col).otherwise(F.least(F.greatest(col, F.lit(lo)), F.lit(hi)))


def right_closed_band(col: Column, bands: Sequence[tuple[float, float, str]]) -> Column:
    """Label of the (lo, hi] band holding the value; null outside every band."""
    expr = None
    for lo, hi, label in bands:
        cond = (col > F.lit(lo)) & (col <= F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def severity_from_cuts(score: Column, cuts: Sequence[tuple[float, str]], default: str) -> Column:
    """First label whose cut the score reaches (cuts in descending order)."""
    expr = None
    for cut, label in cuts:
        cond = score >= F.lit(cut)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def ntz_literal(value: dt.datetime | str) -> Column:
    """A TIMESTAMP_NTZ literal, independent of the session and driver zones."""
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else value
    return F.lit(text).cast("timestamp_ntz")


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a wall-clock (NTZ) timestamp."""
    return F.timestamp_diff("MICROSECOND", ntz_literal("1970-01-01 00:00:00"), ts)


def wallclock_to_instant(ts: Column) -> Column:
    """TIMESTAMP_NTZ wall clock (UTC) to the TIMESTAMP instant it names, for
    event-time operators (watermarks, windows) that need instants."""
    return F.convert_timezone(F.lit("UTC"), F.current_timezone(), ts).cast("timestamp")


def instant_to_wallclock(ts: Column) -> Column:
    """TIMESTAMP instant back to its UTC wall clock as TIMESTAMP_NTZ."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz"))
