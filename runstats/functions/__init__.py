"""Scalar column functions used by the run operators.

All of them are built from ``pyspark.sql.functions`` so they stay inside the
JVM and whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

MS_PER_MINUTE = 60000


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def duration_ms(start, end) -> Column:
    """Signed difference ``end - start`` of two epoch-millisecond instants.

    Negative values are kept: they show clock skew or reordered events.
    """
    return _c(end) - _c(start)


def step_label(from_state, to_state, step_no=None) -> Column:
    """``FROM -> TO``, or ``A.FROM -> TO`` when a step number is given."""
    plain = F.concat_ws(" -> ", _c(from_state), _c(to_state))
    if step_no is None:
        return plain
    return F.concat(F.char(F.lit(64) + _c(step_no)), F.lit("."), plain)


def step_column_name(from_state, to_state) -> Column:
    """Wide column name ``FROM____TO`` of a step."""
    return F.concat_ws("____", _c(from_state), _c(to_state))


def label_from_column(c) -> Column:
    """Turn a wide column name ``FROM____TO`` back into ``FROM -> TO``."""
    return F.replace(_c(c), F.lit("____"), F.lit(" -> "))


def ceil_ms(c) -> Column:
    """Round up to whole milliseconds, after rounding to 6 decimals.

    The first rounding absorbs floating-point noise from interpolation, so
    ``700.0000000000002`` gives 700 while ``700.5`` gives 701.
    """
    return F.ceil(F.round(_c(c), 6)).cast("bigint")


def to_minutes(c) -> Column:
    """Milliseconds to minutes, as a double."""
    return _c(c).cast("double") / F.lit(float(MS_PER_MINUTE))


def utc_instant(c) -> Column:
    """Epoch milliseconds as a wall-clock UTC ``timestamp_ntz``.

    Working in ``timestamp_ntz`` makes the result independent of the session
    time zone.
    """
    return F.timestamp_add("MILLISECOND", _c(c), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def format_utc(c) -> Column:
    """Epoch milliseconds as ``yyyy-MM-dd HH:mm:ss`` UTC text (milliseconds dropped)."""
    return F.date_format(utc_instant(c), "yyyy-MM-dd HH:mm:ss")


def wall_clock_ms(c) -> Column:
    """Milliseconds from 1970-01-01 00:00:00 to a wall-clock timestamp.

    Works on ``timestamp_ntz`` (and on zoned timestamps read as UTC wall
    clock); sub-millisecond parts are truncated toward negative infinity.
    """
    ntz = _c(c).cast("timestamp_ntz")
    us = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ntz)
    return ((us - F.pmod(us, F.lit(1000))) / F.lit(1000)).cast("bigint")


def utc_day(ms) -> Column:
    """UTC calendar date of an epoch-millisecond instant."""
    return F.to_date(utc_instant(ms))
