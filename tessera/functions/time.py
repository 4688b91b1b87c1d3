"""Time arithmetic on zone-less timestamps, independent of the session zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, functions as F

EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def literal(value) -> Column:
    """``value`` as a literal; a date-time without zone keeps its digits whatever zone the driver runs in."""
    if isinstance(value, dt.datetime) and value.tzinfo is None:
        return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
    return F.lit(value)


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a TIMESTAMP_NTZ value."""
    return F.timestamp_diff("MICROSECOND", F.expr(EPOCH), ts)


def epoch_minute(ts: Column) -> Column:
    """floor(epoch seconds / 60)."""
    return F.floor(epoch_micros(ts) / F.lit(60_000_000)).cast("long")


def window_start(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned tumbling window of ``seconds`` holding ``ts``."""
    micros = F.lit(seconds * 1_000_000)
    start = F.floor(epoch_micros(ts) / micros).cast("long") * micros
    return F.timestamp_add("MICROSECOND", start, F.expr(EPOCH))


def from_epoch_minute(minute: Column) -> Column:
    """The TIMESTAMP_NTZ at the start of an epoch minute."""
    return F.timestamp_add("MINUTE", minute, F.expr(EPOCH))
