"""Event-time helpers: epoch-second windows and UTC rendering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def window_start(ts_seconds: Column, size_seconds: int) -> Column:
    """Start of the epoch-aligned ``[start, start + size)`` window of ``ts``."""
    start = F.try_subtract(ts_seconds, F.pmod(ts_seconds, F.lit(size_seconds)))
    return F.coalesce(start, F.when(ts_seconds.isNotNull(), F.lit(-2**63)))


def shifted(seconds: Column, by: int) -> Column:
    """``seconds + by``, held at the ends of the 64-bit range instead of failing there."""
    return F.coalesce(F.try_add(seconds, F.lit(by).cast("bigint")),
                      F.when(seconds.isNotNull(), F.lit(2**63 - 1 if by > 0 else -2**63)))


def as_timestamp(seconds: Column) -> Column:
    """Epoch seconds as a TIMESTAMP instant; null where the instant is beyond
    the TIMESTAMP range instead of failing the job."""
    return F.timestamp_micros(F.try_multiply(seconds.cast("bigint"), F.lit(1_000_000)))


def format_utc(instant: Column) -> Column:
    """Render a TIMESTAMP in UTC, as ``2026-03-02 00:00:10.000``, whatever the session time zone.

    The text is made from a time without a zone: a detour through local time
    would shift instants that clocks there skip or repeat."""
    micros = F.unix_micros(instant)
    seconds = F.make_dt_interval(secs=F.floor(micros / 1_000_000))
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    millis = F.floor(F.pmod(micros, F.lit(1_000_000)) / 1000).cast("string")
    return F.concat((epoch + seconds).cast("string"), F.lit("."), F.lpad(millis, 3, "0"))
