"""UTC timestamp arithmetic, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000
MINUTE_S = 60
HOUR_S = 3_600
DAY_S = 86_400


def floor_to(value: Column, step: Column | int) -> Column:
    """Floor `value` to a multiple of `step`, rounding negative values toward negative infinity."""
    return value - F.pmod(value, step)


def floor_seconds(ts: Column | str, step_s: Column | int) -> Column:
    """Floor `ts` to an epoch-aligned multiple of `step_s` and return it as epoch seconds."""
    return floor_to(F.unix_seconds(ts), step_s)


def floor_time(ts: Column | str, step_s: float) -> Column:
    """Round `ts` down to an epoch-aligned multiple of `step_s`."""
    return F.timestamp_micros(floor_to(F.unix_micros(ts), round(step_s * MICROS)))


def ceil_time(ts: Column | str, step_s: float) -> Column:
    """Round `ts` up to an epoch-aligned multiple of `step_s`."""
    return F.timestamp_micros(-floor_to(-F.unix_micros(ts), round(step_s * MICROS)))


def floor_to_poll_interval(ts: Column | str, step_ms: Column) -> Column:
    """Floor fractional seconds to the polling interval; return null unless `step_ms` is positive.

    Intervals restart every second: 300 ms gives .000, .300, .600 and .900, and any interval of a
    second or more gives whole seconds.
    """
    micros = F.unix_micros(ts)
    step_micros = F.when(step_ms > 0, step_ms.cast("long") * 1000)
    return F.timestamp_micros(micros - F.pmod(micros, MICROS) % step_micros)


def add_seconds(ts: Column | str, seconds: Column | int) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(seconds).cast("long") * MICROS)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return micros_between(start, end) / MICROS


def utc_date(ts: Column | str) -> Column:
    return F.date_from_unix_date((floor_seconds(ts, DAY_S) / DAY_S).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    return (F.pmod(F.unix_seconds(ts), DAY_S) / HOUR_S).cast("int")


def format_iso_timestamp(ts: Column | str) -> Column:
    """Format `ts` in UTC, e.g. 2025-03-01T00:00:05.100Z, with microsecond precision if needed."""
    # `date_format` would apply the session time zone; TIMESTAMP_NTZ is formatted as is.
    ts_ntz = F.timestamp_add(
        "SECOND", F.unix_seconds(ts), F.lit("1970-01-01").cast("timestamp_ntz")
    )
    micros = F.pmod(F.unix_micros(ts), MICROS)
    digits = F.when(micros % 1000 == 0, 3).otherwise(6)
    fraction = F.left(F.lpad(micros.cast("string"), 6, "0"), digits)
    datetime_str = F.overlay(ts_ntz.cast("string"), F.lit("T"), 11)
    return F.concat(datetime_str, F.lit("."), fraction, F.lit("Z"))
