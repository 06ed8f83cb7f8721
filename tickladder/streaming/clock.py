"""Event-time offset for watermarked streams.

Spark's initial watermark is the Unix epoch, so it would drop all rows up to 1970 as late. To avoid
this, timestamps are shifted forward by exactly 2,000 years ("stream time") before the watermark is
applied and shifted back on output. The shift preserves the month and day.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickladder.functions.times import DAY_S, MICROS
from tickladder.ladder import Ladder

OFFSET_YEARS = 2_000
# The Gregorian calendar repeats every 400 years (146,097 days).
_OFFSET_S = OFFSET_YEARS // 400 * 146_097 * DAY_S


def to_stream_time(df: DataFrame) -> DataFrame:
    return _shift_timestamps(df, _OFFSET_S)


def to_real_time(df: DataFrame) -> DataFrame:
    return _shift_timestamps(df, -_OFFSET_S)


def to_stream_window_specs(ladder: Ladder) -> Ladder:
    """Return equivalent window specs in stream time. Most slides divide the offset evenly."""
    return tuple(
        replace(spec, offset_s=(spec.offset_s + _OFFSET_S) % spec.slide_s)
        for spec in ladder
    )


def to_real_time_iso(stream_time: str) -> str:
    """Convert an ISO timestamp in a query progress report from stream time to real time."""
    year, _, rest = stream_time.partition("-")
    return (
        f"{int(year) - OFFSET_YEARS:04d}-{rest}"
        if int(year) >= OFFSET_YEARS
        else "none"
    )


def _shift_timestamps(df: DataFrame, seconds: int) -> DataFrame:
    timestamp_columns = (name for name, dtype in df.dtypes if dtype == "timestamp")
    offset_micros = F.lit(seconds * MICROS)
    return df.withColumns(
        {
            c: F.timestamp_micros(F.try_add(F.unix_micros(c), offset_micros))
            for c in timestamp_columns
        }
    )
