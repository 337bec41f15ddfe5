"""Epoch-millisecond arithmetic and UTC text formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text formats used by the reports.
CLOCK_FORMAT = "yyyy-MM-dd HH:mm:ss"
BIRTHDAY_FORMAT = "yyyy 年 MM 月 dd日 HH:mm:ss"

# Instants representable as years 0001-9999 (proleptic Gregorian, UTC).
MIN_INSTANT_MS = -62135596800000   # 0001-01-01T00:00:00.000Z
MAX_INSTANT_MS = 253402300799999   # 9999-12-31T23:59:59.999Z


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms(ts: Column | str) -> Column:
    """Timestamp to epoch milliseconds, dropping microseconds."""
    return F.unix_millis(_col(ts))


def ms_timestamp(ms: Column | str) -> Column:
    """Epoch milliseconds to a timestamp."""
    return F.timestamp_millis(_col(ms))


def in_year_range(ms: Column | str) -> Column:
    """True when the instant lies in years 0001-9999."""
    ms = _col(ms)
    return ms.between(F.lit(MIN_INSTANT_MS), F.lit(MAX_INSTANT_MS))


# The calendar repeats after 400 years.
CYCLE_MS = 146_097 * 86_400_000


def format_ms(ms: Column | str, pattern: str = CLOCK_FORMAT) -> Column:
    """Format any epoch milliseconds in the session zone (UTC for every job).

    ``pattern`` starts with the year. Years beyond 9999 are written in full, those before
    year 1 as years of their era.
    """
    ms = _col(ms)
    near = in_year_range(ms)
    # A timestamp holds only part of the 64-bit range, so a far time is moved by whole cycles.
    inside = ms_timestamp(F.when(near, F.lit(0)).otherwise(F.pmod(ms, F.lit(CYCLE_MS))).cast("long"))
    cycles = F.floor((ms - ms % CYCLE_MS) / CYCLE_MS) - F.when(ms % CYCLE_MS < 0, 1).otherwise(0)
    year = F.year(inside) + 400 * cycles
    year = F.when(year > 0, year).otherwise(1 - year).cast("string")
    far = F.concat(F.when(F.length(year) < 4, F.lpad(year, 4, "0")).otherwise(year), F.date_format(inside, pattern.removeprefix("yyyy")))
    return F.when(near, F.date_format(ms_timestamp(F.when(near, ms)), pattern)).otherwise(far)
