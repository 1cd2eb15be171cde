"""Predicates and scalar expressions, all built-in Spark functions.

Timestamps are wall-clock (TIMESTAMP_NTZ). Nothing here reads the session
time zone: month buckets come from a cast to DATE and durations from plain
timestamp subtraction.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, functions as F

from civicdesk.schema import UNKNOWN_BOROUGHS

# A valid response time is at least zero and strictly under this many days.
MAX_RESPONSE_DAYS = 30

MICROS_PER_SECOND = 1_000_000
MICROS_PER_UNIT = {
    "seconds": MICROS_PER_SECOND,
    "hours": 3_600 * MICROS_PER_SECOND,
    "days": 86_400 * MICROS_PER_SECOND,
}

# Python's str.strip() white space: Unicode white space plus the four
# information separators U+001C..U+001F.
_BLANK_PATTERN = r"(?U)\A[\s\x1c-\x1f]*\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_known_borough(borough="borough") -> Column:
    """True for a real borough: not NULL, not '' and not 'Unspecified' (exact)."""
    b = _col(borough)
    return b.isNotNull() & ~b.isin(*UNKNOWN_BOROUGHS)


def month_of(ts="created_date") -> Column:
    """First day of the wall-clock calendar month, as DATE."""
    return F.trunc(_col(ts).cast("date"), "month")


def created_window(start, end, ts="created_date") -> Column:
    """Half-open day window: from start 00:00 to before the day after end.

    Fractions of a second after 23:59:59 on the end day are inside.
    """
    start = _as_date(start)
    end = _as_date(end)
    lo = _dt.datetime.combine(start, _dt.time())
    hi = _dt.datetime.combine(end + _dt.timedelta(days=1), _dt.time())
    t = _col(ts)
    return (t >= F.lit(lo).cast("timestamp_ntz")) & (t < F.lit(hi).cast("timestamp_ntz"))


def _as_date(d) -> _dt.date:
    if isinstance(d, _dt.datetime):
        return d.date()
    if isinstance(d, _dt.date):
        return d
    return _dt.date.fromisoformat(str(d))


def duration_seconds(start="created_date", end="closed_date") -> Column:
    """end - start in seconds, exact to the microsecond, as DECIMAL(24,6)."""
    return (_col(end) - _col(start)).cast("decimal(24,6)")


def duration_micros(start="created_date", end="closed_date") -> Column:
    """end - start in whole microseconds (BIGINT)."""
    return (duration_seconds(start, end) * MICROS_PER_SECOND).cast("bigint")


def wall_clock_micros(ts) -> Column:
    """Microseconds since 1970-01-01 00:00 on the wall clock (no zone)."""
    epoch = F.lit(_dt.datetime(1970, 1, 1)).cast("timestamp_ntz")
    return ((_col(ts) - epoch).cast("decimal(24,6)") * MICROS_PER_SECOND).cast("bigint")


def is_valid_duration(start="created_date", end="closed_date", max_days=MAX_RESPONSE_DAYS) -> Column:
    """Both ends present and 0 <= end - start < max_days; NULL if an end is NULL."""
    s, e = _col(start), _col(end)
    return (e >= s) & ((e - s) < F.expr(f"INTERVAL {int(max_days)} DAYS"))


def ratio_half_up(num, den, scale: int = 2) -> Column:
    """num / den rounded half-up to `scale` places, exactly, as the nearest DOUBLE.

    For num >= 0 and den > 0: floor((2 * num * 10^scale + den) / (2 * den)),
    computed in DECIMAL(38,0), then divided by 10^scale as a double. Callers
    cast counts before multiplying them, so no intermediate value is rounded.
    """
    n = _col(num).cast("decimal(38,0)")
    d = _col(den).cast("decimal(38,0)")
    a = n * F.lit(2 * 10**scale).cast("decimal(38,0)") + d
    b = d * F.lit(2).cast("decimal(38,0)")
    units = ((a - a % b) / b).cast("bigint")
    return units.cast("double") / F.lit(float(10**scale))


def is_blank(c) -> Column:
    """NULL, or empty after removing all white space (Python's strip rules)."""
    v = _col(c)
    return v.isNull() | v.rlike(_BLANK_PATTERN)


def text_length(c) -> Column:
    """Length in code points, untrimmed; 0 for NULL."""
    return F.length(F.coalesce(_col(c).cast("string"), F.lit("")))
