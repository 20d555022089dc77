"""Time arithmetic on timestamp columns, independent of the session time zone.

Timestamps are instants. Differences are taken on epoch microseconds and
calendar fields are derived from the UTC day number, so results do not change
with ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_SECOND = 1_000_000
_SECONDS_PER_DAY = 86_400


def seconds_between(start, end) -> Column:
    """``end - start`` in fractional seconds (double)."""
    return (F.unix_micros(F.col(end) if isinstance(end, str) else end)
            - F.unix_micros(F.col(start) if isinstance(start, str) else start)) / float(
        _MICROS_PER_SECOND
    )


def whole_seconds_between(start, end) -> Column:
    """``end - start`` truncated toward zero to whole seconds (bigint).

    The difference is taken first and truncated afterwards, so 00.9 s to 02.1 s
    is one second, not two.
    """
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    diff = (F.unix_micros(e) - F.unix_micros(s)).cast("decimal(20,0)")
    # Exact decimal division; the cast to long truncates toward zero.
    return (diff / F.lit(_MICROS_PER_SECOND).cast("decimal(20,0)")).cast("long")


def utc_date(ts) -> Column:
    """UTC calendar date of an instant."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / _SECONDS_PER_DAY).cast("int"))


def utc_month(ts) -> Column:
    """UTC calendar month of an instant as 'YYYY-MM'."""
    return F.date_format(utc_date(ts), "yyyy-MM")
