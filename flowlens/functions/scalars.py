"""Scalar expressions.

All of them return NULL instead of raising on bad input, so that they behave
the same whether or not the session runs with ANSI mode on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Seconds beyond which a timestamp no longer fits Spark's microsecond range;
# such epochs give NULL texts instead of an overflow error.
_MAX_EPOCH_SECONDS = 9_000_000_000_000

TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(c) -> Column:
    """Epoch seconds as a long, the fraction cut off toward zero.

    NULL when the value is NULL, not a number, or outside the range of a
    Spark timestamp.
    """
    secs = _col(c).try_cast("long")
    return F.when(F.abs(secs) <= _MAX_EPOCH_SECONDS, secs)


def epoch_to_text(c) -> Column:
    """Epoch seconds as ``yyyy-MM-dd HH:mm:ss`` text in the session zone."""
    return F.from_unixtime(epoch_seconds(c), TIMESTAMP_TEXT)


def calendar_parts(c) -> dict[str, Column]:
    """Year (four digits), month (padded), day and hour (unpadded) as text."""
    ts = F.timestamp_seconds(epoch_seconds(c))
    return {
        "year": F.date_format(ts, "yyyy"),
        "month": F.date_format(ts, "MM"),
        "day": F.date_format(ts, "d"),
        "hour": F.date_format(ts, "H"),
    }


def safe_ratio(numerator, denominator) -> Column:
    """Floating quotient; NULL for a NULL operand or a zero divisor."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def pace(duration="flowDuration", packets="pktTotalCount") -> Column:
    """Seconds per packet of a flow."""
    return safe_ratio(duration, packets)


def last_octet(ip="src_ip") -> Column:
    """Fourth dot-separated part of an address as an integer.

    NULL when the address has fewer than four parts or the part is not an
    integer; white space around the part is ignored.
    """
    part = F.get(F.split(_col(ip), "[.]"), 3)
    return F.trim(part).try_cast("int")


def int_text(c, kind: str = "bigint") -> Column:
    """Decimal text as an integer; NULL when it is not one."""
    return _col(c).try_cast(kind)


def numeric_text(c) -> Column:
    """Text as a double; NULL when it is not a number."""
    return _col(c).try_cast("double")
