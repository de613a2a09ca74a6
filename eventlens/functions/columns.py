"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped by "trim white space": space, tab, LF, CR, FF, VT.
WHITE_SPACE = " \t\n\r\f\u000b"

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ws_trim(c: str | Column) -> Column:
    """Strip surrounding white space (spaces, tabs, line breaks)."""
    return F.btrim(col(c), F.lit(WHITE_SPACE))


def floor_to(c: str | Column, step: int) -> Column:
    """Largest multiple of ``step`` not above an integer column, exactly."""
    x = col(c)
    return x - F.pmod(x, F.lit(step))


def floor_div(c: str | Column, step: int) -> Column:
    """Integer floor division that is exact for negative values too."""
    return (floor_to(c, step) / F.lit(step)).cast("long")


def seconds_ts(c: str | Column) -> Column:
    """Epoch seconds as TIMESTAMP."""
    return F.timestamp_seconds(col(c))


def millis_ts(c: str | Column) -> Column:
    """Epoch milliseconds as TIMESTAMP."""
    return F.timestamp_millis(col(c))


def utc_day(epoch_s: str | Column, time_zone: str = "UTC") -> Column:
    """Calendar date of an epoch-seconds column in ``time_zone`` (UTC default).

    The UTC form is pure integer arithmetic, independent of the session zone.
    """
    if time_zone.upper() == "UTC":
        return F.date_from_unix_date(floor_div(epoch_s, SECONDS_PER_DAY).cast("int"))
    return F.to_date(F.from_utc_timestamp(seconds_ts(epoch_s), time_zone))


def utc_day_ms(epoch_ms: str | Column) -> Column:
    return F.date_from_unix_date(floor_div(epoch_ms, SECONDS_PER_DAY * 1000).cast("int"))


def tumbling_bounds(epoch: str | Column, size: int, unit_ms: bool = False):
    """(window_start, window_end) of the epoch-aligned tumbling window.

    ``epoch`` is whole seconds, or milliseconds when ``unit_ms``; ``size`` is
    in the same unit. Plain arithmetic: no Expand, no interval parsing.
    """
    start = floor_to(epoch, size)
    to_ts = millis_ts if unit_ms else seconds_ts
    return to_ts(start).alias("window_start"), to_ts(start + F.lit(size)).alias("window_end")


def hour_bounds(epoch_s: str | Column):
    return tumbling_bounds(epoch_s, SECONDS_PER_HOUR)


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator as DOUBLE, NULL when the denominator is 0."""
    d = col(denominator)
    return F.when(d != 0, col(numerator).cast("double") / d.cast("double"))


def polynomial_offset(value: str | Column, bits: int) -> Column:
    """Offset of a value in a bitmap of ``bits`` bits (a power of two).

    Folds ``r = (r * 61 + code) mod bits`` over the characters of the value's
    decimal text, starting from 0; the modulus at every step keeps the
    arithmetic inside 64 bits.
    """
    if bits <= 0 or bits & (bits - 1):
        raise ValueError("bits must be a positive power of two")
    text = col(value).cast("string")
    return F.aggregate(
        F.split(text, ""),
        F.lit(0).cast("long"),
        lambda acc, ch: F.pmod(acc * F.lit(61) + F.ascii(ch), F.lit(bits)),
    )


def int64_text(c: str | Column) -> Column:
    """A trimmed decimal text as BIGINT, NULL unless it is a plain 64-bit integer."""
    t = col(c)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("long"))


def int32_text(c: str | Column) -> Column:
    t = col(c)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))
