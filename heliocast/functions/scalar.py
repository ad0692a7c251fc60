"""Scalar column functions used by the cleaning, profiling and feature operators."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from the ends of a series key: space, tab, newline, carriage
# return, form feed and vertical tab.
WHITESPACE = " \t\n\r\f\v"

_DAY_FIRST = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hours_between(a, b) -> Column:
    """Whole hours from ``a`` to ``b``, computed on wall-clock values without any zone."""
    return F.timestamp_diff("HOUR", _col(a), _col(b))


def clean_key(c) -> Column:
    """Text with surrounding white space (not only spaces) removed."""
    return F.btrim(_col(c).cast("string"), F.lit(WHITESPACE))


def empty_to_null(c) -> Column:
    """An empty string becomes NULL; other values pass unchanged."""
    return F.nullif(_col(c), F.lit(""))


def parse_number(c) -> Column:
    """Number text with thousands commas removed, as a double; junk gives NULL."""
    return F.regexp_replace(_col(c), ",", "").try_cast("double")


def parse_day_first(c) -> Column:
    """``d/M/yyyy H:mm`` text (day, month and hour may be unpadded) as ``timestamp_ntz``.

    The fields are taken apart by a pattern and assembled without any zone, so a
    wall-clock hour never moves; text that does not match, or names no real date or
    time, gives NULL.
    """
    s = _col(c)

    def part(i: int) -> Column:
        return F.regexp_extract(s, _DAY_FIRST, i).try_cast("int")

    ok = s.rlike(_DAY_FIRST)
    ts = F.try_make_timestamp_ntz(part(3), part(2), part(1), part(4), part(5), F.lit(0))
    return F.when(ok, ts)


def timestamp_from_parts(year, month, day, hour, minute) -> Column:
    """A ``timestamp_ntz`` from five integer parts; an impossible date gives NULL."""
    return F.try_make_timestamp_ntz(
        _col(year), _col(month), _col(day), _col(hour), _col(minute), F.lit(0)
    )


def folder_of_path(c) -> Column:
    """The path segment between the first and second ``/``, exactly as written, or NULL."""
    return F.get(F.split(_col(c), "/"), 1)


def nan_to_null(c) -> Column:
    """NaN becomes NULL; other doubles pass unchanged."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def calendar_parts(ts) -> dict[str, Column]:
    """Minute, hour, day of year, month and year of a timestamp."""
    t = _col(ts)
    return {
        "minute": F.minute(t), "hour": F.hour(t), "dayofyear": F.dayofyear(t),
        "month": F.month(t), "year": F.year(t),
    }


def cyclic_features(ts) -> dict[str, Column]:
    """Sine and cosine of the hour on a 24-hour circle and the day on a 365-day circle.

    The year circle has 365 days in leap years too, so 31 December of a leap year
    lies just past the start of the circle.
    """
    t = _col(ts)
    day_angle = F.lit(2 * math.pi) * F.hour(t) / F.lit(24.0)
    year_angle = F.lit(2 * math.pi) * F.dayofyear(t) / F.lit(365.0)
    return {
        "day_sine": F.sin(day_angle), "day_cosine": F.cos(day_angle),
        "year_sine": F.sin(year_angle), "year_cosine": F.cos(year_angle),
    }


def equal_width_bin(value, lo, hi, bins: int) -> Column:
    """Bin 1..bins of ``value`` on [lo, hi]; the maximum falls in the last bin and a
    zero range puts everything in bin 1."""
    v, lo_, hi_ = _col(value), _col(lo), _col(hi)
    raw = F.floor(F.lit(float(bins)) * (v - lo_) / (hi_ - lo_)).cast("int") + F.lit(1)
    return (
        F.when(v.isNull(), F.lit(None).cast("int"))
        .when(hi_ == lo_, F.lit(1))
        .otherwise(F.least(F.greatest(raw, F.lit(1)), F.lit(bins)))
    )


def hash_uniform(seed: int, *cols) -> Column:
    """A uniform draw in (0, 1) fixed by ``seed`` and the given columns.

    It depends on nothing else, so it is the same under any partitioning or row order.
    """
    h = F.xxhash64(F.lit(int(seed)), *[_col(c) for c in cols])
    low = F.pmod(h, F.lit(4294967296))
    return (low.cast("double") + F.lit(0.5)) / F.lit(4294967296.0)
