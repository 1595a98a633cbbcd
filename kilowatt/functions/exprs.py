"""Null-aware scalar expressions.

Spark runs with ANSI mode on, so division goes through ``try_divide``; and
``greatest``/``least`` skip NULLs, so clipping is written with ``when`` to keep
NULL in, NULL out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kilowatt.config import MONTH_ABBREVIATIONS, TIME_OF_DAY, UTIL_BINS


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """Treat a floating NaN as missing, so comparisons such as NaN > 0.8 never fire."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def clip(c, lower=None, upper=None) -> Column:
    """Clamp to [lower, upper]; NULL stays NULL."""
    c = _col(c)
    out = c
    if lower is not None:
        out = F.when(out < F.lit(lower), F.lit(lower)).otherwise(out)
    if upper is not None:
        out = F.when(out > F.lit(upper), F.lit(upper)).otherwise(out)
    return F.when(c.isNotNull(), out.cast("double"))


def safe_div(num, den) -> Column:
    """num / den as double; NULL when den is 0 or either side is NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def round_half_up(c, places: int) -> Column:
    """Round half away from zero to a number of decimal places."""
    return F.round(_col(c).cast("double"), places)


def flag(cond: Column) -> Column:
    """A boolean condition as a 0/1 integer; a NULL condition counts as 0."""
    return F.coalesce(cond.cast("int"), F.lit(0))


# Export time text: three-letter weekday, day, English month, year, time, GMT.
GMT_TEXT_PATTERN = r"^[A-Za-z]{3}, \d{2} (" + "|".join(MONTH_ABBREVIATIONS) + r") \d{4} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d GMT\z"


def gmt_timestamp(c) -> Column:
    """Parse 'Www, DD Mon YYYY HH:MM:SS GMT' into a zone-less timestamp.

    One regular-expression check fixes the layout, so the parts sit at fixed
    positions. The weekday name is not checked. Any other layout, surrounding
    blanks, or an impossible date or time gives NULL.
    """
    c = _col(c)
    months = [F.lit(text) for i, name in enumerate(MONTH_ABBREVIATIONS, start=1) for text in (name, f"-{i:02d}-")]
    month = F.element_at(F.create_map(*months), F.substring(c, 9, 3))
    iso = F.concat(F.substring(c, 13, 4), month, F.substring(c, 6, 2), F.lit(" "), F.substring(c, 18, 8))
    return F.when(c.rlike(GMT_TEXT_PATTERN), iso.try_cast("timestamp_ntz"))


def time_of_day(hour_col) -> Column:
    """night 0-5, morning 6-11, afternoon 12-16, evening 17-21, late_night 22-23."""
    h = _col(hour_col)
    expr = None
    for name, lo, hi in TIME_OF_DAY:
        cond = h.between(lo, hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def day_order(tod_col) -> Column:
    """Position of a time-of-day bucket through the day, 1 (night) to 5 (late_night)."""
    t = _col(tod_col)
    expr = None
    for i, (name, _, _) in enumerate(TIME_OF_DAY, start=1):
        expr = F.when(t == name, F.lit(i)) if expr is None else expr.when(t == name, F.lit(i))
    return expr


def util_bin(u) -> Column:
    """very_low < 0.2 <= low < 0.4 <= medium < 0.6 <= high < 0.8 <= very_high."""
    u = _col(u)
    expr = None
    for name, upper in UTIL_BINS:
        if upper is None:
            expr = expr.otherwise(F.lit(name))
        else:
            cond = u < F.lit(upper)
            expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return F.when(u.isNotNull(), expr)


def unit_draw(*parts) -> Column:
    """A repeatable uniform draw in [0, 1) from key columns.

    Uses the first 13 hex digits (52 bits) of the MD5 of the '|'-joined keys, so the value
    depends only on the keys, never on partitioning or retries.
    """
    text = F.concat_ws("|", *[_col(p).cast("string") for p in parts])
    return F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("double") / F.lit(2.0**52)


def epoch_micros(ntz) -> Column:
    """Microseconds since 1970-01-01 of a whole-second zone-less timestamp read as UTC.

    Built from the date's day number and the clock fields, so it never
    depends on the session time zone (no daylight-saving shifts) and stays
    cheap integer arithmetic.
    """
    t = _col(ntz)
    seconds = (
        F.unix_date(F.to_date(t)).cast("long") * 86400
        + F.hour(t).cast("long") * 3600
        + F.minute(t).cast("long") * 60
        + F.second(t).cast("long")
    )
    return seconds * 1000000


def mean_half_up(c, places: int) -> Column:
    """Mean of values with at most ``places`` decimals, rounded half away from zero, exactly.

    The values are summed as integers of 10^-places, so the rounding of a mean
    that falls exactly on a tie does not depend on summation order.
    NULLs are skipped; NULL when there are no values.
    """
    scale = 10**places
    units = F.round(_col(c).cast("double") * scale).cast("long")
    s = F.sum(units)
    n = F.count(units)
    # Integer division of exact longs: floor((2|s| + n) / 2n) is |s|/n rounded half up.
    return F.when(n > 0, F.signum(s) * _int_div(F.abs(s) * 2 + n, n * 2) / F.lit(float(scale))).cast("double")


def _int_div(a: Column, b: Column) -> Column:
    """Exact integer division of two long columns."""
    return (a - F.pmod(a, b)) / b
