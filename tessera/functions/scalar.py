"""Scalar functions: text clean-up, lenient parsing, rates, guarded math, flags.

All are compositions of built-in Spark expressions, so they stay inside
whole-stage code generation. With ANSI mode on, plain casts and divisions
raise on bad input; these helpers use the ``try_*`` forms so that malformed
values become NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def normalize_text(col) -> Column:
    """Trim surrounding blanks and lower-case; NULL stays NULL."""
    return F.lower(F.trim(_c(col)))


def lenient_date(col, fmt: str = "yyyy-MM-dd") -> Column:
    """Text to date; text that is not a valid calendar date gives NULL."""
    return F.try_to_date(_c(col), fmt)


def lenient_month(col, fmt: str = "yyyy-MM") -> Column:
    """``yyyy-MM`` text to the first day of that month; anything else gives NULL."""
    c = _c(col)
    return F.when(c.rlike(r"^\d{4}-\d{2}$"), lenient_date(F.concat(c, F.lit("-01"))))


def lenient_timestamp(col) -> Column:
    """Event text to a UTC timestamp.

    Accepts ``yyyy-MM-dd HH:mm:ss`` and ISO 8601 with ``T`` and an optional
    trailing ``Z``; other text gives NULL. Requires a UTC session time zone.
    """
    c = _c(col)
    known = c.rlike(r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}|T\d{2}:\d{2}:\d{2}Z?)\z")
    text = F.concat(F.substring(c, 1, 10), F.lit(" "), F.substring(c, 12, 8))
    return F.when(known, F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")))


def lenient_int(col) -> Column:
    """Text or number to int through double, so ``'12.7'`` gives 12 and junk NULL."""
    return F.floor(_c(col).try_cast("double")).try_cast("int")


def normalize_rate(col) -> Column:
    """A rate above 1 is read as a percentage and divided by 100; exactly 1 stays 1."""
    c = _c(col)
    return F.when(c > 1, c / 100.0).otherwise(c)


def ratio(num, den) -> Column:
    """Guarded division: NULL when the denominator is 0 or NULL."""
    return F.try_divide(_c(num), _c(den))


def round_half_up(col, digits: int) -> Column:
    """Round half away from zero on the binary value: sign(x)*floor(|x|*10^d + 0.5)/10^d.

    Stated as plain arithmetic so any SQL engine evaluates it bit for bit the
    same (``round`` on doubles differs between engines).
    """
    c = _c(col)
    scale = float(10 ** digits)
    return F.signum(c) * F.floor(F.abs(c) * scale + F.lit(0.5)) / F.lit(scale)


def null_safe_flag(cond: Column) -> Column:
    """A boolean flag where an unknown (NULL) comparison counts as false."""
    return F.coalesce(cond, F.lit(False))


def severity_label(first: Column, second: Column, both: str, one: str, none: str) -> Column:
    """Fold two flags into a both / one / none label."""
    a, b = null_safe_flag(first), null_safe_flag(second)
    return F.when(a & b, F.lit(both)).when(a | b, F.lit(one)).otherwise(F.lit(none))


def calendar_parts(date_col) -> dict[str, Column]:
    """Calendar columns of a date: key yyyyMMdd, parts, full English names, Monday-0 weekday."""
    d = _c(date_col)
    dow = F.weekday(d)  # Monday 0 .. Sunday 6
    return {
        "date_key": (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int"),
        "full_date": d,
        "year": F.year(d),
        "quarter": F.quarter(d),
        "month": F.month(d),
        "month_name": F.date_format(d, "MMMM"),
        "day_of_month": F.dayofmonth(d),
        "day_of_week": dow,
        "day_name": F.date_format(d, "EEEE"),
        "is_weekend": dow >= 5,
    }
