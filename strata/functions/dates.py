"""Date expressions for integer ``yyyymmdd`` dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive bounds a raw integer date must respect to be plausible.
INT_DATE_MIN = 19000101
INT_DATE_MAX = 20500101


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _calendar_parts(c: Column) -> tuple[Column, Column, Column]:
    return (c / 10000).cast("int"), ((c / 100).cast("int") % 100), c % 100


def is_calendar_yyyymmdd(c: str | Column) -> Column:
    """True when an eight-digit positive integer names a real calendar day.

    Pure integer arithmetic (no string formatting or parsing), so it runs in
    generated code; the month is checked before the month's length is looked
    up, and Spark evaluates the conjuncts left to right.
    """
    c = _col(c)
    y, m, d = _calendar_parts(c)
    return ((c >= 10000000) & (c <= 99999999) & (m >= 1) & (m <= 12) & (d >= 1)
            & (d <= F.dayofmonth(F.last_day(F.make_date(y, m, F.lit(1))))))


def int_to_date(c: str | Column, strict: bool = False) -> Column:
    """``yyyymmdd`` integer to DATE.

    NULL, 0, a decimal text (minus sign counted) that is not eight characters
    long, or a non-calendar value such as 20241301 gives NULL. With
    ``strict=True`` a non-calendar eight-digit value raises instead.
    """
    c = _col(c)
    if strict:
        s = c.cast("string")
        return F.when((F.length(s) == 8) & (c != 0), F.to_date(s, "yyyyMMdd"))
    y, m, d = _calendar_parts(c)
    return F.when(is_calendar_yyyymmdd(c), F.make_date(y, m, d))


def int_date_defect(c: str | Column) -> Column:
    """Classify a raw integer date, first match wins.

    'null', 'zero', 'negative', 'wrong_length' (not eight characters),
    'not_a_date' (eight digits, no calendar date), 'out_of_range' (before
    19000101 or after 20500101), else 'ok'.
    """
    c = _col(c)
    s = c.cast("string")
    return (
        F.when(c.isNull(), "null")
        .when(c == 0, "zero")
        .when(c < 0, "negative")
        .when(F.length(s) != 8, "wrong_length")
        .when(~is_calendar_yyyymmdd(c), "not_a_date")
        .when((c < INT_DATE_MIN) | (c > INT_DATE_MAX), "out_of_range")
        .otherwise("ok")
    )
