"""Data-quality operators. Each returns the offending rows (or a listing), so
an empty result means the check passed. Comparisons with NULL are not
violations unless stated."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.dates import INT_DATE_MAX, INT_DATE_MIN


def _any(conds: Iterable[Column]) -> Column:
    out = None
    for c in conds:
        c = F.coalesce(c, F.lit(False))
        out = c if out is None else out | c
    return out if out is not None else F.lit(False)


def check_primary_key(df: DataFrame, keys: Sequence[str], count_col: str = "row_count") -> DataFrame:
    """Key values that repeat or are NULL, with their row counts."""
    null_key = _any(F.col(k).isNull() for k in keys)
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))
            .filter((F.col(count_col) > 1) | null_key))


def padded(c: str | Column, side: str = "both") -> Column:
    """True where the value has unwanted U+0020 at the given side(s)."""
    c = F.col(c) if isinstance(c, str) else c
    trimmed = {"both": F.trim(c), "leading": F.ltrim(c), "trailing": F.rtrim(c)}[side]
    return c != trimmed


def whitespace_violation(cols: Sequence[str], side: str = "both") -> Column:
    return _any(padded(c, side) for c in cols)


def check_whitespace(df: DataFrame, cols: Sequence[str], side: str = "both") -> DataFrame:
    """Rows where any listed column differs from its trimmed form."""
    return df.filter(whitespace_violation(cols, side))


def profile_domain(df: DataFrame, col: str, ordered: bool = False) -> DataFrame:
    """Distinct values of a column, NULL included, optionally sorted (NULL first)."""
    out = df.select(col).distinct()
    return out.orderBy(F.col(col).asc_nulls_first()) if ordered else out


def negative_or_null(col: str) -> Column:
    return (F.col(col) < 0) | F.col(col).isNull()


def check_non_negative(df: DataFrame, col: str) -> DataFrame:
    """Negative or NULL values; zero passes."""
    return df.filter(negative_or_null(col))


def date_order_violation(pairs: Sequence[tuple[str, str]]) -> Column:
    return _any(F.col(a) > F.col(b) for a, b in pairs)


def check_date_order(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Rows where an earlier date of a pair falls after the later one."""
    return df.filter(date_order_violation(pairs))


def int_date_violation(col: str, lo: int = INT_DATE_MIN, hi: int = INT_DATE_MAX) -> Column:
    c = F.col(col)
    return (c <= 0) | (F.length(c.cast("string")) != 8) | (c > hi) | (c < lo)


def check_int_dates(df: DataFrame, col: str, lo: int = INT_DATE_MIN, hi: int = INT_DATE_MAX) -> DataFrame:
    """Raw integer dates that are not positive, not eight long or out of bounds.

    Zero is shown as NULL.
    """
    return df.filter(int_date_violation(col, lo, hi)).select(
        F.nullif(F.col(col), F.lit(0)).alias(col))


def measures_violation(amount: str, quantity: str, price: str) -> Column:
    a, q, p = (F.col(c) for c in (amount, quantity, price))
    return _any([
        a.cast("bigint") != q.cast("bigint") * p.cast("bigint"),
        a.isNull(), q.isNull(), p.isNull(), a <= 0, q <= 0, p <= 0,
    ])


def check_measures(df: DataFrame, amount: str, quantity: str, price: str) -> DataFrame:
    """Distinct inconsistent, missing or non-positive triples, sorted NULLs first."""
    return (df.filter(measures_violation(amount, quantity, price))
            .select(amount, quantity, price).distinct()
            .orderBy(*[F.col(c).asc_nulls_first() for c in (amount, quantity, price)]))


def check_date_range(df: DataFrame, col: str, lo: date, as_of: datetime) -> DataFrame:
    """Distinct dates before ``lo`` or after the as-of time."""
    c = F.col(col)
    lo_c = F.lit(lo.isoformat()).cast("date")
    hi_c = F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    return df.filter((c < lo_c) | (c.cast("timestamp_ntz") > hi_c)).select(col).distinct()


def check_date_chain(
    df: DataFrame, cols: Sequence[str], keep: Sequence[str], label: str = "violation"
) -> DataFrame:
    """Rows breaking the order of ``cols`` (each date <= the later ones).

    ``label`` names the first broken rule, as ``<earlier>_after_<later>`` built
    from the column names' last underscore-separated word.
    """
    rules = []
    for i, a in enumerate(cols):
        for b in cols[i + 1:]:
            rules.append((a, b))
    rules.sort(key=lambda ab: (cols.index(ab[1]) - cols.index(ab[0]), cols.index(ab[0])))
    lab = None
    for a, b in rules:
        name = f"{_word(a)}_after_{_word(b)}"
        cond = F.col(a) > F.col(b)
        lab = F.when(cond, name) if lab is None else lab.when(cond, name)
    return df.filter(lab.isNotNull()).select(*keep, *cols, lab.alias(label))


def _word(col: str) -> str:
    parts = col.split("_")
    return parts[-2] if parts[-1] in ("dt", "date") and len(parts) > 1 else parts[-1]
