"""Lookup joins: enrichment and surrogate-key lookup.

All joins are left outer on a single key. String keys are matched folded
(case-insensitive, trailing spaces ignored) unless ``fold_keys=False``. A
lookup is broadcast only after a bounded count proves it small; otherwise
Spark shuffles both sides on the key and keeps each task's share of the lookup
in a hash table, so the larger side is never sorted. Adaptive execution splits a
hot key's partition (skew join) at run time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.text import folded_key

#: Lookups up to this many rows are broadcast; larger ones are shuffled.
DEFAULT_BROADCAST_ROWS = 200_000


def at_most_rows(df: DataFrame, rows: int) -> bool:
    """True if ``df`` has at most ``rows`` rows.

    Asks for the row after the first ``rows`` (a literal column only); Spark's
    collect-limit scans partitions incrementally and stops once it has that
    many, so a large input costs a few tasks, not a full pass.
    """
    return not df.select(F.lit(1).alias("__one")).offset(rows).take(1)


def broadcast_if_bounded(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark the lookup ``df`` for broadcast only if it has at most ``max_rows`` rows.

    A larger one is marked to be shuffled and hashed: a task then holds its share
    of the lookup, and no sorted copy of the rows that look something up. The
    check is ``at_most_rows``, which stays cheap on large tables.
    """
    small = max_rows > 0 and at_most_rows(df, max_rows)
    return F.broadcast(df) if small else df.hint("shuffle_hash")


def dealt_by(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` with rows of equal ``keys`` together, in as many partitions as a shuffle has.

    For a grouping with almost as many groups as rows. Combining such rows before
    the shuffle saves nothing, but makes every task hold all groups of its part of
    the input. These partitions aren't merged into larger ones.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def _key(df: DataFrame, col: str, fold: bool):
    c = F.col(col)
    if fold and df.schema[col].dataType.simpleString() == "string":
        return folded_key(c)
    return c


def enrich(
    df: DataFrame, lookup: DataFrame, left_on: str, right_on: str,
    columns: Sequence[str], fold_keys: bool = True,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Add ``columns`` from ``lookup`` where ``left_on`` matches ``right_on``.

    Unmatched rows keep NULLs; a lookup key that repeats multiplies the row,
    as a relational left join does.
    """
    lk = f"__lk_{right_on}"
    rk = f"__rk_{right_on}"
    right = lookup.select(_key(lookup, right_on, fold_keys).alias(rk), *columns)
    right = broadcast_if_bounded(right, max_broadcast_rows)
    left = df.withColumn(lk, _key(df, left_on, fold_keys))
    return left.join(right, left[lk] == right[rk], "left").drop(lk, rk)


def lookup_dimension_keys(
    fact: DataFrame, dim: DataFrame, fact_key: str, natural_key: str,
    surrogate: str, fold_keys: bool = True,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Attach the dimension's surrogate key (and ``extra`` attributes) to each fact.

    Orphan facts stay, with a NULL key.
    """
    return enrich(fact, dim, fact_key, natural_key, [surrogate, *extra], fold_keys,
                  max_broadcast_rows)
