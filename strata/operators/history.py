"""Versioned-entity operators: newest record per key, rebuilt validity
intervals and as-of (validity range) lookups."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.joins import broadcast_if_bounded


def keep_latest(
    df: DataFrame, keys: Sequence[str], order_by: str, tie_break: Sequence[str] | None = None
) -> DataFrame:
    """Newest row per key (NULL dates rank below every date).

    Ties on the date are broken on the remaining columns (ascending, NULLs
    first), so every run keeps the same row. The ``row_number() = 1`` form lets
    Spark insert a partial WindowGroupLimit before the shuffle, so each map
    task forwards at most one row per key and a hot key cannot overload the
    task that owns it.
    """
    rest = list(tie_break) if tie_break is not None else [
        c for c in df.columns if c not in keys and c != order_by
    ]
    w = Window.partitionBy(*keys).orderBy(
        F.col(order_by).desc_nulls_last(), *[F.col(c).asc_nulls_first() for c in rest]
    )
    return df.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1").drop("__rn")


def replace_by_key(df: DataFrame, newer: DataFrame, key: str) -> DataFrame:
    """``newer`` and the rows of ``df`` whose ``key`` it doesn't hold.

    Keys compare byte for byte; rows without a key are never replaced, and rows
    of ``newer`` don't replace each other.
    """
    keys = broadcast_if_bounded(newer.select(key).filter(F.col(key).isNotNull()).distinct())
    return df.join(keys, key, "left_anti").select(*df.columns).unionByName(newer)


def close_intervals(
    df: DataFrame, keys: Sequence[str], start: str, end: str,
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Rebuild each version's end: the next version's start date minus one day.

    Versions of one key are ordered by start (NULL first, then ``tie_break``);
    the last version gets NULL, i.e. it is current. Source end dates are not
    consulted. The successor is found with ``with_neighbors`` (no window per
    key).
    """
    order = [F.col(start).asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in tie_break]]
    linked = with_neighbors(df, keys, order, [start], previous=False)
    return linked.select(
        *[c for c in df.columns if c != end],
        F.date_sub(F.col(f"next_{start}").cast("date"), 1).alias(end))


def attach_valid_version(
    facts: DataFrame, versions: DataFrame, fact_key: str, fact_date: str,
    version_key: str, start: str, end: str, version_cols: Iterable[str],
) -> DataFrame:
    """Left-join each fact to every version whose [start, end] covers its date.

    Each version is listed under every year it covers, and facts join on key
    and year, so a fact is compared only with the versions of its own entity
    that are valid at some time in its year. Facts after the last year in which
    a version starts or ends count to that year: only open versions reach so
    far. Facts with no covering version, a NULL key or a NULL date keep one row
    with NULL version columns.
    """
    v = versions.select(
        F.col(version_key).alias("__vk"),
        F.col(start).alias("__vs"),
        F.col(end).alias("__ve"),
        *[F.col(c) for c in version_cols],
    ).filter("__vk is not null and __vs is not null and (__ve is null or __vs <= __ve)")
    last = v.agg(F.max(F.greatest(F.year("__vs"), F.year("__ve")))).first()[0] or 0
    years = F.sequence(F.year("__vs"), F.coalesce(F.year("__ve"), F.lit(last)))
    listed = v.withColumn("__vy", F.explode(years))
    f = (facts.withColumn("__fk", F.col(fact_key)).withColumn("__fd", F.col(fact_date))
         .withColumn("__fy", F.when(F.col("__fd").isNotNull(), F.least(F.year("__fd"), F.lit(last)))))
    cond = (
        (f["__fk"] == listed["__vk"]) & (f["__fy"] == listed["__vy"])
        & (listed["__vs"] <= f["__fd"])
        & (listed["__ve"].isNull() | (f["__fd"] <= listed["__ve"]))
    )
    return f.join(broadcast_if_bounded(listed), cond, "left").drop("__fk", "__fd", "__fy", "__vk", "__vs", "__ve", "__vy")


#: Rows that one task takes to find neighbours.
BLOCK_ROWS = 100_000


def with_neighbors(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], cols: Sequence[str],
    previous: bool = True, following: bool = True,
) -> DataFrame:
    """Add ``prev_<c>`` / ``next_<c>``: the values of the rows just before and
    after each row within its key, in ``order`` (NULL at the ends), plus
    ``__pos``, the row's gap-free position in (key, order) order.

    No window is partitioned by key, so a key holding a third of all rows is
    not one task: rows are numbered gap-free in (key, order) order, equals by a
    hash of all columns, and cut into blocks of ``BLOCK_ROWS``. Each block also
    gets the row before and the row after it, and a window over it sees every
    neighbour. Keys compare NULL-safely, so rows without a key form one group.
    """
    from strata.operators.keys import assign_surrogate_key

    numbered = assign_surrogate_key(df, "__pos", [*[F.col(k).asc_nulls_first() for k in keys], *order])
    blocks = [F.expr(f"(__pos - {1 + step}) div {BLOCK_ROWS}") for step in (1, 0, -1)]
    shared = numbered.withColumn("__home", blocks[1]).withColumn("__block", F.explode(F.array_distinct(F.array(*blocks))))
    w = Window.partitionBy("__block").orderBy("__pos")
    key = F.struct(*keys)
    extra = []
    for prefix, wanted, at in (("prev_", previous, F.lag), ("next_", following, F.lead)):
        if wanted:
            same = at(key).over(w).eqNullSafe(key)
            extra += [F.when(same, at(c).over(w)).alias(f"{prefix}{c}") for c in cols]
    return (shared.select("*", *extra).filter(F.col("__home") == F.col("__block")).drop("__home", "__block"))


def rows_before_within_key(df: DataFrame, keys: Sequence[str], value: str, out: str,
                           position: str = "__pos") -> DataFrame:
    """Add ``out``: rows of the same key with a strictly smaller ``value``.

    Needs ``position`` numbering rows gap-free in (key, value NULLs last)
    order. The count is the first position of the row's (key, value) minus
    the first position of its key: two grouped minimums joined back, each an
    aggregate with map-side combine. NULL values get NULL.
    """
    fk = df.groupBy(*keys).agg(F.min(position).alias("__fk")).select(
        *[F.col(k).alias(f"__a_{k}") for k in keys], "__fk")
    fv = df.groupBy(*keys, value).agg(F.min(position).alias("__fv")).select(
        *[F.col(k).alias(f"__b_{k}") for k in keys], F.col(value).alias("__b_v"), "__fv")
    j = df.join(fk, [F.col(k).eqNullSafe(F.col(f"__a_{k}")) for k in keys], "left")
    j = j.join(fv, [F.col(k).eqNullSafe(F.col(f"__b_{k}")) for k in keys]
               + [F.col(value) == F.col("__b_v")], "left")
    return j.select(*df.columns, (F.col("__fv") - F.col("__fk")).cast("bigint").alias(out))


def max_before(df: DataFrame, key: str, position: str, value: str, out: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``out``: the largest ``value`` on earlier rows of the same ``key`` (NULL if none has one).

    Rows are in the order of ``position``, a number that repeats only on copies.
    A key's rows are cut into blocks of positions. The largest value of each
    block is carried over the later blocks, and a window inside each block does
    the rest, so a key with a third of all rows is spread over many tasks.
    """
    blocks = df.withColumn("__block", F.expr(f"`{position}` div {block_rows}"))
    earlier = Window.partitionBy(key).orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    carried = (blocks.groupBy(key, "__block").agg(F.max(value).alias("__largest"))
               .select(key, "__block", F.max("__largest").over(earlier).alias("__carried")))
    inside = Window.partitionBy(key, "__block").orderBy(position).rangeBetween(Window.unboundedPreceding, -1)
    return (blocks.join(broadcast_if_bounded(carried), [key, "__block"])
            .select(*df.columns, F.greatest("__carried", F.max(value).over(inside)).alias(out)))
