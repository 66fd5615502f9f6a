"""Gap-free numbers and exact ranks in a global order without a single-task sort.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned on the ordering columns (plus a row
hash, so even one dominant key value splits across ranges), sorted within
each range and pinned with a reliable checkpoint. Each range is then counted
(one small aggregate, one row per range), and every row's number is its
range's offset plus its position inside the range.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.joins import broadcast_if_bounded
from strata.sources.store import ensure_checkpoint_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def _order_col(c: str | Column) -> Column:
    return F.col(c).asc_nulls_first() if isinstance(c, str) else c


def assign_surrogate_key(
    df: DataFrame, name: str, order_by: Sequence[str | Column], partitions: int | None = None
) -> DataFrame:
    """Add ``name`` numbering the rows 1..N without gaps in ``order_by`` order.

    Rows equal in every ordering column are ordered by a hash of all their
    columns, so the numbers do not depend on the order in which rows arrive.
    The result is checkpointed: repeated reads see the same keys.
    """
    order = [_order_col(c) for c in order_by] + [F.xxhash64(*df.columns)]
    ranged = _ranged(df, order, partitions)
    place = (F.monotonically_increasing_id()
             - F.shiftleft(F.spark_partition_id().cast("bigint"), _ROW_BITS))
    numbered = ranged.withColumn("__pid", F.spark_partition_id()).withColumn("__pos", place)
    offsets = _offsets(numbered.groupBy("__pid").agg(F.count("*").alias("rows")))
    return (numbered.join(F.broadcast(offsets), "__pid")
            .select((F.col("__off") + F.col("__pos") + 1).alias(name), *df.columns))


def _ranged(df: DataFrame, order: list[Column], partitions: int | None) -> DataFrame:
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint(eager=True)


def _offsets(totals: DataFrame) -> DataFrame:
    """(__pid, __off): what the ranges before each range hold; one row per range."""
    rows = sorted(tuple(r) for r in totals.collect())
    before = accumulate((n for _, n in rows), initial=0)
    return totals.sparkSession.createDataFrame(
        [(pid, off) for (pid, _), off in zip(rows, before, strict=False)], "__pid int, __off bigint")


def rows_below(
    df: DataFrame, value: str, out: str, descending: bool = False, partitions: int | None = None
) -> DataFrame:
    """Add ``out``: how many rows have a strictly smaller ``value`` (strictly
    greater when ``descending``). NULL values get NULL.

    Exact and distributed: values are first collapsed to a histogram (a hash
    aggregate with map-side combine, so a value held by a third of the rows is
    one histogram row), the histogram is range-partitioned and checkpointed,
    per-range totals give each range's offset, and a running sum inside each
    range finishes the count. The histogram is joined back on the value.
    """
    v = F.col(value)
    hist = df.filter(v.isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("__n"))
    order = [v.desc() if descending else v.asc()]
    ranged = _ranged(hist, order, partitions).withColumn("__pid", F.spark_partition_id())
    off_df = _offsets(ranged.groupBy("__pid").agg(F.sum("__n").alias("rows")))
    w = Window.partitionBy("__pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    below = (ranged.join(F.broadcast(off_df), "__pid")
             .select(v, (F.col("__off") + F.coalesce(F.sum("__n").over(w), F.lit(0)))
                     .cast("bigint").alias(out)))
    return df.join(broadcast_if_bounded(below), value, "left")
