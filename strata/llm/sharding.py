"""Shard rows along a Hilbert curve, so that files cover small boxes of metadata.

Each metadata column is quantised into equally filled steps, the steps are
interleaved by the Hilbert curve, and the rows sorted by their place on it are
cut into runs. Rows of one file then lie close together in every column, and a
reader can skip files by the smallest and largest value of any of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.keys import assign_surrogate_key, rows_below


def _text_step(df: DataFrame, name: str, steps: int) -> Column:
    """A text column's step, by how many rows have a smaller value; whole values count."""
    value = F.coalesce(F.col(name), F.lit(""))
    ranked = rows_below(df.select(value.alias("__value")), "__value", "__below")
    step = F.floor(F.col("__below") * steps / F.lit(max(1, df.count())))
    firsts = ranked.groupBy(step.alias("step")).agg(F.min("__value").alias("first")).filter("step > 0").collect()
    cuts = F.array(*[F.lit(r["first"]) for r in firsts]).cast("array<string>")
    return F.size(F.filter(cuts, lambda first: first <= value))


def _number_steps(df: DataFrame, names: Sequence[str], steps: int) -> dict[str, Column]:
    """The steps of columns of numbers or dates."""
    at = {n: F.coalesce(F.col(n).cast("double"), F.lit(float("-inf"))) for n in names}
    shares = [i / steps for i in range(1, steps)]
    cuts = df.agg(F.count("*"), *[F.percentile_approx(at[n], shares, 10_000) for n in names]).first()[1:]

    def step(cut: list[float] | None, value: Column) -> Column:
        return F.size(F.filter(F.array(*map(F.lit, sorted(set(cut or [])))), lambda x: x < value))

    return {n: step(cut, at[n]) for n, cut in zip(names, cuts, strict=True)}


def _steps(df: DataFrame, names: Sequence[str], bits: int) -> list[Column]:
    """Each column's step from 0 to 2**bits - 1, cut where equal shares of the rows end."""
    texts = [n for n in names if df.schema[n].dataType.typeName() == "string"]
    found = _number_steps(df, [n for n in names if n not in texts], 1 << bits)
    found |= {n: _text_step(df, n, 1 << bits) for n in texts}
    return [found[n] for n in names]


def hilbert_index(steps: Sequence[Column], bits: int) -> Column:
    """Place on the Hilbert curve of a cell, given its step of ``bits`` bits in each dimension.

    From the highest bit down, the cell's corner in the current box is looked
    up in Gray code order; the box's entry corner and direction then turn for
    the next level.
    """
    n = len(steps)
    corners, mask = 1 << n, (1 << n) - 1
    gray = [i ^ i >> 1 for i in range(corners)]
    entry = [0] + [gray[2 * ((i - 1) // 2)] for i in range(1, corners)]
    ones = [(~i & (i + 1)).bit_length() - 1 for i in range(corners)]  # trailing one bits
    turn = [0] + [ones[i - 1 if i % 2 == 0 else i] % n for i in range(1, corners)]

    def turned(value: int, left: int) -> int:
        left %= n
        return (value << left | value >> (n - left)) & mask

    # One table row per box state (entry corner, direction) and corner: rank, next state.
    table = []
    for state in range(corners * n):
        start, direction = divmod(state, n)
        for corner in range(corners):
            rank = gray.index(turned(corner ^ start, -(direction + 1)))
            after = (start ^ turned(entry[rank], direction + 1)) * n + (direction + turn[rank] + 1) % n
            table.append(after << n | rank)
    moves = F.array(*map(F.lit, table))

    def level(at: Column, bit: Column) -> Column:
        corner = sum((F.shiftleft(F.getbit(at["cell"][i], bit).cast("int"), i) for i in range(n)), F.lit(0))
        move = F.element_at(moves, at["state"] * corners + corner + 1)
        return F.struct((F.shiftleft(at["index"], n) + move.bitwiseAND(F.lit(mask))).alias("index"),
                        F.shiftright(move, n).alias("state"), at["cell"].alias("cell"))

    return F.aggregate(F.sequence(F.lit(bits - 1), F.lit(0)),
                       F.struct(F.lit(0).cast("bigint").alias("index"), F.lit(0).alias("state"),
                                F.array(*steps).alias("cell")),
                       level, lambda at: at["index"])


def hilbert_shards(df: DataFrame, dimensions: Sequence[str], shards: int, bits: int = 5) -> DataFrame:
    """Add ``curve_index``, ``shard`` (from 0) and ``slot`` (the place in it, gapless from 0).

    Shards differ by at most one row. Rows in one cell are ordered by a hash of
    all columns, so the result does not depend on how they arrive, and a cell
    with a third of all rows is still sorted by many tasks. NULLs count as the
    smallest value; repeated rows each get a slot; with fewer rows than shards
    some shards stay empty; an empty table gives an empty result. Input columns
    of the added names are replaced.
    """
    kept = [c for c in df.columns if c not in ("curve_index", "shard", "slot")]
    placed = df.select(*kept, hilbert_index(_steps(df, dimensions, bits), bits).alias("curve_index"))
    numbered = assign_surrogate_key(placed, "__place", ["curve_index"])
    rows = numbered.count()
    return (numbered.withColumn("shard", F.expr(f"cast((__place - 1) * {shards} div {rows} as int)"))
            .withColumn("slot", F.expr(f"__place - 1 - (shard * {rows}L + {shards - 1}) div {shards}"))
            .select(*kept, "curve_index", "shard", "slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the shards as folders ``shard=N``, each in slot order; fails if ``path`` exists."""
    (sharded.repartition("shard").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
