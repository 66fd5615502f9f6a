"""Compress vectors to one byte per part, with codebooks learned in whole numbers.

A vector is cut into equal parts, and each part is replaced by the number of the
nearest entry of its codebook. The nearest entry is found by equal-average
search: entries are sorted by the sum of their components, and the search goes
outward from the part's own sum. The squared gap between two sums, divided by
the number of components, is never more than the squared distance, so a side is
done as soon as that bound exceeds the best distance found. All arithmetic is in
integers, so the result doesn't depend on how rows are dealt to tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.joins import broadcast_if_bounded
from strata.sources.store import ensure_checkpoint_dir


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of the entry nearest to each row of ``parts`` (ties: the lowest), and the squared distance."""
    size, count = parts.shape[1], len(entries)
    order = np.argsort(entries.sum(axis=1), kind="stable")
    by_sum, sums, own = entries[order], entries.sum(axis=1)[order], parts.sum(axis=1)
    best = np.full(len(parts), np.iinfo(np.int64).max)
    found = np.zeros(len(parts), np.int64)
    first = np.searchsorted(sums, own)
    sides = {1: (first, np.arange(len(parts))), -1: (first - 1, np.arange(len(parts)))}
    while any(len(rows) for _, rows in sides.values()):
        for way, (at, rows) in sides.items():
            inside = (at >= 0) & (at < count)
            at, rows = at[inside], rows[inside]
            gap = sums[at] - own[rows]
            near = -(-gap * gap // size) <= best[rows]  # the bound, rounded up as distances are whole
            at, rows = at[near], rows[near]
            distance = ((by_sum[at] - parts[rows]) ** 2).sum(axis=1)
            better = (distance < best[rows]) | ((distance == best[rows]) & (order[at] < found[rows]))
            best[rows[better]], found[rows[better]] = distance[better], order[at[better]]
            sides[way] = at + way, rows
    return found, best


def _parts(batch: pa.RecordBatch, column: str, parts: int) -> np.ndarray:
    """A batch's vectors as (part, row, component)."""
    flat = batch.column(column).flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    return flat.reshape(batch.num_rows, parts, -1).swapaxes(0, 1)


def _whole_numbers(vector: Column, scale: int) -> Column:
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def usable_vectors(rows: DataFrame, vector_col: str, id_col: str, parts: int, scale: int) -> DataFrame:
    """The rows that can be compressed, their vectors as whole numbers in ``__whole``."""
    vector = F.col(vector_col)
    size = (rows.filter(F.size(vector) > 0).select(id_col, F.size(vector).alias("size"))
            .orderBy(id_col, "size").limit(1).collect())
    size = size[0]["size"] if size else parts
    if size % parts:
        raise ValueError(f"vectors of {size} components can't be cut into {parts} equal parts")
    largest = (1 << 30) * parts // size / scale  # squared sums of a part stay within 64 bits

    def fits(x: Column) -> Column:
        return F.coalesce(F.abs(x.cast("double")) < largest, F.lit(False))  # false for NULL, NaN and infinity
    return rows.filter((F.size(vector) == size) & F.forall(vector, fits)).withColumn("__whole", _whole_numbers(vector, scale))


def learn_codebooks(whole: DataFrame, id_col: str, parts: int, entries: int, rounds: int) -> np.ndarray:
    """Codebooks (part, entry, component) for the vectors in ``__whole``.

    They start as the parts of the first vectors by id. Each round replaces an
    entry by the mean of the parts nearest to it, rounded down. A task sends its
    sums for each entry only, and the driver gets as many numbers as the
    codebooks hold.
    """
    first = whole.select(id_col, "__whole").orderBy(id_col, "__whole").limit(entries).collect()
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    books = np.array([row["__whole"] for row in first], np.int64).reshape(len(first), parts, -1).swapaxes(0, 1).copy()

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, members = np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            for part, rows in enumerate(_parts(batch, "__whole", parts)):
                codes, _ = nearest_entries(rows, books[part])
                np.add.at(total[part], codes, rows)
                members[part] += np.bincount(codes, minlength=len(books[part]))
        used = np.argwhere(np.broadcast_to(members[:, :, None], total.shape) > 0)
        part, entry, place = used.T
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (part, entry, place, total[part, entry, place], members[part, entry])],
            names=["part", "entry", "place", "total", "members"])

    for _ in range(rounds):
        means = (whole.select("__whole").mapInArrow(sums, "part long, entry long, place long, total long, members long")
                 .groupBy("part", "entry", "place").agg(F.sum("total"), F.sum("members")).collect())
        found = np.array(means, np.int64)
        books = books.copy()
        books[found[:, 0], found[:, 1], found[:, 2]] = found[:, 3] // found[:, 4]
    return books


def compress_vectors(
    rows: DataFrame, vector_col: str = "embedding", id_col: str = "vec_id",
    parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024,
) -> tuple[DataFrame, np.ndarray]:
    """The other columns of ``rows`` with ``code`` (binary, a byte per part) and ``error``, and the codebooks.

    Component x counts as floor(``scale`` * x). ``error`` is the squared
    distance between the vector and the entries that its code names, in these
    units. Left out are vectors that are NULL or empty, hold a NULL, NaN or
    infinite component or one so large that squares leave 64 bits, or differ in
    length from the first vector by id. Repeated rows count each; with fewer
    usable vectors than ``entries`` (256 at most), the codebooks are smaller.
    An empty table gives an empty result and empty codebooks. Input columns of
    the two added names are replaced.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code byte tells 1 to 256 entries apart")
    ensure_checkpoint_dir(rows.sparkSession)
    kept = [c for c in rows.columns if c not in (vector_col, "code", "error")]
    whole = usable_vectors(rows, vector_col, id_col, parts, scale).select(*kept, "__whole").checkpoint()
    books = learn_codebooks(whole, id_col, parts, entries, rounds)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [nearest_entries(rows, book) for rows, book in zip(_parts(batch, "__whole", parts), books, strict=True)]
            codes = np.stack([codes for codes, _ in found], axis=1).astype(np.uint8)
            error = sum(distance for _, distance in found)
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in kept], pa.array([code.tobytes() for code in codes], pa.binary()), pa.array(error)],
                names=[*kept, "code", "error"])

    schema = ", ".join(f"`{c}` {t}" for c, t in rows.select(*kept).dtypes)
    return whole.mapInArrow(encode, f"{schema}, code binary, error long"), books


def with_group_error(coded: DataFrame, group_col: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``error`` over the rows with the same ``group_col``, NULLs being one group."""
    totals = coded.groupBy(F.col(group_col).alias("__group")).agg(F.sum("error").alias(out))
    return coded.join(broadcast_if_bounded(totals), F.col(group_col).eqNullSafe(F.col("__group")), "left").drop("__group")
