"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

A fingerprint has 64 bits, each the majority vote of all word shingles of the
text. Texts whose fingerprints differ in few bits are linked, and linked texts
form groups. Three steps find every link without comparing all pairs:

1. Equal fingerprints are one node. Two fingerprints within ``distance`` bits
   agree on at least two of ``distance + 2`` bit blocks, so they meet under one
   of the keys made from two blocks each.
2. Under a key, a table of the distances from each fingerprint to a set of
   reference fingerprints discards pairs: by the triangle inequality, no
   coordinate of two linked fingerprints differs by more than ``distance``.
3. The survivors' own distance is checked. Of each key's links only enough are
   kept to connect what all of them connect.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from strata.llm.components import connected_components
from strata.llm.texts import text_udf
from strata.sources.store import ensure_checkpoint_dir

#: Seeded reference fingerprints of the distance table.
PIVOTS = np.random.default_rng(7).integers(0, 2**64, 16, dtype=np.uint64)
#: Fingerprints under one key that one task compares; fuller keys are split.
KEY_MEMBERS = 50_000
_SHINGLES_AT_ONCE = 1 << 16
_FEW = 16
_BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)


def fingerprint(text: str | None, words: int) -> int:
    """Signed 64-bit fingerprint of the whole text; zero for a text without words."""
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    shingles = map(b" ".join, zip(*(islice(tokens, i, None) for i in range(words)), strict=False))
    if len(tokens) < words:
        shingles = iter([b" ".join(tokens)])
    hashes = map(xxh64_intdigest, shingles, repeat(42))
    ones, total = np.zeros(64, np.int64), 0
    while (block := np.fromiter(islice(hashes, _SHINGLES_AT_ONCE), np.uint64)).size:
        places = block.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
        ones += (np.bincount(places.ravel(), minlength=2048).reshape(8, 256) @ _BITS).ravel()
        total += block.size
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.int64)[0])


def fingerprint_column(text: Column, words: int = 4) -> Column:
    """``fingerprint`` of a text column, computed in Arrow batches."""
    @text_udf("bigint")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words) for t in texts], dtype="int64")
    return of(text)


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4, distance: int = 4,
) -> DataFrame:
    """(id, fingerprint bigint, component_id) for every row of ``docs``.

    ``component_id`` is the smallest id that links of at most ``distance``
    differing bits reach. NULL, empty and blank texts have fingerprint zero and
    are linked like any other. Rows that repeat an id count as one document
    with several texts; rows with a NULL id keep the component of their equals.
    Other columns are ignored. An empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marked = docs.select(
        F.col(id_col).cast("bigint").alias("id"),
        fingerprint_column(F.col(text_col).cast("string"), words).alias("fingerprint"),
    ).checkpoint()
    nodes = marked.groupBy("fingerprint").agg(F.min("id").alias("node"))
    groups = connected_components(fingerprint_links(nodes, distance))
    components = (nodes.join(groups, "node", "left")
                  .select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return (marked.join(components, "fingerprint")
            .select(F.col("id").alias(id_col), "fingerprint", "component_id"))


def fingerprint_links(nodes: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect ``nodes`` (node, fingerprint) as all pairs within ``distance`` do."""
    edges = np.linspace(0, 64, distance + 3).astype(int)
    blocks = [((1 << int(hi - lo)) - 1) << int(lo) for lo, hi in zip(edges, edges[1:], strict=False)]
    masks = [int(np.uint64(a | b).view(np.int64)) for a, b in combinations(blocks, 2)]
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m)))
                     for i, m in enumerate(masks)])
    members = nodes.filter("node is not null").select(F.explode(keys).alias("key"), "node", "fingerprint")
    # At most len(masks) * nodes / KEY_MEMBERS rows: small enough to send to every task.
    crowded = (members.groupBy("key").count().filter(F.col("count") > KEY_MEMBERS)
               .select("key", F.ceil(F.col("count") / KEY_MEMBERS).cast("int").alias("parts")))
    own = F.pmod(F.xxhash64("fingerprint", F.lit("part")), F.col("parts")).cast("int")
    parted = (members.join(F.broadcast(crowded), "key", "left")
              .withColumn("parts", F.coalesce("parts", F.lit(1))).withColumn("own", own))
    # A member of a split key meets each other part of it in a task of their own.
    met = F.when(F.col("parts") == 1, F.array(F.col("key"))).otherwise(
        F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                    lambda t: F.xxhash64("key", F.least("own", t), F.greatest("own", t))))
    return (parted.select(F.explode(met).alias("key"), "node", "fingerprint")
            .repartition("key").sortWithinPartitions("key")
            .mapInArrow(partial(_links_of_partition, distance), "a bigint, b bigint"))


def _links_of_partition(distance: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read rows sorted by key; a key's rows may lie in several batches."""
    held = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.stack([batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)])
        held = np.concatenate([held, rows], axis=1)
        whole = int(np.searchsorted(held[0], held[0, -1]))
        if whole:
            yield _links(held[:, :whole], distance)
            held = held[:, whole:]
    if held.size:
        yield _links(held, distance)


def _links(rows: np.ndarray, distance: int) -> pa.RecordBatch:
    key, node, prints = rows[0], rows[1], rows[2].view(np.uint64)
    starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    sizes = np.diff(np.r_[starts, key.size])
    kept = np.repeat(sizes, sizes) > 1
    table = np.zeros((key.size, PIVOTS.size), np.int8)
    table[kept] = np.bitwise_count(prints[kept, None] ^ PIVOTS)
    found = []
    few = np.repeat(sizes, sizes) <= _FEW
    for step in range(1, _FEW):
        a = np.flatnonzero(few[:-step] & (key[step:] == key[:-step]))
        if not a.size:
            break
        found.append(np.stack([a, a + step])[:, _near(prints, table, a, a + step, distance)])
    for start, size in zip(starts[sizes > _FEW], sizes[sizes > _FEW], strict=True):
        found.append(_spanning(prints, table, np.arange(start, start + size), distance))
    a, b = np.concatenate(found, axis=1) if found else np.empty((2, 0), int)
    return pa.RecordBatch.from_arrays([pa.array(node[a]), pa.array(node[b])], ["a", "b"])


def _near(prints: np.ndarray, table: np.ndarray, a, b, distance: int) -> np.ndarray:
    """Which pairs differ in at most ``distance`` bits: by the table first, then exactly."""
    near = np.abs(table[a] - table[b]).max(axis=1) <= distance
    a, b = np.broadcast_arrays(a, b)
    near[near] = np.bitwise_count(prints[a[near]] ^ prints[b[near]]) <= distance
    return near


def _spanning(prints: np.ndarray, table: np.ndarray, left: np.ndarray, distance: int) -> np.ndarray:
    """Links that reach all of a key's rows from one another wherever any links do."""
    found = [np.empty((2, 0), int)]
    while left.size:
        reached, left = [left[0]], left[1:]
        while reached and left.size:
            at = reached.pop()
            near = _near(prints, table, left, np.array([at]), distance)
            hits, left = left[near], left[~near]
            found.append(np.stack([np.full(hits.size, at), hits]))
            reached.extend(hits)
    return np.concatenate(found, axis=1)
