"""Approximate nearest neighbours with a navigable small-world graph per shard.

Vectors are dealt into shards that one task can hold. Each shard is a hierarchy
of graphs: every vector is in the lowest, and each higher one keeps a random
part of the one below. A search walks from the top down, always towards the
nearest vectors seen so far. The graphs are flat arrays of neighbour numbers in
one row per shard, and the shards' answers are merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.sources.store import ensure_checkpoint_dir

#: Vectors in one shard, queries that one task searches for, and links of a vector.
SHARD_VECTORS, QUERY_BLOCK, LINKS = 4096, 2048, 12
#: Nearest vectors that a search keeps in view.
BEAM = 64
_INDEX = "dimensions int, shard int, nodes binary, vectors binary, levels binary, links binary"


def usable(vector: Column) -> Column:
    """Not NULL, empty or zero, and without NULL or non-finite components."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def _graph(unit: np.ndarray) -> np.ndarray:
    """[vector, 2 * LINKS] numbers of linked vectors, -1 where there are fewer.

    Of the nearest vectors, those come first that are nearer to this one than to
    any chosen before, so that links lead in all directions; links go both ways
    as far as there is room.
    """
    n = len(unit)
    links = np.full((n, 2 * LINKS), -1, np.int32)
    wide = min(n - 1, 3 * LINKS)
    if wide < 1:
        return links
    used = np.zeros(n, int)
    chosen = []
    for first in range(0, n, 512):
        rows = np.arange(first, min(first + 512, n))
        near = unit[rows] @ unit.T
        near[np.arange(rows.size), rows] = -np.inf
        found = np.argpartition(-near, wide - 1, axis=1)[:, :wide]
        order = np.argsort(-np.take_along_axis(near, found, 1), axis=1, kind="stable")
        found = np.take_along_axis(found, order, 1)
        to_row = np.take_along_axis(near, found, 1)
        among = np.einsum("rid,rjd->rij", unit[found], unit[found])
        diverse = np.zeros(found.shape, bool)
        for i in range(wide):
            diverse[:, i] = ~(diverse[:, :i] & (among[:, i, :i] > to_row[:, i, None])).any(axis=1)
        best = np.argsort(~diverse, axis=1, kind="stable")[:, :LINKS]
        chosen.append(np.take_along_axis(found, best, 1))
    forward = np.concatenate(chosen)
    links[:, :forward.shape[1]] = forward
    used += forward.shape[1]
    known = [set(row) for row in forward.tolist()]
    for start, ends in enumerate(forward.tolist()):
        for end in ends:
            if used[end] < 2 * LINKS and start not in known[end]:
                links[end, used[end]] = start
                used[end] += 1
    return links


def _build(shard: pd.DataFrame) -> pd.DataFrame:
    shard = shard.sort_values("node")
    vectors = np.stack(shard["vector"].to_numpy()).astype(float)
    unit = _unit(vectors)
    chance = np.random.default_rng(len(shard)).random(len(shard))
    height = np.floor(-np.log(1 - chance) / np.log(LINKS)).astype(int)
    members = [np.flatnonzero(height >= level) for level in range(height.max() + 1)]
    return pd.DataFrame({
        "dimensions": shard["dimensions"].iloc[:1], "shard": shard["shard"].iloc[:1],
        "nodes": [shard["node"].to_numpy(np.int64).tobytes()], "vectors": [vectors.tobytes()],
        "levels": [np.concatenate([np.array([m.size, *m], np.int32) for m in members]).tobytes()],
        "links": [np.concatenate([_graph(unit[m]) for m in members]).tobytes()],
    })


def _search(queries: np.ndarray, unit: np.ndarray, levels: np.ndarray, links: np.ndarray) -> np.ndarray:
    """[query, up to BEAM] numbers of the nearest vectors found; -1 where there are fewer."""
    graphs = []
    while levels.size:
        members, levels = levels[1:levels[0] + 1], levels[levels[0] + 1:]
        graphs.append((members, links[:members.size]))
        links = links[members.size:]
    q = np.arange(len(queries))
    beam = np.repeat(graphs[-1][0][None, :1], len(queries), 0)
    for members, graph in reversed(graphs):
        place = np.full(len(unit) + 1, -1, np.int32)  # the last entry answers -1 with -1
        place[members] = np.arange(members.size)
        at = place[beam]
        near = np.where(at >= 0, np.einsum("qbd,qd->qb", unit[beam], queries), -np.inf)
        seen = np.zeros((len(queries), members.size + 1), bool)
        np.put_along_axis(seen, at, True, 1)
        seen[:, -1] = True
        open_ = at >= 0
        while open_.any():
            nearest = np.where(open_, near, -np.inf).argmax(axis=1)
            going = open_[q, nearest]
            open_[q, nearest] = False
            new = np.where(going[:, None], graph[at[q, nearest]], -1)
            fresh = ~np.take_along_axis(seen, new, 1)
            np.put_along_axis(seen, new, True, 1)
            score = np.where(fresh, np.einsum("qld,qd->ql", unit[members[new]], queries), -np.inf)
            at, near = np.concatenate([at, new], 1), np.concatenate([near, score], 1)
            open_ = np.concatenate([open_, fresh], 1)
            if at.shape[1] > BEAM:
                kept = np.argpartition(-near, BEAM - 1, axis=1)[:, :BEAM]
                at, near, open_ = (np.take_along_axis(x, kept, 1) for x in (at, near, open_))
        beam = np.where(near > -np.inf, members[at], -1)
    return beam


def build_index(nodes: DataFrame) -> DataFrame:
    """One row per shard for ``nodes`` (node bigint, vector array<double>); vectors of one length share shards."""
    shards = 1 + nodes.count() // SHARD_VECTORS
    return (nodes.select(F.size("vector").alias("dimensions"), "node", "vector",
                         F.pmod(F.xxhash64("node"), F.lit(shards)).cast("int").alias("shard"))
            .groupBy("dimensions", "shard").applyInPandas(_build, _INDEX))


def search_index(index: DataFrame, queries: DataFrame, nearest: int) -> DataFrame:
    """(query_id, node, score): each shard's nearest nodes for every query (query_id, vector).

    ``score`` is the cosine in double precision. Queries go in blocks, each
    block to every shard that holds vectors of its length.
    """
    blocks = 1 + queries.count() // QUERY_BLOCK
    shards = index.select(F.col("dimensions").alias("__d"), F.col("shard").alias("in_shard"))
    asked = (queries.select(F.size("vector").alias("dimensions"), "query_id", "vector",
                            F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int").alias("block"))
             .join(shards, F.col("dimensions") == F.col("__d")).drop("__d"))
    held = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def answer(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or held.empty:
            return pd.DataFrame({"query_id": [], "node": [], "score": []})
        row = held.iloc[0]
        nodes = np.frombuffer(row["nodes"], np.int64)
        vectors = np.frombuffer(row["vectors"]).reshape(nodes.size, -1)
        wanted = np.stack(asked["vector"].to_numpy()).astype(float)
        found = _search(_unit(wanted), _unit(vectors), np.frombuffer(row["levels"], np.int32),
                        np.frombuffer(row["links"], np.int32).reshape(-1, 2 * LINKS))
        size = np.linalg.norm(vectors, axis=1)
        score = np.einsum("qbd,qd->qb", vectors[found], wanted) / (size[found] * np.linalg.norm(wanted, axis=1)[:, None])
        score[found < 0] = -np.inf
        best = np.lexsort((nodes[found], -score), axis=1)[:, :nearest]
        out = pd.DataFrame({"query_id": np.repeat(asked["query_id"].to_numpy(), best.shape[1]),
                            "node": nodes[np.take_along_axis(found, best, 1)].ravel(),
                            "score": np.take_along_axis(score, best, 1).ravel()})
        return out[out["score"] > -np.inf]

    return asked.groupBy("dimensions", "in_shard", "block").cogroup(
        held.groupBy("dimensions", "shard", "block")).applyInPandas(
        answer, "query_id bigint, node bigint, score double")


def nearest_neighbours(
    rows: DataFrame, queries: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """(query_id, rank, id, score): the ``k`` nearest found by cosine for the rows that ``queries`` selects.

    Rank 1 is the nearest; ties go to the smaller id, and a row is no neighbour
    of its own. Equal vectors are one node of the index, so that any number of
    copies costs one search and none is missed. Vectors that are not ``usable``,
    and rows without an id, take no part; vectors of different length never
    meet; other columns are ignored; an empty table gives an empty result.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    valid = rows.filter(usable(F.col(vector_col))).select(
        F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
        F.coalesce(queries, F.lit(False)).alias("asked")).filter("id is not null")
    # A query needs no more than the k + 1 smallest ids of any group of equals.
    smallest = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    nodes = (valid.withColumn("place", smallest).filter(F.col("place") <= k + 1)
             .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
             .select(F.col("ids")[0].alias("node"), "ids", "vector").checkpoint())
    index = build_index(nodes.select("node", "vector")).checkpoint()
    asked = valid.filter("asked").select(F.col("id").alias("query_id"), "vector")
    found = search_index(index, asked, k + 1).join(nodes.select("node", "ids"), "node")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), id_col)
    return (found.select("query_id", F.explode("ids").alias(id_col), "score")
            .filter(F.col("query_id") != F.col(id_col))
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", id_col, "score"))
