"""Connected components of a link table, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.sources.store import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a bigint, b bigint).

    The component is the smallest node reachable. Each round hangs the larger
    neighbours of every node on its smallest neighbour, then the smaller ones,
    so chains shorten geometrically. A round is two aggregates with map-side
    combine and two joins whose hot keys adaptive execution can split; its
    result is written to the checkpoint folder, so a lost executor costs no
    earlier round. Self links and links with a NULL end are ignored; a node
    that is its own component's smallest is listed too. An empty table gives
    an empty result.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = _downward(links).checkpoint()
    state = _state(edges)
    while True:
        edges = _hang_smaller(_hang_larger(edges)).checkpoint()
        before, state = state, _state(edges)
        if state == before:
            break
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(edges.select("b", "b").distinct())


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller end."""
    return (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"),
                         (F.col("a") != F.col("b")).alias("apart"))
            .filter("apart").select("a", "b").distinct())


def _hang_larger(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    lowest = (both.groupBy("a").agg(F.min("b").alias("low"))
              .select(F.col("a").alias("centre"), F.least("a", "low").alias("low")))
    return _downward(both.filter("b > a").join(lowest, F.col("a") == F.col("centre"))
                     .select(F.col("b").alias("a"), F.col("low").alias("b")))


def _hang_smaller(edges: DataFrame) -> DataFrame:
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = (edges.join(lowest.withColumnRenamed("a", "centre"), F.col("a") == F.col("centre"))
             .select(F.col("b").alias("a"), F.col("low").alias("b")))
    return _downward(moved.union(lowest.select("a", "low")))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
