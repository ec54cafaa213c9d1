"""Connected components of an undirected graph given as an edge table.

Alternates two steps until the edges stop changing. The first hangs every
larger neighbour of a node on the node's smallest neighbour; the second hangs a
node's smaller neighbours, and the node itself, on the smallest of them. Each
step keeps the components and shortens paths, so the rounds grow with the
logarithm of the longest path. Minima are hash aggregates with map-side
combine, and no node's neighbour list is ever gathered in one place, so a hub
with very many edges is an ordinary skewed join key. The minima are written
before they are joined: adaptive execution then broadcasts them if they are few
and can split the hub's edges if not, which an aggregate inside the join prevents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.llm.storage import materialize


def _hang_larger(edges: DataFrame) -> DataFrame:
    both = edges.select("u", "v").unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    lowest = materialize(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")), "lowest")
    return (both.where("v > u").join(lowest, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")))


def _hang_smaller(edges: DataFrame) -> DataFrame:
    """Edges have u > v here."""
    edges = materialize(edges, "hung")
    lowest = materialize(edges.groupBy("u").agg(F.min("v").alias("m")), "lowest")
    return (edges.join(lowest, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionAll(lowest.select("u", F.col("m").alias("v"))).distinct())


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (two integer columns).

    The component is the smallest node reachable. Loops, repeated edges and
    edges with a NULL end are allowed and link nothing new; a node that has only
    such edges, like any node without edges, gets no row.
    """
    a, b = edges.columns[:2]
    current = materialize(
        edges.select(F.greatest(a, b).cast("long").alias("u"), F.least(a, b).cast("long").alias("v"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct(), "edges")
    before, now = None, _state(current)
    while now != before and now[0]:
        current = materialize(_hang_smaller(_hang_larger(current)), "edges")
        before, now = now, _state(current)
    return (current.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionAll(current.select(F.col("v").alias("node"), F.col("v").alias("component"))).distinct())
