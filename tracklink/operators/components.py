"""Connected components of an undirected graph held as an edge DataFrame.

Uses the alternating large-star / small-star rounds of Kiveris et al., "Connected Components in
MapReduce and Beyond" (SoCC 2014): each round is a few aggregations and joins, the number of rounds
grows with the log of the component size rather than its diameter, and no node ever collects its
neighbour list. Every round's edges are checkpointed so lineage stays short and a lost executor
recomputes one round at most. So are the smallest neighbours before they are joined back to the edges:
adaptive execution splits a hub's edges over several tasks only where the other side is a table of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklink.session import materialize


def _symmetric(edges: DataFrame) -> DataFrame:
    both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return both.filter(F.col("u") != F.col("v")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    low = edges.groupBy("u").agg(F.min("v").alias("__m"))
    low = materialize(low.select("u", F.least(F.col("__m"), F.col("u")).alias("m")))
    out = (edges.join(low, "u").filter(F.col("v") > F.col("u"))
           .select(F.col("v").alias("u"), F.col("m").alias("v")))
    return _symmetric(out)


def _small_star(edges: DataFrame) -> DataFrame:
    lower = edges.filter(F.col("v") < F.col("u"))
    m = materialize(lower.groupBy("u").agg(F.min("v").alias("m")))
    to_min = lower.join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    self_to_min = m.select("u", F.col("m").alias("v"))
    return _symmetric(to_min.unionByName(self_to_min))


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node is the smallest of its neighbours or has one neighbour only, a smaller one."""
    lower, higher = F.count_if(F.col("v") < F.col("u")), F.count_if(F.col("v") > F.col("u"))
    nodes = edges.groupBy("u").agg(lower.alias("lower"), higher.alias("higher"))
    return nodes.filter("lower > 1 or (lower = 1 and higher > 0)").isEmpty()


def connected_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns ``u``, ``v``; numbers or texts).

    The component id is the smallest node id of the component. Rounds end once every component is a star around it.
    """
    current = materialize(_symmetric(edges))
    for _ in range(max_rounds):
        if _all_stars(current):
            return current.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("component")).withColumnRenamed("u", "node")
        current = materialize(_small_star(materialize(_large_star(current))))
    raise RuntimeError("connected components did not converge")


def star_edges(nodes: DataFrame, node: str, *keys: Column) -> DataFrame:
    """Edges from every node to the smallest node with the same value of one of the ``keys``: stars, never all pairs.

    The keys have one type and are read together; NULL links nothing, nor do equal values of different keys.
    """
    keyed = nodes.select(F.col(node).alias("__n"), F.posexplode(F.array(*keys)).alias("__which", "__k")).filter(F.col("__k").isNotNull())
    hub = materialize(keyed.groupBy("__which", "__k").agg(F.min("__n").alias("__hub"), F.count(F.lit(1)).alias("__rows")).filter("__rows > 1"))
    return (keyed.join(hub, ["__which", "__k"]).filter(F.col("__n") != F.col("__hub"))
            .select(F.col("__n").alias("u"), F.col("__hub").alias("v")))
