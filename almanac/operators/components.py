"""Connected components of a link table by randomised contraction.

Each round every node moves to the member of its closed neighbourhood that
comes first in a freshly hashed order, and the links are redrawn between the
places moved to.  The number of nodes that still have links falls by a
constant factor a round whatever the shape of the graph, so a chain of a
million redirects needs some tens of rounds, not a million.  No task gathers
a component: every step is a partially aggregated ``min`` or a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.session import ensure_checkpoint_dir


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, component`` for every node of ``links``; component is its smallest node.

    Links are undirected.  Repeated links and links from a node to itself
    change nothing; a link with a null end is ignored.  A node found only in
    links to itself is not returned.
    """
    ensure_checkpoint_dir(links.sparkSession)
    graph = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b").distinct().checkpoint()
    moves: list[DataFrame] = []
    while not graph.isEmpty():
        order = lambda node: F.struct(F.xxhash64(F.lit(len(moves)), node).alias("rank"), node.alias("node"))
        ends = graph.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("l"))
        move = (
            ends.groupBy(F.col("l.a").alias("node"))
            .agg(F.min(order(F.col("l.b"))).alias("best"))
            .select("node", F.least(F.col("best"), order(F.col("node"))).getField("node").alias("to"))
            .checkpoint()
        )
        moves.append(move)
        graph = (
            graph.join(move.select(F.col("node").alias("a"), F.col("to").alias("a2")), "a")
            .join(move.select(F.col("node").alias("b"), F.col("to").alias("b2")), "b")
            .select(F.col("a2").alias("a"), F.col("b2").alias("b"))
            .where("a <> b")
            .distinct()
            .checkpoint()
        )
    if not moves:
        return graph.select(F.col("a").alias("node"), F.col("b").alias("component"))
    placed = moves.pop()
    while moves:  # where the nodes of the round before ended up
        later = placed.select(F.col("node").alias("to"), F.col("to").alias("last"))
        placed = moves.pop().join(later, "to", "left").select("node", F.coalesce("last", "to").alias("to"))
    placed = placed.checkpoint()
    smallest = placed.groupBy("to").agg(F.min("node").alias("component"))
    return placed.join(smallest, "to").select("node", "component")
