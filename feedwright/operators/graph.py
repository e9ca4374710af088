"""Connected components of an edge list, by alternating large-star and
small-star rounds (Kiveris et al., "Connected Components in MapReduce and
Beyond", SoCC 2014).

Every round is a pair of joins and minimum aggregations over the edge list;
no node's neighbourhood is ever collected into one place, so a huge
component (a hub linked to a third of all nodes) is handled by the same
partial aggregations and skew-split joins as any other. The loop runs until
an action sees no change; each round's edge list is checkpointed to cut
the growing lineage. The minima are stored before they are joined: only a
join whose sides both come with a shuffle of their own can split a hub.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _undirected(edges: DataFrame) -> DataFrame:
    e = edges.select("u", "v").where(F.col("u") != F.col("v"))
    return e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    # For each node u: m = min(u, neighbours); link every larger neighbour to m.
    both = _undirected(edges)
    mins = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")).checkpoint(eager=True)
    out = both.join(mins, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return out.distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    # Orient edges to point to the smaller node; for each u: m = min(u, smaller
    # neighbours); link u and each of its smaller neighbours to m.
    oriented = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where(F.col("u") != F.col("v")).distinct()
    mins = oriented.groupBy("u").agg(F.min("v").alias("m")).checkpoint(eager=True)
    j = oriented.join(mins, "u")
    linked = j.where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    self_link = mins.select("u", F.col("m").alias("v"))
    return linked.unionByName(self_link).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, component)`` where component is the smallest node of its component.

    ``nodes`` has a column ``node``; ``edges`` has ``u`` and ``v`` (any
    orientation). Isolated nodes are their own component.
    """
    current = edges.select("u", "v").where(F.col("u") != F.col("v")).distinct()
    while True:
        # Reliable checkpoint: the round's edges are stored in the shared
        # checkpoint folder, so a lost executor never replays earlier rounds.
        nxt = _small_star(_large_star(current)).checkpoint(eager=True)
        changed = nxt.exceptAll(current).unionByName(current.exceptAll(nxt)).limit(1).count()
        current = nxt
        if changed == 0:
            break
    # After convergence every non-root node points at its component's minimum.
    labels = current.select(F.greatest("u", "v").alias("node"), F.least("u", "v").alias("component")).groupBy("node").agg(
        F.min("component").alias("component")
    )
    return nodes.select("node").distinct().join(labels, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
