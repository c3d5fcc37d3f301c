"""Connected components of a large, possibly skewed graph, with DataFrames.

The method alternates the *large-star* and *small-star* steps of Kiveris,
Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected Components in
MapReduce and Beyond" (SoCC 2014).  Each step is one aggregation (the least
neighbour of every node) and one join, and the number of rounds grows with
the logarithm of the component size, not with its diameter, so long chains
converge quickly.  At the end every node is linked directly to the least node
of its component.

* Edges are kept as (a, b) with a > b; nodes are compared as strings
  (character code order).
* A node with millions of neighbours (a hub) is only ever aggregated, which
  combines map-side, and joined to its one-row minimum, where adaptive
  execution splits the hub's edges over many tasks.
* Groups of nodes that share a property are linked as a star to the group's
  least member (`star_edges`), never as all pairs.
* The edge set is checkpointed to the session's checkpoint folder every
  round, so lineage stays short and a lost executor recomputes one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wrenchbay.session import checkpoint_root


def _orient(edges: DataFrame) -> DataFrame:
    """Undirected edges as distinct (a, b) with a > b, self loops dropped."""
    return (
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .filter(F.col("a") != F.col("b"))
        .distinct()
    )


def star_edges(members: DataFrame, group: str, node: str) -> DataFrame:
    """Link every member of a group to the group's least member (no all-pairs)."""
    m = members.select(F.col(group).alias("g"), F.col(node).alias("n")).filter(
        F.col("g").isNotNull() & F.col("n").isNotNull()
    )
    roots = m.groupBy("g").agg(F.min("n").alias("root"))
    return m.join(roots, "g").select(F.col("n").alias("a"), F.col("root").alias("b"))


def _large_star(e: DataFrame) -> DataFrame:
    both = e.select("a", "b").unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select(
        "a", F.least(F.col("a"), F.col("m")).alias("m")
    )
    # For every neighbour v above u, link v to the least node around u.
    upward = both.filter(F.col("b") > F.col("a")).join(least, "a")
    return _orient(upward.select(F.col("b").alias("a"), F.col("m").alias("b")))


def _small_star(e: DataFrame) -> DataFrame:
    # e is oriented: b < a, so b is a lower neighbour of a.
    least = e.groupBy("a").agg(F.min("b").alias("m"))
    lower = e.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    centre = least.select("a", F.col("m").alias("b"))
    return _orient(lower.unionByName(centre))


def _is_star_forest(e: DataFrame) -> bool:
    """True when every a has one edge and no b is itself an a."""
    multi = e.groupBy("a").count().filter(F.col("count") > 1).limit(1).count()
    if multi:
        return False
    chained = e.select(F.col("b").alias("a")).join(e.select("a"), "a", "left_semi").limit(1).count()
    return chained == 0


def component_roots(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """(a, b): every node that an edge (a, b) links to a smaller one, and the least node it can reach."""
    checkpoint_root(edges.sparkSession)
    e = _orient(edges.select("a", "b")).checkpoint()
    for _ in range(max_rounds):
        if _is_star_forest(e):
            return e
        e = _small_star(_large_star(e)).checkpoint()
    raise RuntimeError(f"components did not converge in {max_rounds} rounds")


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """(node, group_id, group_size) for every node; group_id is the least node.

    `nodes` has one column `node`; `edges` has columns `a` and `b`.  Edges
    touching a node that is not in `nodes` are ignored.
    """
    node_ids = nodes.select(F.col("node")).distinct()
    e = edges.select("a", "b").join(node_ids.withColumnRenamed("node", "a"), "a", "left_semi")
    e = e.join(node_ids.withColumnRenamed("node", "b"), "b", "left_semi")
    e = component_roots(e, max_rounds)
    label = node_ids.join(e.withColumnRenamed("a", "node"), "node", "left").select(
        "node", F.coalesce(F.col("b"), F.col("node")).alias("group_id")
    )
    sizes = label.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    # One group may hold a large share of all nodes (the walk-in account's).
    return label.join(sizes, "group_id").select("node", "group_id", "group_size")
