"""Connected components of an undirected graph held as an edge DataFrame.

The algorithm alternates the *large-star* and *small-star* operations of
Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
Each operation is one grouped aggregate and one join over the edge list, so
every round is an ordinary shuffle; no node's neighbourhood is ever
collected into one task, and a component with a third of all nodes is
handled like any other.  Rounds stop when the edge set no longer changes;
the number of rounds grows with the logarithm of the component size.
Lineage is cut after each round with a reliable checkpoint (to the
cluster's checkpoint folder), so a lost executor recomputes one round, not
the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.session import checkpoint_root


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every strictly larger neighbour of u to the smallest node of
    u's closed neighbourhood."""
    d = _both_ways(edges)
    m = d.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("m"))
    return (d.where(F.col("dst") > F.col("src"))
             .join(m, "src")
             .select(F.col("dst").alias("src"), F.col("m").alias("dst"))
             .distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect u and its smaller-or-equal neighbours to the smallest of
    them."""
    d = _both_ways(edges).where(F.col("dst") < F.col("src"))
    m = d.groupBy("src").agg(F.min("dst").alias("m"))
    linked = (d.join(m, "src")
               .select(F.col("dst").alias("src"), F.col("m").alias("dst")))
    own = m.select(F.col("src"), F.col("m").alias("dst"))
    return (linked.unionByName(own)
                  .where(F.col("src") != F.col("dst"))
                  .distinct())


def _canonical(edges: DataFrame) -> DataFrame:
    """Each undirected edge once, as (larger, smaller)."""
    return (edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
                 .where(F.col("src") != F.col("dst"))
                 .distinct())


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``nodes`` has one column ``node``; ``edges`` has ``src`` and ``dst`` of
    the same type.  Returns ``node, component``.
    """
    checkpoint_root(edges.sparkSession)
    current = _canonical(edges).checkpoint()
    changed = 1
    while changed:
        nxt = _canonical(_small_star(_large_star(current))).checkpoint()
        changed = (nxt.exceptAll(current).limit(1).count()
                   + current.exceptAll(nxt).limit(1).count())
        current = nxt
    # At convergence every edge is (node, component minimum).
    labelled = current.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    return (nodes.distinct()
                 .join(labelled, "node", "left")
                 .select("node", F.coalesce("component", "node").alias("component")))


def link_case_records(reports: DataFrame) -> DataFrame:
    """Group report rows into cases: rows sharing a non-NULL id or a
    non-NULL case number, directly or through a chain, are one group.

    Returns one row per distinct (id, case_number) pair with the group's id
    (its smallest case number in binary order, else its smallest id as
    text) and its number of distinct pairs.  Group statistics are reduced
    by aggregates combined map-side and joined back, so a giant group is
    split across tasks by adaptive skew handling rather than gathered.
    """
    pairs = (reports.where(F.col("id").isNotNull() | F.col("case_number").isNotNull())
                    .select("id", "case_number").distinct())
    id_node = F.concat(F.lit("i:"), F.col("id").cast("string"))
    case_node = F.concat(F.lit("c:"), F.col("case_number"))
    node = F.coalesce(case_node, id_node)
    edges = (pairs.where(F.col("id").isNotNull() & F.col("case_number").isNotNull())
                  .select(case_node.alias("src"), id_node.alias("dst")))
    nodes = (pairs.select(node.alias("node"))
                  .unionByName(pairs.where(F.col("id").isNotNull()).select(id_node.alias("node"))))
    labels = connected_components(nodes, edges)
    tagged = pairs.withColumn("node", node).join(labels, "node")
    stats = tagged.groupBy("component").agg(
        F.min("case_number").alias("min_case"),
        F.min("id").alias("min_id"),
        F.count(F.lit(1)).alias("group_size"))
    return (tagged.join(stats, "component")
                  .select("id", "case_number",
                          F.coalesce("min_case", F.col("min_id").cast("string")).alias("group_id"),
                          "group_size"))
