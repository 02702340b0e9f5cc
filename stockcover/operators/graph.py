"""Connected components of an undirected graph held as an edge DataFrame.

Uses the alternating large-star / small-star rounds of Kiveris et al., "Connected Components in
MapReduce and Beyond" (SoCC 2014): each round is a pair of aggregations and joins, the edge set
never grows beyond the input's size, and convergence takes O(log^2 n) rounds. At the end every
component is a star whose centre is its smallest node. Lineage is cut each round by a reliable
checkpoint under ``spark.checkpoint.dir``, so a lost executor costs one round, not the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcover.session import ensure_checkpoint_dir


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    centre = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    moved = both.where(F.col("v") > F.col("u")).join(centre, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.where(F.col("u") != F.col("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    oriented = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where(F.col("u") != F.col("v"))
    centre = oriented.groupBy("u").agg(F.min("v").alias("m"))
    moved = oriented.join(centre, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    moved = moved.unionByName(centre.select("u", F.col("m").alias("v")))
    return moved.where(F.col("u") != F.col("v")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every edge joins a node to a smaller centre that is no one's leaf."""
    oriented = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    centres_as_leaves = oriented.join(oriented.select(F.col("u").alias("v")).distinct(), "v", "left_semi")
    multi = oriented.groupBy("u").count().where(F.col("count") > 1)
    return centres_as_leaves.isEmpty() and multi.isEmpty()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node, ``component`` being the smallest node it reaches.

    ``nodes`` has a column ``node``; ``edges`` has columns ``u`` and ``v`` of the same type.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    current = edges.select("u", "v").where(F.col("u").isNotNull() & F.col("v").isNotNull()
                                            & (F.col("u") != F.col("v"))).distinct().checkpoint()
    while not _is_star_forest(current):
        current = _small_star(_large_star(current)).checkpoint()
    star = current.select(F.greatest("u", "v").alias("node"), F.least("u", "v").alias("component"))
    out = nodes.select("node").distinct().join(star, "node", "left")
    return out.select("node", F.coalesce("component", "node").alias("component"))
