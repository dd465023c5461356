"""Connected components of a link table, by alternating large and small stars.

Each step replaces links by links to the smallest neighbour, first towards larger nodes, then
towards smaller ones, until every node hangs on the smallest node of its component.  A step is
a grouped minimum and a join back, so a node with very many links needs no group in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import checkpointed, shuffles_removed


def _large_star(links: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the smallest of the node and its neighbours."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them."""
    low = links.groupBy("a").agg(F.min("b").alias("low"))
    down = links.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return down.unionByName(low.select("a", F.col("low").alias("b"))).where("a <> b").distinct()


def _settled(links: DataFrame) -> bool:
    """Whether every node hangs on one node only, and nothing hangs below it."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("hangs")).unionByName(
        links.select(F.col("b").alias("node"), F.lit(0).alias("hangs"))
    )
    nodes = ends.groupBy("node").agg(F.sum("hangs").alias("hangs"), F.count("*").alias("n"))
    with shuffles_removed(links.sparkSession):
        return nodes.where("hangs > 0 and n > 1").isEmpty()


def connected_components(links: DataFrame, labels: DataFrame) -> DataFrame:
    """Merge the components of ``labels`` (id, component) that ``links`` (a, b) connect.

    A component is named by its smallest id.  The result is checkpointed.
    """
    of_a = labels.select(F.col("id").alias("a"), F.col("component").alias("a_component"))
    of_b = labels.select(F.col("id").alias("b"), F.col("component").alias("b_component"))
    stars = checkpointed(
        links.join(of_a, "a")
        .join(of_b, "b")
        .where("a_component <> b_component")
        .select(
            F.greatest("a_component", "b_component").alias("a"), F.least("a_component", "b_component").alias("b")
        )
        .distinct()
    )
    while not _settled(stars):
        stars = checkpointed(_small_star(_large_star(stars)))
    root = stars.select(F.col("a").alias("component"), F.col("b").alias("root"))
    return checkpointed(
        labels.join(root, "component", "left").select("id", F.coalesce("root", "component").alias("component"))
    )
