"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.session import cut_lineage


def _point_to_smallest(links: DataFrame, upward: bool) -> DataFrame:
    """Replace each node's links by links to its smallest neighbour.

    ``upward`` links the larger neighbours (which shortens chains from above),
    otherwise the smaller ones and the node itself.
    """
    if upward:
        links = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    smallest = links.groupBy("src").agg(F.min("dst").alias("low"))
    joined = links.join(smallest, "src").withColumn("low", F.least("low", "src"))
    if upward:
        moved = joined.where("dst > src").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
    else:
        moved = joined.select(F.explode(F.array(
            F.struct(F.col("dst").alias("src"), F.col("low").alias("dst")),
            F.struct(F.col("src"), F.col("low").alias("dst")))).alias("l")).select("l.*")
    return moved.where("src > dst").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (src, dst).

    ``component`` is the smallest node that links lead to.  Links may repeat and
    point either way; a node linked only with itself and an empty table give no
    rows.  A node's links are never gathered in one row, and each round's links are
    checkpointed, so lost executors cost one round at most.
    """
    links = links.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    links = cut_lineage(links.where("src > dst").distinct())
    known = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("src", "dst"))).first()
        if state == known or not state[0]:
            break
        known = state
        links = cut_lineage(_point_to_smallest(_point_to_smallest(links, upward=True), upward=False))
    nodes = links.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    return nodes.unionByName(nodes.select(F.col("component").alias("node"), "component").distinct())
