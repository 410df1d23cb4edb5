"""Connected components of a graph given as links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeworks.llm.common import stored


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node, root`` for every id in ``links``; the root is the smallest id of its component.

    In turns, every node passes its smallest neighbour to its larger neighbours,
    then to its smaller ones.  Paths shrink by half or more each time, until all
    nodes hang off their root.  Nodes with many links are handled row by row.
    """
    edges = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where("node != root").distinct()
    mark = None
    while True:
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.first("node")).alias("least"))
        outward = (both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root"))
                   .where("node != root").distinct())
        least = outward.groupBy("node").agg(F.min("root").alias("least"))
        inward = outward.join(least, "node")
        edges = stored(inward.select(F.explode(F.array(F.struct("node", F.col("least").alias("root")),
                                                       F.struct(F.col("root").alias("node"), F.col("least").alias("root")))).alias("e"))
                       .select("e.*").where("node != root").distinct())
        before, mark = mark, tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())
        if mark == before:
            return edges
