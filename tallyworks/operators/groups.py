"""Groups of linked things: connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.tables import written


def _large_star(links: DataFrame) -> DataFrame:
    """Every node points its larger neighbours at the smallest node it knows."""
    both = links.union(links.select("low", "high")).toDF("node", "other")
    least = written(both.groupBy("node").agg(F.least("node", F.min("other")).alias("low")), "least-neighbours")
    return both.where("other > node").join(least, "node").select(F.col("other").alias("high"), "low")


def _small_star(links: DataFrame) -> DataFrame:
    """Every node points itself and its smaller neighbours at the smallest of them."""
    least = written(links.groupBy("high").agg(F.min("low").alias("least")), "least-neighbours")
    moved = links.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(least.select("high", F.col("least").alias("low"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, root) for every linked node except the roots; root is the component's smallest node.

    ``links`` has two columns of one orderable type; direction, repeats and self-links don't matter.
    Alternates the two star steps until nothing changes. Only a row count and a checksum come to the driver. Each round's
    links are written to the shared folder, which cuts the lineage. So are the smallest neighbours before they meet the
    links again: adaptive execution splits a node with very many links only in a join of two tables it reads.
    """
    a, b = (F.col(c) for c in links.columns)
    links = written(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                    .where("high > low").distinct(), "component-links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.toDF("node", "root")
        before = state
        links = written(_small_star(written(_large_star(links), "component-links")), "component-links")
