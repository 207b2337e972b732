"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.store import stored


def connected_components(links: DataFrame) -> DataFrame:
    """For links ``a``-``b``, each linked node ``a`` with ``b``, the smallest node that
    it reaches; the smallest node itself has no row.

    Alternates two steps that tie every node to its smallest neighbour until
    nothing changes.  The number of passes grows with the logarithm of the
    longest path.
    """
    node = Window.partitionBy("a")
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        links = stored(links, "components")
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links
        before = state
        larger = (links.union(links.select("b", "a")).withColumn("m", F.least("a", F.min("b").over(node)))
                  .where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        smaller = larger.withColumn("m", F.min("b").over(node))
        links = (smaller.select("a", F.col("m").alias("b"))
                 .union(smaller.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))).distinct())
