"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilo.llm.storage import stored


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component``, the smallest node that links lead to, for every node of a link.

    Each round gives every node the smallest label around it and then that label's own label, so the number of
    rounds grows with the logarithm of a component's extent.
    """
    ways = links.select(F.col(a).alias("node"), F.col(b).alias("other"))
    ways = stored(ways.unionByName(ways.select(F.col("other").alias("node"), F.col("node").alias("other"))).distinct(), "links")
    labels = stored(ways.groupBy("node").agg(F.min("other").alias("other")).select("node", F.least("node", "other").alias("component")), "labels")
    while True:
        around = (ways.join(labels.withColumnRenamed("node", "other"), "other").select("node", "component").unionByName(labels)
                  .groupBy("node").agg(F.min("component").alias("component")))
        jumps = around.select(F.col("node").alias("component"), F.col("component").alias("next"))
        new = around.join(jumps, "component").select("node", F.least("component", "next").alias("component"))
        new = stored(new, "labels")
        if new.exceptAll(labels).isEmpty():
            return new
        labels = new
