"""Connected components of a link table, in rounds of joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialframe.llm.workspace import settled


def components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for every node in ``links`` (left, right); the component is
    named by its smallest node.

    Alternates two steps until nothing changes: link each node's larger neighbours to its
    smallest one, then link its smaller neighbours to it. The number of links never grows,
    and the number of rounds grows with the logarithm of a component's size. Each round is
    written to the shared folder; only the count of changed links reaches the driver.
    """
    edges = settled(
        links.where("left <> right").select(F.greatest("left", "right").alias("u"), F.least("left", "right").alias("v"))
        .distinct(), "links",
    )
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large = settled(large, "links-large")
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(
            F.explode(F.when(F.col("v") == F.col("m"), F.array(F.struct("u", F.col("m").alias("v"))))
                      .otherwise(F.array(F.struct(F.col("v").alias("u"), F.col("m").alias("v"))))).alias("e")
        ).select("e.u", "e.v").where("u <> v").distinct()
        small = settled(small, "links-small")
        changed = small.exceptAll(edges).limit(1).count() + edges.exceptAll(small).limit(1).count()
        edges = small
        if not changed:
            break
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.union(edges.select("v", "v").distinct())
