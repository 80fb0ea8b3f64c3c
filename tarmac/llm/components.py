"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.session import materialize


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node: ``node, component``.

    ``links`` has columns ``a`` and ``b``; direction, repeats, loops and NULL ends do not
    matter.  Each round links every node to the smallest of its neighbours and passes its
    larger neighbours on to that one, so paths shrink quickly.  Neighbourhoods are reduced
    by aggregation before they are joined and never gathered in one row.  Every round is
    stored in the shared work folder, which keeps the lineage short.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = materialize(spark, edges, "links")
    while True:
        # Large star: larger neighbours of each node link to the smallest node around it.
        both = edges.select("a", "b").union(edges.select("b", "a")).toDF("u", "v")
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()
        # Small star: smaller neighbours of each node, and the node, link to the smallest.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (
            large.join(least, "a")
            .select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
            .where("a <> b")
            .distinct()
        )
        new = materialize(spark, small, "links")
        # A star forest maps onto itself.
        same = new.count() == edges.count() and not new.exceptAll(edges).take(1)
        edges = new
        if same:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct()
    )
