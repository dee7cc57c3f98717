"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storewise.catalog import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node that has an edge: ``node`` and ``component``.

    ``edges`` has two long columns, ``a`` and ``b``; direction, repeats and
    loops make no difference, and no edges give no rows. In each round every
    node joins its smallest neighbour, and the edges are drawn again between
    what they joined. At least half of the connected nodes vanish each time.
    """
    edges = edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    edges = materialize(edges, "edges")
    labels = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node"))
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        joins = both.groupBy("a").agg(F.min("b").alias("to")).select(F.col("a").alias("from"), F.least("a", "to").alias("to"))
        joins = materialize(joins, "joins")
        labels = labels.join(joins, F.col("component") == F.col("from"), "left")
        labels = materialize(labels.select("node", F.coalesce("to", "component").alias("component")), "labels")
        for end in ("a", "b"):
            edges = edges.join(joins, F.col(end) == F.col("from")).drop(end, "from").withColumnRenamed("to", end)
        edges = edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        edges = materialize(edges, "edges")
    return labels
