"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverstats.operators.workspace import Workspace


def connected_components(links: DataFrame, work: Workspace) -> DataFrame:
    """The smallest member (``root``) of the component of every node (``node``) with a link.

    ``links`` has two columns of node ids. In turns, every node passes its smallest neighbour
    on to its larger neighbours and to its smaller ones, until each component is a star around
    its smallest member. Each turn is written to ``work``, so no plan grows and no lost
    executor costs more than a turn.
    """
    a, b = links.columns
    edges = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct()
    edges, before = work.save(edges), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before:
            return edges
        before = state
        both = edges.unionAll(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least")).select("node", F.least("node", "least").alias("least"))
        edges = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        least = edges.groupBy("node").agg(F.min("root").alias("least"))
        moved = edges.join(least, "node").where("root > least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        edges = work.save(moved.unionAll(least).distinct())
