"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node that isn't the least of its component.

    ``links`` has two id columns, read as undirected links; NULLs and links to oneself don't count.  Each round
    ties the neighbours of every node to their least one, first the greater neighbours, then the
    smaller, until nothing changes; links only ever point to smaller ids, and the number of rounds
    grows with the logarithm of the graph.  Every round is stored, so none is repeated.
    """
    a, b = links.columns
    known = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component"))
    known = stored(known.where("node != component").distinct(), "links")
    before = None
    while True:
        both = known.union(known.select("component", "node"))
        least = both.groupBy("node").agg(F.least("node", F.min("component")).alias("least"))
        tied = both.join(least, "node").where("component > node").select(
            F.col("component").alias("node"), F.col("least").alias("component")
        )
        roots = tied.groupBy("node").agg(F.min("component").alias("least"))
        moved = tied.join(roots, "node").where("component != least").select("component", "least")
        known = stored(moved.union(roots).toDF("node", "component").distinct(), "links")
        after = known.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if after == before:
            return known
        before = after
