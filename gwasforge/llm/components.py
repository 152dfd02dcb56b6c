"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gwasforge.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node with an edge; ``root`` is the smallest node of its component.

    ``edges`` has columns ``a`` and ``b``. Each round links the larger
    neighbours of every node to its smallest neighbour, then the smaller ones,
    until only links to the roots are left. Minima are combined before each
    shuffle, and no task holds the neighbours of a node together.
    """
    links = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = stored(links, "component-links"), None
    while True:
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        larger = stored(
            both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct(),
            "component-larger",
        )
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = stored(
            smaller.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct(), "component-links"
        )
