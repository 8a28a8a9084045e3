"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.tables import keep


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it reaches) from links ``a``, ``b``.

    Large-star and small-star steps take turns: every node's neighbours are tied
    to the smallest one among them, until all links are node to smallest node.
    Minima are partial aggregates, so a node with very many links is no
    bottleneck. Nodes without links have no row.
    """
    pair = lambda df, a, b: df.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a != b").distinct()
    links = keep(pair(links, "a", "b"), "links")
    before = None
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = pair(both.where("b > a").join(least, "a"), "b", "m")
        large = keep(large, "links")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        links = keep(pair(small.select("b", "m").unionAll(least.select(F.col("a").alias("b"), "m")), "b", "m"), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
