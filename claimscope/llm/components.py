"""Connected components of an edge table, without gathering a component in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscope.llm.tables import saved


def components(edges: DataFrame) -> DataFrame:
    """node, component (the smallest node reached) for every node of `edges` (a, b).

    Rounds of two star steps: every node links its larger neighbours to the smallest node it knows, then its
    smaller neighbours. Each step is one aggregate and one join over the edges that are left, and the edges
    settle into one star per component after a number of rounds that grows with the logarithm of its
    diameter. Each round's edges are written out. Self links and NULL ends are ignored.
    """
    links = saved(
        edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links",
    )
    before = None
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.filter("a <> b").distinct()
        # `large` holds (node, smaller node): link the node's smaller neighbours to the smallest.
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        links = saved(small.filter("a <> b").distinct(), "links")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(roots)
        before = now
