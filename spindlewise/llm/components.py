"""Connected components of a graph given as a table of links.

Alternating stars: each round hangs every node's neighbours on the smallest
of them, first those above the node, then those below. Only aggregates and
joins on node keys are used, so no component is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindlewise.llm.storage import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (columns ``a``, ``b``).

    ``component`` is the smallest node reachable. Loops and repeated links do
    no harm; nodes without a link to another are not listed.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = saved(links.filter("a > b").distinct(), "component_links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        hung = both.filter("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        hung = hung.filter("a > b").distinct()
        low = hung.groupBy("a").agg(F.min("b").alias("m"))
        below = hung.join(low, "a")
        links = saved(
            below.select(F.col("b").alias("a"), F.col("m").alias("b"))
            .unionByName(low.select("a", F.col("m").alias("b")))
            .filter("a > b").distinct(), "component_links")
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
