"""Connected components of a link table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwire.llm.storage import saved


def _star(links: DataFrame, name: str) -> DataFrame:
    """Connect the ``b`` side of every node's links to the smallest node around it."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    return links.join(least.withColumn("least", F.least("a", "least")), "a")


def connected_components(links: DataFrame, name: str = "components") -> DataFrame:
    """Components of an undirected graph.

    ``links`` has two columns ``a`` and ``b`` of one orderable type.  Returns one
    row ``(node, component)`` per node that has a link; ``component`` is the
    smallest node reachable.  Self links, nulls and repeated links are allowed;
    an empty table gives an empty result.

    Each round moves links towards the smallest neighbour, so the number of
    rounds grows with the logarithm of the graph's size.  Nothing is collected,
    and a node with very many links is only ever aggregated or joined, where
    partial aggregation and skew joins split it.
    """
    links = links.toDF("a", "b").where("a is not null and b is not null and a != b")
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links, before = saved(links, name), None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()
        if now == before or now[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        before = now
        both = links.union(links.select("b", "a"))
        large = _star(both, name).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.where("a != b")
        small = _star(large, name)
        small = small.select("b", "least").where("b != least").union(small.select("a", "least"))
        links = saved(small.toDF("a", "b").distinct(), name)
