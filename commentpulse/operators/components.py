"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentpulse.sources.tables import landed


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    """``links (a, b)`` with ``m``, the smallest of ``a`` and its ``b``.

    Aggregated before it is joined back, so that a node with very many links
    is never gathered.
    """
    m = links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return links.join(m, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links (a, b)``; ``root`` is the smallest node of its component.

    Alternates two steps until nothing changes: each node links its larger
    neighbours to its smallest one, then its smaller neighbours and itself. The
    number of rounds grows with the logarithm of a component's size. Each round
    is stored, so a lost executor costs one round at most.
    """
    larger_first = links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links, before = landed(larger_first.distinct(), "links"), None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _smallest_neighbour(both).filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        small = _smallest_neighbour(large)
        links = landed(small.select("a", F.col("m").alias("b")).union(
            small.filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))).distinct(), "links")
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            break
        before = now
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return stars.union(links.select("b", "b")).distinct()
