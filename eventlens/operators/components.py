"""Connected components of a graph whose edges are a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.session import stored


def _with_least(pairs: DataFrame) -> DataFrame:
    """Each (node, other) with the node's least neighbour; a hot node is only a hot join key."""
    return pairs.join(pairs.groupBy("node").agg(F.min("other").alias("least")), "node")


def components(edges: DataFrame) -> DataFrame:
    """Every node on an edge with the least node of its component: (node, root).

    ``edges`` has two long columns. Each step first hangs every node's larger
    neighbours, then its smaller ones, on its least neighbour; the number of
    steps grows with the logarithm of the longest path. Steps are written
    tables, so no lineage builds up and nothing is collected.
    """
    a, b = edges.columns
    current = stored(edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
                     .where("node <> other").distinct(), "components")
    mark = None
    while True:
        both = current.union(current.select("other", "node"))
        least = F.least("node", "least")
        large = _with_least(both).where("other > node").select(F.col("other").alias("node"), least.alias("other")) \
            .distinct()
        small = _with_least(large)
        current = stored(small.select(F.explode(F.array("node", "other")).alias("node"), F.col("least").alias("other"))
                         .where("node <> other").distinct(), "components")
        now = current.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()
        if now == mark:
            return current.select("node", F.col("other").alias("root")) \
                .union(current.select("other", "other").distinct())
        mark = now
