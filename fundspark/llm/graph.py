"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundspark.llm.recovery import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for the nodes of ``edges``.

    ``edges`` has two columns of one type; direction, repeats and loops do not
    matter, and pairs with a null are left out. Each round first ties every
    node's larger neighbours to its smallest one, then its smaller neighbours,
    until each component is a star around its smallest node. That takes about
    as many rounds as the logarithm of the longest path, and no node's
    neighbours are ever gathered in one row.
    """
    a, b = edges.columns
    pairs = edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component"))
    pairs = checkpointed(pairs.where(F.col(a).isNotNull() & F.col(b).isNotNull()).distinct())
    nodes = pairs
    pairs = pairs.where("node != component")
    seen = None
    while True:
        both = pairs.union(pairs.select("component", "node")).toDF("node", "other")
        smallest = both.groupBy("node").agg(F.min("other").alias("low"))
        smallest = smallest.select("node", F.least("node", "low").alias("low"))
        large = both.join(smallest, "node").where("other > node").select(F.col("other").alias("node"), "low").distinct()
        smallest = large.groupBy("node").agg(F.min("low").alias("least"))
        small = large.join(smallest, "node").select(
            F.explode(F.array(F.struct("node", "least"), F.struct(F.col("low").alias("node"), "least"))).alias("e")
        )
        pairs = checkpointed(small.select("e.node", F.col("e.least").alias("component")).where("node != component").distinct())
        state = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "component"))).first()
        if state == seen:
            break
        seen = state
    roots = pairs.select(F.col("component").alias("node"), "component").distinct()
    alone = nodes.where("node = component").join(pairs, "node", "left_anti").join(roots, "node", "left_anti")
    return pairs.union(roots).union(alone)
