"""Connected components of a table of links, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barline.llm.common import stored


def components(links: DataFrame, label: str = "links") -> DataFrame:
    """``(id, component)`` for every id in ``links(a, b)``; component is the smallest linked id.

    Each pass points all larger neighbours of a node at its smallest neighbour, then all smaller
    ones; after a number of passes that grows with the logarithm of the longest chain every node
    points at the smallest id of its component. The state of each pass is a written table. Nodes
    with very many links are joined to their minimum rather than gathered, so Spark can split
    them. Self-links, null ends and repeated links have no effect; no links give an empty table.
    """
    pairs = stored(links.where("a != b")
                   .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), label)
    before = _state(pairs)
    while before[0]:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select(
            "a", F.least("a", "low").alias("low"))
        large = both.join(lowest, "a").where("b > a").select(
            F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(lowest, "a").where("b != low")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")))
        pairs = stored(small.unionByName(lowest.withColumnRenamed("low", "b")).distinct(), label)
        after = _state(pairs)
        if after == before:
            break
        before = after
    return (pairs.select(F.col("a").alias("id"), F.col("b").alias("component"))
            .unionByName(pairs.select(F.col("b").alias("id"), F.col("b").alias("component"))
                         .distinct()))


def _state(pairs: DataFrame) -> tuple:
    row = pairs.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"),
                    F.expr("sum(cast(hash(a, b) as bigint))")).first()
    return tuple(row)
