"""Connected components of a link table, without gathering it anywhere.

Each round points every node at the smallest node known around it, first from
the side of the larger neighbours, then from that of the smaller ones.  Links
only ever shrink to stars around each component's smallest node, so the table
never grows and the number of rounds follows the logarithm of the longest path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.storage import stored


def _print_of(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)


def components(links: DataFrame) -> DataFrame:
    """``id, component`` for every node in ``links`` (columns ``a, b``, any order).

    ``component`` is the smallest id reachable.  Links of a node with itself
    and links with null ends are left out; repeated links count once.
    """
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    pairs = stored(pairs.distinct(), "links")
    before = _print_of(pairs)
    # The hints put a shuffle of its own under each join, so that Spark can split a much-linked node's rows.
    while before[0]:
        both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")).hint("rebalance")
        pairs = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = pairs.groupBy("a").agg(F.min("b").alias("m")).hint("rebalance")
        joined = pairs.join(least, "a")
        pairs = joined.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b")))
        pairs = stored(pairs.distinct(), "links")
        after = _print_of(pairs)
        if after == before:
            break
        before = after
    roots = pairs.select(F.col("b").alias("id")).distinct()
    return pairs.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots.select("id", F.col("id").alias("component")))
