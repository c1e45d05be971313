"""Connected components of a link table by repeated contraction."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from shotlake.session import work_root


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the session's shared checkpoint folder, so that lost executors cost no recomputation."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``, longs); a component is named by its smallest node.

    In each round every node joins the neighbour (or itself) that comes first
    in a fixed random order, and links are redrawn between the joined nodes.
    A constant share of the nodes disappears per round on average, so the
    rounds grow with the logarithm of the table. Groups are reduced inside
    each task before a shuffle. Links with a NULL end are ignored, as are links from a node to itself;
    without links the result is empty.
    """
    edges = saved(links.select("a", "b").filter("a <> b").distinct())
    hops: list[DataFrame] = []
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        order = lambda c: F.struct(F.xxhash64(c).alias("h"), F.col(c).alias("id"))
        hop = saved(both.groupBy("a").agg(F.min(order("b")).alias("near"))
                    .select(F.col("a").alias("node"), F.least(order("a"), F.col("near"))["id"].alias("to")))
        hops.append(hop)
        ends = [hop.select(F.col("node").alias(c), F.col("to").alias(f"to_{c}")) for c in "ab"]
        edges = saved(edges.join(ends[0], "a").join(ends[1], "b").filter("to_a <> to_b")
                      .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct())
    if not hops:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))

    def follow(found: DataFrame, hop: DataFrame) -> DataFrame:
        further = hop.select(F.col("node").alias("to"), F.col("to").alias("next"))
        return found.join(further, "to", "left").select("node", F.coalesce("next", "to").alias("to"))

    found = reduce(follow, hops)
    names = found.groupBy("to").agg(F.min("node").alias("component"))
    return saved(found.join(names, "to").select("node", "component"))
