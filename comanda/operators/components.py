"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comanda.sources.sinks import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Every node of ``edges`` (columns ``a`` and ``b``) as ``node``, with the smallest node it can reach as ``component``.

    Each round, every node joins the neighbour (or itself) that comes first in a fresh
    random order, and edges are redrawn between the joined groups. A fixed share of the
    nodes goes away each round, so a chain of n links takes about log n rounds, and a
    node with very many links is met by partial minima only. Null ends are ignored.
    """
    left = edges.where("a IS NOT NULL AND b IS NOT NULL AND a <> b").select("a", "b").distinct()
    left = materialize(left, "edges")
    loops = edges.select(F.coalesce("a", "b").alias("node")).union(edges.select(F.coalesce("b", "a"))).where("node IS NOT NULL")
    found, number = materialize(loops.distinct().select("node", F.col("node").alias("root")), "nodes"), 0
    while not left.isEmpty():
        number += 1
        both = left.union(left.select("b", "a"))
        order = F.xxhash64(F.col("b"), F.lit(number))
        first = both.groupBy("a").agg(F.min(F.struct(order.alias("o"), F.col("b"))).alias("best"))
        own = F.struct(F.xxhash64(F.col("a"), F.lit(number)).alias("o"), F.col("a").alias("b"))
        joins = first.select(F.col("a").alias("root"), F.least("best", own)["b"].alias("to"))
        joins = materialize(joins, "joins")
        found = materialize(found.join(joins, "root", "left").select("node", F.coalesce("to", "root").alias("root")), "roots")
        ends = joins.select(F.col("root").alias("a"), F.col("to").alias("a2"))
        others = joins.select(F.col("root").alias("b"), F.col("to").alias("b2"))
        left = left.join(ends, "a").join(others, "b").select(F.col("a2").alias("a"), F.col("b2").alias("b"))
        left = materialize(left.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "edges")
    names = found.groupBy("root").agg(F.min("node").alias("component"))
    return found.join(names, "root").select("node", "component")
