"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from sightrank.llm.storage import saved


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.pmod(F.xxhash64("a", "b"), F.lit(2**31)))).first())


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` of every node in ``links`` (``a``, ``b``), the component being its smallest node.

    Alternates two steps until nothing changes: every node hangs its larger neighbours on the smallest one
    it knows, then all its smaller ones.  Each step shuffles links only, and a node's links are reduced to
    their minimum before they meet.
    """
    a, b = F.col("a"), F.col("b")
    edges = saved(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter(a != b).distinct())
    state = _state(edges)
    while state[0]:
        both = edges.union(edges.select(b.alias("a"), a.alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = edges.select(b.alias("a"), a.alias("b")).join(smallest, "a").select(
            F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("m"))
        after = larger.join(smallest, "a").select(F.when(b == F.col("m"), a).otherwise(b).alias("a"), F.col("m").alias("b"))
        edges = saved(after.filter(a != b).distinct())
        if (now := _state(edges)) == state:
            break
        state = now
    return edges.groupBy(a.alias("node")).agg(F.min("b").alias("component")).union(
        edges.select(b.alias("node"), b.alias("component")).distinct())
