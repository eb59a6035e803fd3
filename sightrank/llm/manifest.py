"""A Merkle manifest of a dataset: one digest that vouches for every row, and short proofs for single rows.

Rows are leaves, ordered within groups.  Digests pair up level by level until one remains per group, and the groups'
digests pair up in the same way to the root.  A tree is stored in blocks, each an aligned subtree of up to
``BLOCK_LEAVES`` leaves; the roots of one level's blocks are the leaves of the next level's.  Within a block, nodes lie in
van Emde Boas order: the upper half of the levels first, then each subtree below it, every part again in that order.
A path from leaf to root so touches few stretches of memory, whatever their size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from sightrank.llm.arrow import map_rows
from sightrank.llm.storage import saved
from sightrank.operators.joins import broadcast_if_small

BLOCK_LEAVES = 1024     # a power of two
ALTERED = 7             # one document of so many is altered before the check


def digest(text: str) -> str:
    """Hexadecimal SHA-256 of a text."""
    return hashlib.sha256(text.encode()).hexdigest()


def address(depth: int, index: np.ndarray, levels: int) -> np.ndarray:
    """Places in van Emde Boas order of the nodes ``index`` at a depth (root: 0) of a tree of so many levels."""
    place = np.zeros(len(index), np.int64)
    while levels > 1:
        top = levels // 2
        if depth < top:
            levels = top
            continue
        depth, levels = depth - top, levels - top
        place += (1 << top) - 1 + (index >> depth) * ((1 << levels) - 1)
        index = index & (1 << depth) - 1
    return place


def build_block(leaves: list[str], levels: int) -> list[str | None]:
    """All nodes of a block in van Emde Boas order, the root first; None where it isn't full."""
    nodes: list[str | None] = [None] * ((1 << levels) - 1)
    row = leaves
    for depth in range(levels - 1, -1, -1):
        for place, node in zip(address(depth, np.arange(len(row)), levels).tolist(), row):
            nodes[place] = node
        row = [digest("".join(row[i:i + 2])) for i in range(0, len(row), 2)]
    return nodes


def siblings(nodes: list[str | None], leaves: int) -> list[list[str]]:
    """For each leaf of a block, its siblings on the way to the block's root.

    A sibling is ``<`` or ``>``, by its side, and its digest; it is empty where a node has none.
    """
    levels = len(nodes).bit_length()
    index, steps = np.arange(leaves), []
    for depth in range(levels - 1, 0, -1):
        beside = [nodes[place] for place in address(depth, index ^ 1, levels).tolist()]
        steps.append([node and side + node or "" for side, node in zip(np.where(index & 1, "<", ">").tolist(), beside)])
        index = index >> 1
    return list(map(list, zip(*steps))) if steps else [[] for _ in range(leaves)]


def fold(leaf: str, steps: Iterable[str]) -> str:
    """The root to which a leaf and its siblings lead."""
    for step in steps:
        leaf = digest(step[1:] + leaf if step[:1] == "<" else leaf + step[1:])
    return leaf


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``place``, counted from 0 within each ``group`` in the given order, and ``size``, the group's rows.

    A range sort spreads even one huge group over all tasks; each task then needs only the number of rows before its own.
    """
    ranged = saved(rows.repartitionByRange("group", *order).sortWithinPartitions("group", *order).withColumn(
        "at", F.monotonically_increasing_id()).withColumn("part", F.shiftright("at", 33)))
    group = Window.partitionBy("group")
    before = F.sum("n").over(group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = ranged.groupBy("group", "part").agg(F.min("at").alias("start"), F.count(F.lit(1)).alias("n")).select(
        "group", "part", (F.col("start") - F.coalesce(before, F.lit(0))).alias("start"), F.sum("n").over(group).alias("size"))
    return ranged.join(broadcast_if_small(starts), ["group", "part"]).withColumn("place", F.col("at") - F.col("start")).drop(
        "at", "part", "start")


class Trees:
    """One tree of digests per group, from ``(group, place, size, node)``, as tables of blocks level by level.

    Every level has ``(group, block, blocks, leaves, nodes)``; a group is on all levels up to the one where
    it has a single block, whose first node is the group's digest.
    """

    def __init__(self, leaves: DataFrame, block_leaves: int = BLOCK_LEAVES):
        self.block_leaves, self.levels = block_leaves, []
        full = block_leaves.bit_length()

        def build(rows: Iterable[tuple]) -> Iterator[tuple]:
            for group, block, size, row in rows:
                levels = full if size > block_leaves else (size - 1).bit_length() + 1
                yield group, block, -(-size // block_leaves), len(row), build_block(row, levels)

        while not self.levels or self.levels[-1].filter("blocks > 1").limit(1).count():
            rows = leaves.groupBy("group", F.expr(f"place div {block_leaves}").alias("block")).agg(
                F.first("size").alias("size"), F.sort_array(F.collect_list(F.struct("place", "node")))["node"].alias("row"))
            self.levels.append(saved(map_rows(
                rows, build, "group string, block long, blocks long, leaves long, nodes array<string>")))
            leaves = self.levels[-1].filter("blocks > 1").select(
                "group", F.col("block").alias("place"), F.col("blocks").alias("size"), F.col("nodes")[0].alias("node"))

    def digests(self) -> DataFrame:
        """``(group, node)``: the digest of each group."""
        return reduce(DataFrame.union, [level.filter("blocks = 1").select("group", F.col("nodes")[0].alias("node"))
                                        for level in self.levels])

    def block_paths(self, above: DataFrame) -> DataFrame:
        """The lowest level's blocks with ``steps``, the siblings from the block's root up to the manifest's.

        ``above`` has ``(group, steps)`` from each group's digest upwards.
        """
        found = None
        for level in reversed(self.levels):
            blocks = level.filter("blocks = 1").join(broadcast_if_small(above), "group")
            if found is not None:
                blocks = blocks.unionByName(level.filter("blocks > 1").join(found, ["group", "block"]))
            found = self.leaf_paths(blocks).withColumnRenamed("place", "block")
        return blocks

    def leaf_paths(self, blocks: DataFrame) -> DataFrame:
        """``(group, place, steps)`` of every leaf, from blocks with ``steps``."""
        size = self.block_leaves

        def descend(rows: Iterable[tuple]) -> Iterator[tuple]:
            for group, block, leaves, nodes, steps in rows:
                for i, own in enumerate(siblings(nodes, leaves)):
                    yield group, block * size + i, own + steps

        return map_rows(blocks.select("group", "block", "leaves", "nodes", "steps"), descend,
                        "group string, place long, steps array<string>")


def check_rows(rows: DataFrame, block_leaves: int = BLOCK_LEAVES) -> DataFrame:
    """Build the manifest of ``(group, doc_id, node, found)`` and check every row against it by its siblings alone.

    ``node`` is the row's digest, and ``found`` the one it has at the check, null if that is the same.  A group's rows are
    ordered by ``doc_id``, null first, those of one id by digest.  Returns ``(doc_id, leaf, subroot, root, proof_sha256,
    folded_root, verified)``: ``subroot`` is the group's digest, ``proof_sha256`` that of the siblings up to ``root``.
    """
    rows = saved(numbered(rows, "doc_id", "node"))
    trees = Trees(rows, block_leaves)
    groups = saved(numbered(trees.digests().select(F.lit("").alias("group"), F.col("group").alias("name"), "node"), "name"))
    top = Trees(groups, block_leaves)
    root = next((row.node for row in top.digests().collect()), None)  # one row, or none without documents
    start = rows.sparkSession.createDataFrame([("", [])], "group string, steps array<string>")
    above = saved(top.leaf_paths(top.block_paths(start)).join(groups.select("place", "name", "node"), "place").select(
        F.col("name").alias("group"), "steps", F.col("node").alias("subroot")))
    members = rows.groupBy("group", F.expr(f"place div {block_leaves}").alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("place", "doc_id", "node", "found"))).alias("members"))
    blocks = trees.block_paths(above.drop("subroot")).join(members, ["group", "block"]).join(
        broadcast_if_small(above.drop("steps")), "group")

    def check(blocks: Iterable[tuple]) -> Iterator[tuple]:
        for subroot, nodes, above, ids, leaves, found in blocks:
            for doc_id, leaf, now, own in zip(ids, leaves, found, siblings(nodes, len(ids))):
                steps = own + above
                folded = fold(now or leaf, steps)
                yield doc_id, leaf, subroot, root, digest("".join(step[1:] for step in steps)), folded, folded == root

    return map_rows(blocks.select("subroot", "nodes", "steps", "members.doc_id", "members.node", "members.found"), check,
                    "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, "
                    "verified boolean")


def field(value: Column) -> Column:
    """A value as it stands in a leaf: ``-`` for null, else its length in bytes, a colon and the value."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))


def document_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The manifest of all documents by language, checked after one document of seven has another ``n_chars``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")

    def leaf(n_chars: Column) -> Column:
        return F.sha2(F.concat(*map(field, [F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text")])), 256)

    altered = (F.crc32(F.col("doc_id").cast("string")) % ALTERED == 0) & F.col("n_chars").isNotNull()
    group = F.coalesce(F.concat(F.lit("="), "lang"), F.lit("-"))  # sorts null first
    return check_rows(docs.select(group.alias("group"), "doc_id", leaf(F.col("n_chars")).alias("node"),
                                  F.when(altered, leaf(F.col("n_chars") + 1)).alias("found")))
