"""Near-duplicate documents: an exact Jaccard join of word shingles through parity sketches.

Every shingle of a document flips one bit of a sketch.  Shingles that two documents share cancel, so the
sketches differ in at most as many bits as the sets differ in shingles.  Similar sets differ in few, so when
sketches are cut into more blocks than that, at least one block is the same in both: documents meet on equal
blocks, whole sketches rule most pairs out, and the shingles themselves decide.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from sightrank.llm.arrow import map_rows
from sightrank.llm.components import components
from sightrank.llm.shingles import mixed, shingle_hashes, word_hashes
from sightrank.llm.storage import saved
from sightrank.operators.joins import broadcast_if_small

SHINGLE_WORDS = 5
MIN_PERCENT = 80
TILE = 512              # documents of a group compared with as many others in one go
BAND_RATIO = 1.5        # largest to smallest set size of a band
SPARE_BLOCKS = 1.3      # blocks of a sketch, as a multiple of those needed


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit hashes."""
    return np.unique(shingle_hashes(word_hashes(text or ""), size))


def most_different(size: int, percent: int) -> int:
    """Shingles by which a set of ``size`` can differ from any set that is ``percent`` similar to it."""
    return (100 - percent) * size // percent


def block_keys(shingles: np.ndarray, percent: int) -> Iterator[np.ndarray]:
    """Keys that a set shares with every similar one: some blocks of its sketch, per band of set sizes.

    A block is kept as the XOR of the hashes of its set bits.  If two sets differ in d bits, at most d blocks
    differ, so the fullest block that is equal in both is among the d + 1 fullest of either: only
    those are keys, and blocks that are nearly empty, and so equal in many documents, are none.
    """
    size = len(shingles)
    differ = most_different(size, percent)
    if not differ:
        return
    own = int(math.log(size) / math.log(BAND_RATIO))
    # A similar set may have up to size / similarity shingles, and so lie in a later band.
    for band in range(own, int(math.log(size * 100 // percent + 1) / math.log(BAND_RATIO)) + 1):
        blocks = int(SPARE_BLOCKS * (most_different(int(BAND_RATIO ** (band + 1)) + 1, percent) + 1)) + 1
        block = ((shingles >> np.uint64(32)) % np.uint64(blocks)).astype(np.int64)
        order = np.argsort(block, kind="stable")
        filled, first, count = np.unique(block[order], return_index=True, return_counts=True)
        content = np.bitwise_xor.reduceat(mixed(shingles[order]), first)
        keys = mixed(content + np.uint64(band * 2**32) + filled.astype(np.uint64))
        fullest = np.lexsort((filled, -count))[:differ + 1]
        if len(filled) <= differ:  # so small that an empty block may be the only equal one
            keys, fullest = np.append(keys, mixed(np.array([band + 1], np.uint64))), np.arange(len(keys) + 1)
        yield keys[fullest]


def parity_sketch(shingles: np.ndarray) -> bytes:
    """One bit for every four of a power of two of positions, set if an odd number of shingles falls on it."""
    bits = 1 << max(10, (4 * len(shingles) - 1).bit_length())
    odd = np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(bool), bitorder="little").tobytes()


def _folded(sketches: list[bytes]) -> np.ndarray:
    """Sketches at the size of the smallest: the halves of a larger one are XORed."""
    size = min(map(len, sketches))
    return np.array([np.bitwise_xor.reduce(np.frombuffer(s, np.uint64).reshape(-1, size // 8), axis=0) for s in sketches])


class Group:
    """Documents that met on a key: two tiles to compare across, or one to compare within."""

    def __init__(self, tiles: tuple, ids: tuple, sizes: tuple, sketches: tuple, labels: tuple, percent: int):
        self.tiles, self.ids, self.sizes, self.labels = map(np.array, (tiles, ids, sizes, labels))
        self.sketches, self.percent = _folded(sketches), percent

    def excess(self, i: int) -> np.ndarray:
        """By how many bits the sketch of ``i`` differs too much from each one's; above 0 they can't be similar."""
        apart = np.bitwise_count(self.sketches ^ self.sketches[i]).sum(axis=1, dtype=np.int64)
        excess = apart - (100 - self.percent) * (self.sizes + self.sizes[i]) // (100 + self.percent)
        excess[self.labels == self.labels[i]] = 1
        if self.tiles[0] != self.tiles[-1]:
            excess[self.tiles == self.tiles[i]] = 1
        return excess

    def connecting_pairs(self) -> Iterator[tuple[int, int]]:
        """As few possible pairs as connect all that are connected, the most alike first.

        Equally alike pairs are ordered by a hash, so that overlapping groups choose the same ones.
        """
        none = np.int64(1 << 20)  # weights below it stand for an excess of at most 0
        left, source = np.ones(len(self.ids), bool), np.zeros(len(self.ids), np.int64)
        best = np.full(len(self.ids), none)
        for _ in range(len(self.ids)):
            i = int(np.where(left, best, none + 1).argmin())
            if best[i] < none:
                yield tuple(sorted((int(self.ids[source[i]]), int(self.ids[i]))))
            left[i] = False
            order = mixed((self.ids ^ self.ids[i]).astype(np.uint64)) >> np.uint64(44)
            weight = self.excess(i) * none + order.astype(np.int64)
            closer = weight < best
            best[closer], source[closer] = weight[closer], i

    def all_pairs(self) -> Iterator[tuple[int, int]]:
        """All possible pairs of documents with different labels."""
        if (self.labels == self.labels[0]).all():
            return
        for i in range(len(self.ids) - 1):
            for j in np.flatnonzero(self.excess(i)[i + 1:] <= 0):
                yield tuple(sorted((int(self.ids[i]), int(self.ids[i + 1 + j]))))


def _groups(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    """Rows of a sorted partition by their first three columns."""
    held: list[tuple] = []
    for row in rows:
        if held and held[0][:3] != row[:3]:
            yield held
            held = []
        held.append(row)
    if held:
        yield held


def candidate_pairs(members: DataFrame, percent: int, connecting: bool) -> DataFrame:
    """Pairs ``(a, b)`` of all groups in ``members`` (``run, low, high, tile, id, size, sketch, label``)."""
    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        for rows_of_group in _groups(rows):
            if len(rows_of_group) > 1:
                group = Group(*list(zip(*rows_of_group))[3:], percent)
                yield from group.connecting_pairs() if connecting else group.all_pairs()

    keys = ["run", "low", "high"]
    ordered = members.repartition(*keys).sortWithinPartitions(*keys, "tile", "id")
    return map_rows(ordered.select(*keys, "tile", "id", "size", "sketch", "label"), run, "a long, b long").distinct()


def similar(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose shingle sets are ``percent`` similar, compared exactly."""
    pairs = saved(pairs)
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = map_rows(docs.select("doc_id", "text").join(broadcast_if_small(ids), "doc_id", "left_semi"),
                    lambda rows: ((doc_id, shingle_set(text, words).tobytes()) for doc_id, text in rows),
                    "doc_id long, shingles binary")
    sets = saved(sets)

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        for a, b, one, other in rows:
            one, other = np.frombuffer(one, np.uint64), np.frombuffer(other, np.uint64)
            both = len(np.intersect1d(one, other, assume_unique=True))
            if 100 * both >= percent * (len(one) + len(other) - both):
                yield a, b

    sides = [sets.select(F.col("doc_id").alias(side), F.col("shingles").alias(f"{side}_set")) for side in "ab"]
    return map_rows(pairs.join(sides[0], "a").join(sides[1], "b").select("a", "b", "a_set", "b_set"), run, "a long, b long")


def _digest(doc_id: int, shingles: np.ndarray) -> tuple[int, int, bytes | None]:
    return doc_id, len(shingles), hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = MIN_PERCENT) -> DataFrame:
    """``(doc_id, n_shingles, component_id)``: documents linked by similar shingle sets share a component.

    Sets are the distinct runs of ``words`` words between white space (a shorter text is one run), ASCII letters in
    either case.  Two documents link if their sets' intersection is at least ``percent`` of their union; a
    component is named by its smallest ``doc_id``.  Null texts and texts without words link with nothing.
    No link between different texts is missed; equal sets are joined once, and a group that is already
    connected isn't compared again.
    """
    docs = docs.select("doc_id", "text")
    known = saved(map_rows(docs, lambda rows: (_digest(doc_id, shingle_set(text, words)) for doc_id, text in rows),
                           "doc_id long, size long, digest binary"))
    sets = known.filter("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("id"))
    copies = saved(known.join(sets, "digest").filter("doc_id != id").select("doc_id"))
    different = docs.join(broadcast_if_small(copies), "doc_id", "left_anti")

    def keys(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            parts = list(block_keys(shingle_set(text, words), percent))
            if parts:
                yield doc_id, np.concatenate(parts).astype(np.int64)

    def sketches(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            shingles = shingle_set(text, words)
            yield doc_id, len(shingles), parity_sketch(shingles)

    # Documents that meet on a key; groups that many keys make alike are kept once.
    same_key = Window.partitionBy("key")
    keyed = map_rows(different, keys, "id long, keys array<long>").select("id", F.explode("keys").alias("key"))
    runs = keyed.select(
        "id", F.count(F.lit(1)).over(same_key).alias("n"),
        F.bit_xor(F.xxhash64("id")).over(same_key).alias("members")).filter("n > 1").select(
        F.xxhash64("members", "n").alias("run"), "id").distinct()
    runs = saved(runs)
    met = runs.select(F.col("id").alias("doc_id")).distinct()
    sketched = map_rows(different.join(broadcast_if_small(met), "doc_id", "left_semi"), sketches,
                        "id long, size long, sketch binary")
    place = Window.partitionBy("run")
    tiled = runs.select("run", "id", F.expr(f"(row_number() over (partition by run order by id) - 1) div {TILE}").alias("tile"),
                        F.count(F.lit(1)).over(place).alias("n"))
    tiled = tiled.select("run", "id", "tile", F.explode(F.expr(f"sequence(0L, (n - 1) div {TILE})")).alias("with"))
    members = saved(tiled.select("run", F.least("tile", "with").alias("low"), F.greatest("tile", "with").alias("high"),
                                 "tile", "id").join(sketched, "id"))

    linked = saved(similar(candidate_pairs(members.withColumn("label", F.col("id")), percent, True), docs, words, percent))
    first = components(linked)
    labelled = members.join(first.withColumnRenamed("node", "id"), "id", "left").withColumn(
        "label", F.coalesce("component", "id"))
    missed = similar(candidate_pairs(labelled, percent, False), docs, words, percent)
    final = components(linked.union(missed))

    named = sets.select("digest", "id").join(final.withColumnRenamed("node", "id"), "id", "left").select(
        "digest", F.coalesce("component", "id").alias("component"))
    return known.select("doc_id", "size", "digest").join(named, "digest", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``near_duplicates`` of all documents by 4-word shingles at 85 percent."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), 4, 85)


def one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without near duplicates of an earlier one: of each component the smallest ``doc_id`` stays."""
    kept = near_duplicates(docs).filter("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)
