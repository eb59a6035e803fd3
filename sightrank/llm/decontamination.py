"""Benchmark passages in documents: SimHash of item-sized windows, then exact similarity of their shingles."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession, functions as F

from sightrank.llm.arrow import map_rows
from sightrank.llm.shingles import LETTERS_AND_DIGITS, mixed, shingle_hashes, word_hashes
from sightrank.llm.storage import saved
from sightrank.operators.joins import broadcast_if_small

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
BITS = 256                 # of a fingerprint
RADIUS = 80                # differing bits up to which texts are compared exactly; unrelated ones differ in about 128
PAIRS = 1 << 18            # fingerprints compared in one go
PASS_CHARS = 64_000_000    # benchmark text that one pass over the documents compares


def _word_votes(words: np.ndarray) -> np.ndarray:
    """For each word and each bit of the fingerprint, +1 or -1."""
    lanes = mixed(words[:, None] + np.arange(1, BITS // 64 + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return np.unpackbits(lanes.view(np.uint8), axis=1).astype(np.int32) * 2 - 1


def window_fingerprints(words: np.ndarray, size: int) -> np.ndarray:
    """SimHash fingerprint, as bytes, of every window of ``size`` words."""
    sums = np.zeros((len(words) + 1, BITS), np.int32)
    np.cumsum(_word_votes(words), axis=0, out=sums[1:])
    return np.packbits(sums[size:] > sums[:-size], axis=1)


def similarity(one: np.ndarray, other: np.ndarray) -> float:
    """Weighted Jaccard similarity of two lists of shingles, each weighing as often as it occurs."""
    values, at = np.unique(np.concatenate([one, other]), return_inverse=True)
    a, b = np.bincount(at[:len(one)], minlength=len(values)), np.bincount(at[len(one):], minlength=len(values))
    return float(np.minimum(a, b).sum() / np.maximum(a, b).sum())


def _ranges(table: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(index in wanted, index in table)`` of all equal values; the table is sorted."""
    low, high = np.searchsorted(table, wanted, "left"), np.searchsorted(table, wanted, "right")
    count = high - low
    at = np.repeat(np.arange(len(wanted)), count)
    return at, np.arange(len(at)) - np.repeat(np.cumsum(count) - count - low, count)


class PassageIndex:
    """Benchmark items by length, each with its fingerprint and its shingles."""

    def __init__(self, items: list[tuple[int, str]]):
        self.sizes: dict[int, tuple[list[int], np.ndarray, list[np.ndarray]]] = {}
        by_size: dict[int, list[tuple]] = {}
        for item_id, text in items:
            words = word_hashes(text or "", LETTERS_AND_DIGITS)
            if len(words) >= SHINGLE_WORDS:
                by_size.setdefault(len(words), []).append(
                    (item_id, window_fingerprints(words, len(words))[0], shingle_hashes(words, SHINGLE_WORDS)))
        for size, found in sorted(by_size.items()):
            ids, prints, shingles = zip(*found)
            self.sizes[size] = list(ids), np.array(prints), list(shingles)
        # Which shingles occur in items of which length.
        pairs = [(s, np.full(len(s), size)) for size, (_, _, every) in self.sizes.items()
                 for s in [np.unique(np.concatenate(every))]]
        shingles, lengths = map(np.concatenate, zip(*pairs)) if pairs else (np.empty(0, np.uint64), np.empty(0, np.int64))
        order = np.argsort(shingles, kind="stable")
        self.shingles, self.lengths = shingles[order], lengths[order]

    def candidates(self, prints: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
        """``(window, item)`` of all windows within ``RADIUS`` bits of an item of that many words."""
        items, windows = self.sizes[size][1].view(np.uint64), prints.view(np.uint64)
        step = max(1, PAIRS // len(items))
        for low in range(0, len(windows), step):
            apart = np.bitwise_count(windows[low:low + step, None] ^ items).sum(axis=2, dtype=np.int64)
            window, item = np.nonzero(apart <= RADIUS)
            yield from zip((window + low).tolist(), item.tolist())

    def find(self, text: str) -> Iterator[tuple[int, float, int, int]]:
        """``(item_id, similarity, first word, words)`` of the best window of each item that the text holds.

        Windows that share no shingle with any item have similarity 0, so only the others are fingerprinted.
        """
        words = word_hashes(text, LETTERS_AND_DIGITS)
        if len(words) < SHINGLE_WORDS or not len(self.shingles):
            return
        shingles = shingle_hashes(words, SHINGLE_WORDS)
        place = np.minimum(np.searchsorted(self.shingles, shingles), len(self.shingles) - 1)
        known = np.flatnonzero(self.shingles[place] == shingles)
        hit, entry = _ranges(self.shingles, shingles[known])
        best: dict[int, tuple[float, int, int]] = {}
        for size in np.unique(self.lengths[entry]).tolist():
            hits, (ids, _, wanted) = known[hit[self.lengths[entry] == size]], self.sizes[size]
            for part in np.split(hits, np.flatnonzero(np.diff(hits) > 2 * size) + 1):
                low = max(0, int(part[0]) + SHINGLE_WORDS - size)
                region = words[low:int(part[-1]) + size]
                span = min(size, len(region))  # a text shorter than the item is compared whole
                for window, item in self.candidates(window_fingerprints(region, span), size):
                    at = low + window
                    alike = similarity(shingles[at:at + span - SHINGLE_WORDS + 1], wanted[item])
                    if alike >= MIN_SIMILARITY and alike > best.get(ids[item], (0,))[0]:
                        best[ids[item]] = alike, at, span
        for item_id, found in sorted(best.items()):
            yield item_id, *found


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, similarity, first_word, words)``: where documents hold benchmark items.

    A document holds an item if a window of as many words has at least 0.8 of weighted shingle similarity
    with it; the best window is given.  A document shorter than the item is one window.  Words are runs of
    letters and digits, ASCII letters in either case.  Items of fewer than five words and null texts match nothing.  The benchmark is compared in slices of a
    fixed size, so what is sent to the tasks stays small however large it is.
    """
    texts = benchmark.select("item_id", "text")
    chars = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    slices = max(1, math.ceil(chars / PASS_CHARS))

    def leaks(part: int) -> DataFrame:
        index = PassageIndex(texts.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(slices)) == part).collect())

        def run(rows: Iterator[tuple]) -> Iterator[tuple]:
            for doc_id, text in rows:
                for found in index.find(text or ""):
                    yield doc_id, *found

        return map_rows(docs.select("doc_id", "text"), run,
                        "doc_id long, item_id long, similarity double, first_word long, words long")

    return reduce(DataFrame.union, map(leaks, range(slices)))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item."""
    held = saved(benchmark_leaks(docs, benchmark).select("doc_id").distinct())
    return docs.join(broadcast_if_small(held), "doc_id", "left_anti").select(docs.columns)


def document_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``benchmark_leaks`` of all documents."""
    return benchmark_leaks(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                           spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
