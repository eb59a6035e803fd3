"""Ranked search for the words of queries in all documents, exact to the last place.

Documents are indexed in segments.  A document's score for a term depends on how often it has the term and on its
length alone, which enters as a whole number, the normaliser.  So the documents of a segment are grouped by equal
normaliser into strata, and a stratum's postings by frequency: one table of impacts, one per frequency, serves a whole
stratum.  The highest impact of each query term bounds what a stratum can hold; strata are visited from the highest
bound down, until none can reach the documents already found.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from sightrank.llm.arrow import map_rows
from sightrank.llm.shingles import LETTERS_AND_DIGITS, word_hashes
from sightrank.llm.storage import saved

RESULTS = 20
SEGMENT_POSTINGS = 2_000_000
PASS_CHARS = 16_000_000     # query text that one pass over the documents answers


def term_weight(documents: int, holding: int) -> int:
    """What an occurrence of a term counts for, by how many of all documents hold it."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def normaliser(lengths: np.ndarray, documents: int, terms: int) -> np.ndarray:
    """100 for documents of mean length, and 25 less the part that varies with it."""
    return 75 + 25 * lengths * documents // terms


def impact(frequency: np.ndarray, norm: np.ndarray) -> np.ndarray:
    """How much a term weighs in a document by its occurrences there; it nears a million."""
    return 1_000_000_000 * frequency // (1000 * frequency + 12 * norm)


def stretches(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All indices from each start up to its end, one stretch after the other."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def index_documents(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """Segments of an index of the given ``terms`` (sorted hashes) over ``docs`` (``doc_id``, ``text``).

    Each row has ``documents`` with at least one word and their ``words``; for those that hold a term, ``ids`` and
    ``lengths`` in words, shortest first; and the postings ``term``, ``doc`` (places in ``terms`` and ``ids``) and ``times``.
    """
    def segment(held: list[tuple], documents: int, words: int) -> tuple:
        order = sorted(range(len(held)), key=lambda i: held[i][1])
        rows = [held[i] for i in order]
        counts = [len(row[2]) for row in rows]
        empty = [np.empty(0, np.int64)]
        return (documents, words, [row[0] for row in rows], [row[1] for row in rows],
                np.concatenate(empty + [row[2] for row in rows]), np.repeat(np.arange(len(rows)), counts),
                np.concatenate(empty + [row[3] for row in rows]))

    def run(rows: Iterable[tuple]) -> Iterator[tuple]:
        held, documents, words, postings = [], 0, 0, 0
        for doc_id, text in rows:
            found = word_hashes(text or "", LETTERS_AND_DIGITS)
            if not len(found):
                continue
            documents, words = documents + 1, words + len(found)
            place = np.searchsorted(terms, found)
            place = place[terms[np.minimum(place, len(terms) - 1)] == found] if len(terms) else place[:0]
            if len(place):
                held.append((doc_id, len(found), *np.unique(place, return_counts=True)))
                postings += len(held[-1][2])
            if postings >= SEGMENT_POSTINGS:
                yield segment(held, documents, words)
                held, documents, words, postings = [], 0, 0, 0
        yield segment(held, documents, words)

    return map_rows(docs.select("doc_id", "text"), run, "documents long, words long, ids array<long>, lengths array<long>, "
                    "term array<int>, doc array<int>, times array<int>")


class Segment:
    """One segment's postings by stratum, term and frequency, with their impacts."""

    def __init__(self, ids, lengths, term, doc, times, n_terms: int, documents: int, words: int):
        term, doc, times = (np.array(column, np.int64) for column in (term, doc, times))
        self.ids, self.n_terms = np.array(ids, np.int64), n_terms
        norms, first, stratum = np.unique(normaliser(np.array(lengths, np.int64), documents, words),
                                          return_index=True, return_inverse=True)
        self.edges = np.append(first, len(ids))
        key = stratum[doc] * n_terms + term
        order = np.lexsort((times, key))
        self.key, self.doc = key[order], doc[order]
        # Impacts depend on stratum and frequency only: each is computed once.
        pairs, place = np.unique(stratum[doc[order]] << 32 | times[order], return_inverse=True)
        self.impacts = impact(pairs & (1 << 32) - 1, norms[pairs >> 32])[place]

    def search(self, terms: np.ndarray, weights: np.ndarray, least: int, results: int) -> tuple[np.ndarray, np.ndarray]:
        """``(scores, ids)`` of all documents that may be among the best, none of them below ``least``."""
        strata = len(self.edges) - 1
        keys = np.arange(strata)[:, None] * self.n_terms + terms
        starts, ends = np.searchsorted(self.key, keys, "left"), np.searchsorted(self.key, keys, "right")
        highest = np.where(ends > starts, self.impacts[np.maximum(ends, 1) - 1], 0) if len(self.key) else np.zeros_like(keys)
        bounds = highest @ weights
        scores, ids = np.empty(0, np.int64), np.empty(0, np.int64)
        for stratum in np.argsort(-bounds, kind="stable").tolist():
            if bounds[stratum] < least:
                break
            first, sizes = self.edges[stratum], ends[stratum] - starts[stratum]
            at = stretches(starts[stratum], ends[stratum])
            total = np.zeros(self.edges[stratum + 1] - first, np.int64)
            np.add.at(total, self.doc[at] - first, self.impacts[at] * np.repeat(weights, sizes))
            good = np.flatnonzero(total >= least)
            scores, ids = np.append(scores, total[good]), np.append(ids, self.ids[first + good])
            if len(scores) > results:
                scores, ids = best(scores, ids, results)
                least = max(least, int(scores[-1]))
        return scores, ids


def best(scores: np.ndarray, ids: np.ndarray, results: int) -> tuple[np.ndarray, np.ndarray]:
    """The highest scores, equal ones by ascending id."""
    order = np.lexsort((ids, -scores))[:results]
    return scores[order], ids[order]


def rank_documents(docs: DataFrame, queries: DataFrame, results: int = RESULTS) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: for each query the documents that score highest for its words.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and ``text``.  Words are runs of ASCII letters and
    digits and of all characters beyond ASCII, ASCII letters in either case.  Rare words count for more; a word's
    further occurrences in a document count for less and less, also by the document's length.  Documents without any word
    of a query aren't listed, and equal scores rank by ``doc_id``.  Rows without an id are left out, and of several
    texts of one ``item_id`` the last in order is asked for.  Queries are answered in slices of a fixed size, so what is sent
    to the tasks stays small however many there are.
    """
    docs = docs.select("doc_id", "text").filter("doc_id is not null")
    queries = saved(queries.filter("item_id is not null").groupBy("item_id").agg(F.max("text").alias("text")))
    slices = max(1, math.ceil((queries.agg(F.sum(F.length("text"))).first()[0] or 0) / PASS_CHARS))

    def answers(part: int) -> DataFrame:
        asked = {item_id: Counter(word_hashes(text or "", LETTERS_AND_DIGITS).tolist()) for item_id, text in
                 queries.filter(F.pmod(F.xxhash64("item_id"), F.lit(slices)) == part).collect()}
        terms = np.array(sorted(set().union(*asked.values())), np.uint64)
        index = saved(index_documents(docs, terms))
        documents, words = index.agg(F.sum("documents"), F.sum("words")).first()
        holding = dict(index.select(F.explode("term").alias("term")).groupBy("term").count().collect())
        weight = np.array([term_weight(documents or 0, holding.get(i, 0)) for i in range(len(terms))], np.int64)
        items = []
        for item_id, counts in asked.items():
            place = np.searchsorted(terms, np.array(list(counts), np.uint64))
            items.append((item_id, place, weight[place] * np.array(list(counts.values()), np.int64)))

        def run(rows: Iterable[tuple]) -> Iterator[tuple]:
            found = {item_id: (np.empty(0, np.int64), np.empty(0, np.int64)) for item_id, _, _ in items}
            for row in rows:
                segment = Segment(*row, len(terms), documents, words)
                for item_id, place, weights in items:
                    scores, ids = found[item_id]
                    least = int(scores[-1]) if len(scores) == results else 1
                    more, more_ids = segment.search(place, weights, least, results)
                    found[item_id] = best(np.append(scores, more), np.append(ids, more_ids), results)
            for item_id, (scores, ids) in found.items():
                yield from ((item_id, doc_id, score) for score, doc_id in zip(scores.tolist(), ids.tolist()))

        segments = index.filter(F.size("ids") > 0).select("ids", "lengths", "term", "doc", "times")
        return map_rows(segments, run, "item_id long, doc_id long, score long")

    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return reduce(DataFrame.union, map(answers, range(slices))).withColumn("rank", F.row_number().over(order)).filter(
        F.col("rank") <= results).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 documents that score highest for each benchmark item."""
    return rank_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
