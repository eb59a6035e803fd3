import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from sightrank.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranking(docs, queries, results=20):
    counted = [(doc_id, Counter(terms(text))) for doc_id, text in docs if doc_id is not None and terms(text)]
    n_docs, n_all = len(counted), sum(sum(c.values()) for _, c in counted)
    holding = Counter(term for _, c in counted for term in c)
    found = []
    for item_id, text in queries:
        scored = []
        for doc_id, c in counted:
            m = 75 + 25 * sum(c.values()) * n_docs // n_all
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                        * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text))
            if score > 0:
                scored.append((-score, doc_id))
        found += [(item_id, i + 1, doc_id, -score) for i, (score, doc_id) in enumerate(sorted(scored)[:results])]
    return found


@pytest.mark.parametrize("slices", [1, 3])
def test_equals_a_plain_ranking(documents, spark, monkeypatch, slices):
    draw = random.Random(8)
    words = [f"w{int(draw.paretovariate(0.6))}" for _ in range(3000)] + ["É", "Common", "COMMON"] * 200
    rows = [(i * 7 % 997, draw.choice(" -\n").join(draw.choice(words) for _ in range(int(draw.paretovariate(0.7) * 4) % 400)))
            for i in range(500)]
    rows += [(5000 + i, rows[3][1]) for i in range(40)]  # copies share a score
    rows += [(6000, None), (6001, ""), (6002, "..."), (None, "w1 w2"), (rows[3][0], rows[3][1])]
    queries = [(i, " ".join(draw.choice(words) for _ in range(draw.choice([1, 3, 12, 40])))) for i in range(25)]
    queries += [(90, rows[3][1] or "w1"), (91, None), (92, ""), (93, "unknown words"), (94, "common common")]
    if slices > 1:
        monkeypatch.setattr(ranked_search, "PASS_CHARS", sum(len(text or "") for _, text in queries) // slices)
    table = spark.createDataFrame(queries + [queries[0], (None, "w1")], "item_id long, text string").selectExpr("*", "1 rank")
    found = ranked_search.rank_documents(documents(rows, "score rank item_id term"), table).collect()
    assert sorted(map(tuple, found)) == plain_ranking(rows, queries)


def test_strata_are_left_out_only_if_they_can_hold_nothing_better():
    draw = np.random.default_rng(4)
    n_docs, n_terms = 400, 30
    lengths = np.sort(draw.integers(1, 500, n_docs))
    doc = np.repeat(np.arange(n_docs), 8)
    term = np.concatenate([draw.choice(n_terms, 8, replace=False) for _ in range(n_docs)])
    times = draw.geometric(0.3, len(doc))
    segment = ranked_search.Segment(np.arange(n_docs), lengths, term, doc, times, n_terms, n_docs, int(lengths.sum()))
    asked, weights = np.array([2, 5, 11]), np.array([900, 30, 4000])
    weight = np.zeros(n_terms, np.int64)
    weight[asked] = weights
    scores = np.zeros(n_docs, np.int64)
    norms = ranked_search.normaliser(lengths, n_docs, int(lengths.sum()))
    np.add.at(scores, doc, weight[term] * ranked_search.impact(times, norms[doc]))
    found = ranked_search.best(*segment.search(asked, weights, 1, 10), 10)
    assert [list(column) for column in found] == [list(column) for column in ranked_search.best(scores, np.arange(n_docs), 10)]


def test_no_documents_or_queries(documents, spark):
    queries = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert ranked_search.rank_documents(documents([]), queries).collect() == []
    assert ranked_search.rank_documents(documents([(1, "a b")]), queries.limit(0)).collect() == []
