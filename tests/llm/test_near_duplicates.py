import random

import pytest

from sightrank.llm import near_duplicates as nd


def brute_components(texts: dict, words: int, percent: int) -> dict:
    sets = {}
    for doc_id, text in texts.items():
        w = (text or "").encode().lower().split()
        sets[doc_id] = {tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set()
    label = {d: d for d in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if label[a] < label[b] and sets[a] and sets[b]:
                    both = len(sets[a] & sets[b])
                    if 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                        label[b], changed = label[a], True
    return {d: (len(sets[d]), label[d]) for d in sets}


@pytest.mark.parametrize("words, percent", [(4, 85), (5, 80)])
def test_equals_brute_force_on_copies_with_edits(documents, words, percent):
    draw = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)]
    rows, doc_id = [], 0
    for length in (1, 3, 4, 6, 9, 14, 25, 60, 150, 400):
        base = [draw.choice(vocabulary) for _ in range(length)]
        for edits in (0, 0, 1, 1, 2, 3, length // 12, length // 8):
            text = list(base)
            for _ in range(edits):
                text[draw.randrange(length)] = draw.choice(vocabulary)
            rows.append((doc_id, " ".join(text)))
            doc_id += 1
    rows += [(1000, None), (1001, ""), (1002, " \n\t"), (1003, "W1  W2\nw3"), (1004, "w1 w2 w3")]
    found = nd.near_duplicates(documents(rows, "id key run size digest label tile"), words, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_components(dict(rows), words, percent)
    assert len(found) == len(rows)


def test_large_group_in_several_tiles_is_connected(documents, monkeypatch):
    monkeypatch.setattr(nd, "TILE", 7)
    base = [f"w{i}" for i in range(80)]
    rows = [(i, " ".join(base[:i] + ["x"] + base[i + 1:])) for i in range(40)]
    assert {r.component_id for r in nd.near_duplicates(documents(rows)).collect()} == {0}


def test_empty_table(documents):
    assert nd.near_duplicates(documents([])).collect() == []


def test_one_of_each_group_stays(documents):
    text = " ".join(f"w{i}" for i in range(50))
    kept = nd.one_of_each(documents([(4, text), (2, text), (3, text + " more"), (9, "other words"), (10, None)]))
    assert sorted(r.doc_id for r in kept.collect()) == [2, 9, 10]
