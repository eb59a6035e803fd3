import hashlib
import zlib

import numpy as np
import pytest

from sightrank.llm import manifest


def sha(*parts) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(row: list[str]) -> tuple[str, list[list[tuple[bool, str]]]]:
    """Root of a row of digests, and of each the siblings with the side they stand on, level by level."""
    steps, at = [[] for _ in row], list(range(len(row)))
    while len(row) > 1:
        for path, i in zip(steps, at):
            if i ^ 1 < len(row):
                path.append((i & 1 == 1, row[i ^ 1]))
            else:
                path.append((False, ""))
        row, at = [sha(*row[i:i + 2]) for i in range(0, len(row), 2)], [i // 2 for i in at]
    return row[0], steps


def plain_manifest(rows):
    """``rows`` of (doc_id, source, lang, n_chars, text)."""
    def leaf(values):
        return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])

    by_lang = {}
    for row in rows:
        by_lang.setdefault(row[2], []).append(row)
    langs = sorted(by_lang, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {}
    for lang in langs:
        by_lang[lang].sort(key=lambda row: (row[0] is not None, row[0], leaf(row)))
        trees[lang] = plain_tree([leaf(row) for row in by_lang[lang]])
    root, top = plain_tree([trees[lang][0] for lang in langs])
    found = []
    for lang, above in zip(langs, top):
        for row, own in zip(by_lang[lang], trees[lang][1]):
            now = leaf(row)
            if row[0] is not None and zlib.crc32(str(row[0]).encode()) % 7 == 0 and row[3] is not None:
                now = leaf((*row[:3], row[3] + 1, row[4]))
            for left, node in own + above:
                now = sha(node, now) if left else sha(now, node)
            found.append((row[0], leaf(row), trees[lang][0], root, sha(*[node for _, node in own + above]), now, now == root))
    return found


@pytest.mark.parametrize("levels", range(1, 12))
def test_every_node_has_its_own_place(levels):
    places = np.concatenate([manifest.address(depth, np.arange(1 << depth), levels) for depth in range(levels)])
    assert sorted(places.tolist()) == list(range((1 << levels) - 1))
    assert places[0] == 0


def test_subtrees_of_half_the_height_lie_together():
    # Six levels: the upper three first, then eight subtrees of three levels each.
    assert sorted(np.concatenate([manifest.address(d, np.arange(1 << d), 6) for d in range(3)]).tolist()) == list(range(7))
    for subtree in range(8):
        places = [manifest.address(3 + d, (subtree << d) + np.arange(1 << d), 6) for d in range(3)]
        assert sorted(np.concatenate(places).tolist()) == list(range(7 + 7 * subtree, 14 + 7 * subtree))


@pytest.mark.parametrize("block_leaves", [4, 1024])
def test_equals_a_plain_tree(spark, tmp_path, monkeypatch, block_leaves):
    rows = [(i * 37 % 101, "ab"[i % 2], "en" if i % 3 else None, i, f"é text {i}") for i in range(60)]
    rows += [(500, None, "de", None, None), (501, "", "", 0, ""), (7, "a", "en", 1, "twice"), (7, "a", "en", 1, "twice"),
             (None, "a", "en", 3, "no id")]
    table = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    table.selectExpr("*", "'x' node", "1 place", "2 size", "'y' `group`").write.parquet(f"{tmp_path}/documents.parquet")
    check = manifest.check_rows
    monkeypatch.setattr(manifest, "check_rows", lambda leaves: check(leaves, block_leaves))
    found = [tuple(r) for r in manifest.document_manifest(spark, str(tmp_path)).collect()]
    assert sorted(found, key=str) == sorted(plain_manifest(rows), key=str)
    assert {r[-1] for r in found} == {True, False}


def test_one_row_and_no_rows(spark):
    rows = spark.createDataFrame([("=en", 1, "ab", None)], "group string, doc_id long, node string, found string")
    assert [tuple(r) for r in manifest.check_rows(rows).collect()] == [(1, "ab", "ab", "ab", sha(), "ab", True)]
    assert manifest.check_rows(rows.limit(0)).collect() == []
