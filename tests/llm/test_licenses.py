import random
import re

import pytest

from sightrank.llm import licenses
from sightrank.llm.licenses import ASK, FREE, NOTICE, SHARE_ALL, SHARE_CHANGES


@pytest.mark.parametrize("expression, labels, asks", [
    ("MIT", ["mit"], NOTICE),
    ("GPL-2.0-or-later OR MIT */", ["gpl", "mit"], NOTICE),
    ("GPL-2.0+ AND MIT", ["gpl", "mit"], SHARE_ALL),
    ("MIT OR GPL-2.0-only AND CC-BY-NC-4.0", ["mit", "gpl", "cc-by-nc"], NOTICE),
    ("(MIT OR GPL-2.0-only) AND LGPL-2.1-only", ["mit", "gpl", "lgpl"], SHARE_CHANGES),
    ("GPL-2.0-only WITH Classpath-exception-2.0 AND 0BSD", ["gpl", "bsd"], SHARE_CHANGES),
    ("((Unlicense) or (LicenseRef-mine", ["unlicense", "other"], FREE),
    ("MIT OR", ["mit"], NOTICE),
    ("MIT AND ((", ["mit"], NOTICE),
    ("MIT and more words follow", ["mit", "other"], ASK),
    ("MIT) OR GPL-3.0", ["mit"], NOTICE),
])
def test_expressions(expression, labels, asks):
    assert licenses.evaluate(expression.encode()) == (labels, asks)


@pytest.mark.parametrize("expression", ["", "*/", "OR MIT", ")", "(("])
def test_no_expression(expression):
    assert licenses.evaluate(expression.encode()) is None


def test_every_tag_has_its_own_expression():
    n_words, found = licenses.notices("é SPDX-License-Identifier: MIT x spdx license identifier\nSPDX-License-Identifier=GPL-2.0 " * 3)
    assert (n_words, [(p["word"], p["labels"]) for p in found]) == (45, [(i * 15 + at, [label]) for i in range(3) for at, label in (
        (1, "mit"), (9, "gpl"))])


def test_names_equal_a_plain_search():
    draw = random.Random(2)
    parts = ["MIT", "mit", "License", "apache", "general", "public", "é", "x", "Licensé"]
    for _ in range(200):
        text = "".join(draw.choice(parts) + draw.choice([" ", "-", "\n", ", ", "  ", ""]) for _ in range(40))
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        wanted = sorted((i, label) for phrase, label in licenses.NAMES.items() for i in range(len(words))
                        if words[i:i + len(phrase.split())] == phrase.split())
        n_words, found = licenses.notices(text)
        assert n_words == len(words)
        assert sorted((p["word"], p["labels"][0]) for p in found if p["kind"] == "name") == wanted


def test_every_document_has_a_row(documents, spark, tmp_path):
    texts = ["MIT License, MIT license", "/* SPDX-License-Identifier: (MIT OR Apache-2.0)\n */ x", None, "", "...",
             "Lesser General Public License", "Licensed under CC BY-NC 4.0.", "word " * 300_000 + "apache license", "mit licenses"]
    rows = [(i, text) for i, text in enumerate(texts)] + [(5, texts[5])]
    documents(rows, "notices score labels").write.parquet(f"{tmp_path}/documents.parquet")
    found = licenses.license_labels(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [tuple(r)[:8] for r in found] == [
        (0, 4, 2, 0, 2, "mit", "mit", NOTICE), (1, 9, 0, None, None, "", "apache,mit", NOTICE),
        (2, 0, 0, None, None, "", "", 0), (3, 0, 0, None, None, "", "", 0), (4, 0, 0, None, None, "", "", 0),
        *[(5, 4, 1, 1, 1, "gpl", "gpl,lgpl", SHARE_ALL)] * 2, (6, 7, 0, None, None, "", "cc-by,cc-by-nc", ASK),
        (7, 300_002, 1, 300_000, 300_000, "apache", "apache", NOTICE), (8, 2, 0, None, None, "", "", 0)]
    assert licenses.find_licenses(documents([])).collect() == []
