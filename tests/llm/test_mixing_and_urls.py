import numpy as np
import pytest
from pyspark.sql import functions as F

from sightrank.llm import mixing, url_rules


@pytest.mark.parametrize("size", [1, 2, 3, 17, 64, 1000])
def test_permutation_reaches_every_index_once(size):
    assert sorted(mixing.permuted(np.arange(size), size, 5).tolist()) == list(range(size))


def test_targets_are_capped_and_the_rest_is_shared():
    assert mixing.target_words([100, 100, 100], [1, 2, 3]) == pytest.approx([50, 100, 150])
    assert mixing.target_words([10, 1000, 1000], [1, 2, 3]) == pytest.approx([30, 792, 1188])
    assert mixing.target_words([0, 10], [1, 1]) == pytest.approx([0, 10])
    assert mixing.target_words([], []) == []


def test_shard_counts_add_up_to_the_slots():
    slots = np.array([1000, 37, 0, 5000])
    shards = [mixing.shard_counts(i, slots, 64, 1) for i in range(-(-int(slots.sum()) // 64))]
    assert sum(count for count, _ in shards).tolist() == slots.tolist()
    assert all(count.sum() == 64 for count, _ in shards[:-1])
    before = np.cumsum([np.zeros(4, int)] + [count for count, _ in shards], axis=0)
    assert all((start == want).all() for (_, start), want in zip(shards, before))


def test_mix_comes_near_its_targets_and_repeats_itself(documents):
    rows = [(i, " ".join(["w"] * (i * 7 % 90)), "en", ["b", "a", None][min(i % 5, 2)]) for i in range(600)] + [(900, None), (901, "")]
    docs = documents(rows, "size block target")
    found = {r.doc_id: r for r in mixing.mixed_documents(docs).collect()}
    assert len(found) == len(rows) and found[900].size == found[901].size == found[900].taken == 0
    for source, weight in (("a", 1), ("b", 2), (None, 3)):
        part = [found[row[0]] for row in rows if (row[3] if len(row) > 3 else "a") == source]
        size = sum(r.size for r in part)
        assert {r.source_size for r in part} == {size}
        assert sum(r.taken for r in part) == pytest.approx(part[0].target, rel=0.05)
        assert all(r.taken <= 3 * r.size for r in part)
    assert {r.doc_id: r for r in mixing.mixed_documents(docs).collect()} == found
    assert mixing.mixed_documents(documents([])).collect() == []


def test_blocks_hold_the_words_that_the_mix_takes(documents):
    docs = documents([(i, " ".join(f"d{i}w{j}" for j in range(50 + i)), "en", "ab"[i % 2]) for i in range(60)])
    taken = {r.doc_id: r.taken for r in mixing.mixed_documents(docs).collect()}
    blocks = mixing.mixed_blocks(docs).collect()
    words = [word for block in blocks for word in block.text.split()]
    assert all(len(block.text.split()) <= mixing.BLOCK_WORDS for block in blocks)
    assert {i: sum(word.startswith(f"d{i}w") for word in words) for i in taken} == taken
    assert len({(block.shard, block.slot) for block in blocks}) == len(blocks)


def pages(spark, urls):
    return spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("tokens", F.lit("x"))


def test_host_path_and_listed_rules(spark):
    urls = {
        "http://A.Example.ORG/es/1?x=/fr/#y": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "https://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
        "https://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "x://www.a.com/fr/": ("www.a.com", "/fr/", "com/fr/", "allow"),
        "x://a.com/de/b/": ("a.com", "/de/b/", "com/de/", "block"),
        "x://example.org": ("example.org", "", None, None),
        "x://a.com?/fr/": ("a.com", "", None, None),
        "/relative/path": ("", "", None, None),
        None: ("", "", None, None),
    }
    found = {r.page_id: r for r in url_rules.judge_urls(pages(spark, list(urls))).collect()}
    for i, (host, path, rule, verdict) in enumerate(urls.values()):
        assert (found[i].host, found[i].path, found[i].rule) == (host, path, rule)
        assert found[i].verdict in ((verdict,) if verdict else ("allow", "block"))


def test_mined_rules_judge_other_hosts(spark):
    urls = [f"http://h{i}.com/de/shop/{i}" for i in range(50)] + [f"http://g{i}.org/fr/news/{i}" for i in range(50)]
    found = url_rules.judge_urls(pages(spark, urls + ["http://x.net/de/shop/1", "http://x.net/fr/news/1", "http://x.net/q"])).collect()
    assert [r.verdict for r in sorted(found)[100:]] == ["block", "allow", "allow"]


def test_no_pages(spark):
    assert url_rules.judge_urls(pages(spark, ["x"]).limit(0)).collect() == []
