import hashlib
import math

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sightrank.functions import digests
from sightrank.functions.digests import first_64_bits, with_endings
from sightrank.operators import generate as gen
from sightrank.plans import generators as q

from .oracle import assert_same_rows

CASES = [
    (q.gen_skewed_keys, q.GEN_SKEWED_KEYS_SQL),
    (q.gen_duplicate_ids, q.GEN_DUPLICATE_IDS_SQL),
    (q.gen_detections, q.GEN_DETECTIONS_SQL),
    (q.gen_locations, q.GEN_LOCATIONS_SQL),
    (q.gen_item_ranks, q.GEN_ITEM_RANKS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql(spark, sf0001, query, sql):
    assert_same_rows(query(spark, sf0001), sf0001, sql)


def test_same_rows_at_any_parallelism(spark):
    a = gen.detections_like(spark, 2000, 3, seed=5, partitions=1).collect()
    b = gen.detections_like(spark, 2000, 3, seed=5, partitions=7).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_detections_like_shape(spark):
    n = 1001
    rows = gen.detections_like(spark, n, 3, seed=1).collect()
    assert len(rows) == n
    assert sum(r.geographical_location_oid == gen.HOT_KEY for r in rows) == n // 2
    assert len({r.detection_oid for r in rows}) <= n - 3
    assert len({r.item_name for r in rows}) <= n - 3
    assert all(len(r.item_name) == 12 and r.item_name.isalnum() and r.item_name.isascii() for r in rows)
    with pytest.raises(ValueError):
        gen.detections_like(spark, 3, 3, seed=1)


def test_duplicate_ids_distinct_count_near_expectation(spark):
    n, cut = 100_000, 1000
    p = n - cut
    distinct = gen.duplicate_ids(spark, n, cut, seed=3).select("detection_oid").distinct().count()
    e = p * (1 - (1 - 1 / p) ** n)
    assert distinct <= p
    assert abs(distinct - e) <= max(0.01 * e, 4 * math.sqrt(e))


def test_locations_like_unique_with_hot_key(spark):
    rows = gen.locations_like(spark, 300, seed=2).collect()
    ids = [r.geographical_location_oid for r in rows]
    assert len(set(ids)) == 300 and gen.HOT_KEY in ids
    assert all(len(r.geographical_location) == 500 for r in rows)


def test_sample_tables_join_and_skew(spark, scratch):
    det_path, loc_path = q.write_sample_tables(spark, scratch, rows=20_000, locations=50, hot_share=0.5)
    det, loc = spark.read.parquet(det_path), spark.read.parquet(loc_path)
    assert det.count() == 20_000
    assert det.where(F.col("geographical_location_oid") == gen.HOT_KEY).count() >= 10_000
    assert det.join(loc, "geographical_location_oid", "left_anti").count() == 0
    assert det.select("detection_oid").distinct().count() < 20_000


def test_text_is_drawn_from_the_digest_of_each_position(spark):
    tag = "a-tag-so-long-that-with-the-index-it-fills-a-block"
    for tag, length in (("name", 12), (tag, 3), (tag * 2, 2)):
        rows = spark.range(0, 1200, 70).select("id", gen.draw_text(5, tag, F.col("id"), length)).collect()
        for i, text in rows:
            digests = [hashlib.md5(f"5:{tag}:{i}:{k}".encode()).hexdigest() for k in range(length)]
            assert text == "".join(gen.ALPHANUMERIC[int(digest[:15], 16) % 62] for digest in digests)


TABLES_WITH_TEXT = {
    "item ranks": lambda spark: gen.item_ranks_like(spark, 10, 1),
    "detections": lambda spark: gen.detections_like(spark, 10, 3, 1),
    "sample detections": lambda spark: gen.sample_tables(spark, 2000, 10, 1)[0],
}


@pytest.mark.parametrize("name", TABLES_WITH_TEXT)
def test_text_is_drawn_for_many_rows_at_once(spark, name):
    plan = TABLES_WITH_TEXT[name](spark)._jdf.queryExecution().optimizedPlan().toString()
    assert "ArrowEvalPython" in plan and "transform(" not in plan


@pytest.mark.parametrize("name", TABLES_WITH_TEXT)
def test_numbers_are_drawn_for_many_rows_at_once(spark, name):
    plan = TABLES_WITH_TEXT[name](spark)._jdf.queryExecution().optimizedPlan().toString()
    assert "conv(" not in plan and "md5(" not in plan


def test_digests_of_texts_of_any_length():
    texts = ["é" * (size % 2) + "x" * size for size in (0, 1, 40, 54, 55, 56, 63, 64, 118, 119, 120, 200)]
    wanted = [int(hashlib.md5(text.encode()).hexdigest()[:16], 16) for text in texts]
    assert first_64_bits(pa.array(texts)).tolist() == wanted
    assert first_64_bits(pa.array([], "string")).tolist() == []


def test_rows_that_share_an_index_are_drawn_once(monkeypatch):
    drawn = []
    monkeypatch.setattr(gen, "first_64_bits", lambda texts: drawn.append(len(texts)) or first_64_bits(texts))
    names = gen._texts(7, "item", pa.array([3, 1, 3, 3, 1]), 4).to_pylist()
    assert names[0] == names[2] == names[3] != names[1] == names[4]
    assert drawn == [2] * 4


@pytest.mark.parametrize("sizes", [(0, 3, 17, 3), (8, 8), (52, 5), (53, 60, 130), ()])
def test_digests_of_texts_with_endings(sizes):
    texts, endings = ["x" * size for size in sizes], [":1", ":23", ""]
    found = [first_64_bits(messages).tolist() for messages in with_endings(pa.array(texts, "string"), endings)]
    assert found == [[int(hashlib.md5((text + ending).encode()).hexdigest()[:16], 16) for text in texts] for ending in endings]


def test_the_start_of_all_characters_of_a_text_is_laid_out_once(monkeypatch):
    laid_out, padded = [], digests._padded
    monkeypatch.setattr(digests, "_padded", lambda texts, width: laid_out.append(len(texts)) or padded(texts, width))
    gen._texts(7, "item", pa.array(range(3000, 5000)), 100)
    assert sum(laid_out) == 2000 + 100  # the texts, and the ending of each character
