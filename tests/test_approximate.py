import math

import pytest

from sightrank.plans import approximate as q
from sightrank.plans.sql import COUNTS_CTE, SURVIVORS_CTE

from .oracle import duck


def _exact(folder, sql):
    return duck(folder).execute(sql).fetchall()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_distinct_estimates_within_five_percent(spark, request, folder):
    path = request.getfixturevalue(folder)
    items = dict(_exact(path, "SELECT geographical_location_oid, count(DISTINCT item_name) FROM detections GROUP BY 1"))
    ids = dict(_exact(path, "SELECT geographical_location_oid, count(DISTINCT detection_oid) FROM detections GROUP BY 1"))
    got_items = {r[0]: r[1] for r in q.approx_distinct_items_per_location(spark, path).collect()}
    got_ids = {r[0]: r[1] for r in q.approx_distinct_detections_per_location(spark, path).collect()}
    assert set(got_items) == set(items) and set(got_ids) == set(ids)
    assert all(abs(got_items[k] - v) <= 0.05 * v for k, v in items.items())
    assert all(abs(got_ids[k] - v) <= 0.05 * v for k, v in ids.items())


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_sketch_never_undercounts(spark, request, folder):
    path = request.getfixturevalue(folder)
    exact = {(a, b): c for a, b, c in _exact(path, f"WITH {COUNTS_CTE} SELECT * FROM counts")}
    total = sum(exact.values())
    got = {(r[0], r[1]): r[2] for r in q.approx_item_counts_sketch(spark, path).collect()}
    assert set(got) == set(exact)
    assert all(got[p] >= c for p, c in exact.items())
    close = sum(1 for p, c in exact.items() if got[p] <= c + 0.0005 * total)
    assert close >= 0.99 * len(exact)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_top_items_bounds(spark, request, folder):
    path = request.getfixturevalue(folder)
    exact = {(a, b): c for a, b, c in _exact(path, f"WITH {COUNTS_CTE} SELECT * FROM counts")}
    total = sum(exact.values())
    c10 = sorted(exact.values(), reverse=True)[9]
    rows = q.approx_top_items_global(spark, path).collect()
    assert len(rows) <= 10 and [r.item_rank for r in rows] == list(range(1, len(rows) + 1))
    for r in rows:
        assert abs(r.estimated_count - exact[(r.geographical_location_oid, r.item_name)]) <= 0.001 * total
    got = {(r.geographical_location_oid, r.item_name) for r in rows}
    assert all(p in got for p, c in exact.items() if c >= c10 + 0.002 * total)


def test_misra_gries_bound_with_small_k(spark):
    from sightrank.operators.sketches import misra_gries

    rows = [(i % 7 if i % 3 else i % 101,) for i in range(5000)]
    df = spark.createDataFrame(rows, "k long").repartition(4)
    got = {r.k: r["__count"] for r in misra_gries(df, ["k"], 10).collect()}
    truth = {}
    for (k,) in rows:
        truth[k] = truth.get(k, 0) + 1
    for k, c in truth.items():
        assert c - len(rows) / 11 <= got.get(k, 0) <= c


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stratified_sample_exact_quota_and_repeatable(spark, request, folder):
    path = request.getfixturevalue(folder)
    sizes = dict(_exact(path, f"WITH {SURVIVORS_CTE} SELECT geographical_location_oid, count(*) FROM survivors GROUP BY 1"))
    surv = {tuple(r) for r in _exact(path, f"WITH {SURVIVORS_CTE} SELECT * FROM survivors")}
    assert q.stratified_detection_sample(spark, path).columns == [
        "geographical_location_oid", "detection_oid", "video_camera_oid", "item_name", "timestamp_detected"]
    a = q.stratified_detection_sample(spark, path).collect()
    b = q.stratified_detection_sample(spark, path).collect()
    c = q.stratified_detection_sample(spark, path, seed=1).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    assert sorted(map(tuple, a)) != sorted(map(tuple, c))
    keys = [(r[0], r[1]) for r in a]
    assert len(keys) == len(set(keys))
    assert all(tuple(r) in surv for r in a)
    per = {}
    for r in a:
        per[r[0]] = per.get(r[0], 0) + 1
    assert per == {k: math.ceil(n / 100) for k, n in sizes.items()}


def test_sample_quota_covering_whole_group(spark):
    from pyspark.sql import functions as F

    from sightrank.operators.sampling import smallest_per_group

    df = spark.createDataFrame([(1, i) for i in range(5)] + [(2, i) for i in range(50)], "g long, i long")
    def quota(size):
        return F.when(size == 5, F.lit(5)).otherwise(F.lit(7))

    got = smallest_per_group(df, "g", F.xxhash64("i"), ["i"], quota).groupBy("g").count().collect()
    assert {r.g: r["count"] for r in got} == {1: 5, 2: 7}
