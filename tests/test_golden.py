"""The golden ranking case and its edge cases, on small tables built here.

Eighteen detections at locations 10, 20 and 30 (camera 1, time 100), two of
them repeated ids, and four named locations 10 to 40.
"""

import os

import pytest
from sightrank.functions.columns import frequency_order, pair_order
from sightrank.operators import dedup, joins, ranking
from sightrank.operators.conform import SchemaMismatch
from sightrank.plans import job
from sightrank.schemas import DETECTION_SCHEMA, LOCATION_SCHEMA

MAX_LONG = 9223372036854775807
MIN_LONG = -9223372036854775808

IDS = {
    (10, "Item D"): [15, 16, 17, 18, 19],
    (10, "Item A"): [11, 12, 12, 13, 14],
    (20, "Item B"): [21, 21, 22, 23],
    (30, "Item C"): [31, 32],
    (30, "Item D"): [33, 34],
}
GOLDEN = [(loc, 1, i, item, 100) for (loc, item), ids in IDS.items() for i in ids]
NAMES = [(10, "Location A"), (20, "Location B"), (30, "Location C"), (40, "Location D")]


def det(spark, rows):
    return spark.createDataFrame(rows, DETECTION_SCHEMA)


def loc(spark, rows):
    return spark.createDataFrame(rows, LOCATION_SCHEMA)


def top_global(df, n):
    counts = ranking.count_items(dedup.dedup_detections(df))
    return [(r.geographical_location_oid, r.item_name, r.detection_count, r.item_rank)
            for r in ranking.top_n(counts, n, pair_order()).orderBy("item_rank").collect()]


def top_local(df, n):
    counts = ranking.count_items(dedup.dedup_detections(df))
    out = ranking.top_n_per_group(counts, ["geographical_location_oid"], n,
                                  frequency_order("detection_count", "item_name"))
    return sorted((r.geographical_location_oid, r.item_name, r.detection_count, r.item_rank) for r in out.collect())


def test_golden_global_top_five(spark):
    assert len(GOLDEN) == 18
    assert top_global(det(spark, GOLDEN), 5) == [
        (10, "Item D", 5, 1), (10, "Item A", 4, 2), (20, "Item B", 3, 3), (30, "Item C", 2, 4), (30, "Item D", 2, 5)]


def test_golden_rank_in_location(spark):
    assert top_local(det(spark, GOLDEN), 5) == sorted([
        (10, "Item D", 5, 1), (10, "Item A", 4, 2), (20, "Item B", 3, 1), (30, "Item C", 2, 1), (30, "Item D", 2, 2)])


def test_golden_pooled_items(spark):
    counts = ranking.count_by(dedup.dedup_detections(det(spark, GOLDEN)), ["item_name"])
    got = [(r.item_name, r.detection_count) for r in
           ranking.top_n(counts, 10, frequency_order("detection_count", "item_name")).orderBy("item_rank").collect()]
    assert got == [("Item D", 7), ("Item A", 4), ("Item B", 3), ("Item C", 2)]


def test_golden_join_keeps_every_detection(spark):
    joined = joins.lookup_join(det(spark, GOLDEN), joins.unique_dimension(loc(spark, NAMES)))
    rows = joined.collect()
    assert len(rows) == 18
    assert joined.columns[-2:] == ["dim_geographical_location_oid", "geographical_location"]
    assert all(r.dim_geographical_location_oid == r.geographical_location_oid for r in rows)
    assert {r.geographical_location for r in rows} == {"Location A", "Location B", "Location C"}


def test_limit_cuts_a_tie(spark):
    assert top_global(det(spark, GOLDEN), 4)[-1][:2] == (30, "Item C")


def test_scope(spark):
    assert len(top_global(det(spark, GOLDEN), 1)) == 1
    assert len(top_local(det(spark, GOLDEN), 1)) == 3


def test_limit_bounds(spark):
    assert len(top_global(det(spark, GOLDEN), 100)) == 5
    assert top_global(det(spark, GOLDEN), 0) == []
    with pytest.raises(ValueError):
        top_global(det(spark, GOLDEN), -1)


def test_conflicting_duplicate_keeps_least_row(spark):
    rows = GOLDEN + [(10, 1, 11, "Item Z", 99)]
    got = {(r[0], r[1]): r[2] for r in top_global(det(spark, rows), 10)}
    assert got[(10, "Item A")] == 3 and got[(10, "Item Z")] == 1


def test_id_reused_at_another_location_counts_there(spark):
    rows = GOLDEN + [(20, 1, 11, "Item B", 100)]
    got = {(r[0], r[1]): r[2] for r in top_global(det(spark, rows), 10)}
    assert got[(20, "Item B")] == 4 and got[(10, "Item A")] == 4


def _write(df, path):
    df.write.parquet(path)
    return path


def _job(spark, scratch, det_rows, loc_rows, n=5, scope="global", name="o"):
    d = _write(det(spark, det_rows), f"{scratch}/d-{name}")
    lo = _write(loc(spark, loc_rows), f"{scratch}/l-{name}")
    out = job.run_item_rank_job(spark, detections=d, locations=lo, output=f"{scratch}/{name}", n=n, scope=scope)
    return sorted(tuple(r) for r in spark.read.parquet(out).collect())


def test_unknown_location_only_changes_the_unjoined_ranking(spark, scratch):
    extra = [(99, 1, 900 + i, "Item X", 100) for i in range(6)]
    assert _job(spark, scratch, GOLDEN + extra, NAMES, name="a") == _job(spark, scratch, GOLDEN, NAMES, name="b")
    assert top_global(det(spark, GOLDEN + extra), 5)[0][:2] == (99, "Item X")


def test_repeated_dimension_key_never_multiplies(spark):
    dim = joins.unique_dimension(loc(spark, NAMES + [(10, "Location Z"), (10, "Location Z")]))
    joined = joins.lookup_join(det(spark, GOLDEN), dim).collect()
    assert len(joined) == 18
    assert {r.geographical_location for r in joined if r.geographical_location_oid == 10} == {"Location Z"}


def test_shared_name_keeps_locations_apart(spark, scratch):
    renamed = [(k, "Location A" if k == 20 else v) for k, v in NAMES]
    assert _job(spark, scratch, GOLDEN, renamed, name="c") == _job(spark, scratch, GOLDEN, NAMES, name="d")


def test_extreme_keys(spark):
    swap = {10: MAX_LONG, 20: MIN_LONG}
    rows = [(swap.get(r[0], r[0]),) + r[1:] for r in GOLDEN]
    got = top_global(det(spark, rows), 5)
    assert [c for _, _, c, _ in got] == [5, 4, 3, 2, 2]
    assert got[0][0] == MAX_LONG and got[2][0] == MIN_LONG


def test_null_or_missing_column_is_named(spark, scratch):
    schema = DETECTION_SCHEMA.simpleString().replace("struct<", "").rstrip(">")
    nulled = spark.createDataFrame([(10, 1, 1, None, 100)], schema.replace(":", " "))
    d = _write(nulled, f"{scratch}/nulled")
    lo = _write(loc(spark, NAMES), f"{scratch}/names")
    with pytest.raises(Exception, match="item_name"):
        job.run_item_rank_job(spark, detections=d, locations=lo, output=f"{scratch}/o1", n=5)
    dropped = _write(det(spark, GOLDEN).drop("item_name"), f"{scratch}/dropped")
    with pytest.raises(SchemaMismatch, match="item_name"):
        job.run_item_rank_job(spark, detections=dropped, locations=lo, output=f"{scratch}/o2", n=5)


def test_empty_inputs_give_empty_item_ranks(spark, scratch):
    for name, d_rows, l_rows in (("e1", [], NAMES), ("e2", GOLDEN, [])):
        d = _write(det(spark, d_rows), f"{scratch}/d-{name}")
        lo = _write(loc(spark, l_rows), f"{scratch}/l-{name}")
        out = job.run_item_rank_job(spark, detections=d, locations=lo, output=f"{scratch}/{name}", n=5)
        back = spark.read.parquet(out)
        assert back.count() == 0
        assert [(f.name, f.dataType.simpleString()) for f in back.schema.fields] == [
            ("geographical_location", "bigint"), ("item_rank", "string"), ("item_name", "string")]


def test_output_over_input_is_refused_and_input_kept(spark, scratch):
    d = _write(det(spark, GOLDEN), f"{scratch}/din")
    lo = _write(loc(spark, NAMES), f"{scratch}/lin")
    for bad in (d, lo, scratch):
        with pytest.raises(ValueError):
            job.run_item_rank_job(spark, detections=d, locations=lo, output=bad, n=5)
    assert spark.read.parquet(d).count() == 18 and os.path.isdir(lo)


def test_ranking_survives_repartitioning_and_repeats(spark):
    base = top_global(det(spark, GOLDEN), 5)
    assert top_global(det(spark, GOLDEN).repartition(7), 5) == base
    assert top_global(det(spark, GOLDEN).unionByName(det(spark, GOLDEN)), 5) == base


def test_ranks_have_no_gaps(spark):
    counts = ranking.count_items(dedup.dedup_detections(det(spark, GOLDEN)))
    ranks = sorted(r.item_rank for r in ranking.ordinal_rank(counts.repartition(3), pair_order()).collect())
    assert ranks == list(range(1, 6))


def test_extreme_timestamps_do_not_fail(spark):
    from sightrank.functions.columns import ms_to_day, ms_to_hour_start
    from sightrank.operators.sessions import gap_sessions

    rows = [(1, MAX_LONG), (1, MIN_LONG), (1, 0), (1, 1_000)]
    df = spark.createDataFrame(rows, "k long, t long")
    out = df.select(ms_to_day("t").alias("d"), ms_to_hour_start("t").alias("h")).collect()
    assert [r.d is None for r in out] == [True, True, False, False]
    sessions = sorted(tuple(r) for r in gap_sessions(df, "k", "t", gap=10_000).collect())
    assert sessions == [(1, MIN_LONG, MIN_LONG, 1), (1, 0, 1_000, 2), (1, MAX_LONG, MAX_LONG, 1)]


def test_large_top_n_ranks_without_task_memory(spark, monkeypatch):
    from sightrank.operators import ranking as r

    counts = ranking.count_items(dedup.dedup_detections(det(spark, GOLDEN)))
    want = [tuple(x) for x in ranking.top_n(counts, 4, pair_order()).orderBy("item_rank").collect()]
    monkeypatch.setattr(r, "TOP_N_IN_MEMORY", 2)
    got = [tuple(x) for x in ranking.top_n(counts, 4, pair_order()).orderBy("item_rank").collect()]
    assert got == want


def test_large_per_group_limit_uses_buckets_and_agrees(spark, monkeypatch, sf001):
    from sightrank.operators import ranking as r
    from sightrank.plans import ranking as plans

    counts = plans.pair_counts(spark, sf001)
    order = frequency_order("detection_count", "item_name")
    want = sorted(tuple(x) for x in ranking.top_n_per_group(counts, ["geographical_location_oid"], 40, order).collect())
    monkeypatch.setattr(r, "GROUP_LIMIT_IN_PLAN", 10)
    monkeypatch.setattr(r, "GROUP_LIMIT_BUCKETS", 4)
    got = sorted(tuple(x) for x in ranking.top_n_per_group(counts, ["geographical_location_oid"], 40, order).collect())
    assert got == want


def test_detection_copied_a_third_of_all_rows(spark):
    # Made-up rows: detection 1 at location 10 re-sent 20,000 times, once with a lesser timestamp.
    hot = [(10, 2, 1, "Item H", 500)] * 19_999 + [(10, 3, 1, "Item Q", 400)]
    rest = [(20 + i % 7, 1, 1000 + i, f"Item {i % 13}", 100) for i in range(40_000)]
    df = spark.createDataFrame(hot + rest, DETECTION_SCHEMA).repartition(16)
    survivors = dedup.dedup_detections(df)
    kept = survivors.where("geographical_location_oid = 10").collect()
    assert [(r.detection_oid, r.item_name, r.timestamp_detected) for r in kept] == [(1, "Item Q", 400)]
    assert survivors.count() == 40_001
    top = top_global(df, 3)
    assert [c for _, _, c, _ in top] == sorted((c for c in _counts(rest).values()), reverse=True)[:3]


def _counts(rows):
    out = {}
    for loc, _, _, item, _ in rows:
        out[(loc, item)] = out.get((loc, item), 0) + 1
    return out
