import duckdb
import pytest

from sightrank.functions.text import normalize_name
from sightrank.plans import distribution as d
from sightrank.plans import quality as q

from .oracle import assert_same_rows, duck

CASES = [
    (q.exact_duplicate_rows, q.EXACT_DUPLICATE_ROWS_SQL),
    (q.conflicting_detections, q.CONFLICTING_DETECTIONS_SQL),
    (q.cross_location_ids, q.CROSS_LOCATION_IDS_SQL),
    (q.duplicate_detection_summary, q.DUPLICATE_DETECTION_SUMMARY_SQL),
    (q.distinct_items_per_location, q.DISTINCT_ITEMS_PER_LOCATION_SQL),
    (d.reconcile_row_counts, d.RECONCILE_ROW_COUNTS_SQL),
    (d.hash_repartition, d.HASH_REPARTITION_SQL),
    (d.skew_salt_plan, d.SKEW_SALT_PLAN_SQL),
    (d.location_skew_profile, d.LOCATION_SKEW_PROFILE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_duckdb_sql(spark, request, folder, query, sql):
    path = request.getfixturevalue(folder)
    assert_same_rows(query(spark, path), path, sql)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_item_name_variants_against_brute_force(spark, request, folder):
    path = request.getfixturevalue(folder)
    raw = duck(path).execute("SELECT item_name, count(*) AS n FROM detections GROUP BY 1").df()
    raw["norm"] = raw["item_name"].map(normalize_name)
    want = {}
    for norm, grp in raw.groupby("norm"):
        if len(grp) >= 2:
            variants = sorted(grp["item_name"], key=lambda s: s.encode("utf-8"))
            want[norm] = (len(grp), variants, int(grp["n"].sum()))
    got = {r.normalized_name: (r.variant_count, list(r.variants), r.detection_rows)
           for r in q.item_name_variants(spark, path).collect()}
    assert got == want


def test_normalize_name_rules():
    assert normalize_name("  Red  \tPLATE ") == "red plate"
    assert normalize_name("ﬁsh") == "fish"  # ligature folds under NFKC
    assert normalize_name("Café") == normalize_name("Café")


def test_partition_row_counts_laws(spark, sf001):
    rows = d.partition_row_counts(spark, sf001).collect()
    total = duckdb.sql(f"SELECT count(*) FROM '{sf001}/detections.parquet'").fetchall()[0][0]
    assert 1 <= len(rows) <= 8
    assert all(0 <= r.partition_index < 8 and r.partition_rows > 0 for r in rows)
    assert sum(r.partition_rows for r in rows) == total


def test_spread_skew_splits_busy_locations(spark, sf001):
    ids = dict(duck(sf001).execute(
        "SELECT geographical_location_oid, count(DISTINCT detection_oid) FROM detections GROUP BY 1").fetchall())
    rows = {r.geographical_location_oid: r for r in d.spread_skew(spark, sf001).collect()}
    assert_same_rows(d.spread_skew(spark, sf001).select("geographical_location_oid", "detection_rows"), sf001,
                     "SELECT geographical_location_oid, count(*)::BIGINT FROM detections GROUP BY 1")
    busy = [k for k, n in ids.items() if n >= 1000]
    assert busy
    assert all(rows[k].partitions_holding == 16 for k in busy)


def test_salt_plan_law(spark, odd):
    total = duckdb.sql(f"SELECT count(*) FROM '{odd}/detections.parquet'").fetchall()[0][0]
    fair = -(-total // 64)
    for r in d.skew_salt_plan(spark, odd).collect():
        assert r.salt_buckets >= 1 and r.detection_rows / r.salt_buckets <= fair


def test_write_by_location_bounds_file_rows(spark, sf001, scratch):
    import glob
    import os

    import pyarrow.parquet as pq

    detections = spark.read.parquet(f"{sf001}/detections.parquet")
    out = d.write_by_location(detections, scratch + "/by_location")
    total = detections.count()
    fair = -(-total // 64)
    sizes = [pq.ParquetFile(f).metadata.num_rows for f in glob.glob(os.path.join(out, "*", "*.parquet"))]
    assert sum(sizes) == total
    assert max(sizes) <= fair
    back = spark.read.parquet(out)
    assert sorted(map(tuple, back.select(*detections.columns).collect())) == sorted(map(tuple, detections.collect()))
