import pytest

from sightrank.plans import ranking as q

from .oracle import assert_same_rows

CASES = [
    (q.parquet_scan, q.PARQUET_SCAN_SQL),
    (q.project_columns, q.PROJECT_COLUMNS_SQL),
    (q.dedup_detections, q.DEDUP_DETECTIONS_SQL),
    (q.count_items, q.COUNT_ITEMS_SQL),
    (q.ordinal_rank, q.ORDINAL_RANK_SQL),
    (q.top_k, q.TOP_K_SQL),
    (q.top_items_global, q.TOP_ITEMS_GLOBAL_SQL),
    (q.top_items_per_location, q.TOP_ITEMS_PER_LOCATION_SQL),
    (q.top_items_in_location, q.TOP_ITEMS_IN_LOCATION_SQL),
    (q.top_items_all_locations, q.TOP_ITEMS_ALL_LOCATIONS_SQL),
    (q.top_items_per_camera, q.TOP_ITEMS_PER_CAMERA_SQL),
    (q.daily_item_counts, q.DAILY_ITEM_COUNTS_SQL),
    (q.daily_top_items_per_location, q.DAILY_TOP_ITEMS_PER_LOCATION_SQL),
    (q.item_share_per_location, q.ITEM_SHARE_PER_LOCATION_SQL),
    (q.item_location_spread, q.ITEM_LOCATION_SPREAD_SQL),
    (q.item_rank_changes, q.ITEM_RANK_CHANGES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_duckdb_sql(spark, request, folder, query, sql):
    path = request.getfixturevalue(folder)
    assert_same_rows(query(spark, path), path, sql)


def test_sort_by_count_delivers_order(spark, sf001):
    assert_same_rows(q.sort_by_count(spark, sf001), sf001, q.SORT_BY_COUNT_SQL, ordered=True)
