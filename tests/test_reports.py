import pytest

from sightrank.plans import reports as q

from .oracle import assert_same_rows

CASES = [
    (q.camera_health_report, q.CAMERA_HEALTH_REPORT_SQL),
    (q.item_rank_stability, q.ITEM_RANK_STABILITY_SQL),
    (q.location_item_trend, q.LOCATION_ITEM_TREND_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_duckdb_sql(spark, request, folder, query, sql):
    path = request.getfixturevalue(folder)
    assert_same_rows(query(spark, path), path, sql)
