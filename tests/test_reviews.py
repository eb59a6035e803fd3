import pytest

from sightrank.plans import reviews as q

from .oracle import assert_same_rows

CASES = [
    (q.latest_review_per_detection, q.LATEST_REVIEW_PER_DETECTION_SQL),
    (q.review_precision_per_item, q.REVIEW_PRECISION_PER_ITEM_SQL),
    (q.review_coverage_per_location, q.REVIEW_COVERAGE_PER_LOCATION_SQL),
    (q.camera_false_alarm_rates, q.CAMERA_FALSE_ALARM_RATES_SQL),
    (q.reviewer_disagreements, q.REVIEWER_DISAGREEMENTS_SQL),
    (q.orphan_reviews, q.ORPHAN_REVIEWS_SQL),
    (q.reviewed_item_rank_job, q.REVIEWED_ITEM_RANK_JOB_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_duckdb_sql(spark, request, folder, query, sql):
    path = request.getfixturevalue(folder)
    assert_same_rows(query(spark, path), path, sql)
