import random

import pytest

from sightrank.operators.sessions import gap_sessions
from sightrank.plans import activity as q

from .oracle import assert_same_rows, duck

CASES = [
    (q.hourly_detection_volume, q.HOURLY_DETECTION_VOLUME_SQL),
    (q.timestamp_anomalies, q.TIMESTAMP_ANOMALIES_SQL),
    (q.camera_activity_sessions, q.CAMERA_ACTIVITY_SESSIONS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_duckdb_sql(spark, request, folder, query, sql):
    path = request.getfixturevalue(folder)
    assert_same_rows(query(spark, path), path, sql)


def _brute_sessions(rows, gap):
    out = []
    by = {}
    for k, t in rows:
        by.setdefault(k, []).append(t)
    for k, ts in by.items():
        ts.sort()
        start = prev = ts[0]
        n = 1
        for t in ts[1:]:
            if t - prev > gap:
                out.append((k, start, prev, n))
                start, n = t, 0
            prev = t
            n += 1
        out.append((k, start, prev, n))
    return sorted(out)


def test_gap_sessions_cross_chunks_against_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for k in range(4):
        t = 0
        for _ in range(400):
            t += rnd.choice([0, 1, 5, 9, 10, 11, 30, 95])
            rows.append((k, t))
    rows += [(9, 5), (9, 5), (9, 16)]  # equal timestamps, then a gap just over the limit
    df = spark.createDataFrame(rows, "k long, t long")
    got = sorted(tuple(r) for r in gap_sessions(df, "k", "t", gap=10, chunk_ms=37).collect())
    assert got == _brute_sessions(rows, 10)


def test_forecast_against_brute_force(spark, sf001):
    got = {r.geographical_location_oid: r for r in q.detection_volume_forecast(spark, sf001).collect()}
    surv = duck(sf001).execute(
        "SELECT geographical_location_oid AS loc, floor(timestamp_detected / 86400000)::BIGINT AS day FROM detections "
        "QUALIFY row_number() OVER (PARTITION BY geographical_location_oid, detection_oid "
        "ORDER BY timestamp_detected, video_camera_oid, item_name) = 1").df()
    end = q.REPORTING_END_MS // 86400000
    surv = surv[(surv.day >= end - 28) & (surv.day < end)]
    assert set(got) == set(surv["loc"].unique())
    for loc, grp in surv.groupby("loc"):
        last7 = int((grp.day >= end - 7).sum())
        same = int((grp.day == end - 7).sum())
        assert got[loc].forecast_detections == pytest.approx(0.5 * last7 / 7 + 0.5 * same)
        assert got[loc].history_detections == len(grp)
