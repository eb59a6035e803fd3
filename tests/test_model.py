import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from sightrank.plans import model as m

from .oracle import duck


def _auc(pairs):
    pos = [p for p, y in pairs if y == 1]
    neg = [p for p, y in pairs if y == 0]
    wins = 0.0
    for p in pos:
        for n in neg:
            wins += 1.0 if p > n else 0.5 if p == n else 0.0
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("folder", ["sf001"])
def test_held_out_auc_and_saved_model(spark, request, folder, scratch):
    path = request.getfixturevalue(folder)
    model, auc = m.train_false_alarm_model(spark, path, scratch + "/model")
    assert auc >= 0.62
    reloaded = PipelineModel.load(scratch + "/model")
    surv, labeled = m.labeled_survivors(spark, path)
    scored = m.score(reloaded, labeled.where(F.col("held_out"))).join(
        labeled.select("geographical_location_oid", "detection_oid", "label"),
        ["geographical_location_oid", "detection_oid"])
    pairs = [(r.p_false_alarm, int(r.label)) for r in scored.collect()]
    assert abs(_auc(pairs) - auc) < 1e-6
    out = m.score(reloaded, surv)
    n = duck(path).execute("SELECT count(DISTINCT (geographical_location_oid, detection_oid)) FROM detections").fetchall()[0][0]
    assert out.count() == n
    assert out.where((F.col("p_false_alarm") < 0) | (F.col("p_false_alarm") > 1)).count() == 0


def test_trains_after_spreading_queries_in_one_session(spark, sf001, scratch):
    from sightrank.plans import distribution

    distribution.reconcile_row_counts(spark, sf001).collect()
    distribution.hash_repartition(spark, sf001).collect()
    _, auc = m.train_false_alarm_model(spark, sf001, scratch + "/model")
    assert auc >= 0.62


def test_review_backlog_counts_unreviewed_survivors(spark, sf001):
    got = {(r.geographical_location_oid, r.detection_day): r for r in m.review_backlog(spark, sf001).collect()}
    want = dict(((a, b), c) for a, b, c in duck(sf001).execute("""
        WITH s AS (SELECT * FROM detections QUALIFY row_number() OVER (
                     PARTITION BY geographical_location_oid, detection_oid
                     ORDER BY timestamp_detected, video_camera_oid, item_name) = 1)
        SELECT geographical_location_oid, CAST(epoch_ms(timestamp_detected) AS DATE), count(*)
        FROM s WHERE NOT EXISTS (SELECT 1 FROM detection_reviews r
                                 WHERE r.geographical_location_oid = s.geographical_location_oid
                                   AND r.detection_oid = s.detection_oid)
        GROUP BY 1, 2""").fetchall())
    assert {k: r.unreviewed for k, r in got.items()} == want
    assert all(0 <= r.expected_false_alarms <= r.unreviewed for r in got.values())


def test_survivors_are_computed_once(spark, sf001):
    for table in m.labeled_survivors(spark, sf001):
        plan = table._jdf.queryExecution().optimizedPlan().toString()
        assert "Window" not in plan and "Join" not in plan
