import pytest
from pyspark.sql import functions as F

from sightrank.plans import merge as q
from sightrank.sources.tables import read_detections, read_feed

from .oracle import assert_same_rows, spark_rows


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_duckdb_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same_rows(q.incremental_item_counts_merge(spark, path), path, q.INCREMENTAL_ITEM_COUNTS_MERGE_SQL)


def test_cut_independent_and_idempotent(spark, odd, scratch):
    feed = read_feed(spark, odd)
    a, b = scratch + "/a", scratch + "/b"
    for state in (a, b):
        q.init_counts(spark, state, read_detections(spark, odd))
    q.merge_pending(spark, a, feed)
    lo, hi = feed.agg(F.min("batch_id"), F.max("batch_id")).first()
    for cut in (lo + 5, lo + (hi - lo) // 3, hi):
        q.merge_pending(spark, b, feed, through_batch=cut)
    assert q.merge_pending(spark, b, feed) == 0
    assert q.init_counts(spark, b, read_detections(spark, odd)) == 0
    assert sorted(spark_rows(q.read_counts(spark, a))) == sorted(spark_rows(q.read_counts(spark, b)))


def test_lesser_row_moves_count(spark, scratch):
    det = spark.createDataFrame([(1, 5, 10, "cat", 100)],
                                "geographical_location_oid long, video_camera_oid long, detection_oid long, "
                                "item_name string, timestamp_detected long")
    feed = spark.createDataFrame(
        [(1, None, 1, 5, 10, "dog", 50), (2, None, 1, 5, 11, "cat", 70)],
        "batch_id long, received_at timestamp, geographical_location_oid long, video_camera_oid long, "
        "detection_oid long, item_name string, timestamp_detected long")
    q.init_counts(spark, scratch, det)
    q.merge_pending(spark, scratch, feed, through_batch=1)
    assert {(r.item_name, r.detection_count) for r in q.read_counts(spark, scratch).collect()} == {("dog", 1)}
    q.merge_pending(spark, scratch, feed)
    assert {(r.item_name, r.detection_count) for r in q.read_counts(spark, scratch).collect()} == {("dog", 1), ("cat", 1)}


def test_redone_version_changes_no_count(spark, odd, scratch):
    feed = read_feed(spark, odd)
    q.init_counts(spark, scratch, read_detections(spark, odd))
    q.merge_pending(spark, scratch, feed)
    before = sorted(spark_rows(q.read_counts(spark, scratch)))
    # A version written again without its ledger entry, as after a stop between the two.
    rows = feed.where(F.col("geographical_location_oid").isNotNull()).select(
        "geographical_location_oid", "video_camera_oid", "detection_oid", "item_name", "timestamp_detected",
        "received_at").dropna()
    q._sink(scratch).process(q._as_updates(rows, "received_at"), q._latest_version(spark, scratch) + 1)
    assert sorted(spark_rows(q.read_counts(spark, scratch))) == before


def test_message_that_arrives_again_is_counted_once(spark, scratch):
    columns = ("batch_id long, received_at string, geographical_location_oid long, video_camera_oid long, "
               "detection_oid long, item_name string, timestamp_detected long")
    feed = spark.createDataFrame([(1, "2026-03-02 00:00:00", 1, 5, 10, "cat", 50), (2, "2026-03-03 00:00:00", 1, 5, 10, "cat", 50)],
                                 columns).withColumn("received_at", F.col("received_at").cast("timestamp"))
    q.init_counts(spark, scratch, feed.select("geographical_location_oid", "video_camera_oid", "detection_oid",
                                              "item_name", "timestamp_detected").limit(0))
    for batch in (1, 2):
        q.merge_pending(spark, scratch, feed, through_batch=batch)
        assert [r.detection_count for r in q.read_counts(spark, scratch).collect()] == [1]
