import pytest
from pyspark.sql import functions as F

from sightrank.plans import feed as q
from sightrank.sources.tables import read_feed

from .oracle import assert_same_rows

CASES = [
    (q.feed_conform_job, q.FEED_CONFORM_JOB_SQL),
    (q.feed_quarantine_report, q.FEED_QUARANTINE_REPORT_SQL),
    (q.feed_batch_reconcile, q.FEED_BATCH_RECONCILE_SQL),
    (q.stream_late_arrivals, q.STREAM_LATE_ARRIVALS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_duckdb_sql(spark, request, folder, query, sql):
    path = request.getfixturevalue(folder)
    assert_same_rows(query(spark, path), path, sql)


def test_conform_resumes_and_never_appends_twice(spark, odd, scratch):
    feed = read_feed(spark, odd)
    det, quar = scratch + "/det", scratch + "/quar"
    mid = feed.agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY batch_id)")).first()[0]
    first = q.conform_feed(spark, feed, det, quar, through_batch=mid)
    assert first > 0
    rest = q.conform_feed(spark, feed, det, quar)
    assert rest > 0
    again = q.conform_feed(spark, feed, det, quar)
    assert again == 0
    assert_same_rows(q.read_conformed(spark, det), odd, q.FEED_CONFORM_JOB_SQL)
    quarantined = q.read_quarantine(spark, det, quar)
    assert quarantined.count() + q.read_conformed(spark, det).count() == feed.count()
    assert quarantined.where(F.size("null_fields") == 0).count() == 0


def test_command_lines_resume(spark, sf0001, scratch):
    from sightrank.plans import merge
    from sightrank.plans.feed import main as conform_main
    from sightrank.plans.merge import main as merge_main

    feed_path = f"{sf0001}/detection_feed.parquet"
    args = ["--feed", feed_path, "--detections", scratch + "/det", "--quarantine", scratch + "/quar"]
    conform_main(args + ["--through-batch", "5910000"])
    conform_main(args)
    assert_same_rows(q.read_conformed(spark, scratch + "/det"), sf0001, q.FEED_CONFORM_JOB_SQL)
    margs = ["--state", scratch + "/state", "--detections", f"{sf0001}/detections.parquet", "--feed", feed_path]
    merge_main(margs + ["--through-batch", "5910000"])
    merge_main(margs)
    assert_same_rows(merge.read_counts(spark, scratch + "/state"), sf0001, merge.INCREMENTAL_ITEM_COUNTS_MERGE_SQL)
