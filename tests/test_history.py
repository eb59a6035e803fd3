import datetime as dt

import pytest
from pyspark.sql import functions as F

from sightrank.plans import history as q
from sightrank.plans.activity import REPORTING_START_MS as START
from sightrank.sources.tables import read_feed

from .oracle import assert_same_rows

HOUR = 3_600_000
DAY = 24 * HOUR


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_duckdb_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same_rows(q.detection_history_job(spark, path), path, q.DETECTION_HISTORY_JOB_SQL)


def reports(spark, source, *rows):
    """Made-up reports of location 1: (detection id, hours after the start, item)."""
    return spark.createDataFrame([(1, 7, i, item, START + int(hours * HOUR), source) for i, hours, item in rows],
                                 "geographical_location_oid long, video_camera_oid long, detection_oid long, "
                                 "item_name string, timestamp_detected long, source string")


def held(spark, path):
    return {r.detection_oid: (str(r.detection_day)[8:], r.item_name) for r in q.read_history(spark, path).collect()}


def test_a_load_rewrites_only_the_days_it_changes(spark, scratch):
    days = [dt.date(2026, 3, 2) + dt.timedelta(i) for i in range(5)]
    assert q.add_rows(spark, scratch, reports(spark, "detections", (1, 1, "car"), (2, 50, "car"), (3, 80, "bus"))) == [
        days[0], days[2], days[3]]
    before = q.current_days(spark, scratch)
    # 2 moves to an earlier day, 3 has a later repeat, 4 is new, 5 has a faulty clock.
    batch = reports(spark, "1", (2, 30, "van"), (3, 90, "bus"), (4, 2, "cat"), (5, -9, "cat"))
    assert q.add_rows(spark, scratch, batch) == days[:3]
    assert held(spark, scratch) == {1: ("02", "car"), 2: ("03", "van"), 3: ("05", "bus"), 4: ("02", "cat")}
    after = q.current_days(spark, scratch)
    assert days[2] not in after and after[days[3]] == before[days[3]]
    assert [r.detection_oid for r in q.read_faulty(spark, scratch).collect()] == [5]
    # The same batch again, and its rows under another number, change no day.
    assert q.add_rows(spark, scratch, batch) == []
    assert q.add_rows(spark, scratch, batch.where("detection_oid < 5").withColumn("source", F.lit("2"))) == []
    assert q.current_days(spark, scratch) == after
    assert [r.detection_oid for r in q.read_history(spark, scratch, days[1], days[2]).collect()] == [2]


def test_rows_of_rewritten_days_are_known_without_reading_them_again(spark, scratch, monkeypatch):
    q.add_rows(spark, scratch, reports(spark, "detections", (1, 1, "car"), (2, 50, "car"), (3, 80, "bus"), (4, 81, "bus")))
    monkeypatch.delattr(q, "_rows_per_day")
    # 2 leaves its day empty, 3 moves within its day, 4 moves to an earlier one; 5 comes twice, and 6 has no item.
    batch = reports(spark, "1", (2, 1, "car"), (3, 79, "bus"), (4, 30, "bus"), (5, 3, "cat"), (5, 3, "cat"), (6, 3, None))
    assert [day.day for day in q.add_rows(spark, scratch, batch)] == [2, 3, 4, 5]
    latest = q._commits(spark, scratch).where("source IS NULL AND load LIKE '00000001%'")
    assert {r.detection_day.day: r.day_rows for r in latest.collect()} == {2: 3, 3: 1, 4: 0, 5: 1}
    assert held(spark, scratch) == {1: ("02", "car"), 2: ("02", "car"), 3: ("05", "bus"), 4: ("03", "bus"), 5: ("02", "cat")}


def test_sources_and_faulty_rows_are_found_in_one_scan(spark, scratch):
    # Made-up reports: one with a faulty clock comes twice, another has no item, and nothing of source 3 is complete.
    rows = reports(spark, "1", (1, 1, "car"), (2, -9, "cat"), (2, -9, "cat"), (3, -9, None), (4, 2, "car")).unionByName(
        reports(spark, "2", (5, 1, "car"))).unionByName(reports(spark, "3", (6, 1, None)))
    numbered = rows.withColumn("number", F.monotonically_increasing_id())
    found = q._sources_and_faulty_rows(numbered, F.col("timestamp_detected") >= START)
    assert sorted((r.source, r.detection_oid or 0) for r in found.collect()) == [("1", 0), ("1", 2), ("1", 2), ("2", 0), ("3", 0)]

    assert [day.day for day in q.add_rows(spark, scratch, rows)] == [2]
    assert sorted(q.read_faulty(spark, scratch).columns) == sorted(rows.columns)
    assert [r.detection_oid for r in q.read_faulty(spark, scratch).collect()] == [2, 2]
    assert {r.source for r in q._commits(spark, scratch).where("source IS NOT NULL").collect()} == {"1", "2", "3"}
    assert q.add_rows(spark, scratch, rows) == [] and q._commits(spark, scratch).select("load").distinct().count() == 1


def test_a_stopped_load_is_invisible_and_done_again(spark, scratch, monkeypatch):
    q.add_rows(spark, scratch, reports(spark, "detections", (1, 1, "car"), (2, 50, "car")))
    before = held(spark, scratch)
    batch = reports(spark, "1", (2, 1, "car"), (3, 3, "cat"), (4, -1, "cat"))

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(q, "commit", stop)
        with pytest.raises(KeyboardInterrupt):
            q.add_rows(spark, scratch, batch)
    assert held(spark, scratch) == before
    q.add_rows(spark, scratch, batch)
    assert held(spark, scratch) == {1: ("02", "car"), 2: ("02", "car"), 3: ("02", "cat")}
    assert q.read_history(spark, scratch).count() == 3 and q.read_faulty(spark, scratch).count() == 1


def test_batches_in_any_grouping_give_the_same_history(spark, odd, scratch):
    feed = q.feed_rows(read_feed(spark, odd))
    for part in (1, 0, 2):
        q.add_rows(spark, scratch, feed.where(F.pmod(F.hash("source"), F.lit(3)) == part))
    q.main(["--history", scratch, "--detections", f"{odd}/detections.parquet", "--feed", f"{odd}/detection_feed.parquet",
            "--from-ms", str(START), "--to-ms", str(START + 28 * DAY)])
    assert_same_rows(q.read_history(spark, scratch), odd, q.DETECTION_HISTORY_JOB_SQL)


def test_an_empty_history_reads_as_no_rows(spark, scratch):
    assert q.read_history(spark, scratch).collect() == []
    assert q.add_rows(spark, scratch, reports(spark, "1").limit(0)) == []
