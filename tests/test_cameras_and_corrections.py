import datetime as dt
import random

import pytest

from sightrank.plans import cameras, corrections
from sightrank.schemas import FEED_SCHEMA

from .oracle import assert_same_rows

CASES = [
    (cameras.camera_overlap, cameras.CAMERA_OVERLAP_SQL),
    (cameras.camera_drift, cameras.CAMERA_DRIFT_SQL),
    (corrections.daily_rank_corrections, corrections.DAILY_RANK_CORRECTIONS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_duckdb_sql(spark, request, folder, query, sql):
    path = request.getfixturevalue(folder)
    assert_same_rows(query(spark, path), path, sql)


DETECTIONS = ("geographical_location_oid long, video_camera_oid long, detection_oid long, item_name string, "
              "timestamp_detected long")


def test_matches_up_to_the_very_millisecond(spark):
    draw = random.Random(3)
    rows = [(1, draw.randrange(4), i, draw.choice("ab"), 5_000_000 + draw.randrange(30) * 15_000 + draw.randrange(-1, 2))
            for i in range(120)]
    found = {(r[1], r[2]): r[3] for r in cameras.matched_detections(spark.createDataFrame(rows, DETECTIONS)).collect()}
    wanted = {(a, b): sum(one[1] == a and any(other[1] == b and other[3] == one[3] and abs(other[4] - one[4]) <= 30_000
                                              for other in rows) for one in rows)
              for a in range(4) for b in range(4) if a != b}
    assert found == {pair: n for pair, n in wanted.items() if n}


def test_a_busy_location_is_not_joined_row_by_row(spark):
    # 200,000 detections of one item in one minute by two cameras: ten billion pairs, but four slots.
    rows = spark.range(200_000).selectExpr("1L geographical_location_oid", "id % 2 video_camera_oid", "id detection_oid",
                                           "'car' item_name", "9000000 + id % 60000 timestamp_detected")
    assert {tuple(r) for r in cameras.matched_detections(rows).collect()} == {(1, 0, 1, 100_000), (1, 1, 0, 100_000)}


def test_overlap_of_rows_with_missing_fields_repeats_and_block_edges(spark, scratch):
    # Made-up detections around the start of an hour; those without an item count for their camera but match nothing.
    draw = random.Random(5)
    start = 1772413200000
    rows = [(draw.choice([1, 1, 2, None]), draw.choice([3, 4, 5, None]), draw.randrange(250), draw.choice(["a", "b", "", None]),
             draw.choice([start + draw.randrange(-6, 7) * 15_000 + draw.randrange(-1, 2), start, 0, None])) for _ in range(400)]
    # Repeats are complete, since a null comes first in one engine's order and last in the other's.
    rows = [(a, b, 1000 + i if None in (a, b, item, at) else one, item, at) for i, (a, b, one, item, at) in enumerate(rows)]
    spark.createDataFrame(rows, DETECTIONS).write.parquet(f"{scratch}/detections.parquet")
    found = cameras.camera_overlap(spark, scratch)
    assert found.count() >= 3
    assert_same_rows(found, scratch, cameras.CAMERA_OVERLAP_SQL)


def test_overlap_sends_detections_twice_at_most(spark, sf001):
    # Once to find the repeats of a detection and once to find its neighbours; the other two carry pairs of cameras.
    plan = cameras.camera_overlap(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") <= 5 and "Join" not in plan


def test_a_late_report_corrects_two_days(spark, scratch):
    day = dt.datetime(2026, 3, 4)

    def message(arrived_hours, detected_hours, detection, item):  # made-up messages of camera 5 at location 1
        return (0, day + dt.timedelta(hours=arrived_hours), 1, 5, detection, item,
                int((day + dt.timedelta(hours=detected_hours)).replace(tzinfo=dt.timezone.utc).timestamp() * 1000))

    spark.createDataFrame([
        message(25, 25, 1, "car"), message(60, 3, 1, "van"),    # moves from the second day to the first after both were published
        message(25.5, 23, 2, "bus"), message(26, 23, 3, "cat"),  # before and at the time of publication
        message(73.9, 70, 4, "car"),
    ], FEED_SCHEMA).write.parquet(f"{scratch}/detection_feed.parquet")
    found = {r.detection_day.day: (r.published_items, r.final_items)
             for r in corrections.daily_rank_corrections(spark, scratch).collect()}
    assert found == {4: (["bus"], ["bus", "cat", "van"]), 5: (["car"], [])}
