import datetime as dt
import glob
import os

from sightrank.streaming import feed_stream as fs

from .oracle import spark_rows

SCHEMA = ("batch_id long, received_at timestamp, geographical_location_oid long, video_camera_oid long, "
          "detection_oid long, item_name string, timestamp_detected long")

T0 = dt.datetime(2026, 3, 2, 0, 0)


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def ms(minutes):
    return int((at(minutes) - dt.datetime(1970, 1, 1)).total_seconds() * 1000)


# Made-up feed messages for the test, in landing groups of batches.
GROUPS = [
    [  # group 0
        (1, at(1), 10, 5, 100, "cat", ms(0)),
        (1, at(1), 10, 5, 100, "cat", ms(0)),            # exact repeat
        (1, at(2), 10, 6, 101, "dog", ms(1)),
        (1, at(3), None, 6, 102, "dog", ms(2)),          # invalid: no location
        (2, at(6), 20, 7, 200, " ", ms(5)),              # blank item passes
    ],
    [  # group 1
        (3, at(12), 10, 5, 100, "cat", ms(0)),           # re-delivered
        (3, at(13), 10, 9, 101, "cow", ms(0)),           # lesser detection time for 101, arrives later
        (4, at(21), 20, 7, 201, "dog", ms(20)),
    ],
    [  # group 2
        (5, at(400), 20, 7, 202, "dog", ms(30)),         # hours late
        (6, at(401), 30, 8, 300, None, ms(400)),         # invalid: no item
        (6, at(402), 30, 8, 301, "cat", ms(401)),
    ],
]


def test_epoch_of_only_invalid_rows_loses_nothing(spark, scratch):
    groups = [[(1, at(1), None, 5, 1, "cat", ms(0))], [(2, at(7), 10, 5, 100, "cat", ms(0))],
              [(3, at(12), 10, 5, 100, "cat", ms(0)), (3, at(13), 10, 5, 101, "dog", ms(1))]]
    landing = f"{scratch}/landing"
    counts = fs.ItemCounts()
    for g, rows in enumerate(groups):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{landing}/group={g}")
        for f in glob.glob(f"{landing}/group={g}/*.parquet"):
            os.utime(f, (2_000_000 + g, 2_000_000 + g))
        sink = fs.run_feed_stream(spark, landing, f"{scratch}/ckpt", f"{scratch}/out", fs.FIRST_ARRIVAL, [counts])
    assert sorted(spark_rows(counts.result(sink))) == [(10, "cat", 1), (10, "dog", 1)]


def land(spark, landing, upto):
    for g in range(upto):
        path = os.path.join(landing, f"group={g}")
        if not os.path.exists(path):
            spark.createDataFrame(GROUPS[g], SCHEMA).coalesce(1).write.parquet(path)
    files = sorted(glob.glob(os.path.join(landing, "group=*", "*.parquet")),
                   key=lambda f: int(f.split("group=")[1].split("/")[0]))
    for i, f in enumerate(files):
        os.utime(f, (1_000_000 + i, 1_000_000 + i))


def run(spark, root, order, handlers, upto):
    land(spark, f"{root}/landing", upto)
    return fs.run_feed_stream(spark, f"{root}/landing", f"{root}/ckpt", f"{root}/out", order, handlers)


def test_first_arrival_counts_with_restart(spark, scratch):
    counts, top = fs.ItemCounts(), fs.Ranking(5, per_location=True)
    run(spark, scratch, fs.FIRST_ARRIVAL, [counts, top], upto=2)
    sink = run(spark, scratch, fs.FIRST_ARRIVAL, [counts, top], upto=3)
    got = sorted(spark_rows(counts.result(sink)))
    assert got == sorted([(10, "cat", 1), (10, "dog", 1), (20, " ", 1), (20, "dog", 2), (30, "cat", 1)])
    survivors = {(r.geographical_location_oid, r.detection_oid): r.item_name for r in sink.survivors(spark).collect()}
    assert survivors[(10, 101)] == "dog"
    assert len(survivors) == 6
    ranks = {(r.geographical_location_oid, r.item_rank): r.item_name for r in top.result(sink).collect()}
    assert ranks[(20, 1)] == "dog" and ranks[(20, 2)] == " "


def test_least_detection_order_moves_count(spark, scratch):
    counts = fs.ItemCounts()
    sink = run(spark, scratch, fs.LEAST_DETECTION, [counts], upto=3)
    got = sorted(spark_rows(counts.result(sink)))
    assert got == sorted([(10, "cat", 1), (10, "cow", 1), (20, " ", 1), (20, "dog", 2), (30, "cat", 1)])


def test_restart_matches_single_run(spark, scratch):
    a, b = fs.ItemCounts(), fs.ItemCounts()
    one = run(spark, scratch + "/one", fs.FIRST_ARRIVAL, [a], upto=3)
    run(spark, scratch + "/two", fs.FIRST_ARRIVAL, [b], upto=1)
    run(spark, scratch + "/two", fs.FIRST_ARRIVAL, [b], upto=2)
    two = run(spark, scratch + "/two", fs.FIRST_ARRIVAL, [b], upto=3)
    assert sorted(spark_rows(a.result(one))) == sorted(spark_rows(b.result(two)))


def test_hourly_windows_drop_late_rows(spark, scratch):
    windows = fs.HourlyWindows()
    sink = run(spark, scratch, fs.FIRST_ARRIVAL, [windows], upto=3)
    got = sorted((r.geographical_location_oid, r.item_name, r.detection_count) for r in windows.result(sink).collect())
    # (20, 202, dog) was detected at minute 30 and arrived at minute 400: past window end plus two hours.
    assert got == sorted([(10, "cat", 1), (10, "dog", 1), (20, " ", 1), (20, "dog", 1), (30, "cat", 1)])
    finals = windows.final_windows(sink).collect()
    assert {(r.geographical_location_oid, r.item_name) for r in finals} >= {(10, "cat"), (10, "dog")}


def test_an_earlier_message_in_a_later_file_moves_its_count(spark, scratch):
    # Made-up messages: detection 100 is first known as a cat, then an earlier message about it calls it a dog.
    groups = [[(2, at(70), 10, 5, 100, "cat", ms(65)), (2, at(71), 10, 5, 101, "cow", ms(66))], [(1, at(3), 10, 5, 100, "dog", ms(1))]]
    windows, heavy = fs.HourlyWindows(), fs.HeavyItems()
    for g, rows in enumerate(groups):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{scratch}/landing/group={g}")
        sink = fs.run_feed_stream(spark, f"{scratch}/landing", f"{scratch}/ckpt", f"{scratch}/out", fs.FIRST_ARRIVAL, [windows, heavy])
    assert sorted((r.window_start, r.item_name, r.detection_count) for r in windows.result(sink).collect()) == [
        (at(0), "dog", 1), (at(60), "cow", 1)]
    assert sorted(r.item_name for r in heavy.result(sink).collect()) == ["cow", "dog"]


def test_command_line_job(spark, scratch):
    from sightrank.streaming.__main__ import main

    land(spark, f"{scratch}/landing", 3)
    main(["--job", "counts", "--landing", f"{scratch}/landing", "--checkpoint", f"{scratch}/ckpt",
          "--out", f"{scratch}/out", "--max-files", "2"])
    sink = fs.FeedSink(f"{scratch}/out", fs.FIRST_ARRIVAL, [])
    assert sorted(spark_rows(fs.ItemCounts().result(sink))) == sorted(
        [(10, "cat", 1), (10, "dog", 1), (20, " ", 1), (20, "dog", 2), (30, "cat", 1)])
