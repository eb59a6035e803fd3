from sightrank.streaming import new_items
from sightrank.streaming.__main__ import main

from .test_streaming import SCHEMA, at, ms

# Made-up feed messages, in landing groups of batches.
GROUPS = [
    [(1, at(2), 10, 5, 101, "cat", ms(1)), (1, at(1), 10, 6, 102, "cat", ms(0)), (1, at(1), 10, 5, 103, "dog", ms(0)),
     (1, at(3), 20, 7, 200, "  ", ms(2)), (1, at(3), 20, 7, 201, "", ms(2)), (1, at(3), None, 7, 202, "cow", ms(2))],
    [(2, at(6), 10, 5, 104, "cat", ms(5)), (2, at(6), 10, 6, 102, "cat", ms(0)), (2, at(7), 10, 6, 105, "Cat", ms(6))],
    [(3, at(11), 20, 7, 203, "cat", ms(-90)), (3, at(11), 20, 7, 203, "cat", ms(-90)), (3, at(12), 10, 5, 106, "Cat", ms(9))],
]


def test_one_alert_per_new_item_across_restarts(spark, scratch):
    known = spark.createDataFrame([(10, "dog"), (10, "dog"), (20, "Cat")], "geographical_location_oid long, item_name string")
    new_items.store_known_pairs(known, f"{scratch}/known")
    alerts = []
    for i, rows in enumerate([*GROUPS, GROUPS[0]]):  # the first group lands again at the end
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{scratch}/landing/group={i}")
        main(["--job", "new-items", "--landing", f"{scratch}/landing", "--known", f"{scratch}/known",
              "--checkpoint", f"{scratch}/checkpoint", "--out", f"{scratch}/alerts"])
        alerts.append(sorted(new_items.read_alerts(spark, f"{scratch}/alerts").select(
            "geographical_location_oid", "item_name", "batch_id", "detection_oid").collect()))
    first = [(10, "cat", 1, 102)]
    assert alerts == [first, [(10, "Cat", 2, 105), *first], [(10, "Cat", 2, 105), *first, (20, "cat", 3, 203)]] + alerts[2:3]


def test_a_micro_batch_done_again_writes_the_same_alerts(spark, scratch):
    new_items.store_known_pairs(spark.createDataFrame([], "geographical_location_oid long, item_name string"), f"{scratch}/known")
    pairs = new_items.first_messages(spark.createDataFrame(GROUPS[0], SCHEMA))
    write = new_items.alert_writer(f"{scratch}/known", f"{scratch}/alerts")
    write(pairs, 0)
    write(pairs, 0)
    assert new_items.read_alerts(spark, f"{scratch}/alerts").count() == 2


def test_no_alerts_yet(spark, scratch):
    assert new_items.read_alerts(spark, f"{scratch}/alerts").collect() == []
