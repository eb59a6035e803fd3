"""The physical plans keep the properties the queries rely on at scale."""

import io
import re
from contextlib import redirect_stdout

from sightrank.plans import activity, job, locations, quality, ranking


def nodes(p: str) -> list[tuple[int, str, str]]:
    """(number, operator, details) of every node of a formatted plan; the scan is numbered first."""
    out = []
    for section in p.split("\n\n"):
        m = re.match(r"\((\d+)\) (\w+)", section.strip())
        if m:
            out.append((int(m.group(1)), m.group(2), section))
    return out


def plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_global_top_is_take_ordered_without_python(spark, sf001):
    p = plan(ranking.top_items_global(spark, sf001))
    assert "TakeOrderedAndProject" in p
    assert "hashpartitioning(geographical_location_oid" in p and "detection_oid" in p
    assert "Python" not in p and "ArrowEval" not in p


def test_per_location_top_limits_before_shuffle(spark, sf001):
    p = plan(ranking.top_items_per_location(spark, sf001))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_counts_aggregate_partially(spark, sf001):
    p = plan(ranking.count_items(spark, sf001))
    assert "partial_count" in p


def test_location_filter_reaches_scan(spark, sf001):
    p = plan(ranking.top_items_in_location(spark, sf001))
    assert "PushedFilters: [IsNotNull(geographical_location_oid), EqualTo(geographical_location_oid" in p


def test_projection_prunes_scan(spark, sf001):
    p = plan(ranking.project_columns(spark, sf001))
    assert "ReadSchema: struct<geographical_location_oid:bigint,detection_oid:bigint,item_name:string>" in p


def test_job_joins_locations_by_broadcast_semi_join(spark, sf001):
    from sightrank.operators.conform import conform
    from sightrank.schemas import DETECTION_SCHEMA, LOCATION_SCHEMA

    det = conform(spark.read.parquet(f"{sf001}/detections.parquet"), DETECTION_SCHEMA)
    loc = conform(spark.read.parquet(f"{sf001}/locations.parquet"), LOCATION_SCHEMA)
    p = plan(job.rank_items(det, loc, 10))
    assert "BroadcastHashJoin" in p and "LeftSemi" in p


def test_named_report_joins_names_after_ranking(spark, sf001):
    p = plan(locations.named_item_rank_report(spark, sf001))
    assert "BroadcastHashJoin" in p


def test_duplicate_summary_collapses_copies_before_shuffle(spark, sf001):
    ns = nodes(plan(quality.duplicate_detection_summary(spark, sf001)))
    first_exchange = min(n for n, op, _ in ns if op == "Exchange")
    partial = [n for n, op, d in ns if op == "HashAggregate" and "partial_count" in d]
    assert partial and min(partial) < first_exchange


def test_dedup_limits_each_key_before_shuffle(spark, sf001):
    p = plan(ranking.dedup_detections(spark, sf001))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_sessions_never_window_on_camera_alone(spark, sf001):
    p = plan(activity.camera_activity_sessions(spark, sf001))
    assert "Python" not in p
    camera_windows = [line for line in p.splitlines() if "windowspecdefinition(video_camera_oid" in line]
    assert camera_windows
    assert all("__chunk" in line for line in camera_windows)


def test_partition_settings_scale_with_input():
    from sightrank.session import partition_settings

    small = partition_settings(10 * 1024 * 1024, cores=8)
    big = partition_settings(100 * 1024 ** 4, cores=8000)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert int(big["spark.sql.shuffle.partitions"]) == 409600
    assert big["spark.sql.adaptive.advisoryPartitionSizeInBytes"] == str(256 * 1024 * 1024)


def test_bucketed_detections_dedup_without_shuffle(spark, sf001, scratch):
    from sightrank.operators import dedup
    from sightrank.schemas import DETECTION_KEY
    from sightrank.sources.tables import read_detections, save_bucketed

    table = save_bucketed(read_detections(spark, sf001), "bucketed_detections", scratch + "/bucketed", 8,
                          DETECTION_KEY)
    survivors = dedup.dedup_detections(table)
    assert not [n for n in nodes(plan(survivors)) if n[1] == "Exchange"]
    assert survivors.count() == dedup.dedup_detections(read_detections(spark, sf001)).count()
    spark.sql("DROP TABLE bucketed_detections")
