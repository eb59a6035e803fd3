import os

import pytest
from pyspark.sql import functions as F

from sightrank.operators.conform import SchemaMismatch
from sightrank.plans import io, job, locations as q

from .oracle import assert_same_rows

CASES = [
    (q.unique_dimension, q.UNIQUE_DIMENSION_SQL),
    (q.broadcast_lookup_join, q.BROADCAST_LOOKUP_JOIN_SQL),
    (q.orphan_detections, q.ORPHAN_DETECTIONS_SQL),
    (q.idle_locations, q.IDLE_LOCATIONS_SQL),
    (q.duplicate_location_keys, q.DUPLICATE_LOCATION_KEYS_SQL),
    (q.shared_location_names, q.SHARED_LOCATION_NAMES_SQL),
    (q.named_item_rank_report, q.NAMED_ITEM_RANK_REPORT_SQL),
    (job.item_rank_job, job.ITEM_RANK_JOB_SQL),
    (job.item_rank_job_per_location, job.ITEM_RANK_JOB_PER_LOCATION_SQL),
    (io.schema_contract, io.SCHEMA_CONTRACT_SQL),
    (io.parquet_overwrite, io.PARQUET_OVERWRITE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_duckdb_sql(spark, request, folder, query, sql):
    path = request.getfixturevalue(folder)
    assert_same_rows(query(spark, path), path, sql)


def _paths(folder):
    return os.path.join(folder, "detections.parquet"), os.path.join(folder, "locations.parquet")


def test_job_refuses_negative_n(spark, sf0001, scratch):
    det, loc = _paths(sf0001)
    with pytest.raises(ValueError):
        job.run_item_rank_job(spark, detections=det, locations=loc, output=scratch + "/o", n=-1)


def test_job_n_zero_writes_empty_table(spark, sf0001, scratch):
    det, loc = _paths(sf0001)
    out = job.run_item_rank_job(spark, detections=det, locations=loc, output=scratch + "/o", n=0)
    back = spark.read.parquet(out)
    assert back.count() == 0
    assert back.columns == ["geographical_location", "item_rank", "item_name"]


def test_job_refuses_output_over_input(spark, sf0001):
    det, loc = _paths(sf0001)
    for bad in (det, det + "/part"):
        with pytest.raises(ValueError):
            job.run_item_rank_job(spark, detections=det, locations=loc, output=bad, n=3)
    assert os.path.exists(det)


def test_job_rerun_replaces_output(spark, sf0001, scratch):
    det, loc = _paths(sf0001)
    out = scratch + "/o"
    job.run_item_rank_job(spark, detections=det, locations=loc, output=out, n=10)
    job.run_item_rank_job(spark, detections=det, locations=loc, output=out, n=3)
    assert spark.read.parquet(out).count() == 3


def test_job_names_null_column(spark, scratch):
    det = scratch + "/det"
    loc = scratch + "/loc"
    spark.createDataFrame(
        [(1, 1, 1, None, 5)],
        "geographical_location_oid bigint, video_camera_oid bigint, detection_oid bigint, "
        "item_name string, timestamp_detected bigint",
    ).write.parquet(det)
    spark.createDataFrame([(1, "a")], "geographical_location_oid bigint, geographical_location string").write.parquet(loc)
    with pytest.raises(Exception, match="item_name"):
        job.run_item_rank_job(spark, detections=det, locations=loc, output=scratch + "/o", n=3)


def test_conform_rejects_missing_and_bad_values(spark):
    from sightrank.schemas import DETECTION_SCHEMA

    df = spark.createDataFrame([(1, 2, 3, "x")], "geographical_location_oid long, video_camera_oid long, "
                               "detection_oid long, item_name string")
    with pytest.raises(SchemaMismatch, match="timestamp_detected"):
        io.conform(df, DETECTION_SCHEMA)
    text = df.withColumn("timestamp_detected", F.lit("12x"))
    with pytest.raises(Exception, match="timestamp_detected"):
        io.conform(text, DETECTION_SCHEMA).collect()
    ok = df.withColumn("timestamp_detected", F.lit("12")).withColumn("extra", F.lit(1))
    rows = io.conform(ok, DETECTION_SCHEMA).collect()
    assert rows[0].asDict() == {"geographical_location_oid": 1, "video_camera_oid": 2, "detection_oid": 3,
                                "item_name": "x", "timestamp_detected": 12}


def test_broadcast_check_counts_bytes_as_well_as_rows(spark):
    import io as _io
    from contextlib import redirect_stdout

    from sightrank.operators.joins import broadcast_if_small

    long_names = spark.createDataFrame([(i, "x" * 5000) for i in range(100)],
                                       "geographical_location_oid long, geographical_location string")
    facts = spark.range(1000).withColumnRenamed("id", "geographical_location_oid")

    def broadcast_join(side):
        buf = _io.StringIO()
        with redirect_stdout(buf):
            facts.join(side, "geographical_location_oid").explain()
        return "BroadcastHashJoin" in buf.getvalue()

    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    saved = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        assert broadcast_join(broadcast_if_small(long_names))
        assert not broadcast_join(broadcast_if_small(long_names, max_bytes=100_000))
        assert not broadcast_join(broadcast_if_small(long_names, max_rows=50))
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_overwrite_refuses_a_path_its_own_plan_reads(spark, scratch):
    from sightrank.sources.parquet import write_parquet_overwrite

    path = scratch + "/t"
    spark.range(5).write.parquet(path)
    df = spark.read.parquet(path)
    with pytest.raises(ValueError):
        write_parquet_overwrite(df, path)
    with pytest.raises(ValueError):
        write_parquet_overwrite(df, scratch)
    assert spark.read.parquet(path).count() == 5
    write_parquet_overwrite(df, scratch + "/other")
    assert spark.read.parquet(scratch + "/other").count() == 5
