"""One clean detection history, day by day, built from the detection table and the landed feed.

Usage::

    python -m sightrank.plans.history --history H --detections D --feed F --from-ms A --to-ms B

Layout of a history folder::

    days/detection_day=2026-03-05/load=00000002-ab12cd34/   the detections of a day as a load left them
    faulty/load=00000002-ab12cd34/                           rows whose time lies outside the reporting window
    commits/load=00000002-ab12cd34/                          what the load took in and the days it rewrote

A load writes whole new versions of the days it changes and leaves all other days alone.  It counts once its
commit, a single file, is there: until then readers see the days as they were, and a load that stopped half-way is
simply done again.  Files of a replaced day stay where they are, so running reports are not disturbed.
"""

from __future__ import annotations

import argparse
import uuid
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import all_present, ms_to_day
from ..operators.dedup import dedup_detections
from ..operators.feed import valid_rows
from ..operators.joins import broadcast_if_small
from ..schemas import CAMERA_ID, DETECTED_AT, DETECTION_COLUMNS, DETECTION_KEY, ITEM
from ..session import checkpoint_dir, work_path
from ..sources.parquet import parquet_exists
from ..sources.tables import read_detections, read_feed
from .activity import REPORTING_END_MS, REPORTING_START_MS

DAY = "detection_day"
HISTORY_COLUMNS = [*DETECTION_KEY, CAMERA_ID, ITEM, DETECTED_AT, DAY]
_TYPES = {ITEM: "string", DAY: "date"}  # all others are bigint
# The source under which the detection table itself is taken in; feed batches go by their number.
TABLE_SOURCE = "detections"

_NUMBER = "__row"
_COMMIT = "source string, detection_day date, day_rows bigint"


def _commits(spark: SparkSession, path: str) -> DataFrame:
    """(source, detection_day, day_rows, load) of all loads that were completed."""
    folder = f"{path}/commits"
    if not parquet_exists(spark, folder):
        return spark.createDataFrame([], f"{_COMMIT}, load string")
    return spark.read.schema(f"{_COMMIT}, load string").parquet(folder)


def _day_versions(spark: SparkSession, path: str) -> dict[date, tuple[str, int]]:
    """Each day's current version: the load that wrote it and its rows; days without detections are left out."""
    latest = _commits(spark, path).where(F.col(DAY).isNotNull()).groupBy(DAY).agg(
        F.max(F.struct("load", "day_rows")).alias("latest")).where("latest.day_rows > 0")
    # One row per day: a short list.
    return {row[DAY]: tuple(row["latest"]) for row in latest.collect()}


def current_days(spark: SparkSession, path: str) -> dict[date, str]:
    """The load that wrote each day's current version; days without detections are left out."""
    return {day: load for day, (load, _) in _day_versions(spark, path).items()}


def _read_days(spark: SparkSession, path: str, loads: dict[date, str]) -> DataFrame:
    if not loads:
        return spark.createDataFrame([], ", ".join(f"{c} {_TYPES.get(c, 'bigint')}" for c in HISTORY_COLUMNS))
    folder = f"{path}/days"
    rows = spark.read.option("basePath", folder).parquet(
        *[f"{folder}/{DAY}={day}/load={load}" for day, load in sorted(loads.items())])
    return rows.select(*HISTORY_COLUMNS[:-1], F.col(DAY).cast("date").alias(DAY))


def read_history(spark: SparkSession, path: str, first: date | None = None, last: date | None = None) -> DataFrame:
    """The history from day ``first`` to day ``last``; only the files of these days are opened."""
    return _read_days(spark, path, {day: load for day, load in current_days(spark, path).items()
                                    if (first is None or day >= first) and (last is None or day <= last)})


def read_faulty(spark: SparkSession, path: str) -> DataFrame:
    """Rows of completed loads that were set aside for their time."""
    done = _commits(spark, path).select("load").distinct()
    return spark.read.parquet(f"{path}/faulty").join(F.broadcast(done), "load", "left_semi").drop("load")


def _changes(history: DataFrame, fresh: DataFrame) -> DataFrame:
    """Rows of ``fresh`` that are new to the history or replace a later report, with ``old_day``, where that stands.

    Only the key and order columns of the history are scanned, against the broadcast keys of the load.
    """
    order = [DETECTED_AT, CAMERA_ID, ITEM]
    keys = broadcast_if_small(fresh.select(*DETECTION_KEY))
    old = history.join(keys, DETECTION_KEY, "left_semi").select(
        *DETECTION_KEY, F.struct(*order).alias("old"), F.col(DAY).alias("old_day"))
    return fresh.join(old, DETECTION_KEY, "left").where(F.col("old").isNull() | (F.struct(*order) < F.col("old"))).drop("old")


def _gains(changes: DataFrame) -> dict[date, int]:
    """How many rows each day touched by ``changes`` gains, less those that leave it."""
    moves = changes.select(F.inline(F.array(F.struct(F.col(DAY), F.lit(1).alias("gain")),
                                            F.struct(F.col("old_day").alias(DAY), F.lit(-1).alias("gain")))))
    # New detections leave no day.  Days touched by one load: a short list.
    return dict(moves.where(F.col(DAY).isNotNull() | (F.col("gain") > 0)).groupBy(DAY).agg(F.sum("gain")).collect())


def _sources_and_faulty_rows(rows: DataFrame, sound: Column) -> DataFrame:
    """In one scan, each complete row that isn't ``sound`` and each source of ``rows``, the latter with all else null.

    ``rows`` are numbered, so that equal faulty rows all stay.
    """
    faulty = all_present(DETECTION_COLUMNS) & ~sound
    return rows.select("source", *[F.when(faulty, F.col(c)).alias(c) for c in rows.columns if c != "source"]).distinct()


def add_rows(spark: SparkSession, path: str, rows: DataFrame, start_ms: int = REPORTING_START_MS,
             end_ms: int = REPORTING_END_MS) -> list[date]:
    """Take the sources of ``rows`` that the history doesn't have yet; returns the days rewritten.

    ``rows`` has the detection columns and ``source``.  Of all reports of a (location, detection id) with a time in
    ``[start_ms, end_ms)`` the history keeps the least by time, camera and item, on the day of its time.
    Rows with an empty field are skipped.
    """
    checkpoint_dir(spark)
    path = path.rstrip("/")
    done = _commits(spark, path)
    rows = rows.withColumn(_NUMBER, F.monotonically_increasing_id()).join(
        broadcast_if_small(done.select("source").distinct()), "source", "left_anti")
    sound = (F.col(DETECTED_AT) >= start_ms) & (F.col(DETECTED_AT) < end_ms)
    found = _sources_and_faulty_rows(rows, sound).checkpoint()
    if found.isEmpty():
        return []
    last = done.agg(F.max("load")).first()[0]
    load = f"{int(last.split('-')[0]) + 1 if last else 0:08d}-{uuid.uuid4().hex[:8]}"

    valid_rows(found).drop(_NUMBER).write.parquet(f"{path}/faulty/load={load}")
    fresh = dedup_detections(valid_rows(rows).where(sound)).withColumn(DAY, ms_to_day(DETECTED_AT))
    if last is None:
        content = fresh
    else:
        before = _day_versions(spark, path)
        loads = {day: version for day, (version, _) in before.items()}
        changes = _changes(_read_days(spark, path, loads), fresh.checkpoint()).checkpoint()
        gains = _gains(changes)
        kept = _read_days(spark, path, {day: loads[day] for day in gains if day in loads}).join(
            broadcast_if_small(changes.select(*DETECTION_KEY)), DETECTION_KEY, "left_anti")
        content = kept.select(*HISTORY_COLUMNS).unionByName(changes.select(*HISTORY_COLUMNS))
    # Rebalancing gives small days one file and splits large ones.
    content.hint("rebalance", DAY).sortWithinPartitions(DAY, *DETECTION_KEY).withColumn("load", F.lit(load)).write.mode(
        "append").partitionBy(DAY, "load").parquet(f"{path}/days")

    # A detection stands in the history once, so what the changes move gives the rows of a rewritten day.
    counts = _rows_per_day(spark, path, load) if last is None else {
        day: before.get(day, (None, 0))[1] + gain for day, gain in gains.items()}
    commit(spark, path, load, found.select("source").distinct(), sorted(counts.items()))
    return sorted(counts)


def _rows_per_day(spark: SparkSession, path: str, load: str) -> dict[date, int]:
    """How many rows a load wrote to each day, from the files' metadata."""
    written = f"{path}/days/{DAY}=*/load={load}"
    if not parquet_exists(spark, written):
        return {}
    rows = spark.read.option("basePath", f"{path}/days").parquet(written)
    return dict(rows.groupBy(F.col(DAY).cast("date")).count().collect())


def commit(spark: SparkSession, path: str, load: str, sources: DataFrame, days: list[tuple[date, int]]) -> None:
    """Make a load count, by one file that names its sources and days."""
    rewritten = spark.createDataFrame([(None, day, n) for day, n in days], _COMMIT)
    sources.select("source", F.lit(None).cast("date").alias(DAY), F.lit(None).cast("bigint").alias("day_rows")).unionByName(
        rewritten).coalesce(1).write.parquet(f"{path}/commits/load={load}")


def table_rows(detections: DataFrame) -> DataFrame:
    """The detection table as one source."""
    return detections.select(*DETECTION_COLUMNS, F.lit(TABLE_SOURCE).alias("source"))


def feed_rows(feed: DataFrame) -> DataFrame:
    """The landed feed, each batch a source of its own."""
    return feed.select(*DETECTION_COLUMNS, F.col("batch_id").cast("string").alias("source"))


def detection_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build a history in a fresh folder from a data folder's detections and then its feed; return all its days."""
    path = work_path(spark, "detection-history")
    add_rows(spark, path, table_rows(read_detections(spark, folder)))
    add_rows(spark, path, feed_rows(read_feed(spark, folder)))
    return read_history(spark, path)


DETECTION_HISTORY_JOB_SQL = f"""WITH reports AS (
  SELECT geographical_location_oid, detection_oid, video_camera_oid, item_name, timestamp_detected FROM detections
  UNION ALL
  SELECT geographical_location_oid, detection_oid, video_camera_oid, item_name, timestamp_detected FROM detection_feed)
SELECT *, CAST(epoch_ms(timestamp_detected) AS DATE) AS detection_day
FROM reports
WHERE geographical_location_oid IS NOT NULL AND video_camera_oid IS NOT NULL AND detection_oid IS NOT NULL
  AND item_name IS NOT NULL AND timestamp_detected >= {REPORTING_START_MS} AND timestamp_detected < {REPORTING_END_MS}
QUALIFY row_number() OVER (PARTITION BY geographical_location_oid, detection_oid
                           ORDER BY timestamp_detected, video_camera_oid, item_name) = 1"""


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(description="Take new detections and feed batches into the detection history.")
    parser.add_argument("--history", required=True, help="folder of the history")
    parser.add_argument("--detections", help="Parquet path of the detection table, taken in once")
    parser.add_argument("--feed", help="Parquet path of the landed feed; batches already taken in are skipped")
    parser.add_argument("--from-ms", type=int, required=True, help="start of the reporting window, ms since 1970")
    parser.add_argument("--to-ms", type=int, required=True, help="end of the reporting window (exclusive)")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("detection-history").getOrCreate()
    if args.detections:
        add_rows(spark, args.history, table_rows(spark.read.parquet(args.detections)), args.from_ms, args.to_ms)
    if args.feed:
        add_rows(spark, args.history, feed_rows(spark.read.parquet(args.feed)), args.from_ms, args.to_ms)


if __name__ == "__main__":
    main()
