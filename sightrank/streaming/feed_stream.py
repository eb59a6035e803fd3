"""Keeping results current as feed batches land.

Pipeline of every job:

1. ``landing_stream`` reads Parquet files as they land in a folder (the file
   stream source takes them in arrival order, ``max_files`` per micro-batch).
2. ``survivor_updates`` keeps, in Spark's state store, the least row of every
   (location, detection id) under the job's order, and emits in update mode
   the detections a micro-batch touched.
3. ``FeedSink.process`` (``foreachBatch``) compares them with the latest
   recorded row of each detection in an append-only changelog, records the
   changes for the epoch, and hands them to the job's handlers, which keep
   their outputs as one snapshot per epoch.

Every write of epoch E goes to a path of its own and reads only epochs
before E, so replaying an epoch after a failure rewrites the same data: the
checkpoint plus these idempotent writes give exactly-once results, and a
restarted query neither loses nor double-counts a batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import all_present, ms_to_hour_start
from ..operators import ranking
from ..operators.dedup import least_per_key
from ..operators.joins import broadcast_if_small
from ..schemas import (
    CAMERA_ID,
    DETECTED_AT,
    DETECTION_COLUMNS,
    DETECTION_KEY,
    FEED_SCHEMA,
    ITEM,
    LOCATION_ID,
)
from ..sources.parquet import parquet_exists

# Orders that pick a detection's surviving row.
FIRST_ARRIVAL = ("received_at", DETECTED_AT, CAMERA_ID, ITEM)
LEAST_DETECTION = (DETECTED_AT, CAMERA_ID, ITEM)

_FIELDS = ("received_at", DETECTED_AT, CAMERA_ID, ITEM)


def landing_stream(spark: SparkSession, landing: str, max_files: int = 1) -> DataFrame:
    """The landing folder as a stream, read with the feed's declared schema."""
    return (
        spark.readStream.schema(FEED_SCHEMA)
        .option("maxFilesPerTrigger", max_files)
        .parquet(landing)
    )


def _fields(order: Sequence[str]) -> list[str]:
    return list(order) + [c for c in _FIELDS if c not in order]


def survivor_updates(stream: DataFrame, order: Sequence[str]) -> DataFrame:
    """Per touched (location, id): its least valid row so far, first and latest arrival."""
    valid = stream.where(all_present(DETECTION_COLUMNS))
    return valid.groupBy(*DETECTION_KEY).agg(
        F.min(F.struct(*_fields(order))).alias("best"),
        F.min("received_at").alias("first_arrival"),
        F.max("received_at").alias("latest_arrival"),
    )




# The row that a change replaces, null for a new detection.
_REPLACED = {"old_item": "string", "old_received_at": "timestamp", "old_detected_at": "bigint"}


def _replacing_nothing(rows: DataFrame) -> DataFrame:
    return rows.select("*", *[F.lit(None).cast(kind).alias(name) for name, kind in _REPLACED.items()])


class Handler:
    """Keeps one output current from each epoch's changes."""

    name = "handler"

    def apply(self, sink: FeedSink, epoch: int, prev: int | None, changes: DataFrame, watermark) -> None:
        raise NotImplementedError

    def result(self, sink: FeedSink) -> DataFrame:
        raise NotImplementedError


class FeedSink:
    """``foreachBatch`` target that records changes and drives the handlers."""

    def __init__(self, out: str, order: Sequence[str], handlers: Sequence[Handler]):
        self.out = out.rstrip("/")
        self.order = tuple(order)
        self.handlers = list(handlers)

    def path(self, *parts) -> str:
        return "/".join([self.out, *[str(p) for p in parts]])

    def committed(self, spark: SparkSession) -> DataFrame | None:
        p = self.path("_commits")
        return spark.read.parquet(p) if parquet_exists(spark, p) else None

    def last_commit(self, spark: SparkSession, before: int | None = None):
        """(epoch, watermark) of the latest committed epoch (before ``before``), or (None, None).

        Micro-batch ids are consecutive, so the epoch just before ``before`` is
        read directly; the whole commit log is read only when it is missing.
        """
        if before is not None and before > 0:
            direct = self.path("_commits", f"epoch={before - 1}")
            if parquet_exists(spark, direct):
                row = spark.read.parquet(direct).first()
                return before - 1, row["watermark"]
        commits = self.committed(spark)
        if commits is None:
            return None, None
        if before is not None:
            commits = commits.where(F.col("epoch") < before)
        row = commits.orderBy(F.col("epoch").desc()).limit(1).collect()
        return (row[0]["epoch"], row[0]["watermark"]) if row else (None, None)

    def process(self, df: DataFrame, epoch: int) -> None:
        spark = df.sparkSession
        prev, prev_mark = self.last_commit(spark, before=epoch)
        changes_root = self.path("changes")
        change_path = self.path("changes", f"epoch={epoch}")
        order_new = F.struct(*[F.col(c) for c in self.order])

        if prev is None or not parquet_exists(spark, changes_root):
            # Nothing recorded yet: every detection of the epoch is a change.
            _replacing_nothing(df.select(*DETECTION_KEY, "best.*", "latest_arrival")).write.mode("overwrite").parquet(change_path)
            changes = spark.read.parquet(change_path)
            batch_mark = changes.agg(F.max("latest_arrival")).first()[0]
        else:
            touched_path = self.path("_touched", f"epoch={epoch}")
            df.select(*DETECTION_KEY, "best.*", "first_arrival", "latest_arrival").write.mode(
                "overwrite").parquet(touched_path)
            touched = spark.read.parquet(touched_path)
            # A detection first seen after everything processed so far cannot be in
            # the changelog; only the others (re-deliveries) are looked up there.
            seen_before = F.coalesce(F.col("first_arrival") <= F.lit(prev_mark).cast("timestamp"), F.lit(True))
            fresh = _replacing_nothing(touched.where(~seen_before))
            again = touched.where(seen_before)
            keys = broadcast_if_small(again.select(*DETECTION_KEY))
            history = spark.read.parquet(changes_root).where(F.col("epoch") <= prev)
            history = history.join(keys, DETECTION_KEY, "left_semi")
            latest = least_per_key(history, DETECTION_KEY, [F.col("epoch").desc()]).select(
                *DETECTION_KEY, F.col(ITEM).alias("old_item"), F.col("received_at").alias("old_received_at"),
                F.col(DETECTED_AT).alias("old_detected_at"),
                F.struct(*[F.col(c).alias(c) for c in self.order]).alias("__old"),
            )
            joined = again.join(latest, DETECTION_KEY, "left")
            moved = joined.where(F.col("__old").isNull() | (order_new < F.col("__old"))).drop("__old")
            fresh.unionByName(moved).drop("first_arrival").write.mode("overwrite").parquet(change_path)
            changes = spark.read.parquet(change_path)
            batch_mark = touched.agg(F.max("latest_arrival")).first()[0]

        marks = [m for m in (prev_mark, batch_mark) if m is not None]
        watermark = max(marks) if marks else None
        for handler in self.handlers:
            handler.apply(self, epoch, prev, changes, watermark)
        spark.createDataFrame([(epoch, watermark)], "epoch bigint, watermark timestamp").write.mode(
            "overwrite").parquet(self.path("_commits", f"epoch={epoch}"))

    def committed_epochs(self, spark: SparkSession) -> list[int]:
        commits = self.committed(spark)
        # One row per micro-batch: a short list.
        return [] if commits is None else [r[0] for r in commits.select("epoch").collect()]

    def survivors(self, spark: SparkSession) -> DataFrame:
        """The current surviving row of every detection, from committed epochs."""
        epochs = self.committed_epochs(spark)
        changes = spark.read.parquet(self.path("changes")).where(F.col("epoch").isin(epochs))
        return least_per_key(changes, DETECTION_KEY, [F.col("epoch").desc()]).drop(
            "epoch", "latest_arrival", *_REPLACED)


def _snapshot(sink: FeedSink, spark: SparkSession, name: str, epoch: int | None) -> DataFrame | None:
    if epoch is None:
        return None
    p = sink.path(name, f"epoch={epoch}")
    return spark.read.parquet(p) if parquet_exists(spark, p) else None


def _latest_snapshot(sink: FeedSink, spark: SparkSession, name: str) -> DataFrame:
    epoch, _ = sink.last_commit(spark)
    snap = _snapshot(sink, spark, name, epoch)
    if snap is None:
        raise ValueError(f"no committed output {name!r} under {sink.out}")
    return snap


class ItemCounts(Handler):
    """Survivor counts per (location, item), one snapshot per epoch."""

    name = "counts"

    def apply(self, sink, epoch, prev, changes, watermark):
        spark = changes.sparkSession
        deltas = changes.select(LOCATION_ID, ITEM, F.lit(1).alias("__d")).unionByName(
            changes.where(F.col("old_item").isNotNull()).select(
                LOCATION_ID, F.col("old_item").alias(ITEM), F.lit(-1).alias("__d"))
        ).groupBy(LOCATION_ID, ITEM).agg(F.sum("__d").alias("__d"))
        before = _snapshot(sink, spark, self.name, prev)
        if before is None:
            updated = deltas.select(LOCATION_ID, ITEM, F.col("__d").cast("bigint").alias("detection_count"))
        else:
            updated = before.join(deltas, [LOCATION_ID, ITEM], "full_outer").select(
                LOCATION_ID, ITEM,
                (F.coalesce("detection_count", F.lit(0)) + F.coalesce("__d", F.lit(0))).cast("bigint")
                .alias("detection_count"),
            )
        updated.where(F.col("detection_count") > 0).write.mode("overwrite").parquet(
            sink.path(self.name, f"epoch={epoch}"))

    def result(self, sink):
        return _latest_snapshot(sink, SparkSession.getActiveSession(), self.name)


class Ranking(Handler):
    """The current top ``n`` pairs (global) or items per location, after each epoch."""

    def __init__(self, n: int, per_location: bool):
        self.n = n
        self.per_location = per_location
        self.name = "ranking_location" if per_location else "ranking_global"

    def apply(self, sink, epoch, prev, changes, watermark):
        spark = changes.sparkSession
        counts = _snapshot(sink, spark, ItemCounts.name, epoch)
        if self.per_location:
            top = ranking.top_n_per_group(counts, [LOCATION_ID], self.n,
                                          [F.col("detection_count").desc(), F.col(ITEM).asc()])
        else:
            top = ranking.top_n(counts, self.n, [F.col("detection_count").desc(), F.col(LOCATION_ID).asc(),
                                                 F.col(ITEM).asc()])
        top.write.mode("overwrite").parquet(sink.path(self.name, f"epoch={epoch}"))

    def result(self, sink):
        return _latest_snapshot(sink, SparkSession.getActiveSession(), self.name)


class HourlyWindows(Handler):
    """Hourly event-time counts accepting survivors up to ``allowed_ms`` after the window end.

    A window is final once the latest arrival seen passes its end plus the
    allowed lateness; its counts are then written once to ``windows_final``.
    Open windows are carried from epoch to epoch.
    """

    name = "windows"

    def __init__(self, allowed_ms: int = 2 * 3_600_000):
        self.allowed_ms = allowed_ms

    def apply(self, sink, epoch, prev, changes, watermark):
        spark = changes.sparkSession

        def counted(detected_at: str, received_at: str, item: str, sign: int) -> DataFrame:
            start = ms_to_hour_start(detected_at)
            limit = F.timestamp_millis(F.unix_millis(start) + F.lit(3_600_000 + self.allowed_ms))
            return changes.where(F.col(item).isNotNull() & (F.col(received_at) <= limit)).select(
                start.alias("window_start"), LOCATION_ID, F.col(item).alias(ITEM), F.lit(sign).alias("__d"), limit.alias("__limit"))

        # A replaced row leaves the window that counted it.
        deltas = counted(DETECTED_AT, "received_at", ITEM, 1).unionByName(
            counted("old_detected_at", "old_received_at", "old_item", -1)).groupBy("window_start", LOCATION_ID, ITEM).agg(
            F.sum("__d").alias("__d"), F.max("__limit").alias("__limit"))
        before = _snapshot(sink, spark, "windows_open", prev)
        if before is not None:
            deltas = before.unionByName(deltas).groupBy("window_start", LOCATION_ID, ITEM).agg(
                F.sum("__d").alias("__d"), F.max("__limit").alias("__limit"))
        snap = sink.path("_windows_all", f"epoch={epoch}")
        deltas.write.mode("overwrite").parquet(snap)
        allw = spark.read.parquet(snap)
        final = F.lit(watermark).cast("timestamp") > F.col("__limit") if watermark is not None else F.lit(False)
        allw.where(final).select("window_start", LOCATION_ID, ITEM, F.col("__d").cast("bigint").alias(
            "detection_count")).write.mode("overwrite").parquet(sink.path("windows_final", f"epoch={epoch}"))
        allw.where(~final).write.mode("overwrite").parquet(sink.path("windows_open", f"epoch={epoch}"))

    def final_windows(self, sink) -> DataFrame:
        spark = SparkSession.getActiveSession()
        epochs = sink.committed_epochs(spark)
        return spark.read.parquet(sink.path("windows_final")).where(F.col("epoch").isin(epochs)).drop("epoch")

    def result(self, sink):
        """Final windows, with later corrections of them, plus the counts of windows still open."""
        spark = SparkSession.getActiveSession()
        open_ = _latest_snapshot(sink, spark, "windows_open").select(
            "window_start", LOCATION_ID, ITEM, F.col("__d").cast("bigint").alias("detection_count"))
        return self.final_windows(sink).unionByName(open_).groupBy("window_start", LOCATION_ID, ITEM).agg(
            F.sum("detection_count").alias("detection_count")).where("detection_count > 0")


class HeavyItems(Handler):
    """Misra-Gries summary of item counts over all survivors, at most ``k`` counters.

    Every item's count is underestimated by at most survivors / (k + 1).
    """

    name = "heavy"

    def __init__(self, k: int = 2000):
        self.k = k

    def apply(self, sink, epoch, prev, changes, watermark):
        spark = changes.sparkSession
        # A replaced row's count moves to the new item.
        counts = changes.select(ITEM, F.lit(1).alias("__count")).unionByName(changes.where(F.col("old_item").isNotNull()).select(
            F.col("old_item").alias(ITEM), F.lit(-1).alias("__count"))).groupBy(ITEM).agg(F.sum("__count").alias("__count"))
        added = changes.where(F.col("old_item").isNull()).count()
        before = _snapshot(sink, spark, self.name, prev)
        total_before = 0
        if before is not None:
            total_before = spark.read.parquet(sink.path("heavy_total", f"epoch={prev}")).first()[0]
            counts = before.unionByName(counts).groupBy(ITEM).agg(F.sum("__count").alias("__count"))
        merged_path = sink.path("_heavy_merged", f"epoch={epoch}")
        counts.where("__count > 0").write.mode("overwrite").parquet(merged_path)
        counts = spark.read.parquet(merged_path)
        cut_row = counts.orderBy(F.col("__count").desc()).offset(self.k).limit(1).collect()
        if cut_row:
            cut = cut_row[0]["__count"]
            counts = counts.select(ITEM, (F.col("__count") - F.lit(cut)).alias("__count")).where(F.col("__count") > 0)
        counts.write.mode("overwrite").parquet(sink.path(self.name, f"epoch={epoch}"))
        spark.createDataFrame([(total_before + added,)], "total bigint").write.mode("overwrite").parquet(
            sink.path("heavy_total", f"epoch={epoch}"))

    def result(self, sink, min_share: float = 0.01, slack: float | None = None):
        """Items whose estimated share reaches ``min_share`` less half the error bound."""
        spark = SparkSession.getActiveSession()
        epoch, _ = sink.last_commit(spark)
        total = spark.read.parquet(sink.path("heavy_total", f"epoch={epoch}")).first()[0]
        margin = (1.0 / (self.k + 1)) if slack is None else slack
        summary = _snapshot(sink, spark, self.name, epoch)
        est = summary.select(ITEM, (F.col("__count") / F.lit(float(total)) + F.lit(margin / 2)).alias(
            "estimated_share"))
        return est.where(F.col("estimated_share") >= F.lit(min_share - margin / 2))


def run_feed_stream(spark: SparkSession, landing: str, checkpoint: str, out: str, order: Sequence[str],
                    handlers: Sequence[Handler], max_files: int = 1) -> FeedSink:
    """Process everything that has landed, then stop; rerun to continue from the checkpoint."""
    sink = FeedSink(out, order, handlers)
    updates = survivor_updates(landing_stream(spark, landing, max_files), order)
    query = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink.process)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return sink
