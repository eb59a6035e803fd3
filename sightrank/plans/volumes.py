"""Detection volumes at every level, and the days on which they shifted."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import MS_PER_DAY, ms_to_day
from ..operators.dedup import dedup_detections
from ..schemas import CAMERA_ID, DETECTED_AT, ITEM, LOCATION_ID
from ..sources.tables import read_detections
from .activity import REPORTING_END_MS, REPORTING_START_MS
from .sql import SURVIVORS_CTE

DAY = "detection_day"
# What a further period must save in total cost, and the difference up to which costs count as equal.
PERIOD_COST = 10.0
SAME_COST = 1e-6


def detection_volume_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Detections and distinct items at 12 levels: all, per location or per camera there; per day; per item.

    The levels per item come from one pass of grouping sets over counts; those without items then add up the rows of the same
    level with items, one per distinct item, so nothing is counted distinct.  Null means all.
    """
    survivors = dedup_detections(read_detections(spark, folder))
    cells = survivors.groupBy(LOCATION_ID, CAMERA_ID, ms_to_day(DETECTED_AT).alias(DAY), ITEM).agg(
        F.count(F.lit(1)).alias("detections"))
    keys = [F.col(c) for c in (LOCATION_ID, CAMERA_ID, DAY, ITEM)]
    location, camera, day, item = keys
    sets = [[*place, *time, item] for place in ([], [location], [location, camera]) for time in ([], [day])]
    per_item = cells.groupingSets(sets, *keys).agg(F.sum("detections").alias("detections"), F.grouping_id().alias("level"))
    # A row per item, and its share in the row for all items.
    rows = per_item.withColumn("of_item", F.explode(F.array(F.lit(True), F.lit(False)))).withColumn(
        ITEM, F.when(F.col("of_item"), item))
    return rows.groupBy("level", "of_item", *keys).agg(
        F.sum("detections").alias("detections"), F.count(F.lit(1)).alias("distinct_items")).drop("level", "of_item")


DETECTION_VOLUME_CUBE_SQL = f"""WITH {SURVIVORS_CTE},
dated AS (SELECT *, CAST(epoch_ms(timestamp_detected) AS DATE) AS detection_day FROM survivors)
SELECT geographical_location_oid, video_camera_oid, detection_day, item_name, count(*) AS detections,
       count(DISTINCT item_name) AS distinct_items
FROM dated
GROUP BY GROUPING SETS (
  (), (geographical_location_oid), (geographical_location_oid, video_camera_oid),
  (detection_day), (geographical_location_oid, detection_day), (geographical_location_oid, video_camera_oid, detection_day),
  (item_name), (geographical_location_oid, item_name), (geographical_location_oid, video_camera_oid, item_name),
  (detection_day, item_name), (geographical_location_oid, detection_day, item_name),
  (geographical_location_oid, video_camera_oid, detection_day, item_name))
HAVING count(*) > 0"""


def split_periods(counts: np.ndarray) -> list[list[int]]:
    """First days of the periods into which each row of daily counts splits at the least cost.

    A period of n days with S detections costs ``PERIOD_COST`` - 2 S ln(S / n).  Of splits that cost the same, the one
    with the fewest periods counts, then the one whose periods start earliest.
    """
    rows, days = counts.shape
    sums = np.concatenate([np.zeros((rows, 1)), np.cumsum(counts, axis=1)], axis=1)
    cost = np.full((days, days + 1, rows), np.inf)
    for first in range(days):
        for end in range(first + 1, days + 1):
            total = sums[:, end] - sums[:, first]
            cost[first, end] = PERIOD_COST - 2 * total * np.log(np.maximum(total, 1) / (end - first)) * (total > 0)
    # least[k][first]: least cost of the days from ``first`` on in exactly k periods.
    least = np.full((days + 1, days + 1, rows), np.inf)
    least[0, days] = 0
    for k in range(1, days + 1):
        for first in range(days - k, -1, -1):
            least[k, first] = (cost[first, first + 1:] + least[k - 1, first + 1:]).min(axis=0)
    found = []
    for row in range(rows):
        budget = least[:, 0, row].min() + SAME_COST
        left, first, starts = int(np.argmax(least[:, 0, row] <= budget)), 0, []
        while first < days:
            starts.append(first)
            options = cost[first, first + 1:, row] + least[left - 1, first + 1:, row]
            end = first + 1 + int(np.argmax(options <= budget))
            budget, left, first = budget - cost[first, end, row], left - 1, end
        found.append(starts)
    return found


def change_points(daily: DataFrame, start: date, days: int) -> DataFrame:
    """Periods of steady volume of every location, from ``(location, day, detections)`` with days counted from ``start``."""
    per_location = daily.groupBy(LOCATION_ID).agg(F.map_from_entries(F.collect_list(F.struct("day", "detections"))).alias("counts"))
    every_day = F.transform(F.sequence(F.lit(0), F.lit(days - 1)), lambda day: F.coalesce(F.col("counts")[day], F.lit(0)))

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.iloc[at:at + 1000]
                counts = np.array(part["counts"].tolist(), dtype=np.float64).reshape(len(part), days)
                rows = [(location, start + timedelta(first), start + timedelta(end - 1), int(row[first:end].sum()),
                         row[first:end].sum() / (end - first))
                        for location, row, starts in zip(part[LOCATION_ID], counts, split_periods(counts))
                        for first, end in zip(starts, [*starts[1:], days])]
                yield pd.DataFrame(rows, columns=[LOCATION_ID, "period_start", "period_end", "detections", "daily_mean"])

    return per_location.select(LOCATION_ID, every_day.alias("counts")).mapInPandas(
        split, f"{LOCATION_ID} bigint, period_start date, period_end date, detections bigint, daily_mean double")


def volume_change_points(spark: SparkSession, folder: str) -> DataFrame:
    """The periods between lasting shifts of each location's daily detections."""
    survivors = dedup_detections(read_detections(spark, folder)).where(
        (F.col(DETECTED_AT) >= REPORTING_START_MS) & (F.col(DETECTED_AT) < REPORTING_END_MS))
    day = ((F.col(DETECTED_AT) - REPORTING_START_MS) / MS_PER_DAY).cast("int")
    daily = survivors.groupBy(LOCATION_ID, day.alias("day")).agg(F.count(F.lit(1)).alias("detections"))
    start = date(1970, 1, 1) + timedelta(milliseconds=REPORTING_START_MS)
    return change_points(daily, start, (REPORTING_END_MS - REPORTING_START_MS) // MS_PER_DAY)
