"""Approximate counts for very large inputs, with stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import frequency_order
from ..operators import dedup, ranking
from ..operators.sampling import smallest_per_group
from ..operators.sketches import count_min_sketch, misra_gries, sketch_estimates
from ..schemas import CAMERA_ID, DETECTED_AT, DETECTION_ID, ITEM, LOCATION_ID
from ..sources.tables import read_detections

# Relative standard deviation asked of the distinct-count sketches.
DISTINCT_RSD = 0.01
# Count-min sketch: overcount at most SKETCH_EPS of all survivors for a pair
# with probability 1 - exp(-SKETCH_DEPTH).
SKETCH_EPS = 0.00025
SKETCH_DEPTH = 5
# Misra-Gries counters kept per task: undercount at most survivors / (k + 1).
HEAVY_HITTER_COUNTERS = 2000
# Default seed of the repeatable sample.
SAMPLE_SEED = 20260302


def approx_distinct_items_per_location(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct item names per location (HyperLogLog++, merged per task)."""
    return read_detections(spark, folder).groupBy(LOCATION_ID).agg(
        F.approx_count_distinct(ITEM, rsd=DISTINCT_RSD).alias("estimated_items")
    )


def approx_distinct_detections_per_location(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct detection ids per location (HyperLogLog++, merged per task)."""
    return read_detections(spark, folder).groupBy(LOCATION_ID).agg(
        F.approx_count_distinct(DETECTION_ID, rsd=DISTINCT_RSD).alias("estimated_detections")
    )


def approx_item_counts_sketch(spark: SparkSession, folder: str) -> DataFrame:
    """Every (location, item) count estimated from a count-min sketch; never undercounts."""
    surv = dedup.dedup_detections(read_detections(spark, folder)).select(LOCATION_ID, ITEM)
    keys = [LOCATION_ID, ITEM]
    sketch = count_min_sketch(surv, keys, SKETCH_EPS, SKETCH_DEPTH)
    pairs = surv.distinct()
    return sketch_estimates(pairs, sketch, keys, SKETCH_EPS, SKETCH_DEPTH)


def approx_top_items_global(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` most frequent (location, item) pairs from merged Misra-Gries summaries.

    Every estimate is within survivors / (k + 1) below the true count, so
    only at most k rows per task cross the shuffle however many distinct
    pairs exist.
    """
    surv = dedup.dedup_detections(read_detections(spark, folder)).select(LOCATION_ID, ITEM)
    summary = misra_gries(surv, [LOCATION_ID, ITEM], HEAVY_HITTER_COUNTERS).withColumnRenamed(
        "__count", "estimated_count"
    )
    return ranking.top_n(summary, n, frequency_order("estimated_count", LOCATION_ID, ITEM))


def stratified_detection_sample(spark: SparkSession, folder: str, seed: int = SAMPLE_SEED) -> DataFrame:
    """A repeatable sample of exactly ceil(n/100) deduplicated detections per location.

    Each survivor gets a seeded hash score; a location keeps its lowest
    scores.  The selection never sorts a whole location in one task.
    """
    surv = dedup.dedup_detections(read_detections(spark, folder))
    def quota(size):
        return F.ceil(size / F.lit(100))

    score = F.xxhash64(F.lit(seed), F.col(LOCATION_ID), F.col(DETECTION_ID))
    sample = smallest_per_group(surv, LOCATION_ID, score, [DETECTION_ID], quota)
    return sample.select(LOCATION_ID, DETECTION_ID, CAMERA_ID, ITEM, DETECTED_AT)
