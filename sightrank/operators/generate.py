"""Repeatable synthetic tables, generated as distributed jobs over ``spark.range``.

Every value is a function of (seed, tag, row index) through an MD5 draw,
so the rows do not depend on the number of partitions or tasks, and the
same draws can be reproduced in SQL engines that offer ``md5``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.digests import first_64_bits, with_endings
from ..schemas import (
    CAMERA_ID,
    DETECTED_AT,
    DETECTION_ID,
    ITEM,
    LOCATION_ID,
    LOCATION_NAME,
)

# Characters of generated text: digits, then upper-case, then lower-case ASCII letters.
ALPHANUMERIC = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

# The hot location key: the largest bigint.
HOT_KEY = 9223372036854775807


def _messages(seed: int, tag: str, idx: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(f"{seed}:{tag}", idx.cast(pa.string()), ":")


def draw60(seed: int, tag: str, idx: Column, below: int = 2**60) -> Column:
    """A non-negative 60-bit draw, modulo ``below``."""
    def drawn(idx: pa.Array) -> pa.Array:
        bits = first_64_bits(_messages(seed, tag, idx))
        return pa.array((bits >> np.uint64(4)).astype(np.int64) % below)

    return F.arrow_udf(drawn, "bigint")(idx)


def draw64(seed: int, tag: str, idx: Column) -> Column:
    """A draw over all 64-bit values, the digest's order kept."""
    def drawn(idx: pa.Array) -> pa.Array:
        bits = first_64_bits(_messages(seed, tag, idx))
        return pa.array((bits ^ np.uint64(2**63)).view(np.int64))

    return F.arrow_udf(drawn, "bigint")(idx)


def _texts(seed: int, tag: str, idx: pa.Array, length: int) -> pa.Array:
    letters = np.frombuffer(ALPHANUMERIC.encode(), np.uint8)
    places = idx.dictionary_encode()  # rows that share an index share its text
    heads = _messages(seed, tag, places.dictionary)
    drawn = np.empty((length, len(heads)), np.uint8)
    for k, messages in enumerate(with_endings(heads, [f":{k}" for k in range(length)])):
        bits = first_64_bits(messages)
        drawn[k] = letters[(bits >> np.uint64(4)) % np.uint64(len(letters))]
    drawn = np.ascontiguousarray(drawn.T)
    return pa.array(drawn.view(f"S{length}").ravel(), pa.binary()).cast(pa.string()).take(places.indices)


def draw_text(seed: int, tag: str, idx: Column, length: int) -> Column:
    """``length`` alphanumeric characters, one draw per position."""
    if length <= 0:
        return F.lit("")
    return F.arrow_udf(lambda idx: _texts(seed, tag, idx, length), "string")(idx)


def _range(spark: SparkSession, n: int, name: str = "id", partitions: int | None = None) -> DataFrame:
    return spark.range(0, n, 1, partitions).withColumnRenamed("id", name)


def skewed_keys(spark: SparkSession, n: int, seed: int, hot: int = HOT_KEY,
                partitions: int | None = None) -> DataFrame:
    """(key_index, key): indexes from ceil(n/2) on hold ``hot``, the rest a seeded draw."""
    if n < 0:
        raise ValueError("n must not be negative")
    idx = F.col("key_index")
    return _range(spark, n, "key_index", partitions).select(
        "key_index",
        F.when(idx >= F.lit((n + 1) // 2), F.lit(hot)).otherwise(draw64(seed, "key", idx)).alias("key"),
    )


def pool_draw(seed: int, tag: str, idx: Column, pool: int) -> Column:
    """A uniform draw, with replacement, from a pool of ``pool`` seeded bigints."""
    return draw64(seed, f"{tag}-pool", draw60(seed, f"{tag}-slot", idx, pool))


def duplicate_ids(spark: SparkSession, n: int, cut: int, seed: int,
                  partitions: int | None = None) -> DataFrame:
    """(row_index, detection_oid): n draws from a pool of n - cut ids."""
    if n <= cut:
        raise ValueError(f"n ({n}) must exceed cut ({cut})")
    return _range(spark, n, "row_index", partitions).select(
        "row_index", pool_draw(seed, "id", F.col("row_index"), n - cut).alias(DETECTION_ID)
    )


def detections_like(spark: SparkSession, n: int, cut: int, seed: int, item_length: int = 12,
                    partitions: int | None = None) -> DataFrame:
    """n detection rows: half at the hot key, ids and items from pools of n - cut."""
    if n <= cut:
        raise ValueError(f"n ({n}) must exceed cut ({cut})")
    pool = n - cut
    i = F.col("id")
    item_slot = draw60(seed, "item-slot", i, pool)
    return _range(spark, n, partitions=partitions).select(
        F.when(i >= F.lit((n + 1) // 2), F.lit(HOT_KEY)).otherwise(draw64(seed, "location", i)).alias(LOCATION_ID),
        draw64(seed, "camera", i).alias(CAMERA_ID),
        pool_draw(seed, "id", i, pool).alias(DETECTION_ID),
        draw_text(seed, "item", item_slot, item_length).alias(ITEM),
        draw64(seed, "time", i).alias(DETECTED_AT),
    )


def locations_like(spark: SparkSession, m: int, seed: int, name_length: int = 500,
                   partitions: int | None = None) -> DataFrame:
    """m locations with unique ids, the first being the hot key, and alphanumeric names."""
    i = F.col("id")
    return _range(spark, m, partitions=partitions).select(
        F.when(i == 0, F.lit(HOT_KEY)).otherwise(draw64(seed, "location-id", i)).alias(LOCATION_ID),
        draw_text(seed, "location-name", i, name_length).alias(LOCATION_NAME),
    )


def item_ranks_like(spark: SparkSession, n: int, seed: int, text_length: int = 500,
                    partitions: int | None = None) -> DataFrame:
    """n filler rows of the item-rank schema (the rank column is random text here)."""
    i = F.col("id")
    return _range(spark, n, partitions=partitions).select(
        draw64(seed, "rank-location", i).alias(LOCATION_NAME),
        draw_text(seed, "rank-text", i, text_length).alias("item_rank"),
        draw_text(seed, "rank-item", i, text_length).alias(ITEM),
    )


def sample_tables(spark: SparkSession, n: int, m: int, seed: int, hot_share: float = 0.5,
                  cut: int = 1000, items: int = 500, item_length: int = 12,
                  span_ms: int = 28 * 86_400_000, start_ms: int = 1772409600000) -> tuple[DataFrame, DataFrame]:
    """A joinable pair of sample tables: (detections, locations).

    Locations: ``m`` unique ids including the hot key.  Detections: a
    ``hot_share`` of rows at the hot key, the rest spread uniformly over the
    location pool; ids drawn from a pool of n - cut so that ids repeat;
    ``items`` item names; cameras from a pool of 4 per location; timestamps in
    [start_ms, start_ms + span_ms).
    """
    if not 0 <= hot_share <= 1:
        raise ValueError("hot_share must lie in [0, 1]")
    if m < 1 or items < 1:
        raise ValueError("m and items must be at least 1")
    if n <= cut:
        raise ValueError(f"n ({n}) must exceed cut ({cut})")
    locations = locations_like(spark, m, seed)
    i = F.col("id")
    hot_rows = int(round(n * hot_share))
    slot = draw60(seed, "sample-location", i, m)
    location = F.when(slot == 0, F.lit(HOT_KEY)).otherwise(draw64(seed, "location-id", slot))
    item_slot = draw60(seed, "sample-item", i, items)
    detections = spark.range(0, n).select(
        F.when(i < F.lit(hot_rows), F.lit(HOT_KEY)).otherwise(location).alias(LOCATION_ID),
        draw64(seed, "sample-camera", draw60(seed, "sample-camera-slot", i, 4 * m)).alias(CAMERA_ID),
        pool_draw(seed, "sample-id", i, n - cut).alias(DETECTION_ID),
        draw_text(seed, "sample-item-name", item_slot, item_length).alias(ITEM),
        (F.lit(start_ms) + draw60(seed, "sample-time", i, span_ms)).alias(DETECTED_AT),
    )
    return detections, locations
