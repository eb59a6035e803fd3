"""Deterministic removal of repeated rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import survivor_order
from ..schemas import DETECTION_COLUMNS, DETECTION_KEY

_RN = "__survivor_rn"


def least_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep, for every key, the row that comes first in ``order``.

    The filter sits directly on ``row_number``, so Catalyst plans a partial
    ``WindowGroupLimit`` in every map task: each task sends at most one row
    per key into the hash shuffle on ``keys``.  However many copies of one
    key exist, its reducer receives at most one row per map task.  The order
    must be total over the rows of a key for the survivor to be
    deterministic.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def dedup_detections(detections: DataFrame) -> DataFrame:
    """One row per (location, detection id): the least by (time, camera, item).

    An id seen at two locations yields two rows.  Shuffling on the composite
    key spreads a hot location over every partition, since ids look random.
    """
    return least_per_key(detections.select(*DETECTION_COLUMNS), DETECTION_KEY, survivor_order())
