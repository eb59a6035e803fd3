"""Settling analysts' reviews of detections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import normalized_verdict
from ..schemas import DETECTION_KEY
from .dedup import least_per_key
from .joins import broadcast_if_small


def usable_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews whose verdict normalizes to a known one, with ``verdict`` normalized."""
    return reviews.withColumn("verdict", normalized_verdict("verdict")).where(F.col("verdict").isNotNull())


def latest_usable_review(reviews: DataFrame) -> DataFrame:
    """Per (location, detection id): its latest usable review.

    Latest is the greatest ``reviewed_at``, then the greatest ``review_id``.
    """
    return least_per_key(
        usable_reviews(reviews), DETECTION_KEY, [F.col("reviewed_at").desc(), F.col("review_id").desc()]
    )


def keys_present(facts: DataFrame, keys: DataFrame, columns=tuple(DETECTION_KEY)) -> DataFrame:
    """The distinct ``keys`` rows that occur in ``facts``.

    With a bounded key set the keys are broadcast and the facts scanned once
    without a shuffle; only matching rows reach the distinct.
    """
    cols = list(columns)
    wanted = broadcast_if_small(keys.select(*cols).distinct())
    return facts.select(*cols).join(wanted, cols, "left_semi").distinct()
