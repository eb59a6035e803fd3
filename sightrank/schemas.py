"""Declared schemas of the tables the jobs read and write."""

from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

LOCATION_ID = "geographical_location_oid"
CAMERA_ID = "video_camera_oid"
DETECTION_ID = "detection_oid"
ITEM = "item_name"
DETECTED_AT = "timestamp_detected"
LOCATION_NAME = "geographical_location"

# One row per detection report; every field is declared non-nullable.
DETECTION_SCHEMA = StructType(
    [
        StructField(LOCATION_ID, LongType(), False),
        StructField(CAMERA_ID, LongType(), False),
        StructField(DETECTION_ID, LongType(), False),
        StructField(ITEM, StringType(), False),
        StructField(DETECTED_AT, LongType(), False),
    ]
)

# The location dimension, documented as one row per location id.
LOCATION_SCHEMA = StructType(
    [
        StructField(LOCATION_ID, LongType(), False),
        StructField(LOCATION_NAME, StringType(), False),
    ]
)

# The job's output.  ``geographical_location`` holds the location *id* and the
# rank is stored as decimal text, as the table is declared.
ITEM_RANK_SCHEMA = StructType(
    [
        StructField(LOCATION_NAME, LongType(), False),
        StructField("item_rank", StringType(), False),
        StructField(ITEM, StringType(), False),
    ]
)

# Raw detection messages as they land; only the landing columns are certain.
FEED_SCHEMA = StructType(
    [
        StructField("batch_id", LongType(), False),
        StructField("received_at", TimestampType(), False),
        StructField(LOCATION_ID, LongType(), True),
        StructField(CAMERA_ID, LongType(), True),
        StructField(DETECTION_ID, LongType(), True),
        StructField(ITEM, StringType(), True),
        StructField(DETECTED_AT, LongType(), True),
    ]
)

# Analysts' verdicts on detections.
REVIEW_SCHEMA = StructType(
    [
        StructField("review_id", LongType(), False),
        StructField(DETECTION_ID, LongType(), False),
        StructField(LOCATION_ID, LongType(), False),
        StructField("reviewed_at", TimestampType(), False),
        StructField("verdict", StringType(), True),
        StructField("corrected_item_name", StringType(), True),
        StructField("reviewer", StringType(), False),
    ]
)

DETECTION_COLUMNS = [f.name for f in DETECTION_SCHEMA.fields]
DETECTION_KEY = [LOCATION_ID, DETECTION_ID]
