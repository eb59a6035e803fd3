"""SQL fragments shared by the DuckDB queries that state expected results."""

# Survivors of the dedup: per (location, detection id) the row least by
# (timestamp, camera, item).
SURVIVORS_CTE = """survivors AS (
  SELECT geographical_location_oid, detection_oid, video_camera_oid, item_name, timestamp_detected
  FROM detections
  QUALIFY row_number() OVER (PARTITION BY geographical_location_oid, detection_oid
                             ORDER BY timestamp_detected, video_camera_oid, item_name) = 1
)"""

# Survivor counts per (location, item).
COUNTS_CTE = SURVIVORS_CTE + """, counts AS (
  SELECT geographical_location_oid, item_name, count(*)::BIGINT AS detection_count
  FROM survivors GROUP BY geographical_location_oid, item_name
)"""
