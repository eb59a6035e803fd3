"""Joins of detections to the location dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import LOCATION_ID, LOCATION_NAME

# A side is broadcast only when it has at most this many rows and about this
# many bytes; beyond either bound the join is left to a shuffled plan.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 256 * 1024 * 1024


def _row_bytes(df: DataFrame):
    """Estimated bytes of a row: string and binary lengths plus 8 per other column."""
    parts = []
    for field in df.schema.fields:
        if field.dataType.typeName() in ("string", "binary"):
            parts.append(F.coalesce(F.octet_length(F.col(field.name)), F.lit(0)))
        else:
            parts.append(F.lit(8))
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return total


def broadcast_if_small(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                       max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Hint ``dim`` for broadcast only after measuring it.

    One aggregation over the side counts its rows and sums its estimated
    bytes (long free-text names count in full); a side past either bound is
    joined by shuffle instead of exhausting executor memory.
    """
    if not dim.columns:
        return dim
    rows, size = dim.agg(F.count(F.lit(1)), F.sum(_row_bytes(dim))).first()
    return F.broadcast(dim) if rows <= max_rows and (size or 0) <= max_bytes else dim


def unique_dimension(locations: DataFrame, key: str = LOCATION_ID,
                     value: str = LOCATION_NAME) -> DataFrame:
    """One row per location id, keeping its greatest name in UTF-8 byte order.

    A repeated key would otherwise multiply every fact row that joins it.
    """
    return locations.groupBy(key).agg(F.max(value).alias(value))


def dimension_keys(dim: DataFrame, key: str = LOCATION_ID) -> DataFrame:
    """The distinct keys of a dimension."""
    return dim.select(key).distinct()


def keep_known(facts: DataFrame, dim: DataFrame, key: str = LOCATION_ID,
               dim_key: str = LOCATION_ID, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Fact rows whose key appears in the dimension (an existence test).

    A left semi join never multiplies facts, whatever the dimension repeats.
    """
    keys = dimension_keys(dim, dim_key)
    if dim_key != key:
        keys = keys.withColumnRenamed(dim_key, key)
    return facts.join(broadcast_if_small(keys, max_rows), on=key, how="left_semi")


def drop_known(facts: DataFrame, dim: DataFrame, key: str = LOCATION_ID,
               dim_key: str = LOCATION_ID, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Fact rows whose key is absent from the dimension (left anti join)."""
    keys = dimension_keys(dim, dim_key)
    if dim_key != key:
        keys = keys.withColumnRenamed(dim_key, key)
    return facts.join(broadcast_if_small(keys, max_rows), on=key, how="left_anti")


def lookup_join(facts: DataFrame, dim: DataFrame, key: str = LOCATION_ID,
                dim_key: str = LOCATION_ID, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Many-to-one inner join of facts to a dimension collapsed to unique keys.

    Output: the fact columns, then the dimension's columns; dimension
    columns whose names clash with fact columns get a ``dim_`` prefix.
    Unmatched rows on either side vanish; repeated fact rows stay.
    """
    renamed = dim.select(
        *[F.col(c).alias(f"dim_{c}" if c in facts.columns else c) for c in dim.columns]
    )
    rkey = f"dim_{dim_key}" if dim_key in facts.columns else dim_key
    side = broadcast_if_small(renamed, max_rows)
    return facts.join(side, facts[key] == side[rkey], "inner").select(
        *[facts[c] for c in facts.columns], *[side[c] for c in renamed.columns]
    )
