"""Conforming a table to a declared schema.

Spark neither enforces non-null fields on read nor checks that Parquet
columns have the declared types.  ``conform`` matches columns by name,
casts compatible types, and guards every value with a filter that raises a
clear error naming the column; the guard runs inside the same scan, so the
check costs no extra pass over the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructType,
)

_CASTABLE = {
    LongType(): (ByteType(), ShortType(), IntegerType(), LongType(), StringType()),
    StringType(): (StringType(),),
}


class SchemaMismatch(ValueError):
    """A table does not fit its declared schema."""


def conform(df: DataFrame, schema: StructType, table: str = "table") -> DataFrame:
    """Select the declared columns by name and check presence, type and nulls.

    Extra columns are dropped.  A missing column or an incompatible type
    fails at once; a null, or a value that does not fit the declared type,
    fails the run when the row is read, naming the column.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise SchemaMismatch(f"{table}: missing column(s) {', '.join(missing)}")
    out = []
    guard = None
    for field in schema.fields:
        src = present[field.name]
        if src not in _CASTABLE.get(field.dataType, (field.dataType,)):
            raise SchemaMismatch(
                f"{table}: column {field.name} has type {src.simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
        raw = F.col(field.name)
        value = raw if src == field.dataType else raw.try_cast(field.dataType)
        checks = []
        if not field.nullable:
            checks.append((raw.isNull(), f"{table}: null in non-nullable column {field.name}"))
        if src != field.dataType:
            checks.append((raw.isNotNull() & value.isNull(),
                           f"{table}: value does not fit {field.dataType.simpleString()} "
                           f"in column {field.name}"))
        for cond, message in checks:
            guard = (F.when(cond, F.raise_error(F.lit(message))) if guard is None
                     else guard.when(cond, F.raise_error(F.lit(message))))
        out.append(value.alias(field.name))
    if guard is not None:
        df = df.where(guard.otherwise(F.lit(True)))
    return df.select(*out)
