"""Helpers for Python tasks that work on Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_ROWS = 10_000
BATCH_BYTES = 8_000_000


def arrow_schema(ddl: str) -> pa.Schema:
    """The Arrow schema of a Spark DDL string."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def row_batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Arrow batches of the given rows, each of at most ``BATCH_ROWS`` rows and about ``BATCH_BYTES`` of texts."""
    held: list[tuple] = []
    size = 0

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)

    for row in rows:
        held.append(row)
        size += sum(len(value) for value in row if isinstance(value, (str, bytes)))
        if len(held) >= BATCH_ROWS or size >= BATCH_BYTES:
            yield batch()
            held, size = [], 0
    if held:
        yield batch()


def batch_rows(batches: Iterable[pa.RecordBatch], step: int = 256) -> Iterator[tuple]:
    """The rows of the batches in order, ``step`` converted at a time, so that long texts are not all held twice."""
    for batch in batches:
        for at in range(0, batch.num_rows, step):
            yield from zip(*(column.to_pylist() for column in batch.slice(at, step).columns))


def map_rows(df: DataFrame, function: Callable[[Iterator[tuple]], Iterable[tuple]], ddl: str) -> DataFrame:
    """``df.mapInArrow`` with a function that turns a partition's rows, read one by one, into output rows."""
    schema = arrow_schema(ddl)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from row_batches(function(batch_rows(batches)), schema)

    return df.mapInArrow(run, ddl)
