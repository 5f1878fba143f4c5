"""Run a Python function over the rows of a DataFrame in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

ARROW_TYPES = {
    "long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(), "string": pa.string(),
    "binary": pa.binary(), "array<long>": pa.list_(pa.int64()), "array<int>": pa.list_(pa.int32()),
    "array<string>": pa.list_(pa.string()),
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def map_columns(df: DataFrame, start: Callable[[], Callable], fields: dict[str, str], rows: int = 500) -> DataFrame:
    """Columns made by Python from columns of ``df``.

    ``start`` runs once in each task and returns a function that takes one list for each column
    of ``df`` and returns one list for each of ``fields`` (name to type). At most ``rows`` rows
    are turned into Python objects at a time, so long texts don't add up.
    """
    schema = pa.schema([(name, ARROW_TYPES[kind]) for name, kind in fields.items()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = start()
        for batch in batches:
            for first in range(0, batch.num_rows, rows):
                made = function(*(column.to_pylist() for column in batch.slice(first, rows).columns))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, field.type) for values, field in zip(made, schema, strict=True)], schema=schema)

    return df.mapInArrow(run, ", ".join(f"`{name}` {kind}" for name, kind in fields.items()))


def map_rows(df: DataFrame, start: Callable[[], Callable], fields: dict[str, str], rows: int = 500) -> DataFrame:
    """As ``map_columns``, with a function that takes the values of one row and returns one tuple."""

    def start_columns():
        function = start()
        return lambda *columns: list(zip(*map(function, *columns), strict=True)) or [[] for _ in fields]

    return map_columns(df, start_columns, fields, rows)
