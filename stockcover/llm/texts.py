"""Shared helpers: reading a table and running plain functions over whole texts inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, _parse_datatype_string


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def utf8(column: str = "text") -> F.Column:
    """The text as UTF-8 bytes; null counts as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def map_texts(rows: DataFrame, fn: Callable[[bytes], tuple], schema: str,
              after: Callable[[], None] = lambda: None) -> DataFrame:
    """``fn(text)`` for each row of ``(keys..., text)``: the keys as they are, then its values.

    ``rows`` ends with the binary column ``text``; ``schema`` names and types the values.
    The work is one pass over the rows without an exchange, a batch of rows in memory at a time.
    ``after`` runs at the end of each task, to free what ``fn`` keeps in a worker that lives on.
    """
    keys = StructType(rows.schema.fields[:-1])
    out = StructType(keys.fields + _parse_datatype_string(schema).fields)
    names = [field.name for field in out.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        types = [to_arrow_type(field.dataType) for field in out.fields[len(keys.fields):]]
        for batch in batches:
            values = [fn(text.as_py()) for text in batch.column(batch.num_columns - 1)]
            columns = list(zip(*values)) if values else [()] * len(types)
            arrays = [pa.array(column, kind) for column, kind in zip(columns, types)]
            yield pa.RecordBatch.from_arrays(batch.columns[:-1] + arrays, names=names)
        after()

    return rows.mapInArrow(run, out)
