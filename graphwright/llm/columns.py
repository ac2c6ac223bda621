"""Add computed columns to a table in Arrow batches, or keep rows by them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Takes a batch of texts, returns one list or array of values for each new column.
Compute = Callable[[pa.Array], dict[str, object]]


def with_text_columns(docs: DataFrame, text: str, schema: str, compute: Compute, keep: tuple[str, ...]) -> DataFrame:
    """The columns ``keep`` of ``docs`` and the new columns of ``schema``, computed from the text column."""
    rows = docs.select(*[F.col(f"`{c}`") for c in keep], F.col(f"`{text}`").cast("string").alias("__text"))
    new = T.StructType.fromDDL(schema)
    out = T.StructType([*[T.StructField(f.name, f.dataType) for f in rows.schema.fields[:-1]], *new.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = compute(batch.column(batch.num_columns - 1))
            columns = batch.columns[:-1] + [pa.array(values[f.name], arrow_type(f.dataType)) for f in new.fields]
            yield pa.RecordBatch.from_arrays(columns, names=[f.name for f in out.fields])

    return rows.mapInArrow(run, out)


def keep_rows(docs: DataFrame, text: str, decide: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, for whose text ``decide`` says true."""
    at = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(np.asarray(decide(batch.column(at)), bool)))

    return docs.mapInArrow(run, docs.schema)


def arrow_type(kind: T.DataType) -> pa.DataType:
    """The Arrow type of the few column types that operators here return."""
    if isinstance(kind, T.ArrayType):
        return pa.list_(arrow_type(kind.elementType))
    return {
        "bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(),
        "string": pa.string(), "boolean": pa.bool_(), "binary": pa.binary(),
    }[kind.simpleString()]
