"""Add columns computed from whole Arrow batches to the rows they came from."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def append(frame: DataFrame, compute: Callable[[pa.RecordBatch], list], added: str) -> DataFrame:
    """`frame` with the columns of the schema text `added`, one value per row from `compute`.

    No row moves, so nothing depends on keys. A column of `frame` with an added name is replaced.
    """
    fields = T._parse_datatype_string(added).fields
    frame = frame.drop(*(f.name for f in fields))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                arrays = [a if isinstance(a, pa.Array) else pa.array(a) for a in compute(batch)]
                yield pa.RecordBatch.from_arrays([*batch.columns, *arrays],
                                                 [*batch.schema.names, *(f.name for f in fields)])

    return frame.mapInArrow(run, T.StructType([*frame.schema.fields, *fields]))


def string_id(name: str):
    """An id column as text, whatever its type."""
    return F.col(name).cast("string").alias(name)
