"""Vectors as integer matrices, and exact sums over all of them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Components of this size and more count as unusable: squares of scaled ones would leave 64 bits.
LIMIT = 1 << 13
#: Rows whose squares surely fit one 64-bit sum.
FLUSH = 1 << 20


def usable(frame: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows whose vector has the most frequent length and no null, non-finite or huge component (see LIMIT)."""
    # NaN counts as the largest number, so it isn't below the limit either.
    sound = frame.where(F.size(column) > 0).where(
        F.forall(column, lambda x: F.coalesce(F.abs(x) < LIMIT, F.lit(False))))
    length = F.size(column).alias("length")
    most = sound.groupBy(length).count().orderBy(F.desc("count"), "length").first()
    return sound.where(F.size(column) == (most["length"] if most else 0))


def matrix(batch: pa.RecordBatch, column: str = "embedding") -> np.ndarray:
    """The vectors of a batch in double precision; they must have equal lengths."""
    values = batch.column(column).flatten().to_numpy(zero_copy_only=False)
    return values.astype(np.float64).reshape(batch.num_rows, -1)


def totals(frame: DataFrame, compute: Callable[[pa.RecordBatch], np.ndarray], size: int) -> list:
    """The sum of the `size` numbers that `compute` gives for each batch, exact if they are integers.

    Every task adds up its own batches, so what reaches the driver doesn't grow with the rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = None, 0
        for batch in batches:
            if batch.num_rows:
                part = compute(batch)
                total = part if total is None else total + part
                rows += batch.num_rows
            if rows >= FLUSH:
                yield _places(total)
                total, rows = None, 0
        if total is not None:
            yield _places(total)

    found = frame.mapInArrow(run, "place int, whole bigint, real double").groupBy("place").agg(
        F.sum(F.col("whole").cast("decimal(38,0)")).alias("whole"), F.sum("real").alias("real"))
    result = [0] * size
    for row in found.collect():
        result[row["place"]] = row["real"] if row["whole"] is None else int(row["whole"])
    return result


def _places(total: np.ndarray) -> pa.RecordBatch:
    whole = total.dtype.kind == "i"
    none = pa.nulls(len(total), pa.float64() if whole else pa.int64())
    return pa.RecordBatch.from_arrays(
        [pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total) if whole else none,
         none if whole else pa.array(total)], ["place", "whole", "real"])
