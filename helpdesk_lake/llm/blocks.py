"""Columnar rows that carry many keyed entries to the task that owns their keys.

An entry is one position of several equally long lists. Grouping by `block` brings all entries
of a key to one task as a few wide rows, which costs Spark far less than one row per entry.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

_TYPES = {"int64": "bigint", "int32": "int", "int8": "tinyint", "uint8": "tinyint"}


def block_count(spark: SparkSession) -> int:
    """Blocks to deal keys into: a few for each shuffle partition, so that tasks even out."""
    return 3 * partition_count(spark)


def partition_count(spark: SparkSession) -> int:
    """Blocks for what such tasks pass on, which is little for each of them."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def schema(**columns: str) -> str:
    """Schema of packed rows, from the numpy type of each entry column."""
    return "block int, " + ", ".join(f"{name} array<{_TYPES[kind]}>" for name, kind in columns.items())


def pack(block: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row per block that has entries, with the block's entries in their given order."""
    order = np.argsort(block.astype(np.uint32), kind="stable")
    found, starts = np.unique(block[order], return_index=True)
    offsets = pa.array(np.append(starts, len(order)).astype(np.int32))
    lists = [pa.ListArray.from_arrays(offsets, pa.array(values[order])) for values in columns.values()]
    return pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), *lists], ["block", *columns])


def unpack(rows: pa.Table, *names: str) -> list[np.ndarray]:
    """The entry columns of packed rows, joined end to end."""
    return [np.concatenate([part.flatten().to_numpy(zero_copy_only=False) for part in rows[name].chunks]
                           or [np.zeros(0, np.int64)]) for name in names]


def runs(*sorted_keys: np.ndarray) -> np.ndarray:
    """Start of every run of equal keys in sorted columns."""
    if not len(sorted_keys[0]):
        return np.zeros(0, np.int64)
    fresh = np.ones(len(sorted_keys[0]), bool)
    fresh[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in sorted_keys])
    return np.flatnonzero(fresh)
