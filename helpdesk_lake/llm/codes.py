"""Compress vectors to short codes: the nearest of a few entries for each part of a vector.

The entries are learnt by rounds of assigning every part and averaging. Parts are kept in flat blocks
along a Hilbert curve, so that a block holds near ones, each with its bounding box and sums. In a round
the distances between box and entries leave a shortlist for the whole block. With one entry left, its
sums are all that is needed; else whole-number kernels compare the block's parts with the shortlist.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helpdesk_lake.llm.rows import append
from helpdesk_lake.llm.vectors import matrix, totals, usable
from helpdesk_lake.session import Inputs, ensure_checkpoint_dir

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096
#: Parts in a block; dimensions and steps of each that the Hilbert curve tells apart.
BLOCK, AXES, BITS = 32, 16, 4


def integer_parts(vectors: np.ndarray, parts: int) -> np.ndarray:
    """The scaled vectors cut into equal parts: part, vector, component."""
    return np.floor(SCALE * vectors).astype(np.int64).reshape(len(vectors), parts, -1).swapaxes(0, 1)


def hilbert_order(points: np.ndarray) -> np.ndarray:
    """The points' order along a Hilbert curve through the dimensions in which they differ most."""
    low, spread = points.min(0), np.ptp(points, axis=0)
    axes = np.argsort(-spread, kind="stable")[:AXES]
    cells = ((points - low)[:, axes] * ((1 << BITS) - 1) // np.maximum(spread[axes], 1)).T.astype(np.uint64)
    for bit in range(BITS - 1, 0, -1):
        below = np.uint64((1 << bit) - 1)
        for axis in cells:
            flip = (axis >> np.uint64(bit) & np.uint64(1)).astype(bool)
            swap = np.where(flip, np.uint64(0), (cells[0] ^ axis) & below)
            cells[0] ^= np.where(flip, below, swap)
            axis ^= swap
    cells = np.bitwise_xor.accumulate(cells, axis=0)
    turn = np.zeros(len(points), np.uint64)
    for bit in range(BITS - 1, 0, -1):
        turn ^= np.where(cells[-1] >> np.uint64(bit) & np.uint64(1), np.uint64((1 << bit) - 1), np.uint64(0))
    key = np.zeros(len(points), np.uint64)
    for bit in range(BITS - 1, -1, -1):
        for axis in cells ^ turn:
            key = key << np.uint64(1) | axis >> np.uint64(bit) & np.uint64(1)
    return np.argsort(key, kind="stable")


def shortlists(low: np.ndarray, high: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Per block and entry, whether the entry can be the nearest one of a point in the block's box."""
    below, above = low[:, None] - entries, entries - high[:, None]
    nearest = (np.maximum(np.maximum(below, above), 0) ** 2).sum(2)
    farthest = (np.maximum(np.abs(below), np.abs(above)) ** 2).sum(2)
    return nearest <= farthest.min(1, keepdims=True)


def assign(points: np.ndarray, blocks: np.ndarray, listed: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest listed entry of each point (the first on ties) and the squared distance to it."""
    best = np.full(len(points), np.iinfo(np.int64).max)
    chosen = np.zeros(len(points), np.int64)
    for number, entry in enumerate(entries):
        rows = np.flatnonzero(listed[blocks, number])
        distance = ((points[rows] - entry) ** 2).sum(1)
        nearer = distance < best[rows]
        best[rows[nearer]], chosen[rows[nearer]] = distance[nearer], number
    return chosen, best


def flat_blocks(batch: pa.RecordBatch, parts: int) -> list[dict]:
    """One row per part position: the batch's parts in Hilbert order, and the box and sums of each block."""
    rows = []
    for part, points in enumerate(integer_parts(matrix(batch), parts)):
        points = points[hilbert_order(points)]
        starts = np.arange(0, len(points), BLOCK)
        boxes = [f.reduceat(points, starts) for f in (np.minimum, np.maximum, np.add)]
        rows.append({"part": part, "points": points.astype(np.int32).tobytes(),
                     **{name: box.tobytes() for name, box in zip(("low", "high", "sums"), boxes, strict=True)}})
    return rows


def entry_sums(row: dict, entries: np.ndarray) -> np.ndarray:
    """Number and sum of the parts nearest to each entry, for a row of `flat_blocks`."""
    count, width = entries.shape
    points = np.frombuffer(row["points"], np.int32).reshape(-1, width).astype(np.int64)
    low, high, sums = (np.frombuffer(row[name], np.int64).reshape(-1, width) for name in ("low", "high", "sums"))
    sizes = np.minimum(BLOCK, len(points) - BLOCK * np.arange(len(low)))
    listed = shortlists(low, high, entries)
    found = np.zeros((count, width + 1), np.int64)
    alone = listed.sum(1) == 1
    np.add.at(found, listed[alone].argmax(1), np.column_stack([sizes, sums])[alone])
    blocks = np.repeat(np.arange(len(low)), sizes)
    mixed = ~alone[blocks]
    chosen, _ = assign(points[mixed], blocks[mixed], listed, entries)
    np.add.at(found, chosen, np.column_stack([np.ones(len(chosen), np.int64), points[mixed]]))
    return found


def learn(vectors: DataFrame, parts: int, entries: int, rounds: int) -> np.ndarray:
    """The entries of each part position (part, entry, component), from all usable vectors."""
    first = vectors.orderBy(F.asc_nulls_last("vec_id"), "embedding").select("embedding").limit(entries).collect()
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    books = integer_parts(np.array([row["embedding"] for row in first], np.float64), parts)

    def flatten(batches):
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_pylist(flat_blocks(batch, parts))

    ensure_checkpoint_dir(vectors.sparkSession)
    blocks = vectors.select("embedding").mapInArrow(
        flatten, "part bigint, points binary, low binary, high binary, sums binary").checkpoint()
    for _ in range(rounds):
        shape = (parts, books.shape[1], books.shape[2] + 1)

        def add_up(batch: pa.RecordBatch, books=books, shape=shape) -> np.ndarray:
            found = np.zeros(shape, np.int64)
            for row in batch.to_pylist():
                found[row["part"]] += entry_sums(row, books[row["part"]])
            return found.ravel()

        found = np.array(totals(blocks, add_up, int(np.prod(shape))), np.int64).reshape(shape)
        count = found[..., :1]
        books = np.where(count > 0, found[..., 1:] // np.maximum(count, 1), books)
    return books


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Usable vectors of `embedding` with their `code` and its `error`, and the entries that were learnt.

    Components are floor(4096 * x). The code holds two hex digits for each of the equal `parts`: the
    nearest entry of that part position. `error` is the squared distance to the entries, over all parts.
    The first vectors by `vec_id` are the entries at first; with fewer vectors there are fewer entries.
    Vectors that are null, empty, of another length than most, or hold a null, non-finite or huge
    component are left out. Other columns stay; columns named like a result are replaced. The length
    must be a multiple of `parts`.
    """
    kept = usable(vectors)
    books = learn(kept, parts, entries, rounds)

    def encode(batch: pa.RecordBatch) -> list[pa.Array]:
        codes, error = np.zeros((batch.num_rows, parts), np.uint8), np.zeros(batch.num_rows, np.int64)
        for part, points in enumerate(integer_parts(matrix(batch), parts)):
            order = hilbert_order(points)
            starts = np.arange(0, len(points), BLOCK)
            listed = shortlists(*(f.reduceat(points[order], starts) for f in (np.minimum, np.maximum)), books[part])
            codes[order, part], distance = assign(points[order], np.arange(len(points)) // BLOCK, listed, books[part])
            error[order] += distance
        return [pa.array([code.tobytes().hex() for code in codes]), pa.array(error)]

    return append(kept, encode, "code string, error bigint"), books


def code_query(spark: SparkSession, folder: str) -> DataFrame:
    """Code and error of every vector, the error summed over its label, and a digest of all entries."""
    found, books = compress(Inputs(spark, folder).table("embeddings").select("vec_id", "embedding", "label"))
    found = found.drop("embedding").checkpoint()
    of_label = found.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return found.join(of_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
