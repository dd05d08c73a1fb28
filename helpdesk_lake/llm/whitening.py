"""Whiten vectors: uncorrelated components of unit variance, largest variance first.

The covariance of two dimensions follows from variances alone: that of their sum is the two variances
plus twice the covariance. So only squares of centred integers are added up, which is exact.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helpdesk_lake.llm.rows import append
from helpdesk_lake.llm.vectors import matrix, totals, usable
from helpdesk_lake.session import Inputs, ensure_checkpoint_dir

SCALE, SHIFT = 64, 1_000_000
#: Components whose share of the variance is below this are rounding noise and left out.
NOISE = 1e-12


def integers(batch: pa.RecordBatch) -> np.ndarray:
    """The vectors of a batch as the integers that are whitened."""
    return np.floor(SCALE * matrix(batch)).astype(np.int64) + SHIFT


def pair_squares(values: np.ndarray) -> np.ndarray:
    """Sums over all rows: each column, its square, and the square of the sum of every two columns."""
    width = values.shape[1]
    found = [values.sum(0), (values ** 2).sum(0)]
    for apart in range(1, width):
        found.append(((values[:, :-apart] + values[:, apart:]) ** 2).sum(0))
    return np.concatenate(found)


def covariance(sums: list[int], n: int, width: int) -> np.ndarray:
    """The covariance matrix (divisor n) from the sums of `pair_squares` over all rows."""
    offsets, squares = sums[:width], sums[width:]
    place, found = 0, np.zeros((width, width))
    # n times the sum of squared deviations, as an integer.
    own = [n * squares[i] - offsets[i] ** 2 for i in range(width)]
    for apart in range(width):
        for i in range(width - apart):
            j = i + apart
            if not apart:
                value = own[i]
            else:
                value = (n * squares[place] - (offsets[i] + offsets[j]) ** 2 - own[i] - own[j]) / 2
            found[i, j] = found[j, i] = value / n ** 2
            place += 1
    return found


@dataclass
class Whitening:
    """What whitening a table of vectors needs and what it explains."""

    n: int
    sums: list[int]         # of each dimension over all vectors
    axes: np.ndarray        # one column per component, already divided by its deviation
    explained: list[float]  # share of the whole variance, falling


def fit(vectors: DataFrame, components: int = 32) -> Whitening | None:
    """Learn the whitening of all vectors in `embedding`, which are usable and equally long (none: None)."""
    first = vectors.select("embedding").first()
    if first is None:
        return None
    width = len(first["embedding"])
    n, *sums = totals(vectors, lambda b: np.append(len(b), integers(b).sum(0)), width + 1)
    centre = np.array([round(s / n) for s in sums])
    squares = totals(vectors, lambda b: pair_squares(integers(b) - centre), width + width * (width + 1) // 2)
    matrix_ = covariance(squares, n, width)
    values, axes = np.linalg.eigh(matrix_)
    order = [k for k in np.argsort(-values, kind="stable")[:components] if values[k] > NOISE * np.trace(matrix_)]
    return Whitening(n, sums, axes[:, order] / np.sqrt(values[order]),
                     [float(values[k] / np.trace(matrix_)) for k in order])


def whiten(vectors: DataFrame, components: int = 32) -> DataFrame:
    """The usable vectors of `embedding` with their `whitened` components, at most `components`.

    Vectors that are null, empty, of another length than most, or hold a null, non-finite or huge
    component are left out. A component is floor(64 * c) + 1,000,000 of the given one; `n` is the number
    of vectors, `deviation` the sum over dimensions of (n * component - sum of all)^2, exact,
    `explained` each whitened component's share of the variance, `identity_error` the largest entry
    by which the covariance of the whitened vectors, measured on all of them, differs from the identity.
    Dimensions without variance add no component: if all vectors are equal, `whitened` is empty.
    Other columns stay; columns named like a result are replaced.
    """
    kept = usable(vectors).drop("n", "deviation", "whitened", "explained", "identity_error")
    model = fit(kept, components)
    if model is None:
        model = Whitening(0, [], np.zeros((0, 0)), [])
    n, sums, axes = model.n, model.sums, model.axes
    centre = np.array([round(s / n) for s in sums], np.int64)
    rest = np.array([s - n * int(c) for s, c in zip(sums, centre, strict=True)], np.int64)

    def project(batch: pa.RecordBatch) -> list[pa.Array]:
        near = integers(batch) - centre
        values = (near - rest / n) @ axes
        offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
        return [pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel())), (near ** 2).sum(1), near @ rest]

    ensure_checkpoint_dir(vectors.sparkSession)
    found = append(kept, project, "whitened array<double>, _squares bigint, _cross bigint").checkpoint()
    width = len(model.explained)
    moments = np.array(totals(found, lambda b: _moments(matrix(b, "whitened")), width * (width + 1)), float)
    means, products = moments[:width] / max(n, 1), moments[width:].reshape(width, width) / max(n, 1)
    error = float(np.abs(products - np.outer(means, means) - np.eye(width)).max(initial=0))
    # The square of n * near - rest, summed, in numbers that exceed 64 bits.
    whole = [F.lit(str(k)).cast("decimal(38,0)") for k in (n * n, 2 * n, sum(int(r) ** 2 for r in rest))]
    return found.select(
        *kept.columns, F.lit(n).cast("bigint").alias("n"),
        (F.col("_squares") * whole[0] - F.col("_cross") * whole[1] + whole[2]).alias("deviation"),
        "whitened", F.lit(model.explained).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error"))


def _moments(values: np.ndarray) -> np.ndarray:
    return np.append(values.sum(0), (values.T @ values).ravel())


def whitening_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable vector's whitened components, one row each, with the measures of the fit.

    A deviation beyond 64 bits is NULL.
    """
    found = whiten(Inputs(spark, folder).table("embeddings").select("vec_id", "embedding"))
    return found.select(
        "vec_id", "n", F.col("deviation").try_cast("bigint").alias("deviation"), "identity_error",
        F.posexplode(F.arrays_zip("whitened", "explained")).alias("_at", "_values"),
    ).select("vec_id", (F.col("_at") + 1).alias("component"), "n", "deviation", "_values.whitened", "_values.explained",
             "identity_error")
