"""Whitening of embeddings by a repeated Cholesky QR factorisation.

The centred rows A of the fit list are orthogonalised in passes over the data. Each pass sums
the Gram matrix of the current rows, whose Cholesky factor R turns them into rows that are
closer to orthonormal, by a triangular solve in the tasks. The first Gram matrix is shifted,
so that its factor exists whatever the data; the shift stands for a few more rows, which all
later passes carry along, and is taken off again at the end. The product of the factors has
the singular values and right singular vectors of A, without the loss of digits of a single
Gram matrix.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMPONENTS = 16
MAX_PASSES = 6
#: Components below this share of the largest eigenvalue are numerical noise.
LEAST_SHARE = 1e-11
BATCH_ROWS = 2048
WHITENED = "n long, deviation decimal(38,0), whitened array<double>"


def quantize(vectors: DataFrame, scale: int = 64, offset: int = 1_000_000) -> DataFrame:
    """`vectors` with `x`, each entry c of `embedding` as floor(scale * c) + offset.

    Rows whose embedding is null, empty or holds a null, NaN or infinity are left out. A column
    x is replaced.
    """
    sound = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    x = F.transform("embedding", lambda c: F.floor(c.cast("double") * scale) + offset)
    return vectors.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & sound).withColumn("x", x)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _summed(rows: DataFrame, each: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum over all batches of the matrix that `each` makes of a batch of x.

    Every task adds up its own batches; the rows of the matrices are then added by key, so
    only one matrix of the size of the dimensions comes to the driver.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for low in range(0, len(batch), BATCH_ROWS):
                part = each(_matrix(batch.column("x").slice(low, BATCH_ROWS)))
                total = part if total is None else total + part
        if total is not None:
            i, j = np.indices(total.shape)
            yield pa.RecordBatch.from_pydict({"i": i.ravel(), "j": j.ravel(), "value": total.ravel()})

    cells = rows.select("x").mapInArrow(run, f"i long, j long, value {kind}").groupBy("i", "j").agg(F.sum("value").alias("value"))
    found = cells.toPandas().sort_values(["i", "j"])
    return found["value"].to_numpy().reshape(found["i"].max() + 1, -1)


def _solve(rows: np.ndarray, factors: list[np.ndarray]) -> np.ndarray:
    """rows times the inverse of each upper triangular factor, by substitution."""
    for r in factors:
        done = np.empty_like(rows)
        for j in range(len(r)):
            done[:, j] = (rows[:, j] - done[:, :j] @ r[:j, j]) / r[j, j]
        rows = done
    return rows


class Whitening:
    """Centre and components of a fit list: `sums` and `n` are exact, `vectors` has a unit
    eigenvector of the covariance in each column, `values` their eigenvalues, falling."""

    def __init__(self, n: int, sums: np.ndarray, vectors: np.ndarray, values: np.ndarray, trace: float):
        self.n, self.sums, self.vectors, self.values, self.trace = n, sums, vectors, values, trace
        self.identity_error = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        """x - sums / n, subtracted in whole numbers so that a large mean costs no digits."""
        return (x * self.n - self.sums) / self.n

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.vectors / np.sqrt(self.values)


def fit_whitening(rows: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Whitening of the distinct vectors x in `rows`; None if there are none.

    Vectors of another length than most are left out of the fit (of equally frequent lengths
    the longest counts). Fewer than `components` come out where the vectors span fewer
    dimensions. The driver gets matrices of dimensions x dimensions, never rows.
    """
    distinct = rows.select("x").distinct().checkpoint()
    length = distinct.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if length is None:
        return None
    size, n = length
    fit = distinct.where(F.size("x") == size)
    sums = _summed(fit, lambda x: x.sum(0, keepdims=True), "long")[0]
    model = Whitening(n, sums, np.eye(size), np.ones(size), 0.0)

    factors: list[np.ndarray] = []
    for _ in range(MAX_PASSES):
        known = list(factors)

        def gram(x: np.ndarray) -> np.ndarray:
            q = _solve(model.centred(x), known)
            return q.T @ q

        found = _summed(fit, gram, "double")
        if not factors:
            model.trace = np.trace(found) / n
            if model.trace == 0:
                return Whitening(n, sums, np.zeros((size, 0)), np.zeros(0), 0.0)
            shift = 100 * size * np.finfo(float).eps * np.trace(found)
            extra = np.sqrt(shift) * np.eye(size)
        carried = _solve(extra, factors)
        found += carried.T @ carried
        if factors and np.abs(found - np.eye(size)).max() < 1e-13 * size:
            break
        factors.append(np.linalg.cholesky((found + found.T) / 2).T)

    whole = np.linalg.multi_dot([*reversed(factors), np.eye(size)])
    _, singular, vectors = np.linalg.svd(whole)
    values = (singular**2 - shift) / n
    taken = np.flatnonzero(values > LEAST_SHARE * values[0])[:components]
    model.vectors, model.values = vectors[taken].T, values[taken]

    def covariance(x: np.ndarray) -> np.ndarray:
        w = model.whitened(x)
        return w.T @ w

    model.identity_error = float(np.abs(_summed(fit, covariance, "double") / n - np.eye(len(taken))).max())
    return model


def whiten(rows: DataFrame, model: Whitening) -> DataFrame:
    """`rows` with `n`, `deviation` and `whitened`, for rows whose x has the model's length.

    n is the length of the fit list, deviation the exact sum of (n * x - sums)^2, and whitened
    has one number for each component. Columns of these names are replaced.
    """
    new = ["n", "deviation", "whitened"]
    rows = rows.drop(*new).where(F.size("x") == len(model.sums))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(low, BATCH_ROWS) for low in range(0, len(whole), BATCH_ROWS)):
                x = _matrix(batch.column("x"))
                apart = x * model.n - model.sums
                if len(x) and float(np.abs(apart).max()) ** 2 * x.shape[1] >= 2**63:
                    apart = apart.astype(object)  # whole numbers of any size
                deviation = pa.array([int(d) for d in (apart * apart).sum(1)], pa.decimal128(38, 0))
                w = model.whitened(x)
                lists = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * w.shape[1], w.ravel())
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([model.n] * len(x), pa.int64()), deviation, lists], [*batch.schema.names, *new])

    schema = T.StructType([*rows.schema.fields, *T.StructType.fromDDL(WHITENED).fields])
    return rows.mapInArrow(run, schema)
