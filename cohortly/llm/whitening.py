"""Whitening of embeddings: principal components with unit variance, to double precision.

Vectors are first put on a grid of whole numbers, so that their sums are exact.
The covariance is added up across the cluster. Its eigenvectors are found in
single precision and then corrected by matrix products in extended precision
(Ogita and Aishima, "Iterative refinement for symmetric eigenvalue
decomposition", 2018); where eigenvalues lie too close together for that, the
small problem within their cluster is solved apart (part II, 2019).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortly.llm.storage import store

STEPS_PER_UNIT = 256
COMPONENTS = 4
# Components beyond this many grid steps count as this many, so that sums of a batch stay exact.
FARTHEST = 2**46
_ROUNDS, _DONE = 8, 1e-16


def refined_eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, largest first, and unit eigenvectors as columns, of a symmetric matrix."""
    exact = ((matrix + matrix.T) / 2).astype(np.longdouble)
    size = np.abs(exact).max(initial=0) or np.longdouble(1)
    exact = exact / size
    one = np.eye(len(exact), dtype=np.longdouble)
    x = np.linalg.eigh(exact.astype(np.float32))[1].astype(np.longdouble)
    for _ in range(_ROUNDS):
        skew, turned = one - x.T @ x, x.T @ exact @ x
        turned = (turned + turned.T) / 2
        values = np.diag(turned) / (1 - np.diag(skew))
        apart = turned - np.diag(np.diag(turned))
        limit = 2 * np.sqrt((apart**2).sum()) + 2 * np.sqrt((skew**2).sum())
        if limit < _DONE:
            break
        gaps, middles = values - values[:, None], (values + values[:, None]) / 2
        near = np.abs(gaps) <= limit
        # One part restores right angles; the other, which keeps them, turns towards the eigenvectors.
        x = x + x @ (skew / 2 + np.where(near, 0, (turned + middles * skew) / np.where(near, 1, gaps)))
        x = _solved_within_clusters(exact, x, values, limit)
    x = x + x @ (one - x.T @ x) / 2
    values = np.einsum("ij,ij->j", x, exact @ x)
    order = np.argsort(-values)
    return (values[order] * size).astype(float), x[:, order].astype(float)


def _solved_within_clusters(exact: np.ndarray, x: np.ndarray, values: np.ndarray, limit: float) -> np.ndarray:
    """Turn the vectors of each run of close eigenvalues so that they diagonalise the matrix within their span."""
    order = np.argsort(values)
    for run in np.split(order, np.flatnonzero(np.diff(values[order]) > limit) + 1):
        if len(run) > 1:
            part = x[:, run]
            middle = values[run].mean()
            # Less the middle, what is left is small, and double precision resolves the differences.
            within = part.T @ (exact @ part - middle * part)
            scale = np.abs(within).max() or 1
            x[:, run] = part @ np.linalg.eigh(((within + within.T) / (2 * scale)).astype(float))[1].astype(np.longdouble)
    return x


def _grid(vector: str) -> Column:
    steps = F.transform(vector, lambda v: F.floor(F.greatest(F.least(v.cast("double") * STEPS_PER_UNIT, F.lit(float(FARTHEST))), F.lit(-float(FARTHEST)))))
    return F.when(F.forall(vector, lambda v: v.isNotNull() & (F.abs(v) < float("inf"))), steps)


def _matrix(rows: pa.Array, size: int) -> np.ndarray:
    return rows.flatten().to_numpy().reshape(len(rows), size)


def _added_products(rows: DataFrame, size: int, read: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """The sum of the outer products of ``read(x)``, of ``width`` entries, with itself over all vectors ``x`` of ``size``."""
    one, other = np.triu_indices(width)

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for (x,) in batches:
            found = read(_matrix(x, size))
            total += found.T @ found
        yield pa.RecordBatch.from_arrays([pa.array(one), pa.array(other), pa.array(total[one, other])], ["i", "j", "total"])

    total = np.zeros((width, width))
    for i, j, value in rows.select("x").mapInArrow(added, "i long, j long, total double").groupBy("i", "j").agg(F.sum("total")).collect():
        total[i, j] = total[j, i] = value
    return total


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """``embeddings`` without ``embedding``, with the vector's ``whitened`` components and the fit they come from.

    Each vector becomes whole numbers ``x``, its components in steps of 1/256,
    rounded down. The fit counts each different ``x`` once. Added columns:
    ``n``, the number of these; ``deviation``, the exact sum of
    ``(n * x - sum of all x)^2``, null beyond 38 digits; ``whitened``, one entry per component, by
    falling variance; ``explained``, each component's share of the variance;
    and ``identity_error``, the largest deviation of the whitened covariance
    from the identity.

    Vectors that are null or empty, hold null or non-finite components, or are
    shorter than the longest one are left out. Repeated rows stay. A component
    without variance has null ``whitened`` and doesn't count for
    ``identity_error``; if there is no variance at all, ``explained`` is null
    too. There are never more components than dimensions. An empty table gives
    an empty result. Existing columns of the added names are replaced.
    """
    added = ["n", "deviation", "whitened", "explained", "identity_error"]
    kept = embeddings.drop(*added, "embedding")
    rows = embeddings.select(F.struct(*kept.columns).alias("row"), _grid("embedding").alias("x")).where(F.size("x") > 0)
    size = rows.agg(F.max(F.size("x"))).first()[0] or 0
    rows = rows.where(F.size("x") == size)
    fit = store(rows.select("x").distinct(), "whitening-fit")

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (x,) in batches:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(_matrix(x, size).sum(axis=0))], ["i", "total"])

    sums = fit.mapInArrow(summed, "i long, total long").groupBy("i").agg(F.sum(F.col("total").cast("decimal(38,0)"))).collect()
    n, total = fit.count(), [int(s) for _, s in sorted(sums)]
    mean = np.array([s / n for s in total])

    covariance = _added_products(fit, size, lambda x: x - mean, size) / max(n, 1)
    values, vectors = refined_eigenvectors(covariance) if n else (np.zeros(0), np.zeros((0, 0)))
    values, vectors = values[:components], vectors[:, :components]
    varied = values > 1e-12 * max(np.trace(covariance), 1e-300)
    turn = vectors / np.sqrt(np.where(varied, values, np.nan))
    explained = (values / np.trace(covariance)).tolist() if varied.any() else [None] * len(values)
    identity_error = None
    if varied.any():
        found = _added_products(fit, size, lambda x: (x - mean) @ turn[:, varied], int(varied.sum())) / n
        identity_error = float(np.abs(found - np.eye(len(found))).max())

    @F.arrow_udf("deviation decimal(38,0), whitened array<double>")
    def measured(x: pa.Array) -> pa.Array:
        x = _matrix(x, size)
        farthest = n * int(np.abs(x).max(initial=0)) + max(map(abs, total))
        # Python's own integers take over where 64 bits are too few.
        kind = np.int64 if size * farthest**2 < 2**63 else object
        apart = x.astype(kind) * n - np.array(total, kind)
        squares = [Decimal(d) if d < 10**38 else None for d in (apart * apart).sum(axis=1).tolist()]
        deviation = pa.array(squares, pa.decimal128(38, 0))
        found = ((x - mean) @ turn).ravel()
        ends = np.arange(len(x) + 1, dtype=np.int32) * len(values)
        whitened = pa.ListArray.from_arrays(pa.array(ends), pa.array(found, from_pandas=True))
        return pa.StructArray.from_arrays([deviation, whitened], ["deviation", "whitened"])

    return rows.select("row", measured("x").alias("found")).select(
        "row.*",
        F.lit(n).cast("long").alias("n"),
        "found.deviation",
        "found.whitened",
        F.array(*map(F.lit, explained)).cast("array<double>").alias("explained"),
        F.lit(identity_error).cast("double").alias("identity_error"),
    )


def whitened_components(embeddings: DataFrame) -> DataFrame:
    """``(vec_id, component, n, deviation, whitened, explained, identity_error)``, a row per vector and component, counted from 1.

    ``deviation`` is null where it exceeds 64 bits.
    """
    found = whiten(embeddings.select("vec_id", "embedding"))
    each = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "value")
    found = found.select("vec_id", "n", F.expr("try_cast(deviation as bigint)").alias("deviation"), "identity_error", each)
    return found.select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "value.whitened", "value.explained", "identity_error"
    )
