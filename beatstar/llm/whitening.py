"""Whitening of embedding vectors: principal components scaled to unit variance.

The components come from a QR factorisation of the centred vectors, never from their
covariance matrix, whose rounding errors would swamp the small ones.  Shifted CholeskyQR
needs only sums over rows: each pass adds up the products of all dimensions (a Gram matrix),
takes its Cholesky factor and makes the rows more nearly orthogonal by solving with it.  The
singular vectors of the composed factors are the components.

What travels to and from the driver is a few square matrices of the vectors' length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

EPSILON = float(np.finfo(float).eps)
PASSES = 3
FLAT = 1e-12  # a direction with less than this share of the largest deviation has no variance


def _rows(column: pa.Array, length: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), length)


def _add_up(tables: DataFrame) -> dict[int, np.ndarray]:
    """The sum of all ``row`` arrays of each ``i``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, row in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                total[i] = total.get(i, 0) + row.values.to_numpy()
        yield _as_batch(total, kind)

    kind = to_arrow_type(tables.schema["row"].dataType)
    return {r.i: np.array(r.row) for r in tables.repartition("i").mapInArrow(run, tables.schema).collect()}


def _as_batch(rows: dict[int, np.ndarray], kind: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(rows, pa.int64()), pa.array(list(rows.values()), kind)], names=["i", "row"])


@dataclass
class Whitening:
    """A fitted transformation.

    ``n`` vectors have the per-dimension ``sums``; ``components`` holds one unit vector a
    column, by falling ``variances``, out of ``total_variance`` over all dimensions.
    """

    n: int
    sums: np.ndarray
    factors: list[np.ndarray] = field(default_factory=list)
    components: np.ndarray | None = None
    variances: np.ndarray | None = None
    total_variance: float = 0.0

    def centre(self, rows: np.ndarray) -> np.ndarray:
        return (self.n * rows - self.sums) / self.n

    def orthogonalise(self, rows: np.ndarray) -> np.ndarray:
        """Centred rows, solved with every factor found so far."""
        rows = self.centre(rows).T
        for factor in self.factors:
            rows = np.linalg.solve(factor.T, rows)
        return rows.T

    def whiten(self, rows: np.ndarray) -> np.ndarray:
        return self.centre(rows) @ self.components / np.sqrt(self.variances)


def usable(vectors: DataFrame, vector_col: str) -> DataFrame:
    """The rows whose vector is there and holds finite numbers only."""
    finite = F.forall(vector_col, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
    return vectors.where(finite)


def _count(vectors: DataFrame, vector_col: str) -> Whitening:
    """Number and sums of the vectors of the most frequent length, the longest if several are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            column = batch.column(0)
            lengths = np.diff(column.offsets.to_numpy())
            for length in map(int, np.unique(lengths)):
                rows = _rows(column.filter(pa.array(lengths == length)), length)
                total[length] = total.get(length, 0) + np.concatenate([[len(rows)], rows.sum(axis=0)])
        yield _as_batch(total, kind)

    element = "bigint" if _is_integral(vectors, vector_col) else "double"
    kind = pa.list_(pa.int64() if element == "bigint" else pa.float64())
    found = _add_up(vectors.select(F.col(vector_col).cast(f"array<{element}>")).mapInArrow(run, f"i bigint, row array<{element}>"))
    counted = max(found.items(), key=lambda x: (x[1][0], x[0]), default=(0, np.zeros(1)))[1]
    return Whitening(int(counted[0]), counted[1:])


def _is_integral(vectors: DataFrame, vector_col: str) -> bool:
    return vectors.schema[vector_col].dataType.elementType.typeName() in ("byte", "short", "integer", "long")


def _gram(vectors: DataFrame, vector_col: str, change: Callable[[np.ndarray], np.ndarray], length: int, width: int) -> np.ndarray:
    """Products of all pairs of dimensions, summed over the changed rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = change(_rows(batch.column(0), length))
            total += rows.T @ rows
        yield _as_batch(dict(enumerate(total)), pa.list_(pa.float64()))

    summed = _add_up(vectors.select(vector_col).mapInArrow(run, "i bigint, row array<double>"))
    return np.array([summed[i] for i in range(width)])


def _factor(gram: np.ndarray, shift: float) -> np.ndarray:
    """Upper Cholesky factor of ``gram``, with as much on its diagonal as it takes."""
    norm = np.linalg.norm(gram, 2)
    while True:
        try:
            return np.linalg.cholesky(gram + shift * norm * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift *= 10


def fit(vectors: DataFrame, most: int = 32, vector_col: str = "embedding") -> Whitening:
    """Learn the first ``most`` components from all usable vectors.

    Vectors that are null or hold a null, NaN or infinite entry are left out, and so are
    those of another length than most have.  Repeated vectors count each.  Directions in
    which the vectors don't differ give no component; an empty table gives none at all.
    """
    vectors = usable(vectors, vector_col)
    model = _count(vectors, vector_col)
    length = len(model.sums)
    composed = np.eye(length)
    vectors = vectors.where(F.size(vector_col) == length)
    for k in range(PASSES if model.n and length else 0):
        gram = _gram(vectors, vector_col, model.orthogonalise, length, length)
        if not k:
            model.total_variance = float(np.trace(gram)) / model.n
            if not model.total_variance:
                break
        # Only the first pass may meet an ill-conditioned matrix.
        shift = length * EPSILON if k else min(11 * (model.n * length + length * (length + 1)) * EPSILON, 1e-3)
        model.factors.append(_factor(gram, shift))
        composed = model.factors[-1] @ composed
    if not model.total_variance:
        model.components, model.variances = np.zeros((length, 0)), np.zeros(0)
        return model
    _, deviations, components = np.linalg.svd(composed)
    kept = (deviations > FLAT * deviations[0])[:most].sum()
    model.components, model.variances = components[:kept].T, deviations[:kept] ** 2 / model.n
    return model


def transform(vectors: DataFrame, model: Whitening, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id_col``, ``vector_col`` and ``whitened`` (array of doubles) of every usable vector.

    The rows are those that ``fit`` uses; their whitened vectors have unit variance in each
    entry and no correlation.
    """
    length = len(model.sums)
    names = [id_col, vector_col, "whitened"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whitened = model.whiten(_rows(batch.column(1), length))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(whitened), pa.list_(pa.float64()))], names=names)

    chosen = usable(vectors, vector_col).where(F.size(vector_col) == length).select(id_col, vector_col)
    kinds = [chosen.schema[c].dataType.simpleString() for c in (id_col, vector_col)]
    return chosen.mapInArrow(run, f"`{id_col}` {kinds[0]}, `{vector_col}` {kinds[1]}, whitened array<double>")


def identity_error(vectors: DataFrame, model: Whitening, vector_col: str = "embedding") -> float:
    """Largest entry by which the whitened vectors' covariance differs from the identity."""
    length, width = model.components.shape
    if not width:
        return 0.0
    chosen = usable(vectors, vector_col).where(F.size(vector_col) == length)
    return float(np.abs(_gram(chosen, vector_col, model.whiten, length, width) / model.n - np.eye(width)).max())


def squared_deviation(model: Whitening, vector_col: str = "embedding") -> Column:
    """Sum over dimensions of ``(n * x - sums) ** 2``, exact for vectors of whole numbers; null beyond 64 bits."""
    sums = F.array(*(F.lit(int(s)) for s in model.sums))
    away = F.zip_with(vector_col, sums, lambda x, s: (model.n * x - s).cast("decimal(19,0)"))
    return F.aggregate(away, F.lit(0).cast("decimal(38,0)"), lambda total, v: (total + v * v).cast("decimal(38,0)")).try_cast("long")
