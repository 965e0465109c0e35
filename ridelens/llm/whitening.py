"""Whitening of vectors: projection on the leading components of their covariance, scaled to variance 1.

The covariance itself is never built.  Each pass over the vectors multiplies it with a narrow block of directions; a
Chebyshev polynomial of these products damps everything but the leading components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.llm.nearest import usable
from ridelens.llm.storage import stored

BLOCK_BYTES = 1 << 22
# Whole numbers up to here are exact as doubles.
LARGEST = 1 << 53
# Components with less than this share of the greatest variance can't be told from rounding.
FLAT = 1e-10


@dataclass(frozen=True)
class Whitening:
    """What :func:`whiten` needs: ``n`` vectors with sums ``sums``, and their components by falling variance.

    ``explained`` is each component's share of the total variance.  ``identity_error`` is the largest entry by
    which the covariance of the whitened vectors differs from the identity, measured over all of them.
    """

    scale: float
    shift: int
    n: int
    sums: tuple[int, ...]
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Rows without their mean; whole parts are subtracted first, so that nothing cancels."""
        return _centred(x, self.sums, self.n)


def _centred(x: np.ndarray, sums: tuple[int, ...], n: int) -> np.ndarray:
    whole = np.array([s // n for s in sums], np.int64)
    return (x - whole) - np.array([s % n / n for s in sums])


def _whole(vectors: pa.Array, dim: int, scale: float, shift: int) -> np.ndarray:
    """The vectors that aren't NULL as rows of whole numbers ``floor(scale * c) + shift``."""
    parts = vectors.drop_null().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(parts.reshape(-1, dim) * scale).astype(np.int64) + shift


def _fitting(vector: Column, dim: int, scale: float) -> Column:
    """``vector``, or NULL if it has another length or a component that is missing, not finite or too large."""
    large = F.exists(vector, lambda c: F.abs(c.cast("double") * scale) >= LARGEST // 2)
    return F.when(usable(vector) & (F.size(vector) == dim) & ~large, vector)


def _summed(blocks: DataFrame, dim: int, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum over all blocks of ``part(rows)``, an array of a size that the data don't change."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for cell in batch["block"]:
                value = part(np.frombuffer(cell.as_buffer(), np.int64).reshape(-1, dim))
                total = value if total is None else total + value
        if total is not None:
            yield pa.RecordBatch.from_pydict({"at": np.arange(total.size, dtype=np.int32), "value": total.ravel()})

    found = blocks.mapInArrow(add, f"at int, value {kind}").groupBy("at").agg(F.sum("value").alias("value")).toPandas()
    return found.sort_values("at")["value"].to_numpy()


def leading_components(
    product: Callable[[np.ndarray], np.ndarray], dim: int, count: int, guard: int = 8, degree: int = 12, tolerance: float = 1e-13
) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` greatest eigenvalues and unit eigenvectors of a covariance V, given ``product(q) = V q``.

    Each round damps the spectrum below the smallest Ritz value with a Chebyshev polynomial of V of at most ``degree``,
    makes the block orthonormal and rotates it to the Ritz vectors.  It ends when all ``count`` residuals
    ``|V q - e q|`` are below ``tolerance`` times the greatest eigenvalue.  ``guard`` more vectors than asked
    for speed this up; every third round doubles the block, which at full width is exact.
    """
    rng = np.random.default_rng(1)
    q = np.linalg.qr(rng.standard_normal((dim, min(dim, count + guard))))[0]
    rounds = 0
    while True:
        vq = product(q)
        ritz = q.T @ vq
        values, turn = np.linalg.eigh((ritz + ritz.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        q, vq = q @ turn, vq @ turn
        residual = np.linalg.norm(vq - q * values, axis=0)[:count].max(initial=0)
        if q.shape[1] == dim or residual <= tolerance * values[0]:
            q *= np.sign(q[np.abs(q).argmax(axis=0), np.arange(q.shape[1])])
            return values[:count], q[:, :count]
        cut = max(values[-1], 1e-12 * values[0])
        spread = np.arccosh(2 * values[0] / cut - 1)
        steps = int(min(degree, max(1, np.log(1e10) // max(spread, 1e-3))))
        before, now = q, 2 / cut * vq - q
        for _ in range(steps - 1):
            before, now = now, 2 * (2 / cut * product(now) - now) - before
        rounds += 1
        if rounds % 3 == 0:
            more = min(dim, 2 * q.shape[1]) - q.shape[1]
            now = np.hstack([now / np.linalg.norm(now, axis=0), rng.standard_normal((dim, more))])
        q = np.linalg.qr(now / np.linalg.norm(now, axis=0))[0]


def fit_whitening(vectors: DataFrame, column: str = "embedding", components: int = 32, scale: float = 1.0, shift: int = 0) -> Whitening:
    """Fit on all vectors of a column, whose components count as whole numbers ``floor(scale * c) + shift``.

    Left out are vectors that are NULL or hold NULL, NaN, infinite or (from 2^52 after scaling) too large components, and
    those of another length than most vectors have.  Repeated vectors count each time.  Directions without
    variance give no component, so there may be fewer than ``components``, and none for equal vectors or an empty table.
    """
    lengths = vectors.where(usable(F.col(column))).groupBy(F.size(column).alias("dim")).count()
    most = lengths.where("dim > 0").orderBy(F.desc("count"), F.desc("dim")).first()
    nothing = Whitening(scale, shift, 0, (), np.zeros((0, 0)), np.zeros(0), np.zeros(0), 0.0)
    if most is None:
        return nothing
    dim = most["dim"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _whole(batch.column(0), dim, scale, shift)
            step = max(1, BLOCK_BYTES // (8 * dim))
            for at in range(0, len(x), step):
                yield pa.RecordBatch.from_pydict({"block": [x[at : at + step].tobytes()]})

    fitting = vectors.select(_fitting(F.col(column), dim, scale).alias("v")).where("v IS NOT NULL")
    blocks = stored(fitting.mapInArrow(pack, "block binary"), "vectors").persist()
    try:
        counted = _summed(blocks, dim, lambda x: np.append(x.sum(axis=0), len(x)), "long")
        if not len(counted):
            return nothing
        *sums, n = (int(s) for s in counted)
        sums = tuple(sums)

        def product(q: np.ndarray) -> np.ndarray:
            def part(x: np.ndarray) -> np.ndarray:
                a = _centred(x, sums, n)
                return a.T @ (a @ q)

            return _summed(blocks, dim, part).reshape(q.shape) / n

        total = _summed(blocks, dim, lambda x: np.square(_centred(x, sums, n)).sum(keepdims=True))[0] / n
        if not total:
            return Whitening(scale, shift, n, sums, np.zeros((dim, 0)), np.zeros(0), np.zeros(0), 0.0)
        variances, directions = leading_components(product, dim, min(components, dim))
        real = variances > FLAT * variances[0]
        variances, directions = variances[real], directions[:, real]

        def moments(x: np.ndarray) -> np.ndarray:
            w = np.column_stack([_centred(x, sums, n) @ directions / np.sqrt(variances), np.ones(len(x))])
            return w.T @ w

        seen = _summed(blocks, dim, moments).reshape(len(variances) + 1, -1) / n
        covariance = seen[:-1, :-1] - np.outer(seen[-1, :-1], seen[-1, :-1])
        error = float(np.abs(covariance - np.eye(len(variances))).max())
        return Whitening(scale, shift, n, sums, directions, variances, variances / total, error)
    finally:
        blocks.unpersist()


def _deviations(x: np.ndarray, sums: tuple[int, ...], n: int) -> list[Decimal]:
    """For each row the sum over dimensions of ``(n * x - S)^2``, exact.

    With ``S = n * c + r``, this is ``n^2 |x - c|^2 - 2 n (x - c) r + |r|^2``, whose products fit 64 bits unless
    components are very large.
    """
    near = x - np.array([s // n for s in sums], np.int64)
    rest = np.array([s % n for s in sums], np.int64)
    top = float(np.abs(near).max(initial=0))
    if top * max(top, n) * len(sums) >= 2**62:
        near, rest = near.astype(object), rest.astype(object)
    square, cross, own = (near * near).sum(axis=1), near @ rest, sum((s % n) ** 2 for s in sums)
    return [Decimal(n * n * int(a) - 2 * n * int(b) + own) for a, b in zip(square, cross)]


def whiten(vector: Column, model: Whitening) -> Column:
    """Struct of ``whitened`` (array of double, by falling variance) and ``deviation`` (decimal) of a vector.

    ``deviation`` is the sum over dimensions of ``(n * x - S)^2``, with S the sums of all n fitted vectors.  The
    struct is NULL for vectors that :func:`fit_whitening` leaves out, the array empty if there is no component.
    """
    dim = len(model.sums)
    kind = "struct<whitened: array<double>, deviation: decimal(38,0)>"
    if not dim:
        return F.lit(None).cast(kind)
    turn = model.components / np.sqrt(model.variances)

    @F.arrow_udf(kind)
    def project(vectors: pa.Array) -> pa.Array:
        x = _whole(vectors, dim, model.scale, model.shift)
        flat = (model.centred(x) @ turn).ravel()
        rows = pa.StructArray.from_arrays(
            [
                pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * turn.shape[1], flat),
                pa.array(_deviations(x, model.sums, model.n), pa.decimal128(38, 0)),
            ],
            ["whitened", "deviation"],
        )
        there = vectors.is_valid().to_numpy(zero_copy_only=False)
        return rows.take(pa.array(np.cumsum(there) - 1, mask=~there))

    return project(_fitting(vector, dim, model.scale))
