"""Whitening of embeddings: their projections on the leading principal components, with unit variance.

The components are the leading eigenvectors of the covariance matrix V, which is never formed. Each pass
over the vectors gives V Q for a thin block Q of directions, so tasks return a few numbers for each
dimension. A Chebyshev polynomial of V damps the unwanted part of the spectrum, then QR and
Rayleigh-Ritz turn the block towards the eigenvectors, until the residuals certify them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantlane.llm.tables import staged

#: Directions in a block besides the wanted ones; they keep the spectrum's end away from those.
GUARDS = 16
#: Largest degree of a filter, and how many times more it may raise one wanted direction than another.
DEGREE, SPREAD = 12, 1e8
#: Residual, relative to the largest eigenvalue, from which a component counts as certified.
CERTIFIED = 1e-14
#: Entries of vectors that a task works on at once.
ENTRIES_AT_ONCE = 1_000_000
#: Vectors with entries from this size on take no part, since sums over them would not be exact.
LARGEST_ENTRY = 2**30


def leading_eigenvectors(apply: Callable[[np.ndarray], np.ndarray], dimensions: int,
                         wanted: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix without negative ones, their vectors, and its product.

    `apply` multiplies the matrix by a block of columns. Returns (values, vectors, products), falling by
    value; vectors are columns of length 1 whose largest entry is positive.
    """
    width = min(dimensions, wanted + GUARDS)

    def turned(block: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rayleigh-Ritz: the best eigenvectors within the span of a block."""
        block, _ = np.linalg.qr(block)
        product = apply(block)
        inner = block.T @ product
        values, mix = np.linalg.eigh((inner + inner.T) / 2)
        mix = mix[:, ::-1]
        return values[::-1], block @ mix, product @ mix

    def residuals() -> np.ndarray:
        return np.linalg.norm(product - vectors * values, axis=0)

    values, vectors, product = turned(np.random.default_rng(0).normal(size=(dimensions, width)))
    # About where the spectrum starts; a wrong guess costs time only, since residuals decide.
    low, before = max(0.0, values[-1] - 3 * residuals()[-1]), np.inf
    while width < dimensions:
        error = residuals()[:wanted].max()
        if error <= CERTIFIED * values[0] or not low and error > before / 2:
            break
        if error > before / 2:
            low = 0.0
        before = error
        middle, half = (values[-1] + low) / 2, max((values[-1] - low) / 2, 1e-12 * values[0])
        growth = np.arccosh(max((values[0] - middle) / half, 1 + 1e-9))
        old, new = vectors, (product - middle * vectors) / half
        for _ in range(min(DEGREE, int(np.log(SPREAD) / growth)) - 1):
            old, new = new, 2 / half * (apply(new) - middle * new) - old
        values, vectors, product = turned(new / np.linalg.norm(new, axis=0).clip(1e-300))
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(width)])
    return values[:wanted], (vectors * signs)[:, :wanted], (product * signs)[:, :wanted]


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Parts of the batches, with their last column, equally long lists, as rows of a matrix."""
    for batch in batches:
        step = batch.num_rows and max(1, ENTRIES_AT_ONCE * batch.num_rows // len(batch.column(-1).flatten()))
        for start in range(0, batch.num_rows, step or 1):
            part = batch.slice(start, step)
            yield part, part.column(-1).flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, -1)


def _summed(rows: DataFrame, terms: Callable[[np.ndarray], np.ndarray], width: int, kind: str) -> np.ndarray:
    """The sum of `terms` over all rows: `width` numbers for each dimension, added up by Spark."""
    names = [f"n{i}" for i in range(width)]

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(terms(matrix) for _, matrix in _matrices(batches))
        if not isinstance(total, int):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(total), dtype=np.int32)), *map(pa.array, np.ascontiguousarray(total.T))],
                names=["dimension", *names])

    parts = rows.select("x").mapInArrow(partial, f"dimension int, {', '.join(f'{n} {kind}' for n in names)}")
    sums = parts.groupBy("dimension").agg(*[F.sum(n).alias(n) for n in names]).toPandas()
    return sums.sort_values("dimension")[names].to_numpy()


def whiten(table: DataFrame, components: int = 8, scale: int = 1024, shift: int = 100_000,
           key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(key, component, n, deviation, whitened, explained, identity_error) of every vector and component.

    Entries c become whole numbers x = floor(scale * c) + shift. Components are numbered from 1 by falling
    variance; `whitened` is a vector's centred projection over the standard deviation, `explained` the
    component's share of the total variance, and `identity_error` the largest distance of any entry of the
    covariance of all whitened values from the identity. `n` counts the vectors that take part, and
    `deviation` is the squared distance of n * x from the sum of all x, null where it exceeds 64 bits.

    Vectors that are null, empty or hold null, non-finite or huge entries (2^30 or more) take no part, nor do
    those of another length than most have (the greater one of equally frequent lengths). Repeated and null
    keys stay rows of their own. Components without variance are left out, so one distinct vector, like an
    empty table, gives no rows.
    """
    rows = table.select(F.col(key), F.col(vector).cast("array<double>").alias("x")).filter(
        f"size(x) > 0 AND forall(x, c -> c IS NOT NULL AND abs(c) < {LARGEST_ENTRY})")
    rows = staged(rows.withColumn("x", F.expr(f"transform(x, c -> cast(floor({scale} * c) as long) + {shift})")),
                  "whole-vectors")
    lengths = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    output = rows.select(key, F.lit(1).alias("component"), F.lit(0).cast("long").alias("n"),
                         F.expr("cast(null as long)").alias("deviation"), F.lit(0.0).alias("whitened"),
                         F.lit(0.0).alias("explained"), F.lit(0.0).alias("identity_error"))
    if lengths is None:
        return output
    dimensions, n = lengths
    rows = rows.filter(F.size("x") == dimensions)
    total = _summed(rows, lambda x: x.sum(axis=0)[:, None], 1, "long")[:, 0]
    mean, rest = total // n, total % n

    def spread(x: np.ndarray) -> np.ndarray:
        """n * x minus the sum of all x."""
        return n * (x - mean) - rest

    def product(block: np.ndarray) -> np.ndarray:
        """The covariance matrix times a block."""
        def terms(x: np.ndarray) -> np.ndarray:
            centred = spread(x) / n
            return centred.T @ (centred @ block)
        return _summed(rows, terms, block.shape[1], "double") / n

    variance = _summed(rows, lambda x: ((spread(x) / n) ** 2).sum(axis=0)[:, None], 1, "double").sum() / n
    if not variance:
        return output.limit(0)
    values, vectors, products = leading_eigenvectors(product, dimensions, min(components, dimensions))
    real = values > 1e-12 * values[0]
    values, scaled = values[real], vectors[:, real] / np.sqrt(values[real])
    covariance = scaled.T @ products[:, real] / np.sqrt(values)
    error = float(np.abs(covariance - np.eye(len(values))).max())

    names = output.columns

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        for part, x in _matrices(batches):
            apart = spread(x)
            fits = (apart.astype(np.float64) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
            count = len(x) * k
            yield pa.RecordBatch.from_arrays([
                pc.take(part.column(0), pa.array(np.repeat(np.arange(len(x)), k))),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))), pa.array(np.full(count, n)),
                pa.array(np.repeat((apart * apart).sum(axis=1), k), mask=np.repeat(~fits, k)),
                pa.array((apart / n @ scaled).ravel()), pa.array(np.tile(values / variance, len(x))),
                pa.array(np.full(count, error))], names=names)

    return rows.select(key, "x").mapInArrow(project, output.schema)
