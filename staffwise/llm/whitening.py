"""Whitening of embeddings along their leading principal components.

Vectors are put on a fixed grid (``GRID`` steps per unit), and the covariance is that
of the distinct grid vectors, so copies carry no extra weight. The components come
from Chebyshev-filtered subspace iteration. The covariance is never formed: each pass
over the data centres the vectors and multiplies them with a narrow basis, which is
all that travels. A Chebyshev polynomial, applied by its three-term recurrence, damps
the part of the spectrum that isn't wanted; QR and a Rayleigh-Ritz step follow. The
iteration ends when the residuals certify the wanted pairs.

Defined results: rows whose vector is null, empty or holds a null or non-finite entry
have no result. Vectors must have one length; where they differ, those of the most
frequent length count (the longest, if several are equally frequent) and the others
have no result. Directions in which the vectors don't vary are no components, so equal
vectors alone, like an empty table, give an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.llm.frames import written

GRID = 256
#: Columns of the basis per wanted component; more of them need fewer passes.
BASIS_WIDTH = 8
#: Polynomial degree of one round at most.
DEGREE = 10
#: Residuals certify a pair below this share of the largest eigenvalue.
CERTIFIED = 1e-12
ROUNDS = 60

BLOCK = "n long, bits int, data binary"
RESULT = "vec_id long, component int, deviation long, whitened double"


def _growth(centre: float, half: float, value: float) -> float:
    """Logarithm of how much a Chebyshev polynomial grows per degree at ``value``."""
    return float(np.arccosh(max(1.0, abs(value - centre) / half)))


def leading_pairs(product: Callable[[np.ndarray], np.ndarray], size: int, trace: float, wanted: int,
                  seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Largest eigenvalues and their vectors of a symmetric matrix known by its ``product``."""
    width = min(size, BASIS_WIDTH * wanted)
    wanted = min(wanted, size)
    basis = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, width)))[0]
    for _ in range(ROUNDS):
        image = product(basis)
        small = basis.T @ image
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        residuals = np.linalg.norm(image - basis * values, axis=0)
        if width == size or (residuals[:wanted] <= CERTIFIED * values[0]).all():
            return values[:wanted], basis[:, :wanted]
        # The unwanted values lie around the mean of what the basis leaves of the trace.
        cut = max(values[-1], 1e-9 * values[0])
        rest = max(0.0, trace - values.sum()) / (size - width)
        low = min(max(0.0, 2 * rest - cut), 0.9 * cut)
        centre, half = (cut + low) / 2, (cut - low) / 2
        first, last = _growth(centre, half, values[0]), _growth(centre, half, values[wanted - 1])
        # No more passes than the residuals ask for, and none that would drown the last
        # wanted component in the rounding errors of the first.
        needed = np.log(residuals[:wanted].max() / (CERTIFIED * values[0])) / max(last, 1e-3) + 1
        degree = int(np.clip(min(needed, np.log(1e13) / max(first - last, 1e-3)), 2, DEGREE))
        scale = start = half / (values[0] - centre)
        before, now = basis, (image - centre * basis) * (scale / half)
        for _ in range(degree - 1):
            following = 1 / (2 / start - scale)
            before, now = now, (product(now) - centre * now) * (2 * following / half) - before * (scale * following)
            scale = following
        basis = np.linalg.qr(now)[0]
    raise RuntimeError(f"The leading {wanted} components were not certified in {ROUNDS} rounds")


def grid_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id and the vector's steps on the grid, for all rows that have a usable vector."""
    def unusable(c: Column) -> Column:
        return c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))

    entries = F.col("embedding").cast("array<double>")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), entries.alias("entries"))
    rows = rows.where((F.size("entries") > 0) & ~F.exists("entries", unusable))
    lengths = rows.groupBy(F.size("entries").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if lengths:
        rows = rows.where(F.size("entries") == lengths["size"])
    return rows.select("vec_id", F.transform("entries", lambda c: F.floor(c * GRID).cast("long")).alias("steps"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch as one block of numbers, in the smallest type that holds them."""
    for batch in batches:
        if batch.num_rows:
            x = _matrix(batch.column("steps"))
            bits = next(b for b in (16, 32, 64) if b == 64 or (x.min() >= -(1 << b - 1) and x.max() < 1 << b - 1))
            yield pa.RecordBatch.from_arrays(
                [pa.array([len(x)]), pa.array([bits], pa.int32()), pa.array([x.astype(f"<i{bits // 8}").tobytes()])],
                names=["n", "bits", "data"])


class DistinctVectors:
    """The distinct grid vectors as a written table of blocks, with passes over it."""

    def __init__(self, steps: DataFrame):
        self.blocks = written(steps.select("steps").distinct().mapInArrow(_packed, BLOCK), "whitening_vectors")
        total = self.blocks.agg(F.sum("n").alias("n")).first().n
        self.n = total or 0
        self.sums = self.total(lambda x: x.sum(0)[None], "long")[0] if self.n else np.zeros(0, np.int64)
        self.mean = self.sums / max(1, self.n)

    def total(self, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
        """Sum of the small matrices that ``part`` makes of each block; only sums reach the driver."""
        number = np.int64 if kind == "long" else float

        def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = None
            for batch in batches:
                for rows, bits, data in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    one = part(np.frombuffer(data, f"<i{bits // 8}").reshape(rows, -1).astype(number))
                    total = one if total is None else total + one
            if total is not None:
                row = np.arange(len(total), dtype=np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(list(total))], names=["row", "cells"])

        cells = self.blocks.mapInArrow(parts, f"row int, cells array<{kind}>").select("row", F.posexplode("cells"))
        sums = cells.groupBy("row", "pos").agg(F.sum("col").alias("sum")).collect()
        out = np.zeros((1 + max(r.row for r in sums), 1 + max(r.pos for r in sums)), number)
        for r in sums:
            out[r.row, r.pos] = r.sum
        return out

    def components(self, wanted: int) -> tuple[np.ndarray, np.ndarray, float]:
        """Eigenvalues, unit vectors as columns, and the trace of the covariance."""
        mean, n = self.mean, self.n
        trace = float(self.total(lambda x: ((x - mean) ** 2).sum(0)[None]).sum()) / n
        if not trace:
            return np.zeros(0), np.zeros((len(mean), 0)), trace

        def product(basis: np.ndarray) -> np.ndarray:
            def part(x: np.ndarray) -> np.ndarray:
                centred = x - mean
                return centred.T @ (centred @ basis)
            return self.total(part) / n

        values, vectors = leading_pairs(product, len(mean), trace, wanted)
        varying = values > 1e-12 * trace
        return values[varying], vectors[:, varying], trace

    def identity_error(self, whitener: np.ndarray) -> float:
        """Largest difference between the covariance of the whitened vectors and the identity."""
        mean = self.mean

        def part(x: np.ndarray) -> np.ndarray:
            white = (x - mean) @ whitener
            return white.T @ white
        return float(np.abs(self.total(part) / self.n - np.eye(whitener.shape[1])).max())


def deviations(x: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """Exact sums of (n * x - sums)^2 per row; null beyond the range of a long."""
    largest = n * max(abs(int(x.min())), abs(int(x.max()))) + int(np.abs(sums).max())
    if largest**2 * x.shape[1] < 1 << 63:
        return ((n * x - sums) ** 2).sum(1).tolist()
    exact = ((n * x.astype(object) - sums.astype(object)) ** 2).sum(1)
    return [v if v < 1 << 63 else None for v in exact]


def whitened(vectors: DataFrame, components: int = 4) -> DataFrame:
    """One row per usable vector and component, numbered from 1 by falling variance.

    Besides the whitened coordinate: the number of distinct vectors (n), the vector's
    exact squared distance from their mean times n^2 (deviation), the component's share
    of all variance (explained), and how far the whitened covariance is from the
    identity (identity_error).
    """
    steps = grid_vectors(vectors)
    fit = DistinctVectors(steps)
    values, directions, trace = fit.components(components) if fit.n else (np.zeros(0), np.zeros((0, 0)), 0.0)
    whitener = directions / np.sqrt(values)
    n, sums, mean, k = fit.n, fit.sums, fit.mean, len(values)
    error = fit.identity_error(whitener) if k else 0.0

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows and k:
                x = _matrix(batch.column("steps"))
                ids = batch.column("vec_id").take(pa.array(np.repeat(np.arange(len(x)), k)))
                distance = pa.array(deviations(x, n, sums), pa.int64()).take(pa.array(np.repeat(np.arange(len(x)), k)))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))), distance,
                     pa.array(((x - mean) @ whitener).ravel())],
                    names=["vec_id", "component", "deviation", "whitened"])

    explained = F.lit(0.0)
    for i, value in enumerate(values.tolist()):
        explained = F.when(F.col("component") == i + 1, value / trace).otherwise(explained)
    return steps.mapInArrow(project, RESULT).select(
        "vec_id", "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        explained.alias("explained"), F.lit(error).alias("identity_error"))


def embedding_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding in the four whitened coordinates that explain most, for comparing and indexing."""
    return whitened(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
