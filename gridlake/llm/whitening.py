"""Embedding whitening: uncorrelated coordinates of unit variance, from an eigendecomposition that tasks grow vector by vector."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.llm.eigen import EPS, Spectrum
from gridlake.llm.storage import stored

#: Vectors that one task decomposes, and spectra that one task combines.
TASK_VECTORS, TASK_SPECTRA = 4096, 8


@dataclass(frozen=True)
class Whitening:
    """Fitted on ``n`` vectors with the sums ``sums``: eigenvectors (columns) of their covariance by falling eigenvalue.

    ``total`` is the sum of all eigenvalues; ``identity_error`` is the largest absolute difference between the
    whitened vectors' covariance and the identity, measured over all vectors of the fit.
    """

    n: int
    sums: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    total: float
    identity_error: float

    def deviations(self, vectors: np.ndarray) -> np.ndarray:
        """n times each vector minus the sums: exact integers."""
        return self.n * vectors - self.sums

    def scales(self) -> np.ndarray:
        """What turns projections into whitened ones; NaN for components without variance."""
        real = self.eigenvalues > len(self.sums) * EPS * self.total
        return np.where(real, 1 / np.sqrt(np.where(real, self.eigenvalues, 1)), np.nan)


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def _sum(vectors: DataFrame, dimensions: int, share: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum over all vectors of what ``share`` makes of a batch; each task sends one number for each place."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                total = total + share(_matrix(batch.column(0), dimensions))
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "value"])

    rows = vectors.mapInArrow(add, f"place long, value {kind}").groupBy("place").agg(F.sum("value")).collect()
    return np.array([value for _, value in sorted(rows)])


SPECTRUM = "part long, n long, mean array<double>, values array<double>, vectors array<double>"


def _row(part: int, s: Spectrum) -> pa.Table:
    return pa.table({"part": [part], "n": [s.n], "mean": [s.mean], "values": [s.values], "vectors": [s.vectors.ravel()]},
                    schema=pa.schema([("part", pa.int64()), ("n", pa.int64()), *((name, pa.list_(pa.float64())) for name in ("mean", "values", "vectors"))]))


def _spectrum(vectors: DataFrame, dimensions: int, tasks: int) -> Spectrum:
    """Decompose the vectors' scatter: each task that of its own, then few tasks combine those of many."""
    def decompose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spectrum = Spectrum.empty(dimensions)
        for batch in batches:
            for x in _matrix(batch.column(0), dimensions).astype(float):
                spectrum.add(x)
        if spectrum.n:
            yield from _row(0, spectrum).to_batches()

    def combine(rows: pa.Table) -> pa.Table:
        merged = Spectrum.empty(dimensions)
        for row in rows.to_pylist():
            merged.merge(Spectrum(row["n"], *(np.array(row[name]) for name in ("mean", "values")), np.array(row["vectors"]).reshape(dimensions, -1)))
        return _row(rows.column("part")[0].as_py() // TASK_SPECTRA, merged)

    spectra = stored(vectors.repartition(tasks).mapInArrow(decompose, SPECTRUM).withColumn("part", F.monotonically_increasing_id()), "spectra")
    spectra = spectra.withColumn("part", F.shiftright("part", 33))
    while tasks > 1:
        spectra = spectra.groupBy(F.floor(F.col("part") / TASK_SPECTRA)).applyInArrow(combine, SPECTRUM)
        tasks = -(-tasks // TASK_SPECTRA)
    row = spectra.first()
    return Spectrum(row.n, np.array(row["mean"]), np.array(row["values"]), np.array(row.vectors).reshape(dimensions, -1))


def fit_whitening(vectors: DataFrame, vector_col: str = "vector", components: int = 16) -> Whitening:
    """Fit on each distinct vector once, so that copies don't weigh more.

    Vectors are arrays of long without nulls. The most frequent length, the larger one among equals, is the number
    of dimensions; null vectors and those of other lengths take no part. Without any, the fit has no dimensions.

    Tasks decompose the scatter of their vectors by rank-one updates, and the spectra are combined in the same way.
    Rounding adds up on the way, so the covariance is then measured exactly once more, in the directions found, and
    that small matrix gives the final components. Only matrices of dimensions squared reach the driver.
    """
    vectors = vectors.select(F.col(f"`{vector_col}`").alias("vector")).where("size(vector) > 0")
    length = vectors.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if length is None:
        return Whitening(0, np.zeros(0, dtype=np.int64), np.zeros((0, 0)), np.zeros(0), 0.0, 0.0)
    dimensions = length["length"]
    vectors = stored(vectors.where(F.size("vector") == dimensions).distinct(), "distinct-vectors")
    n = vectors.count()
    sums = _sum(vectors, dimensions, lambda x: x.sum(axis=0), "long")
    found = _spectrum(vectors, dimensions, -(-n // TASK_VECTORS))

    def covariance(directions: np.ndarray) -> np.ndarray:
        def share(x: np.ndarray) -> np.ndarray:
            projected = (n * x - sums) / n @ directions
            return projected.T @ projected
        return _sum(vectors, dimensions, share, "double").reshape(directions.shape[1], -1) / n

    directions = np.linalg.qr(found.vectors)[0]
    values, turned = np.linalg.eigh(covariance(directions))
    largest = np.argsort(-values)[:components]
    axes = directions @ turned[:, largest]
    axes *= np.where(axes[np.abs(axes).argmax(axis=0), np.arange(axes.shape[1])] < 0, -1, 1)
    fitted = Whitening(n, sums, axes, np.maximum(values[largest], 0), float(max(values.sum(), 0)), 0.0)
    real = np.isfinite(fitted.scales())
    if not real.any():
        return fitted
    whitened = covariance(axes[:, real] * fitted.scales()[real])
    return Whitening(n, sums, axes, fitted.eigenvalues, fitted.total, float(np.abs(whitened - np.eye(len(whitened))).max()))


def whiten(rows: DataFrame, fitted: Whitening, vector_col: str = "vector", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (by default all but the vector and any of the names below), deviation and whitened, one entry for each component.

    ``deviation`` is the sum over dimensions of (n * vector - sums) squared: an exact measure of the distance from the
    mean. It is null if it exceeds a long. Entries of components without variance are null. Null vectors, and those
    of another length than the fit's, have neither.
    """
    keep = [c for c in rows.columns if c not in (vector_col, "deviation", "whitened")] if keep is None else keep
    dimensions = len(fitted.sums)
    scaled = fitted.components * fitted.scales() if dimensions else fitted.components

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = batch.column("known").to_numpy(zero_copy_only=False)
            deviation = fitted.deviations(_matrix(batch.column("vector").filter(batch.column("known")), dimensions)) if known.any() else np.zeros((0, dimensions))
            fits = (deviation.astype(float) ** 2).sum(axis=1) < 2.0 ** 62
            row = np.where(known, np.cumsum(known) - 1, -1)
            projected = pa.array(list(deviation / max(fitted.n, 1) @ scaled), pa.list_(pa.float64()))
            at = pa.array(row, mask=row < 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array((deviation ** 2).sum(axis=1), pa.int64(), mask=~fits).take(at), projected.take(at)], ["row", "deviation", "whitened"])

    kept = rows.select(F.struct(*(F.col(f"`{c}`") for c in keep)).alias("row"), F.col(f"`{vector_col}`").alias("vector"),
                       F.coalesce(F.size("vector") == dimensions, F.lit(False)).alias("known") if dimensions else F.lit(False).alias("known"))
    done = kept.mapInArrow(project, f"row {kept.schema['row'].dataType.simpleString()}, deviation long, whitened array<double>")
    return done.select(*(F.col("row").getField(c).alias(c) for c in keep), "deviation",
                       F.transform("whitened", lambda v: F.when(~F.isnan(v), v)).alias("whitened"))
