"""Whitening of embeddings by their leading principal components.

Entries are taken in whole 64ths, so that counts, sums and deviations are exact. The
components are the leading eigenvectors of the covariance over all different
vectors. They are found by subspace iteration: a block of directions is multiplied
by the covariance, in passes over the distributed centred vectors, following the
recurrence of a Chebyshev polynomial that is small on the unwanted part of the
spectrum and grows steeply beyond it. The block is then made orthogonal (QR) and
turned to the eigenvectors of the small projected matrix (Rayleigh-Ritz). That is
repeated until the residuals certify every wanted eigenvector.

The number of passes does not depend on the number of vectors, and each task hands on
one block of sums.

Vectors that are NULL or hold a NULL, infinite or NaN entry are left out, as are
entries beyond :data:`LARGEST`, whose sums would not be exact, and vectors whose length
is not the most frequent one (of several, the longest). Repeated vectors count once in the
covariance and are all returned. Components without any variance are not returned,
so equal vectors only, or none, give no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import run_dir
from tessera.sources.tables import overwrite, read_table

COMPONENTS = 16
GUARD = 16              # further directions that are carried along, for faster convergence
SCALE, SHIFT = 64, 1_000_000
LARGEST = 2.0**32
DEGREE = 16             # of the polynomial, at most
SPREAD = 18.0           # growth of the first direction over the last wanted one, as a power of e
CERTAIN = 1e-13         # largest residual, as a share of the largest eigenvalue
ROUNDS = 40
NOTHING = 1e-12         # an eigenvalue this small beside the largest is no variance


def usable(rows: DataFrame, column: str) -> DataFrame:
    """The usable vectors of ``column`` as column ``x`` of whole numbers."""
    good = F.forall(column, lambda c: c.isNotNull() & (F.abs(c.cast("double")) <= LARGEST))    # NaN is above all
    rows = rows.where(F.col(column).isNotNull() & good)
    common = rows.groupBy(F.size(column).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = common["size"] if common else 0
    return rows.where(F.size(column) == size).withColumn(
        "x", F.transform(column, lambda c: F.floor(c.cast("double") * SCALE).cast("long") + SHIFT))


def matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def summed(vectors: DataFrame, work: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all batches of ``work``'s result for a batch of ``vectors`` (x)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = work(matrix(batch.column(0)))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(total.size)), pa.array(total.ravel(), pa.float64())], ["place", "value"])

    rows = (vectors.select("x").mapInArrow(run, "place bigint, value double")
            .groupBy("place").agg(F.sum("value").alias("value")).toArrow())      # one row per entry of the result
    out = np.zeros(rows.num_rows)
    out[rows.column("place").to_numpy()] = rows.column("value").to_numpy()
    return out


def centre(vectors: DataFrame) -> tuple[int, list[int]]:
    """The number of ``vectors`` (x) and the exact sum of each dimension."""
    sums = vectors.select(F.posexplode("x").alias("place", "value")).groupBy("place").agg(
        F.sum(F.col("value").cast("decimal(38,0)")).alias("total"), F.count("*").alias("n")).orderBy("place").collect()
    return (sums[0].n if sums else 0), [int(r.total) for r in sums]


def centred(x: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """``x`` less the mean, rounded only once."""
    whole = np.array([s // n for s in sums])
    return (x - whole) - np.array([s % n / n for s in sums])


class Spectrum:
    """Leading eigenvalues and unit eigenvectors (columns) of the covariance of ``vectors`` (x)."""

    def __init__(self, vectors: DataFrame, n: int, sums: list[int], wanted: int = COMPONENTS):
        self.vectors, self.n, self.sums, self.passes = vectors, n, sums, 0
        size = len(sums)
        wanted, block = min(wanted, size), min(wanted + GUARD, size)
        self.trace = float(summed(vectors, lambda x: np.square(centred(x, n, sums)).sum(keepdims=True)[0])[0]) / n
        basis = np.linalg.qr(np.random.default_rng(5).standard_normal((size, block)))[0]
        last = np.inf
        for _ in range(ROUNDS):
            image = self.product(basis)
            values, turn = np.linalg.eigh(basis.T @ image)
            values, turn = values[::-1], turn[:, ::-1]
            basis, image = basis @ turn, image @ turn
            residual = np.linalg.norm(image - basis * values, axis=0)[:wanted].max() / max(values[0], 1e-300)
            # Rounding ends the progress of a residual that is already small.
            if values[0] <= 0 or residual <= CERTAIN or residual < 1e-10 and residual > last / 2:
                break
            last = residual
            basis = np.linalg.qr(self.filtered(basis, image, values, wanted))[0]
        else:
            raise ArithmeticError(f"no certain components after {ROUNDS} rounds: residual {residual:.1e}")
        real = values[:wanted] > NOTHING * max(values[0], 0)
        self.values, self.components, self.residual = values[:wanted][real], basis[:, :wanted][:, real], residual

    def product(self, basis: np.ndarray) -> np.ndarray:
        """The covariance times ``basis``, by one pass over the vectors."""
        n, sums = self.n, self.sums
        self.passes += 1

        def work(x: np.ndarray) -> np.ndarray:
            x = centred(x, n, sums)
            return x.T @ (x @ basis)

        return summed(self.vectors, work).reshape(basis.shape) / n

    def filtered(self, basis: np.ndarray, image: np.ndarray, values: np.ndarray, wanted: int) -> np.ndarray:
        """A polynomial of the covariance times ``basis``; ``image`` is the covariance times ``basis``.

        It stays within 1 from 0 to the smallest eigenvalue found.
        """
        half = max(values[-1], NOTHING * values[0]) / 2
        growth = np.arccosh(np.maximum(values[[0, wanted - 1]] / half - 1, 1 + 1e-9))
        degree = int(np.clip(SPREAD / max(growth[0] - growth[1], 1e-9), 2, DEGREE))
        before, now = basis, image / half - basis
        for _ in range(degree - 1):
            before, now = now, 2 * (self.product(now) / half - now) - before
        return now


def deviation(x: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """Sum over the dimensions of (n * x - sum)², exact; None beyond 64 bits."""
    largest = int(np.abs(x).max(initial=0)) * n + max(map(abs, sums), default=0)
    kind = np.int64 if largest**2 * len(sums) < 2**63 else object
    away = x.astype(object) * n - np.array(sums, object) if kind is object else x * n - np.array(sums)
    if kind is object and int(np.abs(away).max(initial=0))**2 * len(sums) < 2**63:
        away = away.astype(np.int64)
    return [int(v) if v < 2**63 else None for v in np.square(away).sum(axis=1)]


def whiten(rows: DataFrame, id_col: str = "vec_id", column: str = "embedding") -> DataFrame:
    """One row per usable vector of ``column`` and component, numbered from 1.

    Columns: id, component, n (different vectors), deviation (n² times the squared distance from
    the mean), whitened, explained (share of the whole variance) and identity_error
    (the largest entry by which the covariance of ``whitened`` differs from the identity).
    """
    spark = rows.sparkSession
    folder = run_dir(spark, "whitening")
    rows = overwrite(usable(rows, column).select(id_col, "x"), f"{folder}/rows")
    different = overwrite(rows.select("x").distinct(), f"{folder}/different")
    n, sums = centre(different)
    kind = rows.schema[id_col].dataType.simpleString()
    schema = (f"{id_col} {kind}, component int, n bigint, deviation bigint, whitened double, explained double, "
              "identity_error double")
    if not n:
        return spark.createDataFrame([], schema)
    found = Spectrum(different, n, sums)
    project = found.components / np.sqrt(found.values)
    count = len(found.values)

    def spread(x: np.ndarray) -> np.ndarray:
        white = centred(x, n, sums) @ project
        return white.T @ white

    error = float(np.abs(summed(different, spread).reshape(count, count) / n - np.eye(count)).max()) if count else 0.0
    explained = found.values / found.trace if count else found.values

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows or not count:
                continue
            x = matrix(batch.column(1))
            each = np.repeat(np.arange(len(x)), count)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(each)), pa.array(np.tile(np.arange(1, count + 1), len(x)), pa.int32()),
                pa.array(np.full(len(each), n)), pa.array(deviation(x, n, sums), pa.int64()).take(pa.array(each)),
                pa.array((centred(x, n, sums) @ project).ravel()), pa.array(np.tile(explained, len(x))),
                pa.array(np.full(len(each), error))], schema.replace(",", "").split()[::2])

    return rows.mapInArrow(run, schema)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the 16 leading components, whitened."""
    return whiten(read_table(spark, folder, "embeddings"))
