"""Whitening of embeddings by shifted Cholesky QR.

The centred rows are factored into Q and R without being moved: each pass sums the products of
the rows in place (their Gram matrix), factors the sum, and divides the rows by the factor. The
first factor is of a matrix shifted by a little, so that it exists however close to each other
the dimensions are; later passes make up for the shift. The factors' product is R, whose singular values and
vectors are those of the centred rows. Only matrices of dimension by dimension reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.common import read

#: Passes end once the rows are orthogonal to this, or after so many.
ORTHOGONAL = 1e-8
MOST_PASSES = 8


@dataclass
class Whitening:
    """Number and sums of the fitted vectors, and their components by falling variance."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def apply(self, rows: np.ndarray) -> np.ndarray:
        """The whitened rows: one column for each component."""
        return (rows - self.sums / self.n) @ self.components.T / np.sqrt(self.variances)


def _rows(vectors: pa.Array) -> np.ndarray:
    return np.asarray(vectors.flatten()).reshape(len(vectors), -1)


def usable(vectors: DataFrame, column: str) -> DataFrame:
    """The rows whose vector is not null and has only finite numbers."""
    finite = F.forall(column, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    return vectors.where(F.coalesce(finite, F.lit(False)) & (F.size(column) > 0))


def _total(vectors: DataFrame, size: int, of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all blocks of rows of the ``size`` by ``size`` matrix that ``of`` makes from a block."""

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if len(batch):
                total += of(_rows(batch.column(0)))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total.ravel()[at])], names=["cell", "value"])

    found = vectors.mapInArrow(part, "cell bigint, value double").groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(size * size)
    total[found["cell"].to_numpy()] = found["value"].to_numpy()
    return total.reshape(size, size)


def _factor(gram: np.ndarray, shift: float) -> np.ndarray:
    """The upper triangular factor of a Gram matrix, shifted further if it has none."""
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, np.finfo(float).eps * np.trace(gram))


def triangle(vectors: DataFrame, mean: np.ndarray, n: int) -> np.ndarray:
    """R of the QR factors of the rows of ``vectors``' only column less ``mean``."""
    size, factors = len(mean), []

    def gram(rows: np.ndarray) -> np.ndarray:
        left = (rows - mean).T
        for factor in factors:
            left = np.linalg.solve(factor.T, left)
        return left @ left.T

    product = np.eye(size)
    for _ in range(MOST_PASSES):
        found = _total(vectors, size, gram)
        if not found.any():
            return np.zeros((size, size))
        shift = 0.0 if factors else 11 * size * (n + size + 1) * np.finfo(float).eps / 2 * np.trace(found)
        factors = [*factors, _factor(found, shift)]
        product = factors[-1] @ product
        if np.abs(found - np.eye(size)).max() < ORTHOGONAL:
            break
    return product


def fit(vectors: DataFrame, column: str = "embedding", most: int | None = None) -> Whitening | None:
    """Learn the whitening of the vectors in ``column``, with ``most`` components or all.

    ``column`` is an array of numbers. Rows whose vector is null or empty, or has an entry that is null or not
    finite, play no part, nor do vectors shorter than the longest. Repeated vectors count each time.
    Components without variance are left out; equal variances may give any of their components.
    None if no vector is left.
    """
    own = usable(vectors, column).select(F.col(column).cast("array<double>").alias("v"))
    entries = own.select(F.size("v").alias("size"), F.posexplode("v"))
    sums = entries.groupBy("size", "pos").agg(F.sum("col").alias("total"), F.count("*").alias("n")).toPandas()
    if sums.empty:
        return None
    size = int(sums["size"].max())
    sums = sums[sums["size"] == size].sort_values("pos")
    n, total = int(sums["n"].iloc[0]), sums["total"].to_numpy()
    _, spread, components = np.linalg.svd(triangle(own.where(F.size("v") == size), total / n, n))
    variances = spread**2 / n
    kept = np.flatnonzero(variances > variances.max() * size * np.finfo(float).eps)[:most]
    # Either sign is right; the largest entry decides, so that a second run gives the same.
    signs = np.sign(components[np.arange(size), np.abs(components).argmax(axis=1)])
    return Whitening(n, total, (components * signs[:, None])[kept], variances[kept], float(variances.sum()))


def identity_error(vectors: DataFrame, found: Whitening, column: str = "embedding") -> float:
    """The largest entry, without sign, of the whitened vectors' covariance less the identity."""
    size = len(found.variances)

    def products(rows: np.ndarray) -> np.ndarray:
        white = np.column_stack([found.apply(rows), np.ones(len(rows))])
        return white.T @ white

    own = _of_size(vectors, found, column).select(F.col(column).cast("array<double>"))
    total = _total(own, size + 1, products) / found.n
    covariance = total[:size, :size] - np.outer(total[:size, size], total[:size, size])
    return float(np.abs(covariance - np.eye(size)).max(initial=0.0))


def _of_size(vectors: DataFrame, found: Whitening, column: str) -> DataFrame:
    return usable(vectors, column).where(F.size(column) == len(found.sums))


def whiten(vectors: DataFrame, found: Whitening, column: str = "embedding", into: str = "whitened") -> DataFrame:
    """The usable rows of ``vectors`` with ``into``, the whitened vector; it replaces a column of that name."""

    @F.arrow_udf("array<double>")
    def apply(given: pa.Array) -> pa.Array:
        white = found.apply(_rows(given))
        return pa.ListArray.from_arrays(np.arange(len(white) + 1, dtype=np.int32) * white.shape[1], white.ravel())

    return _of_size(vectors, found, column).withColumn(into, apply(F.col(column).cast("array<double>")))


def squared_deviation(found: Whitening) -> Callable[..., Column]:
    """A function of a vector of whole numbers: the exact sum of (n * entry - sum of entries) squared.

    Null where that is over the range of a bigint.
    """

    @F.arrow_udf("bigint")
    def deviation(given: pa.Array) -> pa.Array:
        apart = found.n * _rows(given).astype(np.int64) - found.sums.astype(np.int64)
        # A sum that wraps round is right but for multiples of 2**64, so it is exact if it is small enough.
        return pa.array((apart**2).sum(axis=1), mask=(apart.astype(float) ** 2).sum(axis=1) >= 2.0**63)

    return deviation


def whitened_components(spark: SparkSession, data_dir: str, most: int = 8) -> DataFrame:
    """The first components of every embedding, whitened, with the quality of the whitening.

    Entries are turned into whole numbers first, so that sums and deviations are exact.
    """
    given = usable(read(spark, data_dir, "embeddings"), "embedding")
    whole = given.select("vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * 1024).cast("double") + 100_000).alias("x"))
    found = fit(whole, "x", most)
    if found is None:
        return spark.createDataFrame(
            [], "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
        )
    share = F.lit((found.variances / found.total_variance).tolist())
    rows = whiten(whole, found, "x").withColumn("deviation", squared_deviation(found)("x"))
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(found.n).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.get(share, F.col("at")).alias("explained"),
        F.lit(identity_error(whole, found, "x")).alias("identity_error"),
    )
