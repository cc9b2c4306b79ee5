"""Whiten vectors by their principal components, found with shifted Cholesky QR.

Values become fixed-point numbers, so that equal vectors are recognised and sums are exact. Each pass
over the distinct vectors adds up the products of their centred columns (a Gram matrix) in every
task. A small shift keeps its Cholesky factor stable. Rows solved against that factor have nearly
orthogonal columns, and the next passes finish that. The product R of all factors has the singular
values and right singular vectors of the whole table, however many rows that has.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxcycle.workspace import run_folder

PASSES = 3
#: Tasks that add up the matrices of all others; the driver receives no more than these.
ADDERS = 16
ROWS = 4096
#: Exact sums are kept in two parts, this many bits apart.
LOW_BITS = 26


@dataclass
class Whitening:
    """What was learned from ``size`` distinct vectors.

    ``sums`` has the exact sum of each dimension, ``values`` the variance along each component and
    ``turn`` a column for each component; ``trace`` is the variance in all directions.
    """

    size: int
    sums: list[int]
    values: np.ndarray
    turn: np.ndarray
    trace: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Rows minus the mean, whose whole part is taken off first so that no digit is lost."""
        whole = [s // self.size for s in self.sums]
        part = [(s - w * self.size) / self.size for s, w in zip(self.sums, whole)]
        return (x - np.array(whole, dtype=np.int64)) - np.array(part)

    def apply(self, x: np.ndarray) -> np.ndarray:
        """Rows in whitened coordinates, one column for each component."""
        return self.centred(x) @ (self.turn / np.sqrt(self.values))

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Exact squared distance of ``size`` times each row from ``sums``; None beyond 64 bits."""
        largest = self.size * int(np.abs(x).max(initial=0)) + max(map(abs, self.sums))
        kind = np.int64 if largest ** 2 * x.shape[1] < 1 << 63 else object
        apart = x.astype(kind) * self.size - np.array(self.sums, dtype=kind)
        return [d if d < 1 << 63 else None for d in (apart * apart).sum(axis=1).tolist()]


def fixed_point(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id`` and ``x``: the components of all usable vectors, times ``scale``, rounded down."""
    small = F.forall("embedding", lambda c: F.coalesce(F.abs(c.cast("double") * scale) < 2.0 ** 52, F.lit(False)))
    rows = (vectors.select("vec_id", "embedding").where(F.size("embedding") > 0).where(small)
            .select("vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * scale)).alias("x")))
    sizes = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return rows.where(F.size("x") == sizes["size"]) if sizes else rows


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Record batches of at most ``ROWS`` rows with their vectors as a matrix."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            part = batch.slice(at, ROWS)
            yield part, part.column("x").flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, -1)


def _total(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray | int:
    """The sum of ``measure`` over blocks of vectors, added up in every task and then in a few more."""
    def packed(total: np.ndarray | int) -> Iterator[pa.RecordBatch]:
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays(
                [pa.array([total.tobytes()], pa.binary()), pa.array([total.dtype.str]),
                 pa.array([total.shape], pa.list_(pa.int32()))], names=["data", "kind", "shape"])

    def unpacked(data: bytes, kind: str, shape: list[int]) -> np.ndarray:
        return np.frombuffer(data, dtype=kind).reshape(shape)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from packed(sum(measure(x) for _, x in _blocks(batches)))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from packed(sum(unpacked(**row) for batch in batches for row in batch.to_pylist()))

    schema = "data binary, kind string, shape array<int>"
    sums = vectors.select("x").mapInArrow(add, schema).repartition(ADDERS).mapInArrow(join, schema)
    return sum(unpacked(*row) for row in sums.collect())


def cholesky_factor(gram: np.ndarray, shift: float) -> np.ndarray:
    """The upper triangular factor of ``gram``, with a shifted diagonal where it needs one."""
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, 2.0 ** -50 * np.trace(gram))


def fit_whitening(vectors: DataFrame, count: int = 4) -> Whitening | None:
    """The mean and the first ``count`` principal components of the rows ``x`` (arrays of long).

    Directions in which the rows don't vary have no component; without rows there is no result.
    """
    def measure(x: np.ndarray) -> np.ndarray:
        return np.stack([np.full(x.shape[1], len(x)), (x >> LOW_BITS).sum(axis=0),
                         (x & (1 << LOW_BITS) - 1).sum(axis=0)])

    found = _total(vectors, measure)
    if isinstance(found, int):
        return None
    (size, *_), high, low = found.tolist()
    dims = len(high)
    fit = Whitening(size, [(h << LOW_BITS) + x for h, x in zip(high, low)], np.zeros(0), np.zeros((dims, 0)), 0.0)
    factor = np.eye(dims)
    for number in range(PASSES):
        def gram(x: np.ndarray, factor: np.ndarray = factor) -> np.ndarray:
            rows = np.linalg.solve(factor.T, fit.centred(x).T)
            return rows @ rows.T

        products = _total(vectors, gram)
        if not number:
            fit.trace = float(np.trace(products)) / size
            if not fit.trace:
                return fit
        # The first shift outweighs the rounding errors of a matrix of any condition.
        shift = 0 if number else 11 * dims * (size + dims + 1) * 2.0 ** -53 * np.linalg.norm(products, 2)
        factor = cholesky_factor(products, shift) @ factor
    _, singular, directions = np.linalg.svd(factor)
    values = singular[:count] ** 2 / size
    kept = values > dims * 2.0 ** -40 * values[0]
    fit.values, fit.turn = values[kept], directions[:count][kept].T
    return fit


def whiten(vectors: DataFrame, count: int = 4, scale: int = 256) -> DataFrame:
    """Every vector's first ``count`` whitened coordinates, one row for each.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored. Components become
    multiples of 1/``scale``. The fit takes each distinct vector once, so that copies don't pull the
    components; the result has every row. Returned are

    * ``vec_id`` and ``component`` (from 1, by falling variance);
    * ``n``, the number of distinct vectors, and ``deviation``, the exact squared distance of n times
      the vector from the sum of all, in fixed point (null beyond 64 bits);
    * ``whitened``, the coordinate, and ``explained``, the component's share of all variance;
    * ``identity_error``: how far the covariance of the whitened distinct vectors is from the identity.

    Vectors that are null or empty, or hold a null, non-finite or enormous component (2^52 and more
    in fixed point), take no part, nor do those whose length isn't the most common one. Directions
    without variance have no component; a single distinct vector thus gives no rows.
    """
    rows = fixed_point(vectors, scale)
    folder = run_folder(vectors.sparkSession, "whitening")
    rows.select("x").distinct().write.parquet(folder)
    distinct = vectors.sparkSession.read.parquet(folder)
    fit = fit_whitening(distinct, count)
    kind = vectors.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double"
    if fit is None or not len(fit.values):
        return vectors.sparkSession.createDataFrame([], f"{schema}, identity_error double")

    def moments(x: np.ndarray) -> np.ndarray:
        whitened = fit.apply(x)
        return np.vstack([whitened.sum(axis=0), whitened.T @ whitened])

    mean, *products = _total(distinct, moments) / fit.size
    error = np.abs(products - np.outer(mean, mean) - np.eye(len(mean))).max()

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = len(fit.values)
        for batch, x in _blocks(batches):
            each = np.repeat(np.arange(len(x)), parts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(each)),
                 pa.array(np.tile(np.arange(1, parts + 1, dtype=np.int32), len(x))),
                 pa.array(np.full(len(each), fit.size)),
                 pa.array(fit.deviations(x), pa.int64()).take(pa.array(each)),
                 pa.array(fit.apply(x).ravel()), pa.array(np.tile(fit.values / fit.trace, len(x)))],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained"])

    return rows.mapInArrow(transform, schema).withColumn("identity_error", F.lit(float(error)))
