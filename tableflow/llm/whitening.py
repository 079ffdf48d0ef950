"""Whitening embeddings: rotate and scale them so that their components are uncorrelated.

Principal components come from Golub-Kahan-Lanczos bidiagonalisation. Each step multiplies the
centred rows with one vector and the result with the transposed rows, in one distributed pass
over packed blocks. Only vectors of the embeddings' own size reach the driver: a left vector,
which is as long as the table, is always the rows times some short vector, and that is what the
driver keeps of it. Both sides are made orthogonal to all earlier vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableflow.session import new_work_dir

STEPS_PER_UNIT = 64
OFFSET = 1_000_000
# Whole numbers beyond this are cut to it: entries of a size that no embedding has.
LARGEST = 2**30
PRECISION = 1e-13


@dataclass(frozen=True)
class Components:
    """Unit vectors by falling variance, and the mean of the ``n`` rows they were fitted to."""

    n: int
    sums: np.ndarray  # of the whole numbers, by dimension
    vectors: np.ndarray  # one row per component
    variances: np.ndarray
    total_variance: float
    identity_error: float

    def centred(self, rows: np.ndarray) -> np.ndarray:
        return _centred(rows, self.n, self.sums)


def _centred(rows: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Rows minus their mean; the whole part goes first, so that no digits are lost."""
    whole = sums // n
    return (rows - whole).astype(np.float64) - (sums - whole * n) / n


def whole_vectors(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """``vectors`` with ``vector`` as whole numbers, floor(64 * c) + 1000000 for an entry c.

    Rows go whose vector is null, empty, or holds null or non-finite entries, and rows whose
    vector has another size than most others (the greater size of equally frequent ones).
    """
    entry = F.col(vector)
    finite = F.forall(entry, lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    good = vectors.where(entry.isNotNull() & (F.size(entry) > 0) & finite)
    sizes = good.groupBy(F.size(entry).alias("size")).count()
    most = sizes.orderBy(F.desc("count"), F.desc("size")).first()

    def whole(c):
        steps = F.floor(F.greatest(F.least(c.cast("double") * STEPS_PER_UNIT, F.lit(float(LARGEST))), F.lit(-float(LARGEST))))
        return (steps + OFFSET).cast("int")

    good = good.where(F.size(entry) == (most["size"] if most else 0))
    return good.withColumn(vector, F.transform(entry, whole))


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            rows = np.ascontiguousarray(_matrix(batch.column(0)), np.int32)
            yield pa.RecordBatch.from_arrays([pa.array([rows.tobytes()])], names=["block"])


def _add_up(blocks: DataFrame, size: int, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all blocks of the numbers that ``part`` makes from one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for block in batch.column(0):
                found = part(np.frombuffer(block.as_buffer(), np.int32).reshape(-1, size))
                total = found if total is None else total + found
        if total is not None:
            at = pa.array(np.arange(len(total), dtype=np.int32))
            yield pa.RecordBatch.from_arrays([at, pa.array(total)], names=["at", "value"])

    parts = blocks.mapInArrow(run, f"at int, value {kind}")
    sums = parts.groupBy("at").agg(F.sum("value").alias("value")).collect()
    return np.array([r["value"] for r in sorted(sums, key=lambda r: r["at"])])


def bidiagonalise(
    product: Callable[[np.ndarray], tuple[np.ndarray, float]], size: int, wanted: int
) -> tuple[np.ndarray, np.ndarray]:
    """Singular values and right singular vectors (as rows) of a matrix X, greatest first.

    ``product(w)`` gives Xᵀ(Xw) and the squared length of Xw. Steps end when the ``wanted``
    greatest triples are exact to double precision, or after ``size`` steps. A singular value
    that occurs several times is found as often when the steps run out of new directions and
    start anew, which they do unless many other values are spread between.
    """
    pick = np.random.default_rng(0)
    right = np.zeros((0, size))
    # Left vector i is X times coefficients[i], and Xᵀ times it is images[i].
    coefficients, images = np.zeros((0, size)), np.zeros((0, size))
    diagonal: list[float] = []
    above: list[float] = []
    largest = 0.0

    def fresh() -> np.ndarray:
        new = pick.standard_normal(size)
        for _ in range(2):
            new -= right.T @ (right @ new)
        return new / np.linalg.norm(new)

    new, link, restarted = fresh(), 0.0, False
    while True:
        right = np.vstack([right, new])
        w = new - link * coefficients[-1] if len(coefficients) else new
        while True:
            image, square = product(w)
            overlap = coefficients @ image
            left_over = square - overlap @ overlap
            w, image = w - overlap @ coefficients, image - overlap @ images
            if left_over > square / 2 or square <= (PRECISION * largest) ** 2:
                break
        length = np.sqrt(max(left_over, 0.0))
        largest = max(largest, length)
        if length <= PRECISION * largest:
            length, w, image = 0.0, np.zeros(size), np.zeros(size)
        else:
            w, image = w / length, image / length
        diagonal.append(length)
        coefficients, images = np.vstack([coefficients, w]), np.vstack([images, image])

        left, values, mixed = np.linalg.svd(np.diag(diagonal) + np.diag(above, 1))
        if len(right) == size:
            break
        rest = image.copy()
        for _ in range(2):
            rest -= right.T @ (right @ rest)
        link = float(np.linalg.norm(rest))
        if link <= PRECISION * largest:
            new, link, restarted = fresh(), 0.0, True
        else:
            new = rest / link
            errors = link * np.abs(left[-1, :wanted])
            if len(right) >= wanted and not restarted and errors.max() <= PRECISION * values[0]:
                break
        above.append(link)
    return values[:wanted], (mixed @ right)[:wanted]


def fit(rows: DataFrame, vector: str = "embedding", wanted: int = 16) -> Components | None:
    """The ``wanted`` first principal components of the distinct vectors of ``rows``.

    ``rows`` come from ``whole_vectors``. There are fewer components where the vectors span
    fewer dimensions, and none (the result is None) if all are equal or there are no rows.
    """
    spark = rows.sparkSession
    first = rows.select(F.size(vector)).first()
    if first is None:
        return None
    size = first[0]
    path = f"{new_work_dir(spark, 'whitening')}/blocks"
    rows.select(vector).distinct().mapInArrow(_pack, "block binary").write.parquet(path)
    blocks = spark.read.parquet(path)

    found = _add_up(blocks, size, lambda b: np.append(b.sum(axis=0, dtype=np.int64), len(b)), "long")
    n, sums = int(found[-1]), found[:-1]

    def product(w: np.ndarray) -> tuple[np.ndarray, float]:
        def part(block: np.ndarray) -> np.ndarray:
            x = _centred(block, n, sums)
            left = x @ w
            return np.append(x.T @ left, left @ left)

        out = _add_up(blocks, size, part, "double")
        return out[:-1], float(out[-1])

    lengths, vectors = bidiagonalise(product, size, min(wanted, size))
    real = lengths > max(lengths[0], 1e-9) * 1e-12
    if not real.any():
        return None
    vectors, variances = vectors[real], lengths[real] ** 2 / n
    scaled = vectors / np.sqrt(variances)[:, None]

    def moments(block: np.ndarray) -> np.ndarray:
        x = _centred(block, n, sums)
        white = x @ scaled.T
        return np.append((white.T @ white).ravel(), np.square(x).sum())

    out = _add_up(blocks, size, moments, "double") / n
    error = np.abs(out[:-1].reshape(len(vectors), -1) - np.eye(len(vectors))).max()
    return Components(n, sums, vectors, variances, float(out[-1]), float(error))


def _square_distances(rows: np.ndarray, n: int, sums: np.ndarray) -> pa.Array:
    """Exact sums of (n * x - S)², whatever their size."""
    apart = rows.astype(np.int64) * n - sums
    if int(np.abs(apart).max(initial=0)) ** 2 * rows.shape[1] < 2**63:
        return pa.array(np.square(apart).sum(axis=1)).cast(pa.decimal128(38, 0))
    exact = (apart.astype(object) ** 2).sum(axis=1)
    return pa.array([Decimal(int(v)) for v in exact], pa.decimal128(38, 0))


def whiten(rows: DataFrame, components: Components | None, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Each row of ``rows`` on each component, scaled to unit variance.

    Returns ``key``, component (from 1), deviation (the squared distance from the mean times
    the squared number of fitted vectors, exact) and whitened. Repeated rows are returned as
    often as they stand. Without components there are no rows.
    """
    result = f"{key} {rows.schema[key].dataType.simpleString()}, component int, deviation decimal(38,0), whitened double"
    if components is None:
        return rows.sparkSession.createDataFrame([], result)
    scaled = components.vectors / np.sqrt(components.variances)[:, None]
    count = len(scaled)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column(1))
            each = pa.array(np.repeat(np.arange(batch.num_rows), count))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(each),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), batch.num_rows)),
                    _square_distances(x, components.n, components.sums).take(each),
                    pa.array((components.centred(x) @ scaled.T).ravel()),
                ],
                names=[key, "component", "deviation", "whitened"],
            )

    return rows.select(key, vector).mapInArrow(run, result)
