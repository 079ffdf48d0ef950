"""Exact search for the vectors with the greatest inner products.

Vectors are packed into blocks. Every tile of queries meets every block of candidates in one
matrix product, the best of each query are selected from it, and Spark merges the short
lists, first within tasks and then by query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 8192
TILE = 512
SCALE = 1024.0


def _whole_vectors(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions, sizes and flat values of the vectors without null or non-finite parts."""
    size = column.value_lengths().fill_null(0).to_numpy()
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    of = np.repeat(np.arange(len(column)), size)
    bad = np.zeros(len(column), bool)
    bad[of[~np.isfinite(flat)]] = True
    bad |= size == 0
    return np.flatnonzero(~bad), size[~bad], flat[~bad[of]]


def _packed(vectors: DataFrame, key: str, vector: str, rows: int) -> DataFrame:
    """Blocks of up to ``rows`` vectors of one size: size, ids and matrix as bytes."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

        def blocks(size: int, full: bool) -> Iterator[pa.RecordBatch]:
            ids, values = (np.concatenate(x) for x in zip(*waiting[size], strict=True))
            end = len(ids) // rows * rows if full else len(ids)
            for low in range(0, end, rows):
                part = slice(low, min(low + rows, end))
                order = np.argsort(ids[part], kind="stable")
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([size], pa.int32()),
                        pa.array([ids[part][order].tobytes()]),
                        pa.array([values[part][order].tobytes()]),
                    ],
                    names=["size", "ids", "matrix"],
                )
            waiting[size] = [(ids[end:], values[end:])]

        for batch in batches:
            places, sizes, flat = _whole_vectors(batch.column(vector))
            ids = batch.column(key).to_numpy(zero_copy_only=False)[places]
            row_of = np.repeat(np.arange(len(sizes)), sizes)
            for size in np.unique(sizes).tolist():
                values = np.floor(flat[sizes[row_of] == size] * SCALE).reshape(-1, size)
                waiting.setdefault(size, []).append((ids[sizes == size].astype(np.int64), values))
                if sum(len(x) for x, _ in waiting[size]) >= rows:
                    yield from blocks(size, full=True)
        for size in waiting:
            yield from blocks(size, full=False)

    return vectors.select(key, vector).mapInArrow(pack, "size int, ids binary, matrix binary")


def _best(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, block: np.ndarray, k: int):
    """Query, candidate and score of each query's ``k`` best; ties go to the lesser id."""
    n = len(ids)
    bound = queries.shape[1] * np.abs(queries).max() * np.abs(block).max() * n
    if bound >= 2**53:  # beyond exact floating point: whole numbers of any size
        queries, block = (np.vectorize(int, otypes=[object])(x) for x in (queries, block))
    for low in range(0, len(query_ids), TILE):
        own = query_ids[low : low + TILE]
        # Ids ascend in the block, so the place breaks ties within one number.
        ranked = queries[low : low + TILE] @ block.T * n + np.arange(n - 1, -1, -1)
        itself = ids[None, :] == own[:, None]
        ranked[itself] = -np.inf
        top = np.argpartition(-ranked, k - 1, axis=1)[:, :k] if n > k else np.tile(np.arange(n), (len(own), 1))
        found = ~np.take_along_axis(itself, top, axis=1)
        scores = np.take_along_axis(ranked, top, axis=1)[found] // n
        yield np.repeat(own, found.sum(axis=1)), ids[top[found]], scores.astype(np.int64)


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 10, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Columns query_id, rank, vec_id and score of the ``k`` best candidates of every query.

    Components count as floor(1024 * x), and the score is their integer inner product, which
    must fit a 64-bit integer. Queries are the rows where ``is_query`` holds, candidates all
    rows but the query's own. Ties go to the lesser ``key``. Vectors that are null, empty or
    hold null or non-finite components take no part, and only vectors of one size are
    compared.

    Queries are a stated share of the rows. Their tiles are copied to every group of
    candidate blocks, so no task holds more than one tile and one block.
    """
    groups = max(1, vectors.sparkSession.sparkContext.defaultParallelism)
    tiles = _packed(vectors.where(is_query), key, vector, BLOCK // 4).select(
        F.col("size"),
        F.col("ids").alias("query_ids"),
        F.col("matrix").alias("queries"),
        F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"),
    )
    blocks = _packed(vectors, key, vector, BLOCK).withColumn("group", F.pmod(F.xxhash64("ids"), F.lit(groups)).cast("int"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                size, own, queries, ids, block = (c[row].as_py() for c in batch.columns)
                pairs = _best(
                    np.frombuffer(own, np.int64),
                    np.frombuffer(queries).reshape(-1, size),
                    np.frombuffer(ids, np.int64),
                    np.frombuffer(block).reshape(-1, size),
                    k,
                )
                for found in pairs:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x) for x in found], names=["query_id", "vec_id", "score"]
                    )

    met = tiles.join(blocks, ["size", "group"]).select("size", "query_ids", "queries", "ids", "matrix")
    lists = met.mapInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        lists.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
